"""Chat formatting with a small sandboxed template language.

A template is text with ``{{ expression }}``, ``{% for x in list %}``,
``{% if %}`` / ``{% elif %}`` / ``{% else %}`` and ``{% generation %}`` blocks.
It is parsed into a syntax tree, constant parts are folded, and the rest
becomes nested Python closures. Expressions know literals, names, keys of
mappings, comparisons, ``and`` / ``or`` / ``not``, ``+`` and filters; there are
no calls, so a template reaches nothing but its input. Generation blocks mark
the output a model is trained on.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHAT_TEMPLATE = (
    "{% for turn in turns %}<s>{{ turn.role | escape }}<sep>"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}</s>{% endfor %}"
)
CONTROL = r"/?s(?:ep)?>"
TURN = re.compile(r"<s>(.*?)<sep>(.*?)</s>", re.DOTALL)

Scope = Mapping[str, object]
Expression = Callable[[Scope], object]
Block = Callable[[Scope, "Output"], None]


def escape(text: str) -> str:
    """Put a backslash into each control string, and one more into those that have some."""
    return re.sub(rf"<(\\*{CONTROL})", r"<\\\1", text)


def unescape(text: str) -> str:
    return re.sub(rf"<\\(\\*{CONTROL})", r"<\1", text)


FILTERS: dict[str, Callable[[str], str]] = {
    "escape": escape,
    "trim": str.strip,
    "upper": str.upper,
    "lower": str.lower,
}
COMPARISONS = {"==": operator.eq, "!=": operator.ne, "in": lambda a, b: a in b}
PIECE = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)
SYMBOL = re.compile(r"\s*(?:('[^']*'|\"[^\"]*\")|([0-9]+)|([A-Za-z_]\w*)|(==|!=|[|.+()\[\]]))")
CONSTANTS = {"true": True, "false": False, "none": None}


@dataclass
class Output:
    """Rendered text so far and the spans under generation markers."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


@dataclass(frozen=True)
class Node:
    """Syntax tree node: its kind, its plain values and the nodes below it."""

    kind: str
    value: object = None
    below: tuple = ()


def shown(value: object) -> str:
    return "" if value is None else str(value)


class ExpressionParser:
    """Recursive descent over one expression; ``not`` binds looser than comparisons, filters bind tightest."""

    def __init__(self, source: str):
        self.symbols, place = [], 0
        while source[place:].strip():
            found = SYMBOL.match(source, place)
            if not found:
                raise ValueError(f"unexpected text in template expression: {source[place:]!r}")
            self.symbols.append((found.lastindex, found[found.lastindex]))
            place = found.end()
        self.place = 0

    def peek(self) -> str | None:
        return self.symbols[self.place][1] if self.place < len(self.symbols) else None

    def take(self, *wanted: str) -> str | None:
        if self.peek() in wanted and self.symbols[self.place][0] > 2:
            self.place += 1
            return self.symbols[self.place - 1][1]
        return None

    def expect(self, wanted: str) -> None:
        if not self.take(wanted):
            raise ValueError(f"template expression needs {wanted!r}, found {self.peek()!r}")

    def name(self) -> str:
        if self.place >= len(self.symbols) or self.symbols[self.place][0] != 3:
            raise ValueError(f"template expression needs a name, found {self.peek()!r}")
        self.place += 1
        return self.symbols[self.place - 1][1]

    def whole(self) -> Node:
        node = self.either()
        if self.peek() is not None:
            raise ValueError(f"template expression goes on after its end: {self.peek()!r}")
        return node

    def either(self) -> Node:
        node = self.both()
        while self.take("or"):
            node = Node("or", None, (node, self.both()))
        return node

    def both(self) -> Node:
        node = self.negated()
        while self.take("and"):
            node = Node("and", None, (node, self.negated()))
        return node

    def negated(self) -> Node:
        return Node("not", None, (self.negated(),)) if self.take("not") else self.compared()

    def compared(self) -> Node:
        node = self.joined()
        sign = self.take(*COMPARISONS)
        return Node("compare", sign, (node, self.joined())) if sign else node

    def joined(self) -> Node:
        node = self.filtered()
        while self.take("+"):
            node = Node("join", None, (node, self.filtered()))
        return node

    def filtered(self) -> Node:
        node = self.single()
        while sign := self.take("|", ".", "["):
            if sign == "|":
                name = self.name()
                if name not in FILTERS:
                    raise ValueError(f"unknown template filter: {name}")
                node = Node("filter", name, (node,))
            elif sign == ".":
                node = Node("key", None, (node, Node("constant", self.name())))
            else:
                node = Node("key", None, (node, self.either()))
                self.expect("]")
        return node

    def single(self) -> Node:
        if self.take("("):
            node = self.either()
            self.expect(")")
            return node
        if self.place >= len(self.symbols) or self.symbols[self.place][0] == 4:
            raise ValueError(f"template expression needs a value, found {self.peek()!r}")
        kind, text = self.symbols[self.place]
        self.place += 1
        if kind == 1:
            return Node("constant", text[1:-1])
        if kind == 2:
            return Node("constant", int(text))
        return Node("constant", CONSTANTS[text]) if text in CONSTANTS else Node("name", text)


def parse(template: str) -> Node:
    """Syntax tree of a template."""
    pieces: list[tuple[str, str]] = []
    last = 0
    for found in PIECE.finditer(template):
        pieces.append(("text", template[last : found.start()]))
        pieces.append(("print", found[1]) if found[1] is not None else ("tag", found[2].strip()))
        last = found.end()
    pieces.append(("text", template[last:]))
    pieces.reverse()

    def body(*ends: str) -> tuple[Node, str]:
        nodes = []
        while pieces:
            kind, source = pieces.pop()
            word, _, rest = source.partition(" ")
            if kind == "text":
                nodes.append(Node("print", None, (Node("constant", source),)))
            elif kind == "print":
                nodes.append(Node("print", None, (ExpressionParser(source).whole(),)))
            elif word in ends:
                return Node("body", None, tuple(nodes)), source
            elif word == "for":
                name, _, items = rest.partition(" in ")
                inner, _ = body("endfor")
                nodes.append(Node("for", name.strip(), (ExpressionParser(items).whole(), inner)))
            elif word == "if":
                nodes.append(choice(rest))
            elif word == "generation":
                nodes.append(Node("generation", None, (body("endgeneration")[0],)))
            else:
                raise ValueError(f"unknown template tag: {source}")
        if ends:
            raise ValueError(f"template ends before {' or '.join(ends)}")
        return Node("body", None, tuple(nodes)), ""

    def choice(condition: str) -> Node:
        then, end = body("elif", "else", "endif")
        otherwise = Node("body")
        if end.startswith("elif"):
            otherwise = choice(end.removeprefix("elif"))
        elif end == "else":
            otherwise, _ = body("endif")
        return Node("if", None, (ExpressionParser(condition).whole(), then, otherwise))

    return body()[0]


def folded(node: Node) -> Node:
    """The tree with constant expressions computed, dead branches cut and neighbouring texts joined."""
    node = Node(node.kind, node.value, tuple(map(folded, node.below)))
    constant = [child.kind == "constant" for child in node.below]
    if node.kind in ("and", "or", "not", "compare", "join", "filter", "key") and all(constant):
        return Node("constant", expression(node)({}))
    if node.kind == "if" and constant[0]:
        return node.below[1] if node.below[0].value else node.below[2]
    if node.kind == "body":
        merged: list[Node] = []
        for child in (c for n in node.below for c in (n.below if n.kind == "body" else (n,))):
            texts = [n.below[0] for n in (*merged[-1:], child) if n.kind == "print" and n.below[0].kind == "constant"]
            if len(texts) == 2:
                merged[-1] = Node("print", None, (Node("constant", "".join(shown(t.value) for t in texts)),))
            else:
                merged.append(child)
        return Node("body", None, tuple(merged))
    return node


def expression(node: Node) -> Expression:
    """Closure that computes an expression in a scope."""
    if node.kind == "constant":
        return lambda scope: node.value
    if node.kind == "name":
        return lambda scope: scope.get(node.value)
    first, *others = map(expression, node.below)
    if node.kind == "not":
        return lambda scope: not first(scope)
    if node.kind == "filter":
        change = FILTERS[node.value]
        return lambda scope: change(shown(first(scope)))
    (second,) = others
    if node.kind == "and":
        return lambda scope: first(scope) and second(scope)
    if node.kind == "or":
        return lambda scope: first(scope) or second(scope)
    if node.kind == "join":
        return lambda scope: shown(first(scope)) + shown(second(scope))
    if node.kind == "compare":
        compare = COMPARISONS[node.value]
        return lambda scope: compare(first(scope), second(scope))

    def key(scope: Scope) -> object:
        holder = first(scope)
        return holder.get(second(scope)) if isinstance(holder, Mapping) else None

    return key


def block(node: Node) -> Block:
    """Closure that writes a part of the template."""
    if node.kind == "body":
        parts = [block(child) for child in node.below]

        def write_all(scope: Scope, out: Output) -> None:
            for part in parts:
                part(scope, out)

        return write_all
    if node.kind == "generation":
        inner = block(node.below[0])

        def mark(scope: Scope, out: Output) -> None:
            start = out.length
            inner(scope, out)
            out.spans.append((start, out.length))

        return mark
    value = expression(node.below[0])
    if node.kind == "print":
        return lambda scope, out: out.write(shown(value(scope)))
    inner = block(node.below[1])
    if node.kind == "if":
        otherwise = block(node.below[2])
        return lambda scope, out: inner(scope, out) if value(scope) else otherwise(scope, out)

    def repeat(scope: Scope, out: Output) -> None:
        for item in value(scope) or ():
            inner({**scope, node.value: item}, out)

    return repeat


def compiled(template: str) -> Callable[[Scope], tuple[str, list[tuple[int, int]]]]:
    """Function from a scope to the rendered text and its generation spans in code points."""
    write = block(folded(parse(template)))

    def render(scope: Scope) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        write(scope, out)
        return "".join(out.parts), out.spans

    return render


def formatted_conversations(conversations: DataFrame, template: str = CHAT_TEMPLATE) -> DataFrame:
    """(conv_id, formatted, spans) per conversation; spans are the [start, end) pairs under generation markers.

    Turns go by ``turn``, null first; ties by role, then text. Null roles and
    texts are empty. Rows without a conv_id form one conversation.
    """
    turns = (
        conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
        .select("conv_id", F.col("turns.role").alias("roles"), F.col("turns.text").alias("texts"))
    )

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rendered = compiled(template)
        for batch in batches:
            rows = [
                rendered({"turns": [{"role": r, "text": t} for r, t in zip(roles, texts, strict=True)]})
                for roles, texts in zip(batch.roles, batch.texts, strict=True)
            ]
            out = pd.DataFrame(rows, columns=["formatted", "spans"])
            yield out.assign(conv_id=batch.conv_id.astype("Int64").to_numpy())

    return turns.mapInPandas(render, "formatted string, spans array<array<long>>, conv_id long")


def read_back(formatted: DataFrame) -> DataFrame:
    """Counts and digests of what formatted conversations say, from the formatted text alone.

    ``turns_sha256`` covers role, newline, text, newline of each turn;
    ``loss_chars`` and ``loss_sha256`` the text under the generation spans.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.formatted, batch.spans, strict=True):
                turns = [(unescape(role), unescape(said)) for role, said in TURN.findall(text)]
                loss = "".join(unescape(text[start:end]) for start, end in spans)
                said = "".join(f"{role}\n{words}\n" for role, words in turns)
                digests = [sha256(part.encode()).hexdigest() for part in (said, loss)]
                rows.append((len(turns), digests[0], len(loss), digests[1], len(text)))
            columns = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pd.DataFrame(rows, columns=columns).assign(conv_id=batch.conv_id.astype("Int64").to_numpy())

    return formatted.mapInPandas(
        read,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
