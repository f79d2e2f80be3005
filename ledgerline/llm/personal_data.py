"""Personal data in text, plain and disguised.

Detectors find e-mail and IP addresses, card and phone numbers. Small
transducers then rewrite disguises - look-alike letters, zero-width
characters, spelled digits, "(at)" and "[dot]" - while noting which source
characters each output character came from. The same detectors run on the
rewritten text, and what they find is mapped back to the source.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Letters of other scripts that look like these Latin letters.
LOOKALIKES = dict(
    zip(
        "АВЕКМНОРСТХУІЈЅаеорсухіјѕԁԛԝһΑΒΕΖΗΙΚΜΝΟΡΤΥΧαγικνορυχ",
        "ABEKMHOPCTXYIJSaeopcyxijsdqwhABEZHIKMNOPTYXayikvopux",
        strict=True,
    )
)
INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"

# Digits spelled in English, German, French and Spanish.
SPELLED_DIGITS = {
    **dict.fromkeys(["zero", "oh", "null", "zéro", "cero"], "0"),
    **dict.fromkeys(["one", "eins", "un", "uno"], "1"),
    **dict.fromkeys(["two", "zwei", "deux", "dos"], "2"),
    **dict.fromkeys(["three", "drei", "trois", "tres"], "3"),
    **dict.fromkeys(["four", "vier", "quatre", "cuatro"], "4"),
    **dict.fromkeys(["five", "fünf", "cinq", "cinco"], "5"),
    **dict.fromkeys(["six", "sechs", "seis"], "6"),
    **dict.fromkeys(["seven", "sieben", "sept", "siete"], "7"),
    **dict.fromkeys(["eight", "acht", "huit", "ocho"], "8"),
    **dict.fromkeys(["nine", "neun", "neuf", "nueve"], "9"),
}
DOT_WORDS = "dot|punkt|point|punto"
AT_WORDS = "at|arroba|arobase"
FEWEST_SPELLED = 4
DIGIT = "|".join(sorted(SPELLED_DIGITS, key=len, reverse=True))
SPELLED_RUN = re.compile(
    rf"(?i)(?<!\w)(?:(?:plus|más)[\s,-]+)?(?:{DIGIT}|[0-9]+)(?:[\s,-]+(?:(?:{DOT_WORDS})[\s,-]+)?(?:{DIGIT}|[0-9]+))+(?!\w)"
)
RUN_PART = re.compile(rf"(?i)(?<!\w)(?:(plus|más)|({DOT_WORDS})|({DIGIT})|([0-9]+))(?!\w)")
BRACKETED = re.compile(rf"(?i)\s*[\[({{<]\s*(?:({AT_WORDS}|@)|({DOT_WORDS}|\.))\s*[\])}}>]\s*")
# Endings of spoken domains: common general ones and those of all countries.
ENDINGS = (
    "com org net edu gov mil int info biz name pro app dev xyz online site shop store tech cloud blog email "
    "mobi jobs museum travel cat asia ac ad ae af ag ai al am ao aq ar as at au aw ax az ba bb bd be bf bg bh "
    "bi bj bm bn bo br bs bt bw by bz ca cc cd cf cg ch ci ck cl cm cn co cr cu cv cw cx cy cz de dj dk dm do "
    "dz ec ee eg er es et eu fi fj fk fm fo fr ga gd ge gf gg gh gi gl gm gn gp gq gr gs gt gu gw gy hk hm hn "
    "hr ht hu id ie il im in io iq ir is it je jm jo jp ke kg kh ki km kn kp kr kw ky kz la lb lc li lk lr ls "
    "lt lu lv ly ma mc md me mg mh mk ml mm mn mo mp mq mr ms mt mu mv mw mx my mz na nc ne nf ng ni nl no np "
    "nr nu nz om pa pe pf pg ph pk pl pm pn pr ps pt pw py qa re ro rs ru rw sa sb sc sd se sg sh si sk sl sm "
    "sn so sr ss st su sv sx sy sz tc td tf tg th tj tk tl tm tn to tr tt tv tw tz ua ug uk us uy uz va vc ve "
    "vg vi vn vu wf ws ye yt za zm zw"
)
# After "at", these begin a phrase and no domain.
NO_DOMAIN = "the|an?|this|that|these|those|our|my|your|his|her|its|their|each|every|any|some|one|no|which|what"
# Before a spoken "at", these belong to a sentence and are no name.
NO_NAME = frozenset(
    "look looks looked looking meet meets met meeting see sees seen saw find finds found shop shops shopped shopping "
    "buy buys bought order orders ordered book booked work works worked working live lives lived stay stayed arrive "
    "arrived start starts started begin begins began stop stopped stare stared laugh laughed point pointed register "
    "registered join joined visit read online available sold hosted published posted listed is are was were be been "
    "and or not only just back up us me him them it you here there".split()
)
AT = re.compile(rf"(?i)(?<=[\w%+-])(?:\s+(?:{AT_WORDS})\s+|@)")
# No domain has more than 127 labels.
SPOKEN_DOMAIN = re.compile(
    rf"(?i)(?!(?:{NO_DOMAIN})\s)[a-z0-9-]++(?:(?:\s+(?:{DOT_WORDS})\s+|\.)[a-z0-9-]++){{0,125}}"
    rf"(?:\.[a-z0-9-]++|\s+(?:{DOT_WORDS})\s+(?:{ENDINGS.replace(' ', '|')}))(?!\w)"
)
SPOKEN_DOT = re.compile(rf"(?i)\s+(?:{DOT_WORDS})\s+")
DOT_BEFORE = re.compile(rf"(?i)(?<=[\w%+-])\s+(?:{DOT_WORDS})\s+\Z")
SPOKEN_IP = re.compile(rf"(?i)(?<![\w.])[0-9]{{1,3}}(?:(?:\s+(?:{DOT_WORDS})\s+|\.)[0-9]{{1,3}}){{3}}(?![\w.])")
LONGEST_DOT = 20
LONGEST_LOCAL_PART = 64
HINT = re.compile(rf"(?i)[\s\[({{<](?:{DOT_WORDS}|{AT_WORDS}|[@.])\s*[\])}}>]|\s(?:{DOT_WORDS})\s")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of local part, @ and domain, found from each @ so that long runs of letters cost no retries."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def detect(text: str) -> list[tuple[int, int, int]]:
    """(kind number, start, end) of plain identifiers, by kind, then start; each kind leftmost without overlap."""
    found = [(0, *span) for span in _emails(text)]
    if "." in text:
        found += [
            (1, *m.span())
            for m in IP.finditer(text)
            if all(len(part) < 4 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m[0].split(".")))
        ]
    found += [
        (2, *m.span())
        for m in CARD.finditer(text)
        if m.end() - m.start() >= 13 and 13 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits)
    ]
    if "+" in text:
        found += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


class Rewritten:
    """A text with, for each of its characters, the source characters it stands for."""

    def __init__(self, text: str):
        self.text = text
        self.starts = np.arange(len(text))
        self.ends = self.starts + 1

    def replace(self, edits: list[tuple[int, int, str]]) -> None:
        """Apply sorted, disjoint (start, end, new text) edits; new characters stand for all they replace."""
        texts, starts, ends, last = [], [], [], 0
        for start, end, new in edits:
            texts += [self.text[last:start], new]
            starts += [self.starts[last:start], np.full(len(new), self.starts[start])]
            ends += [self.ends[last:start], np.full(len(new), self.ends[end - 1])]
            last = end
        self.text = "".join([*texts, self.text[last:]])
        self.starts = np.concatenate([*starts, self.starts[last:]])
        self.ends = np.concatenate([*ends, self.ends[last:]])


def _plain_character(character: str) -> str | None:
    """The ASCII character a letter or digit is disguised as, empty for invisible ones, else None."""
    if character in INVISIBLE:
        return ""
    if character in LOOKALIKES:
        return LOOKALIKES[character]
    if character.isdecimal():
        return str(unicodedata.decimal(character))
    folded = unicodedata.normalize("NFKC", character)
    return folded if len(folded) == 1 and folded.isascii() and not folded.isspace() else None


def _spelled_numbers(text: str) -> list[tuple[int, int, str]]:
    edits = []
    for run in SPELLED_RUN.finditer(text):
        parts = list(RUN_PART.finditer(text, *run.span()))
        if sum(part[3] is not None for part in parts) < FEWEST_SPELLED:
            continue
        for part in parts:
            new = "+" if part[1] else "." if part[2] else part[4] or SPELLED_DIGITS[part[3].lower()]
            edits.append((*part.span(), new))
        gaps = zip(edits[-len(parts) :], edits[len(edits) - len(parts) + 1 :], strict=False)
        edits += [(left[1], right[0], "") for left, right in gaps if left[1] < right[0]]
    return sorted(edits)


def _spoken_addresses(out: Rewritten) -> list[tuple[int, int, str]]:
    """Edits that write addresses plainly whose at and dots are any mix of plain and spoken ones.

    A spoken "at" alone makes no address ("found at example.com"): a dot of
    the domain must be disguised too, now or before earlier edits. Nor does one
    after a word of ``NO_NAME`` ("looked at example dot com").
    """
    text, edits, end = out.text, [], 0
    for at in AT.finditer(text):
        domain = SPOKEN_DOMAIN.match(text, at.end()) if at.start() > end else None
        if not domain:
            continue
        dots = [(*dot.span(), ".") for dot in SPOKEN_DOT.finditer(text, *domain.span())]
        rewritten = (text[k] == "." and out.ends[k] - out.starts[k] > 1 for k in range(*domain.span()))
        if at[0] != "@" and not dots and not any(rewritten):
            continue
        if at[0] != "@" and text[max(end, at.start() - LONGEST_LOCAL_PART) : at.start()].lower().split()[-1] in NO_NAME:
            continue
        start, local = at.start(), []
        while at.start() - start <= LONGEST_LOCAL_PART:
            while start > end and text[start - 1] in LOCAL_PART:
                start -= 1
            dot = DOT_BEFORE.search(text, max(end, start - LONGEST_DOT), start)
            if not dot:
                break
            local.append((*dot.span(), "."))
            start = dot.start()
        edits += [*reversed(local), (*at.span(), "@"), *dots]
        end = domain.end()
    return edits


def undisguised(text: str) -> Rewritten | None:
    """The text with disguises written plainly, or None if it holds none."""
    out = Rewritten(text)
    if not text.isascii():
        odd = {c: plain for c in set(text) if not c.isascii() and (plain := _plain_character(c)) is not None}
        if odd:
            out.replace([(k, k + 1, odd[c]) for k, c in enumerate(text) if c in odd])
    words = out.text.lower().replace("-", " ").replace(",", " ").split()
    if sum(map(SPELLED_DIGITS.__contains__, words)) >= FEWEST_SPELLED:
        out.replace(_spelled_numbers(out.text))
    if HINT.search(out.text):
        out.replace([(*m.span(), "@" if m[1] else ".") for m in BRACKETED.finditer(out.text)])
        out.replace([(*dot.span(), ".") for ip in SPOKEN_IP.finditer(out.text) for dot in SPOKEN_DOT.finditer(out.text, *ip.span())])
        out.replace(_spoken_addresses(out))
    return out if out.text != text else None


def find_spans(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Plain identifiers, and these together with the disguised ones that overlap none of them."""
    plain = detect(text)
    clear = undisguised(text)
    if clear is None:
        return plain, plain
    taken = sorted((start, end) for _, start, end in plain)
    starts = np.array([start for start, _ in taken], np.int64)
    ends = np.maximum.accumulate(np.array([end for _, end in taken], np.int64))
    extra = []
    for kind, start, end in detect(clear.text):
        start, end = int(clear.starts[start]), int(clear.ends[end - 1])
        before = np.searchsorted(starts, end)
        if not before or ends[before - 1] <= start:
            extra.append((kind, start, end))
    return plain, sorted(plain + extra)


def _written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


FOUND = "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"


def _described(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        plain, spans = find_spans(text or "")
        counts = [sum(kind == k for kind, _, _ in spans) for k in range(len(KINDS))]
        rows.append((*counts, sha256(_written(plain).encode()).hexdigest(), _written(spans)))
    return pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])


def personal_data(text: Column) -> Column:
    """Struct with counts of all identifiers, a digest of the plain ones and all spans (null text: none).

    Spans are ``kind:start:end`` in code points, by kind, then start.
    """
    return F.pandas_udf(_described, FOUND)(text)


def _masked(text: str | None) -> str | None:
    if not text:
        return text
    out, last = [], 0
    for start, end, kind in sorted((start, end, kind) for kind, start, end in find_spans(text)[1]):
        if end > last:
            out += [text[last : max(last, start)], f"[{KINDS[kind].upper()}]" if start >= last else ""]
            last = end
    return "".join([*out, text[last:]])


def masked(text: Column) -> Column:
    """The text with each identifier replaced by its kind in brackets; null stays null."""
    return F.pandas_udf(lambda texts: pd.Series([_masked(t) for t in texts], dtype=object), "string")(text)


def personal_data_in(documents: DataFrame) -> DataFrame:
    """doc_id with the identifiers in every document's whole text."""
    return documents.select("doc_id", personal_data(F.col("text")).alias("found")).select("doc_id", "found.*")


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """The documents with identifiers masked and ``n_chars``, if there is one, counted anew; columns unchanged."""
    clean = documents.withColumn("text", masked(F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in documents.columns else clean


def document_personal_data(spark: SparkSession, lake_folder: str) -> DataFrame:
    """Identifiers in the whole ``documents`` table."""
    return personal_data_in(spark.read.parquet(f"{lake_folder}/documents.parquet"))
