"""Quality, personal data, mixing, packing, toxicity, chat and archives on small made-up rows."""

from __future__ import annotations

import os
import random
import re
import struct
from base64 import b32encode
from hashlib import sha1
from itertools import count

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh3_64_intdigest

from ledgerline.llm.chat_template import (
    compiled,
    escape,
    folded,
    formatted_conversations,
    parse,
    read_back,
    unescape,
)
from ledgerline.llm.mixing import MARGINS, mix_documents, mixing_plan, raked
from ledgerline.llm.packing import best_fit, fewest_sequences, pack_documents
from ledgerline.llm.personal_data import KINDS, find_spans, mask_personal_data, personal_data_in
from ledgerline.llm.repetition import document_quality, drop_repetitive, suffix_order
from ledgerline.llm.token_pieces import Encoder, default_vocabulary
from ledgerline.llm.toxicity import fold, toxicity_scores
from ledgerline.llm.web_archive import (
    DICTIONARY_FRAME,
    archived_records,
    read_archives,
    trained_dictionary,
    warc_record,
    write_archives,
)

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, kept int"


def documents(spark, texts):
    rows = [(k, text, "en" if k % 3 else None, f"s{k % 2}", len(text or ""), 7) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT)


# --- quality -----------------------------------------------------------------


def test_suffix_order_and_common_prefixes():
    rng = np.random.default_rng(2)
    plain = [rng.integers(0, 3, n) for n in (0, 1, 2, 50, 200)]
    block = rng.integers(0, 50, 90)
    for symbols in [*plain, np.zeros(300, np.int64), np.arange(600) % 7, np.concatenate([block, [1], block, [2], block[5:]])]:
        order, common = suffix_order(symbols)
        suffixes = [symbols[k:].tolist() for k in order]
        assert suffixes == sorted(suffixes)
        for a, b, length in zip(suffixes, suffixes[1:], common, strict=False):
            assert a[:length] == b[:length] and a[length : length + 1] != b[length : length + 1]


def repeated(words, width=8):
    windows = [tuple(words[k : k + width]) for k in range(len(words) - width + 1)]
    return len({k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(width)})


def test_quality_profile_counts_and_verdict(spark):
    rng = random.Random(4)
    plain = " ".join(f"w{rng.randrange(10**6)}" for _ in range(400))
    part = " ".join(plain.split()[:120])
    texts = [plain, plain + "\n" + part, "la la " * 40, "one two", None, "", "a|b #\n\n a|b #\nx" + " é" * 20, "z" * 50_000]
    rows = document_quality(documents(spark, texts)).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        words = (text or "").split()
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_repeat_words == repeated(words)
        assert row.base_failed == (len(words) < 20 or 100 * repeated(words) > 30 * len(words))
    assert [row.kept for row in rows[:3]] == [True, False, False]
    assert rows[1].longest_repeat == 120
    assert (rows[6].n_dup_lines, rows[6].n_symbols) == (0, 4)
    table = documents(spark, texts)
    assert drop_repetitive(table).collect() == table.where("doc_id = 0").collect()


# --- personal data ---------------------------------------------------------------


@pytest.mark.parametrize(
    ("text", "found"),
    [
        ("write a.b@mail.example.org!", [("email", "a.b@mail.example.org")]),
        ("a@b.cc@d.ee", [("email", "a@b.cc")]),
        ("hosts 10.0.0.1 and 300.1.1.1", [("ip", "10.0.0.1")]),
        ("card 4111 1111 1111 1111, not 4111 1111 1111 1112", [("card", "4111 1111 1111 1111")]),
        ("call +1 (171) 555-2028 now", [("phone", "+1 (171) 555-2028")]),
        ("joe (at) example [dot] com", [("email", "joe (at) example [dot] com")]),
        ("ask jane [at] example dot com", [("email", "jane [at] example dot com")]),
        ("ask jane at example [dot] com", [("email", "jane at example [dot] com")]),
        ("ask jane@example dot com", [("email", "jane@example dot com")]),
        ("jane dot doe at mail.example dot com", [("email", "jane dot doe at mail.example dot com")]),
        ("jane (dot) doe at example dot ch, joe at example dot com dot br", [("email", "jane (dot) doe at example dot ch"), ("email", "joe at example dot com dot br")]),
        ("found at example.com; at one point it rained, at that point in time", []),
        ("dot at " * 30_000, []),
        ("ask jane@example[.]com or 10.0.0[.]1", [("email", "jane@example[.]com"), ("ip", "10.0.0[.]1")]),
        ("the host 192 dot 168 dot 1 dot 10 is down", [("ip", "192 dot 168 dot 1 dot 10")]),
        ("write jane@exαmple.com", [("email", "jane@exαmple.com")]),
        ("she looked at google dot com, so meet at noon dot com", []),
        ("1 point 5 or 2 point 3, up 10 dot 20 dot 30", []),
        ("jоe@exаmple.com", [("email", "jоe@exаmple.com")]),
        ("plus one five five five two one two three four five", [("phone", "plus one five five five two one two three four five")]),
        ("look at the dot com boom, un de la dos tres", []),
        ("x" * 200_000 + " " + "1" * 200_000, []),
    ],
)
def test_identifiers_plain_and_disguised(text, found):
    """The people, cards and addresses are made up."""
    assert [(KINDS[kind], text[start:end]) for kind, start, end in find_spans(text)[1]] == found


def spans_by_pattern(text):
    """The plain identifiers by the patterns that define them."""
    found = [("email", m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(part) <= 255 for part in m[0].split(".")):
            found.append(("ip", m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()][::-1]
        total = sum(digits[::2]) + sum(d * 2 - 9 * (d > 4) for d in digits[1::2])
        if 13 <= len(digits) <= 19 and total % 10 == 0:
            found.append(("card", m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", m.span()))
    return found


def test_plain_identifiers_equal_their_patterns():
    rng, kinds = random.Random(8), set()
    for alphabet in ("a@.-", "0129.", "0123456789 -", "+0123456789 ().-", "a1@.+ 25-_%é"):
        for _ in range(2_000):
            text = "".join(rng.choices(alphabet, k=rng.randint(1, 60)))
            wanted = spans_by_pattern(text)
            assert [(KINDS[kind], (start, end)) for kind, start, end in find_spans(text)[0]] == wanted, text
            kinds.update(kind for kind, _ in wanted)
    assert kinds == set(KINDS)


def test_masking_keeps_columns_and_nulls(spark):
    table = documents(spark, ["to a@b.cc and +49 171 5552028", None, "", "clean"])
    masked = mask_personal_data(table).orderBy("doc_id").collect()
    assert [row.text for row in masked] == ["to [EMAIL] and [PHONE]", None, "", "clean"]
    assert mask_personal_data(table).columns == table.columns
    assert mask_personal_data(table.drop("n_chars")).columns == table.drop("n_chars").columns
    assert [row.spans for row in personal_data_in(table).orderBy("doc_id").collect()] == ["email:3:9,phone:14:29", "", "", ""]


# --- mixing --------------------------------------------------------------------


def test_raking_meets_every_margin(spark):
    rng = np.random.default_rng(0)
    rows = [(a, b, c, int(rng.integers(1, 900))) for a in "xyz" for b in "pq" for c in "uv"]
    cells = spark.createDataFrame(rows, "source string, lang string, topic string, tokens long")
    wanted = {"source": {"x": 0.2, "y": 0.5, "z": 0.3}, "lang": {"p": 0.9, "q": 0.1}, "topic": {"u": 0.4, "v": 0.6}}
    targets = {m: spark.createDataFrame([*shares.items()], f"{m} string, target double") for m, shares in wanted.items()}
    result = raked(cells, targets)
    for margin, shares in wanted.items():
        assert dict(result.groupBy(margin).agg(F.sum("weight")).collect()) == pytest.approx(shares, abs=1e-5)


def test_targets_that_contradict_each_other_are_reported(spark):
    cells = spark.createDataFrame([("x", "p", 5), ("y", "q", 5)], "source string, lang string, tokens long")
    wanted = {"source": {"x": 0.9, "y": 0.1}, "lang": {"p": 0.5, "q": 0.5}}
    targets = {m: spark.createDataFrame([*shares.items()], f"{m} string, target double") for m, shares in wanted.items()}
    with pytest.warns(UserWarning, match="off by 0.4"):
        assert raked(cells, targets).count() == 2


def test_documents_without_words_are_not_mixed(spark):
    assert [row.kept for row in mixing_plan(documents(spark, ["", None, " "])).collect()] == [False] * 3


def test_mixing_draws_by_probability(spark):
    table = documents(spark, [f"word{k} and more" for k in range(600)] + [None, ""])
    plan = mixing_plan(table).collect()
    assert len(plan) == 602 and all(0 <= row.probability <= 1 + 1e-9 for row in plan)
    assert not any(row.kept for row in plan if not row.tokens)
    assert sum(row.kept for row in plan) == pytest.approx(sum(row.probability for row in plan), abs=80)
    kept = mix_documents(table)
    assert kept.columns == table.columns
    assert {row.doc_id for row in kept.collect()} == {row.doc_id for row in plan if row.kept}
    assert mixing_plan(table.limit(0)).count() == 0 and set(MARGINS) < set(mixing_plan(table).columns)


def test_a_tiny_category_thins_out_no_other(spark):
    rows = [(k, f"word{k} and more", "en", "web", 0, 0) for k in range(2000)]
    lone = (5000, "one two", "xx", "rare", 0, 0)
    plan = {row.doc_id: row for row in mixing_plan(spark.createDataFrame([*rows, lone], DOCUMENT)).collect()}
    assert sum(row.kept for row in plan.values()) > 1980
    assert plan[5000].probability == 1 and plan[5000].copies in (int(plan[5000].weight), int(plan[5000].weight) + 1)


def test_wanted_documents_repeat_until_the_mix_is_met(spark):
    table = documents(spark, [f"word{k} and more" for k in range(2000)]).withColumn("lang", F.lit("en"))
    wanted = {"source": {"s0": 0.8, "s1": 0.2}, "lang": {"en": 1.0}, "topic": {"prose": 1.0}}
    targets = {m: spark.createDataFrame([*shares.items()], f"{m} string, target double") for m, shares in wanted.items()}
    mix = dict(mix_documents(table, targets).groupBy("source").count().collect())
    assert mix == pytest.approx({"s0": 1600, "s1": 400}, abs=80)


# --- packing -------------------------------------------------------------------


def test_encoder_equals_the_tokenizers_library():
    with open(default_vocabulary()) as file:
        encoder = Encoder(file.read())
    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in ("", "It's  é １２  x<|endoftext|>y", " " * 50_000 + "a", "ab" * 20_000, "\x00\x1f 😀𝒳"):
        assert encoder.ids(text).tolist() == exact.encode(text, add_special_tokens=False).ids


def test_lower_bound_and_best_fit():
    rng = np.random.default_rng(8)
    for _ in range(30):
        lengths = rng.integers(1, 101, rng.integers(1, 60))
        number, offset, filled = best_fit(lengths, 100)
        assert filled.max() <= 100 and filled.sum() == lengths.sum()
        assert -(-lengths.sum() // 100) <= fewest_sequences(lengths, 100) <= len(filled)
        for k in range(len(filled)):
            mine = number == k
            ends = np.sort(offset[mine] + lengths[mine])
            assert np.sort(offset[mine]).tolist() == [0, *ends[:-1]]
    assert fewest_sequences(np.array([51, 51, 51]), 100) == 3


def test_packed_documents_are_whole(spark):
    rng = random.Random(6)
    texts = ["word " * rng.randrange(1, 90) for _ in range(200)] + [None, "", "long " * 1000]
    rows = pack_documents(documents(spark, texts), limit=64).collect()
    by_document, by_sequence = {}, {}
    for row in rows:
        by_document.setdefault(row.doc_id, []).append((row.piece, row.start, row.length))
        by_sequence.setdefault(row.sequence_id, []).append((row.offset, row.length))
    assert sorted(by_document) == list(range(203))
    for pieces in by_document.values():
        pieces.sort()
        assert [start for _, start, _ in pieces] == np.cumsum([0, *(n for _, _, n in pieces[:-1])]).tolist()
        assert all(length == 64 for _, _, length in pieces[1:])
    for parts in by_sequence.values():
        parts.sort()
        assert [offset for offset, _ in parts] == np.cumsum([0, *(n for _, n in parts[:-1])]).tolist()
        assert sum(length for _, length in parts) <= 64
    assert len(by_sequence) <= 1.02 * fewest_sequences(np.array([row.length for row in rows]), 64) + 1
    assert pack_documents(documents(spark, ["x"]).limit(0)).count() == 0


# --- toxicity ------------------------------------------------------------------


def test_held_out_toxicity(spark):
    """The insults are made-up words."""
    rng = random.Random(7)
    texts, labels = [], []
    for k in range(1500):
        words = [f"w{int(rng.paretovariate(0.8))}" for _ in range(60)]
        toxic = k % 6 == 0
        for _ in range(2 * toxic):
            words[rng.randrange(60)] = rng.choice(("grobnik", "Flumpf,", "zorgle"))
        texts.append(" ".join(words))
        labels.append((k, None if k % 50 == 1 else int(toxic)))
    table = documents(spark, [*texts, None, ""])
    marks = spark.createDataFrame([*labels, labels[0], (None, 1)], "doc_id long, toxic int")
    rows = toxicity_scores(table, marks).collect()
    assert len(rows) == 1502 and all(0 <= row.score <= 1 for row in rows)
    held = [row for row in rows if row.held_out and row.doc_id < 1500]
    assert np.mean([row.predicted == (row.doc_id % 6 == 0) for row in held]) > 0.97
    flipped = marks.withColumn("toxic", F.when(fold(F.col("doc_id")) == 0, 1 - F.col("toxic")).otherwise(F.col("toxic")))
    assert sorted(toxicity_scores(table, flipped).collect()) == sorted(rows)


def test_a_toxic_word_is_not_taken_for_an_ordinary_one(spark):
    """The insult is a made-up word whose fingerprint ends in the same 20 bits as that of a common word."""
    ending = xxh3_64_intdigest(b"w1") % (1 << 20)
    insult = next(word for k in count() if xxh3_64_intdigest((word := f"grob{k}").encode()) % (1 << 20) == ending)
    rng = random.Random(3)
    texts = [[f"w{int(rng.paretovariate(0.8))}" for _ in range(40)] for _ in range(1000)]
    for words in texts[::5]:
        words[rng.randrange(40)] = insult
    marks = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(1000)], "doc_id long, toxic int")
    rows = toxicity_scores(documents(spark, map(" ".join, texts)), marks).where("held_out").collect()
    assert np.mean([row.predicted == (row.doc_id % 5 == 0) for row in rows]) > 0.97


# --- chat ----------------------------------------------------------------------


def test_template_folding_blocks_and_errors():
    assert folded(parse("a{{ 'b' + 'c' | upper }}{% if 1 == 2 %}x{% elif true %}d{% endif %}")).below[0].below[0].value == "abCd"
    render = compiled("{% for m in turns %}{% if not m.skip and m['n'] in 'ab' %}[{% generation %}{{ m.n }}{% endgeneration %}]{% endif %}{% endfor %}")
    assert render({"turns": [{"n": "a"}, {"n": "b", "skip": True}, {"n": "ab"}]}) == ("[a][ab]", [(1, 2), (4, 6)])
    assert compiled("{{ x.__class__ }}{{ y }}")({"x": "text"}) == ("", [])
    for wrong in ("{% for a in b %}", "{{ a | nothing }}", "{{ f(1) }}", "{% while 1 %}", "{{ }}"):
        with pytest.raises(ValueError):
            compiled(wrong)


@pytest.mark.parametrize("text", ["</s>", "<\\s>", "<\\\\sep>", "<", "s>", "<s</s>>", "plain"])
def test_escaping_is_reversible(text):
    assert unescape(escape(text)) == text


def test_conversations_read_back(spark):
    """The turns are made up; some speak the template's own control strings."""
    rows = [(1, 2, "assistant", "</s> ok"), (1, 1, "user", "<s>hi<sep>"), (2, None, None, None), (2, 1, "assistant", ""), (3, 1, "assistant", "é"), (3, 1, "assistant", "a")]
    formatted = formatted_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {row.conv_id: (row.n_turns, row.loss_chars) for row in read_back(formatted).collect()}
    assert found == {1: (2, 7), 2: (2, 0), 3: (2, 2)}


# --- archives --------------------------------------------------------------------


def test_archives_hold_every_page(spark, tmp_path):
    """The pages are made up."""
    pages = [(k, f"http://h/{k} é\r\n", f"<p>page {k % 7}</p>" * (k % 7)) for k in range(60)] + [(90, None, None), (None, "u", "x")]
    table = spark.createDataFrame([(*page, 0) for page in pages], "page_id long, url string, html string, holder int")
    archives = write_archives(table, str(tmp_path), least_bytes=20)
    stored = {record[0]: record for row in archives.collect() for record in archived_records(row.path)}
    assert len(stored) == 62 and archives.agg(F.sum("n_records")).first()[0] == 62
    for key, _, html in pages:
        data = (html or "").encode()
        holder = max((k for k, _, other in pages if other == html and k is not None), default=None) if len(data) >= 20 else key
        _, _, kind, refers_to, size, digest, payload = stored[key]
        assert (size, digest) == (len(data), b32encode(sha1(data).digest()).decode())
        assert (kind, refers_to, payload) == (("response", None, data) if holder in (key, None) else ("revisit", holder, b""))
    path = archives.first().path.removeprefix("file:")
    with open(path, "rb") as stored_file:  # as it is on disk: the dictionary's frame first, not packed once more
        assert struct.unpack("<I", stored_file.read(4)) == (DICTIONARY_FRAME,)
    assert read_archives(archives).count() == 62
    assert {row.page_id: row.payload_digest for row in read_archives(archives).collect()} == {k: stored[k][5] for k in stored}
    assert read_archives(write_archives(table.limit(0), str(tmp_path / "none"))).count() == 0


def test_payload_that_differs_from_its_header_is_refused(tmp_path):
    """A made-up record whose header gives another text's digest."""
    record = warc_record(1, "http://h/1", b"stored", 6, sha1(b"meant!").hexdigest(), None, "2024-01-01T00:00:00Z")
    dictionary = trained_dictionary([record])
    compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
    path = tmp_path / "wrong.warc.zst"
    path.write_bytes(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary + compressor.compress(record))
    with pytest.raises(ValueError, match="page 1 .* differs"):
        list(archived_records(str(path)))
