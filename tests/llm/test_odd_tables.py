"""Every operator and pipeline stage on empty tables, null rows and extra columns named like its own."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerline.llm.chat_template import formatted_conversations, read_back
from ledgerline.llm.mixing import mixing_plan
from ledgerline.llm.packing import pack_documents
from ledgerline.llm.personal_data import personal_data_in
from ledgerline.llm.repeated_passages import remove_repeated_passages
from ledgerline.llm.repetition import document_quality
from ledgerline.llm.shingle_join import jaccard_components
from ledgerline.llm.toxicity import toxicity_scores
from ledgerline.llm.vector_links import vector_components
from ledgerline.llm.web_archive import read_archives, write_archives

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"
#: Names that the operators use for columns of their own.
EXTRA = (
    "a b id key node component component_id kept n_words n_shingles set_key shingle profile spans found masked document"
    " tokens topic weight factor share probability draw piece start length offset sequence_id settled features toxic"
    " score place trigger phrase doc_key block low high vector links size turns formatted path holder sha1 part.name"
).split()


def crowded(table):
    """The table with an extra column for each of those names."""
    return table.select("*", *(F.lit(k).alias(name) for k, name in enumerate(EXTRA)))


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up texts: two plain ones, a copy, a repeated row, odd ones and a row of nulls."""
    plain = [" ".join(f"{stem}{k * k % 997}" for k in range(300)) for stem in "xy"]
    texts = [plain[0], plain[1], plain[0], "", None, " \n", "one two"]
    rows = [(k, text, "en", "web", None if text is None else len(text)) for k, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[1], (None,) * 5, (None, plain[1], None, None, len(plain[1]))], DOCUMENT)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages(spark, documents, name, stage):
    table = crowded(documents)
    kept = stage(spark, table, "")
    rows = kept.collect()
    assert stage(spark, table.limit(0), "").collect() == []
    if name == "packed_sequences":
        assert len(rows) == table.count()
        return
    assert kept.columns == table.columns
    whole = {tuple(row) for row in table.collect()}
    assert rows and {tuple(row) for row in rows} <= whole


@pytest.mark.parametrize("name", ["quality_rules", "near_duplicates", "personal_data", "packed_sequences"])
def test_stages_limit_the_bytes_of_a_batch(spark, documents, name):
    def sizes(batches):
        for batch in batches:
            yield pd.DataFrame({"size": [batch.text.str.len().sum()]})

    long_texts = spark.range(0, 2000, 1, 1).select(F.repeat(F.lit("long text "), 1000).alias("text"))
    spark.conf.unset(corpus_pipeline.BATCH_BYTES)
    try:
        dict(corpus_pipeline.STAGES)[name](spark, documents, "")
        found = [row.size for row in long_texts.mapInPandas(sizes, "size long").collect()]
        assert sum(found) == 20_000_000 and max(found) < 5_000_000
        spark.conf.set(corpus_pipeline.BATCH_BYTES, "1m")
        dict(corpus_pipeline.STAGES)[name](spark, documents, "")
        assert spark.conf.get(corpus_pipeline.BATCH_BYTES) == "1m"
    finally:
        spark.conf.unset(corpus_pipeline.BATCH_BYTES)


@pytest.mark.parametrize(
    "operator",
    [document_quality, jaccard_components, personal_data_in, mixing_plan, pack_documents, remove_repeated_passages],
)
def test_document_operators_return_every_row(documents, operator):
    plain, extra = operator(documents), operator(crowded(documents))
    assert plain.columns == extra.columns
    found = [sorted(row.doc_id if row.doc_id is not None else -1 for row in rows.collect()) for rows in (plain, extra)]
    assert found[0] == found[1] == sorted([-1, -1, 0, 1, 1, 2, 3, 4, 5, 6])
    assert operator(crowded(documents).limit(0)).collect() == []


def test_toxicity_without_labels_or_documents(spark, documents):
    labels = spark.createDataFrame([(None, None), (0, None), (1, 7)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        rows = toxicity_scores(crowded(documents), known.withColumn("text", F.lit("x"))).collect()
        assert len(rows) == documents.count() and all(0 <= row.score <= 1 for row in rows)
    assert toxicity_scores(documents.limit(0), labels).collect() == []


def test_vectors(spark):
    rows = [(1, [1.0, 2.0]), (2, [1.0, 2.1]), (2, [1.0, 2.1]), (None, None)]
    table = crowded(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = sorted((row.vec_id, row.component_id) for row in vector_components(table).collect() if row.vec_id)
    assert found == [(1, 1), (2, 1), (2, 1)]
    assert vector_components(table.limit(0)).collect() == []


def test_conversations(spark):
    """The turns are made up."""
    rows = [(1, 1, "user", "hi"), (1, 2, "assistant", "ho"), (None, None, None, None)]
    table = crowded(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {row.conv_id: (row.n_turns, row.loss_chars) for row in read_back(formatted_conversations(table)).collect()}
    assert found == {1: (2, 2), None: (1, 0)}
    assert read_back(formatted_conversations(table.limit(0))).collect() == []


def test_pages(spark, tmp_path):
    """The pages are made up."""
    table = crowded(spark.createDataFrame([(1, "u", "x"), (1, "u", "x"), (None, None, None)], "page_id long, url string, html string"))
    assert sorted(row.payload_bytes for row in read_archives(write_archives(table, str(tmp_path))).collect()) == [0, 1, 1]
