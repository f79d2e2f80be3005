"""Document pipeline for a training corpus, from raw documents to packed sequences.

Every stage takes (spark, docs, tables folder) and works on all documents the
stage before it kept. ``run`` writes each stage's result and reads it again,
so a lost executor never sends the work back to the start.

Stages that read texts in Python set a limit in bytes on the batches they come
in, unless the session has its own. It stays set, as a stage's result is only
computed when it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.mixing import mix_documents
from ledgerline.llm.packing import pack_documents
from ledgerline.llm.personal_data import mask_personal_data
from ledgerline.llm.repetition import drop_repetitive
from ledgerline.llm.shingle_join import keep_one_per_component
from ledgerline.llm.staging import staged

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def _texts_in_small_batches(spark: SparkSession) -> None:
    """Batches limited by rows alone grow with the texts, and each is held several times by executor and worker."""
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, "4m")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are too short or repeat themselves."""
    _texts_in_small_batches(spark)
    return drop_repetitive(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    _texts_in_small_batches(spark)
    return keep_one_per_component(docs)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask e-mail and IP addresses, card and phone numbers."""
    _texts_in_small_batches(spark)
    return mask_personal_data(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that sources, languages and topics meet their target shares."""
    return mix_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's pieces in fixed-length training sequences."""
    _texts_in_small_batches(spark)
    return pack_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("personal_data", personal_data),
    ("source_mix", source_mix),
    ("packed_sequences", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
