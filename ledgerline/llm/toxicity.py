"""Toxicity scores from two class-conditional Kneser-Ney language models.

A Kneser-Ney model judges a word by how many different words it follows, not
by how often it occurs. One such model is counted on toxic, one on ordinary
labelled texts. Both take a discount from their own counts and fill it up from
counts over both classes, so an expression rare in one class is judged by the
shared ones. A text is scored by the difference of its log-likelihoods per
word, over the whole text and over its most toxic stretches, and weights
fitted on texts the models did not see turn that into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ledgerline.llm.staging import staged
from ledgerline.llm.words import MAX_REMEMBERED, WordFingerprints

#: Words that follow no more than this many different words in a class count as unseen there.
DISCOUNT = 2.0
#: Weight of the shared counts beside a class's own, as a share of the latter's total.
SHARED_WEIGHT = 0.2
#: Lengths of the stretches of words whose highest log-ratio is looked at.
STRETCHES = (1, 3)
FOLDS = 5
HELD_OUT_FOLD = 0
CALIBRATION_FOLD = 1
#: At most this many labelled texts are learned from, chosen by a hash of their ids before any text is read.
LEARNED_TEXTS = 50_000
#: Stands before the first word of a text.
START = np.uint64(1)
# A-Z to lower case; ASCII punctuation, which may cling to a word, to spaces.
PLAIN = bytes(
    32 if chr(b) in "!\"#$%&()*+,./:;<=>?@[\\]^_`{|}~" else b + 32 if 65 <= b <= 90 else b for b in range(256)
)


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(PLAIN).split()


class ToxicityModel(NamedTuple):
    """Log-likelihood of words under the toxic model less that under the ordinary one."""

    #: Sorted fingerprints of the words that differ from an unseen one, and their log-ratios.
    words: np.ndarray
    ratios: np.ndarray
    unseen: float


class WordRatios(dict):
    """Log-ratio of each word, remembered for the words seen most recently."""

    def __init__(self, model: ToxicityModel):
        self.model = model

    def __missing__(self, word: bytes) -> float:
        if len(self) >= MAX_REMEMBERED:
            self.clear()
        words, ratios, unseen = self.model
        fingerprint = np.uint64(xxh3_64_intdigest(word))
        place = np.searchsorted(words, fingerprint)
        self[word] = value = float(ratios[place]) if place < len(words) and words[place] == fingerprint else unseen
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.float64, len(words))


def text_features(ratios: np.ndarray) -> list[float]:
    """Log-ratio per word over a whole text and over its most toxic stretches; zeros for no words."""
    if not len(ratios):
        return [0.0] * (1 + len(STRETCHES))
    sums = np.cumsum(np.concatenate([[0.0], ratios]))
    widths = [min(width, len(ratios)) for width in STRETCHES]
    return [sums[-1] / len(ratios), *(float((sums[w:] - sums[:-w]).max()) / w for w in widths)]


def _word_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The different (word before, word) pairs of each batch and class."""
    fingerprints = WordFingerprints()
    for batch in batches:
        for toxic, rows in batch.groupby("toxic"):
            texts = [fingerprints.of(_words(text)) for text in rows.text]
            words = np.concatenate(texts)
            before = np.concatenate([np.concatenate([[START], text[:-1]]) if len(text) else text for text in texts])
            pairs = pd.DataFrame({"before": before.view(np.int64), "word": words.view(np.int64)})
            yield pairs.drop_duplicates().assign(toxic=toxic)


def preceding_words(labelled: DataFrame) -> DataFrame:
    """(word, ordinary, toxic): how many different words each word follows per class, from (text, toxic 0 or 1) rows."""
    pairs = labelled.mapInPandas(_word_pairs, "before long, word long, toxic long").distinct()
    return pairs.groupBy("word").agg(F.sum(1 - F.col("toxic")).alias("ordinary"), F.sum("toxic").alias("toxic"))


def toxicity_model(preceding: DataFrame) -> ToxicityModel:
    """The log-ratio of every word, from a table of how many different words each follows.

    Words that the discount takes away in both classes are all judged alike,
    as unseen ones are. Only the others, 12 bytes each, leave the table.
    """
    classes = ("ordinary", "toxic")
    sums = preceding.agg(
        F.count("*"), *(F.sum(c) for c in classes), *(F.sum(F.least(c, F.lit(DISCOUNT))) for c in classes)
    ).first()
    n_words, *sums = (float(value or 0) for value in sums)
    totals, taken = np.maximum(sums[:2], 1), np.array(sums[2:])
    extra = SHARED_WEIGHT * totals
    told = preceding.where((F.col("ordinary") > DISCOUNT) | (F.col("toxic") > DISCOUNT)).toArrow()
    words = told["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    counts = np.column_stack([told[c].to_numpy() for c in classes])[order]
    # One more word stands for all unseen ones.
    shared = (counts.sum(axis=1) + 1) / (sum(sums[:2]) + n_words + 1)
    chance = np.maximum(counts - DISCOUNT, 0) + (taken + extra) * shared[:, None]
    scale = np.log(totals + extra)
    ratios = np.log(chance[:, 1] / chance[:, 0]) - (scale[1] - scale[0])
    unseen = np.log((taken + extra)[1] / (taken + extra)[0]) - (scale[1] - scale[0])
    return ToxicityModel(words[order], ratios.astype(np.float32), float(unseen))


def fitted_weights(features: np.ndarray, toxic: np.ndarray, steps: int = 30) -> np.ndarray:
    """Logistic regression by Newton's method with a slight pull to zero; the last weight is the constant."""
    inputs = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(inputs.shape[1])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (toxic - chance) - 1e-2 * weights
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 1e-2 * np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, slope)
    return weights


def fold(doc_id: Column) -> Column:
    """Which of the folds a document belongs to, by a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS


def toxicity_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every document.

    Only labels outside the held-out fold are learned from, ``LEARNED_TEXTS`` of
    them at most; the model sees nothing of a document but its text. Null and empty texts get the score of
    a text without evidence. Documents without an id are scored but never
    learned from. Labels other than 0 and 1 are ignored; a document labelled
    twice counts by its larger label.
    """
    marked = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic"))
    marked = marked.where(fold(F.col("doc_id")) != HELD_OUT_FOLD)
    chosen = staged(marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LEARNED_TEXTS), "learned-labels")
    known = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    calibrating = fold(F.col("doc_id")) == CALIBRATION_FOLD
    counted = staged(preceding_words(known.where(~calibrating).select("text", "toxic")), "preceding-words")
    model = toxicity_model(counted)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<double>")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ratios = WordRatios(shared.value)
        for batch in batches:
            yield pd.Series([text_features(ratios.of(_words(text))) for text in batch])

    described = staged(documents.select("doc_id", features("text").alias("features")), "toxicity-features")
    sample = (
        described.join(F.broadcast(chosen), "doc_id")
        .where(calibrating)
        .select("doc_id", "features", "toxic")
        .orderBy("doc_id")
        .toPandas()
    )
    known_features = np.array(sample.features.to_list()).reshape(-1, 1 + len(STRETCHES))
    *weights, constant = map(float, fitted_weights(known_features, sample.toxic.to_numpy()))
    evidence = sum((F.col("features")[k] * weight for k, weight in enumerate(weights)), F.lit(constant))
    return (
        described.select("doc_id", (fold(F.col("doc_id")) == HELD_OUT_FOLD).alias("held_out"), (1 / (1 + F.exp(-evidence))).alias("score"))
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    )


def document_toxicity(spark: SparkSession, lake_folder: str) -> DataFrame:
    """Scores for the whole ``documents`` table, learned from ``labels``."""
    documents, labels = (spark.read.parquet(f"{lake_folder}/{name}.parquet") for name in ("documents", "labels"))
    return toxicity_scores(documents, labels)
