"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios.

Texts are read as lower-cased UTF-8 with a space on either side.  A feature is
the presence of a hashed n-gram of 3 to 6 bytes.  Features that toxic texts
hold clearly more often than expected are kept, scaled by the log ratio of
their smoothed counts in toxic and clean texts, and weighted by a logistic
regression.  The fit uses a bounded sample of labelled rows; its counts are
summed in Spark and only the kept features reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogwatch.llm.tables import keyed_schema, materialize, read_corpus

FEATURE_BITS = 20
ORDERS = (3, 4, 5, 6)
MIN_SURPRISE = 3.0  # standard deviations above the expected count in toxic texts


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the kept features (``features`` ascending) and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scorer(self) -> Callable[[str | None], float]:
        """A function that gives the score of a text, from 0 to 1."""
        table = np.zeros(1 << FEATURE_BITS)
        table[self.features] = self.weights
        return lambda text: 1 / (1 + np.exp(-table[kept_features(text, table)].sum() - self.bias))


def ngram_features(text: str | None) -> Iterator[np.ndarray]:
    """Hashed n-grams of a text, one array per order, repeats included."""
    codes = np.frombuffer(b" " + (text or "").encode().lower() + b" ", np.uint8).astype(np.uint64)
    rolling = codes
    for order in range(2, max(ORDERS) + 1):
        if len(codes) < order:
            return
        rolling = rolling[:-1] * np.uint64(0x100000001B3) + codes[order - 1:]
        if order in ORDERS:
            mixed = rolling * np.uint64(0x9E3779B97F4A7C15)
            yield (mixed >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def kept_features(text: str | None, table: np.ndarray) -> np.ndarray:
    """Distinct features of a text that ``table`` marks with a value other than zero."""
    found = [grams[table[grams] != 0] for grams in ngram_features(text)]
    return np.unique(np.concatenate(found)) if found else np.empty(0, np.int64)


def _feature_counts(sample: DataFrame) -> DataFrame:
    """Texts of each class that hold each feature: (feature, toxic, clean)."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = np.zeros((2, 1 << FEATURE_BITS), np.int64)
            for text, toxic in zip(batch["text"], batch["toxic"]):
                present = np.zeros(1 << FEATURE_BITS, bool)
                for grams in ngram_features(text):
                    present[grams] = True
                counts[int(toxic)] += present
            features = np.flatnonzero(counts.any(axis=0))
            yield pd.DataFrame({"feature": features, "toxic": counts[1, features],
                                "clean": counts[0, features]})

    partial = sample.mapInPandas(count, "feature long, toxic long, clean long")
    return partial.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _feature_rows(sample: DataFrame, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which text holds which of the ``kept`` features (text and feature numbers), and the labels."""
    def present(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = np.zeros(1 << FEATURE_BITS, bool)
        table[kept] = True
        for batch in batches:
            found = [np.searchsorted(kept, kept_features(text, table)).astype(np.int32) for text in batch["text"]]
            yield pd.DataFrame({"toxic": batch["toxic"], "size": [len(row) for row in found],
                                "found": [row.tobytes() for row in found]})

    rows = sample.mapInPandas(present, "toxic int, size int, found binary").toPandas()
    return (np.repeat(np.arange(len(rows), dtype=np.int32), rows["size"]),
            np.frombuffer(b"".join(rows["found"]), np.int32), rows["toxic"].to_numpy())


def _logistic_fit(rows: np.ndarray, columns: np.ndarray, toxic: np.ndarray, ratios: np.ndarray,
                  steps: int = 150, rate: float = 0.3) -> tuple[np.ndarray, float]:
    """Weights and bias of a ridge logistic regression on the sparse ratio-scaled features."""
    values = ratios[columns]
    # The rarer class counts for more, by the square root of the imbalance.
    importance = np.where(toxic == 1, np.sqrt((toxic == 0).sum() / toxic.sum()), 1.0)
    importance /= importance.sum()
    weights, bias = np.zeros(len(ratios)), 0.0
    squares, bias_squares = np.full(len(ratios), 1e-10), 1e-10
    for _ in range(steps):
        margin = np.bincount(rows, weights[columns] * values, len(toxic)) + bias
        error = (1 / (1 + np.exp(-margin)) - toxic) * importance
        slope = np.bincount(columns, values * error[rows], len(ratios)) + weights / len(toxic)
        squares += slope**2
        bias_squares += error.sum() ** 2
        weights -= rate * slope / np.sqrt(squares)
        bias -= rate * error.sum() / np.sqrt(bias_squares)
    return weights, float(bias)


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 10_000,
                 id_column: str = "doc_id", text_column: str = "text",
                 label_column: str = "toxic") -> ToxicityModel:
    """Fit on at most ``sample_rows`` labelled rows, chosen by a hash of their ids.

    Rows without a label are ignored; a null text counts as empty.  Where the
    sample lacks one of the classes, every text later gets the same score: 0
    without toxic rows, 1 without clean ones.
    """
    chosen = (labels.where(F.col(label_column).isin(0, 1))
              .select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("toxic"))
              .orderBy(F.xxhash64("id"), "id", "toxic").limit(sample_rows))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    # The sample's size is bounded, so each task can hold its ids.
    sample = materialize(texts.join(F.broadcast(chosen), "id").select("text", "toxic"),
                         "toxicity_sample")
    n_toxic, n_rows = sample.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    if n_toxic in (0, n_rows):
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), 40.0 if n_toxic else -40.0)

    expected = (F.col("toxic") + F.col("clean")) * (n_toxic / n_rows)
    features = (_feature_counts(sample)
                .where((F.col("toxic") - expected) / F.sqrt(expected + 0.5) >= MIN_SURPRISE)
                .orderBy("feature").toPandas())
    ratios = (np.log((features["toxic"] + 1) / (n_toxic + 2))
              - np.log((features["clean"] + 1) / (n_rows - n_toxic + 2))).to_numpy()
    kept = features["feature"].to_numpy()

    weights, bias = _logistic_fit(*_feature_rows(sample, kept), ratios)
    return ToxicityModel(kept, weights * ratios, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """One row per input row: its id and ``score`` from 0 to 1, higher for toxic texts.

    Whole texts are read.  Null and empty texts get the score of a text with
    no kept feature; columns other than the id and the text are ignored.
    """
    schema = keyed_schema(docs, id_column, "score double")

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = model.scorer()
        for batch in batches:
            yield pd.DataFrame({id_column: batch[id_column], "score": [
                float(scorer(text)) for text in batch[text_column]]})

    return docs.select(id_column, text_column).mapInPandas(score, schema)


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` whose texts score below ``threshold``, whatever their ids; nothing is shuffled."""
    place = docs.columns.index(text_column)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = model.scorer()
        for batch in batches:
            yield batch.filter(pa.array([bool(scorer(text.as_py()) < threshold) for text in batch.column(place)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def is_held_out(id_column: str = "doc_id"):
    """Rows kept from training, so that accuracy can be measured on them."""
    return F.crc32(F.col(id_column).cast("string")) % 3 == 1


def document_toxicity(spark: SparkSession, tables_dir: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document, learned from the labelled rows that are not held out."""
    docs = read_corpus(spark, tables_dir, "documents")
    labels = read_corpus(spark, tables_dir, "labels")
    scores = score_toxicity(docs, fit_toxicity(docs, labels.where(~is_held_out())))
    return scores.select(
        "doc_id", F.coalesce(is_held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
