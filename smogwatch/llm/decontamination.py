"""Benchmark passages in training texts, exact or edited.

Word n-grams of the test items are joined with those of the texts.  Of each
item only the n-grams that are rarest in the corpus serve as seeds: so many
that a copy with replaced words still holds one of them.  A text that holds a
seed is aligned with the item around that place by Smith-Waterman on words,
which tolerates replaced, added and missing words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from smogwatch.llm.tables import materialize, read_corpus
from smogwatch.llm.words import words_of

MATCH, MISMATCH, GAP = 2, -1, -1
# The sieve has two to this power bits, 8 MB, whatever the size of the benchmark.
SIEVE_BITS = 26
BITMAP_BYTES = 4096  # of one bitmap of Spark's bitmap functions


def ngram_codes(words: np.ndarray, n: int) -> np.ndarray:
    """A number for each run of ``n`` word numbers."""
    code = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for i in range(n):
        code = code * np.uint64(0x9E3779B97F4A7C15) + words[i:len(code) + i].astype(np.uint64)
    return code


def alignment_scores(item: np.ndarray, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment of ``item`` with each row of ``passages``: its score and last column.

    The score is a share of what the whole item matched word by word would get.
    """
    slope = GAP * np.arange(passages.shape[1] + 1)
    row = np.zeros((len(passages), passages.shape[1] + 1), np.int32)
    best, end = np.zeros(len(passages), np.int32), np.zeros(len(passages), np.int64)
    for word in item:
        step = np.maximum(row + GAP, 0)
        step[:, 1:] = np.maximum(step[:, 1:], row[:, :-1] + np.where(passages == word, MATCH, MISMATCH))
        row = np.maximum.accumulate(step - slope, axis=1) + slope
        at = row.argmax(axis=1)
        score = row[np.arange(len(row)), at]
        end = np.where(score > best, at - 1, end)
        best = np.maximum(best, score)
    return best / (MATCH * len(item)), end


def text_ngrams(text: str | None, n: int, known: dict[bytes, int]) -> np.ndarray:
    """A number for each word n-gram of a text, the same in every task; ``known`` keeps those of words."""
    words = words_of(text)
    for word in set(words).difference(known):
        known[word] = xxhash.xxh3_64_intdigest(word)
    return ngram_codes(np.fromiter((known[word] for word in words), np.uint64, len(words)), n)


def item_ngrams(items: DataFrame, n: int) -> DataFrame:
    """Every n-gram of the items: item, its number of words, code and place."""
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            known: dict[bytes, int] = {}
            codes = [text_ngrams(text, n, known) for text in batch["text"]]
            sizes = [len(part) for part in codes]
            yield pd.DataFrame({
                "item": np.repeat(batch["item"].to_numpy(), sizes), "words": np.repeat(sizes, sizes) + n - 1,
                "code": np.concatenate([np.empty(0, np.uint64), *codes]).view(np.int64),
                "place": np.concatenate([np.empty(0, np.int64), *map(np.arange, sizes)])})

    return items.select("item", "text").mapInPandas(split, "item long, words long, code long, place long")


def sieve_of(ngrams: DataFrame) -> bytes:
    """A bit for each value of the first bits of a code, set if an n-gram has it."""
    slot = F.shiftrightunsigned("code", 64 - SIEVE_BITS) + 1
    bitmaps = ngrams.groupBy(F.bitmap_bucket_number(slot).alias("number")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    sieve = bytearray(2 ** (SIEVE_BITS - 3))
    for number, bits in bitmaps.collect():
        sieve[(number - 1) * BITMAP_BYTES:number * BITMAP_BYTES] = bits
    return bytes(sieve)


def ngrams_in_sieve(texts: DataFrame, sieve: bytes, n: int) -> DataFrame:
    """Places of the texts' n-grams that pass the sieve: row, code, place."""
    shared = texts.sparkSession.sparkContext.broadcast(sieve)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(shared.value, np.uint8)
        for batch in batches:
            known: dict[bytes, int] = {}
            codes, places = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
            for text in batch.column("text"):
                found = text_ngrams(text.as_py(), n, known)
                slot = found >> np.uint64(64 - SIEVE_BITS)
                passed = bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1
                places.append(np.flatnonzero(passed))
                codes.append(found[places[-1]])
            rows = np.repeat(batch.column("row").to_numpy(), [len(part) for part in places[1:]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows), pa.array(np.concatenate(codes).view(np.int64)), pa.array(np.concatenate(places))],
                ["row", "code", "place"])

    return texts.select("row", "text").mapInArrow(find, "row long, code long, place long")


def slack_of(words: Column) -> Column:
    """Starts of an item that lie in one stretch of so many words share an alignment."""
    return F.greatest(F.lit(4), F.floor(words / 3))


def rarest_seeds(ngrams: DataFrame, hits: DataFrame, n: int, threshold: float) -> DataFrame:
    """The n-grams of each item that the corpus holds least often, as many as a copy can't all lack.

    At ``threshold``, a copy may have replaced or lost a share of the item's
    words, each of which takes ``n`` n-grams at most.  Some m remain, and one
    of them is among all but the m - 1 most frequent.
    """
    lost = F.floor(F.lit(MATCH * (1 - threshold) / (MATCH - MISMATCH)) * F.col("words"))
    all_of_item = F.col("words") - n + 1
    left = F.greatest(F.lit(1), all_of_item - n * lost)
    times = hits.groupBy("code").agg(F.count("*").alias("times"))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.coalesce("times", F.lit(0)), "place"))
    return ngrams.join(times, "code", "left").withColumn("rank", rank).where(F.col("rank") <= all_of_item - left + 1)


def matches(texts: list[str | None], items: list[list[dict]], threshold: float) -> Iterator[tuple]:
    """(text, item_id, score, last word) of every alignment of a text with its ``items`` that scores enough."""
    contents = {item["item"]: (item["item_id"], words_of(item["text"])) for some in items for item in some}
    number: dict[bytes, int] = {}
    numbered_items = {item: np.array([number.setdefault(word, len(number)) for word in words])
                      for item, (_, words) in contents.items()}
    # Words that are in no item are all -1.
    numbered = [np.array([number.get(word, -1) for word in words_of(text)], np.int32) for text in texts]
    found = pd.DataFrame([(text, item["item"], start) for text, some in enumerate(items) for item in some
                          for start in item["starts"]], columns=["text", "item", "start"])
    for item, hits in found.groupby("item"):
        words = numbered_items[item]
        slack = max(4, len(words) // 3)
        width = len(words) + 3 * slack
        chunk_rows = max(1, 4_000_000 // width)
        for first in range(0, len(hits), chunk_rows):
            chunk = hits.iloc[first:first + chunk_rows]
            passages = np.full((len(chunk), width), -1, np.int32)
            for row, (text, start) in enumerate(zip(chunk["text"], chunk["start"] - slack)):
                part = numbered[text][max(0, start):max(0, start + width)]
                passages[row, max(0, -start):max(0, -start) + len(part)] = part
            score, end = alignment_scores(words, passages)
            for row in np.flatnonzero(score >= threshold):
                yield (chunk["text"].iat[row], contents[item][0], float(score[row]),
                       int(chunk["start"].iat[row] - slack + end[row]))


def find_contamination(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.6,
                       seed_words: int = 3) -> DataFrame:
    """Texts that hold a test item: doc_id, item_id, ``score`` and ``last_word`` of the best place.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  ``score`` is
    1 for an exact copy of all of the item's words and falls with every edit.
    A copy must share ``seed_words`` words in a row with the item, so shorter
    items match nothing.  Copies with replaced or missing words are always
    found; one with added words after nearly every second word may be missed.
    Null texts count as empty, repeated rows give one result, and other columns
    are ignored.
    """
    # Rows that share a number are only aligned with each other's items too.
    texts = docs.select("doc_id", "text").withColumn("row", F.xxhash64("doc_id", "text"))
    items = materialize(benchmark.select("item_id", "text").distinct().withColumn(
        "item", F.monotonically_increasing_id()), "benchmark_items")
    ngrams = materialize(item_ngrams(items, seed_words), "benchmark_ngrams")
    hits = materialize(ngrams_in_sieve(texts, sieve_of(ngrams), seed_words), "benchmark_hits")

    seeds = rarest_seeds(ngrams, hits, seed_words, threshold).select(
        "code", "item", slack_of(F.col("words")).alias("slack"), F.col("place").alias("item_place"))
    start = F.floor((F.col("place") - F.col("item_place")) / F.col("slack")) * F.col("slack")
    met = hits.join(seeds, "code").groupBy("row", "item").agg(F.collect_set(start).alias("starts"))
    candidates = materialize(met.join(items, "item").groupBy("row").agg(
        F.collect_list(F.struct("item", "item_id", "text", "starts")).alias("items")), "benchmark_candidates")
    schema = StructType([docs.schema["doc_id"], benchmark.schema["item_id"],
                         *StructType.fromDDL("score double, last_word long").fields])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(matches(batch.column("text").to_pylist(), batch.column("items").to_pylist(), threshold))
            if found:
                text, item_id, score, last_word = zip(*found)
                kind = batch.schema.field("items").type.value_type.field("item_id").type
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(text)), pa.array(item_id, kind), pa.array(score),
                     pa.array(last_word, pa.int64())], schema.names)

    best = F.max(F.struct("score", "last_word")).alias("best")
    return texts.join(candidates, "row").select("doc_id", "text", "items").mapInArrow(align, schema).groupBy(
        "doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the item and the alignment's score."""
    return find_contamination(read_corpus(spark, tables_dir, "documents"),
                              read_corpus(spark, tables_dir, "benchmark"))
