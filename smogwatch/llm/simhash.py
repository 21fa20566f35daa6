"""Near-duplicate texts by SimHash fingerprints and pivot distance tables.

Two fingerprints at most k bits apart agree on at least b - k of b blocks of
bits, so fingerprints meet in a bucket for every choice of that many blocks.
In a bucket, a table holds the Hamming distance of every fingerprint to many
reference fingerprints.  Distances to one reference differ by no more than the
fingerprints themselves do, so pairs with a larger difference in any column are
discarded; the rest are compared bit by bit.  Equal fingerprints are handled as
one, and a bucket's links are reduced to a spanning forest before they leave
the task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogwatch.llm.components import connected_components
from smogwatch.llm.tables import deal_parts, keyed_schema, materialize, read_corpus, row_key, whole_groups

SEED = 42
PIVOTS = np.random.default_rng(SEED).integers(0, 1 << 64, 16, dtype=np.uint64)


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles: a bit is set if it is in over half of their hashes.

    A-Z count as a-z, words end at ASCII white space, repeats count, a text
    with fewer words is one shingle, and one without words gives 0.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = [0, *ends[:-1].tolist()]
    n_words = min(shingle_words, len(words))
    hashes = np.array([xxh64_intdigest(joined[start:end], SEED) for start, end
                       in zip(starts, (ends[n_words - 1:] - 1).tolist())], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """One row per input row: its id and ``fingerprint``, as a signed 64-bit number."""
    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({id_column: batch[id_column], "fingerprint": [
                fingerprint(text, shingle_words) for text in batch[text_column]]})

    return docs.select(id_column, text_column).mapInPandas(
        compute, keyed_schema(docs, id_column, "fingerprint long"))


def spanning_links(n: int, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A forest with the same components as the links ``left``-``right`` between ``n`` nodes."""
    root = np.arange(n)
    while True:
        smaller = np.minimum(root[left], root[right])
        before = root.copy()
        for side in (root[left], root[right], left, right):
            np.minimum.at(root, side, smaller)
        root = root[root]
        if (root == before).all():
            child = np.flatnonzero(root != np.arange(n))
            return child, root[child]


def bucket_links(bucket: np.ndarray, values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between close values of a bucket; ``bucket`` is ascending.

    Rows are compared with the row ``shift`` places on, for all buckets at once.
    """
    table = np.bitwise_count(values[:, None] ^ PIVOTS).astype(np.int8)
    lefts, rights, held = [], [], 0
    left = np.arange(len(values))
    shift = 1
    while True:
        left = left[:np.searchsorted(left, len(values) - shift)]
        left = left[bucket[left] == bucket[left + shift]]
        if not len(left):
            break
        close = left
        for distances in table.T:
            close = close[np.abs(distances[close] - distances[close + shift]) <= max_bits]
        close = close[np.bitwise_count(values[close] ^ values[close + shift]) <= max_bits]
        lefts.append(close)
        rights.append(close + shift)
        held += len(close)
        if held > 4 * len(values) + 1_000_000:
            child, parent = spanning_links(len(values), np.concatenate(lefts), np.concatenate(rights))
            lefts, rights, held = [child], [parent], len(child)
        shift += 1
    if not held:
        return np.empty(0, int), np.empty(0, int)
    return spanning_links(len(values), np.concatenate(lefts), np.concatenate(rights))


def close_fingerprints(values: DataFrame, max_bits: int, blocks: int | None = None,
                       bucket_rows: int = 20_000) -> DataFrame:
    """Links (node, other) that connect all distinct ``fingerprint`` values within ``max_bits``.

    ``blocks`` (two more than ``max_bits`` unless given) sets how the bits are
    cut.  A bucket of more than ``bucket_rows`` is dealt into parts, and every
    two parts meet in a task of their own.
    """
    blocks = blocks or max_bits + 2
    bounds = [64 * i // blocks for i in range(blocks + 1)]
    masks = [(1 << end) - (1 << start) for start, end in zip(bounds, bounds[1:])]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    choices = [signed(sum(chosen)) for chosen in combinations(masks, blocks - max_bits)]
    keys = values.select("fingerprint", F.explode(F.array(*(
        F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bits"))
        for i, mask in enumerate(choices)))).alias("bucket")).select("bucket.*", "fingerprint")

    dealt = deal_parts(keys, ["choice", "bits"], "fingerprint", bucket_rows)
    group = ["choice", "bits", "low", "high"]

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in whole_groups(batches, group):
            number = (batch[group] != batch[group].shift()).any(axis=1).cumsum().to_numpy()
            value = batch["fingerprint"].to_numpy()
            left, right = bucket_links(number, value.astype(np.uint64), max_bits)
            yield pd.DataFrame({"node": value[left], "other": value[right]})

    return (dealt.repartition(*group).sortWithinPartitions(*group)
            .mapInPandas(link, "node long, other long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: its id, ``fingerprint`` and ``component_id``.

    Rows belong together if a chain of fingerprints links them, each at most
    ``max_bits`` bits from the next; ``component_id`` is their smallest id.
    Texts without words (null ones too) all have fingerprint 0.  Repeated rows
    are kept; other columns are ignored.
    """
    marked = materialize(fingerprints(docs, shingle_words, id_column, text_column), "fingerprints")
    distinct = materialize(marked.groupBy("fingerprint").agg(F.min(id_column).alias("first_id")),
                           "distinct_fingerprints")
    components = connected_components(close_fingerprints(distinct, max_bits))
    members = distinct.join(components, distinct["fingerprint"] == components["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    firsts = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return marked.join(members.join(firsts, "component").select("fingerprint", "component_id"),
                       "fingerprint").select(id_column, "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, that of the smallest doc_id.

    Rows are told apart by id and text, so different texts that share an id, or
    have none, all stay; of rows that repeat both, one does.
    """
    keyed = docs.withColumn("row key", row_key())
    groups = near_duplicates(keyed, shingle_words, max_bits, "row key")
    dropped = groups.where("`row key` != component_id").select("row key").distinct()
    order = Window.partitionBy("row key").orderBy("row key")
    kept = keyed.join(dropped, "row key", "left_anti").withColumn("nth copy", F.row_number().over(order))
    return kept.where("`nth copy` = 1").select(*docs.columns)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 4-word shingles, at most 4 differing bits."""
    groups = near_duplicates(read_corpus(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")
