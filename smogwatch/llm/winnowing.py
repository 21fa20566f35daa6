"""Fingerprints of texts by winnowing.

Every gram of ``GRAM`` characters has a rolling hash, and each window of
``WINDOW`` neighbouring grams keeps its smallest one, the rightmost if several
are equal.  Two texts that share a passage of ``GRAM + WINDOW - 1`` characters
therefore keep the same gram of it, at the same place within the passage, which
their kept positions show.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from smogwatch.llm.repeats import gram_hashes

GRAM = 8  # characters of a gram, a power of two
WINDOW = 24  # neighbouring grams of which one is kept at least


def window_minima(values: np.ndarray, window: int) -> np.ndarray:
    """Smallest value of each run of ``window`` neighbours, or of all if there are fewer."""
    window, width = min(window, len(values)), 1
    while width < window:
        step = min(width, window - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


def winnow(text: str | None, gram: int = GRAM, window: int = WINDOW) -> tuple[str, np.ndarray]:
    """The kept hashes, eight hex digits each, in the order of their places, and those places.

    A text shorter than a gram counts as one gram; an empty or null text keeps none.
    """
    from xxhash import xxh32_intdigest

    if not text:
        return "", np.empty(0, np.int32)
    if len(text) < gram:
        return f"{xxh32_intdigest(text.encode()):08x}", np.zeros(1, np.int32)
    hashes = gram_hashes(np.frombuffer(text.encode("utf-32-le"), np.uint32), gram)
    # The lower half of a key falls with the place, so that ties go to the rightmost gram.
    last = np.uint64(0xFFFFFFFF)
    keys = (hashes & ~last) | (last - np.arange(len(hashes), dtype=np.uint64))
    smallest = window_minima(keys, window)
    kept = smallest[np.append(True, smallest[1:] != smallest[:-1])]
    return (kept >> np.uint64(32)).astype(">u4").tobytes().hex(), (last - (kept & last)).astype(np.int32)


def common_share(one: str, other: str) -> float:
    """Share of the kept grams that two fingerprints have in common, repeats included."""
    if one == other:
        return 1.0
    counts = []
    for marks in (one, other):
        counts.append(np.unique(np.frombuffer(bytes.fromhex(marks), ">u4"), return_counts=True))
    (a, n_a), (b, n_b) = counts
    _, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    return 2 * float(np.minimum(n_a[in_a], n_b[in_b]).sum()) * 8 / (len(one) + len(other))


def fingerprint_texts(docs: DataFrame, keys: list[str], text_column: str = "text",
                      compared: list[str] | None = None, block_rows: int = 250) -> DataFrame:
    """One row per input row: ``keys``, ``fingerprint``, ``positions`` (of its grams, in characters), ``others``.

    ``others`` has an entry for each of the ``compared`` text columns: its
    fingerprint and its likeness to the text, from 0 to 1.  Equal texts, empty
    ones too, have likeness 1; a null text is empty.
    """
    texts = [text_column, *(compared or [])]
    rows = docs.select(*keys, *(F.col(name).alias(f"text {i}") for i, name in enumerate(texts)))
    schema = StructType([*rows.schema.fields[:len(keys)], *StructType.fromDDL(
        "fingerprint string, positions array<int>, others array<struct<fingerprint: string, likeness: double>>")])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A batch of long texts is large; only a few of them are unpacked at a time.
            for start in range(0, batch.num_rows, block_rows):
                block = batch.slice(start, block_rows)
                first, *others = ([winnow(text.as_py()) for text in column] for column in block.columns[len(keys):])
                pairs = [[{"fingerprint": marks, "likeness": common_share(own, marks)} for marks, _ in found]
                         for (own, _), *found in zip(first, *others)]
                yield pa.RecordBatch.from_arrays(
                    [*block.columns[:len(keys)], pa.array([marks for marks, _ in first]),
                     pa.array([places for _, places in first], pa.list_(pa.int32())),
                     pa.array(pairs, pa.list_(pa.struct([("fingerprint", pa.string()), ("likeness", pa.float64())])))],
                    schema.names)

    return rows.mapInArrow(mark, schema)
