"""Words that repeat with a period, as in stuck generators, menus and refrains.

A run is a stretch of words with smallest period q that cannot be extended
without breaking the period.  Every run of two periods or more holds a Lyndon
word of length q, the longest one at its start under the alphabet's order or
under the reversed one.  Those words follow from the order of the suffixes; each
is extended to the right by the suffix tree of the words and to the left by the
tree of the reversed words.

Words of a run of four periods stand in triples that occur three times at least,
so only stretches of such triples need trees.  This leaves out no run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogwatch.llm.repeats import utf8
from smogwatch.llm.suffix_tree import SuffixTree
from smogwatch.llm.tables import keyed_schema

LEAST_WORDS = 6  # shortest run, in words
LEAST_PERIODS = 4  # and in periods


def next_lower(values: np.ndarray) -> np.ndarray:
    """For each place the next one with a smaller value; the length where there is none."""
    found, waiting = [len(values)] * len(values), []
    for place, value in enumerate(values.tolist()):
        while waiting and waiting[-1][1] > value:
            found[waiting.pop()[0]] = place
        waiting.append((place, value))
    return np.array(found)


def runs_of(symbols: np.ndarray) -> np.ndarray:
    """All runs of a sequence (integers from 1 on) as rows of start, length and period, in that order."""
    size = len(symbols)
    tree = SuffixTree(symbols.tolist())
    rank = tree.rank[:size]
    begin = np.tile(np.arange(size), 2)
    after = np.concatenate([next_lower(rank), next_lower(-rank)])
    period = after - begin
    fits = (after < size) & (period * LEAST_PERIODS <= size)
    begin, after, period = begin[fits], after[fits], period[fits]
    right = tree.common(begin, after)
    # The first such word of a run starts within one period of the run's start.
    fits = right >= (LEAST_PERIODS - 2) * period
    begin, after, period, right = begin[fits], after[fits], period[fits], right[fits]
    if not len(begin):
        return np.empty((0, 3), np.int64)
    del tree
    left = SuffixTree(symbols[::-1].tolist()).common(size - begin, size - after)
    length = left + period + right
    runs = np.column_stack([begin - left, length, period])
    runs = runs[length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)]
    return np.unique(runs, axis=0)


def periodic_stretches(words: list[bytes]) -> Iterator[tuple[int, int]]:
    """First word and end of each stretch that can hold a run."""
    # Equal triples have equal codes; a clash could only add stretches.
    code = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    code = (code[:-2] * np.uint64(0x9E3779B97F4A7C15) + code[1:-1]) * np.uint64(0xD6E8FEB86659FD93) + code[2:]
    waiting = [(0, len(words))]
    while waiting:
        low, high = waiting.pop()
        if high - low < LEAST_WORDS:
            continue
        part = code[low:high - 2]
        ordered = np.sort(part)
        frequent = ordered[LEAST_PERIODS - 2:] == ordered[:2 - LEAST_PERIODS]
        if not frequent.any():
            continue
        fits = np.isin(part, ordered[:2 - LEAST_PERIODS][frequent])
        if fits.all():
            yield low, high
            continue
        # A triple must be frequent within its own stretch, so each one is looked at again.
        change = np.diff(np.concatenate([[False], fits, [False]]).astype(np.int8))
        waiting += zip((np.flatnonzero(change > 0) + low).tolist(), (np.flatnonzero(change < 0) + low + 2).tolist())


def find_runs(words: list[bytes]) -> np.ndarray:
    """The runs of a text's words, by start, then period: rows of start, length and period."""
    found = [np.empty((0, 3), np.int64)]
    for low, high in periodic_stretches(words) if len(words) >= LEAST_WORDS else ():
        number: dict[bytes, int] = {}
        symbols = [number.setdefault(word, len(number) + 1) for word in words[low:high]]
        found.append(runs_of(np.array(symbols)) + (low, 0, 0))
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words without those that a run repeats, joined by spaces."""
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [words[place] for place in np.flatnonzero(change[:-1].cumsum() == 0).tolist()]
    return b" ".join(words)


def periodic_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: its id, ``starts``, ``lengths`` and ``periods`` of its runs, and ``collapsed``.

    Runs have six words and four periods at least, and are sorted by start and
    period.  ``collapsed`` keeps the first period of each run only.  A null text
    is empty and has no words.  Repeated rows and null ids are kept; other
    columns are ignored, whatever their names.
    """
    schema = keyed_schema(
        docs, id_column, "starts array<long>, lengths array<long>, periods array<long>, collapsed string")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # Without an argument, bytes are split at the six ASCII characters of white space.
            words = [text.split() for text in batch["text"]]
            runs = [find_runs(row) for row in words]
            columns = {name: pd.Series([found[:, i] for found in runs], dtype=object)
                       for i, name in enumerate(("starts", "lengths", "periods"))}
            yield pd.DataFrame({id_column: batch["id"].to_numpy(), **columns,
                                "collapsed": [collapse(*row).decode() for row in zip(words, runs)]})

    return docs.select(F.col(id_column).alias("id"), utf8(text_column).alias("text")).mapInPandas(search, schema)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the run of most periods, and digests of all runs and the collapsed text.

    Of runs with equally many periods the one that starts first counts, then the one of the shortest period.
    """
    runs = periodic_runs(docs).withColumn("runs", F.arrays_zip("starts", "lengths", "periods"))
    # Lengths and periods are below 2^31, so the products are exact.
    best = F.expr("""aggregate(runs, get(runs, 0), (best, run) ->
        if(run.lengths * best.periods > best.lengths * run.periods, run, best))""")
    lines = F.expr("transform(runs, run -> concat_ws(',', run.starts, run.lengths, run.periods) || '\\n')")
    return runs.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("best.starts").alias("start"),
        F.col("best.lengths").alias("length"), F.col("best.periods").alias("period"),
        F.expr("1000 * best.lengths div best.periods").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
