"""Periodic runs against a search over all periods, on word sequences made up here."""

from __future__ import annotations

import random

import numpy as np

from smogwatch.llm import periodic_runs
from smogwatch.llm.suffix_tree import SuffixTree


def all_runs(words):
    """Runs found by comparing each word with the one a period later."""
    runs = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            run = words[start:start + length]
            if length >= max(6, 4 * period) and not any(run[p:] == run[:-p] for p in range(1, period)):
                runs.append((start, length, period))
            start = max(end, start + 1)
    return sorted(runs, key=lambda run: (run[0], run[2]))


def test_common_extensions_equal_comparing_symbols():
    rng = random.Random(2)
    for _ in range(300):
        symbols = rng.choices(range(1, rng.choice((2, 3, 6))), k=rng.randrange(2, 30))
        pairs = [(i, j) for i in range(len(symbols)) for j in range(i)]
        common = SuffixTree(symbols).common(*np.array(pairs).T)
        for (i, j), length in zip(pairs, common.tolist()):
            assert symbols[i:i + length] == symbols[j:j + length]
            assert i + length == len(symbols) or symbols[i + length] != symbols[j + length]


def test_runs_equal_trying_every_period():
    rng = random.Random(4)
    for _ in range(4000):
        kinds = rng.choice((1, 2, 3, 9))
        words = [b"%d" % rng.randrange(kinds) for _ in range(rng.randrange(45))]
        cycle = [b"%d" % rng.randrange(4) for _ in range(rng.randrange(1, 6))]
        words[len(words) // 2:len(words) // 2] = cycle * rng.choice((0, 2, 4, 7))
        assert list(map(tuple, periodic_runs.find_runs(words).tolist())) == all_runs(words)


def test_long_texts_of_few_words():
    words = [b"a"] * 60_000 + [b"b", b"c", b"d"] * 20_000
    assert periodic_runs.find_runs(words).tolist() == [[0, 60_000, 1], [60_000, 60_000, 3]]


def test_documents_keep_one_period_of_each_run(spark):
    docs = spark.createDataFrame(
        [(1, "x " + "é b\n" * 5 + "y", "s"), (2, None, "s"), (None, " \t ", "s"), (3, "a a " * 6, "s"),
         (1, "one two", "s"), (1, "one two", "s")], "doc_id long, text string, starts string")
    found = periodic_runs.periodic_runs(docs).collect()
    assert sorted((row.doc_id or 0, *map(tuple, row[1:4]), row.collapsed) for row in found) == [
        (0, (), (), (), ""), (1, (), (), (), "one two"), (1, (), (), (), "one two"),
        (1, (1,), (10,), (2,), "x é b y"), (2, (), (), (), ""), (3, (0,), (6,), (1,), "a a")]
    digests = {row.n_runs: row for row in periodic_runs.run_digests(docs.where("doc_id = 1")).collect()}
    assert digests[1][2:6] == (1, 10, 2, 5000) and digests[0][2:6] == (None,) * 4
    assert periodic_runs.run_digests(docs.limit(0)).count() == 0
