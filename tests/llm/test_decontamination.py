"""Benchmark passages against aligning every item with every text; all texts are made up for the test."""

from __future__ import annotations

import random

import pytest

from smogwatch.llm import decontamination
from smogwatch.llm.words import words_of


def _alignment(item: list, text: list) -> float:
    """Smith-Waterman score of two word lists, cell by cell."""
    best, above = 0, [0] * (len(text) + 1)
    for word in item:
        row = [0]
        for column, other in enumerate(text, 1):
            row.append(max(0, above[column - 1] + (2 if word == other else -1), above[column] - 1, row[-1] - 1))
        best, above = max(best, *row), row
    return best / (2 * len(item))


def _edited(rng, words, share):
    """A copy with a share of its words replaced, dropped or doubled."""
    copy = []
    for word in words:
        edit = rng.choice(["new", "new", "drop", "double"]) if rng.random() < share else "keep"
        copy += {"new": [f"x{rng.random()}"], "drop": [], "double": [word, word], "keep": [word]}[edit]
    return copy


def test_edited_copies_equal_aligning_all_pairs(spark):
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(60)]
    # All items begin with the same words, which many texts hold too.
    items = [(i, "the same common words " + " ".join(rng.choices(vocabulary, k=rng.randint(8, 30)))) for i in range(8)]
    items.append((None, "an item without an id " * 3))
    docs = []
    for number in range(60):
        words = rng.choices(vocabulary, k=40) + "the same common words".split() + rng.choices(vocabulary, k=20)
        if number % 2:
            place = rng.randint(0, len(words))
            words[place:place] = _edited(rng, rng.choice(items)[1].split(), rng.choice([0, 0.1, 0.2, 0.3]))
        docs.append((number if number % 7 else None, " ".join(words)))
    docs += [(100, None), (101, ""), (102, items[0][1]), (102, items[0][1]), (102, items[1][1])]
    expected = {}
    for doc_id, text in docs:
        for item_id, item in items:
            score = _alignment(words_of(item), words_of(text))
            if score >= 0.6:
                expected[doc_id, item_id] = max(score, expected.get((doc_id, item_id), 0))
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS row", "'x' AS items")
    benchmark = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "2 AS code", "3 AS item")
    found = decontamination.find_contamination(table, benchmark).collect()
    assert len(expected) > 15 and len(found) == len(expected)
    assert {(row.doc_id, row.item_id): row.score for row in found} == pytest.approx(expected)


def test_seeds_are_the_rarest_ngrams(spark):
    item = " ".join(f"w{i}" for i in range(20))
    items = spark.createDataFrame([(0, item)], "item long, text string")
    ngrams = decontamination.item_ngrams(items, 3)
    common = ngrams.where("place < 4").selectExpr("1L AS row", "code", "place")
    seeds = decontamination.rarest_seeds(ngrams, common, 3, threshold=0.6).collect()
    # Five replaced words leave at least 3 of 18 n-grams, so all but the 2 most frequent are enough.
    assert sorted(seed.place for seed in seeds) == [0, 1, *range(4, 18)]
