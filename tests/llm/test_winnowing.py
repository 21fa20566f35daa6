"""Winnowed fingerprints: their guarantee for shared passages, ties and odd texts, on texts made up here."""

from __future__ import annotations

import random

from smogwatch.llm.winnowing import GRAM, WINDOW, common_share, fingerprint_texts, winnow


def kept_grams(text):
    marks, places = winnow(text)
    return {(marks[8 * i:8 * i + 8], place) for i, place in enumerate(places.tolist())}


def test_shared_passages_keep_a_common_gram():
    rng = random.Random(1)
    for _ in range(300):
        passage = "".join(rng.choices("ab é", k=GRAM + WINDOW - 1))
        before, other = ("".join(rng.choices("ab é", k=rng.randrange(40))) for _ in range(2))
        shift = len(other) - len(before)
        moved = {(mark, place + shift) for mark, place in kept_grams(before + passage + "x")}
        assert moved & kept_grams(other + passage + "yy")


def test_every_window_keeps_its_rightmost_smallest_gram():
    text = "abcdefgh" * 12
    marks, places = winnow(text)
    grams = len(text) - GRAM + 1
    smallest = min(marks[i:i + 8] for i in range(0, len(marks), 8))
    assert {marks[i:i + 8] for i in range(0, len(marks), 8)} == {smallest}
    assert places.tolist() == [place for place in range(places[0], grams, 8)]
    assert places[0] >= WINDOW - 8


def test_likeness_of_odd_texts(spark):
    rows = [(1, "", ""), (2, None, "text"), (3, "abc", "abc"), (4, "abc", "abd"), (5, "word " * 30_000, "word " * 30_000)]
    docs = spark.createDataFrame(rows, "id long, one string, other string")
    marks = fingerprint_texts(docs, ["id"], "one", ["other"])
    assert {row.id: row.others[0].likeness for row in marks.collect()} == {1: 1.0, 2: 0.0, 3: 1.0, 4: 0.0, 5: 1.0}
    assert fingerprint_texts(docs.limit(0), ["id"], "one").count() == 0


def test_half_a_text_in_common():
    rng = random.Random(3)
    halves = ["".join(rng.choices("abcdefgh ", k=5000)) for _ in range(3)]
    near = common_share(winnow(halves[0] + halves[1])[0], winnow(halves[0] + halves[2])[0])
    assert 0.45 < near < 0.55
