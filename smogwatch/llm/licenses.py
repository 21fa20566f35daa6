"""Licence notices in texts: exact phrases, and blocks that hold most of a known notice.

The second part is a set-similarity join between a few notices and every block
of every text.  Tokens are ordered by how many texts hold them, rarest first.
A block can only hold a share ``threshold`` of a notice if it has one of the
notice's first few tokens in that order (prefix filter), enough distinct tokens
(length filter), and enough tokens left after the first shared one (positional
filter); the blocks that remain are compared exactly.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogwatch.llm.tables import keyed_schema, read_corpus
from smogwatch.llm.words import words_of

# Phrases that name a licence, with its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Opening words of common licence notices, by label.
NOTICES = {
    "apache": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use "
              "this file except in compliance with the License. You may obtain a copy of the "
              "License at",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are "
           "permitted provided that the following conditions are met",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the "
           "terms of the GNU General Public License as published by the Free Software Foundation",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with "
           "or without fee is hereby granted, provided that the above copyright notice and this "
           "permission notice appear in all copies",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
           "software and associated documentation files (the \"Software\"), to deal in the "
           "Software without restriction",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. "
           "If a copy of the MPL was not distributed with this file, You can obtain one at",
    "unlicense": "This is free and unencumbered software released into the public domain",
}


def phrase_places(words: list[bytes], phrases: Mapping[str, str]) -> list[dict]:
    """Every place where the words of a phrase stand one after the other."""
    joined = b" " + b" ".join(words) + b" "
    places = []
    for phrase, label in phrases.items():
        needle = b" " + phrase.encode() + b" "
        counted = word = 0
        at = joined.find(needle)
        while at >= 0:
            word += joined.count(b" ", counted, at)
            counted = at
            places.append({"label": label, "word": word})
            at = joined.find(needle, at + 1)
    return places


class NoticeIndex:
    """Notices as token lists in global order, with the filters of the similarity join."""

    def __init__(self, notices: Mapping[str, str], frequency: Mapping[bytes, int], threshold: float):
        self.rank = {token: rank for rank, token in enumerate(sorted(
            {word for notice in notices.values() for word in words_of(notice)},
            key=lambda token: (frequency.get(token, 0), token)))}
        self.notices = []
        for label, notice in notices.items():
            words = words_of(notice)
            tokens = sorted(set(words), key=self.rank.__getitem__)
            needed = math.ceil(threshold * len(tokens) - 1e-9)
            self.notices.append((label, len(words), tokens, needed))
        self.prefix = {token for _, _, tokens, needed in self.notices
                       for token in tokens[:len(tokens) - needed + 1]}

    def blocks(self, words: list[bytes]) -> Iterator[dict]:
        """Blocks of a text that hold enough of a notice.

        Blocks are twice as long as the notice and half of each overlaps the
        next one, so no notice is cut by a block's end.
        """
        if self.prefix.isdisjoint(words):
            return
        places = [i for i, word in enumerate(words) if word in self.prefix]
        for label, length, tokens, needed in self.notices:
            prefix = set(tokens[:len(tokens) - needed + 1])
            starts = {max(0, at // length - back) * length
                      for at in places if words[at] in prefix for back in (0, 1)}
            for start in sorted(starts):
                block = set(words[start:start + 2 * length])
                if len(block) < needed:
                    continue
                known = sorted(block & self.rank.keys(), key=self.rank.__getitem__)
                first = next((i for i, token in enumerate(tokens) if token in block), len(tokens))
                if first == len(tokens) or min(
                        len(tokens) - first, len(known) - known.index(tokens[first])) < needed:
                    continue
                shared = sum(token in block for token in tokens)
                if shared >= needed:
                    yield {"label": label, "word": start, "containment": shared / len(tokens)}


def token_frequency(docs: DataFrame, tokens: set[bytes], text_column: str = "text") -> dict[bytes, int]:
    """Number of texts that hold each of ``tokens``, over all rows."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(tokens.intersection(words_of(text)))
        yield pd.DataFrame({"token": list(found), "n": list(found.values())})

    partial = docs.select(F.col(text_column).alias("text")).mapInPandas(count, "token binary, n long")
    return {bytes(row["token"]): row["n"]
            for row in partial.groupBy("token").agg(F.sum("n").alias("n")).collect()}


def find_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES,
                  notices: Mapping[str, str] = NOTICES, threshold: float = 0.8,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: its id, ``n_words``, and what was found in the whole text.

    ``phrases`` are the places of exact phrases (label, word), ``notices`` the
    blocks that hold at least ``threshold`` of a notice's distinct words (label,
    first word of the block, containment).  A null text counts as empty;
    repeated rows are kept and other columns ignored.
    """
    tokens = {word for notice in notices.values() for word in words_of(notice)}
    index = NoticeIndex(notices, token_frequency(docs, tokens, text_column), threshold)
    schema = keyed_schema(docs, id_column, """
        n_words long, phrases array<struct<label: string, word: long>>,
        notices array<struct<label: string, word: long, containment: double>>""")

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words: Sequence[list[bytes]] = [words_of(text) for text in batch[text_column]]
            yield pd.DataFrame({
                id_column: batch[id_column], "n_words": [len(w) for w in words],
                "phrases": [phrase_places(w, phrases) for w in words],
                "notices": [list(index.blocks(w)) for w in words]})

    return docs.select(id_column, text_column).mapInPandas(scan, schema)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels of every document; ``score`` is 1 for a phrase, else the best containment."""
    found = find_licenses(read_corpus(spark, tables_dir, "documents"))
    places = F.col("phrases.word")
    named, similar = F.col("phrases.label"), F.col("notices.label")
    labels = lambda column: F.array_join(F.array_sort(F.array_distinct(column)), ",")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        labels(named).alias("base_labels"), labels(F.concat(named, similar)).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0)
        .otherwise(F.coalesce(F.array_max("notices.containment"), F.lit(0.0))).alias("score"))
