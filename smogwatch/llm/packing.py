"""Packing tokenised documents into training sequences by best-two-fit.

A sequence is filled greedily with the longest piece that still fits; then its
smallest piece gives way to two unpacked ones if they fill the widened gap more
tightly.  Pieces of equal length are interchangeable, so the plan is made on
the counts of each length (at most ``sequence_length`` numbers) and a filling
is used as often as those counts allow.  Every piece then looks its place up by
its rank among the pieces of its length.  The plan's size depends on the
sequence length only, never on the number of documents.
"""

from __future__ import annotations

import functools
import json
import re
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogwatch.llm.tables import keyed_schema, materialize, read_corpus, tokenizer_file

# How byte-level BPE vocabularies split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_BLANK = 50_000  # characters of white space in a row


@functools.cache
def byte_level_encoding(vocabulary_file: str):
    """tiktoken encoder for a byte-level BPE vocabulary in the tokenizers JSON format.

    It gives the same ids several times faster; special tokens inside a text
    become their own ids, as the format's own library does by default.
    """
    import tiktoken

    with open(vocabulary_file, encoding="utf-8") as file:
        content = json.load(file)
    # Printable bytes stand for themselves; the others are written as characters from 256 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(byte): byte for byte in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in piece): i for piece, i in content["model"]["vocab"].items()
             if piece not in special}
    return tiktoken.Encoding("byte_level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens=special)


def token_ids(vocabulary_file: str, text: str) -> list[int]:
    """Token ids of a text; very long white space, which the fast encoder can't split, takes the slower one."""
    if len(text) > LONG_BLANK and re.search(rf"\s{{{LONG_BLANK}}}", text):
        from tokenizers import Tokenizer

        return Tokenizer.from_file(vocabulary_file).encode(text, add_special_tokens=False).ids
    return byte_level_encoding(vocabulary_file).encode(text, allowed_special="all")


def best_filling(counts: Counter, capacity: int) -> tuple[Counter, int]:
    """Lengths of one sequence, from the available ``counts``, and the room they leave."""
    lengths = sorted(counts)
    filling: Counter = Counter()
    room = capacity
    at = bisect_right(lengths, room)
    while at:
        length = lengths[at - 1]
        if length <= room and filling[length] < counts[length]:
            take = min(room // length, counts[length] - filling[length])
            filling[length] += take
            room -= take * length
        at = min(at - 1, bisect_right(lengths, room))
    if not room:
        return +filling, 0

    smallest = min(+filling)
    widened = room + smallest
    left = np.array([n for n in lengths if n < widened and counts[n] > filling[n]])
    if len(left):
        partner = np.searchsorted(left, widened - left, "right") - 1
        alone = np.array([counts[n] - filling[n] < 2 for n in left])
        partner -= (partner == np.arange(len(left))) & alone
        total = np.where(partner >= 0, left + left[partner], 0)
        best = int(total.argmax())
        if total[best] > smallest:
            filling[smallest] -= 1
            filling.update([int(left[best]), int(left[partner[best]])])
            room = widened - int(total[best])
    return +filling, room


@dataclass(frozen=True)
class PackingPlan:
    """Runs of equal pieces, in order of length and rank.

    Run i covers the pieces from ``first[i]`` on, counted over all lengths in
    ascending order; each of its sequences takes ``per_sequence[i]`` of them.
    """

    length_start: np.ndarray
    first: np.ndarray
    per_sequence: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def plan_packing(length_counts: dict[int, int], capacity: int) -> PackingPlan:
    """Best-two-fit plan for so many pieces of each length from 1 to ``capacity``."""
    counts = Counter(length_counts)
    length_start = np.zeros(capacity + 2, np.int64)
    for length, n in counts.items():
        length_start[length + 1] = n
    length_start = length_start.cumsum()
    used: Counter = Counter()
    runs, sequences = [], 0
    while counts:
        filling, _ = best_filling(counts, capacity)
        times = min(counts[length] // n for length, n in filling.items())
        offset = 0
        for length, n in sorted(filling.items(), reverse=True):
            runs.append((length_start[length] + used[length], n, sequences, offset))
            offset += n * length
            used[length] += n * times
            counts[length] -= n * times
            if not counts[length]:
                del counts[length]
        sequences += times
    columns = np.array(sorted(runs), np.int64).reshape(-1, 4).T
    return PackingPlan(length_start, *columns)


def tokenized_pieces(docs: DataFrame, vocabulary_file: str, capacity: int, end_id: int,
                     id_column: str, text_column: str) -> DataFrame:
    """Pieces of every document, with their rank among equal lengths in their block of rows."""
    schema = keyed_schema(docs, id_column, "piece long, start long, length long, ids_crc32 long, "
                                           "block long, block_rank long")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        random = np.random.default_rng()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch[id_column], batch[text_column]):
                ids = np.array([*token_ids(vocabulary_file, text or ""), end_id], "<u4")
                ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                start = 0
                for piece, end in enumerate(ends):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end])))
                    start = end
            pieces = pd.DataFrame(rows, columns=schema.names[:5])
            # The number only has to differ between blocks; it is fixed once the table is written.
            pieces["block"] = random.integers(1 << 62)
            pieces["block_rank"] = pieces.groupby("length").cumcount()
            yield pieces

    return docs.select(id_column, text_column).mapInPandas(cut, schema)


def pack_documents(docs: DataFrame, vocabulary_file: str, capacity: int = 2048, end_id: int = 0,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece: its document, part of it, checksum, and place in a sequence.

    A document is its token ids and ``end_id``; a null text counts as empty.
    Only documents longer than ``capacity`` are cut, their first piece being
    the shorter one.  Repeated rows are packed each; other columns are ignored.
    """
    pieces = materialize(tokenized_pieces(docs, vocabulary_file, capacity, end_id, id_column,
                                          text_column), "packed_pieces")
    by_block = pieces.groupBy("block", "length").count()
    before = (Window.partitionBy("length").orderBy("block")
              .rowsBetween(Window.unboundedPreceding, -1))
    starts = by_block.select("block", "length",
                             F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    length_counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = plan_packing(length_counts, capacity)

    schema = keyed_schema(docs, id_column, "piece long, start long, length long, ids_crc32 long, "
                                           "sequence_id long, offset long")

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            length = batch["length"].to_numpy()
            rank = plan.length_start[length] + (batch["before"] + batch["block_rank"]).to_numpy()
            run = np.searchsorted(plan.first, rank, "right") - 1
            nth = rank - plan.first[run]
            yield batch[schema.names[:5]].assign(
                sequence_id=plan.sequence[run] + nth // plan.per_sequence[run],
                offset=plan.offset[run] + nth % plan.per_sequence[run] * length)

    return pieces.join(starts, ["block", "length"]).mapInPandas(place, schema)


def packed_documents(spark: SparkSession, tables_dir: str,
                     tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack_documents(read_corpus(spark, tables_dir, "documents"),
                          tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
