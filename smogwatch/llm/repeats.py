"""Removal of long byte strings that occur more than once in a corpus.

Every window of ``SPAN`` bytes is keyed by the smallest hash of the short grams
in it, so equal windows have equal keys wherever they stand.  Neighbouring
windows of one key form a stretch.  Stretches whose key occurs once are unique;
where all stretches of a key are equal, all of them repeat.  The remaining ones
are compared through suffix arrays of their texts, which meet by key.

A suffix array only starts suffixes at trigger places, chosen by the bytes that
follow.  The text between two triggers, with the second one's bytes, is one
symbol; no such phrase begins another, so symbols sort as their bytes do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from smogwatch.llm.suffix_array import suffix_array
from smogwatch.llm.tables import deal_parts, materialize, read_corpus, small_frames, whole_groups

SPAN = 200  # shortest repeated string that is removed, in bytes
GRAM = 32  # length of the grams that key a window
TRIGGER = 8  # length of the strings that start a phrase; one in 16 does
MEETING_BYTES = 500_000  # strings compared at a time; a suffix array takes about 60 times as much
MULTIPLIER = 0x9E3779B97F4A7C15


def gram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A mixed hash of the ``length`` bytes (a power of two) from each place on."""
    code, base, width = data.astype(np.uint64) + np.uint64(1), MULTIPLIER, 1
    while width < length:
        code = code[:-width] * np.uint64(base) + code[width:]
        base = base * base % (1 << 64)
        width *= 2
    code ^= code >> np.uint64(29)
    code *= np.uint64(0xBF58476D1CE4E5B9)
    return code ^ (code >> np.uint64(32))


def stretches(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every run of windows with one key: its first byte, end, key, and if it may repeat itself.

    The text has a window at least.  Equal windows in one run need two places
    with the gram that gave the key.
    """
    hashes, width, grams = gram_hashes(data, GRAM), 1, SPAN - GRAM + 1
    smallest = hashes
    while width < grams:
        step = min(width, grams - width)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        width += step
    first = np.flatnonzero(np.concatenate([[True], smallest[1:] != smallest[:-1]]))
    last = np.append(first[1:], len(smallest)) - 1
    key = smallest[first]
    in_window = np.lib.stride_tricks.sliding_window_view(hashes, grams)
    lowest = first + (in_window[first] == key[:, None]).argmax(axis=1)
    highest = last + grams - 1 - (in_window[last, ::-1] == key[:, None]).argmax(axis=1)
    return first, last + SPAN, key.view(np.int64), lowest != highest


def repeated_starts(data: np.ndarray, string: np.ndarray, triggers: np.ndarray) -> np.ndarray:
    """Marks the places of ``data`` where a window starts that occurs at another place as well.

    ``data`` holds strings one after the other, ``string`` the number of the
    string of every byte.  Only windows that hold one of the ``triggers`` count.
    """
    repeated = np.zeros(len(data), bool)
    if not len(triggers):
        return repeated
    ends = np.append(np.flatnonzero(np.diff(string)) + 1, len(data))[string[triggers]]
    following = np.append(triggers[1:], len(data))
    raw = data.tobytes()
    phrases = [raw[start:stop] for start, stop in zip(
        triggers.tolist(), np.minimum(following + TRIGGER, ends).tolist())]
    number = {phrase: i for i, phrase in enumerate(sorted(set(phrases)), 1)}
    # A zero closes every string.
    last = np.append(string[triggers[1:]] != string[triggers[:-1]], True)
    symbols = np.zeros(len(triggers) + last.sum(), np.int64)
    place = np.arange(len(triggers)) + np.append(0, last[:-1].cumsum())
    symbols[place] = [number[phrase] for phrase in phrases]
    trigger_of = np.full(len(symbols), -1)
    trigger_of[place] = np.arange(len(triggers))
    order = trigger_of[suffix_array(symbols.tolist())]
    order = order[order >= 0]

    start, end = triggers[order], ends[order]
    # Bytes that each suffix shares with the one before it, up to a window's length.
    common = np.zeros(len(order), np.int64)
    padded = np.append(data, np.zeros(SPAN, np.uint8))
    windows = np.lib.stride_tricks.sliding_window_view(padded, SPAN)
    for low in range(1, len(order), 50_000):
        rows = slice(low, low + 50_000)
        differs = windows[start[rows]] != windows[start[low - 1:low - 1 + len(start[rows])]]
        common[rows] = np.where(differs.any(axis=1), differs.argmax(axis=1), SPAN)
    common[1:] = np.minimum(common[1:], np.minimum((end - start)[1:], (end - start)[:-1]))

    # A window may start before its first trigger: compare those bytes as well, one more each time.
    begins = np.append(0, np.flatnonzero(np.diff(string)) + 1)[string[triggers]]
    room = (triggers - np.maximum(begins, np.append(-1, triggers[:-1]) + 1))[order]
    head = np.zeros(len(order), np.uint64)
    for before in range(min(int(room.max()), SPAN - TRIGGER) + 1):
        if before:
            # Equal windows have equal room, so suffixes without it can go.
            keep = np.flatnonzero(room >= before)
            common = np.minimum.reduceat(common[:keep[-1] + 1], np.append(0, keep[:-1] + 1))
            room, start, end, head = room[keep], start[keep], end[keep], head[keep]
            head = head * np.uint64(MULTIPLIER) + data[start - before] + np.uint64(1)
        need = SPAN - before
        new = common < need
        group = new.cumsum()
        active = np.flatnonzero((start + need <= end) & ~(new & np.append(new[1:], True)))
        code = (head[active] ^ (head[active] >> np.uint64(31))) + group[active].astype(
            np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        repeated[start[active[occurs_again(code, group[active])]] - before] = True
    return repeated


def occurs_again(code: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Marks codes that occur more than once; equal ones are in one group, and groups stand together."""
    if not len(code):
        return np.empty(0, bool)
    same = code[1:] == code[:-1]
    again = np.append(same, False) | np.append(False, same)
    # Most groups are a pair of neighbours; the others need a sort if any code is still alone.
    first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    size = np.diff(np.append(first, len(group)))
    alone = np.add.reduceat(~again, first, dtype=np.int64)
    left = np.flatnonzero(np.repeat((size > 2) & (alone > 0), size))
    _, which, count = np.unique(code[left], return_inverse=True, return_counts=True)
    again[left] = count[which] > 1
    return again


def repeated_windows(strings: list[bytes]) -> list[np.ndarray]:
    """For each string, the places where a window starts that occurs again in any of them."""
    lengths = np.array([len(string) for string in strings])
    data = np.frombuffer(b"".join(strings), np.uint8)
    string = np.repeat(np.arange(len(strings)), lengths)
    is_trigger = np.zeros(len(data), bool)
    hashes = gram_hashes(data, TRIGGER)
    is_trigger[:len(hashes)] = hashes & np.uint64(15) == 0
    is_trigger[:-TRIGGER] &= string[TRIGGER:] == string[:-TRIGGER]
    repeated = repeated_starts(data, string, np.flatnonzero(is_trigger))

    # Windows without a trigger, as in a long run of one character: start a suffix at every byte.
    seen = np.append(0, is_trigger.cumsum())
    inside = SPAN - TRIGGER
    bare = seen[inside:] == seen[:-inside]
    bare[:len(data) - SPAN + 1] &= string[:len(data) - SPAN + 1] == string[SPAN - 1:]
    bare[len(data) - SPAN + 1:] = False
    affected = np.isin(string, np.unique(string[np.flatnonzero(bare)]))
    if affected.any():
        renumbered = np.unique(string[affected], return_inverse=True)[1]
        part = repeated_starts(data[affected], renumbered, np.arange(affected.sum()))
        repeated[affected] |= part
    return [np.flatnonzero(marks) for marks in np.split(repeated, lengths.cumsum()[:-1])]


def merged(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union of spans: overlapping and touching ones become one."""
    order = np.argsort(starts, kind="stable")
    starts, stops = starts[order], np.maximum.accumulate(stops[order])
    first = np.append(True, starts[1:] > stops[:-1])
    return starts[first], stops[np.append(np.flatnonzero(first)[1:] - 1, len(stops) - 1)]


def text_stretches(texts: DataFrame) -> DataFrame:
    """All stretches of ``texts`` (text_key, data): their place, key and a hash of their bytes."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from xxhash import xxh3_64_intdigest

        for batch in batches:
            for low in range(0, len(batch), 500):
                found, content = [], []
                for data in batch["data"][low:low + 500]:
                    found.append(stretches(np.frombuffer(data, np.uint8)))
                    content += [xxh3_64_intdigest(data[a:b])
                                for a, b in zip(found[-1][0].tolist(), found[-1][1].tolist())]
                first, end, gram, looped = map(np.concatenate, zip(*found))
                keys = np.repeat(batch["text_key"][low:low + 500].to_numpy(), [len(row[0]) for row in found])
                yield pd.DataFrame({"text_key": keys, "first": first, "end": end, "gram": gram,
                                    "content": np.array(content, np.uint64).view(np.int64), "looped": looped})

    return texts.where(F.octet_length("data") >= SPAN).mapInPandas(
        cut, "text_key binary, first int, end int, gram long, content long, looped boolean")


def compare_stretches(strings: DataFrame) -> DataFrame:
    """Repeated spans of stretches (gram, content, copies, bytes), relative to their first byte."""
    group = ["gram", "low", "high"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        whole = whole_groups(batches, group)
        for batch in (part for some in whole for part in small_frames(
                some, group, some["bytes"].map(len).to_numpy(), MEETING_BYTES)):
            found = []
            for row, places in enumerate(repeated_windows(batch["bytes"].to_list())):
                if batch["copies"].iat[row] > 1:
                    found.append((row, [0], [len(batch["bytes"].iat[row])]))
                elif len(places):
                    found.append((row, *merged(places, places + SPAN)))
            rows = [row for row, _, _ in found]
            yield pd.DataFrame({"gram": batch["gram"].iloc[rows].to_numpy(),
                                "content": batch["content"].iloc[rows].to_numpy(),
                                "starts": pd.Series([starts for _, starts, _ in found], dtype=object),
                                "stops": pd.Series([stops for _, _, stops in found], dtype=object)})

    size = F.octet_length("bytes")
    return (deal_parts(strings, ["gram"], "content", MEETING_BYTES, least=1, size=size).repartition(*group)
            .sortWithinPartitions(*group)
            .mapInPandas(compare, "gram long, content long, starts array<int>, stops array<int>"))


def repeated_spans(texts: DataFrame) -> DataFrame:
    """Spans to remove from ``texts`` (text_key, data): text_key, starts and stops, merged.

    ``text_key`` must be the same for equal texts only.  Texts without a
    repeated string have no row.
    """
    found = materialize(text_stretches(texts), "stretches")
    keys = found.groupBy("gram").agg(F.count("*").alias("n"), F.min("content").alias("least"),
                                     F.max("content").alias("most"), F.max("looped").alias("looped"))
    keys = keys.where("n > 1 or looped").select("gram", (F.expr("least != most or looped")).alias("mixed"))
    spots = materialize(found.drop("looped").join(keys, "gram"), "repeated_stretches")

    # Copies of a text have the same stretches, so each is sent once.
    to_compare = spots.where("mixed").groupBy("text_key").agg(
        F.collect_set(F.struct("first", "end", "gram", "content")).alias("spots"))
    strings = texts.join(to_compare, "text_key").select("data", F.explode("spots").alias("spot")).select(
        "spot.gram", "spot.content",
        F.substring("data", F.col("spot.first") + 1, F.col("spot.end") - F.col("spot.first")).alias("bytes"))
    strings = materialize(strings.groupBy("gram", "content").agg(
        F.count("*").alias("copies"), F.first("bytes").alias("bytes")), "compared_stretches")
    compared = compare_stretches(strings).withColumn("span", F.explode(F.arrays_zip("starts", "stops")))
    partly = spots.where("mixed").join(compared, ["gram", "content"]).select(
        "text_key", (F.col("first") + F.col("span.starts")).alias("start"),
        (F.col("first") + F.col("span.stops")).alias("stop"))
    fully = spots.where("not mixed").select("text_key", F.col("first").alias("start"), F.col("end").alias("stop"))

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = [merged(np.array([span["start"] for span in row]), np.array([span["stop"] for span in row]))
                     for row in batch["spans"]]
            yield pd.DataFrame({"text_key": batch["text_key"], "starts": pd.Series([s for s, _ in spans], dtype=object),
                                "stops": pd.Series([s for _, s in spans], dtype=object)})

    return fully.union(partly).groupBy("text_key").agg(
        F.collect_set(F.struct("start", "stop")).alias("spans")).mapInPandas(
        merge, "text_key binary, starts array<int>, stops array<int>")


def without_spans(text: bytes, starts: np.ndarray | None, stops: np.ndarray | None) -> bytes | None:
    """A text without its spans; null if it has none."""
    return None if starts is None else b"".join(text[a:b] for a, b in zip([0, *stops], [*starts, len(text)]))


@F.pandas_udf(BinaryType())
def cut_out(data: pd.Series, starts: pd.Series, stops: pd.Series) -> pd.Series:
    """Each text without its spans; null where there are none."""
    return pd.Series([without_spans(*row) for row in zip(data, starts, stops)], dtype=object)


@F.pandas_udf(StringType())
def cut_characters(data: pd.Series, starts: pd.Series, stops: pd.Series) -> pd.Series:
    """As ``cut_out``, as text; characters of which a part is cut go whole."""
    kept = (without_spans(*row) for row in zip(data, starts, stops))
    return pd.Series([text if text is None else text.decode("utf-8", "ignore") for text in kept], dtype=object)


def utf8(text: str) -> Column:
    return F.encode(F.coalesce(text, F.lit("")), "UTF-8")


def remove_repeats(docs: DataFrame, text_column: str = "text", as_text: bool = False) -> DataFrame:
    """Remove every string of at least 200 bytes that also starts anywhere else.

    One row per input row: ``row`` holds its columns, ``data`` the text's UTF-8
    bytes, ``kept`` those left, ``starts`` and ``stops`` the removed spans (null
    if there are none).  All occurrences go, in copies of a text and within one
    text too; overlaps count.  A null text is empty.  With ``as_text``, ``kept``
    is text without the characters that a span cuts in two, null where nothing is removed.
    """
    rows = docs.select(F.struct("*").alias("row"), utf8(text_column).alias("data")).withColumn(
        "text_key", F.unhex(F.md5("data")))
    spans = materialize(repeated_spans(rows.select("text_key", "data")), "repeated_spans")
    joined = rows.join(spans, "text_key", "left")
    spans = ("data", "starts", "stops")
    kept = cut_characters(*spans) if as_text else F.coalesce(cut_out(*spans), "data")
    return joined.select("row", "data", kept.alias("kept"), "starts", "stops")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the removal of repeated strings leaves of every document."""
    cut = remove_repeats(read_corpus(spark, tables_dir, "documents").select("doc_id", "text"))
    size = F.octet_length("data").cast("long")
    return cut.select(
        "row.doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
        F.coalesce(F.size("starts"), F.lit(0)).cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
