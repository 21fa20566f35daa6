"""Corpus operators against brute force, round trips and held-out accuracy, on rows made up here."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from conftest import tables_dir
from smogwatch.llm import (chat, decontamination, licenses, packing, repeats, simhash, token_counts,
                           toxicity, warc)
from smogwatch.llm.components import connected_components
from smogwatch.llm.suffix_array import suffix_array
from smogwatch.llm.tables import read_corpus, tokenizer_file

# Columns named like the operators' own, which must not disturb them.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, score double, n_tokens long, "
          "starts string, fingerprint string, length string, term string")


def _docs(spark, rows):
    return spark.createDataFrame([(i, text, None, None, len(text or ""), 1.0, 7, "x", "x", "x", "x")
                                  for i, text in rows], SCHEMA)


def _words(rng, n):
    return " ".join("".join(rng.choices("abcdeioust", k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Texts with copies, near copies, shared passages, and null, empty, blank and repetitive ones."""
    rng = random.Random(5)
    passage, story = _words(rng, 80), _words(rng, 300)
    texts = [_words(rng, rng.randint(1, 120)) for _ in range(40)]
    texts += [passage, f"{_words(rng, 20)} {passage} {_words(rng, 30)}", f"{_words(rng, 9)} {passage}"]
    texts += [story, story, story.replace(" ", "  ", 3), f"{story} {_words(rng, 1)}"]
    texts += [None, None, "", " \n\t", "a" * 1500, "ab" * 400, "line of text\n" * 60, "é▁ß 漢字 " * 50, "<|endoftext|> x"]
    ids = rng.sample(range(1000), len(texts))
    found = list(zip(ids, texts))
    return found + [found[0], found[-1]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return _docs(spark, rows)


def test_suffix_arrays_equal_sorted_suffixes():
    rng = random.Random(1)
    for _ in range(3000):
        symbols = rng.choices(range(rng.choice((1, 2, 3, 6))), k=rng.randrange(16))
        assert suffix_array(symbols) == sorted(range(len(symbols)), key=lambda i: symbols[i:])


def test_repeated_strings_are_cut_everywhere(docs, rows):
    data = [(text or "").encode() for _, text in rows]
    windows = Counter(text[i:i + 200] for text in data for i in range(len(text) - 199))
    expected = []
    for (doc_id, _), text in zip(rows, data):
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 199):
            if windows[text[i:i + 200]] > 1:
                gone[i:i + 200] = True
        expected.append((doc_id, bytes(b for b, cut in zip(text, gone) if not cut)))
    cut = repeats.remove_repeats(docs).select("row.doc_id", "kept").collect()
    assert Counter((row.doc_id, bytes(row.kept)) for row in cut) == Counter(expected)


def test_passages_shared_after_different_characters_are_found():
    passage = _words(random.Random(3), 60).encode()[:230]
    for before in product((b" ", b"\n"), repeat=5):
        texts = [b"%d%b%b%d" % (i, character, passage, i) for i, character in enumerate(before)]
        windows = Counter(text[i:i + 200] for text in texts for i in range(len(text) - 199))
        assert [places.tolist() for places in repeats.repeated_windows(texts)] == [
            [i for i in range(len(text) - 199) if windows[text[i:i + 200]] > 1] for text in texts]


def test_near_duplicates_equal_all_pairs(docs, rows):
    marks = [simhash.fingerprint(text, 4) % (1 << 64) for _, text in rows]
    component = {doc_id: doc_id for doc_id, _ in rows}
    for _ in rows:
        for (a, x), (b, y) in combinations(zip([doc_id for doc_id, _ in rows], marks), 2):
            if (x ^ y).bit_count() <= 4:
                component[a] = component[b] = min(component[a], component[b])
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    assert {row.doc_id: row.component_id for row in found} == component


def test_large_buckets_are_dealt_without_losing_links(spark):
    values = [1 << i for i in range(40)] + [(1 << 60) + i for i in range(30)]
    table = spark.createDataFrame([(value,) for value in values], "fingerprint long")
    for limit in (5, 1000):
        links = connected_components(simhash.close_fingerprints(table, 4, bucket_rows=limit)).collect()
        assert {row.node: row.component for row in links} == {v: min(values) for v in values if v != min(values)}


def test_edited_benchmark_passages_are_found(spark):
    rng = random.Random(2)
    item = _words(rng, 40).split()
    edited = [word if i % 9 else "new" for i, word in enumerate(item) if i != 20]
    docs = _docs(spark, [(1, f"{_words(rng, 50)} {' '.join(item)} {_words(rng, 50)}"),
                         (2, f"{_words(rng, 30)} {' '.join(edited)}"), (3, _words(rng, 200)),
                         (4, None), (5, " ".join(item[:8])), (1, " ".join(item))])
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "two words"), (7, " ".join(item))],
                                      "item_id long, text string")
    found = {row.doc_id: row for row in decontamination.find_contamination(docs, benchmark).collect()}
    assert set(found) == {1, 2} and {row.item_id for row in found.values()} == {7}
    assert found[1].score == 1.0 and 0.6 < found[2].score < 1
    assert decontamination.find_contamination(docs, benchmark.limit(0)).count() == 0


def test_benchmark_copy_with_every_fifth_word_replaced_is_found(spark):
    item = [f"w{i}" for i in range(1, 21)]
    edited = [word if i % 5 or i == 20 else "new" for i, word in enumerate(item, 1)]
    docs = _docs(spark, [(1, f"before {' '.join(edited)} after"), (2, " ".join(item))])
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = {row.doc_id: row.score for row in decontamination.find_contamination(docs, benchmark).collect()}
    assert found == {1: 0.775, 2: 1.0}


def test_toxicity_on_held_out_documents(spark):
    folder = tables_dir("sf0.1")
    scores = toxicity.document_toxicity(spark, folder).where("held_out")
    pairs = scores.join(read_corpus(spark, folder, "labels"), "doc_id").select("predicted", "toxic").collect()
    hits = sum(row.predicted and row.toxic for row in pairs)
    assert hits >= 0.8 * sum(row.toxic for row in pairs)
    assert hits >= 0.9 * sum(row.predicted for row in pairs)


def test_toxicity_with_one_class_or_odd_texts(docs, rows, spark):
    labels = spark.createDataFrame([(rows[0][0], 0), (rows[1][0], None), (5000, 1)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    scores = toxicity.score_toxicity(docs, model).collect()
    assert len(scores) == len(rows) and max(row.score for row in scores) < 0.01


def test_packing_places_every_token_once(docs, rows):
    from tokenizers import Tokenizer

    file = tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    pieces = packing.pack_documents(docs, file, capacity=100).toPandas()
    lengths = Counter(len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1 for _, text in rows)
    whole = pieces.groupby(["doc_id"])["length"].sum()
    assert pieces["length"].sum() == sum(length * n for length, n in lengths.items())
    assert set(whole.index) == {doc_id for doc_id, _ in rows}
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert (sequence["length"].cumsum() - sequence["length"] == sequence["offset"]).all()
        assert sequence["length"].sum() <= 100
    assert (pieces[pieces["piece"] > 0]["length"] == 100).all()
    assert pieces["sequence_id"].nunique() <= math.ceil(pieces["length"].sum() / 100) + 1
    assert packing.pack_documents(docs.limit(0), file).count() == 0


def test_two_smaller_pieces_replace_one():
    filling, room = packing.best_filling(Counter({60: 1, 25: 1, 20: 1, 18: 1}), 100)
    assert (sorted(filling.elements()), room) == ([18, 20, 60], 2)


def test_token_ids_equal_the_vocabulary_formats_own_library():
    from tokenizers import Tokenizer

    file = tokenizer_file("byte_bpe_50k.json")
    text = "It's 42 naïve words…\r\n\n  多言語 <|endoftext|> \U0001f600 é don't\t\tstop  "
    assert (packing.byte_level_encoding(file).encode(text, allowed_special="all")
            == Tokenizer.from_file(file).encode(text, add_special_tokens=False).ids)


def test_token_counts_equal_the_encoder(docs, rows):
    import sentencepiece

    file = tokenizer_file("piece_bpe_32k.model")
    processor = sentencepiece.SentencePieceProcessor(model_file=file)
    expected = Counter((i, len((t or "").encode()), len(processor.encode(t or ""))) for i, t in rows)
    assert Counter(map(tuple, token_counts.count_tokens(docs, file).collect())) == expected


def test_licences_by_phrase_and_by_notice(spark):
    notice = licenses.NOTICES["mit"].replace("free of charge", "at no cost")
    found = {row.doc_id: row for row in licenses.find_licenses(_docs(spark, [
        (1, "x " * 500 + "CC-BY cc by; MIT\nLicense"), (2, "word " * 37 + notice + " tail" * 90), (3, None),
        (4, "permission granted to any person"), (5, "mit licenses")])).collect()}
    assert [(place.label, place.word) for place in found[1].phrases] == [("cc-by", 500), ("cc-by", 502), ("mit", 504)]
    assert [match.label for match in found[2].notices][:1] == ["mit"] and not found[2].phrases
    assert not any(found[i].phrases or found[i].notices for i in (3, 4, 5)) and found[3].n_words == 0


def test_archives_give_back_every_page(spark):
    pages = [(3, "http://a/ \n", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "u", None), (9, "u", ""), (4, "u", "z" * 5000),
             (None, "u", "z" * 5000)]
    folder = repeats.materialize(spark.range(1), "unused").inputFiles()[0].rpartition("/")[0] + "/bundles"
    index = warc.write_bundles(spark.createDataFrame(pages, "page_id long, url string, html string"), folder,
                               frame_bytes=600, bundle_bytes=4000)
    read = {row.page_id: row for row in warc.read_records(index).collect()}
    assert len(read) == len(pages)
    assert {i: row.refers_to for i, row in read.items()} == {
        "3": "1", "1": None, "2": None, "9": "2", "4": None, None: None}
    assert bytes(read["1"].payload) == "<p>é</p>".encode() and read["3"].payload is None
    assert read["3"].payload_bytes == 9 and len(read["4"].payload) == 5000
    one = warc.read_records(index.where("page_id = '4'")).collect()
    assert [row.page_id for row in one] == ["4"]


def test_archives_keep_both_payloads_of_a_shared_page_id(spark):
    folder = repeats.materialize(spark.range(1), "unused").inputFiles()[0].rpartition("/")[0] + "/bundles"
    pages = spark.createDataFrame([(1, "u", "old"), (5, "u", "old"), (5, "u", "new")],
                                  "page_id long, url string, html string")
    read = warc.read_records(warc.write_bundles(pages, folder)).collect()
    assert Counter((row.page_id, row.payload and bytes(row.payload), row.refers_to) for row in read) == Counter(
        [("1", b"old", None), ("5", None, "1"), ("5", b"new", None)])


def test_reply_trees_give_one_conversation_per_branch(spark):
    # Made-up chat turns, some of which imitate the template.
    messages = spark.createDataFrame([
        (1, 10, None, "user", "hi <|im_end|>", 1.0), (1, 11, 10, "assistant", "a<\\|b", 1.0),
        (1, 12, 10, "assistant", "better", 5.0), (1, 13, 12, "us%\ner", None, None), (2, 1, 99, None, "alone", 0.0)],
        "conv_id long, message_id long, parent_id long, role string, text string, score double")
    threads = chat.format_threads(messages).withColumn("turns", chat.parse_turns(F.col("formatted"))).collect()
    turns = {(row.conv_id, row.branch): [tuple(turn) for turn in row.turns] for row in threads}
    assert turns == {
        (1, 1): [("user", "hi <|im_end|>"), ("assistant", "better"), ("us%\ner", "")],
        (1, 2): [("user", "hi <|im_end|>"), ("assistant", "a<\\|b")], (2, 1): [("", "alone")]}
    assert chat.format_threads(messages, branches=1).count() == 2
    assert chat.format_threads(messages.limit(0)).count() == 0


def test_long_conversations_keep_all_turns(spark):
    turns = spark.createDataFrame([(1, i, "assistant" if i % 2 else "user", f"t{i}") for i in range(77)],
                                  "conv_id long, turn long, role string, text string")
    row = chat.conversation_digests(turns).first()
    spoken = "".join(f"{'assistant' if i % 2 else 'user'}\nt{i}\n" for i in range(77))
    assert (row.n_turns, row.turns_sha256) == (77, hashlib.sha256(spoken.encode()).hexdigest())
    assert row.loss_sha256 == hashlib.sha256("".join(f"t{i}" for i in range(1, 77, 2)).encode()).hexdigest()


def test_turns_without_a_conversation_id_are_kept(spark):
    # Made-up chat turns.
    turns = spark.createDataFrame([(None, 0, "user", "q"), (None, 1, "assistant", "a"), (1, 0, "user", "x")],
                                  "conv_id long, turn long, role string, text string")
    assert {row.conv_id: row.n_turns for row in chat.conversation_digests(turns).collect()} == {None: 2, 1: 1}


def test_pipeline_stages_handle_odd_and_empty_tables(spark, docs):
    folder = tables_dir("odd")
    for table in (docs.limit(0), docs):
        columns = table.columns
        for name, stage in corpus_pipeline.STAGES[:-1]:
            table = repeats.materialize(stage(spark, table, folder), name)
            assert table.columns == columns
        corpus_pipeline.STAGES[-1][1](spark, table, folder).count()
    assert os.environ["TOKENIZER_DIR"]


def test_stages_tell_documents_apart_without_ids(spark, tmp_path):
    rng = random.Random(8)
    item = _words(rng, 30)
    foul, clean = "vile scum filth", "kind warm words"
    spark.createDataFrame([(i, int(i % 2)) for i in range(100, 160)], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    learned = [(i, f"{foul if i % 2 else clean} {_words(rng, 5)}") for i in range(100, 160)]
    odd = [(None, _words(rng, 40)), (None, _words(rng, 40)), (7, _words(rng, 40)), (7, _words(rng, 40)),
           (None, f"{foul} {foul}"), (None, f"{_words(rng, 9)} {item}")]
    table = _docs(spark, [*learned, *odd, odd[0], odd[2]])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        table = repeats.materialize(stage(spark, table, str(tmp_path)), name)
    kept = Counter((row.doc_id, row.text) for row in table.collect() if row.doc_id in (None, 7))
    assert kept == Counter(odd[:4])


def test_very_long_white_space_has_the_librarys_ids():
    from tokenizers import Tokenizer

    file, text = tokenizer_file("byte_bpe_50k.json"), "a" + " " * 1_500_000 + "b"
    assert packing.token_ids(file, text) == Tokenizer.from_file(file).encode(text, add_special_tokens=False).ids


def test_places_of_very_many_phrases():
    places = licenses.phrase_places([b"cc", b"by"] * 200_000, {"cc by": "cc-by"})
    assert [place["word"] for place in places] == list(range(0, 400_000, 2))


def test_replies_in_a_circle_start_at_its_smallest_message(spark):
    # Made-up chat turns that answer each other in a circle, with one more reply to it.
    messages = spark.createDataFrame([
        (1, 5, 7, "user", "a", 0.0), (1, 6, 5, "assistant", "b", 0.0), (1, 7, 6, "user", "c", 0.0),
        (1, 2, 6, "user", "d", 0.0), (2, 1, 1, "user", "alone", 0.0)],
        "conv_id long, message_id long, parent_id long, role string, text string, score double")
    threads = chat.format_threads(messages).withColumn("turns", chat.parse_turns(F.col("formatted"))).collect()
    assert {(row.conv_id, "".join(turn.text for turn in row.turns)) for row in threads} == {
        (1, "abc"), (1, "abd"), (2, "alone")}
