"""Token counts of whole texts without building their token ids.

A SentencePiece BPE vocabulary in which no piece continues past the start of a
new word lets every text be split at its spaces: each pre-token (a run of
spaces and the word after it) is encoded on its own.  A task counts the pieces
of each distinct pre-token of its block of documents once, joins those counts
to the documents' pre-token frequencies, and sums.  Nothing is shuffled.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogwatch.llm.tables import keyed_schema, read_corpus, tokenizer_file

SPACE = "▁"  # how the vocabulary writes a space
PRE_TOKEN = re.compile(r" +[^ ]*")


def pre_tokens(text: str) -> list[str]:
    """Runs of spaces with the word after them; the encoder puts one space before a text."""
    return PRE_TOKEN.findall(" " + text.replace(SPACE, " ")) if text else []


def piece_counts(processor, units: list[str]) -> dict[str, int]:
    """Number of pieces of each pre-token."""
    # The encoder adds the first space itself, and returns nothing for an empty text.
    encoded = processor.encode([unit[1:] for unit in units], num_threads=1)
    return {unit: len(ids) if len(unit) > 1 else 1 for unit, ids in zip(units, encoded)}


def count_tokens(docs: DataFrame, model_file: str, id_column: str = "doc_id",
                 text_column: str = "text", block_rows: int = 2000) -> DataFrame:
    """One row per input row: its id, ``n_bytes`` (UTF-8) and ``n_tokens``.

    A null text counts as empty (0 tokens).  Repeated rows and null ids are
    kept; other columns are ignored, whatever their names.
    """
    schema = keyed_schema(docs, id_column, "n_bytes long, n_tokens long")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = map(processor.id_to_piece, range(processor.get_piece_size()))
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            raise ValueError("this vocabulary has pieces that span words")
        for batch in batches:
            for start in range(0, len(batch), block_rows):
                block = batch.iloc[start:start + block_rows]
                frequencies = [Counter(pre_tokens(text)) for text in block["text"]]
                counts = piece_counts(processor, list(set().union(*frequencies)))
                yield pd.DataFrame({
                    id_column: block["id"], "n_bytes": block["n_bytes"],
                    "n_tokens": [sum(counts[unit] * n for unit, n in frequency.items())
                                 for frequency in frequencies]})

    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text"),
                       F.octet_length(text).cast("long").alias("n_bytes"))
    return rows.mapInPandas(count, schema)


def document_token_counts(spark: SparkSession, tables_dir: str, token_limit: int = 4096,
                          tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of ``token_limit``."""
    counts = count_tokens(read_corpus(spark, tables_dir, "documents"),
                          tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > token_limit)
