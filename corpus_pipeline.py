"""Training-data pipeline: from raw documents to packed token sequences.

Each stage takes (spark, docs, tables_dir), works on all documents that the stage
before it kept, and returns the same columns; the last one returns the packed
pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogwatch.llm.decontamination import find_contamination
from smogwatch.llm.packing import pack_documents
from smogwatch.llm.repeats import remove_repeats
from smogwatch.llm.simhash import keep_one_of_each
from smogwatch.llm.tables import materialize, read_corpus, row_key, tokenizer_file
from smogwatch.llm.toxicity import fit_toxicity, is_held_out, without_toxic

TOXIC_SCORE = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity classifier scores below 0.7."""
    labels = read_corpus(spark, tables_dir, "labels").where(~is_held_out())
    return without_toxic(docs, fit_toxicity(docs, labels), TOXIC_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that occur more than once; a character cut in two goes whole."""
    cut = remove_repeats(docs, as_text=True)
    unchanged = F.col("starts").isNull()
    changed = {"text": F.when(unchanged, F.col("row.text")).otherwise(F.col("kept")),
               "n_chars": F.when(unchanged, F.col("row.n_chars")).otherwise(F.length("kept").cast("long"))}
    return cut.select(*(changed.get(name, F.col("row")[name]).alias(name) for name in docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    keyed = docs.withColumn("row key", row_key())
    leaks = find_contamination(keyed.select(F.col("row key").alias("doc_id"), "text"),
                               read_corpus(spark, tables_dir, "benchmark"))
    # Written, the few keys are known to be few, so that texts need not be shuffled.
    leaking = materialize(leaks.select(F.col("doc_id").alias("row key")).distinct(), "leaking_documents")
    return keyed.join(leaking, "row key", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places of all documents in sequences of at most 2048 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_text", cut_repeats),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written before the next one reads it."""
    docs = read_corpus(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), f"pipeline_{name}")
    return docs
