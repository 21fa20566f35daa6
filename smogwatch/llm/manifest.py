"""Merkle manifest of a dataset, kept as an append log in postorder.

Rows of one group are the leaves of a tree in which every ``FANOUT`` neighbours
have one parent; the groups' roots are the leaves of a last tree.  Leaves are cut
into aligned blocks that each fill whole subtrees.  One builder per block writes
its nodes in the order in which they are complete, and the blocks' roots are the
leaves of the next, much smaller, tier.  The size of the subtrees before a node
gives its place in the log, so a proof picks its siblings without a search.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from smogwatch.llm.tables import materialize

FANOUT = 8
BLOCK_LEVELS = 3
BLOCK = FANOUT ** BLOCK_LEVELS  # leaves of one builder
STEPS = "array<struct<before: string, after: string>>"


def leaf_digest(fields: list[Column]) -> Column:
    """SHA-256 of a row: each value as its UTF-8 length, a colon and its text, or a dash for null."""
    def part(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(part, fields)), 256)


def levels_above(leaves: int) -> int:
    """Levels until one node is left."""
    level = 0
    while FANOUT ** level < leaves:
        level += 1
    return level


def complete_nodes(leaves: list[str], levels: int) -> list[str]:
    """All nodes of the subtree over ``leaves`` in the order in which they are complete; the root is last."""
    log: list[str] = []
    open_runs: list[list[str]] = [[] for _ in range(levels)]

    def append(digest: str, level: int) -> None:
        log.append(digest)
        if level < levels:
            open_runs[level].append(digest)
            if len(open_runs[level]) == FANOUT:
                close(level)

    def close(level: int) -> None:
        digest = sha256("".join(open_runs[level]).encode()).hexdigest()
        open_runs[level].clear()
        append(digest, level + 1)

    for leaf in leaves:
        append(leaf, 0)
    for level in range(levels):
        if open_runs[level]:
            close(level)
    return log


def log_places(leaves: int, level: int, levels: int) -> np.ndarray:
    """Places in the log of all nodes of one level, from the sizes of the subtrees complete before them."""
    nodes = np.arange(-(-leaves // FANOUT ** level))
    within = sum(np.minimum((nodes + 1) * FANOUT ** (level - lower), -(-leaves // FANOUT ** lower))
                 for lower in range(level + 1))
    return within - 1 + sum(nodes // FANOUT ** (upper - level) for upper in range(level + 1, levels + 1))


@F.pandas_udf(ArrayType(StringType()))
def block_log(leaves: pd.Series, size: pd.Series) -> pd.Series:
    """Log of each block; ``size`` counts the leaves of its whole tree."""
    return pd.Series([complete_nodes(list(block), BLOCK_LEVELS if n > BLOCK else levels_above(n))
                      for block, n in zip(leaves, size)], dtype=object)


def number_leaves(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's ``place`` in its ``tree`` by ``order``, from 0, and the tree's ``size``.

    Rows are laid out in order first, so a large tree is numbered by many tasks.
    """
    laid = materialize(rows.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id()),
                       "ordered_leaves")
    by_part = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = laid.groupBy("tree", "part").count().select(
        "tree", "part", F.coalesce(F.sum("count").over(by_part), F.lit(0)).alias("before"),
        F.sum("count").over(Window.partitionBy("tree")).alias("size"))
    number = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order))
    return laid.withColumn("number", number).join(parts, ["tree", "part"]).withColumn(
        "place", F.col("before") + F.col("number") - 1).drop("part", "number", "before")


def write_log(leaves: DataFrame) -> list[DataFrame]:
    """Logs of all trees, one table per tier from the leaves up.

    ``leaves`` has tree, place, size, digest and ``row``, which is kept with the
    leaf.  A table has one row per block: its nodes and its leaves' rows.
    """
    tiers = []
    while True:
        blocks = leaves.groupBy("tree", F.expr(f"place div {BLOCK}").alias("block")).agg(
            F.first("size").alias("size"), F.sort_array(F.collect_list(F.struct("place", "digest", "row"))).alias("leaf"))
        tiers.append(materialize(blocks.select(
            "tree", "block", "size", block_log("leaf.digest", "size").alias("nodes"), F.col("leaf.row").alias("rows")),
            "manifest_log"))
        upper = tiers[-1].where(F.col("size") > BLOCK)
        if upper.isEmpty():
            return tiers
        leaves = upper.select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"),
                              F.element_at("nodes", -1).alias("digest"), F.lit(0).alias("row"))


def tree_roots(tiers: list[DataFrame]) -> DataFrame:
    """The root of every tree: tree and root."""
    found = [tier.where(F.col("size") <= BLOCK).select("tree", F.element_at("nodes", -1).alias("root"))
             for tier in tiers]
    return reduce(DataFrame.union, found)


def block_proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The siblings of every leaf of a block on its way up, followed by those above the block's root."""
    for batch in batches:
        for i in range(batch.num_rows):
            root, block, size = (batch[name][i] for name in ("root", "block", "size"))
            nodes, rows, above = (batch[name][i].values for name in ("nodes", "rows", "above"))
            count = len(rows)
            levels = BLOCK_LEVELS if size.as_py() > BLOCK else levels_above(size.as_py())
            before, after, step = [], [], []
            for level in range(levels):
                digests = nodes.take(pa.array(log_places(count, level, levels))).to_pylist()
                step.append(len(before) + np.arange(count) // FANOUT ** level)
                for node in range(len(digests)):
                    run = node - node % FANOUT
                    before.append("".join(digests[run:node]))
                    after.append("".join(digests[node + 1:run + FANOUT]))
            step += [np.full(count, len(before) + upper) for upper in range(len(above))]
            taken = pa.array(np.column_stack(step).ravel() if step else np.empty(0, np.int64))
            steps = pa.StructArray.from_arrays([
                pa.concat_arrays([pa.array(own, pa.string()), above.field(name).cast(pa.string())]).take(taken)
                for name, own in (("before", before), ("after", after))], ["before", "after"])
            offsets = pa.array(np.arange(count + 1) * len(step), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(batch["tree"][i], count), pa.repeat(root, count), pa.array(block.as_py() * BLOCK + np.arange(count)),
                 nodes.take(pa.array(log_places(count, 0, levels))), rows, pa.ListArray.from_arrays(offsets, steps)],
                ["tree", "root", "place", "leaf", "row", "proof"])


def prove(tiers: list[DataFrame], roots: DataFrame) -> DataFrame:
    """Every leaf with its ``row``, its tree's root and its ``proof``: per level the digests before and after its own.

    ``roots`` (tree, root, proof) continues the proofs beyond the roots of the trees.
    """
    upper = None
    for tier in reversed(tiers):
        blocks = tier.join(roots, "tree").withColumn(
            "above", F.when(F.col("size") <= BLOCK, F.col("proof")))
        if upper is not None:
            further = upper.select("tree", F.col("place").alias("block"), F.col("proof").alias("further"))
            blocks = blocks.join(further, ["tree", "block"], "left").withColumn("above", F.coalesce("above", "further"))
        row = tier.schema["rows"].dataType.elementType.simpleString()
        upper = blocks.select("tree", "root", "block", "size", "nodes", "rows", "above").mapInArrow(
            block_proofs, f"tree string, root string, place long, leaf string, row {row}, proof {STEPS}")
    return upper


def fold(leaf: str, proof: str) -> Column:
    """The root that a leaf and its siblings give."""
    return F.aggregate(proof, F.col(leaf), lambda digest, step: F.sha2(
        F.concat(step["before"], digest, step["after"]), 256))


def check_copies(rows: DataFrame, fields: list[str], received: dict[str, str], group: str, key: str) -> DataFrame:
    """Build the manifest of ``rows`` and check a received copy of each row against it.

    Leaves hold ``fields``; their trees are the values of ``group`` (null is one
    too), each in the order of ``key``, with ties in that of the digests.
    ``received`` names the columns that hold the received values of fields.
    One row per input row: the key, leaf, subroot (of its group), root (of all),
    proof, the root folded from the received copy, and whether it is verified.
    Nulls are values of their own; an empty table gives no rows.
    """
    leaves = rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.col(key).alias("key"), leaf_digest([F.col(name) for name in fields]).alias("digest"),
        leaf_digest([F.col(received.get(name, name)) for name in fields]).alias("copy"))
    tiers = write_log(number_leaves(leaves, ["key", "digest"]).withColumn("row", F.struct("key", "copy")))
    # The groups' roots are the leaves of one more tree.
    subroots = tree_roots(tiers).select(F.lit("").alias("tree"), F.col("tree").alias("row"), F.col("root").alias("digest"))
    top = write_log(number_leaves(subroots, ["row"]))
    above = materialize(prove(top, tree_roots(top).withColumn("proof", F.array().cast(STEPS))), "subroots")
    proofs = prove(tiers, above.select(F.col("row").alias("tree"), F.col("leaf").alias("root"), "proof"))
    root = tree_roots(top).first()
    return proofs.select(
        F.col("row.key").alias(key), "leaf", F.col("root").alias("subroot"),
        F.lit(root and root["root"]).cast("string").alias("root"), "proof", fold("row.copy", "proof").alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
