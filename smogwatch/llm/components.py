"""Connected components of a large graph, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogwatch.llm.tables import materialize


def _attach_to_smallest(links: DataFrame) -> DataFrame:
    """Give every link (node, other) the smallest node next to ``node``, itself included."""
    smallest = links.groupBy("node").agg(F.min("other").alias("smallest"))
    return links.join(smallest, "node").withColumn("smallest", F.least("node", "smallest"))


def connected_components(links: DataFrame) -> DataFrame:
    """For links (node, other): each linked node with the smallest node it can reach (component).

    Nodes may be of any type that can be ordered, but not null.  Every step
    only needs the smallest neighbour of a node, which is found by partial
    aggregation, so a node with very many links is never gathered in one task.
    """
    links = materialize(links.where("node != other").select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")
    ).distinct(), "components")
    state = None
    while True:
        both = links.union(links.select("other", "node"))
        large = _attach_to_smallest(both).where("other > node").select(
            F.col("other").alias("node"), F.col("smallest").alias("other")).distinct()
        attached = _attach_to_smallest(large)
        small = attached.select("node", "smallest").union(attached.select("other", "smallest"))
        links = materialize(small.where("node != smallest").distinct().toDF("node", "other"),
                            "components")
        before, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            return links.withColumnRenamed("other", "component")
