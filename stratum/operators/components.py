"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, first: str, second: str) -> DataFrame:
    """(id, component) for every id on an edge; the component is its smallest reachable id.

    Alternates two star steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows.  Each step is one
    aggregation and one join, so no component is ever gathered in one place, and chains
    shorten exponentially.  Edges with a null end and loops are ignored.  The lineage is
    cut after every round in the session's checkpoint folder.
    """
    pairs = edges.select(F.greatest(first, second).alias("high"), F.least(first, second).alias("low"))
    pairs = pairs.where("high <> low").distinct().checkpoint()
    seen = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("low").alias("high"), F.col("high").alias("low")))
        lowest = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("root"))
        # Larger neighbours move to the smallest node known here.
        large = both.join(lowest, "high").where("low > high").select(F.col("low").alias("high"), F.col("root").alias("low"))
        large = large.where("high <> low").distinct()
        # Smaller neighbours, and the node itself, do the same.
        least = large.groupBy("high").agg(F.min("low").alias("root"))
        small = large.join(least, "high").where("low <> root").select(F.col("low").alias("high"), F.col("root").alias("low"))
        pairs = small.unionByName(least.withColumnRenamed("root", "low")).distinct().checkpoint()
        told = tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
        if told == seen:
            break
        seen = told
    roots = pairs.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct()
    return pairs.select(F.col("high").alias("id"), F.col("low").alias("component")).unionByName(roots)
