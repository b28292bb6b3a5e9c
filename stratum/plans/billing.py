"""Resolving each customer's ultimate payer along bill-to links.

Pointer jumping: every customer starts pointing at its bill-to customer, and
each round replaces a pointer by the pointer of its target, doubling the
path length covered.  Paths of length d finish in about log2(d) rounds of
one join each, whatever the number of customers; rows that have reached a
customer billing itself, or an id with no customer row, are set aside as
finished.  Rows still unfinished after enough rounds to cover every possible
path lie on a cycle and get a null root.  Each round's state is
checkpointed to the session's checkpoint folder to keep the plan short.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.typing import parse
from stratum.operators.versions import customer_latest
from stratum.session import shared_dir
from stratum.sources.extracts import read_extract

RESULT_SCHEMA = "customer_id bigint, root_customer_id bigint, depth int"


def resolve_roots(edges: DataFrame) -> DataFrame:
    """``edges`` (customer_id, bill_to) -> (customer_id, root_customer_id, depth)."""
    spark = edges.sparkSession
    shared_dir(spark)
    nodes = edges.select("customer_id").distinct()
    # A link to an id without a customer row ends the path at the customer itself.
    known = edges.join(nodes.select(F.col("customer_id").alias("bill_to")), "bill_to", "left_semi")
    terminal = edges.where(
        (F.col("bill_to") == F.col("customer_id"))
    ).select("customer_id").unionByName(
        edges.join(known.select("customer_id"), "customer_id", "left_anti").select("customer_id"))
    done = terminal.select("customer_id", F.col("customer_id").alias("root_customer_id"),
                           F.lit(0).alias("depth"))
    # Active pointers: (customer, target, links followed so far), target not yet known to be final.
    active = known.where(F.col("bill_to") != F.col("customer_id")).select(
        "customer_id", F.col("bill_to").alias("target"), F.lit(1).alias("depth")).checkpoint()
    # One pointer per non-final node; final nodes have none, so a pointer into a
    # final node stays where it is when the pointers double.
    jump = active.select(F.col("customer_id").alias("target"), F.col("target").alias("next"),
                         F.col("depth").alias("step"))
    finished = [done]
    total = max(nodes.count(), 1)
    for _ in range(int(math.ceil(math.log2(total))) + 2):
        if active.isEmpty():
            break
        step = active.join(jump, "target", "left")
        # No pointer from the target: the target is final.
        finished.append(step.where(F.col("next").isNull()).select(
            "customer_id", F.col("target").alias("root_customer_id"), "depth"))
        active = step.where(F.col("next").isNotNull()).select(
            "customer_id", F.col("next").alias("target"), (F.col("depth") + F.col("step")).alias("depth")
        ).checkpoint()
        jump = jump.join(jump.select(F.col("target").alias("next"), F.col("next").alias("next2"),
                                     F.col("step").alias("step2")), "next", "left").select(
            "target", F.coalesce("next2", "next").alias("next"),
            (F.col("step") + F.coalesce("step2", F.lit(0))).alias("step")).checkpoint()
    cycles = active.select("customer_id", F.lit(None).cast("bigint").alias("root_customer_id"),
                           F.lit(None).cast("int").alias("depth"))
    out = finished[0]
    for f in finished[1:] + [cycles]:
        out = out.unionByName(f)
    return out.select(F.col("customer_id").cast("bigint"), F.col("root_customer_id").cast("bigint"),
                      F.col("depth").cast("int"))


def bill_to_root(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every current customer's ultimate payer and the number of bill-to links to it."""
    current = customer_latest(read_extract(spark, source_dir, "sales_customer"), ["BillToCustomerID"])
    edges = current.select(parse(F.col("CustomerID"), "bigint").alias("customer_id"),
                           parse(F.col("BillToCustomerID"), "bigint").alias("bill_to")).where(
        F.col("customer_id").isNotNull())
    return resolve_roots(edges)
