"""Typical orders in which customers buy stock items one after another.

A customer shows a sequence if they bought its items in that order, each on a later day than
the one before and at most ``max_gap_days`` later.  Frequent sequences are extended item by
item.  All that is remembered of a customer is on which days they can have completed each
sequence; later purchases within the gap extend it.  A sequence can only be frequent if it
is so without its first and without its last item, so others are dropped before counting.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.typing import parse
from stratum.operators.versions import invoice_latest, invoice_line_latest
from stratum.session import shared_dir
from stratum.sources.extracts import read_extract


def item_days(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """(customer_id, item, day): the days on which each customer bought each stock item, credit notes left out."""
    items = invoice_line_latest(lines, ["InvoiceID", "StockItemID"]).select("InvoiceID", parse(F.col("StockItemID"), "bigint").alias("item"))
    sales = invoice_latest(invoices, ["CustomerID", "InvoiceDate", "IsCreditNote"]).where(
        ~F.coalesce(parse(F.col("IsCreditNote"), "boolean"), F.lit(False))).select(
        "InvoiceID", parse(F.col("CustomerID"), "bigint").alias("customer_id"), F.unix_date(parse(F.col("InvoiceDate"), "date")).alias("day"))
    return items.join(sales, "InvoiceID").select("customer_id", "item", "day").dropna().distinct()


def frequent_sequences(bought: DataFrame, max_gap_days: int = 30, min_support: float = 0.1) -> DataFrame:
    """(items, customer_count, support) of every sequence of two or more items that ``min_support`` of the customers show.

    ``bought`` holds customer_id, item and day (a number), each combination once.
    """
    if max_gap_days < 1:
        raise ValueError("items of a sequence are bought on different days: max_gap_days must be 1 or more")
    shared_dir(bought.sparkSession)
    bought = bought.select("customer_id", "item", "day").checkpoint()
    total = bought.select("customer_id").distinct().count()

    def frequent(states: DataFrame) -> DataFrame:
        counts = states.select("items", "customer_id").distinct().groupBy("items").agg(F.count(F.lit(1)).alias("customer_count"))
        support = F.col("customer_count") / F.lit(max(1, total))
        return counts.withColumn("support", support).where(F.col("support") >= min_support).checkpoint()

    states = bought.select(F.array("item").alias("items"), "customer_id", "day")
    known = frequent(states)
    # Days meet in spans as long as the gap, so that a purchase looks back over two spans, not over all days.
    span = F.floor(F.col("day") / max_gap_days)
    later = bought.join(known.select(F.col("items")[0].alias("item")), "item", "left_semi").select(
        "customer_id", "item", F.col("day").alias("next_day"), F.explode(F.array(span, span - 1)).alias("span")).checkpoint()
    found = []
    while not known.isEmpty():
        kept = states.join(known, "items", "left_semi").withColumn("span", span)
        met = kept.join(later, ["customer_id", "span"]).where((F.col("next_day") > F.col("day")) & (F.col("next_day") <= F.col("day") + max_gap_days))
        longer = met.select(F.concat("items", F.array("item")).alias("items"), "customer_id", F.col("next_day").alias("day")).distinct()
        without_first = known.select(F.col("items").alias("rest"))
        states = longer.withColumn("rest", F.expr("slice(items, 2, size(items) - 1)")).join(without_first, "rest", "left_semi").drop("rest").checkpoint()
        known = frequent(states)
        found.append(known)
    if not found:
        return known
    return reduce(DataFrame.unionByName, found)


def purchase_sequences(spark: SparkSession, source_dir: str, max_gap_days: int = 30, min_support: float = 0.1) -> DataFrame:
    """Frequent purchase sequences of all customers."""
    return frequent_sequences(item_days(read_extract(spark, source_dir, "sales_invoice_line"), read_extract(spark, source_dir, "sales_invoice")),
                              max_gap_days, min_support)
