"""Distinct customers of every stock item over any period, from small monthly summaries.

Distinct counts of months can't be added up: a customer who buys in two months would count
twice.  Sketches can be merged, though.  One sketch of the buyers is stored per item and
month; a period's estimate merges those of its months and never goes back to the sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.typing import parse
from stratum.operators.sinks import job_table, replace_table
from stratum.operators.versions import invoice_latest, invoice_line_latest
from stratum.sources.extracts import read_extract

#: 2^12 registers: a standard error of about 1.6% for many buyers, next to none for few.
PRECISION = 12


def buyer_summaries(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """(stock_item_id, month, buyers): a sketch of the customers who bought an item in a month, counted from year 0.

    Credit notes are left out, and so are lines without an invoice or a stock item.
    """
    items = invoice_line_latest(lines, ["InvoiceID", "StockItemID"]).select(
        "InvoiceID", parse(F.col("StockItemID"), "bigint").alias("stock_item_id")).where("stock_item_id IS NOT NULL")
    date = parse(F.col("InvoiceDate"), "date")
    sales = invoice_latest(invoices, ["CustomerID", "InvoiceDate", "IsCreditNote"]).where(
        ~F.coalesce(parse(F.col("IsCreditNote"), "boolean"), F.lit(False))).select(
        "InvoiceID", parse(F.col("CustomerID"), "bigint").alias("customer_id"), (F.year(date) * 12 + F.month(date) - 1).alias("month"))
    return items.join(sales, "InvoiceID").where("month IS NOT NULL").groupBy("stock_item_id", "month").agg(
        F.hll_sketch_agg("customer_id", PRECISION).alias("buyers"))


def buyers_between(summaries: DataFrame, first: int, last: int) -> DataFrame:
    """(stock_item_id, buyers): estimated distinct customers per item sold in the months ``first`` to ``last``."""
    merged = summaries.where(F.col("month").between(first, last)).groupBy("stock_item_id").agg(F.hll_union_agg("buyers").alias("buyers"))
    return merged.select("stock_item_id", F.hll_sketch_estimate("buyers").alias("buyers"))


def rolling_buyers(summaries: DataFrame, months: int = 12) -> DataFrame:
    """(stock_item_id, month, buyers) for every month from an item's first sale to the latest sale of all.

    ``buyers`` estimates the distinct customers in the ``months`` up to and including that
    one, given as its first day.
    """
    latest = summaries.agg(F.max("month")).first()[0]
    reach = F.sequence(F.col("month"), F.least(F.col("month") + months - 1, F.lit(latest)))
    merged = summaries.select("stock_item_id", "buyers", F.explode(reach).alias("month")).groupBy("stock_item_id", "month").agg(
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers"))
    grid = summaries.groupBy("stock_item_id").agg(F.min("month").alias("first")).select(
        "stock_item_id", F.explode(F.sequence(F.col("first"), F.lit(latest))).alias("month"))
    day = F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1))
    return grid.join(merged, ["stock_item_id", "month"], "left").select(
        "stock_item_id", day.alias("month"), F.coalesce("buyers", F.lit(0).cast("long")).alias("buyers"))


def rolling_item_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each stock item's distinct customers over twelve months, month by month, from a stored table of summaries."""
    summaries = buyer_summaries(read_extract(spark, source_dir, "sales_invoice_line"), read_extract(spark, source_dir, "sales_invoice"))
    return rolling_buyers(replace_table(summaries, job_table(spark, "item_month_buyers")))
