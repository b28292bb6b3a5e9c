"""Approximate and sampled sales statistics.

Quantiles use Spark's mergeable quantile summaries (``percentile_approx``)
and distinct buyers its HyperLogLog++ counter (``approx_count_distinct``);
both aggregate partially per task, so a hot group is summarised map-side and
never gathered whole.  Heavy hitters are counted exactly, because the number
of stock items is small enough for an exact grouped count to be cheaper than
a sketch; the result is a superset of every item over the threshold.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.typing import present
from stratum.operators.joins import small_side
from stratum.operators.versions import invoice_line_latest
from stratum.plans.sales import MONEY, _fact, item_groups, sales_invoices, sales_lines
from stratum.sources.extracts import read_extract

QUANTILE_ACCURACY = 10_000


def approx_line_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quartiles of line sales amount per stock group (rank error below 1%)."""
    lines = _fact(spark, source_dir).select("stock_item_id", "amount")
    pairs = small_side(item_groups(read_extract(spark, source_dir, "warehouse_stock_item_stock_group")))
    q = F.percentile_approx("amount", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    per_group = lines.join(pairs, "stock_item_id").groupBy("stock_group_id").agg(q.alias("q"))
    return per_group.select(
        "stock_group_id",
        F.col("q")[0].cast(MONEY).alias("p25"),
        F.col("q")[1].cast(MONEY).alias("p50"),
        F.col("q")[2].cast(MONEY).alias("p75"),
    )


def approx_heavy_hitter_items(spark: SparkSession, source_dir: str, share: float = 0.005) -> DataFrame:
    """Stock items on at least ``share`` of all invoice lines, with their line counts."""
    lines = invoice_line_latest(read_extract(spark, source_dir, "sales_invoice_line"), ["StockItemID"])
    per_item = lines.groupBy(present(F.col("StockItemID")).alias("stock_item_id")).agg(
        F.count(F.lit(1)).alias("line_count")).where(F.col("stock_item_id").isNotNull())
    total = per_item.agg(F.sum("line_count").alias("total"))
    return per_item.join(F.broadcast(total), F.col("line_count") >= share * F.col("total")).drop("total")


def sampled_monthly_revenue(spark: SparkSession, source_dir: str, fraction: float = 0.01,
                            seed: int | None = None) -> DataFrame:
    """Monthly sales amount estimated from a random sample of lines, scaled by 1/fraction.

    A line is drawn by a seeded hash of its id, so all its versions are drawn together and
    only the sample is typed and joined.  A month with invoices but no drawn line gives 0.
    """
    seed = random.getrandbits(31) if seed is None else seed
    drawn = F.pmod(F.xxhash64("InvoiceLineID", F.lit(seed)), F.lit(1 << 40)) < int(fraction * (1 << 40))
    sample = sales_lines(read_extract(spark, source_dir, "sales_invoice_line").where(drawn)).select("invoice_id", "amount")
    sample = sample.groupBy("invoice_id").agg(F.sum("amount").cast("double").alias("amount"))
    inv = sales_invoices(read_extract(spark, source_dir, "sales_invoice")).where(F.col("invoice_date").isNotNull())
    joined = inv.select("invoice_id", "invoice_date").join(sample, "invoice_id", "left")
    return joined.groupBy(F.year("invoice_date").alias("year"), F.month("invoice_date").alias("month")).agg(
        (F.coalesce(F.sum("amount"), F.lit(0.0)) / F.lit(fraction)).alias("amount_estimate"))


def approx_distinct_buyers_per_item(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per stock item (HyperLogLog++, relative error ``rsd``)."""
    fact = _fact(spark, source_dir)
    return fact.groupBy("stock_item_id").agg(F.approx_count_distinct("customer_id", rsd).alias("buyers"))
