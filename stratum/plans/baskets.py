"""Stock items bought together: frequent pairs over invoice baskets.

An invoice's basket is the set of distinct stock items on its lines (credit
notes excluded).  A pair can only reach the support threshold if both of its
items do, so baskets are first cut down to the frequent items (a grouped
count, then a join with that short list); pairs are formed only from those
and counted with a partial aggregate.  The frequent-item list holds at most
(items per basket) / min_support entries, and is broadcast only after its
size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.typing import parse
from stratum.operators.joins import small_side
from stratum.operators.versions import invoice_latest, invoice_line_latest
from stratum.session import fresh_dir
from stratum.sources.extracts import read_extract


def baskets(lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Distinct (invoice_id, stock_item_id) of lines with an item, on invoices that are not credit notes."""
    items = invoice_line_latest(lines, ["InvoiceID", "StockItemID"]).select(
        parse(F.col("InvoiceID"), "bigint").alias("invoice_id"),
        parse(F.col("StockItemID"), "bigint").alias("stock_item_id"),
    ).where(F.col("stock_item_id").isNotNull())
    sales = invoice_latest(invoices, ["IsCreditNote"]).select(
        parse(F.col("InvoiceID"), "bigint").alias("invoice_id"),
        parse(F.col("IsCreditNote"), "boolean").alias("is_credit_note"),
    ).where(~F.coalesce(F.col("is_credit_note"), F.lit(False))).select("invoice_id")
    return items.join(sales, "invoice_id", "left_semi").distinct()


def frequent_pairs(basket: DataFrame, min_support: float) -> DataFrame:
    invoices = basket.select("invoice_id").distinct().count()
    threshold = min_support * invoices
    item_counts = basket.groupBy("stock_item_id").agg(F.count(F.lit(1)).alias("item_invoices"))
    frequent = small_side(item_counts.where(F.col("item_invoices") >= F.lit(threshold)))
    kept = basket.join(frequent.select("stock_item_id"), "stock_item_id", "left_semi")
    a = kept.select("invoice_id", F.col("stock_item_id").alias("item_a"))
    b = kept.select("invoice_id", F.col("stock_item_id").alias("item_b"))
    pairs = a.join(b, "invoice_id").where(F.col("item_a") < F.col("item_b"))
    counted = pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("invoice_count")).where(
        F.col("invoice_count") >= F.lit(threshold))
    with_a = counted.join(frequent.select(F.col("stock_item_id").alias("item_a"), "item_invoices"), "item_a")
    return with_a.select(
        "item_a", "item_b", "invoice_count",
        (F.col("invoice_count") / F.lit(float(max(invoices, 1)))).alias("support"),
        (F.col("invoice_count") / F.col("item_invoices")).alias("confidence"),
    )


def frequent_item_pairs(spark: SparkSession, source_dir: str, min_support: float = 0.001) -> DataFrame:
    """Pairs of stock items on at least ``min_support`` of the sales invoices that have lines."""
    stored = fresh_dir(spark, "baskets")
    baskets(read_extract(spark, source_dir, "sales_invoice_line"), read_extract(spark, source_dir, "sales_invoice")).write.parquet(stored)
    return frequent_pairs(spark.read.parquet(stored), min_support)
