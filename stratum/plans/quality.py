"""Data-quality reports over the landing tables.

All reports are grouped aggregates or anti-joins.  Where a report needs both
row-level and key-level counts, rows are first collapsed to distinct values
with their multiplicity (a partial aggregate), so hot keys and repeated rows
are reduced map-side before any shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.typing import INVOICE_LINE_TYPES, parse, typed
from stratum.operators.joins import small_side
from stratum.operators.versions import (as_timestamp, distinct_versions, invoice_latest, invoice_line_latest,
                                        stock_item_latest)
from stratum.sources.extracts import read_extract
from stratum.spec import SPECS

LANDING_TABLES = tuple(SPECS)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def partition_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per table and landing folder (year, month)."""
    return _union([
        df.groupBy(F.lit(name).alias("table_name"), "year", "month").agg(F.count(F.lit(1)).alias("row_count"))
        for name, df in tables.items()
    ])


def _tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {name: read_extract(spark, source_dir, name) for name in LANDING_TABLES}


def landing_partition_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count landing rows per entity, year and month folder."""
    return partition_counts(_tables(spark, source_dir))


def key_duplicates(name: str, df: DataFrame) -> DataFrame:
    """Rows, distinct rows, distinct keys and repeated keys of one table (key = first column)."""
    key = df.columns[0]
    # Rows are told apart by a digest, so long texts are not shuffled.
    digest = F.sha2(F.to_json(F.struct(*df.columns)), 256).alias("_row")
    rows = df.select(key, digest).groupBy(key, "_row").agg(F.count(F.lit(1)).alias("_n"))
    per_key = rows.groupBy(key).agg(F.sum("_n").alias("_kn"), F.count(F.lit(1)).alias("_distinct"))
    return per_key.agg(
        F.lit(name).alias("table_name"),
        F.sum("_kn").cast("bigint").alias("row_count"),
        F.sum("_distinct").cast("bigint").alias("distinct_rows"),
        F.count(key).alias("distinct_keys"),
        F.count(F.when(F.col(key).isNotNull() & (F.col("_kn") > 1), F.lit(1))).alias("repeated_keys"),
    )


def key_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landing table: rows, distinct rows, distinct keys and keys on more than one row."""
    return _union([key_duplicates(name, df) for name, df in _tables(spark, source_dir).items()])


def null_profile(name: str, df: DataFrame) -> DataFrame:
    """Missing, NULL-text, blank and distinct counts of every column of one table.

    The table is unpivoted to (column, value) and collapsed to distinct values
    with their counts, so each column's profile is one grouped aggregate.  Long
    values are told apart by a digest.
    """
    cols = df.columns
    melted = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                            for c in cols])).alias("cv")
    ).select("cv.column_name", "cv.value")
    v = F.col("value")
    kind = F.when(v.isNull(), "null").when(F.upper(F.trim(v)) == "NULL", "text").when(v.rlike(r"^\s*$"), "blank").otherwise("value")
    short = F.when(F.length(v) > 64, F.sha2(v, 256)).otherwise(v)
    per_value = melted.select("column_name", kind.alias("kind"), short.alias("value")).groupBy(
        "column_name", "kind", "value").agg(F.count(F.lit(1)).alias("_n"))
    of = lambda name: F.sum(F.when(F.col("kind") == name, F.col("_n")).otherwise(0)).cast("bigint")
    return per_value.groupBy("column_name").agg(
        F.sum("_n").cast("bigint").alias("row_count"),
        of("null").alias("null_count"), of("text").alias("null_text_count"), of("blank").alias("blank_count"),
        F.count("value").alias("distinct_count"),
    ).select(F.lit(name).alias("table_name"), "column_name", "row_count", "null_count", "null_text_count",
             "blank_count", "distinct_count")


def column_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every column of every landing table for missing, NULL-text and blank values."""
    return _union([null_profile(name, df) for name, df in _tables(spark, source_dir).items()])


def orphan_invoice_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoice lines (latest row per line) whose InvoiceID no invoice extract holds."""
    lines = invoice_line_latest(read_extract(spark, source_dir, "sales_invoice_line"),
                                ["InvoiceID", "year", "month"])
    invoice_ids = read_extract(spark, source_dir, "sales_invoice").select("InvoiceID").distinct()
    orphans = lines.join(invoice_ids, "InvoiceID", "left_anti")
    return orphans.select(F.col("InvoiceLineID").alias("invoice_line_id"),
                          F.col("InvoiceID").alias("invoice_id"), "year", "month")


def _missing(a: str, b: str, a_missing, b_missing) -> F.Column:
    return (F.when(a_missing & b_missing, F.lit("both"))
            .when(a_missing, F.lit(a)).when(b_missing, F.lit(b)))


def orphan_invoice_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest invoices whose customer or bill-to customer is in no customer extract."""
    inv = invoice_latest(read_extract(spark, source_dir, "sales_invoice"), ["CustomerID", "BillToCustomerID"])
    ids = small_side(read_extract(spark, source_dir, "sales_customer").select(
        F.col("CustomerID").alias("_id")).distinct())
    flagged = (
        inv.join(ids.withColumn("_c", F.lit(True)), inv["CustomerID"] == F.col("_id"), "left").drop("_id")
        .join(ids.withColumn("_b", F.lit(True)), inv["BillToCustomerID"] == F.col("_id"), "left").drop("_id")
    )
    missing = _missing("customer", "bill_to", F.col("_c").isNull(), F.col("_b").isNull())
    return flagged.select(
        F.col("InvoiceID").alias("invoice_id"), F.col("CustomerID").alias("customer_id"),
        F.col("BillToCustomerID").alias("bill_to_customer_id"), missing.alias("missing"),
    ).where(F.col("missing").isNotNull())


def orphan_stock_group_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item-to-group links naming an item or a group that no extract holds."""
    links = distinct_versions(read_extract(spark, source_dir, "warehouse_stock_item_stock_group"),
                              ["StockItemStockGroupID"])
    items = small_side(read_extract(spark, source_dir, "warehouse_stock_item").select(
        F.col("StockItemID").alias("_i")).distinct().withColumn("_item", F.lit(True)))
    groups = small_side(read_extract(spark, source_dir, "warehouse_stock_group").select(
        F.col("StockGroupID").alias("_g")).distinct().withColumn("_group", F.lit(True)))
    flagged = (links.join(items, links["StockItemID"] == F.col("_i"), "left")
               .join(groups, links["StockGroupID"] == F.col("_g"), "left"))
    missing = _missing("item", "group", F.col("_item").isNull(), F.col("_group").isNull())
    return flagged.select(
        F.col("StockItemStockGroupID").alias("link_id"), F.col("StockItemID").alias("stock_item_id"),
        F.col("StockGroupID").alias("stock_group_id"), missing.alias("missing"),
    ).where(F.col("missing").isNotNull())


def invoice_line_amount_check(spark: SparkSession, source_dir: str, tolerance: str = "0.01") -> DataFrame:
    """Lines whose ExtendedPrice differs from Quantity x UnitPrice + TaxAmount by more than a cent."""
    lines = typed(invoice_line_latest(read_extract(spark, source_dir, "sales_invoice_line")),
                  INVOICE_LINE_TYPES)
    expected = F.round(F.col("Quantity") * F.col("UnitPrice") + F.col("TaxAmount"), 2).cast("decimal(18,2)")
    checked = lines.select(F.col("InvoiceLineID").alias("invoice_line_id"), expected.alias("expected"),
                           F.col("ExtendedPrice").alias("actual"))
    return checked.where(F.abs(F.col("actual") - F.col("expected")) > F.lit(tolerance).cast("decimal(18,2)"))


def invoice_item_totals_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoices whose stated dry and chiller item totals disagree with their lines.

    A line counts as chiller when its item's current version says so; lines
    with a missing or unknown item count as dry.
    """
    lines = invoice_line_latest(read_extract(spark, source_dir, "sales_invoice_line"),
                                ["InvoiceID", "StockItemID"]).select(
        parse(F.col("InvoiceID"), "bigint").alias("invoice_id"),
        parse(F.col("StockItemID"), "bigint").alias("stock_item_id"))
    items = small_side(stock_item_latest(read_extract(spark, source_dir, "warehouse_stock_item"),
                                         ["IsChillerStock"]).select(
        parse(F.col("StockItemID"), "bigint").alias("stock_item_id"),
        parse(F.col("IsChillerStock"), "boolean").alias("chiller")))
    flagged = lines.join(items, "stock_item_id", "left")
    counted = flagged.groupBy("invoice_id").agg(
        F.count(F.when(~F.coalesce(F.col("chiller"), F.lit(False)), F.lit(1))).cast("int").alias("dry_counted"),
        F.count(F.when(F.coalesce(F.col("chiller"), F.lit(False)), F.lit(1))).cast("int").alias("chiller_counted"))
    inv = invoice_latest(read_extract(spark, source_dir, "sales_invoice"),
                         ["TotalDryItems", "TotalChillerItems"]).select(
        parse(F.col("InvoiceID"), "bigint").alias("invoice_id"),
        parse(F.col("TotalDryItems"), "int").alias("dry_stated"),
        parse(F.col("TotalChillerItems"), "int").alias("chiller_stated"))
    joined = inv.join(counted, "invoice_id")
    bad = ~F.col("dry_stated").eqNullSafe(F.col("dry_counted")) | ~F.col("chiller_stated").eqNullSafe(
        F.col("chiller_counted"))
    return joined.where(bad).select("invoice_id", "dry_stated", "dry_counted", "chiller_stated", "chiller_counted")


def late_row_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many months after their edit month invoice and invoice line rows land."""
    frames = []
    for name in ("sales_invoice", "sales_invoice_line"):
        df = read_extract(spark, source_dir, name)
        edited = as_timestamp("LastEditedWhen")
        late = (parse(F.col("year"), "int") * 12 + parse(F.col("month"), "int")
                - (F.year(edited) * 12 + F.month(edited)))
        frames.append(df.groupBy(F.lit(name).alias("table_name"), late.cast("int").alias("months_late"))
                      .agg(F.count(F.lit(1)).alias("row_count")))
    return _union(frames)
