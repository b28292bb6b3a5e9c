"""Audits for master data and pricing: who changed what, and what was charged off the list price."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.functions.typing import TYPES, parse
from stratum.operators.joins import small_side
from stratum.operators.versions import as_timestamp, distinct_versions, invoice_latest
from stratum.plans.sales import MONEY, money, sales_lines
from stratum.sources.extracts import read_extract

#: The tables whose changes are logged, and their ids.
MASTER_TABLES = {
    "sales_customer": "CustomerID",
    "warehouse_stock_item": "StockItemID",
    "sales_customer_category": "CustomerCategoryID",
}
#: Columns that differ between versions by nature.
VERSION_COLUMNS = ("ValidFrom", "ValidTo", "LastEditedBy", "year", "month")


def _shown(column: str, kind: str) -> Column:
    """The exact text, null if missing; booleans as True or False however they are spelled."""
    text = F.when((F.col(column) != "") & (F.upper(column) != "NULL"), F.col(column))
    if kind != "boolean":
        return text
    truth = parse(F.col(column), "boolean")
    return F.when(truth, "True").when(~truth, "False").otherwise(text)


def column_changes(rows: DataFrame, table: str, key: str) -> DataFrame:
    """One row per version and column that differs from the version before it.

    Rows with the same id and ValidFrom are copies of one version; they are reduced
    before the window, which so sees a handful of rows per id.
    """
    compared = [c for c, _ in TYPES[table].items() if c != key and c not in VERSION_COLUMNS]
    versions = distinct_versions(rows, [key, "ValidFrom"]).select(
        parse(F.col(key), "bigint").alias("entity_id"), as_timestamp("ValidFrom").alias("changed_at"),
        parse(F.col("LastEditedBy"), "bigint").alias("changed_by"),
        F.struct(*(_shown(c, TYPES[table][c]).alias(c) for c in compared)).alias("new"))
    by_time = Window.partitionBy("entity_id").orderBy("changed_at")
    pairs = versions.withColumn("old", F.lag("new").over(by_time)).where("old IS NOT NULL")
    changes = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(f"old.{c}").alias("old_value"),
                                 F.col(f"new.{c}").alias("new_value")) for c in compared))
    differing = F.filter(changes, lambda c: ~c["old_value"].eqNullSafe(c["new_value"]))
    return pairs.select(F.lit(table).alias("table_name"), "entity_id", "changed_at", "changed_by", F.inline(differing))


def master_data_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every change to customers, stock items and customer categories, column by column."""
    return reduce(DataFrame.unionByName, (
        column_changes(read_extract(spark, source_dir, table), table, key) for table, key in MASTER_TABLES.items()))


def price_differences(lines: DataFrame, invoices: DataFrame, items: DataFrame) -> DataFrame:
    """Invoice lines charged at another price than the item's list price on the invoice date.

    ``shortfall`` is what the difference is worth, negative if too much was charged.
    Lines without an invoice, a quantity, a price or a list price valid that day cannot
    be compared and are left out.
    """
    dates = invoice_latest(invoices, ["InvoiceDate"]).select(
        parse(F.col("InvoiceID"), "bigint").alias("invoice_id"), parse(F.col("InvoiceDate"), "date").alias("invoice_date"))
    prices = distinct_versions(items.select("StockItemID", "ValidFrom", "ValidTo", "UnitPrice"), ["StockItemID", "ValidFrom"]).select(
        parse(F.col("StockItemID"), "bigint").alias("stock_item_id"), as_timestamp("ValidFrom").alias("valid_from"),
        as_timestamp("ValidTo").alias("valid_to"), parse(F.col("UnitPrice"), MONEY).alias("list_price"))
    sold = sales_lines(lines).where("quantity IS NOT NULL AND unit_price IS NOT NULL").select(
        "invoice_line_id", "invoice_id", "stock_item_id", "quantity", "unit_price").join(dates, "invoice_id")
    day = F.col("invoice_date").cast("timestamp_ntz")
    valid = (F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (day < F.col("valid_to")))
    # Validity periods may overlap; the version that began last counts.
    listed = sold.join(small_side(prices), "stock_item_id").where(valid).groupBy(
        "invoice_line_id", "stock_item_id", "invoice_date", "quantity", "unit_price").agg(
        F.max(F.struct("valid_from", "list_price"))["list_price"].alias("list_price"))
    return listed.where("unit_price <> list_price").withColumn(
        "shortfall", money((F.col("list_price") - F.col("unit_price")) * F.col("quantity")))


def invoiced_price_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """All invoice lines that were charged off the list price."""
    return price_differences(*(read_extract(spark, source_dir, t) for t in (
        "sales_invoice_line", "sales_invoice", "warehouse_stock_item")))
