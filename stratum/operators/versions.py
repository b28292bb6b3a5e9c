"""Picking row versions: latest per key, current, as of a moment, histories.

Landing tables hold every version a source system exported, plus re-sent
copies.  "Latest per key" is computed as a grouped maximum of a struct whose
first fields are the ordering values: Spark aggregates it partially on the
map side, so a key repeated on a third of all rows is reduced inside each
task before the shuffle and never lands whole in one task.  The remaining
struct fields break ties deterministically (rows equal on key and order are
copies, so any of them is right).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.functions.typing import parse
from stratum.sources.extracts import read_extract

OPEN_END = "9999-12-31 23:59:59.999999"


def as_timestamp(c: str | Column) -> Column:
    """Landing timestamp text parsed by the typing rules (null if it does not parse)."""
    return parse(F.col(c) if isinstance(c, str) else c, "timestamp_ntz")


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` values.

    ``order`` is compared left to right; columns of ``df`` follow as tie-breakers.
    """
    cols = df.columns
    others = [c for c in cols if c not in keys]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in others])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in cols])


def _only(df: DataFrame, keep: list[str], columns: list[str] | None) -> DataFrame:
    """``df`` cut down to ``columns`` plus the key and ordering columns, so scans prune the rest."""
    if columns is None:
        return df
    return df.select(*dict.fromkeys(keep + list(columns)))


def invoice_latest(invoices: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Latest version of every invoice, by LastEditedWhen as a timestamp.

    ``columns`` limits the result to the columns a caller needs (plus key and
    order), which lets the scan skip the others, such as long comment texts.
    """
    df = _only(invoices, ["InvoiceID", "LastEditedWhen"], columns)
    if columns is None:
        # Whole rows are long, and an invoice has few versions: dealt out first, they are sorted
        # in the shuffle's small partitions, where a task would else sort all that it scans.
        df = df.repartition("InvoiceID")
    return latest_per_key(df, ["InvoiceID"], [as_timestamp("LastEditedWhen"), F.col("LastEditedWhen")])


def invoice_line_latest(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per InvoiceLineID: the one with the greatest LastEditedWhen."""
    df = _only(lines, ["InvoiceLineID", "LastEditedWhen"], columns)
    return latest_per_key(df, ["InvoiceLineID"], [as_timestamp("LastEditedWhen"), F.col("LastEditedWhen")])


def customer_latest(customers: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Current version of every customer: greatest ValidFrom."""
    df = _only(customers, ["CustomerID", "ValidFrom"], columns)
    return latest_per_key(df, ["CustomerID"], [as_timestamp("ValidFrom"), F.col("ValidFrom")])


def stock_item_latest(items: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Current version of every stock item: greatest ValidFrom."""
    df = _only(items, ["StockItemID", "ValidFrom"], columns)
    return latest_per_key(df, ["StockItemID"], [as_timestamp("ValidFrom"), F.col("ValidFrom")])


def versions_valid_at(df: DataFrame, key: str, as_of: str) -> DataFrame:
    """Per key, the version with ValidFrom <= as_of < ValidTo (open end counts as infinite).

    Several qualifying versions resolve to the greatest ValidFrom.
    """
    moment = F.lit(as_of).cast("timestamp_ntz")
    start = as_timestamp("ValidFrom")
    end = as_timestamp("ValidTo")
    valid = df.where((start <= moment) & (end.isNull() | (moment < end)))
    return latest_per_key(valid, [key], [as_timestamp("ValidFrom"), F.col("ValidFrom")])


def distinct_versions(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per distinct key combination (rows equal on the keys are copies)."""
    return latest_per_key(df, keys, [F.lit(0)])


# Queries over the extracts ---------------------------------------------------

def invoice_latest_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest version of every invoice across all landing folders, as stored."""
    return invoice_latest(read_extract(spark, source_dir, "sales_invoice"))


def invoice_line_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoice lines without repeats: one row per InvoiceLineID, latest edit."""
    return invoice_line_latest(read_extract(spark, source_dir, "sales_invoice_line"))


def customer_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current version of every customer, as stored."""
    return customer_latest(read_extract(spark, source_dir, "sales_customer"))


def stock_item_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current version of every stock item, as stored."""
    return stock_item_latest(read_extract(spark, source_dir, "warehouse_stock_item"))


def customer_as_of(spark: SparkSession, source_dir: str, as_of: str = "2015-01-01 00:00:00") -> DataFrame:
    """Each customer's version valid at ``as_of``; customers first valid later are absent."""
    return versions_valid_at(read_extract(spark, source_dir, "sales_customer"), "CustomerID", as_of)


def customer_history_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's versions with clean validity intervals.

    valid_to is the next version's valid_from (null for the last version),
    whatever the stored ValidTo says.  The window runs per customer over at
    most a handful of versions, after the copies have been removed.
    """
    customers = read_extract(spark, source_dir, "sales_customer")
    cut = customers.select("CustomerID", "ValidFrom", "CreditLimit", "IsOnCreditHold")
    versions = distinct_versions(cut, ["CustomerID", "ValidFrom"]).select(
        parse(F.col("CustomerID"), "bigint").alias("customer_id"),
        as_timestamp("ValidFrom").alias("valid_from"),
        parse(F.col("CreditLimit"), "decimal(18,2)").alias("credit_limit"),
        parse(F.col("IsOnCreditHold"), "boolean").alias("on_credit_hold"),
    )
    w = Window.partitionBy("customer_id").orderBy("valid_from")
    return versions.select(
        "customer_id",
        "valid_from",
        F.lead("valid_from").over(w).alias("valid_to"),
        F.row_number().over(w).alias("version_no"),
        F.lead("valid_from").over(w).isNull().alias("is_current"),
        "credit_limit",
        "on_credit_hold",
    )


def stock_item_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every first version of an item and every version whose unit price changed.

    ``change_pct`` is null after a price of zero.
    """
    items = read_extract(spark, source_dir, "warehouse_stock_item")
    cut = items.select("StockItemID", "ValidFrom", "UnitPrice")
    versions = distinct_versions(cut, ["StockItemID", "ValidFrom"]).select(
        parse(F.col("StockItemID"), "bigint").alias("stock_item_id"),
        as_timestamp("ValidFrom").alias("valid_from"),
        parse(F.col("UnitPrice"), "decimal(18,2)").alias("unit_price"),
    )
    w = Window.partitionBy("stock_item_id").orderBy("valid_from")
    with_prev = versions.select(
        "*",
        F.lag("unit_price").over(w).alias("previous_price"),
        F.row_number().over(w).alias("_n"),
    )
    changed = (F.col("_n") == 1) | ~F.col("unit_price").eqNullSafe(F.col("previous_price"))
    return with_prev.where(changed).select(
        "stock_item_id",
        "valid_from",
        "unit_price",
        "previous_price",
        (F.try_divide(F.col("unit_price").cast("double") - F.col("previous_price").cast("double"),
                      F.col("previous_price").cast("double")) * 100).alias("change_pct"),
    )
