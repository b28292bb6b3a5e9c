"""The sales star schema: dimensions that keep every version, and a fact that points to the version valid when invoiced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.typing import TYPES, parse
from stratum.operators.sinks import ensure_database, replace_table
from stratum.operators.versions import distinct_versions
from stratum.plans.sales import sales_invoices, sales_lines
from stratum.session import fresh_dir, unique_name
from stratum.sources.extracts import read_extract


def dimension(rows: DataFrame, entity: str, key: str) -> DataFrame:
    """Every distinct (key, ValidFrom) version in typed columns; values that do not parse are null."""
    return distinct_versions(rows, [key, "ValidFrom"]).select(*(parse(F.col(c), t).alias(c) for c, t in TYPES[entity].items()))


def with_version(sales: DataFrame, versions: DataFrame, column: str, key: str, name: str) -> DataFrame:
    """``sales`` with the ValidFrom, as ``name``, of the version that was valid on the invoice date.

    Of several the one that began last counts; if none was valid, the earliest one.  The
    version is looked up once per distinct key and day, so a key on many lines costs no
    more than others, and no line is dropped or repeated.
    """
    day = F.col("invoice_date").cast("timestamp_ntz")
    valid = (F.col("ValidFrom") <= day) & (F.col("ValidTo").isNull() | (day < F.col("ValidTo")))
    periods = versions.select(F.col(key).alias(column), "ValidFrom", "ValidTo")
    found = sales.select(column, "invoice_date").distinct().join(periods, column).groupBy(column, "invoice_date").agg(
        F.coalesce(F.max(F.when(valid, F.col("ValidFrom"))), F.min("ValidFrom")).alias(name))
    return sales.join(found, [column, "invoice_date"], "left")


def build_star_schema(spark: SparkSession, lines: DataFrame, invoices: DataFrame, customers: DataFrame, items: DataFrame,
                      database: str) -> DataFrame:
    """Write ``dim_customer``, ``dim_stock_item`` and ``fact_sales`` to ``database``; return the fact."""
    customer = replace_table(dimension(customers, "sales_customer", "CustomerID"), f"{database}.dim_customer")
    item = replace_table(dimension(items, "warehouse_stock_item", "StockItemID"), f"{database}.dim_stock_item")
    # The lines are read three times below: stored once, they are picked and joined once.
    stored = fresh_dir(spark, "sales-lines")
    sales_lines(lines, profit=True).join(
        sales_invoices(invoices).select("invoice_id", "invoice_date", "customer_id"), "invoice_id").write.parquet(stored)
    sales = with_version(spark.read.parquet(stored), customer, "customer_id", "CustomerID", "customer_valid_from")
    sales = with_version(sales, item, "stock_item_id", "StockItemID", "stock_item_valid_from")
    return replace_table(sales.select(
        "invoice_line_id", "invoice_id", "invoice_date", "customer_id", "customer_valid_from", "stock_item_id",
        "stock_item_valid_from", "quantity", "amount", "profit"), f"{database}.fact_sales")


def sales_star_schema(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Build the star schema from the extracts, in a new database if none is named."""
    database = database or ensure_database(spark, unique_name("star"), fresh_dir(spark, "db-star"))
    tables = ("sales_invoice_line", "sales_invoice", "sales_customer", "warehouse_stock_item")
    return build_star_schema(spark, *(read_extract(spark, source_dir, t) for t in tables), database)
