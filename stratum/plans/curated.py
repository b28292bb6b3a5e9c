"""Curated zone: typed tables with quarantines, and current typed tables.

``typed_entity`` turns every landing row of an entity into typed columns and
``quarantined_entity`` sets aside the rows with a value that does not parse.
``build_typed_table`` writes both as tables; ``curated_zone_build`` writes a
typed, deduplicated current table for each of the seven entities in one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.typing import TYPES, failing, parsed_rows, quarantine, sound, typed
from stratum.operators.sinks import ensure_database, replace_table
from stratum.operators.versions import (as_timestamp, customer_latest, distinct_versions,
                                        invoice_latest, invoice_line_latest, latest_per_key,
                                        stock_item_latest)
from stratum.session import fresh_dir, unique_name
from stratum.sources.extracts import read_extract


def typed_entity(spark: SparkSession, source_dir: str, entity: str) -> DataFrame:
    return typed(read_extract(spark, source_dir, entity), TYPES[entity])


def quarantined_entity(spark: SparkSession, source_dir: str, entity: str) -> DataFrame:
    return quarantine(read_extract(spark, source_dir, entity), TYPES[entity])


def build_typed_table(spark: SparkSession, source: DataFrame, entity: str, database: str) -> DataFrame:
    """Write ``<database>.<entity>`` (typed rows) and ``<database>.<entity>_quarantine``.

    Returns the typed table.  Each write is one pass over the source.
    """
    types = TYPES[entity]
    replace_table(quarantine(source, types), f"{database}.{entity}_quarantine")
    return replace_table(typed(source, types), f"{database}.{entity}")


def _job_database(spark: SparkSession, label: str) -> str:
    return ensure_database(spark, unique_name(label), fresh_dir(spark, f"db-{label}"))


def _typed_query(entity: str):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        return build_typed_table(spark, read_extract(spark, source_dir, entity), entity,
                                 _job_database(spark, "curated"))
    return run


invoice_typed = _typed_query("sales_invoice")
invoice_typed.__doc__ = "Typed invoices written with their quarantine; returns the typed table."
invoice_line_typed = _typed_query("sales_invoice_line")
invoice_line_typed.__doc__ = "Typed invoice lines written with their quarantine; returns the typed table."
customer_typed = _typed_query("sales_customer")
customer_typed.__doc__ = "Typed customers written with their quarantine; returns the typed table."
stock_item_typed = _typed_query("warehouse_stock_item")
stock_item_typed.__doc__ = "Typed stock items written with their quarantine; returns the typed table."


def invoice_line_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoice line rows that fail typing, as original text, with the first failing column."""
    return quarantined_entity(spark, source_dir, "sales_invoice_line")


def invoice_line_typed_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest version of every invoice line in typed columns.

    A line whose latest version does not parse is absent, even if an older one parses.
    """
    lines = read_extract(spark, source_dir, "sales_invoice_line")
    return typed(invoice_line_latest(lines), TYPES["sales_invoice_line"])


CURRENT = {
    "sales_customer": customer_latest,
    "warehouse_stock_item": stock_item_latest,
    "sales_invoice": invoice_latest,
    "sales_invoice_line": invoice_line_latest,
}


def current_rows(entity: str, df: DataFrame) -> DataFrame:
    """The deduplicated current rows of an entity, still as landing text."""
    if entity in CURRENT:
        return CURRENT[entity](df)
    if entity == "sales_customer_category":
        return latest_per_key(df, ["CustomerCategoryID"], [as_timestamp("ValidFrom"), F.col("ValidFrom")])
    if entity == "warehouse_stock_group":
        latest_folder = [F.col("year").cast("int"), F.col("month").cast("int")]
        return latest_per_key(df, ["StockGroupID"], latest_folder)
    if entity == "warehouse_stock_item_stock_group":
        return distinct_versions(df, ["StockItemStockGroupID"])
    raise KeyError(entity)


def curated_zone_build(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Write typed current tables (and quarantines) for all seven entities.

    Returns one row per written table with its row counts.
    """
    database = database or _job_database(spark, "curated")
    rows = []
    for entity, types in TYPES.items():
        current = parsed_rows(current_rows(entity, read_extract(spark, source_dir, entity)), types).persist()
        kept = replace_table(sound(current, types), f"{database}.{entity}")
        bad = replace_table(failing(current, types), f"{database}.{entity}_quarantine")
        rows.append((f"{database}.{entity}", kept.count(), bad.count()))
        current.unpersist()
    return spark.createDataFrame(rows, "table_name string, typed_rows bigint, quarantined_rows bigint")
