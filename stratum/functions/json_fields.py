"""Fields held as JSON or WKT text in landing columns.

JSON is parsed with ``from_json`` against a declared schema; text that does
not parse yields null (and therefore no exploded rows), never an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.typing import parse
from stratum.operators.versions import customer_latest, invoice_latest, stock_item_latest
from stratum.sources.extracts import read_extract

DELIVERY_SCHEMA = (
    "Events array<struct<Event: string, EventTime: string, ConNote: string, DriverID: string, "
    "Latitude: double, Longitude: double, Status: string>>, DeliveredWhen string, ReceivedBy string"
)
CUSTOM_FIELDS_SCHEMA = (
    "CountryOfManufacture string, Tags array<string>, MinimumAge string, ShelfLife string"
)
POINT_PATTERN = r"^\s*POINT\s*\(\s*(-?[0-9]+(?:\.[0-9]+)?)\s+(-?[0-9]+(?:\.[0-9]+)?)\s*\)\s*$"
JSON_OPTIONS = {"mode": "PERMISSIVE"}


def delivery_events(invoices: DataFrame) -> DataFrame:
    """One row per element of each invoice's delivery event log, in order."""
    parsed = invoices.select(
        parse(F.col("InvoiceID"), "bigint").alias("invoice_id"),
        F.from_json("ReturnedDeliveryData", DELIVERY_SCHEMA, JSON_OPTIONS).alias("d"),
    )
    events = parsed.select("invoice_id", F.posexplode("d.Events").alias("pos", "e"))
    return events.select(
        "invoice_id",
        (F.col("pos") + 1).cast("int").alias("event_no"),
        F.col("e.Event").alias("event"),
        F.col("e.EventTime").try_cast("timestamp_ntz").alias("event_time"),
        F.col("e.ConNote").alias("con_note"),
        F.col("e.DriverID").try_cast("int").alias("driver_id"),
        F.col("e.Latitude").alias("latitude"),
        F.col("e.Longitude").alias("longitude"),
        F.col("e.Status").alias("status"),
    )


def returned_delivery_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flatten the delivery event log of every invoice's latest version."""
    return delivery_events(invoice_latest(read_extract(spark, source_dir, "sales_invoice"),
                                          ["ReturnedDeliveryData"]))


def tag_counts(items: DataFrame) -> DataFrame:
    """Items per tag; each distinct tag of an item counts once, compared exactly."""
    tags = items.select(
        F.col("StockItemID").alias("item"),
        F.explode(F.from_json("Tags", "array<string>", JSON_OPTIONS)).alias("tag"),
    ).where(F.col("tag").isNotNull()).distinct()
    return tags.groupBy("tag").agg(F.count(F.lit(1)).alias("item_count"))


def stock_item_tag_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count current stock items per tag."""
    return tag_counts(stock_item_latest(read_extract(spark, source_dir, "warehouse_stock_item"), ["Tags"]))


def custom_fields(items: DataFrame) -> DataFrame:
    parsed = items.select(
        parse(F.col("StockItemID"), "bigint").alias("stock_item_id"),
        F.when(F.json_object_keys("CustomFields").isNotNull(),
               F.from_json("CustomFields", CUSTOM_FIELDS_SCHEMA, JSON_OPTIONS)).alias("c"),
    )
    return parsed.select(
        "stock_item_id",
        F.col("c.CountryOfManufacture").alias("country_of_manufacture"),
        parse(F.col("c.MinimumAge"), "int").alias("minimum_age"),
        F.col("c.ShelfLife").alias("shelf_life"),
        F.when(F.col("c").isNotNull(), F.coalesce(F.size("c.Tags"), F.lit(0))).cast("int").alias("tag_count"),
    )


def stock_item_custom_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """The CustomFields of every current stock item as columns."""
    return custom_fields(stock_item_latest(read_extract(spark, source_dir, "warehouse_stock_item"),
                                           ["CustomFields"]))


def delivery_points(customers: DataFrame) -> DataFrame:
    loc = F.col("DeliveryLocation")
    ok = loc.rlike(POINT_PATTERN)
    return customers.select(
        parse(F.col("CustomerID"), "bigint").alias("customer_id"),
        F.when(ok, F.regexp_extract(loc, POINT_PATTERN, 1)).try_cast("double").alias("longitude"),
        F.when(ok, F.regexp_extract(loc, POINT_PATTERN, 2)).try_cast("double").alias("latitude"),
        F.col("DeliveryPostalCode").alias("postal_code"),
    )


def customer_delivery_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Longitude and latitude of every current customer's delivery location."""
    return delivery_points(customer_latest(read_extract(spark, source_dir, "sales_customer"),
                                           ["DeliveryLocation", "DeliveryPostalCode"]))
