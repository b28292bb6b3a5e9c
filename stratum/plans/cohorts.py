"""Customer retention by the month of the first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.plans.sales import sales_invoices
from stratum.sources.extracts import read_extract


def cohort_retention(invoices: DataFrame) -> DataFrame:
    """For each first-purchase month and every month since, how many of its customers bought.

    Credit notes are no purchases.  A customer's purchases are reduced to their set of
    months before anything else, so frequent buyers weigh no more than others; all later
    steps work on one row per pair of months.
    """
    month = F.year("invoice_date") * 12 + F.month("invoice_date") - 1
    bought = sales_invoices(invoices).where(
        "NOT coalesce(is_credit_note, false) AND customer_id IS NOT NULL AND invoice_date IS NOT NULL")
    months = bought.groupBy("customer_id").agg(F.collect_set(month).alias("months"))
    active = months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month")).groupBy(
        "cohort", "month").agg(F.count(F.lit(1)).alias("active_customers"))
    latest = active.agg(F.max("month")).scalar()
    grid = active.where("cohort = month").select(
        "cohort", F.col("active_customers").alias("cohort_size"), F.explode(F.sequence("cohort", latest)).alias("month"))
    count = F.coalesce("active_customers", F.lit(0).cast("bigint"))
    return grid.join(active, ["cohort", "month"], "left").select(
        F.make_date(F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1)).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).cast("int").alias("months_since"), "cohort_size",
        count.alias("active_customers"), (count / F.col("cohort_size")).alias("retention"))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retention of all customers, by the month of their first invoice."""
    return cohort_retention(read_extract(spark, source_dir, "sales_invoice"))
