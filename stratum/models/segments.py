"""Customer segments by recency, frequency and amount of purchases.

The three figures are taken on a log scale and measured in standard deviations.  They are
rounded to tenths, so that all customers together fall into a grid of bounded size, and
k-means runs on the grid's cells, weighted by their customers.  Its cost therefore does not
grow with the number of customers, and as the cells come in a fixed order, the same tables
always give the same segments, whatever the cluster's layout.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.typing import parse
from stratum.plans.sales import money, sales_invoices, sales_lines
from stratum.session import shared_dir
from stratum.sources.extracts import read_extract

#: Figures further than this many standard deviations from the mean count as this far.
FURTHEST = 5


def customer_activity(lines: DataFrame, invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer: recency_days, purchases and amount.

    Recency counts from the last purchase to the latest invoice of all.  Credit notes are
    no purchases but lower the amount.  Customers who never bought have a null recency.
    """
    per_invoice = sales_lines(lines).groupBy("invoice_id").agg(F.sum("amount").alias("amount"))
    sales = sales_invoices(invoices).join(per_invoice, "invoice_id", "left")
    bought = ~F.coalesce("is_credit_note", F.lit(False))
    per_customer = sales.groupBy("customer_id").agg(
        F.max("invoice_date").alias("latest"), F.max(F.when(bought, F.col("invoice_date"))).alias("last"),
        F.count(F.when(bought, 1)).alias("purchases"), F.sum("amount").alias("amount")).checkpoint()
    today = per_customer.agg(F.max("latest")).first()[0]
    everyone = customers.select(parse(F.col("CustomerID"), "bigint").alias("customer_id")).where("customer_id IS NOT NULL").distinct()
    return everyone.join(per_customer, "customer_id", "left").select(
        "customer_id", F.datediff(F.lit(today), "last").alias("recency_days"), F.coalesce("purchases", F.lit(0).cast("long")).alias("purchases"),
        money(F.coalesce("amount", F.lit(0))).alias("amount"))


def _placed(buyers: DataFrame) -> DataFrame:
    """``buyers`` with their grid cell: an array of three rounded figures."""
    figures = [F.log1p("recency_days"), F.log1p("purchases"), F.log1p(F.greatest(F.col("amount").cast("double"), F.lit(0.0)))]
    spread = buyers.agg(*(f(figure) for figure in figures for f in (F.avg, F.stddev_pop))).first()
    cell = [F.round(F.greatest(F.lit(-FURTHEST), F.least(F.lit(FURTHEST), (figure - F.lit(spread[2 * k] or 0.0)) / F.lit(spread[2 * k + 1] or 1.0))), 1)
            for k, figure in enumerate(figures)]
    return buyers.withColumn("cell", F.array(*cell))


def _clusters(cells: DataFrame, count: int):
    return KMeans(k=count, seed=1, featuresCol="point", weightCol="customers", maxIter=50).fit(cells)


def segment(activity: DataFrame, segments: int | None = 5) -> DataFrame:
    """``activity`` with each customer's segment: 1 for the one with the highest amounts, and so on.

    Without a number of ``segments``, the one from 3 to 8 that separates customers best (by
    silhouette) is taken.  Customers who never bought are in segment 0.
    """
    shared_dir(activity.sparkSession)
    placed = _placed(activity.where("recency_days IS NOT NULL"))
    cells = placed.groupBy("cell").agg(F.count(F.lit(1)).alias("customers")).coalesce(1).sortWithinPartitions("cell").select(
        "cell", "customers", array_to_vector("cell").alias("point")).checkpoint()
    distinct = cells.count()
    never = activity.where("recency_days IS NULL").withColumn("segment", F.lit(0))
    if not distinct:
        return never
    if segments is None:
        score = ClusteringEvaluator(featuresCol="point", weightCol="customers").evaluate
        tried = {k: score(_clusters(cells, k).transform(cells)) for k in range(3, 9) if k < distinct}
        segments = max(tried, key=tried.get, default=1)
    model = _clusters(cells, min(segments, distinct))
    centres = [centre[2] for centre in model.clusterCenters()]
    rank = [1 + sorted(range(len(centres)), key=lambda c: -centres[c]).index(c) for c in range(len(centres))]
    named = model.transform(cells).select("cell", F.element_at(F.array(*map(F.lit, rank)), F.col("prediction") + 1).alias("segment"))
    return placed.join(named, "cell").select(*activity.columns, "segment").unionByName(never)


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer's purchase figures and segment."""
    shared_dir(spark)
    return segment(customer_activity(*(read_extract(spark, source_dir, t) for t in ("sales_invoice_line", "sales_invoice", "sales_customer"))))
