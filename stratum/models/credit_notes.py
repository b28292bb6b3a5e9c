"""Estimate how likely an invoice is to be a credit case, from customer, salesperson, items and amounts.

A credit note repeats the invoice that it takes back, with negative quantities and amounts.
Amounts therefore enter without their sign, and delivery fields, which credit notes lack,
stay out: either would give the answer away.  What is known of a customer, salesperson or
item is its share of credited invoices on earlier days, so no figure uses later data.  The
model learns from the earlier part of the invoices and is judged on the rest.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.plans.sales import fact
from stratum.session import shared_dir
from stratum.sources.extracts import read_extract

FEATURES = ["customer_rate", "customer_invoices", "salesperson_rate", "item_rate", "worst_item_rate", "amount", "largest_line", "quantity", "line_count"]
#: A share of credited invoices counts as if this many more had been seen, none of them credited.
CAUTION = 20


def _rate_before(seen: DataFrame, key: str) -> DataFrame:
    """(key, invoice_date, seen, rate): how much was seen of a key before a day and which share was credited.

    ``seen`` holds key, invoice_date and credited.  A key has one row per day, however much it sells.
    """
    days = seen.groupBy(key, "invoice_date").agg(F.count(F.lit(1)).alias("n"), F.sum("credited").alias("c"))
    before = Window.partitionBy(key).orderBy("invoice_date").rowsBetween(Window.unboundedPreceding, -1)
    total = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0))
    return days.select(key, "invoice_date", total("n").alias("seen"), (total("c") / (total("n") + CAUTION)).alias("rate"))


def invoice_features(facts: DataFrame) -> DataFrame:
    """One row per invoice with a date: invoice_id, invoice_date, credited (1.0 or 0.0) and ``FEATURES``."""
    lines = facts.where("invoice_date IS NOT NULL").withColumn("credited", F.coalesce(F.col("is_credit_note").cast("double"), F.lit(0.0)))
    size = F.abs(F.col("amount").cast("double"))
    item_rates = _rate_before(lines, "stock_item_id").select("stock_item_id", "invoice_date", F.col("rate").alias("item_rate"))
    invoices = lines.join(item_rates, ["stock_item_id", "invoice_date"]).groupBy("invoice_id", "invoice_date", "customer_id", "salesperson_id", "credited").agg(
        F.avg("item_rate").alias("item_rate"), F.max("item_rate").alias("worst_item_rate"), F.log1p(F.sum(size)).alias("amount"),
        F.log1p(F.max(size)).alias("largest_line"), F.log1p(F.sum(F.abs("quantity"))).alias("quantity"), F.count(F.lit(1)).cast("double").alias("line_count"))
    customers, people = _rate_before(invoices, "customer_id"), _rate_before(invoices, "salesperson_id")
    known = invoices.join(customers.select("customer_id", "invoice_date", F.col("rate").alias("customer_rate"), F.log1p("seen").alias("customer_invoices")),
                          ["customer_id", "invoice_date"], "left").join(
        people.select("salesperson_id", "invoice_date", F.col("rate").alias("salesperson_rate")), ["salesperson_id", "invoice_date"], "left")
    return known.select("invoice_id", "invoice_date", "credited", *FEATURES).fillna(0.0, FEATURES)


def score_invoices(features: DataFrame, learned: float = 0.75) -> DataFrame:
    """(invoice_id, invoice_date, credited, held_out, score) per invoice.

    The earliest ``learned`` share of the invoices, by whole days, teaches the model; the others are held out.
    """
    shared_dir(features.sparkSession)
    features = features.checkpoint()
    day = F.datediff("invoice_date", F.lit("1970-01-01"))
    cut = features.agg(F.percentile_approx(day, learned)).first()[0]
    marked = features.withColumn("held_out", day > F.lit(cut))
    taught = marked.where("NOT held_out")
    if taught.select("credited").distinct().count() < 2:
        # With one outcome only there is nothing to tell apart.
        return marked.select("invoice_id", "invoice_date", "credited", "held_out", F.lit(taught.agg(F.max("credited")).first()[0] or 0.0).alias("score"))
    trees = GBTClassifier(labelCol="credited", featuresCol="all", maxDepth=3, maxIter=15, stepSize=0.2, seed=1)
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="all"), trees]).fit(taught)
    return model.transform(marked).select("invoice_id", "invoice_date", "credited", "held_out", vector_to_array("probability")[1].alias("score"))


def quality(scored: DataFrame) -> dict[str, float]:
    """On held-out invoices: the area under the ROC curve, average precision, and the share of credited ones to compare it with."""
    held_out = scored.where("held_out")
    area = lambda metric: BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="credited", metricName=metric).evaluate(held_out)
    return {"roc": area("areaUnderROC"), "precision": area("areaUnderPR"), "base_rate": held_out.agg(F.avg("credited")).first()[0]}


def credit_note_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every invoice's likelihood of being credited."""
    return score_invoices(invoice_features(fact(read_extract(spark, source_dir, "sales_invoice_line"), read_extract(spark, source_dir, "sales_invoice"))))
