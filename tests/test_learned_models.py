"""Recommendations and credit scores on rows with planted tastes and causes."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratum.models import credit_notes


@pytest.fixture(scope="module")
def tastes(spark):
    """Made up: four groups of customers, each fond of its own 40 of 160 items; a few items sell to everybody."""
    rng = np.random.default_rng(5)
    early, late = [], []
    for customer in range(240):
        own = rng.permutation(40) + 40 * (customer % 4)
        early += [(10**12 + customer, int(i), int(rng.integers(1, 6))) for i in own[:18]] + [(10**12 + customer, 200 + int(i), 3) for i in rng.permutation(12)[:7]]
        late += [(10**12 + customer, int(i)) for i in own[18:26]]
    return (spark.createDataFrame(early, "customer_id long, stock_item_id long, days long").repartition(5),
            spark.createDataFrame(late, "customer_id long, stock_item_id long"))


def invoices(spark, n=6000):
    """Made up: one salesperson's and one item's large invoices are often credited."""
    rng, rows = np.random.default_rng(6), []
    for invoice in range(n):
        person, item, amount = int(rng.integers(8)), int(rng.integers(30)), float(rng.lognormal(5, 1))
        credited = bool(rng.random() < (0.5 if person == 3 and amount > 150 or item == 7 else 0.01))
        sign = -1 if credited else 1
        date = dt.date(2015, 1, 1) + dt.timedelta(days=invoice // 15)
        rows += [(invoice, item, int(rng.integers(90)), person, date, credited, sign * 4, sign * amount), (invoice, 31, 1, person, date, credited, sign, sign * 9.0)]
        rows[-1] = (*rows[-1][:2], rows[-2][2], *rows[-1][3:])
    return spark.createDataFrame(rows, "invoice_id long, stock_item_id long, customer_id long, salesperson_id long, invoice_date date, "
                                       "is_credit_note boolean, quantity int, amount double")


def test_planted_causes_are_learned(spark):
    features = credit_notes.invoice_features(invoices(spark))
    scored = credit_notes.score_invoices(features)
    found = credit_notes.quality(scored)
    assert scored.count() == 6000 and found["roc"] > 0.8 and found["precision"] > 3 * found["base_rate"]


def test_features_use_earlier_days_only(spark):
    facts = invoices(spark, 900)
    day = "invoice_date <= DATE'2015-01-31'"
    whole, early = (credit_notes.invoice_features(f).where(day) for f in (facts, facts.where(day)))
    assert whole.count() == 465 and sorted(map(tuple, whole.collect())) == sorted(map(tuple, early.collect()))
    # Nor do they depend on whether the invoice itself is credited.
    turned = facts.withColumn("is_credit_note", F.expr("is_credit_note <> (invoice_date = DATE'2015-01-31')")).withColumn("amount", -F.col("amount"))
    plain = lambda df: sorted(map(tuple, df.drop("credited").collect()))
    assert plain(credit_notes.invoice_features(turned).where(day)) == plain(whole)


def test_invoices_of_one_outcome(spark):
    facts = invoices(spark, 60).withColumn("is_credit_note", F.lit(False))
    assert {r.score for r in credit_notes.score_invoices(credit_notes.invoice_features(facts)).collect()} == {0.0}
    assert credit_notes.score_invoices(credit_notes.invoice_features(facts.limit(0))).count() == 0


@pytest.mark.parametrize("query, key", [(credit_notes.credit_note_classifier, ["invoice_id"])])
def test_odd_tables(spark, odd_dir, query, key):
    found = query(spark, odd_dir)
    assert found.count() == found.select(*key).distinct().count() > 0
