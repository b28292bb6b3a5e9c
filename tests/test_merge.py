"""Monthly merges, with expected rows written by hand."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from stratum.operators.versions import invoice_latest


def test_whole_invoices_are_dealt_out_before_they_are_sorted(spark):
    rows = [("1", "a", "2013-01-05 00:00:00"), ("1", "b", "2013-02-01 00:00:00"), ("2", "c", "2013-01-01 00:00:00"), ("2", "c", "2013-01-01 00:00:00"),
            (None, "d", "2013-01-01 00:00:00")]
    latest = invoice_latest(spark.createDataFrame(rows, "InvoiceID string, Comments string, LastEditedWhen string"))
    assert sorted(map(tuple, latest.collect()), key=str) == sorted([rows[1], rows[2], rows[4]], key=str)
    scan, *shuffled = reversed(latest._jdf.queryExecution().sparkPlan().toString().split("Exchange"))
    assert shuffled and "Sort" not in scan
