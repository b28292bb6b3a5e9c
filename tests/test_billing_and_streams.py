"""Bill-to root resolution on made-up link shapes, and landing streams across restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from stratum.plans.billing import resolve_roots


def test_roots_chains_missing_ids_and_cycles(spark):
    edges = spark.createDataFrame(
        [(1, 1), (2, 1), (3, 2), (4, 3), (5, 99), (6, 5), (7, 8), (8, 7), (9, 7), (10, None)],
        "customer_id bigint, bill_to bigint")
    got = {r["customer_id"]: (r["root_customer_id"], r["depth"]) for r in resolve_roots(edges).collect()}
    assert got == {1: (1, 0), 2: (1, 1), 3: (1, 2), 4: (1, 3), 5: (5, 0), 6: (5, 1),
                   7: (None, None), 8: (None, None), 9: (None, None), 10: (10, 0)}


def test_long_chain(spark):
    n = 300
    edges = spark.createDataFrame([(i, max(i - 1, 0)) for i in range(n)], "customer_id bigint, bill_to bigint")
    got = {r["customer_id"]: (r["root_customer_id"], r["depth"]) for r in resolve_roots(edges).collect()}
    assert all(got[i] == (0, i) for i in range(n))
