"""Duplicate customers against brute force, and estimated buyers against exact counts."""

from __future__ import annotations

import random

import pytest

from helpers import duck
from stratum.plans import buyers, buyers_sql, duplicates


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("edits", [1, 2])
def test_matching_names_equal_brute_force(spark, edits):
    rng = random.Random(7)
    names = ["".join(rng.choice("abé") for _ in range(rng.randint(0, 9))) for _ in range(250)]
    people = [(n, rng.choice(["1", "2", None]), name) for n, name in enumerate(names)] + [(900, "1", None)]
    expected = {(a[0], b[0]) for a in people for b in people if a[0] < b[0] and a[1] and a[1] == b[1]
                and b[2] is not None and distance(a[2], b[2]) <= edits}
    frame = spark.createDataFrame(people, "id long, place string, name string")
    found = duplicates.matching_names(frame, edits).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_groups_follow_chains_and_current_names(spark):
    rows = [("5", "Ann Toys", "00123", "2013"), ("5", "Tailspin Toys", "00123", "2014"), ("9", "tailspn toys ", "00123", "2013"), ("7", "tailspn tos", "00123", "2013"),
            ("8", "talspn tos", "00123", "2013"), ("2", "Tailspin Toys", "99999", "2013"), ("3", "Tailspin Toys", " NULL", "2013"), ("4", "Tailspin Toys", "NULL", "2013"),
            ("6", "Ann Toys", "00123", "2013")]
    frame = spark.createDataFrame([(i, n, p, f"{y}-01-01 00:00:00.0000000") for i, n, p, y in rows * 2],
                                  "CustomerID string, CustomerName string, DeliveryPostalCode string, ValidFrom string")
    assert {tuple(r) for r in duplicates.merge_targets(frame).collect()} == {(5, 5), (9, 5), (7, 5), (8, 5)}
    assert duplicates.merge_targets(frame.limit(0)).count() == 0


def test_name_pieces_are_not_sent_to_every_task(spark):
    people = spark.createDataFrame([(1, "1", "tailspin toys"), (2, "1", "tailspn toys")], "id long, place string, name string")
    found = duplicates.matching_names(people)
    assert [tuple(r) for r in found.collect()] == [(1, 2)]
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_estimated_buyers_are_close(spark, request, folder):
    path = request.getfixturevalue(folder)
    exact = {(i, str(m)): n for i, m, n in duck(path).execute(buyers_sql.ROLLING_ITEM_BUYERS_SQL).fetchall()}
    found = {(r.stock_item_id, str(r.month)): r.buyers for r in buyers.rolling_item_buyers(spark, path).collect()}
    assert found.keys() == exact.keys() and exact
    miss = [(abs(found[k] - n), n) for k, n in exact.items()]
    assert sum(d <= max(1, 0.05 * n) for d, n in miss) >= 0.95 * len(miss)
    assert all(d <= max(2, 0.15 * n) for d, n in miss)


def test_any_period_from_the_summaries(spark):
    sold = [(1, m, c) for m in range(24) for c in range(m, m + 10)] + [(2, 3, 1)]
    summaries = spark.createDataFrame(sold, "stock_item_id long, month int, customer_id long").groupBy("stock_item_id", "month").agg(
        buyers.F.hll_sketch_agg("customer_id").alias("buyers"))
    assert {tuple(r) for r in buyers.buyers_between(summaries, 0, 4).collect()} == {(1, 14), (2, 1)}
    assert {tuple(r) for r in buyers.buyers_between(summaries, 4, 5).collect()} == {(1, 11)}
