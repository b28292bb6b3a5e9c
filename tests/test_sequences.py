"""Purchase sequences against brute force."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from stratum.plans import sequences


def brute_force(bought, gap, support):
    """Grow every sequence that one customer shows, and count customers."""
    history = defaultdict(set)
    for customer, item, day in bought:
        history[customer].add((day, item))
    counts, level = {}, {(): None}
    while level:
        shown = Counter()
        for rows in history.values():
            mine = set()
            for start in level:
                days = [None]
                for item in start:
                    days = [d for d, i in rows if i == item and any(p is None or p < d <= p + gap for p in days)]
                mine |= {(*start, i) for d, i in rows if any(p is None or p < d <= p + gap for p in days)}
            shown.update(mine)
        level = {s: n for s, n in shown.items() if n / len(history) >= support}
        counts |= level
    return {(s, n) for s, n in counts.items() if len(s) > 1}


@pytest.mark.parametrize("gap, support", [(3, 0.3), (10, 0.5), (1, 0.1)])
def test_sequences_equal_brute_force(spark, gap, support):
    rng = random.Random(gap)
    bought = {(c, rng.choice([1, 1, 2, 3, 4, 10**12]), rng.randrange(-5, 40)) for c in range(10) for _ in range(rng.randint(1, 14))}
    expected = brute_force(bought, gap, support)
    frame = spark.createDataFrame(list(bought), "customer_id long, item long, day int")
    found = sequences.frequent_sequences(frame, gap, support).collect()
    assert {(tuple(r["items"]), r.customer_count) for r in found} == expected and len(found) == len(expected) > 0
    assert all(r.support == r.customer_count / 10 for r in found)


def test_no_purchases(spark):
    frame = spark.createDataFrame([], "customer_id long, item long, day int")
    assert sequences.frequent_sequences(frame).count() == 0
    with pytest.raises(ValueError):
        sequences.frequent_sequences(frame, 0)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_whole_tables(spark, request, folder):
    path = request.getfixturevalue(folder)
    bought = sequences.item_days(*(spark.read.parquet(f"{path}/{t}.parquet") for t in ("sales_invoice_line", "sales_invoice"))).collect()
    expected = brute_force([tuple(r) for r in bought], 30, 0.4)
    assert {(tuple(r["items"]), r.customer_count) for r in sequences.purchase_sequences(spark, path, min_support=0.4).collect()} == expected
