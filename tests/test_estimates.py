"""Approximate queries checked against brute-force exact answers."""

from __future__ import annotations


from helpers import duck
from stratum.plans import estimates
from stratum.plans.sales_sql import SALES_CTE


def test_quartiles_are_values_near_the_exact_rank(spark, sf_small):
    got = {r["stock_group_id"]: r for r in estimates.approx_line_value_quantiles(spark, sf_small).collect()}
    con = duck(sf_small)
    amounts = con.execute(SALES_CTE + """
        SELECT b.stock_group_id, list(f.amount ORDER BY f.amount) FROM f JOIN bridge b USING (stock_item_id)
        GROUP BY 1""").fetchall()
    assert set(got) == {g for g, _ in amounts}
    for group, values in amounts:
        n = len(values)
        for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            v = got[group][name]
            ranks = [i for i, x in enumerate(values) if x == v]
            assert ranks, (group, name, v)
            target = q * n
            assert min(abs(r - target) for r in ranks) <= max(0.01 * n, 1), (group, name)


def test_heavy_hitters_include_all_items_over_one_percent(spark, odd_dir):
    got = {r["stock_item_id"]: r["line_count"] for r in estimates.approx_heavy_hitter_items(spark, odd_dir).collect()}
    con = duck(odd_dir)
    exact = dict(con.execute("""
        SELECT StockItemID, count(*) FROM (SELECT DISTINCT ON (InvoiceLineID) * FROM sales_invoice_line
          ORDER BY InvoiceLineID, LastEditedWhen DESC) WHERE StockItemID IS NOT NULL GROUP BY 1""").fetchall())
    total = sum(exact.values())
    for item, n in exact.items():
        if n >= 0.01 * total:
            assert item in got
        if n < 0.005 * total:
            assert item not in got
    for item, n in got.items():
        assert abs(n - exact[item]) <= 0.001 * total


def test_sample_of_everything_is_exact(spark, sf_small):
    got = {(r["year"], r["month"]): r["amount_estimate"]
           for r in estimates.sampled_monthly_revenue(spark, sf_small, fraction=1.0).collect()}
    exact = dict(((y, m), float(a)) for y, m, a in duck(sf_small).execute(
        SALES_CTE + "SELECT year, month, sum(amount) FROM f GROUP BY 1, 2").fetchall())
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) < 1e-6 for k in got)


def test_distinct_buyers_within_error(spark, odd_dir):
    got = {r["stock_item_id"]: r["buyers"] for r in estimates.approx_distinct_buyers_per_item(spark, odd_dir).collect()}
    exact = dict(duck(odd_dir).execute(
        SALES_CTE + "SELECT stock_item_id, count(DISTINCT customer_id) FROM f GROUP BY 1").fetchall())
    assert got.keys() == exact.keys()
    within = sum(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    assert within >= 0.95 * len(exact)
    assert all(abs(got[k] - exact[k]) <= max(0.15 * exact[k], 1) for k in exact)
