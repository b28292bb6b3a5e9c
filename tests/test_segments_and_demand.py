"""Customer segments and demand forecasts on rows with a known structure."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratum.models import demand, segments


def test_planted_groups_are_segments(spark):
    rng = np.random.default_rng(1)
    rows, group = [], {}
    for customer in range(300):
        days, count, amount = [(5, 200, 90000), (40, 30, 8000), (600, 3, 300)][customer % 3]
        group[customer] = customer % 3 + 1
        rows.append((customer, int(days * rng.uniform(0.8, 1.2)), int(count * rng.uniform(0.8, 1.2)), float(amount * rng.uniform(0.8, 1.2))))
    rows += [(900, None, 0, 0.0), (901, 1, 190, -5.0)]
    frame = spark.createDataFrame(rows, "customer_id long, recency_days int, purchases long, amount double")
    for layout in (frame.repartition(7), frame.orderBy(F.desc("customer_id"))):
        found = {r.customer_id: r.segment for r in segments.segment(layout, None).where("customer_id <> 901").collect()}
        assert found == {**group, 900: 0}
    assert segments.segment(frame, 50).count() == len(rows)
    assert segments.segment(frame.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_every_customer_has_one_segment(spark, request, folder):
    path = request.getfixturevalue(folder)
    ids = spark.read.parquet(f"{path}/sales_customer.parquet").select("CustomerID").distinct().count()
    one = sorted(map(tuple, segments.customer_segments(spark, path).collect()))
    assert len(one) == len({r[0] for r in one}) == ids
    assert one == sorted(map(tuple, segments.customer_segments(spark, path).collect()))


def test_forecasts_use_earlier_months_only():
    past = np.random.default_rng(2).poisson(100, 30).astype(float)
    changed = past.copy()
    changed[20:] += 1000
    for name, guess in demand.one_step_forecasts(past).items():
        assert len(guess) == 31
        assert np.array_equal(guess[:21], demand.one_step_forecasts(changed)[name][:21], equal_nan=True)


def test_methods_fit_their_series():
    rng = np.random.default_rng(3)
    steady = rng.poisson(100, 41).astype(float)
    quantity, method, error, last, tested = demand.forecast(steady)
    assert error < last and abs(quantity - 100) < 12 and tested == 6
    seasonal = np.tile([10, 10, 10, 10, 500, 10, 300, 10, 10, 90, 10, 10], 4)[:41] * 1.0
    quantity, method, error, last, tested = demand.forecast(seasonal)
    assert method == "last year with growth" and error < last / 5
    assert demand.forecast(np.array([4.0, 6.0])) == (5.0, "mean", None, None, 0)


def test_histories_hold_months_without_sales(spark):
    facts = spark.sql("""SELECT * FROM VALUES (1L, DATE'2015-11-03', 5, false), (1L, DATE'2016-01-30', 2, false), (1L, DATE'2016-02-01', -9, true),
                         (1L, NULL, 7, false), (2L, DATE'2016-02-09', 1, NULL) AS t(stock_item_id, invoice_date, quantity, is_credit_note)""")
    found = {r.stock_item_id: (r.first, r.quantities) for r in demand.monthly_quantities(facts).collect()}
    assert found == {1: (2015 * 12 + 10, [5.0, 0.0, 2.0, 0.0]), 2: (2016 * 12 + 1, [1.0])}


def test_forecasts_beat_last_month(spark, data_dir):
    rows = demand.item_demand_forecast(spark, f"{data_dir}/sf0.01").collect()
    tested = [r for r in rows if r.months_tested]
    assert len(tested) > 50 and sum(r.error for r in tested) < 0.9 * sum(r.last_month_error for r in tested)
    assert {str(r.month) for r in rows} == {"2016-06-01"} and all(r.quantity >= 0 for r in rows)
