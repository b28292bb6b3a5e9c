"""Forecast next month's quantity of every stock item from its monthly sales.

Several simple forecasts compete for each item: means of recent months, exponential
smoothing, and the same month of last year scaled by recent growth.  Each one is tried on
past months with only the months before them at hand.  The one that did best up to the
held-out months gives the forecast; its error and that of "as last month" are reported
for the held-out months, which had no say in the choice.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.plans.sales import fact
from stratum.sources.extracts import read_extract

HELD_OUT = 6
RESULT = "stock_item_id long, month int, quantity double, method string, error double, last_month_error double, months_tested int"


def monthly_quantities(facts: DataFrame) -> DataFrame:
    """(stock_item_id, first, quantities): an item's quantity in every month from its first sale to the latest month of all.

    Months count from year 0.  Credit notes are left out: they take back sales, not demand.
    """
    month = F.year("invoice_date") * 12 + F.month("invoice_date") - 1
    sold = facts.where("NOT coalesce(is_credit_note, false) AND invoice_date IS NOT NULL").groupBy("stock_item_id", month.alias("month")).agg(
        F.sum("quantity").cast("double").alias("quantity"))
    items = sold.groupBy("stock_item_id").agg(F.min("month").alias("first"), F.max("month").alias("last"),
                                              F.map_from_entries(F.collect_list(F.struct("month", "quantity"))).alias("sold"))
    months = items.withColumn("months", F.sequence("first", items.agg(F.max("last")).scalar()))
    return months.select("stock_item_id", "first", F.transform(
        "months", lambda m: F.coalesce(F.element_at("sold", m), F.lit(0.0))).alias("quantities"))


def one_step_forecasts(past: np.ndarray) -> dict[str, np.ndarray]:
    """For each method its forecast of every month and of the one after the last, from earlier months only; nan where it has none."""
    n = len(past)
    out = {"as last month": np.concatenate([[np.nan], past])}
    sums = np.concatenate([[0.0], np.cumsum(past)])
    for months in (3, 6, 12):
        if n >= months:
            out[f"mean of {months} months"] = np.concatenate([np.full(months, np.nan), (sums[months:] - sums[:-months]) / months])
    for weight in (0.1, 0.2, 0.4):
        level = np.full(n + 1, np.nan)
        level[1:2] = past[:1]
        for k in range(1, n):
            level[k + 1] = weight * past[k] + (1 - weight) * level[k]
        out[f"smoothed by {weight}"] = level
    if n >= 15:
        quarter = sums[3:] - sums[:-3]
        before = quarter[:-12]
        growth = np.divide(quarter[12:], before, out=np.ones_like(before), where=before > 0)
        out["last year with growth"] = np.concatenate([np.full(15, np.nan), past[3:][: n - 14] * growth])
    return out


def forecast(past: np.ndarray, held_out: int = HELD_OUT) -> tuple[float, str, float | None, float | None, int]:
    """(quantity, method, error, error of "as last month", months tested) for the month after ``past``.

    Errors are mean absolute ones over the held-out months.  A history too short to choose
    by is forecast by its mean and has no errors.
    """
    tried = one_step_forecasts(past)
    chosen_by = slice(min(12, len(past) // 3), len(past) - held_out)
    if chosen_by.stop - chosen_by.start < 3:
        return max(0.0, float(past.mean())), "mean", None, None, 0
    misses = {name: np.abs(guess[:-1] - past) for name, guess in tried.items()}
    # A method has to cover half of the months to be compared.
    covers = lambda miss: np.isfinite(miss[chosen_by]).mean() >= 0.5
    best = min((name for name in misses if covers(misses[name])), key=lambda name: np.nanmean(misses[name][chosen_by]))
    last = lambda name: float(misses[name][-held_out:].mean())
    return max(0.0, float(tried[best][-1])), best, last(best), last("as last month"), held_out


def forecast_items(histories: DataFrame, held_out: int = HELD_OUT) -> DataFrame:
    """Next month's forecast per item: stock_item_id, month, quantity, method, error, last_month_error, months_tested."""

    def predict(frames):
        for frame in frames:
            rows = [(item, first + len(past), *forecast(np.asarray(past, dtype=float), held_out))
                    for item, first, past in frame.itertuples(index=False)]
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in RESULT.split(", ")])

    month = F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1))
    return histories.select("stock_item_id", "first", "quantities").mapInPandas(predict, RESULT).withColumn("month", month)


def item_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stock item's expected quantity in the month after the latest invoice, with its error in past months."""
    facts = fact(read_extract(spark, source_dir, "sales_invoice_line"), read_extract(spark, source_dir, "sales_invoice"))
    return forecast_items(monthly_quantities(facts))
