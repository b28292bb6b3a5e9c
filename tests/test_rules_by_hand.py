"""Expected rows written by hand from the rules, on values that are easily lost."""

from __future__ import annotations

import csv
import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stratum.functions.json_fields import custom_fields
from stratum.operators.sinks import ensure_database, table_location
from stratum.operators.versions import stock_item_price_history
from stratum.plans import estimates, sales
from stratum.session import unique_name
from stratum.sources.landing import entity_root
from stratum.spec import INVOICE_LINE


@pytest.fixture()
def database(spark, scratch):
    return ensure_database(spark, unique_name("hand"), os.path.join(scratch, "database"))


def rows_of(spark, columns, rows):
    frame = spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], ", ".join(f"{c} string" for c in columns))
    return frame


def line(number, **values):
    return {"InvoiceLineID": str(number), "InvoiceID": "1", "StockItemID": "5", "Quantity": "2", "UnitPrice": "3.00",
            "TaxAmount": "1.00", "ExtendedPrice": "7.00", "LastEditedWhen": "2015-01-05 10:00:00.0000000"} | values


def test_lines_are_left_out_only_for_values_that_do_not_parse(spark):
    lines = [line(1), line(2, UnitPrice=None), line(3, UnitPrice="NULL"), line(4, UnitPrice="3,00"), line(5, Quantity="N/A"),
             line(6, Quantity=None), line(7, StockItemID=None), line(8, StockItemID="NULL")]
    kept = sales.sales_lines(rows_of(spark, INVOICE_LINE.all_columns, lines)).collect()
    assert {r.invoice_line_id: (r.quantity, r.unit_price, r.amount) for r in kept} == {
        1: (2, Decimal("3.00"), Decimal("6.00")), 2: (2, None, Decimal("6.00")), 3: (2, None, Decimal("6.00")),
        6: (None, Decimal("3.00"), Decimal("6.00"))}


def test_the_sales_fact_is_a_stored_table(spark, odd_dir, database):
    found = sales.sales_fact(spark, odd_dir, f"{database}.fact")
    assert found.count() == 18820 == spark.table(f"{database}.fact").count()
    assert table_location(spark, f"{database}.fact")


def test_custom_fields_of_broken_and_empty_objects(spark):
    texts = {"1": '{"Tags": ["a", "b"], "MinimumAge": "18"}', "2": "{}", "3": '{"Tags": ["a"', "4": None, "5": "[1]"}
    found = custom_fields(spark.createDataFrame(list(texts.items()), "StockItemID string, CustomFields string")).collect()
    assert {r.stock_item_id: (r.minimum_age, r.tag_count) for r in found} == {
        1: (18, 2), 2: (None, 0), 3: (None, None), 4: (None, None), 5: (None, None)}


def test_price_after_zero(spark, scratch):
    versions = [("1", "2013-01-01 00:00:00.0000000", "0.00"), ("1", "2014-01-01 00:00:00.0000000", "2.00"),
                ("1", "2015-01-01 00:00:00.0000000", "3.00")]
    spark.createDataFrame(versions, "StockItemID string, ValidFrom string, UnitPrice string").write.parquet(
        f"{scratch}/warehouse_stock_item.parquet")
    found = stock_item_price_history(spark, scratch).orderBy("valid_from").collect()
    assert [r.change_pct for r in found] == [None, None, 50.0]


def sales_tables(spark, folder, lines, invoice_dates):
    rows_of(spark, INVOICE_LINE.all_columns, lines).write.parquet(f"{folder}/sales_invoice_line.parquet")
    columns = ("InvoiceID", "CustomerID", "BillToCustomerID", "SalespersonPersonID", "DeliveryMethodID", "InvoiceDate",
               "IsCreditNote", "ConfirmedDeliveryTime", "LastEditedWhen")
    rows_of(spark, columns, [{"InvoiceID": i, "InvoiceDate": d, "LastEditedWhen": f"{d} 00:00:00.0000000"}
                             for i, d in invoice_dates.items()]).write.parquet(f"{folder}/sales_invoice.parquet")


def test_missing_items_are_no_heavy_hitters_and_every_month_is_estimated(spark, scratch):
    lines = [line(1), line(2, StockItemID="NULL"), line(3, StockItemID=None), line(4, StockItemID="6")]
    sales_tables(spark, scratch, lines, {"1": "2015-01-05", "2": "2015-02-07"})
    found = {r.stock_item_id: r.line_count for r in estimates.approx_heavy_hitter_items(spark, scratch).collect()}
    assert found == {"5": 1, "6": 1}
    months = estimates.sampled_monthly_revenue(spark, scratch, fraction=1.0).collect()
    assert {(r.year, r.month): r.amount_estimate for r in months} == {(2015, 1): 12.0, (2015, 2): 0.0}


def land(lake, spec, year, month, name, rows):
    folder = os.path.join(entity_root(spec, lake), f"year={year}", f"month={month}")
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as f:
        writer = csv.writer(f)
        writer.writerow(spec.columns)
        writer.writerows([[r.get(c, "") for c in spec.columns] for r in rows])
    return path
