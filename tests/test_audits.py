"""Audits, with expected rows written by hand and against SQL."""

from __future__ import annotations

import pytest

from helpers import assert_same
from stratum.functions.typing import TYPES
from stratum.plans import audits
from stratum.plans.audits_sql import INVOICED_PRICE_AUDIT_SQL


def test_changes_column_by_column(spark):
    at = lambda year: f"{year}-01-01 00:00:00.0000000"
    first = {"CustomerID": "7", "ValidFrom": at(2013), "LastEditedBy": "1", "IsOnCreditHold": "True", "CustomerName": "Shop",
             "PhoneNumber": "null", "WebsiteURL": "a"}
    second = first | {"ValidFrom": at(2015), "LastEditedBy": "2", "IsOnCreditHold": "1", "CustomerName": "shop", "PhoneNumber": ""}
    third = second | {"ValidFrom": at(2016), "LastEditedBy": "3", "IsOnCreditHold": "0", "WebsiteURL": None}
    columns = list(TYPES["sales_customer"])
    rows = spark.createDataFrame([tuple(r.get(c) for c in columns) for r in (third, first, second, second, first)],
                                 ", ".join(f"{c} string" for c in columns))
    found = audits.column_changes(rows, "sales_customer", "CustomerID").collect()
    assert sorted((r.entity_id, r.changed_at.year, r.changed_by, r.column_name, r.old_value, r.new_value) for r in found) == [
        (7, 2015, 2, "CustomerName", "Shop", "shop"), (7, 2016, 3, "IsOnCreditHold", "True", "False"),
        (7, 2016, 3, "WebsiteURL", "a", None)]


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_extracts(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(audits.invoiced_price_audit(spark, path), path, INVOICED_PRICE_AUDIT_SQL)
    log = audits.master_data_change_log(spark, path)
    keys = log.select("table_name", "entity_id", "changed_at", "column_name").collect()
    assert {k.table_name for k in keys} >= {"sales_customer", "warehouse_stock_item"} and len(keys) == len(set(keys))
