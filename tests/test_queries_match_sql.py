"""Every query with a SQL statement of its result matches it on small and odd extracts."""

from __future__ import annotations

import pytest

from helpers import assert_same
from stratum.functions import typing as typing_mod
from stratum.operators import versions_sql
from stratum.plans import ( quality, quality_sql, sales, sales_sql,
                           star_schema_sql)


def _name(case) -> str:
    fn, sql = case
    for mod in (typing_mod, versions_sql, sales_sql, quality_sql, star_schema_sql):
        for k, v in vars(mod).items():
            if v is sql:
                return k.lower()
    return getattr(fn, "__name__", "query")


@pytest.mark.parametrize("report, statement", [
    (sales.monthly_stock_group_revenue, sales_sql.MONTHLY_STOCK_GROUP_REVENUE_SQL),
    (sales.stock_group_month_growth, sales_sql.STOCK_GROUP_MONTH_GROWTH_SQL),
    (sales.category_yearly_revenue, sales_sql.CATEGORY_YEARLY_REVENUE_SQL),
    (sales.top_items_per_year, sales_sql.TOP_ITEMS_PER_YEAR_SQL),
    (sales.bill_to_revenue, sales_sql.BILL_TO_REVENUE_SQL),
    (sales.salesperson_monthly_rank, sales_sql.SALESPERSON_MONTHLY_RANK_SQL),
    (sales.customer_running_revenue, sales_sql.CUSTOMER_RUNNING_REVENUE_SQL),
    (sales.sales_rollup_cube, sales_sql.SALES_ROLLUP_CUBE_SQL),
])
def test_reports_from_a_stored_fact(spark, odd_dir, stored_fact, report, statement):
    found = report(spark, odd_dir, sales=stored_fact)
    assert "sales_invoice_line" not in found._jdf.queryExecution().executedPlan().toString()
    assert_same(found, odd_dir, statement)


@pytest.fixture(scope="module")
def stored_fact(spark, odd_dir):
    return sales.sales_fact(spark, odd_dir)
