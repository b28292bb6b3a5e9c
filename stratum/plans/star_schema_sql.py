"""DuckDB SQL stating what the star schema's fact, customer retention and current typed lines return."""

from __future__ import annotations

from stratum.functions.typing import INVOICE_LINE_TYPES, typed_sql
from stratum.functions.typing import duck_parse as p
from stratum.plans.sales_sql import LATEST_INVOICE_SQL, LATEST_LINE_SQL, SALES_CTE

INVOICE_LINE_TYPED_CURRENT_SQL = typed_sql(f"({LATEST_LINE_SQL})", INVOICE_LINE_TYPES)


def _valid_from(table: str, key: str, column: str) -> str:
    """The version of ``table`` valid on the fact's date: the last to begin, else the earliest of all."""
    start, end = p("ValidFrom", "timestamp"), p("ValidTo", "timestamp")
    own = f"FROM {table} WHERE {p(key, 'bigint')} = f.{column}"
    return (f"coalesce((SELECT max({start}) {own} AND {start} <= f.invoice_date AND ({end} IS NULL OR f.invoice_date < {end})), "
            f"(SELECT min({start}) {own}))")


SALES_STAR_SCHEMA_SQL = SALES_CTE + f"""
SELECT f.invoice_line_id, f.invoice_id, f.invoice_date, f.customer_id,
       {_valid_from('sales_customer', 'CustomerID', 'customer_id')} AS customer_valid_from, f.stock_item_id,
       {_valid_from('warehouse_stock_item', 'StockItemID', 'stock_item_id')} AS stock_item_valid_from,
       f.quantity, f.amount, {p('l.LineProfit', 'decimal(18,2)')} AS profit
FROM f JOIN l ON {p('l.InvoiceLineID', 'bigint')} = f.invoice_line_id
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH bought AS (
  SELECT DISTINCT {p('CustomerID', 'bigint')} AS customer, date_trunc('month', {p('InvoiceDate', 'date')}) AS month
  FROM ({LATEST_INVOICE_SQL}) WHERE NOT {p('IsCreditNote', 'boolean')}),
firsts AS (SELECT customer, min(month) AS cohort FROM bought GROUP BY customer),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY cohort),
grid AS (
  SELECT cohort, cohort_size, unnest(generate_series(cohort, (SELECT max(month) FROM bought), INTERVAL 1 MONTH)) AS month FROM sizes)
SELECT CAST(g.cohort AS DATE) AS cohort_month, CAST(date_diff('month', g.cohort, g.month) AS INT) AS months_since, g.cohort_size,
       count(b.customer) AS active_customers, count(b.customer) / g.cohort_size AS retention
FROM grid g LEFT JOIN (SELECT * FROM bought JOIN firsts USING (customer)) b ON b.cohort = g.cohort AND b.month = g.month
GROUP BY g.cohort, g.month, g.cohort_size
"""
