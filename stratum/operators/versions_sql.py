"""DuckDB SQL stating what the version queries return, over the landing extracts."""

from __future__ import annotations

from stratum.functions.typing import duck_parse as p
from stratum.plans.sales_sql import (CURRENT_CUSTOMER_SQL, CURRENT_STOCK_ITEM_SQL, LATEST_INVOICE_SQL,
                                     LATEST_LINE_SQL)

INVOICE_LATEST_VERSION_SQL = LATEST_INVOICE_SQL
INVOICE_LINE_DISTINCT_SQL = LATEST_LINE_SQL
CUSTOMER_CURRENT_SQL = CURRENT_CUSTOMER_SQL
STOCK_ITEM_CURRENT_SQL = CURRENT_STOCK_ITEM_SQL

CUSTOMER_AS_OF_SQL = f"""
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY {p('ValidFrom', 'timestamp')} DESC, ValidFrom DESC) AS _rn
  FROM sales_customer
  WHERE {p('ValidFrom', 'timestamp')} <= TIMESTAMP '2015-01-01 00:00:00'
    AND ({p('ValidTo', 'timestamp')} IS NULL OR TIMESTAMP '2015-01-01 00:00:00' < {p('ValidTo', 'timestamp')}))
WHERE _rn = 1
"""

CUSTOMER_HISTORY_INTERVALS_SQL = f"""
WITH v AS (
  SELECT DISTINCT ON (CustomerID, ValidFrom) {p('CustomerID', 'bigint')} AS customer_id,
         {p('ValidFrom', 'timestamp')} AS valid_from, {p('CreditLimit', 'decimal(18,2)')} AS credit_limit,
         {p('IsOnCreditHold', 'boolean')} AS on_credit_hold
  FROM sales_customer)
SELECT customer_id, valid_from,
       lead(valid_from) OVER w AS valid_to,
       CAST(row_number() OVER w AS INT) AS version_no,
       lead(valid_from) OVER w IS NULL AS is_current,
       credit_limit, on_credit_hold
FROM v WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from)
"""

STOCK_ITEM_PRICE_HISTORY_SQL = f"""
WITH v AS (
  SELECT DISTINCT ON (StockItemID, ValidFrom) {p('StockItemID', 'bigint')} AS stock_item_id,
         {p('ValidFrom', 'timestamp')} AS valid_from, {p('UnitPrice', 'decimal(18,2)')} AS unit_price
  FROM warehouse_stock_item),
h AS (
  SELECT *, lag(unit_price) OVER w AS previous_price, row_number() OVER w AS n
  FROM v WINDOW w AS (PARTITION BY stock_item_id ORDER BY valid_from))
SELECT stock_item_id, valid_from, unit_price, previous_price,
       (CAST(unit_price AS DOUBLE) - CAST(previous_price AS DOUBLE)) / CAST(previous_price AS DOUBLE) * 100 AS change_pct
FROM h WHERE n = 1 OR unit_price IS DISTINCT FROM previous_price
"""

CUSTOMER_HISTORY_MERGE_SQL = "SELECT DISTINCT ON (CustomerID, ValidFrom) * FROM sales_customer"
