"""DuckDB SQL stating what the price audit returns, over the landing extracts."""

from __future__ import annotations

from stratum.functions.typing import duck_parse as p
from stratum.plans.sales_sql import LATEST_INVOICE_SQL, LATEST_LINE_SQL

INVOICED_PRICE_AUDIT_SQL = f"""
WITH sold AS (
  SELECT {p('l.InvoiceLineID', 'bigint')} AS invoice_line_id, {p('l.StockItemID', 'bigint')} AS stock_item_id,
         {p('i.InvoiceDate', 'date')} AS invoice_date, {p('l.Quantity', 'int')} AS quantity,
         {p('l.UnitPrice', 'decimal(18,2)')} AS unit_price
  FROM ({LATEST_LINE_SQL}) l JOIN ({LATEST_INVOICE_SQL}) i ON l.InvoiceID = i.InvoiceID),
prices AS (
  SELECT {p('StockItemID', 'bigint')} AS stock_item_id, {p('ValidFrom', 'timestamp')} AS valid_from,
         {p('ValidTo', 'timestamp')} AS valid_to, {p('UnitPrice', 'decimal(18,2)')} AS list_price
  FROM warehouse_stock_item),
listed AS (
  SELECT s.*, q.list_price FROM sold s JOIN prices q
    ON s.stock_item_id = q.stock_item_id AND q.valid_from <= s.invoice_date AND (q.valid_to IS NULL OR s.invoice_date < q.valid_to)
  QUALIFY row_number() OVER (PARTITION BY invoice_line_id ORDER BY q.valid_from DESC) = 1)
SELECT *, CAST((list_price - unit_price) * quantity AS DECIMAL(18,2)) AS shortfall
FROM listed WHERE unit_price <> list_price AND quantity IS NOT NULL
"""
