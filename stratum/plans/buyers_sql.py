"""SQL stating exactly what the estimates of distinct buyers approximate."""

ROLLING_ITEM_BUYERS_SQL = """
WITH line AS (
  SELECT InvoiceLineID, arg_max(InvoiceID, LastEditedWhen) AS invoice_id,
         arg_max(coalesce(StockItemID, 'NULL'), LastEditedWhen) AS item
  FROM sales_invoice_line GROUP BY InvoiceLineID),
invoice AS (
  SELECT InvoiceID, arg_max(CustomerID, LastEditedWhen) AS customer_id, arg_max(InvoiceDate, LastEditedWhen) AS day,
         arg_max(IsCreditNote, LastEditedWhen) AS credit
  FROM sales_invoice GROUP BY InvoiceID),
sold AS (
  SELECT DISTINCT CAST(item AS BIGINT) AS stock_item_id, date_trunc('month', CAST(day AS DATE))::DATE AS month, customer_id
  FROM line JOIN invoice ON line.invoice_id = invoice.InvoiceID
  WHERE credit NOT IN ('True', '1') AND trim(item) NOT IN ('', 'NULL')),
grid AS (
  SELECT stock_item_id, unnest(generate_series(min(month), (SELECT max(month) FROM sold), INTERVAL 1 MONTH))::DATE AS month
  FROM sold GROUP BY stock_item_id)
SELECT g.stock_item_id, g.month, count(DISTINCT s.customer_id) AS buyers
FROM grid g LEFT JOIN sold s ON s.stock_item_id = g.stock_item_id AND s.month <= g.month AND s.month > g.month - INTERVAL 12 MONTH
GROUP BY g.stock_item_id, g.month
"""
