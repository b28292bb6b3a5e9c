"""DuckDB SQL stating what the sales reports return, over the landing extracts."""

from __future__ import annotations

from stratum.functions.typing import duck_fails
from stratum.functions.typing import duck_parse as p

_TS = "TRY_CAST(substr(trim({c}), 1, 26) AS TIMESTAMP)"


def _latest(table: str, key: str, order: str) -> str:
    ts = p(order, "timestamp")
    return (f"SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key} "
            f"ORDER BY {ts} DESC NULLS LAST, {order} DESC) AS _rn FROM {table}) WHERE _rn = 1")


LATEST_INVOICE_SQL = _latest("sales_invoice", "InvoiceID", "LastEditedWhen")
LATEST_LINE_SQL = _latest("sales_invoice_line", "InvoiceLineID", "LastEditedWhen")
CURRENT_CUSTOMER_SQL = _latest("sales_customer", "CustomerID", "ValidFrom")
CURRENT_STOCK_ITEM_SQL = _latest("warehouse_stock_item", "StockItemID", "ValidFrom")

SALES_CTE = f"""
WITH l AS ({LATEST_LINE_SQL}),
kl AS (
  SELECT * FROM (
    SELECT {p('InvoiceLineID', 'bigint')} AS invoice_line_id, {p('InvoiceID', 'bigint')} AS invoice_id,
           {p('StockItemID', 'bigint')} AS stock_item_id, {p('Quantity', 'int')} AS quantity,
           {p('UnitPrice', 'decimal(18,2)')} AS unit_price, {p('TaxAmount', 'decimal(18,2)')} AS tax_amount,
           CAST({p('ExtendedPrice', 'decimal(18,2)')} - {p('TaxAmount', 'decimal(18,2)')} AS DECIMAL(18,2)) AS amount
    FROM l WHERE NOT {duck_fails('Quantity', 'int')} AND NOT {duck_fails('UnitPrice', 'decimal(18,2)')})
  WHERE stock_item_id IS NOT NULL),
i AS ({LATEST_INVOICE_SQL}),
inv AS (
  SELECT {p('InvoiceID', 'bigint')} AS invoice_id, {p('CustomerID', 'bigint')} AS customer_id,
         {p('BillToCustomerID', 'bigint')} AS bill_to_customer_id,
         {p('SalespersonPersonID', 'bigint')} AS salesperson_id,
         {p('DeliveryMethodID', 'int')} AS delivery_method_id,
         {p('InvoiceDate', 'date')} AS invoice_date, {p('IsCreditNote', 'boolean')} AS is_credit_note,
         {p('ConfirmedDeliveryTime', 'timestamp')} AS confirmed_delivery_time
  FROM i),
f AS (
  SELECT kl.invoice_line_id, kl.invoice_id, kl.stock_item_id, inv.customer_id, inv.bill_to_customer_id,
         inv.salesperson_id, inv.invoice_date, inv.is_credit_note, kl.quantity, kl.unit_price,
         kl.tax_amount, kl.amount, year(inv.invoice_date) AS year, month(inv.invoice_date) AS month
  FROM kl JOIN inv USING (invoice_id)),
cur AS (
  SELECT {p('CustomerID', 'bigint')} AS customer_id, {p('CustomerCategoryID', 'int')} AS customer_category_id
  FROM ({CURRENT_CUSTOMER_SQL})),
bridge AS (
  SELECT DISTINCT {p('StockItemID', 'bigint')} AS stock_item_id, {p('StockGroupID', 'bigint')} AS stock_group_id
  FROM warehouse_stock_item_stock_group
  WHERE {p('StockItemID', 'bigint')} IS NOT NULL AND {p('StockGroupID', 'bigint')} IS NOT NULL),
gm AS (
  SELECT b.stock_group_id, f.year, f.month, CAST(sum(f.amount) AS DECIMAL(18,2)) AS amount,
         count(*) AS line_count
  FROM f JOIN bridge b USING (stock_item_id) GROUP BY ALL)
"""

SALES_FACT_SQL = SALES_CTE + """
SELECT invoice_line_id, invoice_id, stock_item_id, customer_id, bill_to_customer_id, salesperson_id,
       invoice_date, is_credit_note, quantity, unit_price, tax_amount, amount FROM f
"""

MONTHLY_STOCK_GROUP_REVENUE_SQL = SALES_CTE + f"""
, names AS (
  SELECT {p('StockGroupID', 'bigint')} AS stock_group_id,
         arg_max(trim(StockGroupName), CAST(year AS INT) * 100 + CAST(month AS INT)) AS stock_group_name
  FROM warehouse_stock_group GROUP BY 1)
SELECT gm.stock_group_id, names.stock_group_name, gm.year, gm.month, gm.amount, gm.line_count
FROM gm LEFT JOIN names USING (stock_group_id)
"""

STOCK_GROUP_MONTH_GROWTH_SQL = SALES_CTE + """
SELECT a.stock_group_id, a.year, a.month, a.amount, b.amount AS previous_amount,
       CASE WHEN b.amount IS NOT NULL AND b.amount <> 0
            THEN (CAST(a.amount AS DOUBLE) - CAST(b.amount AS DOUBLE)) / CAST(b.amount AS DOUBLE) * 100 END
         AS growth_pct
FROM gm a LEFT JOIN gm b
  ON a.stock_group_id = b.stock_group_id AND a.year * 12 + a.month - 1 = b.year * 12 + b.month
"""

CUSTOMER_SALES_SUMMARY_SQL = SALES_CTE + """
, per_invoice AS (SELECT invoice_id, sum(amount) AS amount FROM kl GROUP BY 1)
SELECT inv.customer_id, count(*) AS invoice_count,
       count(*) FILTER (WHERE inv.is_credit_note) AS credit_note_count,
       CAST(sum(pi.amount) AS DECIMAL(18,2)) AS amount,
       min(inv.invoice_date) AS first_invoice_date, max(inv.invoice_date) AS last_invoice_date
FROM inv LEFT JOIN per_invoice pi USING (invoice_id) GROUP BY 1
"""

CATEGORY_YEARLY_REVENUE_SQL = SALES_CTE + f"""
, cv AS (
  SELECT DISTINCT ON (customer_id, valid_from) * FROM (
    SELECT {p('CustomerID', 'bigint')} AS customer_id, {p('ValidFrom', 'timestamp')} AS valid_from,
           {p('ValidTo', 'timestamp')} AS valid_to, {p('CustomerCategoryID', 'int')} AS customer_category_id
    FROM sales_customer)),
pd AS (SELECT customer_id, invoice_date, sum(amount) AS amount FROM f GROUP BY 1, 2),
chosen AS (
  SELECT pd.customer_id, pd.invoice_date, any_value(pd.amount) AS amount,
         coalesce(
           arg_max(cv.customer_category_id, cv.valid_from) FILTER (
             WHERE cv.valid_from <= CAST(pd.invoice_date AS TIMESTAMP)
               AND (cv.valid_to IS NULL OR CAST(pd.invoice_date AS TIMESTAMP) < cv.valid_to)),
           arg_min(cv.customer_category_id, cv.valid_from)) AS customer_category_id
  FROM pd JOIN cv USING (customer_id) GROUP BY 1, 2),
cat AS (
  SELECT DISTINCT ON (customer_category_id, cat_from) * FROM (
    SELECT {p('CustomerCategoryID', 'int')} AS customer_category_id, {p('ValidFrom', 'timestamp')} AS cat_from,
           {p('ValidTo', 'timestamp')} AS cat_to, trim(CustomerCategoryName) AS category_name
    FROM sales_customer_category)),
named AS (
  SELECT c.*, cat.category_name FROM chosen c LEFT JOIN cat
    ON c.customer_category_id = cat.customer_category_id
   AND cat.cat_from <= CAST(c.invoice_date AS TIMESTAMP)
   AND (cat.cat_to IS NULL OR CAST(c.invoice_date AS TIMESTAMP) < cat.cat_to))
SELECT customer_category_id, arg_max(category_name, invoice_date) AS category_name,
       year(invoice_date) AS year, CAST(sum(amount) AS DECIMAL(18,2)) AS amount,
       count(DISTINCT customer_id) AS customer_count
FROM named GROUP BY customer_category_id, year(invoice_date)
"""

TOP_ITEMS_PER_YEAR_SQL = SALES_CTE + """
, py AS (SELECT year, stock_item_id, CAST(sum(amount) AS DECIMAL(18,2)) AS amount,
                CAST(sum(quantity) AS BIGINT) AS quantity FROM f GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY amount DESC, stock_item_id) AS rank FROM py)
SELECT year, rank, stock_item_id, amount, quantity FROM r WHERE rank <= 10
"""

CREDIT_NOTE_RATE_SQL = SALES_CTE + """
SELECT cur.customer_category_id, year(invoice_date) AS year, month(invoice_date) AS month,
       count(*) AS invoice_count, count(*) FILTER (WHERE is_credit_note) AS credit_note_count,
       CAST(count(*) FILTER (WHERE is_credit_note) AS DOUBLE) / count(*) AS rate
FROM inv JOIN cur USING (customer_id) GROUP BY 1, 2, 3
"""

BILL_TO_REVENUE_SQL = SALES_CTE + """
SELECT bill_to_customer_id, year, CAST(sum(amount) AS DECIMAL(18,2)) AS amount,
       count(DISTINCT customer_id) AS customer_count, count(DISTINCT invoice_id) AS invoice_count
FROM f GROUP BY 1, 2
"""

SALESPERSON_MONTHLY_RANK_SQL = SALES_CTE + """
, pm AS (SELECT salesperson_id, year, month, CAST(sum(amount) AS DECIMAL(18,2)) AS amount FROM f GROUP BY 1, 2, 3)
SELECT salesperson_id, year, month, amount,
       rank() OVER (PARTITION BY year, month ORDER BY amount DESC) AS rank FROM pm
"""

CUSTOMER_RUNNING_REVENUE_SQL = SALES_CTE + """
, pd AS (SELECT customer_id, invoice_date, CAST(sum(amount) AS DECIMAL(18,2)) AS day_amount FROM f GROUP BY 1, 2)
SELECT customer_id, invoice_date, day_amount,
       CAST(sum(day_amount) OVER (PARTITION BY customer_id ORDER BY invoice_date) AS DECIMAL(18,2)) AS running_amount
FROM pd
"""

PURCHASE_GAP_DAYS_SQL = SALES_CTE + """
, d AS (SELECT DISTINCT customer_id, invoice_date FROM inv WHERE NOT is_credit_note AND invoice_date IS NOT NULL),
g AS (SELECT customer_id, invoice_date - lag(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date) AS gap FROM d)
SELECT customer_id, count(*) AS gap_count, avg(gap) AS mean_gap_days, CAST(max(gap) AS INT) AS max_gap_days
FROM g WHERE gap IS NOT NULL GROUP BY 1
"""

DELIVERY_CONFIRMATION_LAG_SQL = SALES_CTE + """
, x AS (SELECT delivery_method_id,
               epoch_us(confirmed_delivery_time) - epoch_us(CAST(invoice_date AS TIMESTAMP)) AS us
        FROM inv WHERE confirmed_delivery_time IS NOT NULL)
SELECT delivery_method_id, count(*) AS delivered_count, avg(us / 3600000000.0) AS mean_lag_hours,
       max(us / 3600000000.0) AS max_lag_hours FROM x GROUP BY 1
"""

SALES_ROLLUP_CUBE_SQL = SALES_CTE + """
, j AS (SELECT f.year, f.month, cur.customer_category_id, f.amount FROM f LEFT JOIN cur USING (customer_id))
SELECT year, month, customer_category_id,
       CASE grouping(year, month, customer_category_id) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS level,
       CAST(sum(amount) AS DECIMAL(18,2)) AS amount
FROM j GROUP BY ROLLUP (year, month, customer_category_id)
"""

FREQUENT_ITEM_PAIRS_SQL = f"""
WITH l AS ({LATEST_LINE_SQL}),
i AS ({LATEST_INVOICE_SQL}),
b AS (
  SELECT DISTINCT {p('l.InvoiceID', 'bigint')} AS invoice_id, {p('l.StockItemID', 'bigint')} AS item
  FROM l WHERE {p('l.StockItemID', 'bigint')} IS NOT NULL
    AND {p('l.InvoiceID', 'bigint')} IN (
      SELECT {p('InvoiceID', 'bigint')} FROM i WHERE NOT coalesce({p('IsCreditNote', 'boolean')}, FALSE))),
n AS (SELECT count(DISTINCT invoice_id) AS n FROM b),
ic AS (SELECT item, count(*) AS c FROM b GROUP BY 1),
pc AS (SELECT x.item AS item_a, y.item AS item_b, count(*) AS invoice_count
       FROM b x JOIN b y ON x.invoice_id = y.invoice_id AND x.item < y.item GROUP BY 1, 2)
SELECT item_a, item_b, invoice_count, invoice_count / n.n AS support, invoice_count / ic.c AS confidence
FROM pc, n, ic WHERE ic.item = pc.item_a AND invoice_count >= 0.001 * n.n
"""

BILL_TO_ROOT_SQL = f"""
WITH RECURSIVE c AS (
  SELECT {p('CustomerID', 'bigint')} AS id, {p('BillToCustomerID', 'bigint')} AS bill_to
  FROM ({CURRENT_CUSTOMER_SQL})),
walk AS (
  SELECT id AS start, id AS node, 0 AS depth, FALSE AS stop FROM c
  UNION ALL
  SELECT w.start, c2.id, w.depth + 1, FALSE
  FROM walk w JOIN c c1 ON c1.id = w.node JOIN c c2 ON c2.id = c1.bill_to
  WHERE c1.bill_to <> c1.id AND w.depth < (SELECT count(*) FROM c)),
last AS (SELECT start, arg_max(node, depth) AS node, max(depth) AS depth FROM walk GROUP BY 1)
SELECT l.start AS customer_id,
       CASE WHEN l.depth >= (SELECT count(*) FROM c) THEN NULL ELSE l.node END AS root_customer_id,
       CASE WHEN l.depth >= (SELECT count(*) FROM c) THEN NULL ELSE CAST(l.depth AS INT) END AS depth
FROM last l
"""
