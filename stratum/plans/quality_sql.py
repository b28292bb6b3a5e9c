"""DuckDB SQL stating what the data-quality and JSON field queries return."""

from __future__ import annotations

from stratum.functions.typing import INVOICE_LINE_TYPES
from stratum.functions.typing import duck_parse as p
from stratum.functions.typing import typed_sql
from stratum.plans.sales_sql import (CURRENT_CUSTOMER_SQL, CURRENT_STOCK_ITEM_SQL, LATEST_INVOICE_SQL,
                                     LATEST_LINE_SQL)
from stratum.spec import SPECS

LANDING_PARTITION_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, year, month, count(*) AS row_count FROM {t} GROUP BY year, month"
    for t in SPECS
)


def _key_dups(t: str) -> str:
    cols = ", ".join(f'"{c}"' for c in SPECS[t].all_columns)
    key = f'"{SPECS[t].key}"'
    return (f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count, "
            f"(SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {t})) AS distinct_rows, "
            f"(SELECT count(DISTINCT {key}) FROM {t}) AS distinct_keys, "
            f"(SELECT count(*) FROM (SELECT {key} FROM {t} WHERE {key} IS NOT NULL "
            f"GROUP BY {key} HAVING count(*) > 1)) AS repeated_keys")


KEY_DUPLICATE_REPORT_SQL = "\nUNION ALL\n".join(_key_dups(t) for t in SPECS)


def _profile(t: str) -> str:
    parts = []
    for c in SPECS[t].all_columns:
        q = f'"{c}"'
        parts.append(
            f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
            f"count(*) FILTER (WHERE {q} IS NULL) AS null_count, "
            f"count(*) FILTER (WHERE upper(trim({q})) = 'NULL') AS null_text_count, "
            f"count(*) FILTER (WHERE regexp_matches({q}, '^\\s*$')) AS blank_count, "
            f"count(DISTINCT {q}) AS distinct_count FROM {t}")
    return "\nUNION ALL\n".join(parts)


COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(_profile(t) for t in SPECS)

ORPHAN_INVOICE_LINES_SQL = f"""
SELECT InvoiceLineID AS invoice_line_id, InvoiceID AS invoice_id, year, month
FROM ({LATEST_LINE_SQL}) l
WHERE InvoiceID NOT IN (SELECT InvoiceID FROM sales_invoice WHERE InvoiceID IS NOT NULL)
"""

ORPHAN_INVOICE_CUSTOMERS_SQL = f"""
SELECT * FROM (
  SELECT i.InvoiceID AS invoice_id, i.CustomerID AS customer_id, i.BillToCustomerID AS bill_to_customer_id,
         CASE WHEN c.CustomerID IS NULL AND b.CustomerID IS NULL THEN 'both'
              WHEN c.CustomerID IS NULL THEN 'customer'
              WHEN b.CustomerID IS NULL THEN 'bill_to' END AS missing
  FROM ({LATEST_INVOICE_SQL}) i
  LEFT JOIN (SELECT DISTINCT CustomerID FROM sales_customer) c ON i.CustomerID = c.CustomerID
  LEFT JOIN (SELECT DISTINCT CustomerID FROM sales_customer) b ON i.BillToCustomerID = b.CustomerID)
WHERE missing IS NOT NULL
"""

ORPHAN_STOCK_GROUP_LINKS_SQL = """
SELECT * FROM (
  SELECT l.StockItemStockGroupID AS link_id, l.StockItemID AS stock_item_id, l.StockGroupID AS stock_group_id,
         CASE WHEN i.StockItemID IS NULL AND g.StockGroupID IS NULL THEN 'both'
              WHEN i.StockItemID IS NULL THEN 'item'
              WHEN g.StockGroupID IS NULL THEN 'group' END AS missing
  FROM (SELECT DISTINCT ON (StockItemStockGroupID) * FROM warehouse_stock_item_stock_group) l
  LEFT JOIN (SELECT DISTINCT StockItemID FROM warehouse_stock_item) i ON l.StockItemID = i.StockItemID
  LEFT JOIN (SELECT DISTINCT StockGroupID FROM warehouse_stock_group) g ON l.StockGroupID = g.StockGroupID)
WHERE missing IS NOT NULL
"""

INVOICE_LINE_AMOUNT_CHECK_SQL = f"""
WITH t AS ({typed_sql(f"({LATEST_LINE_SQL})", INVOICE_LINE_TYPES)})
SELECT * FROM (
  SELECT InvoiceLineID AS invoice_line_id,
         CAST(round(Quantity * UnitPrice + TaxAmount, 2) AS DECIMAL(18,2)) AS expected,
         ExtendedPrice AS actual FROM t)
WHERE abs(actual - expected) > 0.01
"""

INVOICE_ITEM_TOTALS_CHECK_SQL = f"""
WITH l AS (SELECT {p('InvoiceID', 'bigint')} AS invoice_id, {p('StockItemID', 'bigint')} AS stock_item_id
           FROM ({LATEST_LINE_SQL})),
it AS (SELECT {p('StockItemID', 'bigint')} AS stock_item_id, {p('IsChillerStock', 'boolean')} AS chiller
       FROM ({CURRENT_STOCK_ITEM_SQL})),
c AS (SELECT invoice_id,
             CAST(count(*) FILTER (WHERE NOT coalesce(chiller, FALSE)) AS INT) AS dry_counted,
             CAST(count(*) FILTER (WHERE coalesce(chiller, FALSE)) AS INT) AS chiller_counted
      FROM l LEFT JOIN it USING (stock_item_id) GROUP BY 1),
i AS (SELECT {p('InvoiceID', 'bigint')} AS invoice_id, {p('TotalDryItems', 'int')} AS dry_stated,
             {p('TotalChillerItems', 'int')} AS chiller_stated FROM ({LATEST_INVOICE_SQL}))
SELECT invoice_id, dry_stated, dry_counted, chiller_stated, chiller_counted
FROM i JOIN c USING (invoice_id)
WHERE dry_stated IS DISTINCT FROM dry_counted OR chiller_stated IS DISTINCT FROM chiller_counted
"""

LATE_ROW_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST({p('year', 'int')} * 12 + {p('month', 'int')} - "
    f"(year({p('LastEditedWhen', 'timestamp')}) * 12 + month({p('LastEditedWhen', 'timestamp')})) AS INT) "
    f"AS months_late, count(*) AS row_count FROM {t} GROUP BY 2"
    for t in ("sales_invoice", "sales_invoice_line")
)

RETURNED_DELIVERY_EVENTS_SQL = f"""
WITH i AS (SELECT {p('InvoiceID', 'bigint')} AS invoice_id, ReturnedDeliveryData AS d FROM ({LATEST_INVOICE_SQL})
           WHERE json_valid(ReturnedDeliveryData)),
e AS (SELECT invoice_id, unnest(range(CAST(json_array_length(d, '$.Events') AS BIGINT))) AS k, d FROM i
      WHERE json_type(d, '$.Events') = 'ARRAY')
SELECT invoice_id, CAST(k + 1 AS INT) AS event_no,
       json_extract_string(d, '$.Events[' || k || '].Event') AS event,
       TRY_CAST(json_extract_string(d, '$.Events[' || k || '].EventTime') AS TIMESTAMP) AS event_time,
       json_extract_string(d, '$.Events[' || k || '].ConNote') AS con_note,
       TRY_CAST(json_extract_string(d, '$.Events[' || k || '].DriverID') AS INT) AS driver_id,
       TRY_CAST(json_extract_string(d, '$.Events[' || k || '].Latitude') AS DOUBLE) AS latitude,
       TRY_CAST(json_extract_string(d, '$.Events[' || k || '].Longitude') AS DOUBLE) AS longitude,
       json_extract_string(d, '$.Events[' || k || '].Status') AS status
FROM e
"""

STOCK_ITEM_TAG_COUNTS_SQL = f"""
WITH s AS (SELECT StockItemID, Tags FROM ({CURRENT_STOCK_ITEM_SQL})
           WHERE json_valid(Tags) AND json_type(Tags) = 'ARRAY'),
t AS (SELECT DISTINCT StockItemID, unnest(CAST(json_extract_string(Tags, '$[*]') AS VARCHAR[])) AS tag FROM s)
SELECT tag, count(*) AS item_count FROM t WHERE tag IS NOT NULL GROUP BY 1
"""

STOCK_ITEM_CUSTOM_FIELDS_SQL = f"""
SELECT {p('StockItemID', 'bigint')} AS stock_item_id,
       CASE WHEN ok THEN json_extract_string(CustomFields, '$.CountryOfManufacture') END AS country_of_manufacture,
       CASE WHEN ok THEN {p("json_extract_string(CustomFields, '$.MinimumAge')", 'int')} END AS minimum_age,
       CASE WHEN ok THEN json_extract_string(CustomFields, '$.ShelfLife') END AS shelf_life,
       CASE WHEN ok THEN CAST(coalesce(json_array_length(CustomFields, '$.Tags'), 0) AS INT) END AS tag_count
FROM (SELECT *, coalesce(json_valid(CustomFields) AND json_type(CustomFields) = 'OBJECT', FALSE) AS ok
      FROM ({CURRENT_STOCK_ITEM_SQL}))
"""

CUSTOMER_DELIVERY_POINTS_SQL = f"""
SELECT {p('CustomerID', 'bigint')} AS customer_id,
       TRY_CAST(regexp_extract(DeliveryLocation, '^\\s*POINT\\s*\\(\\s*(-?[0-9]+(?:\\.[0-9]+)?)\\s+(-?[0-9]+(?:\\.[0-9]+)?)\\s*\\)\\s*$', 1) AS DOUBLE) AS longitude,
       TRY_CAST(regexp_extract(DeliveryLocation, '^\\s*POINT\\s*\\(\\s*(-?[0-9]+(?:\\.[0-9]+)?)\\s+(-?[0-9]+(?:\\.[0-9]+)?)\\s*\\)\\s*$', 2) AS DOUBLE) AS latitude,
       DeliveryPostalCode AS postal_code
FROM ({CURRENT_CUSTOMER_SQL})
"""
