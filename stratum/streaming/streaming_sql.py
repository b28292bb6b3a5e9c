"""DuckDB SQL stating what the streaming jobs' final tables hold."""

from __future__ import annotations

from stratum.functions.typing import duck_fails
from stratum.functions.typing import duck_parse as p
from stratum.plans.sales_sql import LATEST_LINE_SQL

DAILY_REVENUE_STREAM_SQL = f"""
WITH l AS (
  SELECT InvoiceLineID, CAST({p('LastEditedWhen', 'timestamp')} AS DATE) AS sale_date,
         CAST({p('ExtendedPrice', 'decimal(18,2)')} - {p('TaxAmount', 'decimal(18,2)')} AS DECIMAL(18,2)) AS amount
  FROM ({LATEST_LINE_SQL})
  WHERE NOT {duck_fails('Quantity', 'int')} AND NOT {duck_fails('UnitPrice', 'decimal(18,2)')})
SELECT sale_date, count(DISTINCT InvoiceLineID) AS line_count, CAST(sum(amount) AS DECIMAL(18,2)) AS amount
FROM l WHERE sale_date IS NOT NULL GROUP BY 1
"""
