"""DuckDB SQL stating what the comparison of broker and vendor prices returns."""

from __future__ import annotations

from panelforge.plans.panel_sql import WITH_VENDOR_PANEL
from panelforge.plans.prepare_sql import NORMALIZED_BROKER_PANEL_SQL

RECONCILED_BROKER_PRICES_SQL = WITH_VENDOR_PANEL + f""",
vendor AS (
  SELECT regexp_replace(regexp_replace(stock_code, '^[A-Za-z]+', ''), '\\.[A-Za-z]+$', '') AS code,
    stock_code, date, CASE WHEN factor <> 0 AND isfinite(close / factor) THEN close / factor END AS price
  FROM panel
),
codes AS (SELECT code, count(DISTINCT stock_code) AS n FROM vendor GROUP BY code),
broker AS (SELECT DISTINCT stock_code, date, close FROM ({NORMALIZED_BROKER_PANEL_SQL}))
SELECT b.stock_code, b.date, b.close AS broker_close, v.price AS vendor_close,
  CASE WHEN c.n > 1 THEN 'ambiguous' WHEN v.code IS NULL THEN 'no_vendor_row'
       WHEN b.close IS NULL OR v.price IS NULL THEN 'no_price'
       WHEN abs(b.close - v.price) <= 0.01 THEN 'match' ELSE 'mismatch' END AS status
FROM broker b LEFT JOIN codes c ON c.code = b.stock_code
LEFT JOIN vendor v ON v.code = b.stock_code AND v.date = b.date AND c.n = 1
"""
