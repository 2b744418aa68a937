"""DuckDB SQL stating what the preparation jobs return."""

from __future__ import annotations

from panelforge.plans import panel_sql

PREPARED_VENDOR_DATASET_SQL = panel_sql.KEPT_FEATURE_ROWS_SQL

# Broker export: strict dates, lenient numbers, amount as turnover.
_NUM = ("(CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        "THEN CAST(trim({c}) AS DOUBLE) END)")

NORMALIZED_BROKER_PANEL_SQL = f"""
SELECT CAST(try_strptime(trim(trade_date), '%Y-%m-%d') AS TIMESTAMP) AS date,
  symbol AS stock_code,
  {_NUM.format(c='close')} AS close,
  {_NUM.format(c='volume')} AS volume,
  {_NUM.format(c='amount')} AS turnover,
  'unknown' AS market, industry, 'unknown' AS size_group
FROM broker_panel
WHERE try_strptime(trim(trade_date), '%Y-%m-%d') IS NOT NULL
  AND regexp_full_match(trim(trade_date), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
"""

_BROKER_VIEW = "WITH daily_pv_src AS (" + NORMALIZED_BROKER_PANEL_SQL + ")"

PREPARED_BROKER_DATASET_SQL = (
    panel_sql.WITH_VENDOR_PANEL
    .replace("""norm AS (
  SELECT CAST(datetime AS TIMESTAMP) AS date, CAST(instrument AS VARCHAR) AS stock_code,
    CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
    CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
    CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
    CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
    CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
    CASE WHEN isnan(factor) THEN NULL ELSE factor END AS factor
  FROM daily_pv
),""", "norm AS (" + NORMALIZED_BROKER_PANEL_SQL + "),")
    .replace("""  SELECT *, volume AS turnover,
    COALESCE(NULLIF(regexp_extract(stock_code, '^([A-Za-z]+)', 1), ''), 'unknown') AS market,
    'unknown' AS industry, 'unknown' AS size_group
  FROM uniq""", "  SELECT * FROM uniq")
    .replace("""  SELECT date, stock_code, open, close, high, low, volume, factor, turnover, market,
    industry, size_group, future_ret""", """  SELECT date, stock_code, close, volume, turnover, market,
    industry, size_group, future_ret""")
    + """SELECT stock_code, date, close, volume, turnover, industry, future_ret, median_future_ret,
  y, ret_1d, ret_5d, ret_20d, vol_20d, ma_5, ma_20, ma_ratio, turnover_20d, volume_ratio, split
FROM kept"""
)

# Rows that the days from 2022 on add to the prepared dataset or change in it.
_BEFORE = panel_sql.WITH_VENDOR_PANEL.replace(
    "FROM daily_pv", "FROM daily_pv WHERE datetime < TIMESTAMP '2022-01-01'")

UPDATED_VENDOR_DATASET_SQL = f"""
WITH before AS ({_BEFORE} SELECT * FROM kept), after AS ({panel_sql.WITH_VENDOR_PANEL} SELECT * FROM kept)
SELECT after.*, CASE WHEN before.stock_code IS NULL THEN 'added' ELSE 'changed' END AS change
FROM after LEFT JOIN before USING (stock_code, date)
WHERE before.stock_code IS NULL OR before.median_future_ret IS DISTINCT FROM after.median_future_ret
"""
