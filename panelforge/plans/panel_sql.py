"""DuckDB SQL stating what the panel jobs return, over tables registered as
views under their own names. Used by the test-suite to check the Spark plans
on the bundled sample tables."""

from __future__ import annotations

# Canonical vendor panel: NaN to NULL, exact repeats once, conflicting keys
# dropped; then the label and feature formulas over finite values.
_DIV = ("(CASE WHEN ({b}) = 0 THEN (CASE WHEN ({a}) > 0 THEN 'inf'::DOUBLE "
        "WHEN ({a}) < 0 THEN '-inf'::DOUBLE END) "
        "WHEN isnan(({a}) / ({b})) THEN NULL ELSE ({a}) / ({b}) END)")


def _div(a: str, b: str) -> str:
    return _DIV.format(a=a, b=b)


def _fin(c: str) -> str:
    return f"(CASE WHEN isfinite({c}) THEN {c} END)"


VENDOR_PANEL_CTE = """
norm AS (
  SELECT CAST(datetime AS TIMESTAMP) AS date, CAST(instrument AS VARCHAR) AS stock_code,
    CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
    CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
    CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
    CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
    CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
    CASE WHEN isnan(factor) THEN NULL ELSE factor END AS factor
  FROM daily_pv
),
uniq AS (
  SELECT * FROM (SELECT DISTINCT * FROM norm)
  QUALIFY count(*) OVER (PARTITION BY stock_code, date) = 1
),
panel AS (
  SELECT *, volume AS turnover,
    COALESCE(NULLIF(regexp_extract(stock_code, '^([A-Za-z]+)', 1), ''), 'unknown') AS market,
    'unknown' AS industry, 'unknown' AS size_group
  FROM uniq
),
step1 AS (
  SELECT *,
    """ + _div("lead(close) OVER ws", "close") + """ - 1 AS future_ret,
    """ + _div("close", "lag(close, 1) OVER ws") + """ - 1 AS ret_1d,
    """ + _div("close", "lag(close, 5) OVER ws") + """ - 1 AS ret_5d,
    """ + _div("close", "lag(close, 20) OVER ws") + """ - 1 AS ret_20d,
    """ + _fin("close") + """ AS f_close,
    """ + _fin("turnover") + """ AS f_turnover,
    """ + _fin("volume") + """ AS f_volume
  FROM panel WINDOW ws AS (PARTITION BY stock_code ORDER BY date)
),
step2 AS (
  SELECT *,
    CASE WHEN count(""" + _fin("ret_1d") + """) OVER w20 = 20
         THEN stddev_samp(""" + _fin("ret_1d") + """) OVER w20 END AS vol_20d,
    CASE WHEN count(f_close) OVER w5 = 5 THEN avg(f_close) OVER w5 END AS ma_5,
    CASE WHEN count(f_close) OVER w20 = 20 THEN avg(f_close) OVER w20 END AS ma_20,
    CASE WHEN count(f_turnover) OVER w20 = 20 THEN avg(f_turnover) OVER w20 END AS turnover_20d,
    CASE WHEN count(f_volume) OVER w20 = 20 THEN avg(f_volume) OVER w20 END AS vol_mean_20,
    median(future_ret) OVER (PARTITION BY date) AS median_future_ret
  FROM step1
  WINDOW w5 AS (PARTITION BY stock_code ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
         w20 AS (PARTITION BY stock_code ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
),
features AS (
  SELECT date, stock_code, open, close, high, low, volume, factor, turnover, market,
    industry, size_group, future_ret, median_future_ret,
    CAST(CASE WHEN future_ret > median_future_ret THEN 1 ELSE 0 END AS BIGINT) AS y,
    ret_1d, ret_5d, ret_20d, vol_20d, ma_5, ma_20,
    """ + _div("ma_5", "ma_20") + """ - 1 AS ma_ratio,
    turnover_20d, """ + _div("volume", "vol_mean_20") + """ AS volume_ratio
  FROM step2
),
kept AS (
  SELECT *, CASE WHEN date < TIMESTAMP '2021-01-01' THEN 'train'
                 WHEN date < TIMESTAMP '2022-01-01' THEN 'valid' ELSE 'test' END AS split
  FROM features
  WHERE ret_1d IS NOT NULL AND ret_5d IS NOT NULL AND ret_20d IS NOT NULL
    AND vol_20d IS NOT NULL AND ma_ratio IS NOT NULL AND turnover IS NOT NULL
    AND turnover_20d IS NOT NULL AND volume_ratio IS NOT NULL
    AND future_ret IS NOT NULL AND median_future_ret IS NOT NULL AND y IS NOT NULL
)
"""

WITH_VENDOR_PANEL = "WITH " + VENDOR_PANEL_CTE

NORMALIZED_PANEL_ROWS_SQL = """
SELECT CAST(datetime AS TIMESTAMP) AS date, CAST(instrument AS VARCHAR) AS stock_code,
  CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
  CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
  CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
  CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
  CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
  CASE WHEN isnan(factor) THEN NULL ELSE factor END AS factor,
  CASE WHEN isnan(volume) THEN NULL ELSE volume END AS turnover,
  COALESCE(NULLIF(regexp_extract(instrument, '^([A-Za-z]+)', 1), ''), 'unknown') AS market,
  'unknown' AS industry, 'unknown' AS size_group
FROM daily_pv
"""

VENDOR_FEATURES_SQL = WITH_VENDOR_PANEL + "SELECT * FROM features"

FORWARD_RETURNS_SQL = WITH_VENDOR_PANEL + "SELECT stock_code, date, close, future_ret FROM features"

BEATS_MEDIAN_LABELS_SQL = WITH_VENDOR_PANEL + (
    "SELECT stock_code, date, future_ret, median_future_ret, y FROM features")

DIRECTION_LABELS_SQL = WITH_VENDOR_PANEL + (
    "SELECT stock_code, date, future_ret, "
    "CAST(CASE WHEN future_ret > 0 THEN 1 ELSE 0 END AS BIGINT) AS y FROM features")

TRAILING_RETURNS_SQL = WITH_VENDOR_PANEL + (
    "SELECT stock_code, date, ret_1d, ret_5d, ret_20d FROM features")

ROLLING_VOLATILITY_SQL = WITH_VENDOR_PANEL + (
    "SELECT stock_code, date, ret_1d, vol_20d FROM features")

MOVING_AVERAGES_SQL = WITH_VENDOR_PANEL + (
    "SELECT stock_code, date, ma_5, ma_20, ma_ratio FROM features")

TURNOVER_FEATURES_SQL = WITH_VENDOR_PANEL + (
    "SELECT stock_code, date, turnover_20d, volume_ratio FROM features")

KEPT_FEATURE_ROWS_SQL = WITH_VENDOR_PANEL + "SELECT * FROM kept"

DATASET_SUMMARY_SQL = WITH_VENDOR_PANEL + """
SELECT 'raw' AS stage, (SELECT count(*) FROM daily_pv) AS n_rows
UNION ALL SELECT 'featured', (SELECT count(*) FROM features)
UNION ALL SELECT 'model', (SELECT count(*) FROM kept)
UNION ALL SELECT 'train', (SELECT count(*) FROM kept WHERE split = 'train')
UNION ALL SELECT 'valid', (SELECT count(*) FROM kept WHERE split = 'valid')
UNION ALL SELECT 'test', (SELECT count(*) FROM kept WHERE split = 'test')
"""

PANEL_PREVIEW_SQL = WITH_VENDOR_PANEL + """
SELECT stock_code, date, close, future_ret, y, ret_1d, vol_20d, ma_ratio, volume_ratio
FROM kept ORDER BY stock_code, date LIMIT 5
"""

STOCK_MARKETS_SQL = """
SELECT DISTINCT CAST(instrument AS VARCHAR) AS stock_code,
  COALESCE(NULLIF(regexp_extract(instrument, '^([A-Za-z]+)', 1), ''), 'unknown') AS market
FROM daily_pv
"""

PANEL_KEY_CHECK_SQL = """
WITH per_row AS (
  SELECT instrument, datetime, open, close, high, low, volume, factor, count(*) AS n
  FROM daily_pv GROUP BY ALL
)
SELECT instrument AS stock_code, CAST(datetime AS TIMESTAMP) AS date,
  CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_distinct, count(*) > 1 AS conflict
FROM per_row GROUP BY instrument, datetime HAVING sum(n) > 1
"""

PANEL_WITH_CATEGORIES_SQL = WITH_VENDOR_PANEL + """
SELECT f.stock_code, f.date, f.market, s.industry, s.size_group
FROM features f LEFT JOIN stock_info s ON f.stock_code = s.stock_code
"""

FEATURE_RANK_IC_SQL = WITH_VENDOR_PANEL + """,
long AS (
  UNPIVOT (SELECT date, future_ret, ret_1d, ret_5d, ret_20d, vol_20d, ma_ratio, turnover,
                  turnover_20d, volume_ratio FROM kept)
  ON ret_1d, ret_5d, ret_20d, vol_20d, ma_ratio, turnover, turnover_20d, volume_ratio
  INTO NAME feature VALUE value
),
ranked AS (
  SELECT feature, date,
    (rank() OVER (PARTITION BY feature, date ORDER BY value)
     + count(*) OVER (PARTITION BY feature, date ORDER BY value)) / 2.0 AS rs,
    (rank() OVER (PARTITION BY feature, date ORDER BY future_ret)
     + count(*) OVER (PARTITION BY feature, date ORDER BY future_ret)) / 2.0 AS rr
  FROM long
),
ic AS (
  SELECT feature, date,
    CASE WHEN stddev_samp(rs) * stddev_samp(rr) > 0
         THEN covar_samp(rs, rr) / (stddev_samp(rs) * stddev_samp(rr)) END AS rank_ic
  FROM ranked GROUP BY feature, date
)
SELECT feature, count(*) AS n_dates, avg(rank_ic) AS rank_ic_mean,
  stddev_samp(rank_ic) AS rank_ic_std,
  CASE WHEN stddev_samp(rank_ic) = 0 THEN NULL ELSE avg(rank_ic) / stddev_samp(rank_ic) END
    AS rank_ic_ir
FROM ic WHERE rank_ic IS NOT NULL GROUP BY feature
"""

PANEL_COVERAGE_SQL = WITH_VENDOR_PANEL + """,
cal AS (SELECT date, row_number() OVER (ORDER BY date) AS day_no FROM (SELECT DISTINCT date FROM uniq)),
s AS (
  SELECT stock_code, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows,
    count(*) FILTER (WHERE close IS NULL AND volume = 0) AS suspended_days
  FROM uniq GROUP BY stock_code
)
SELECT s.stock_code, s.first_date, s.last_date, s.n_rows,
  CAST(c1.day_no - c0.day_no + 1 - s.n_rows AS BIGINT) AS gap_days, s.suspended_days
FROM s JOIN cal c0 ON c0.date = s.first_date JOIN cal c1 ON c1.date = s.last_date
"""
