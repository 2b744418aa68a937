"""DuckDB SQL stating what the score-evaluation and backtest jobs return,
over tables registered as views under their own names."""

from __future__ import annotations

from panelforge.plans.panel_sql import VENDOR_PANEL_CTE

# Scores (key repeats once, NULL scores out) and evaluated rows.
SCORES_CTE = VENDOR_PANEL_CTE + """,
scores AS (
  SELECT DISTINCT CAST(date AS TIMESTAMP) AS date, stock_code, model, pred_prob
  FROM signal_scores WHERE pred_prob IS NOT NULL
),
ev AS (
  SELECT s.*, f.future_ret, f.y FROM scores s
  JOIN features f ON f.stock_code = s.stock_code AND f.date = s.date
  WHERE f.future_ret IS NOT NULL
),
auc_cnt AS (
  SELECT model, pred_prob, count(*) FILTER (WHERE y = 1) AS pos,
         count(*) FILTER (WHERE y = 0) AS neg
  FROM ev GROUP BY model, pred_prob
),
auc_cum AS (
  SELECT *, COALESCE(sum(neg) OVER (PARTITION BY model ORDER BY pred_prob
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM auc_cnt
),
auc AS (
  SELECT model, CAST(sum(pos) AS BIGINT) AS n_pos, CAST(sum(neg) AS BIGINT) AS n_neg,
    CASE WHEN sum(pos) > 0 AND sum(neg) > 0
         THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
  FROM auc_cum GROUP BY model
),
ranked AS (
  SELECT model, date,
    (rank() OVER (PARTITION BY model, date ORDER BY pred_prob)
     + count(*) OVER (PARTITION BY model, date ORDER BY pred_prob)) / 2.0 AS rs,
    (rank() OVER (PARTITION BY model, date ORDER BY future_ret)
     + count(*) OVER (PARTITION BY model, date ORDER BY future_ret)) / 2.0 AS rr
  FROM ev
),
ic AS (
  SELECT model, date, count(*) AS n,
    CASE WHEN stddev_samp(rs) * stddev_samp(rr) > 0
         THEN covar_samp(rs, rr) / (stddev_samp(rs) * stddev_samp(rr)) END AS rank_ic
  FROM ranked GROUP BY model, date
),
rets AS (SELECT stock_code, date, future_ret FROM features)
"""

WITH_SCORES = "WITH " + SCORES_CTE

SIGNAL_AUC_SQL = WITH_SCORES + "SELECT model, n_pos, n_neg, auc FROM auc"

SIGNAL_CLASSIFICATION_REPORT_SQL = WITH_SCORES + """,
c AS (
  SELECT model, count(*) AS n,
    count(*) FILTER (WHERE pred_prob >= 0.5 AND y = 1) AS tp,
    count(*) FILTER (WHERE pred_prob >= 0.5 AND y = 0) AS fp,
    count(*) FILTER (WHERE pred_prob < 0.5 AND y = 1) AS fn,
    count(*) FILTER (WHERE pred_prob < 0.5 AND y = 0) AS tn
  FROM ev GROUP BY model
),
m AS (
  SELECT *,
    CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1,
    CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1,
    CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0,
    CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0,
    tp + fn AS s1, tn + fp AS s0
  FROM c
),
f AS (
  SELECT *, CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1_1,
            CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f1_0
  FROM m
)
SELECT model, '0' AS label, p0 AS precision, r0 AS recall, f1_0 AS f1, s0 AS support FROM f
UNION ALL SELECT model, '1', p1, r1, f1_1, s1 FROM f
UNION ALL SELECT model, 'accuracy', NULL, NULL, (tp + tn) / n, n FROM f
UNION ALL SELECT model, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n FROM f
UNION ALL SELECT model, 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n,
  (f1_0 * s0 + f1_1 * s1) / n, n FROM f
"""

SIGNAL_RANK_IC_DAILY_SQL = WITH_SCORES + (
    "SELECT model, date, n, rank_ic FROM ic WHERE rank_ic IS NOT NULL")

SIGNAL_EVALUATION_SQL = WITH_SCORES + """,
c AS (
  SELECT model, count(*) AS n_rows,
    avg(CASE WHEN (pred_prob >= 0.5) = (y = 1) THEN 1.0 ELSE 0.0 END) AS accuracy,
    count(*) FILTER (WHERE pred_prob >= 0.5 AND y = 1) AS tp,
    count(*) FILTER (WHERE pred_prob >= 0.5 AND y = 0) AS fp,
    count(*) FILTER (WHERE pred_prob < 0.5 AND y = 1) AS fn
  FROM ev GROUP BY model
),
s AS (
  SELECT model, avg(rank_ic) AS rank_ic_mean, stddev_samp(rank_ic) AS rank_ic_std,
    count(*) AS n_dates
  FROM ic WHERE rank_ic IS NOT NULL GROUP BY model
)
SELECT c.model, c.n_rows, auc.auc, c.accuracy,
  CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1,
  s.rank_ic_mean, s.rank_ic_std,
  CASE WHEN s.rank_ic_std = 0 THEN NULL ELSE s.rank_ic_mean / s.rank_ic_std END AS rank_ic_ir,
  COALESCE(s.n_dates, 0) AS n_dates
FROM c JOIN auc USING (model) LEFT JOIN s USING (model)
"""

PAIRS_CTE = """,
pairs AS (
  SELECT date, stock_code,
    max(pred_prob) FILTER (WHERE model = 'gbdt_v3') AS tree,
    max(pred_prob) FILTER (WHERE model = 'tabm_v1') AS neural
  FROM scores GROUP BY date, stock_code
  HAVING tree IS NOT NULL AND neural IS NOT NULL
),
wsearch AS (
  SELECT w, y, tree * w + neural * (1 - w) AS score
  FROM pairs p JOIN features f USING (stock_code, date),
       (SELECT i / 10.0 AS w FROM range(11) t(i)) ws
  WHERE f.future_ret IS NOT NULL AND p.date >= TIMESTAMP '2022-01-01'
    AND p.date < TIMESTAMP '2023-01-01'
),
wcnt AS (
  SELECT w, score, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg
  FROM wsearch GROUP BY w, score
),
wcum AS (
  SELECT *, COALESCE(sum(neg) OVER (PARTITION BY w ORDER BY score
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM wcnt
),
wauc AS (
  SELECT w, sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) AS auc
  FROM wcum GROUP BY w
),
wbest AS (
  SELECT w, auc, row_number() OVER (ORDER BY auc DESC NULLS LAST, w) = 1 AS best FROM wauc
)
"""

BLENDED_SCORES_SQL = WITH_SCORES + PAIRS_CTE + (
    "SELECT date, stock_code, 0.6 * tree + 0.4 * neural AS final_pred FROM pairs")

BLEND_WEIGHT_SEARCH_SQL = WITH_SCORES + PAIRS_CTE + "SELECT w, auc, best FROM wbest"

TOP_QUANTILE_SELECTION_SQL = WITH_SCORES + """
SELECT date, stock_code, pred_prob,
  quantile_cont(pred_prob, 0.8) OVER (PARTITION BY date) AS threshold,
  CAST(CASE WHEN pred_prob >= quantile_cont(pred_prob, 0.8) OVER (PARTITION BY date)
       THEN 1 ELSE 0 END AS BIGINT) AS selected
FROM scores WHERE model = 'gbdt_v3'
"""

TOP_K_SELECTION_SQL = WITH_SCORES + """
SELECT * FROM (
  SELECT date, stock_code, pred_prob,
    CAST(row_number() OVER (PARTITION BY date ORDER BY pred_prob DESC, stock_code) AS INTEGER) AS rank
  FROM scores WHERE model = 'gbdt_v3'
) WHERE rank <= 10
"""


def _curve(daily: str) -> str:
    return f""",
curve0 AS (
  SELECT date, daily_ret,
    product(1 + daily_ret) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
      AS cumulative_ret
  FROM {daily}
),
curve1 AS (
  SELECT *, cumulative_ret / max(cumulative_ret) OVER (ORDER BY date
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS drawdown
  FROM curve0
)
SELECT date, daily_ret, cumulative_ret, drawdown,
  avg(daily_ret) OVER () / stddev_samp(daily_ret) OVER () * sqrt(252) AS sharpe,
  min(drawdown) OVER () AS max_drawdown
FROM curve1
"""


_QUANTILE_DAILY = """,
flag AS (
  SELECT s.*, quantile_cont(pred_prob, 0.8) OVER (PARTITION BY date) AS th
  FROM scores s WHERE model = 'gbdt_v3'
),
daily AS (
  SELECT f.date, avg(CASE WHEN isfinite(r.future_ret) THEN r.future_ret END) AS daily_ret
  FROM flag f LEFT JOIN rets r USING (stock_code, date)
  WHERE f.pred_prob >= f.th GROUP BY f.date
  HAVING daily_ret IS NOT NULL
)"""

QUANTILE_BACKTEST_SQL = WITH_SCORES + _QUANTILE_DAILY + _curve("daily")

QUANTILE_BACKTEST_BY_YEAR_SQL = WITH_SCORES + _QUANTILE_DAILY + """,
yc AS (
  SELECT year(date) AS year, date, daily_ret,
    product(1 + daily_ret) OVER (PARTITION BY year(date) ORDER BY date
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS wealth
  FROM daily
),
yd AS (
  SELECT *, wealth / max(wealth) OVER (PARTITION BY year ORDER BY date
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS dd
  FROM yc
)
SELECT CAST(year AS INTEGER) AS year, count(*) AS n_days, avg(daily_ret) AS mean_ret,
  avg(daily_ret) / stddev_samp(daily_ret) * sqrt(252) AS sharpe,
  arg_max(wealth, date) AS growth, min(dd) AS max_drawdown
FROM yd GROUP BY year
"""

TOP_K_BACKTEST_SQL = WITH_SCORES + """,
picks AS (
  SELECT * FROM (
    SELECT date, stock_code,
      row_number() OVER (PARTITION BY date ORDER BY pred_prob DESC, stock_code) AS rk
    FROM scores WHERE model = 'gbdt_v3') WHERE rk <= 10
),
daily AS (
  SELECT p.date, avg(CASE WHEN isfinite(r.future_ret) THEN r.future_ret END) AS daily_ret
  FROM picks p LEFT JOIN rets r USING (stock_code, date) GROUP BY p.date
  HAVING daily_ret IS NOT NULL
)""" + _curve("daily")

MODEL_PORTFOLIO_COMPARISON_SQL = WITH_SCORES + """,
flag AS (
  SELECT s.*, quantile_cont(pred_prob, 0.8) OVER (PARTITION BY model, date) AS th FROM scores s
),
daily AS (
  SELECT f.model, f.date, avg(CASE WHEN isfinite(r.future_ret) THEN r.future_ret END) AS daily_ret
  FROM flag f LEFT JOIN rets r USING (stock_code, date)
  WHERE f.pred_prob >= f.th GROUP BY f.model, f.date HAVING daily_ret IS NOT NULL
),
c0 AS (
  SELECT *, product(1 + daily_ret) OVER (PARTITION BY model ORDER BY date
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS wealth
  FROM daily
),
c1 AS (
  SELECT *, wealth / max(wealth) OVER (PARTITION BY model ORDER BY date
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS dd
  FROM c0
)
SELECT model, count(*) AS n_days, arg_max(wealth, date) AS final_wealth,
  avg(daily_ret) / stddev_samp(daily_ret) * sqrt(252) AS sharpe, min(dd) AS max_drawdown
FROM c1 GROUP BY model
"""

BLENDED_BACKTEST_SQL = WITH_SCORES + PAIRS_CTE + """,
bw AS (SELECT w FROM wbest WHERE best),
bs AS (
  SELECT date, stock_code, tree * bw.w + neural * (1 - bw.w) AS pred_prob
  FROM pairs, bw WHERE date >= TIMESTAMP '2023-01-01'
),
flag AS (SELECT bs.*, quantile_cont(pred_prob, 0.8) OVER (PARTITION BY date) AS th FROM bs),
daily AS (
  SELECT f.date, avg(CASE WHEN isfinite(r.future_ret) THEN r.future_ret END) AS daily_ret
  FROM flag f LEFT JOIN rets r USING (stock_code, date)
  WHERE f.pred_prob >= f.th GROUP BY f.date HAVING daily_ret IS NOT NULL
),
curve0 AS (
  SELECT date, daily_ret,
    product(1 + daily_ret) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
      AS cumulative_ret
  FROM daily
),
curve1 AS (
  SELECT *, cumulative_ret / max(cumulative_ret) OVER (ORDER BY date
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS drawdown
  FROM curve0
)
SELECT date, daily_ret, cumulative_ret, drawdown,
  avg(daily_ret) OVER () / stddev_samp(daily_ret) OVER () * sqrt(252) AS sharpe,
  min(drawdown) OVER () AS max_drawdown, (SELECT w FROM bw) AS w
FROM curve1
"""

SELECTION_TURNOVER_SQL = WITH_SCORES + """,
flag AS (
  SELECT s.*, quantile_cont(pred_prob, 0.8) OVER (PARTITION BY model, date) AS th FROM scores s
),
picks AS (SELECT model, date, stock_code FROM flag WHERE pred_prob >= th),
dates AS (
  SELECT model, date, lag(date) OVER (PARTITION BY model ORDER BY date) AS prev_date
  FROM (SELECT DISTINCT model, date FROM scores)
)
SELECT p.model, p.date, count(*) AS n_selected, count(y.stock_code) AS n_kept,
  1 - count(y.stock_code) / count(*) AS turnover
FROM picks p JOIN dates d USING (model, date)
LEFT JOIN picks y ON y.model = p.model AND y.stock_code = p.stock_code AND y.date = d.prev_date
WHERE d.prev_date IS NOT NULL
GROUP BY p.model, p.date
"""

PORTFOLIO_BY_INDUSTRY_SQL = WITH_SCORES + """,
flag AS (
  SELECT s.*, pred_prob >= quantile_cont(pred_prob, 0.8) OVER (PARTITION BY date) AS picked
  FROM scores s WHERE model = 'gbdt_v3'
),
held AS (
  SELECT f.date, picked, future_ret, COALESCE(industry, 'unknown') AS industry,
    count(*) FILTER (WHERE picked) OVER (PARTITION BY f.date) AS n,
    count(*) OVER (PARTITION BY f.date) AS market_n
  FROM flag f JOIN rets USING (stock_code, date) LEFT JOIN stock_info USING (stock_code)
  WHERE isfinite(future_ret)
),
days AS (SELECT count(DISTINCT date) AS d FROM held WHERE n > 0)
SELECT industry,
  sum(CASE WHEN picked THEN 1 / n ELSE 0 END) / any_value(d) AS weight,
  sum(1 / market_n) / any_value(d) AS market_weight,
  sum(CASE WHEN picked THEN future_ret / n ELSE 0 END) / any_value(d) AS contribution,
  sum(future_ret / market_n) / any_value(d) AS market_contribution
FROM held, days WHERE n > 0 GROUP BY industry
"""
