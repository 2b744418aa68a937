"""Top-quantile and top-k portfolios of scored stocks and their statistics.

A day's threshold is found without bringing its scores together. Once the
rows are reduced to one return per date, the series is small (bounded by the
number of trading days), so running products and peaks use plain ordered
windows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelforge.functions.numeric import div, finite_or_null
from panelforge.operators.quantiles import approx_quantiles, exact_quantiles, with_quantile

TRADING_DAYS = 252


def top_quantile_flags(scores: DataFrame, score: str = "pred_prob", q: float = 0.8,
                       groups=("date",)) -> DataFrame:
    """Add ``threshold`` (the group's exact q-quantile, linearly
    interpolated) and ``selected`` = 1 when the score reaches it; tied
    scores are all selected."""
    return _reaching(scores, exact_quantiles(scores, score, q, groups, "threshold"), score, groups)


def approx_top_quantile_flags(scores: DataFrame, score: str = "pred_prob", q: float = 0.8,
                              groups=("date",)) -> DataFrame:
    """As :func:`top_quantile_flags`, with thresholds from mergeable sketches."""
    return _reaching(scores, approx_quantiles(scores, score, q, groups, "threshold"), score, groups)


def _reaching(scores: DataFrame, thresholds: DataFrame, score: str, groups) -> DataFrame:
    return with_quantile(scores, thresholds, groups).withColumn(
        "selected", F.when(F.col(score) >= F.col("threshold"), 1).otherwise(0).cast("long"))


def top_k(scores: DataFrame, k: int = 10, score: str = "pred_prob", groups=("date",),
          tie_break: str = "stock_code") -> DataFrame:
    """The k best scores per group, ties broken by ``tie_break`` ascending;
    adds ``rank`` 1..k. Each group sorts only its own rows."""
    w = Window.partitionBy(*groups).orderBy(F.col(score).desc(), F.col(tie_break).asc())
    return scores.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def daily_returns(picks: DataFrame, ret: str = "future_ret", groups=("date",)) -> DataFrame:
    """Equal-weight mean return of the picks per group, ignoring NULL and
    infinite returns; groups without any finite return are dropped."""
    return picks.groupBy(*groups).agg(F.avg(finite_or_null(ret)).alias("daily_ret")) \
        .where(F.col("daily_ret").isNotNull())


def wealth_curve(daily: DataFrame, series=(), date: str = "date") -> DataFrame:
    """Add ``cumulative_ret`` (product of 1 + daily_ret so far, no minus
    one), ``drawdown`` (wealth over its running peak - 1), and the series'
    ``sharpe`` (mean / sample std x sqrt(252)) and ``max_drawdown`` on every
    row. The peak starts at the first day's wealth, not at 1."""
    series = list(series)
    run = Window.partitionBy(*series).orderBy(date).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*series)
    df = daily.withColumn("cumulative_ret", F.product(1 + F.col("daily_ret")).over(run))
    df = df.withColumn("drawdown", div(F.col("cumulative_ret"), F.max("cumulative_ret").over(run)) - 1)
    return df.withColumns({
        "sharpe": div(F.avg("daily_ret").over(whole), F.stddev_samp("daily_ret").over(whole))
        * math.sqrt(TRADING_DAYS),
        "max_drawdown": F.min("drawdown").over(whole),
    })


def yearly_summary(daily: DataFrame, series=(), date: str = "date") -> DataFrame:
    """Per calendar year: ``n_days``, ``mean_ret``, ``sharpe`` (NULL with
    one day), ``growth`` (product of 1 + daily_ret) and ``max_drawdown``
    with wealth restarting at the year's first day."""
    series = list(series)
    df = daily.withColumn("year", F.year(date))
    curve = wealth_curve(df, series + ["year"], date)
    return curve.groupBy(*series, "year").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg("daily_ret").alias("mean_ret"),
        (div(F.avg("daily_ret"), F.stddev_samp("daily_ret")) * math.sqrt(TRADING_DAYS)).alias("sharpe"),
        F.max_by("cumulative_ret", date).alias("growth"),
        F.min("drawdown").alias("max_drawdown"))
