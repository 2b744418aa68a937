"""Forward-return labels and trailing features over a (stock_code, date) panel.

All per-stock features run over one window specification,
``partitionBy(stock_code).orderBy(date)``, so Spark sorts each stock's rows
once and evaluates every lag, lead and rolling frame in the same pass.
Offsets count rows, not calendar days: gaps are not filled.

The cross-sectional median comes from a small table with one row per date,
so no task has to hold all stocks of a day. Finding it takes several looks at
the returns, so rows are written once before, and the windows run only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.functions.numeric import div, finite_or_null
from panelforge.operators.quantiles import approx_quantiles, exact_quantiles, with_quantile
from panelforge.session import stored

NUMERIC_FEATURES = ("ret_1d", "ret_5d", "ret_20d", "vol_20d", "ma_ratio",
                    "turnover", "turnover_20d", "volume_ratio")
CATEGORY_FEATURES = ("industry", "market", "size_group")
LABEL_COLUMNS = ("future_ret", "median_future_ret", "y")
FEATURE_COLUMNS = ("future_ret", "median_future_ret", "y", "ret_1d", "ret_5d",
                   "ret_20d", "vol_20d", "ma_5", "ma_20", "ma_ratio",
                   "turnover_20d", "volume_ratio")


def by_stock(stock_col: str = "stock_code", date_col: str = "date"):
    return Window.partitionBy(stock_col).orderBy(date_col)


def trailing_frame(n: int, stock_col: str = "stock_code", date_col: str = "date"):
    """The current row and the n - 1 rows before it, within one stock."""
    return by_stock(stock_col, date_col).rowsBetween(-(n - 1), 0)


def full_frame_mean(c: str, n: int, **kw) -> Column:
    """Mean over the last n rows, NULL unless all n values are finite."""
    v = finite_or_null(c)
    frame = trailing_frame(n, **kw)
    return F.when(F.count(v).over(frame) == n, F.avg(v).over(frame))


def full_frame_std(c: str, n: int, **kw) -> Column:
    """Sample standard deviation over the last n rows, NULL unless all n
    values are finite."""
    v = finite_or_null(c)
    frame = trailing_frame(n, **kw)
    return F.when(F.count(v).over(frame) == n, F.stddev_samp(v).over(frame))


def forward_return(close: str = "close", **kw) -> Column:
    """Next row's close / close - 1; NULL on a stock's last row."""
    return div(F.lead(close, 1).over(by_stock(**kw)), F.col(close)) - 1


def trailing_return(k: int, close: str = "close", **kw) -> Column:
    """close / close k rows earlier - 1; NULL when fewer than k rows precede."""
    return div(F.col(close), F.lag(close, k).over(by_stock(**kw))) - 1


def with_cross_section_median(df: DataFrame, c: str = "future_ret", date_col: str = "date",
                              out: str = "median_future_ret", approximate: bool = False) -> DataFrame:
    """Add ``out``: the median of the date's non-NULL values, exact or from a
    sketch; infinite values take part. ``df`` is computed once and stored."""
    find = approx_quantiles if approximate else exact_quantiles
    df = stored(df, "returns")
    return with_quantile(df, find(df, c, 0.5, [date_col], out), [date_col])


def beats(c: str, threshold: str) -> Column:
    """1 when c is strictly above threshold, else 0 (also when NULL)."""
    return F.when(F.col(c) > F.col(threshold), 1).otherwise(0).cast("long")


def add_labels(df: DataFrame) -> DataFrame:
    """``future_ret``, ``median_future_ret`` and ``y`` (beats the median)."""
    df = df.withColumn("future_ret", forward_return())
    df = with_cross_section_median(df)
    return df.withColumn("y", beats("future_ret", "median_future_ret"))


def add_direction_label(df: DataFrame) -> DataFrame:
    """``future_ret`` and ``y`` = 1 when it is positive."""
    df = df.withColumn("future_ret", forward_return())
    return df.withColumn("y", F.when(F.col("future_ret") > 0, 1).otherwise(0).cast("long"))


def add_trailing_returns(df: DataFrame) -> DataFrame:
    return df.withColumns({f"ret_{k}d": trailing_return(k) for k in (1, 5, 20)})


def add_price_features(df: DataFrame) -> DataFrame:
    """Rolling volatility of ``ret_1d`` and moving averages of close."""
    df = df.withColumns({
        "vol_20d": full_frame_std("ret_1d", 20),
        "ma_5": full_frame_mean("close", 5),
        "ma_20": full_frame_mean("close", 20),
    })
    return df.withColumn("ma_ratio", div("ma_5", "ma_20") - 1)


def add_volume_features(df: DataFrame) -> DataFrame:
    """20-row mean turnover and volume relative to its 20-row mean."""
    return df.withColumns({
        "turnover_20d": full_frame_mean("turnover", 20),
        "volume_ratio": div(F.col("volume"), full_frame_mean("volume", 20)),
    })


def stock_features(panel: DataFrame) -> DataFrame:
    """``panel`` with the forward return and all trailing features: everything
    that a stock's own rows give."""
    df = panel.withColumn("future_ret", forward_return())
    return add_volume_features(add_price_features(add_trailing_returns(df)))


def build_features(panel: DataFrame) -> DataFrame:
    """Labels and the trailing features, appended in a fixed order.

    ``panel`` must be normalised and hold one row per (stock_code, date).
    Features are computed before any row is dropped, so warm-up rows count
    towards the cross-sectional median.
    """
    df = with_cross_section_median(stock_features(panel))
    df = df.withColumn("y", beats("future_ret", "median_future_ret"))
    return df.select(*panel.columns, *FEATURE_COLUMNS)
