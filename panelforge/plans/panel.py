"""Jobs over the vendor daily panel (``daily_pv``) and the stock master.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame.
The common front end is :func:`vendor_panel`: normalise, NaN to NULL, one
row per (stock_code, date). It hash-partitions by stock once; key checks and
all per-stock windows reuse that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.functions.codes import market_from_code
from panelforge.functions.numeric import div
from panelforge.operators import features as feat
from panelforge.operators.evaluation import rank_correlation, rank_ic_summary
from panelforge.operators.normalize import nan_to_null, normalize_panel
from panelforge.operators.ordering import with_average_rank
from panelforge.operators.panel import duplicate_key_report, unique_rows_per_key
from panelforge.operators.splits import drop_incomplete, preview, split_label
from panelforge.session import stored
from panelforge.sources.tables import read_table

PANEL_COLUMNS = ("date", "stock_code", "open", "close", "high", "low", "volume",
                 "factor", "turnover", "market", "industry", "size_group")


def normalized_vendor_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vendor panel in canonical columns, every input row kept."""
    return nan_to_null(normalize_panel(read_table(spark, data_dir, "daily_pv")))


def vendor_panel(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """Canonical vendor panel with one row per (stock_code, date), from the date
    ``since`` on if one is given. What only looks ahead, such as forward returns
    and their medians, is the same without the earlier rows."""
    rows = normalized_vendor_panel(spark, data_dir)
    if since is not None:
        rows = rows.where(F.col("date") >= F.lit(since).cast("timestamp_ntz"))
    return unique_rows_per_key(rows)


def vendor_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels and trailing features on every key of the vendor panel."""
    return feat.build_features(vendor_panel(spark, data_dir))


def normalized_panel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical columns and types for every vendor row, repeats kept."""
    return normalized_vendor_panel(spark, data_dir).select(*PANEL_COLUMNS)


def forward_returns(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """Next-row return of every stock on every day."""
    df = vendor_panel(spark, data_dir, since).select("stock_code", "date", "close")
    return df.withColumn("future_ret", feat.forward_return())


def beats_median_labels(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """y = 1 when the next-row return beats the day's exact median."""
    df = vendor_panel(spark, data_dir, since).select("stock_code", "date", "close")
    return feat.add_labels(df).select("stock_code", "date", "future_ret",
                                      "median_future_ret", "y")


def approx_beats_median_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`beats_median_labels` with a sketch median per date, for
    cross-sections too large to hold exactly."""
    df = vendor_panel(spark, data_dir).select("stock_code", "date", "close")
    df = df.withColumn("future_ret", feat.forward_return())
    df = feat.with_cross_section_median(df, out="approx_median", approximate=True)
    return df.withColumn("y", feat.beats("future_ret", "approx_median")) \
        .select("stock_code", "date", "future_ret", "approx_median", "y")


def direction_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """y = 1 when the next-row return is positive."""
    df = vendor_panel(spark, data_dir).select("stock_code", "date", "close")
    return feat.add_direction_label(df).select("stock_code", "date", "future_ret", "y")


def trailing_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """1-, 5- and 20-row trailing returns."""
    df = vendor_panel(spark, data_dir).select("stock_code", "date", "close")
    return feat.add_trailing_returns(df).select("stock_code", "date", "ret_1d",
                                                "ret_5d", "ret_20d")


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-row sample volatility of daily returns."""
    df = vendor_panel(spark, data_dir).select("stock_code", "date", "close")
    df = df.withColumn("ret_1d", feat.trailing_return(1))
    return df.withColumn("vol_20d", feat.full_frame_std("ret_1d", 20)) \
        .select("stock_code", "date", "ret_1d", "vol_20d")


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """5- and 20-row moving averages of close and their ratio."""
    df = vendor_panel(spark, data_dir).select("stock_code", "date", "close")
    df = df.withColumns({"ma_5": feat.full_frame_mean("close", 5),
                         "ma_20": feat.full_frame_mean("close", 20)})
    return df.withColumn("ma_ratio", div("ma_5", "ma_20") - 1) \
        .select("stock_code", "date", "ma_5", "ma_20", "ma_ratio")


def turnover_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-row mean turnover and volume over its 20-row mean."""
    df = vendor_panel(spark, data_dir).select("stock_code", "date", "volume", "turnover")
    return feat.add_volume_features(df).select("stock_code", "date", "turnover_20d",
                                               "volume_ratio")


def kept_feature_rows(spark: SparkSession, data_dir: str, train_end="2021-01-01",
                      valid_end="2022-01-01") -> DataFrame:
    """Complete feature rows of the vendor panel with their time split."""
    kept = drop_incomplete(vendor_features(spark, data_dir))
    return kept.withColumn("split", split_label(train_end, valid_end))


def dataset_summary(spark: SparkSession, data_dir: str, train_end="2021-01-01",
                    valid_end="2022-01-01") -> DataFrame:
    """Row counts per stage: raw, featured (unique keys), model (complete
    rows) and each split. The featured frame is aggregated once with
    conditional counts, so the windows run a single time."""
    raw = read_table(spark, data_dir, "daily_pv").agg(F.count(F.lit(1)).alias("n")) \
        .select(F.lit("raw").alias("stage"), F.col("n").alias("n_rows"))
    featured = vendor_features(spark, data_dir)
    complete = F.lit(True)
    for c in feat.NUMERIC_FEATURES + feat.LABEL_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    split = split_label(train_end, valid_end)
    counts = featured.select(complete.alias("ok"), split.alias("split")).agg(
        F.count(F.lit(1)).alias("featured"),
        F.count_if("ok").alias("model"),
        *[F.count_if(F.col("ok") & (F.col("split") == s)).alias(s)
          for s in ("train", "valid", "test")])
    stages = ("featured", "model", "train", "valid", "test")
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(s).alias("stage"), F.col(s).alias("n_rows")) for s in stages])).alias("r")
    ).select("r.*")
    return raw.unionByName(stacked)


def panel_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """First n complete feature rows in (stock_code, date) order."""
    kept = drop_incomplete(vendor_features(spark, data_dir))
    return preview(kept, n).select("stock_code", "date", "close", "future_ret", "y",
                                   "ret_1d", "vol_20d", "ma_ratio", "volume_ratio")


def stock_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market of each distinct instrument, from its code's leading letters."""
    codes = read_table(spark, data_dir, "daily_pv").select(
        F.col("instrument").cast("string").alias("stock_code")).distinct()
    return codes.withColumn("market", market_from_code("stock_code"))


def panel_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """(stock_code, date) keys that occur more than once, and whether their
    rows disagree."""
    raw = read_table(spark, data_dir, "daily_pv")
    rep = duplicate_key_report(raw, keys=("instrument", "datetime"))
    return rep.select(F.col("instrument").alias("stock_code"),
                      F.col("datetime").cast("timestamp_ntz").alias("date"),
                      "n_rows", "n_distinct", "conflict")


def with_stock_master(rows: DataFrame, info: DataFrame) -> DataFrame:
    """``rows`` with industry and size group from the stock master, which holds one
    row per listed stock."""
    return rows.drop("industry", "size_group").join(
        info.select("stock_code", "industry", "size_group"), "stock_code", "left")


def panel_with_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Industry and size group from the stock master on every panel key."""
    keys = vendor_panel(spark, data_dir).select("stock_code", "date", "market")
    return with_stock_master(keys, read_table(spark, data_dir, "stock_info"))


def feature_rank_ic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily Spearman correlation of each model input with the forward
    return over the kept rows, summarised per feature. Returns are ranked once for
    all features; these are unpivoted so that one grouped ranking covers them."""
    names = list(feat.NUMERIC_FEATURES)
    kept = drop_incomplete(vendor_features(spark, data_dir)).select("date", "future_ret", *names)
    ranked = stored(with_average_rank(kept, "future_ret", ["date"], "ret_rank"), "ranked")
    long = ranked.unpivot(["date", "ret_rank"], names, "feature", "value")
    long = with_average_rank(long, "value", ["feature", "date"], "value_rank")
    daily = rank_correlation(long, "value_rank", "ret_rank", ["feature", "date"])
    return rank_ic_summary(daily, ["feature"]).select(
        "feature", "n_dates", "rank_ic_mean", "rank_ic_std", "rank_ic_ir")


def panel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stock: first and last trading day, rows, gap days (panel trading
    days between its first and last day on which it has no row) and
    suspended days (no close price and zero volume), on the de-duplicated
    panel.

    The trading calendar is the panel's distinct dates, numbered once (one
    row per date, so it is broadcast); a stock's gaps are then arithmetic on
    the numbers of its first and last day.
    """
    from pyspark.sql import Window

    rows = vendor_panel(spark, data_dir).select("stock_code", "date", "close", "volume")
    calendar = rows.select("date").distinct() \
        .withColumn("day_no", F.row_number().over(Window.orderBy("date")))
    per_stock = rows.groupBy("stock_code").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("close").isNull() & (F.col("volume") == 0)).alias("suspended_days"))
    first = calendar.select(F.col("date").alias("first_date"), F.col("day_no").alias("d0"))
    last = calendar.select(F.col("date").alias("last_date"), F.col("day_no").alias("d1"))
    out = per_stock.join(F.broadcast(first), "first_date").join(F.broadcast(last), "last_date")
    return out.select("stock_code", "first_date", "last_date", "n_rows",
                      (F.col("d1") - F.col("d0") + 1 - F.col("n_rows")).cast("long").alias("gap_days"),
                      "suspended_days")
