"""Evaluation, blending and backtests of model scores (``signal_scores``)
against the vendor panel's realised forward returns and labels.

Scores are deduplicated on their key (date, model, stock_code); realised
``future_ret`` and ``y`` come from the panel exactly as in the feature job. Only
the panel's rows from the first scored date on are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelforge.functions.numeric import finite_or_null
from panelforge.operators import evaluation as ev
from panelforge.operators import portfolio as pf
from panelforge.plans.panel import beats_median_labels, forward_returns
from panelforge.session import stored
from panelforge.sources.tables import read_table

SCORE_KEY = ("date", "model", "stock_code")
TREE_MODEL, NEURAL_MODEL = "gbdt_v3", "tabm_v1"


def signal_scores(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Non-NULL scores, one row per (date, model, stock_code)."""
    s = read_table(spark, data_dir, "signal_scores").select(
        F.col("date").cast("timestamp_ntz").alias("date"), "stock_code", "model", "pred_prob")
    if model is not None:
        s = s.where(F.col("model") == model)
    return s.where(F.col("pred_prob").isNotNull()).dropDuplicates(list(SCORE_KEY))


def first_scored_date(spark: SparkSession, data_dir: str):
    """Earliest date with a score, None without any."""
    return read_table(spark, data_dir, "signal_scores").agg(
        F.min("date").cast("timestamp_ntz")).first()[0]


def evaluated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores with a realised (non-NULL) forward return and label."""
    since = first_scored_date(spark, data_dir)
    labels = beats_median_labels(spark, data_dir, since).where(F.col("future_ret").isNotNull()) \
        .select("stock_code", "date", "future_ret", "y")
    return signal_scores(spark, data_dir).join(labels, ["stock_code", "date"])


def signal_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of each model's scores against the beats-median label."""
    return ev.roc_auc(evaluated_scores(spark, data_dir), "pred_prob", "y", ["model"]) \
        .select("model", "n_pos", "n_neg", "auc")


def signal_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of each model from 2048 ordered score bins."""
    return ev.approx_roc_auc(evaluated_scores(spark, data_dir), "pred_prob", "y", ["model"]) \
        .select("model", "n_pos", "n_neg", "auc")


def signal_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class report of each model at prediction = score >= 0.5."""
    df = evaluated_scores(spark, data_dir).withColumn(
        "prediction", F.when(F.col("pred_prob") >= 0.5, 1).otherwise(0))
    return ev.classification_report(df, "prediction", "y", ["model"])


def signal_rank_ic_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily Spearman correlation of each model's scores with forward returns."""
    return ev.rank_ic_daily(evaluated_scores(spark, data_dir), "pred_prob", "future_ret",
                            ["model", "date"]).select("model", "date", "n", "rank_ic")


def signal_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC, accuracy, F1 and the rank-correlation summary of every model."""
    rows = evaluated_scores(spark, data_dir)
    metrics = ev.binary_metrics(rows, "pred_prob", "y", ["model"])
    daily = ev.rank_ic_daily(rows, "pred_prob", "future_ret", ["model", "date"])
    summary = ev.rank_ic_summary(daily, ["model"])
    return metrics.join(summary, "model", "left").select(
        "model", "n_rows", "auc", "accuracy", "f1", "rank_ic_mean", "rank_ic_std",
        "rank_ic_ir", F.coalesce("n_dates", F.lit(0)).cast("long").alias("n_dates"))


# ---------------------------------------------------------------- blending

def paired_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """(date, stock_code) with both the tree and the neural model's score."""
    s = signal_scores(spark, data_dir).where(F.col("model").isin(TREE_MODEL, NEURAL_MODEL))
    wide = s.groupBy("date", "stock_code").agg(
        F.max(F.when(F.col("model") == TREE_MODEL, F.col("pred_prob"))).alias("tree"),
        F.max(F.when(F.col("model") == NEURAL_MODEL, F.col("pred_prob"))).alias("neural"))
    return wide.where(F.col("tree").isNotNull() & F.col("neural").isNotNull())


def blend(tree: str, neural: str, w) -> Column:
    """w x tree score + (1 - w) x neural score; ``w`` is a number or the
    name of a weight column."""
    weight = F.col(w) if isinstance(w, str) else F.lit(float(w))
    return F.col(tree) * weight + F.col(neural) * (1 - weight)


def blended_scores(spark: SparkSession, data_dir: str, w: float = 0.6) -> DataFrame:
    """One blended score per (date, stock_code) with a fixed weight."""
    return paired_scores(spark, data_dir).select(
        "date", "stock_code", blend("tree", "neural", w).alias("final_pred"))


BLEND_WEIGHTS = [i / 10 for i in range(11)]


def blend_weight_search(spark: SparkSession, data_dir: str, start="2022-01-01",
                        end="2023-01-01") -> DataFrame:
    """Validation AUC of the blend for w = 0, 0.1, ..., 1, and the best w
    (highest AUC, smallest w among equals). The eleven candidates are rows
    of one grouped AUC, not eleven passes over the data."""
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    pairs = paired_scores(spark, data_dir).where((F.col("date") >= lo) & (F.col("date") < hi))
    labels = beats_median_labels(spark, data_dir, start).where(F.col("future_ret").isNotNull()) \
        .select("stock_code", "date", "y")
    rows = pairs.join(labels, ["stock_code", "date"])
    weights = F.array(*[F.lit(w) for w in BLEND_WEIGHTS])
    expanded = rows.select("y", "tree", "neural", F.explode(weights).alias("w"))
    expanded = expanded.withColumn("score", blend("tree", "neural", "w"))
    aucs = ev.roc_auc(expanded, "score", "y", ["w"]).select("w", "auc")
    order = Window.orderBy(F.col("auc").desc_nulls_last(), F.col("w").asc())
    return aucs.withColumn("best", F.row_number().over(order) == 1)


def best_blend_weight(spark: SparkSession, data_dir: str) -> float:
    """The chosen weight (a fitted scalar, the only value sent to the driver)."""
    row = blend_weight_search(spark, data_dir).where("best").select("w").first()
    return float(row["w"]) if row else 0.0


# ---------------------------------------------------------------- portfolios

def _with_future_ret(spark, data_dir, picks: DataFrame) -> DataFrame:
    rets = forward_returns(spark, data_dir, first_scored_date(spark, data_dir)).select(
        "stock_code", "date", "future_ret")
    return picks.join(rets, ["stock_code", "date"], "left")


def top_quantile_selection(spark: SparkSession, data_dir: str, model: str = TREE_MODEL,
                           q: float = 0.8) -> DataFrame:
    """Each day's scores with the day's q-quantile threshold and a flag."""
    s = signal_scores(spark, data_dir, model).select("date", "stock_code", "pred_prob")
    return pf.top_quantile_flags(s, "pred_prob", q).select(
        "date", "stock_code", "pred_prob", "threshold", "selected")


def approx_top_quantile_selection(spark: SparkSession, data_dir: str, model: str = TREE_MODEL,
                                  q: float = 0.8) -> DataFrame:
    """As :func:`top_quantile_selection` with sketched thresholds."""
    s = signal_scores(spark, data_dir, model).select("date", "stock_code", "pred_prob")
    return pf.approx_top_quantile_flags(s, "pred_prob", q).select(
        "date", "stock_code", "pred_prob", "selected")


def top_k_selection(spark: SparkSession, data_dir: str, model: str = TREE_MODEL,
                    k: int = 10) -> DataFrame:
    """Each day's k best-scored stocks."""
    s = signal_scores(spark, data_dir, model).select("date", "stock_code", "pred_prob")
    return pf.top_k(s, k).select("date", "stock_code", "pred_prob", F.col("rank").cast("int"))


CURVE_COLUMNS = ("date", "daily_ret", "cumulative_ret", "drawdown", "sharpe", "max_drawdown")


def _quantile_daily(spark, data_dir, scores: DataFrame, q: float, groups=()) -> DataFrame:
    groups = list(groups)
    flagged = pf.top_quantile_flags(scores, "pred_prob", q, groups + ["date"])
    picks = _with_future_ret(spark, data_dir, flagged.where(F.col("selected") == 1))
    return pf.daily_returns(picks, "future_ret", groups + ["date"])


def quantile_backtest(spark: SparkSession, data_dir: str, model: str = TREE_MODEL,
                      q: float = 0.8) -> DataFrame:
    """Daily equal-weight top-quantile portfolio of one model's scores."""
    s = signal_scores(spark, data_dir, model)
    return pf.wealth_curve(_quantile_daily(spark, data_dir, s, q)).select(*CURVE_COLUMNS)


def quantile_backtest_by_year(spark: SparkSession, data_dir: str, model: str = TREE_MODEL,
                              q: float = 0.8) -> DataFrame:
    """Calendar-year summary of the top-quantile backtest."""
    s = signal_scores(spark, data_dir, model)
    out = pf.yearly_summary(_quantile_daily(spark, data_dir, s, q))
    return out.select(F.col("year").cast("int"), "n_days", "mean_ret", "sharpe", "growth",
                      "max_drawdown")


def top_k_backtest(spark: SparkSession, data_dir: str, model: str = TREE_MODEL,
                   k: int = 10) -> DataFrame:
    """Daily equal-weight portfolio of each day's k best-scored stocks."""
    s = signal_scores(spark, data_dir, model)
    picks = _with_future_ret(spark, data_dir, pf.top_k(s, k))
    return pf.wealth_curve(pf.daily_returns(picks)).select(*CURVE_COLUMNS)


def model_portfolio_comparison(spark: SparkSession, data_dir: str, q: float = 0.8) -> DataFrame:
    """Both models' top-quantile portfolios side by side, one row per model."""
    s = signal_scores(spark, data_dir)
    curve = pf.wealth_curve(_quantile_daily(spark, data_dir, s, q, ["model"]), ["model"])
    return curve.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.max_by("cumulative_ret", "date").alias("final_wealth"),
        F.first("sharpe").alias("sharpe"),
        F.first("max_drawdown").alias("max_drawdown"))


def blended_backtest(spark: SparkSession, data_dir: str, q: float = 0.8,
                     test_start: str = "2023-01-01") -> DataFrame:
    """Pick the blend weight on the validation year, then backtest the blend
    on the following dates."""
    w = best_blend_weight(spark, data_dir)
    pairs = paired_scores(spark, data_dir).where(
        F.col("date") >= F.lit(test_start).cast("timestamp_ntz"))
    s = pairs.select("date", "stock_code", blend("tree", "neural", w).alias("pred_prob"))
    curve = pf.wealth_curve(_quantile_daily(spark, data_dir, s, q))
    return curve.select(*CURVE_COLUMNS, F.lit(w).alias("w"))


def selection_turnover(spark: SparkSession, data_dir: str, q: float = 0.8) -> DataFrame:
    """Day-to-day turnover of each model's top-quantile selection: for every
    date after a model's first, the stocks selected, how many were also
    selected on the model's previous scored date, and turnover = 1 - kept
    share. It is the trading cost side of the quantile backtests.

    The previous date comes from each model's date list (one row per date,
    broadcast); selections are matched to the previous day's selections
    with one equi-join on (model, stock_code, date).
    """
    s = signal_scores(spark, data_dir).select("model", "date", "stock_code", "pred_prob")
    picks = pf.top_quantile_flags(s, "pred_prob", q, ["model", "date"]) \
        .where(F.col("selected") == 1).select("model", "date", "stock_code")
    dates = s.select("model", "date").distinct().withColumn(
        "prev_date", F.lag("date").over(Window.partitionBy("model").orderBy("date")))
    today = picks.join(F.broadcast(dates), ["model", "date"])
    before = picks.select("model", "stock_code", F.col("date").alias("prev_date"),
                          F.lit(1).alias("_held"))
    joined = today.join(before, ["model", "stock_code", "prev_date"], "left")
    out = joined.where(F.col("prev_date").isNotNull()).groupBy("model", "date").agg(
        F.count(F.lit(1)).alias("n_selected"), F.count("_held").alias("n_kept"))
    return out.withColumn("turnover", 1 - F.col("n_kept") / F.col("n_selected"))


def portfolio_by_industry(spark: SparkSession, data_dir: str, model: str = TREE_MODEL,
                          q: float = 0.8) -> DataFrame:
    """Mean weight and return contribution of each industry in the top-quantile
    portfolio, beside those in all scored stocks, over the backtest's dates.

    Stocks are added up per day and industry first, so what is weighed afterwards has
    one row for each of these. Stocks without a known industry are ``unknown``.
    """
    flagged = pf.top_quantile_flags(signal_scores(spark, data_dir, model), "pred_prob", q)
    rows = _with_future_ret(spark, data_dir, flagged).withColumn("ret", finite_or_null("future_ret"))
    info = read_table(spark, data_dir, "stock_info").select("stock_code", "industry")
    rows = rows.where(F.col("ret").isNotNull()).join(info, "stock_code", "left")
    picked = F.col("selected") == 1
    per_day = rows.groupBy("date", F.coalesce("industry", F.lit("unknown")).alias("industry")).agg(
        F.count_if(picked).alias("n"), F.sum(F.when(picked, F.col("ret")).otherwise(0.0)).alias("sum"),
        F.count(F.lit(1)).alias("market_n"), F.sum("ret").alias("market_sum"))
    day = Window.partitionBy("date")
    weighed = stored(per_day.withColumns({"day_n": F.sum("n").over(day),
                                          "day_market_n": F.sum("market_n").over(day)})
                     .where(F.col("day_n") > 0), "industry-days")
    n_days = weighed.select("date").distinct().count()
    mean = lambda part, whole: F.sum(F.col(part) / F.col(whole)) / n_days
    return weighed.groupBy("industry").agg(
        mean("n", "day_n").alias("weight"), mean("market_n", "day_market_n").alias("market_weight"),
        mean("sum", "day_n").alias("contribution"),
        mean("market_sum", "day_market_n").alias("market_contribution"))
