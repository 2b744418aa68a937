"""Boosted trees and a neural model on the vendor panel: the whole experiment from
feature rows to a portfolio, and the forecast for the latest day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.operators import evaluation as ev
from panelforge.operators import models as md
from panelforge.operators import portfolio as pf
from panelforge.operators.features import build_features
from panelforge.operators.panel import KEY, unique_rows_per_key
from panelforge.operators.sampling import fixed_layout
from panelforge.operators.splits import drop_incomplete
from panelforge.plans.classifiers import boosted_pipeline
from panelforge.plans.panel import (kept_feature_rows, normalized_vendor_panel, with_stock_master)
from panelforge.plans.scoring import TREE_WEIGHT, BlendedModel
from panelforge.plans.signals import BLEND_WEIGHTS, blend
from panelforge.session import job_dir, stored
from panelforge.sources.tables import read_table
from panelforge.sources.versions import new_version, publish

HELD_BACK = 0.1   # latest part of the dates that the forecast's model is judged on


def panel_trees():
    """Shallow boosted trees; daily returns are mostly noise."""
    return boosted_pipeline(max_iter=40, max_depth=4, min_instances=50, balanced=False)


def to_fit(rows: DataFrame) -> DataFrame:
    """Rows with a numeric label, always laid out alike, so that fits repeat."""
    return fixed_layout(rows.withColumn(md.LABEL, F.col("y").cast("double")), *KEY)


def best_weight(valid: DataFrame) -> float:
    """Weight of the trees whose blend has the highest AUC on ``valid``, the least
    among equals; the usual one if a class is missing."""
    weights = valid.withColumn("w", F.explode(F.lit(BLEND_WEIGHTS)))
    scored = weights.withColumn("score", blend("tree_prob", "neural_prob", "w"))
    best = (ev.roc_auc(scored, "score", "y", ["w"]).where("auc is not null")
            .orderBy(F.desc("auc"), "w").first())
    return best.w if best else TREE_WEIGHT


def experiment_report(test: DataFrame, q: float = 0.8) -> DataFrame:
    """``model, metric, value``: AUC, accuracy and F1 of both models and the blend, and
    the blend's rank correlation and top-quantile portfolio."""
    scores = test.unpivot(["y"], ["tree_prob", "neural_prob", "pred_prob"], "model", "score")
    quality = ev.binary_metrics(scores, "score", "y", ["model"]).unpivot(
        ["model"], ["auc", "accuracy", "f1"], "metric", "value")
    correlation = ev.rank_ic_summary(ev.rank_ic_daily(test, "pred_prob", "future_ret")).unpivot(
        [], ["rank_ic_mean", "rank_ic_std", "rank_ic_ir"], "metric", "value")
    picks = pf.top_quantile_flags(test, "pred_prob", q).where("selected = 1")
    curve = pf.wealth_curve(pf.daily_returns(picks)).select("sharpe", "max_drawdown").limit(1).unpivot(
        [], ["sharpe", "max_drawdown"], "metric", "value")
    return quality.union(correlation.union(curve).select(F.lit("pred_prob"), "metric", "value"))


def train_panel_ensemble(spark: SparkSession, data_dir: str, train_end="2021-01-01",
                         valid_end="2022-01-01", output_dir: str | None = None) -> DataFrame:
    """Fit both models on the train split, choose their blend on valid, and return
    the scored test split.

    The models with their preprocessing and the weight (``model``), the scored rows
    (``scores``) and their ``report`` are a new version of the job's outputs.
    """
    out = output_dir or job_dir(spark, "panel-ensemble")
    folder = new_version(out)
    rows = stored(with_stock_master(kept_feature_rows(spark, data_dir, train_end, valid_end),
                                    read_table(spark, data_dir, "stock_info")))
    model = BlendedModel.fit(to_fit(rows.where("split = 'train'")), trees=panel_trees())
    model.weight = best_weight(stored(model.both_scores(rows.where("split = 'valid'"))
                                      .select("y", "tree_prob", "neural_prob")))
    model.save(f"{folder}/model")
    test = model.both_scores(rows.where("split = 'test'")).withColumn("w", F.lit(model.weight))
    test = test.withColumn("pred_prob", blend("tree_prob", "neural_prob", "w")).select(
        "date", "stock_code", "tree_prob", "neural_prob", "w", "pred_prob", "y", "future_ret")
    test.write.parquet(f"{folder}/scores")
    scores = spark.read.schema(test.schema).parquet(f"{folder}/scores")
    experiment_report(scores).coalesce(1).write.parquet(f"{folder}/report")
    publish(spark, out, folder)
    return scores


def score_latest_day(spark: SparkSession, data_dir: str, as_of=None, q: float = 0.8,
                     output_dir: str | None = None) -> DataFrame:
    """Probability of every stock traded on ``as_of`` (default: the latest day) to beat
    the median until its next day, and the top fifth.

    Rows after ``as_of`` are ignored. A model fitted without the latest tenth of the
    dates is judged on that; the one that scores is fitted on all dates. The
    ``scores`` and the ``report`` are kept by day: a rerun replaces that day's.
    """
    panel = normalized_vendor_panel(spark, data_dir)
    as_of = F.lit(as_of).cast("timestamp_ntz") if as_of else F.lit(panel.agg(F.max("date")).first()[0])
    info = read_table(spark, data_dir, "stock_info")
    rows = stored(with_stock_master(
        build_features(unique_rows_per_key(panel.where(F.col("date") <= as_of))), info))
    known = drop_incomplete(rows)
    dates = known.select("date").distinct().orderBy("date").toPandas()["date"]
    day = rows.agg(F.date_format(F.first(as_of), "yyyy-MM-dd")).first()[0]
    out = f"{output_dir or job_dir(spark, 'latest-day')}/{day}"
    folder = new_version(out)
    auc = None
    if len(dates) > 1:
        cut = F.lit(dates.iloc[int(len(dates) * (1 - HELD_BACK))])
        earlier = panel_trees().fit(to_fit(known.where(F.col("date") < cut)))
        judged = md.class_one_probability(earlier.transform(known.where(F.col("date") >= cut)))
        auc = ev.roc_auc(judged, "prob", "y").first()["auc"]
    spark.createDataFrame([(day, auc)], "as_of string, held_back_auc double") \
        .coalesce(1).write.parquet(f"{folder}/report")
    model = panel_trees().fit(to_fit(known))
    scored = stored(md.class_one_probability(
        model.transform(rows.where(F.col("date") == as_of)), out="prob_up").select(
        "date", "stock_code", "prob_up"))
    chosen = pf.top_quantile_flags(scored, "prob_up", q).select(
        "date", "stock_code", "prob_up", "selected")
    chosen.write.parquet(f"{folder}/scores")
    publish(spark, out, folder)
    return spark.read.schema(chosen.schema).parquet(f"{folder}/scores")
