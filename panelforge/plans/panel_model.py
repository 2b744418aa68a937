"""A classifier trained on the prepared vendor panel's time splits.

Candidates (boosted trees, a random forest, logistic regression) are fitted
on the train split and compared by AUC on the valid split; the winner, with
its fitted preprocessing, is saved and scores the test split. The prepared
dataset is written first, so the three fits and the two evaluations read
compact Parquet instead of recomputing the windows.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.operators import evaluation as ev
from panelforge.operators import models as md
from panelforge.operators.features import NUMERIC_FEATURES
from panelforge.plans.prepare import prepare_dataset
from panelforge.session import job_dir
from panelforge.sources.tables import read_table
from panelforge.sources.versions import new_version, publish

log = logging.getLogger(__name__)

PANEL_CATEGORIES = ["market"]


def panel_candidates():
    num = list(NUMERIC_FEATURES)
    return {
        "boosted": md.tree_pipeline(num, PANEL_CATEGORIES,
                                    md.boosted_trees(max_iter=50, step_size=0.1, max_depth=4,
                                                     min_instances=20), balanced=False),
        "forest": md.tree_pipeline(num, PANEL_CATEGORIES,
                                   md.random_forest(num_trees=100, max_depth=8, min_instances=20),
                                   balanced=False),
        "logistic": md.dense_pipeline(num, PANEL_CATEGORIES, md.logistic()),
    }


def _auc(model, rows: DataFrame) -> float:
    scored = md.class_one_probability(model.transform(rows), out="prob_up")
    return ev.roc_auc(scored, "prob_up", "y").first()["auc"]


def train_panel_classifier(spark: SparkSession, data_dir: str, train_end="2021-01-01",
                           valid_end="2022-01-01", work_dir: str | None = None) -> DataFrame:
    """Test-split rows of the prepared panel with the chosen model's
    ``prob_up`` and the realised label ``y``. The model and a ``report`` of the AUCs
    are written to ``work_dir``, or as a new version of the job's outputs."""
    job = job_dir(spark, "panel-classifier")
    work = work_dir or new_version(job)
    prepared = prepare_dataset(read_table(spark, data_dir, "daily_pv"), f"{work}/dataset",
                               train_end, valid_end)
    splits = {s: prepared.split(s).withColumn(md.LABEL, F.col("y").cast("double"))
              for s in ("train", "valid", "test")}
    # independent candidates: fitted concurrently on driver threads
    with ThreadPoolExecutor(max_workers=3) as pool:
        jobs = {name: pool.submit(pipe.fit, splits["train"])
                for name, pipe in panel_candidates().items()}
        fitted = {name: job.result() for name, job in jobs.items()}
    valid_auc = {name: _auc(m, splits["valid"]) for name, m in fitted.items()}
    best = max(valid_auc, key=lambda k: (valid_auc[k] if valid_auc[k] is not None else -1.0))
    model = fitted[best]
    model.write().overwrite().save(f"{work}/model")
    test_auc = _auc(model, splits["test"])
    spark.createDataFrame([(name, auc, test_auc if name == best else None)
                           for name, auc in valid_auc.items()],
                          "model string, valid_auc double, test_auc double") \
        .coalesce(1).write.parquet(f"{work}/report")
    if not work_dir:
        publish(spark, job, work)
    log.info("valid AUC %s; chose %s; test AUC %s", valid_auc, best, test_auc)
    scored = md.class_one_probability(model.transform(splits["test"]), out="prob_up")
    return scored.select("stock_code", "date", "prob_up", "y")
