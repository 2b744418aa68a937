"""How far the inputs of scoring requests have moved from the training rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.functions.numeric import finite_or_null
from panelforge.operators.features import NUMERIC_FEATURES
from panelforge.operators.quantiles import exact_quantile_columns
from panelforge.operators.requests import first_arrivals, parse_request_bodies
from panelforge.plans.samples import training_rows
from panelforge.session import stored
from panelforge.sources.tables import read_table

POINTS = {"p10": 0.1, "median": 0.5, "p90": 0.9}


def by_feature(rows: DataFrame, *keep: str) -> DataFrame:
    """One row per row and numeric feature; ``value`` is NULL unless it is finite."""
    values = F.array(*[F.struct(F.lit(name).alias("feature"), finite_or_null(name).alias("value"))
                       for name in NUMERIC_FEATURES])
    return rows.select(*keep, F.explode(values).alias("pair")).select(*keep, "pair.*")


def value_spread(values: DataFrame, groups: list[str], prefix: str) -> DataFrame:
    """Exact quantiles of each group's values, one column for each of ``POINTS``."""
    return exact_quantile_columns(values, "value", {f"{prefix}_{name}": q for name, q in POINTS.items()},
                                  groups)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per numeric feature and month of arrival: how many valid requests carry a
    value, and how its median, low and high end differ from the training rows'.

    Each request counts once, in the month of its first arrival. Quantiles are found
    without bringing a month's values together, and only they are joined.
    """
    requests = read_table(spark, data_dir, "score_requests").select("request_id", "received_at", "payload")
    # Stored before rows are picked by status, as each use of it in a filter parses the body again.
    parsed = stored(parse_request_bodies(first_arrivals(requests))
                    .select("status", F.trunc("received_at", "month").alias("month"), *NUMERIC_FEATURES),
                    "request-values")
    sent = by_feature(parsed.where(F.col("status") == "ok"), "month")
    trained = stored(by_feature(training_rows(spark, data_dir)), "training-values")
    groups = ["feature", "month"]
    counts = sent.groupBy(*groups).agg(F.count("value").alias("n_values"))
    rows = (counts.join(value_spread(sent, groups, "request"), groups, "left")
            .join(value_spread(trained, ["feature"], "train"), "feature", "left"))
    shifts = [(F.col(f"request_{name}") - F.col(f"train_{name}")).alias(f"{name}_shift")
              for name in POINTS]
    return rows.select("feature", "month", "n_values", "train_median", "request_median", *shifts)
