"""A prepared dataset that new trading days are added to.

The dataset keeps all feature rows in folders by month, and the last rows of each
stock. Adding days computes features for the new rows alone, from these last
rows on. A stock's last row so far gains its forward return, which can move the
median of its day, so the months of all such days are written anew; other months
stay where they are. Each addition publishes a version, which lists the folder of
every month. The result equals a preparation of all days at once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelforge.operators.features import beats, stock_features, with_cross_section_median
from panelforge.operators.panel import KEY, unique_rows_per_key
from panelforge.operators.splits import split_label
from panelforge.plans.panel import PANEL_COLUMNS, normalized_vendor_panel
from panelforge.plans.prepare import is_complete
from panelforge.operators.features import FEATURE_COLUMNS
from panelforge.session import fresh_subdir, stored
from panelforge.sources.tables import bucketed
from panelforge.sources.versions import current_version, new_version, publish

TAIL_ROWS = 21   # rows that the features of a stock's last row look back over
LATE = "not after the stock's last row"


@dataclass
class Addition:
    """Complete rows that an addition ``added`` or ``changed`` (column ``change``), and
    the ``rejected`` rows with a ``reason``."""
    changes: DataFrame
    rejected: DataFrame


def _months(spark: SparkSession, folder: str) -> dict[str, str]:
    """Folder of each month's rows in the current version."""
    version = current_version(spark, folder)
    return {} if version is None else {
        r.month: r.path for r in spark.read.parquet(f"{version}/months").collect()}


def feature_rows(spark: SparkSession, folder: str) -> DataFrame:
    """All feature rows of the dataset, complete or not."""
    return spark.read.parquet(*_months(spark, folder).values())


def read_dataset(spark: SparkSession, folder: str, train_end="2021-01-01",
                 valid_end="2022-01-01") -> DataFrame:
    """Complete feature rows with their split."""
    return feature_rows(spark, folder).where(is_complete()).withColumn(
        "split", split_label(train_end, valid_end))


def add_days(panel: DataFrame, folder: str) -> Addition:
    """Add canonical ``panel`` rows to the dataset in ``folder``, or begin one.

    Exact repeats count once, and keys whose rows differ are dropped. Rows that
    don't lie after their stock's last row so far would change its past features;
    they are rejected, so adding the same rows again changes nothing.
    """
    spark, version = panel.sparkSession, current_version(panel.sparkSession, folder)
    months, target = _months(spark, folder), new_version(folder)
    new = unique_rows_per_key(panel)
    tails = spark.read.parquet(f"{version}/tails") if version else new.limit(0)
    last = tails.groupBy("stock_code").agg(F.max("date").alias("last_date"))
    dated = stored(new.join(last, "stock_code", "left"))
    late = F.coalesce(F.col("date") <= F.col("last_date"), F.lit(False))
    rejected = dated.where(late).drop("last_date").withColumn("reason", F.lit(LATE))
    rejected.write.parquet(f"{target}/rejected")
    added = dated.where(~late).drop("last_date")

    rows = bucketed(tails.unionByName(added), "stock_code", "date")
    newest = Window.partitionBy("stock_code").orderBy(F.desc("date"))
    (rows.withColumn("_age", F.row_number().over(newest)).where(F.col("_age") <= TAIL_ROWS)
     .drop("_age").write.parquet(f"{target}/tails"))
    growing = added.select("stock_code").distinct()
    fresh = stored(stock_features(rows).join(growing, "stock_code", "left_semi")
                   .join(last, "stock_code", "left")
                   .where(F.col("last_date").isNull() | (F.col("date") >= F.col("last_date")))
                   .drop("last_date"))

    month = F.date_format("date", "yyyy-MM")
    touched = [r.month for r in fresh.select(month.alias("month")).distinct().collect()]
    held = [months[m] for m in touched if m in months]
    labels = ["median_future_ret", "y"]
    old = spark.read.parquet(*held) if held else fresh.limit(0).withColumns(
        {"median_future_ret": F.lit(None).cast("double"), "y": F.lit(None).cast("long")})
    renewed = old.drop(*labels).join(fresh.select(*KEY), list(KEY), "left_anti").unionByName(fresh)
    labelled = with_cross_section_median(renewed).withColumn(
        "y", beats("future_ret", "median_future_ret")).select(*panel.columns, *FEATURE_COLUMNS)
    labelled.withColumn("month", month).write.partitionBy("month").parquet(f"{target}/rows")

    months |= {m: f"{target}/rows/month={m}" for m in touched}
    spark.createDataFrame(list(months.items()), "month string, path string") \
        .coalesce(1).write.parquet(f"{target}/months")
    publish(spark, folder, target)

    now = spark.read.parquet(*(months[m] for m in touched)) if touched else labelled
    before = old.where(is_complete()).select(*KEY, F.col("median_future_ret").alias("_median"),
                                             F.lit(True).alias("_known"))
    compared = now.where(is_complete()).join(before, list(KEY), "left")
    changes = compared.where(
        F.col("_known").isNull() | ~F.col("_median").eqNullSafe(F.col("median_future_ret"))
    ).withColumn("change", F.when(F.col("_known"), "changed").otherwise("added"))
    return Addition(changes.select(*now.columns, "change"),
                    spark.read.schema(rejected.schema).parquet(f"{target}/rejected"))


def update_vendor_dataset(spark: SparkSession, data_dir: str, new_from="2022-01-01",
                          train_end="2021-01-01", valid_end="2022-01-01",
                          folder: str | None = None) -> DataFrame:
    """Prepare the vendor panel's days before ``new_from``, add the later ones, and
    return the rows of the dataset that this added or changed."""
    folder = folder or fresh_subdir(spark, "growing-dataset")
    panel = normalized_vendor_panel(spark, data_dir).select(*PANEL_COLUMNS)
    is_new = F.col("date") >= F.lit(new_from).cast("timestamp_ntz")
    add_days(panel.where(~is_new), folder)
    changes = add_days(panel.where(is_new), folder).changes
    return changes.withColumn("split", split_label(train_end, valid_end)).select(
        *PANEL_COLUMNS, *FEATURE_COLUMNS, "split", "change")
