"""Dataset preparation: raw panel -> labelled feature rows -> time splits ->
written outputs, with a stage report and a preview.

The feature rows are written once, in folders by ``kept`` (complete rows) and
``split``; ``features``, ``train``, ``valid`` and ``test`` are those folders. Each
run writes a new version of the outputs (see :mod:`panelforge.sources.versions`).
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.operators.features import LABEL_COLUMNS, NUMERIC_FEATURES, build_features
from panelforge.operators.normalize import nan_to_null, normalize_panel, split_valid_dates
from panelforge.operators.panel import unique_rows_per_key
from panelforge.operators.splits import SPLITS, check_cutoffs, split_label
from panelforge.session import job_dir
from panelforge.sources.tables import read_panel, read_table
from panelforge.sources.versions import new_version, publish

log = logging.getLogger(__name__)

REQUIRED_FOR_MODEL = NUMERIC_FEATURES + LABEL_COLUMNS


@dataclass
class PreparedDataset:
    """``features`` are the kept rows; ``paths`` name the written outputs (the
    folder of a split without rows does not exist)."""
    features: DataFrame
    paths: dict
    counts: dict = field(default_factory=dict)
    columns: dict = field(default_factory=dict)
    preview: list = field(default_factory=list)

    def split(self, name: str) -> DataFrame:
        """Kept rows of one split; reads only that split's folder."""
        return self.features.where(F.col("split") == name)


def is_complete() -> Column:
    """Whether a feature row has every model input and label."""
    complete = F.lit(True)
    for c in REQUIRED_FOR_MODEL:
        complete = complete & F.col(c).isNotNull()
    return complete


def prepare_dataset(raw: DataFrame, output_dir: str, train_end="2021-01-01",
                    valid_end="2022-01-01", keep_na: bool = False, save: bool = True,
                    head: int = 5, normalize=None, more_outputs: dict | None = None
                    ) -> PreparedDataset:
    """Normalise ``raw``, build features, drop incomplete rows (unless
    ``keep_na``), tag time splits and write them as a new version of
    ``output_dir``, with a ``report`` of row and column counts, a ``preview`` and
    any ``more_outputs`` by name.

    ``normalize`` maps the raw rows to the canonical panel (default:
    :func:`normalize_panel` with NaN as NULL); repeated keys are resolved
    afterwards.
    """
    check_cutoffs(train_end, valid_end)
    normalize = normalize or (lambda df: nan_to_null(normalize_panel(df)))
    featured = build_features(unique_rows_per_key(normalize(raw)))
    tagged = featured.withColumns({"kept": is_complete() | F.lit(keep_na),
                                   "split": split_label(train_end, valid_end)})
    columns = featured.columns + ["split"]
    if not save:
        return PreparedDataset(tagged.where("kept").select(*columns), {})
    spark, folder = raw.sparkSession, new_version(output_dir)
    tagged.write.partitionBy("kept", "split").parquet(f"{folder}/featured")
    written = spark.read.schema(tagged.schema).parquet(f"{folder}/featured")
    paths = {"features": f"{folder}/featured/kept=true"}
    paths |= {s: f"{paths['features']}/split={s}" for s in SPLITS}
    stats = written.groupBy("split", "kept").count().collect()
    per_split = {s: sum(r["count"] for r in stats if r["split"] == s and r["kept"]) for s in SPLITS}
    counts = {"raw": raw.count(), "featured": sum(r["count"] for r in stats),
              "model": sum(per_split.values()), **per_split}
    shapes = {"raw": len(raw.columns), "featured": len(featured.columns), "model": len(columns)}
    log.info("stage rows %s, columns %s", counts, shapes)
    result = written.where("kept").select(*columns)
    preview = result.orderBy("stock_code", "date").limit(head).collect()
    report = [(stage, n, shapes.get(stage)) for stage, n in counts.items()]
    small = {"report": spark.createDataFrame(report, "stage string, n_rows long, n_columns int"),
             "preview": spark.createDataFrame(preview, result.schema)}
    for name, frame in (small | (more_outputs or {})).items():
        paths[name] = f"{folder}/{name}"
        frame.write.parquet(paths[name])
    publish(spark, output_dir, folder)
    return PreparedDataset(result, paths, counts, shapes, preview)


def prepare_from_path(spark: SparkSession, panel_path: str, output_dir: str,
                      train_end="2021-01-01", valid_end="2022-01-01", keep_na: bool = False,
                      save: bool = True, head: int = 5, fmt: str | None = None) -> PreparedDataset:
    """Prepare a panel stored as Parquet or CSV at ``panel_path`` (a missing
    path raises ``FileNotFoundError``)."""
    raw = read_panel(spark, panel_path, fmt)
    return prepare_dataset(raw, output_dir, train_end, valid_end, keep_na, save, head)


def prepare_vendor_dataset(spark: SparkSession, data_dir: str, train_end="2021-01-01",
                           valid_end="2022-01-01", output_dir: str | None = None) -> DataFrame:
    """Prepared vendor panel: complete feature rows with their split, read
    back from the written ``features`` output."""
    out = output_dir or job_dir(spark, "prepared-daily-pv")
    raw = read_table(spark, data_dir, "daily_pv")
    return prepare_dataset(raw, out, train_end, valid_end).features


BROKER_COLUMNS = ("date", "stock_code", "close", "volume", "turnover", "market", "industry",
                  "size_group")


def normalize_broker_rows(raw: DataFrame):
    """The broker's all-text export in canonical columns.

    Returns ``(rows, quarantine)``: rows whose ``trade_date`` is a valid
    ``yyyy-MM-dd`` date, normalised with lenient number parsing and
    ``amount`` as turnover; and the rejected raw rows with a ``reason``.
    """
    good, bad = split_valid_dates(raw, "trade_date")
    return normalize_panel(good).select(*BROKER_COLUMNS), bad


def normalized_broker_panel(spark: SparkSession, data_dir: str,
                            output_dir: str | None = None) -> DataFrame:
    """Canonical rows of the broker export. Rows with a missing or invalid date
    are written to ``quarantine`` with the reason."""
    rows, bad = normalize_broker_rows(read_table(spark, data_dir, "broker_panel"))
    out = output_dir or job_dir(spark, "normalized-broker")
    folder = new_version(out)
    bad.write.parquet(f"{folder}/quarantine")
    publish(spark, out, folder)
    return rows


BROKER_DATASET_COLUMNS = ("stock_code", "date", "close", "volume", "turnover", "industry",
                          "future_ret", "median_future_ret", "y", "ret_1d", "ret_5d", "ret_20d",
                          "vol_20d", "ma_5", "ma_20", "ma_ratio", "turnover_20d", "volume_ratio",
                          "split")


def prepare_broker_dataset(spark: SparkSession, data_dir: str, train_end="2021-01-01",
                           valid_end="2022-01-01", output_dir: str | None = None) -> DataFrame:
    """Prepared broker panel; rows with invalid dates are written to a
    ``quarantine`` output with their reason."""
    out = output_dir or job_dir(spark, "prepared-broker")
    raw = read_table(spark, data_dir, "broker_panel")
    prepared = prepare_dataset(raw, out, train_end, valid_end,
                               normalize=lambda df: normalize_broker_rows(df)[0],
                               more_outputs={"quarantine": normalize_broker_rows(raw)[1]})
    return prepared.features.select(*BROKER_DATASET_COLUMNS)
