"""Key hygiene for (stock_code, date) panels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ("stock_code", "date")


def unique_rows_per_key(df: DataFrame, keys=KEY, cluster_by: str | None = "stock_code") -> DataFrame:
    """Keep one row per key: exact repeats count once, and every row of a key
    whose rows disagree is dropped (a conflicting correction cannot be
    resolved without a version column).

    Two rows are equal when every column is equal, NULL matching NULL (run
    :func:`nan_to_null` first so NaN matches NaN). The check is one
    aggregate of the smallest and largest row per key. When ``cluster_by`` is
    given the input is hash-partitioned on it first: the aggregate and the
    later per-stock windows then share that single shuffle.

    Rows with a NULL key (an unparsable date, a missing code) cannot be
    placed in a series and are dropped.
    """
    keys = list(keys)
    for k in keys:
        df = df.where(F.col(k).isNotNull())
    others = [c for c in df.columns if c not in keys]
    if cluster_by:
        df = df.repartition(cluster_by)
    if not others:
        return df.dropDuplicates(keys)
    row = F.struct(*others)
    agg = df.groupBy(*keys).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    kept = agg.where(F.col("_lo").eqNullSafe(F.col("_hi")))
    return kept.select(*[F.col(k) for k in keys], *[F.col(f"_lo.{c}").alias(c) for c in others]) \
        .select(*df.columns)


def duplicate_key_report(df: DataFrame, keys=KEY) -> DataFrame:
    """One row per key seen more than once: ``n_rows``, ``n_distinct`` (rows
    differing in any column, NULL equal to NULL and NaN equal to NaN) and
    ``conflict`` = n_distinct > 1.

    Two aggregations: distinct rows are counted per key after a grouping on
    the full row, so both steps use partial (map-side) aggregation.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    per_row = df.groupBy(*keys, *others).agg(F.count(F.lit(1)).alias("_n"))
    return (per_row.groupBy(*keys)
            .agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
            .where(F.col("n_rows") > 1)
            .withColumn("conflict", F.col("n_distinct") > 1))
