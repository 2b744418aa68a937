"""Vectorised lookups that stay inside generated code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_sorted_position(df: DataFrame, edges: str, value: str, out: str, depth: int) -> DataFrame:
    """Add ``out`` = number of elements of the ascending array ``edges``
    (length ``2**depth - 1``) that are strictly below ``value``.

    An unrolled binary search: ``depth`` projections of one comparison each,
    instead of a lambda over every element.
    """
    tmp = f"_{out}_pos"
    df = df.withColumn(tmp, F.lit(0))
    for k in reversed(range(depth)):
        step = 1 << k
        probe = F.element_at(F.col(edges), F.col(tmp) + step)
        df = df.withColumn(tmp, F.when(probe < F.col(value), F.col(tmp) + step)
                           .otherwise(F.col(tmp)))
    return df.withColumnRenamed(tmp, out)


def quantile_points(n_buckets: int):
    """Percentages 1/n, ..., (n-1)/n for ``n_buckets`` buckets."""
    return [i / n_buckets for i in range(1, n_buckets)]
