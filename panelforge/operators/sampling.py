"""Class weights, stratified holdout and stratified folds.

All three need per-class totals, which form a table with one row per class;
the row-level work is a literal lookup of it and positions from
:func:`with_group_position`, so no class is ever handled by a single task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.operators.ordering import with_group_position


LEAST_ROWS, MOST_ROWS = 7_500, 200_000   # in a partition
PARTITIONS = 48   # shared evenly by most numbers of cores


def partitions_for(rows: int, usual: int = PARTITIONS) -> int:
    """Partitions for a learner's passes over ``rows``: every pass adds up one set of
    statistics per partition, so there are more than ``usual`` only for the sake
    of memory, and fewer if they would be tiny."""
    return max(1, min(usual, math.ceil(rows / LEAST_ROWS)), math.ceil(rows / MOST_ROWS))


def fixed_layout(df: DataFrame, *key: str, usual: int = PARTITIONS) -> DataFrame:
    """``df`` in as many partitions as its rows need, each sorted by ``key``: the
    same rows always lie in the same places."""
    return df.repartition(partitions_for(df.count(), usual), *key).sortWithinPartitions(*key)


def class_sizes(df: DataFrame, label: str) -> dict:
    """Rows per class (a fitted statistic with one entry per class)."""
    return {r[label]: r["n"] for r in
            df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def per_class(label: str, values: dict):
    """A literal lookup of a per-class value; no join, no shuffle."""
    out = F.lit(None)
    for cls, v in values.items():
        out = F.when(F.col(label) == F.lit(cls), F.lit(v)).otherwise(out)
    return out


def balanced_weights(df: DataFrame, label: str = "label", out: str = "weight",
                     sizes: dict | None = None) -> DataFrame:
    """weight = n / (classes x rows of the row's class); weights sum to n
    and each class to n / classes."""
    sizes = sizes if sizes is not None else class_sizes(df, label)
    n, c = sum(sizes.values()), len(sizes)
    return df.withColumn(out, per_class(label, {k: n / (c * v) for k, v in sizes.items()})
                         .cast("double"))


def largest_remainder_quotas(sizes: dict, total: int) -> dict:
    """Share ``total`` between classes in proportion to their sizes; the
    rounding remainder goes to the largest fractional parts (larger class,
    then smaller class value, on ties)."""
    n = sum(sizes.values())
    exact = {k: total * v / n for k, v in sizes.items()}
    quotas = {k: math.floor(e) for k, e in exact.items()}
    left = total - sum(quotas.values())
    order = sorted(sizes, key=lambda k: (-(exact[k] - quotas[k]), -sizes[k], k))
    for k in order[:left]:
        quotas[k] += 1
    return quotas


def stratified_holdout(df: DataFrame, label: str = "label", key: str = "sample_id",
                       fraction: float = 0.2, seed: int = 42, out: str = "holdout") -> DataFrame:
    """Flag exactly ceil(fraction x n) rows, shared between classes by
    largest remainders. Within a class, rows with the smallest seeded hash
    of ``key`` are taken, so the choice depends on the seed and the row's
    key only, never on input order or partitioning."""
    sizes = class_sizes(df, label)
    n = sum(sizes.values())
    quotas = largest_remainder_quotas(sizes, math.ceil(fraction * n - 1e-9))
    x = df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key)).cast("double"))
    x = with_group_position(x, ["_h", key], [label], out="_p")
    return x.withColumn(out, F.col("_p") <= per_class(label, quotas)).drop("_h", "_p")


def stratified_folds(df: DataFrame, label: str = "label", key: str = "sample_id",
                     k: int = 5, out: str = "fold") -> DataFrame:
    """Within each class, rows ordered by ``key`` are cut into k contiguous
    blocks whose sizes differ by at most one, larger blocks first."""
    x = with_group_position(df, [key], [label], out="_p")
    x = x.withColumn("_class_n", per_class(label, class_sizes(df, label)))
    p = F.col("_p") - 1
    q = F.floor(F.col("_class_n") / k)
    r = F.col("_class_n") % k
    big = r * (q + 1)
    fold = F.when(p < big, F.floor(p / (q + 1))).otherwise(r + F.floor((p - big) / q))
    return x.withColumn(out, fold.cast("int")).drop("_p", "_class_n")
