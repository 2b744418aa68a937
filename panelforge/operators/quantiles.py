"""Quantiles of groups of any size, such as all stocks of one day.

An exact percentile aggregate, or a window over the group, keeps every value of
a group in one task. Here a mergeable sketch first finds two values close to the
quantile, one on each side. Values beyond them are then set to them, which does
not change what stands between, and equal values are counted before they are
shuffled. So only the few values near the quantile meet in one task.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelforge.functions.numeric import finite_or_null

ACCURACY = 10_000  # the sketches' rank error is one part in so many


def exact_quantiles(df: DataFrame, value: str, q: float, groups, out: str = "quantile") -> DataFrame:
    """``groups, out``: the q-quantile of each group's non-NULL values, linearly
    interpolated between the two nearest ones."""
    return exact_quantile_columns(df, value, {out: q}, groups)


def exact_quantile_columns(df: DataFrame, value: str, quantiles: dict[str, float], groups) -> DataFrame:
    """As :func:`exact_quantiles`, with a column for each of ``quantiles``, all found by
    the same two passes over ``df``."""
    groups, qs = list(groups), [float(q) for q in quantiles.values()]
    rows = df.where(F.col(value).isNotNull()).select(*groups, F.col(value).cast("double").alias("_v"))
    steps = 1 + int(math.log(ACCURACY / 2, 4))
    margins = [4.0 ** -k for k in range(steps)]
    points = [p for q in qs for p in [max(0.0, q - m) for m in margins] + [min(1.0, q + m) for m in margins]]
    sketch = rows.groupBy(*groups).agg(F.count("_v").alias("_n"),
                                       F.percentile_approx("_v", points, ACCURACY).alias("_points"))
    # The least margin that surely has both neighbours of the quantile inside.
    step = F.floor(-F.log(3 / F.col("_n") + 2 / ACCURACY) / math.log(4)).cast("int")
    step = F.greatest(F.lit(0), F.least(F.lit(steps - 1), step))
    lows, highs = [f"_low{i}" for i in range(len(qs))], [f"_high{i}" for i in range(len(qs))]
    bounds = sketch.select(*groups, "_n", *[
        F.get("_points", step + (2 * i + side) * steps).alias(name)
        for i in range(len(qs)) for side, name in enumerate((lows[i], highs[i]))])
    # A value outside all bounds becomes the next bound below it, or the lowest of all.
    clipped = F.least(*lows) if len(lows) > 1 else F.col(lows[0])
    below = F.array_max(F.array(*[F.when(F.col("_v") >= F.col(high), F.col(high)) for high in highs]))
    inside = reduce(lambda a, b: a | b, [F.col("_v").between(F.col(low), F.col(high))
                                         for low, high in zip(lows, highs)])
    counts = rows.join(F.broadcast(bounds), groups).groupBy(
        *groups, "_n", F.when(inside, F.col("_v")).otherwise(F.coalesce(below, clipped)).alias("_v")).count()
    upto = F.sum("count").over(Window.partitionBy(*groups).orderBy("_v"))
    places = [(F.col("_n") - 1) * F.lit(q) for q in qs]
    first = lambda place: F.min(F.when(F.col("_upto") > place, F.col("_v")))
    near = counts.withColumn("_upto", upto).groupBy(*groups, "_n").agg(
        *[first(F.floor(place)).alias(f"_a{i}") for i, place in enumerate(places)],
        *[first(F.ceil(place)).alias(f"_b{i}") for i, place in enumerate(places)])

    def between(i, place):
        a, b = F.col(f"_a{i}"), F.col(f"_b{i}")
        return F.when(a == b, a).otherwise((F.ceil(place) - place) * a + (place - F.floor(place)) * b)

    return near.select(*groups, *[between(i, place).alias(out)
                                  for i, (out, place) in enumerate(zip(quantiles, places))])


def approx_quantiles(df: DataFrame, value: str, q: float, groups, out: str = "quantile") -> DataFrame:
    """``groups, out``: the q-quantile of each group from sketches alone, the mean
    of the one found from below and the one found from above. For the median of
    groups with fewer values than ``ACCURACY`` it is exact."""
    below = F.percentile_approx(F.col(value), float(q), ACCURACY)
    above = -F.percentile_approx(-F.col(value), 1 - float(q), ACCURACY)
    return df.where(F.col(value).isNotNull()).groupBy(*groups).agg(((below + above) / 2).alias(out))


def with_quantile(df: DataFrame, quantiles: DataFrame, groups) -> DataFrame:
    """``df`` with its group's quantile as the last column. There is one row per
    group, such as a day, so the quantiles are broadcast."""
    name = [c for c in quantiles.columns if c not in groups]
    return df.join(F.broadcast(quantiles), list(groups), "left").select(*df.columns, *name)


def exact_medians(df: DataFrame, cols) -> dict:
    """Exact (interpolated) median of the finite values of each column; NaN for a
    column without any. One row per column reaches the driver."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("c"), finite_or_null(c).alias("v")) for c in cols])).alias("p")) \
        .select("p.*")
    found = exact_quantiles(long, "v", 0.5, ["c"]).collect()
    return dict.fromkeys(cols, float("nan")) | {r["c"]: r["quantile"] for r in found}
