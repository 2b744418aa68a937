"""Sampled Shapley contributions of input features to a model's score
(the permutation estimator of Strumbelj and Kononenko, 2014).

Features are switched one at a time from a background row's values to the row's own
values, in a random order; the change in score at each switch is that feature's
contribution. Each order is used forwards and backwards, so that errors from features
that work in pairs cancel out. Both draw their own background row, as most of the
error comes from these.

Rows are sampled until their contributions are known well enough: most need few
orders, and only the others are scored again.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.operators.ordering import with_group_position
from panelforge.session import stored

FIRST_PAIRS = 4   # fewer say little about the error


def _switched(rows: DataFrame, key: str, background: DataFrame, n: int, vector_col: str,
              score_fn, d: int, pairs: range, seed: int) -> DataFrame:
    """``key, pair, base, score, effects`` of every row and pair of orders: the mean score
    of their background rows, the row's own, and the mean change at each feature's two switches."""
    features = F.sequence(F.lit(0), F.lit(d - 1))
    x = rows.select(key, "_x", F.explode(F.lit(list(pairs))).alias("_m"))
    order = F.array_sort(F.transform(features, lambda j: F.struct(
        F.xxhash64(F.lit(seed), F.col(key), F.col("_m"), j).alias("h"), j.alias("j"))))
    x = x.withColumn("_order", F.transform(order, lambda s: s["j"]))
    x = x.withColumn("_place", F.transform(features, lambda j: F.array_position("_order", j) - 1))
    x = x.withColumn("_back", F.explode(F.lit([0, 1])))
    x = x.withColumn("_place", F.transform(
        "_place", lambda p: F.when(F.col("_back") == 1, F.lit(d - 1) - p).otherwise(p)))
    draw = F.xxhash64(F.lit(seed), F.col("_m"), F.col("_back"), F.col(key))
    # As large as the training rows: merged, not broadcast.
    x = x.withColumn("_at", F.pmod(draw, F.lit(n)) + 1).join(background.hint("merge"), "_at")

    # Both orders end at the row itself, which is scored once, with the forward one.
    x = x.select(key, "_m", "_back", "_x", "_b", "_place",
                 F.explode(F.sequence(F.lit(0), F.lit(d) - F.col("_back"))).alias("_on"))
    x = x.withColumn(vector_col, array_to_vector(F.transform(features, lambda j: F.when(
        F.get("_place", j) < F.col("_on"), F.get("_x", j)).otherwise(F.get("_b", j)))))
    shared_end = (F.col("_back") == 0) & (F.col("_on") == d)
    scored = score_fn(x).withColumn("_sign", F.transform("_place", lambda p: (
        (F.col("_on") == p + 1).cast("int") - (F.col("_on") == p).cast("int")
        + (shared_end & (p == 0)).cast("int"))))
    return scored.groupBy(key, F.col("_m").alias("pair")).agg(
        F.avg(F.when(F.col("_on") == 0, F.col("score"))).alias("base"),
        F.max(F.when(shared_end, F.col("score"))).alias("score"),
        F.array(*[F.sum(F.col("score") * F.get("_sign", F.lit(j))) / 2 for j in range(d)]).alias("effects"))


def sampled_shapley(rows: DataFrame, key: str, vector_col: str, background: DataFrame,
                    score_fn, names: list, tolerance: float = 0.02, most_pairs: int = 32,
                    seed: int = 42) -> DataFrame:
    """Per (key, feature): ``contribution`` and its ``std_error``; also the row's
    ``score``, the ``base`` (mean score of the background rows that it drew), and the
    number of ``pairs`` of orders.

    A row's contributions sum to ``score - base``. It gets 4 pairs of orders, then twice as
    many each time, until the root mean square of its features' standard errors is at
    most ``tolerance``, or it has ``most_pairs`` (at least 2). What a row gets doesn't depend on the other rows.

    ``rows`` and ``background`` have the columns ``key`` and ``vector_col``, with unique
    keys; every order draws its own row from the whole background table. ``score_fn``
    maps a DataFrame with a vector column ``vector_col`` to one with a ``score`` column added.
    """
    numbered = stored(with_group_position(
        background.select(F.xxhash64(F.lit(seed), F.col(key)).alias("_h"), key,
                          vector_to_array(vector_col).alias("_b")), ["_h", key], out="_at")
        .select("_at", "_b"))
    n = numbered.count()
    unsure = rows = stored(rows.select(key, vector_to_array(vector_col).alias("_x")))
    found, done, upto = None, 0, min(FIRST_PAIRS, most_pairs)
    while True:
        new = stored(_switched(unsure, key, numbered, n, vector_col, score_fn, len(names),
                               range(done, upto), seed))
        found = new if found is None else found.union(new)
        effect = lambda j: F.get("effects", F.lit(j))
        known = found.groupBy(key).agg(
            F.first("score").alias("score"), F.avg("base").alias("base"), F.count("*").alias("pairs"),
            F.array(*[F.struct(F.lit(name).alias("feature"), F.avg(effect(j)).alias("contribution"),
                               (F.stddev(effect(j)) / F.sqrt(F.count("*"))).alias("std_error"))
                      for j, name in enumerate(names)]).alias("features"))
        if upto == most_pairs:
            return known.select(key, F.inline("features"), "score", "base", "pairs")
        squares = F.aggregate("features", F.lit(0.0), lambda total, f: total + f["std_error"] ** 2)
        open_keys = known.where((F.col("pairs") == upto)
                                & (squares > len(names) * tolerance ** 2)).select(key)
        unsure = stored(rows.join(open_keys.hint("merge"), key, "left_semi"))
        if unsure.isEmpty():
            return known.select(key, F.inline("features"), "score", "base", "pairs")
        done, upto = upto, min(2 * upto, most_pairs)
