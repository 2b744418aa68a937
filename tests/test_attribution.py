"""Sampled contributions against exact ones over all feature orders."""

from itertools import permutations

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from panelforge.operators.attribution import _switched, sampled_shapley
from panelforge.plans import explain, samples

NAMES = ["a", "b", "c", "d"]


def frame(spark, rows):
    return spark.createDataFrame([(i, Vectors.dense(r)) for i, r in enumerate(rows)], ["id", "x"])


def exact(f, row, background):
    """Mean change at each feature's switch over all orders and background rows."""
    total, orders = np.zeros(len(row)), list(permutations(range(len(row))))
    for b in background:
        for order in orders:
            z = np.array(b, float)
            for j in order:
                before = f(z)
                z[j] = row[j]
                total[j] += f(z) - before
    return total / len(orders) / len(background)


def scorer(f):
    def score(df):
        x = vector_to_array("x")
        return df.withColumn("score", f([x[j] for j in range(4)]))
    return score


def test_pairs_of_features_are_exact_with_one_background_row(spark):
    f = lambda x: x[0] * x[1] + 3 * x[2] - x[1] * x[3]
    rows, background = [[1., 2., 3., 4.], [0., -1., 5., 2.], [1., 1., 1., 1.]], [[1., 0., 2., -1.]]
    out = sampled_shapley(frame(spark, rows), "id", "x", frame(spark, background), scorer(f), NAMES)
    found = {(r.id, r.feature): r for r in out.collect()}
    assert len(found) == 12
    for i, row in enumerate(rows):
        for name, value in zip(NAMES, exact(f, row, background)):
            assert found[i, name].contribution == pytest.approx(value, abs=1e-12)
            assert found[i, name].std_error < 1e-9 and found[i, name].pairs == 4
        assert found[i, "a"].score == f(row) and found[i, "a"].base == f(background[0])


def test_uncertain_rows_get_more_orders(spark):
    f = lambda x: x[0] * x[1] * x[2] + x[3]
    rows = [[0., 0., 0., 1.], [3., 2., 4., 1.], [-2., 3., 1., 0.]]
    background = [[0., 0., 0., 1.], [0., 1., 0., 1.], [1., 0., 0., 1.]]
    args = "id", "x", frame(spark, background), scorer(f), NAMES
    out = sampled_shapley(frame(spark, rows), *args, tolerance=0.4, most_pairs=128).toPandas()
    assert out.groupby("id").pairs.first()[0] == 4 < out.groupby("id").pairs.first()[1] <= 128
    error = (out.std_error ** 2).groupby(out.id).mean() ** 0.5
    assert ((error <= 0.4) | (out.groupby("id").pairs.first() == 128)).all()
    for i, row in enumerate(rows):
        own = out[out.id == i].set_index("feature")
        off = np.abs(own.contribution[NAMES] - exact(f, row, background))
        assert (off <= 4 * own.std_error[NAMES] + 1e-12).all()
        assert own.contribution.sum() == pytest.approx(own.score.iloc[0] - own.base.iloc[0])
    alone = sampled_shapley(frame(spark, rows).where("id = 1"), *args, tolerance=0.4,
                            most_pairs=128).toPandas()
    both = alone.merge(out, on=["id", "feature"])
    assert len(both) == 4 and np.allclose(both.contribution_x, both.contribution_y)


def test_background_rows_are_not_broadcast(spark, capsys):
    rows = frame(spark, [[1., 2., 3., 4.]]).select("id", vector_to_array("x").alias("_x"))
    background = spark.range(1, 3).select(F.col("id").alias("_at"), F.lit([0.] * 4).alias("_b"))
    _switched(rows, "id", background, 2, "x", scorer(sum), 4, range(2), 1).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_no_rows(spark):
    none = frame(spark, [[0.] * 4]).where(F.lit(False))
    assert sampled_shapley(none, "id", "x", frame(spark, [[0.] * 4]), scorer(sum), NAMES).isEmpty()


def test_forest_contributions_sum_to_the_score(spark, sf0001):
    out = explain.forest_attribution(spark, sf0001, most_pairs=8).toPandas()
    assert out.sample_id.nunique() == samples.rows_to_predict(spark, sf0001).count()
    assert len(out) == out.sample_id.nunique() * 11
    own = out.groupby("sample_id")
    gap = own.contribution.sum() - own.score.first() + own.base.first()
    assert gap.abs().max() < 1e-9
    error = (out.std_error ** 2).groupby(out.sample_id).mean() ** 0.5
    assert ((error <= 0.02) | (own.pairs.first() == 8)).all()
