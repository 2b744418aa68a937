"""Quantiles of groups against numpy."""

import numpy as np
import pytest

from panelforge.operators.quantiles import (approx_quantiles, exact_medians, exact_quantile_columns,
                                            exact_quantiles)


@pytest.fixture(scope="module")
def groups(spark):
    random = np.random.default_rng(5)
    values = {f"n{n}": random.normal(size=n) for n in (1, 2, 3, 4, 5, 7, 11, 40, 1000, 30_000)}
    values["zeros"] = np.where(random.random(20_000) < 0.7, 0.0, random.normal(size=20_000))
    values["ends"] = np.array([-np.inf, 1.0, 2.0, np.inf, np.inf])
    rows = [(name, float(v)) for name, column in values.items() for v in column]
    df = spark.createDataFrame(rows + [("n5", None), ("none", None)], "g string, v double").cache()
    return df, values


@pytest.mark.parametrize("q", [0.0, 0.1, 0.5, 0.8, 1.0])
def test_exact_quantiles(groups, q):
    df, values = groups
    got = {r["g"]: r["quantile"] for r in exact_quantiles(df, "v", q, ["g"]).collect()}
    assert set(got) == set(values)
    for name, column in values.items():
        if name != "ends" or q in (0.0, 0.5, 1.0):
            want = np.quantile(column, q, method="linear") if name != "ends" else \
                {0.0: -np.inf, 0.5: 2.0, 1.0: np.inf}[q]
            assert got[name] == pytest.approx(want, abs=1e-12), name


def test_several_quantiles_at_once(groups):
    df, values = groups
    wanted = {"high": 0.9, "low": 0.1, "middle": 0.5, "near": 0.5001}
    got = {r["g"]: r for r in exact_quantile_columns(df, "v", wanted, ["g"]).collect()}
    assert set(got) == set(values)
    for name in set(values) - {"ends"}:
        for out, q in wanted.items():
            assert got[name][out] == pytest.approx(np.quantile(values[name], q), abs=1e-12), (name, out)


def test_sketched_threshold_selects_the_same_rows(groups):
    df, values = groups
    got = {r["g"]: r["quantile"] for r in approx_quantiles(df, "v", 0.8, ["g"]).collect()}
    for name in ("n1", "n2", "n3", "n4", "n5", "n7", "n11", "n40", "n1000"):
        column = values[name]
        assert (column >= got[name]).sum() == (column >= np.quantile(column, 0.8)).sum(), name


def test_medians_of_columns(spark):
    df = spark.createDataFrame([(0.0, None), (0.0, None), (float("nan"), None), (3.0, None),
                                (5.0, None)], "a double, b double")
    got = exact_medians(df, ["a", "b"])
    assert got["a"] == 1.5 and np.isnan(got["b"])
