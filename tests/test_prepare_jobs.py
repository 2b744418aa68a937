import os

import pytest

from compare import duck
from panelforge.plans import prepare, prepare_sql


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_normalized_broker_panel(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = prepare.normalized_broker_panel(spark, data_dir)
    exp = duck(prepare_sql.NORMALIZED_BROKER_PANEL_SQL, data_dir)
    assert got.count() == len(exp)
    g = got.toPandas().sort_values(["stock_code", "date", "close", "volume", "turnover"]).reset_index(drop=True)
    e = exp.sort_values(["stock_code", "date", "close", "volume", "turnover"]).reset_index(drop=True)
    assert list(g.columns) == list(e.columns)
    for c in ("close", "volume", "turnover"):
        assert (g[c].isna() == e[c].isna()).all()
        assert ((g[c] - e[c]).abs().fillna(0) < 1e-9).all()


def test_rerun_replaces_outputs(spark, sf0001, tmp_path):
    from panelforge.plans.prepare import prepare_dataset
    raw = spark.read.parquet(f"{sf0001}/daily_pv.parquet")
    out = str(tmp_path / "p")
    first = prepare_dataset(raw, out)
    again = prepare_dataset(raw, out)
    assert first.counts == again.counts
    assert first.counts["model"] == first.counts["train"] + first.counts["valid"] + first.counts["test"]
    for name in ("train", "valid", "test"):
        n = spark.read.parquet(again.paths[name]).count()
        assert n == again.counts[name]
    assert [r["stock_code"] for r in again.preview] == sorted(r["stock_code"] for r in again.preview)
    assert len(again.preview) == 5


def test_panel_files_are_prepared(spark, sf0001, tmp_path):
    raw = spark.read.parquet(f"{sf0001}/daily_pv.parquet")
    raw.write.option("header", True).csv(str(tmp_path / "panel.csv"))
    by_csv = prepare.prepare_from_path(spark, str(tmp_path / "panel.csv"), str(tmp_path / "a"))
    by_parquet = prepare.prepare_from_path(spark, f"{sf0001}/daily_pv.parquet", str(tmp_path / "b"))
    assert by_csv.counts == by_parquet.counts and by_csv.counts["model"] > 0
    assert by_csv.features.exceptAll(by_parquet.features).isEmpty()
    with pytest.raises(FileNotFoundError):
        prepare.prepare_from_path(spark, str(tmp_path / "none.parquet"), str(tmp_path / "c"))
