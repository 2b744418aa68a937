import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck
from panelforge.operators.features import stock_features
from panelforge.operators.panel import unique_rows_per_key
from panelforge.plans import growing_dataset, panel, prepare, prepare_sql
from panelforge.sources.tables import bucketed


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_update_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(growing_dataset.update_vendor_dataset(spark, data_dir),
                duck(prepare_sql.UPDATED_VENDOR_DATASET_SQL, data_dir), ("stock_code", "date"),
                rel=1e-9, abs_=1e-12)


def test_day_by_day_equals_one_preparation(spark, odd, tmp_path):
    raw = spark.read.parquet(f"{odd}/daily_pv.parquet").where("datetime >= '2021-10-01'")
    rows = panel.normalized_vendor_panel(spark, odd).where("date >= '2021-10-01'").cache()
    folder, cuts = str(tmp_path / "data"), ["2000-01-01", "2022-03-30", "2022-03-31", "2022-04-01",
                                            "2022-04-04", "2100-01-01"]
    for start, end in zip(cuts, cuts[1:]):
        done = growing_dataset.add_days(rows.where((F.col("date") >= start) & (F.col("date") < end)), folder)
        assert done.rejected.isEmpty()
    whole = prepare.prepare_dataset(raw, str(tmp_path / "whole")).features
    grown = growing_dataset.read_dataset(spark, folder).select(*whole.columns)
    assert grown.count() == whole.count() > 0 and grown.exceptAll(whole).isEmpty()

    again = growing_dataset.add_days(rows.where("date >= '2022-04-04'"), folder)
    assert again.changes.isEmpty() and not again.rejected.isEmpty()
    assert again.rejected.where(F.col("reason") != growing_dataset.LATE).isEmpty()
    assert growing_dataset.read_dataset(spark, folder).count() == whole.count()


def test_windows_over_a_bucketed_panel_need_no_shuffle(spark, sf0001):
    rows = unique_rows_per_key(panel.normalized_vendor_panel(spark, sf0001))
    table = bucketed(rows, "stock_code", "date")
    plan = stock_features(table)._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and "Exchange" not in plan
    assert stock_features(table).exceptAll(stock_features(rows)).isEmpty()
