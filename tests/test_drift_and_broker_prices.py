import datetime as dt

import numpy as np
import pytest

from compare import assert_same, duck
from panelforge.operators.features import NUMERIC_FEATURES
from panelforge.plans import broker_prices, broker_prices_sql, signals, signals_sql
from panelforge.plans.drift import feature_drift
from panelforge.plans.samples import training_rows


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_broker_prices_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = broker_prices.reconciled_broker_prices(spark, data_dir)
    expected = duck(broker_prices_sql.RECONCILED_BROKER_PRICES_SQL, data_dir)
    assert_same(got, expected, ("stock_code", "date", "broker_close"))


def test_codes_of_two_markets_are_ambiguous(spark, tmp_path):
    day = dt.datetime(2023, 5, 4)
    bars = [(day, code, 10.0, 2.0) for code in ("XA000001", "000001.XB", "XA000002")]
    columns = ["open", "high", "low", "volume"]
    spark.createDataFrame(bars, "datetime timestamp_ntz, instrument string, close double, factor double") \
        .selectExpr("*", *[f"1D AS {c}" for c in columns]).write.parquet(f"{tmp_path}/daily_pv.parquet")
    export = [("2023-05-04", code, close, "1", "1", None) for code, close in
              (("000001", "5"), ("000002", "5.005"), ("000002", "5.1"), ("000002", "--"), ("000003", "5"))]
    spark.createDataFrame(export * 2, "trade_date string, symbol string, close string, volume string, "
                          "amount string, industry string").write.parquet(f"{tmp_path}/broker_panel.parquet")
    got = broker_prices.reconciled_broker_prices(spark, str(tmp_path)).collect()
    assert sorted((r.stock_code, r.broker_close or 0, r.vendor_close or 0, r.status) for r in got) == [
        ("000001", 5, 0, "ambiguous"), ("000002", 0, 5, "no_price"), ("000002", 5.005, 5, "match"),
        ("000002", 5.1, 5, "mismatch"), ("000003", 5, 0, "no_vendor_row")]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_industry_mix_matches_sql_and_backtest(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = signals.portfolio_by_industry(spark, data_dir)
    assert_same(got, duck(signals_sql.PORTFOLIO_BY_INDUSTRY_SQL, data_dir), ("industry",), rel=1e-8)
    rows, curve = got.toPandas(), signals.quantile_backtest(spark, data_dir).toPandas()
    assert np.isclose(rows.weight.sum(), 1) and np.isclose(rows.market_weight.sum(), 1)
    assert np.isclose(rows.contribution.sum(), curve.daily_ret.mean())
