"""Physical-plan checks: the feature job shuffles once by stock, runs its windows
once and no Python, and reads only the rows and columns it needs."""

from panelforge.operators.features import stock_features
from panelforge.plans import panel, signals


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_features_of_stocks_need_one_exchange_and_no_python(spark, sf0001):
    plan = _plan(stock_features(panel.vendor_panel(spark, sf0001)))
    assert plan.count("Exchange hashpartitioning") == plan.count("hashpartitioning(stock_code") == 1
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_medians_are_found_without_running_the_windows_again(spark, sf0001):
    plan = _plan(panel.vendor_features(spark, sf0001))
    assert "lead(" not in plan and "daily_pv" not in plan and "hashpartitioning(stock_code" not in plan
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    narrow = "ReadSchema: struct<date:timestamp_ntz,future_ret:double>"
    assert sum(narrow in line for line in scans) == len(scans) - 1


def test_projection_reaches_the_scan(spark, sf0001):
    # key de-duplication compares whole rows, so panel features read every
    # column; a job that needs one column reads one column
    plan = _plan(panel.stock_markets(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<instrument:string>" in scan


def test_model_filter_is_pushed_to_the_scan(spark, sf0001):
    plan = _plan(signals.top_quantile_selection(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "EqualTo(model,gbdt_v3)" in scan and "IsNotNull(pred_prob)" in scan


def test_backtest_reads_the_panel_from_the_first_scored_date_on(spark, sf0001):
    plan = _plan(signals.quantile_backtest(spark, sf0001))
    scan = [line for line in plan.splitlines() if "daily_pv" in line][0]
    assert "GreaterThanOrEqual(datetime,2022-01-03" in scan
