import pytest

from compare import assert_same, duck
from panelforge.plans import signals, signals_sql

CASES = [
    (signals.signal_auc, signals_sql.SIGNAL_AUC_SQL, ("model",)),
    (signals.signal_classification_report, signals_sql.SIGNAL_CLASSIFICATION_REPORT_SQL,
     ("model", "label")),
    (signals.signal_rank_ic_daily, signals_sql.SIGNAL_RANK_IC_DAILY_SQL, ("model", "date")),
    (signals.signal_evaluation, signals_sql.SIGNAL_EVALUATION_SQL, ("model",)),
    (signals.blended_scores, signals_sql.BLENDED_SCORES_SQL, ("date", "stock_code")),
    (signals.blend_weight_search, signals_sql.BLEND_WEIGHT_SEARCH_SQL, ("w",)),
    (signals.top_quantile_selection, signals_sql.TOP_QUANTILE_SELECTION_SQL, ("date", "stock_code")),
    (signals.top_k_selection, signals_sql.TOP_K_SELECTION_SQL, ("date", "stock_code")),
    (signals.quantile_backtest, signals_sql.QUANTILE_BACKTEST_SQL, ("date",)),
    (signals.quantile_backtest_by_year, signals_sql.QUANTILE_BACKTEST_BY_YEAR_SQL, ("year",)),
    (signals.top_k_backtest, signals_sql.TOP_K_BACKTEST_SQL, ("date",)),
    (signals.model_portfolio_comparison, signals_sql.MODEL_PORTFOLIO_COMPARISON_SQL, ("model",)),
    (signals.blended_backtest, signals_sql.BLENDED_BACKTEST_SQL, ("date",)),
    (signals.selection_turnover, signals_sql.SELECTION_TURNOVER_SQL, ("model", "date")),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_signal_job_matches_sql(spark, request, which, job, sql, key):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(sql, data_dir), key, rel=1e-8, abs_=1e-10)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_auc_within_bound(spark, request, which):
    data_dir = request.getfixturevalue(which)
    exact = {r["model"]: r for r in signals.signal_auc(spark, data_dir).collect()}
    approx = {r["model"]: r for r in signals.signal_auc_approx(spark, data_dir).collect()}
    assert exact.keys() == approx.keys()
    for m, r in exact.items():
        assert approx[m]["n_pos"] == r["n_pos"] and approx[m]["n_neg"] == r["n_neg"]
        assert abs(approx[m]["auc"] - r["auc"]) <= 0.002


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_top_quantile_respects_band(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = signals.approx_top_quantile_selection(spark, data_dir).toPandas()
    band = duck(signals_sql.WITH_SCORES + """
        SELECT date, stock_code, pred_prob,
          quantile_cont(pred_prob, 0.79) OVER (PARTITION BY date) AS lo,
          quantile_cont(pred_prob, 0.81) OVER (PARTITION BY date) AS hi
        FROM scores WHERE model = 'gbdt_v3'""", data_dir)
    m = got.merge(band, on=["date", "stock_code"])
    assert len(m) == len(got) == len(band)
    assert ((m.pred_prob_x < m.hi) | (m.selected == 1)).all()
    assert ((m.pred_prob_x >= m.lo) | (m.selected == 0)).all()
