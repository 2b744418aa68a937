import pytest

from compare import assert_same, duck
from panelforge.plans import panel, panel_sql

CASES = [
    (panel.normalized_panel_rows, None, None),
    (panel.vendor_features, panel_sql.VENDOR_FEATURES_SQL, ("stock_code", "date")),
    (panel.forward_returns, panel_sql.FORWARD_RETURNS_SQL, ("stock_code", "date")),
    (panel.beats_median_labels, panel_sql.BEATS_MEDIAN_LABELS_SQL, ("stock_code", "date")),
    (panel.direction_labels, panel_sql.DIRECTION_LABELS_SQL, ("stock_code", "date")),
    (panel.trailing_returns, panel_sql.TRAILING_RETURNS_SQL, ("stock_code", "date")),
    (panel.rolling_volatility, panel_sql.ROLLING_VOLATILITY_SQL, ("stock_code", "date")),
    (panel.moving_averages, panel_sql.MOVING_AVERAGES_SQL, ("stock_code", "date")),
    (panel.turnover_features, panel_sql.TURNOVER_FEATURES_SQL, ("stock_code", "date")),
    (panel.kept_feature_rows, panel_sql.KEPT_FEATURE_ROWS_SQL, ("stock_code", "date")),
    (panel.dataset_summary, panel_sql.DATASET_SUMMARY_SQL, ("stage",)),
    (panel.panel_preview, panel_sql.PANEL_PREVIEW_SQL, ("stock_code", "date")),
    (panel.stock_markets, panel_sql.STOCK_MARKETS_SQL, ("stock_code",)),
    (panel.panel_key_check, panel_sql.PANEL_KEY_CHECK_SQL, ("stock_code", "date")),
    (panel.panel_with_categories, panel_sql.PANEL_WITH_CATEGORIES_SQL, ("stock_code", "date")),
    (panel.feature_rank_ic, panel_sql.FEATURE_RANK_IC_SQL, ("feature",)),
    (panel.panel_coverage, panel_sql.PANEL_COVERAGE_SQL, ("stock_code",)),
]


@pytest.mark.parametrize("job,sql,key", [c for c in CASES if c[1]],
                         ids=[c[0].__name__ for c in CASES if c[1]])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_panel_job_matches_sql(spark, request, which, job, sql, key):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(sql, data_dir), key, rel=1e-9, abs_=1e-12)


def test_normalized_rows_keep_repeats(spark, odd):
    got = panel.normalized_panel_rows(spark, odd)
    exp = duck(panel_sql.NORMALIZED_PANEL_ROWS_SQL, odd)
    assert got.count() == len(exp)
    assert [f.name for f in got.schema.fields] == list(exp.columns)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_median_labels_respect_band(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = panel.approx_beats_median_labels(spark, data_dir).toPandas()
    band = duck(panel_sql.WITH_VENDOR_PANEL + """
        SELECT stock_code, date,
          quantile_cont(future_ret, 0.49) OVER (PARTITION BY date) AS lo,
          quantile_cont(future_ret, 0.51) OVER (PARTITION BY date) AS hi
        FROM features""", data_dir)
    m = got.merge(band, on=["stock_code", "date"])
    assert len(m) == len(got) == len(band)
    has = m.lo.notna()
    assert ((m.approx_median[has] >= m.lo[has] - 1e-12) & (m.approx_median[has] <= m.hi[has] + 1e-12)).all()
    assert (m.y[m.future_ret.isna()] == 0).all()
