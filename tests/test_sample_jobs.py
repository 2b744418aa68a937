import math

import pytest

from compare import assert_same, duck
from panelforge.plans import samples, samples_sql

CASES = [
    (samples.imputed_features, samples_sql.IMPUTED_FEATURES_SQL, ("sample_id",)),
    (samples.standardized_features, samples_sql.STANDARDIZED_FEATURES_SQL, ("sample_id",)),
    (samples.ordinal_codes, samples_sql.ORDINAL_CODES_SQL, ("sample_id",)),
    (samples.category_cardinality, samples_sql.CATEGORY_CARDINALITY_SQL, ("feature",)),
    (samples.class_weights, samples_sql.CLASS_WEIGHTS_SQL, ("sample_id",)),
    (samples.cv_folds, samples_sql.CV_FOLDS_SQL, ("sample_id",)),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_sample_job_matches_sql(spark, request, which, job, sql, key):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(sql, data_dir), key, rel=1e-9, abs_=1e-12)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_model_inputs_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = samples.model_inputs(spark, data_dir).toPandas().sort_values("sample_id")
    exp = duck(samples_sql.MODEL_INPUTS_SQL, data_dir).sort_values("sample_id")
    assert list(got.sample_id) == list(exp.sample_id)
    for a, b in zip(got.features, exp.features):
        assert len(a) == 11
        assert all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12) for x, y in zip(a, b))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_holdout_is_exact_and_stratified(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = samples.holdout_split(spark, data_dir).toPandas()
    n = len(got)
    assert got.sample_id.is_unique
    assert got.holdout.sum() == math.ceil(0.2 * n)
    for _, g in got.groupby("Survived"):
        share = 0.2 * n * len(g) / n
        assert abs(g.holdout.sum() - share) < 1.0
    again = samples.holdout_split(spark, data_dir).toPandas()
    assert set(got[got.holdout].sample_id) == set(again[again.holdout].sample_id)
