"""DuckDB SQL stating what the preprocessing and sampling jobs return."""

from __future__ import annotations

NUMERIC = ("ret_1d", "ret_5d", "ret_20d", "vol_20d", "ma_ratio", "turnover", "turnover_20d",
           "volume_ratio")
CATEGORIES = ("industry", "market", "size_group")

_TRAIN = "train AS (SELECT DISTINCT * FROM train_samples)"
_MEDIANS = "med AS (SELECT " + ", ".join(
    f"median(CASE WHEN isfinite({c}) THEN {c} END) AS {c}" for c in NUMERIC) + " FROM train)"


def _impute(t: str) -> str:
    return "SELECT sample_id, " + ", ".join(
        f"CASE WHEN isfinite({t}.{c}) THEN {t}.{c} ELSE med.{c} END AS {c}" for c in NUMERIC)


IMPUTED_FEATURES_SQL = f"WITH {_TRAIN}, {_MEDIANS} " + _impute("t") + " FROM test_samples t, med"

_STATS = ("imp AS (" + _impute("train") + " FROM train, med), st AS (SELECT " + ", ".join(
    f"avg({c}) AS m_{c}, CASE WHEN stddev_pop({c}) = 0 THEN 1 ELSE stddev_pop({c}) END AS s_{c}"
    for c in NUMERIC) + " FROM imp)")

STANDARDIZED_FEATURES_SQL = (
    f"WITH {_TRAIN}, {_MEDIANS}, {_STATS}, timp AS (" + _impute("t") + " FROM test_samples t, med) "
    "SELECT sample_id, " + ", ".join(f"({c} - m_{c}) / s_{c} AS {c}" for c in NUMERIC)
    + " FROM timp, st")

_VOCAB = ", ".join(
    f"v_{c} AS (SELECT v, CAST(row_number() OVER (ORDER BY v COLLATE \"binary\") AS INTEGER) AS code "
    f"FROM (SELECT DISTINCT COALESCE({c}, 'missing') AS v FROM train))" for c in CATEGORIES)

ORDINAL_CODES_SQL = (
    f"WITH {_TRAIN}, {_VOCAB} SELECT t.sample_id, " + ", ".join(
        f"COALESCE(v_{c}.code, 0) AS {c}_code" for c in CATEGORIES)
    + " FROM test_samples t " + " ".join(
        f"LEFT JOIN v_{c} ON v_{c}.v = COALESCE(t.{c}, 'missing')" for c in CATEGORIES))

CATEGORY_CARDINALITY_SQL = f"WITH {_TRAIN} " + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, CAST(count(DISTINCT COALESCE({c}, 'missing')) + 1 AS INTEGER) "
    f"AS cardinality FROM train" for c in CATEGORIES)

MODEL_INPUTS_SQL = (
    f"WITH {_TRAIN}, {_MEDIANS}, {_STATS}, {_VOCAB}, timp AS (" + _impute("t")
    + ", " + ", ".join(f"t.{c}" for c in CATEGORIES) + ", t.Survived FROM test_samples t, med) "
    "SELECT sample_id, [" + ", ".join(f"({c} - m_{c}) / s_{c}" for c in NUMERIC) + ", "
    + ", ".join(f"CAST(COALESCE(v_{c}.code, 0) AS DOUBLE)" for c in CATEGORIES)
    + "] AS features, Survived FROM timp, st " + " ".join(
        f"LEFT JOIN v_{c} ON v_{c}.v = COALESCE(timp.{c}, 'missing')" for c in CATEGORIES))

CLASS_WEIGHTS_SQL = f"""WITH {_TRAIN},
c AS (SELECT Survived, count(*) AS n_c FROM train GROUP BY Survived)
SELECT sample_id, Survived,
  (SELECT count(*) FROM train) / ((SELECT count(*) FROM c) * n_c) AS weight
FROM train JOIN c USING (Survived)
"""

CV_FOLDS_SQL = f"""WITH {_TRAIN},
p AS (
  SELECT sample_id, Survived,
    row_number() OVER (PARTITION BY Survived ORDER BY sample_id) - 1 AS pos,
    count(*) OVER (PARTITION BY Survived) AS n_c
  FROM train
)
SELECT sample_id, Survived, CAST(CASE
    WHEN pos < (n_c % 5) * (n_c // 5 + 1) THEN pos // (n_c // 5 + 1)
    ELSE (n_c % 5) + (pos - (n_c % 5) * (n_c // 5 + 1)) // (n_c // 5) END AS INTEGER) AS fold
FROM p
"""
