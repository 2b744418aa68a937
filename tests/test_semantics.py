"""Small hand-built frames for the numeric rules, labels, fitted
statistics, metrics and portfolio arithmetic."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from panelforge.functions.codes import market_from_code
from panelforge.functions.numeric import div, lenient_double
from panelforge.operators import features as feat
from panelforge.operators import portfolio as pf
from panelforge.operators.normalize import normalize_panel
from panelforge.operators.panel import unique_rows_per_key
from panelforge.operators.preprocess import (MedianImputer, OrdinalCoder, PopulationScaler,
                                             VocabularyCoder)
from panelforge.operators.sampling import balanced_weights, stratified_folds, stratified_holdout
from panelforge.operators.splits import split_by_time

D0 = dt.datetime(2020, 1, 1)


def day(i):
    return D0 + dt.timedelta(days=i)


def test_division_rules(spark):
    df = spark.createDataFrame([(1.0, 0.0), (-2.0, 0.0), (0.0, 0.0), (3.0, 2.0), (None, 1.0)], "a double, b double")
    got = [r[0] for r in df.select(div("a", "b")).collect()]
    assert got[0] == math.inf and got[1] == -math.inf and got[2] is None and got[3] == 1.5 and got[4] is None


def test_lenient_numbers(spark):
    vals = ["1.5", " 2 ", "abc", "--", "", "NaN", "1,234", None, "-3e2"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(lenient_double("s")).collect()]
    assert got == [1.5, 2.0, None, None, None, None, None, None, -300.0]


def test_market_from_code(spark):
    df = spark.createDataFrame([("SH000300",), ("000001.SZ",), ("ab12",)], "c string")
    assert [r[0] for r in df.select(market_from_code("c")).collect()] == ["SH", "unknown", "ab"]


def test_vendor_shaped_input_is_normalised(spark):
    df = spark.createDataFrame(
        [(day(0), "SH000300", 1.0, 1.1, 1.2, 0.9, 1000.0, 1.0),
         (day(1), "SH000300", 1.1, 1.2, 1.3, 1.0, 1100.0, 1.0)],
        "datetime timestamp_ntz, instrument string, `$open` double, `$close` double, "
        "`$high` double, `$low` double, `$volume` double, `$factor` double")
    out = normalize_panel(df)
    assert {"date", "stock_code", "close", "volume", "turnover"} <= set(out.columns)
    first = out.orderBy("date").first()
    assert first["stock_code"] == "SH000300" and first["close"] == 1.1
    assert first["market"] == "SH" and first["industry"] == "unknown" and first["size_group"] == "unknown"


def test_missing_required_columns_are_named(spark):
    df = spark.createDataFrame([(day(0), "A", 1.0)], "date timestamp_ntz, stock_code string, close double")
    with pytest.raises(ValueError, match=r"\['volume'\]"):
        normalize_panel(df)


def test_turnover_fallback_is_per_table(spark):
    df = spark.createDataFrame([(day(0), "A", 1.0, 10.0, None), (day(1), "A", 1.0, 10.0, "5")],
                               "date timestamp_ntz, stock_code string, close double, volume double, amount string")
    got = [r["turnover"] for r in normalize_panel(df).orderBy("date").collect()]
    assert got == [None, 5.0]


def _two_stocks(spark):
    rows = []
    for i in range(25):
        rows.append((day(i), "A", float(100 + 2 * i), float(1000 + i)))
        rows.append((day(i), "B", float(100 + i), float(2000 + i)))
    return spark.createDataFrame(rows, "date timestamp_ntz, stock_code string, close double, volume double")


def test_two_stock_labels_and_features(spark):
    panel = normalize_panel(_two_stocks(spark))
    out = {(r["stock_code"], r["date"]): r for r in feat.build_features(panel).collect()}
    assert out[("A", day(0))]["y"] == 1 and out[("B", day(0))]["y"] == 0
    a, b = out[("A", day(20))], out[("B", day(20))]
    assert a["future_ret"] == pytest.approx(0.014286, abs=1e-6)
    assert b["future_ret"] == pytest.approx(0.008333, abs=1e-6)
    assert a["median_future_ret"] == pytest.approx(0.011310, abs=1e-6)
    assert a["ret_1d"] == pytest.approx(0.014493, abs=1e-6)
    assert a["ret_5d"] == pytest.approx(0.076923, abs=1e-6)
    assert a["ret_20d"] == pytest.approx(0.4) and b["ret_20d"] == pytest.approx(0.2)
    assert a["vol_20d"] == pytest.approx(0.001706, abs=1e-6)
    assert b["vol_20d"] == pytest.approx(0.000496, abs=1e-6)
    assert a["ma_5"] == pytest.approx(136) and a["ma_20"] == pytest.approx(121)
    assert a["ma_ratio"] == pytest.approx(0.123967, abs=1e-6)
    assert a["turnover_20d"] == pytest.approx(1010.5) and b["turnover_20d"] == pytest.approx(2010.5)
    assert a["volume_ratio"] == pytest.approx(1.009401, abs=1e-6)
    kept = feat.build_features(panel).dropna(subset=list(feat.NUMERIC_FEATURES + feat.LABEL_COLUMNS))
    assert kept.count() == 8


def test_one_null_close_blanks_frames(spark):
    rows = [(day(i), "A", None if i == 30 else 10.0 + i, 100.0) for i in range(80)]
    df = spark.createDataFrame(rows, "date timestamp_ntz, stock_code string, close double, volume double")
    out = feat.build_features(normalize_panel(df)).orderBy("date").collect()
    ma20_null = [i for i, r in enumerate(out) if r["ma_20"] is None]
    vol_null = [i for i, r in enumerate(out) if r["vol_20d"] is None]
    assert ma20_null == list(range(19)) + list(range(30, 50))
    assert vol_null == list(range(20)) + list(range(30, 51))


def test_zero_close_returns(spark):
    df = spark.createDataFrame([(day(0), "A", 0.0, 1.0), (day(1), "A", 5.0, 1.0),
                                (day(0), "B", 0.0, 1.0), (day(1), "B", 0.0, 1.0)],
                               "date timestamp_ntz, stock_code string, close double, volume double")
    out = {(r["stock_code"], r["date"]): r["ret_1d"] for r in feat.build_features(normalize_panel(df)).collect()}
    assert out[("A", day(1))] == math.inf and out[("B", day(1))] is None


def test_median_label_skips_missing(spark):
    df = spark.createDataFrame([("a", 0.01), ("b", 0.02), ("c", 0.03), ("d", None)],
                               "stock_code string, future_ret double").withColumn("date", F.lit(day(0)))
    out = feat.with_cross_section_median(df, out="m").withColumn("y", feat.beats("future_ret", "m"))
    got = {r["stock_code"]: (r["m"], r["y"]) for r in out.collect()}
    assert got["a"] == (0.02, 0) and got["b"][1] == 0 and got["c"][1] == 1 and got["d"][1] == 0


def test_repeats_and_conflicts(spark):
    df = spark.createDataFrame([("A", day(0), 1.0), ("A", day(0), 1.0), ("B", day(0), 1.0),
                                ("B", day(0), 2.0), ("C", day(0), None), ("C", day(0), None),
                                ("D", None, 1.0), (None, day(0), 1.0)],
                               "stock_code string, date timestamp_ntz, close double")
    got = sorted(r["stock_code"] for r in unique_rows_per_key(df).collect())
    assert got == ["A", "C"]


def test_split_boundaries(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 12, 31),), (dt.datetime(2021, 1, 1),),
                                (dt.datetime(2022, 1, 1),)], "date timestamp_ntz")
    assert [s.count() for s in split_by_time(df)] == [1, 1, 1]
    with pytest.raises(ValueError):
        split_by_time(df, "2022-01-01", "2021-01-01")


def test_imputer_and_scaler(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,), (float("inf"),)], "x double")
    imp = MedianImputer(inputCols=["x"]).fit(df)
    assert imp.getOrDefault(imp.stats) == [2.5]
    train = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    sc = PopulationScaler(inputCols=["x"]).fit(train)
    assert sc.getOrDefault(sc.stats) == [4.0]
    assert sc.getOrDefault(sc.scales)[0] == pytest.approx(3.535534, abs=1e-6)
    const = PopulationScaler(inputCols=["x"]).fit(spark.createDataFrame([(5.0,), (5.0,)], "x double"))
    assert const.getOrDefault(const.scales) == [1.0]


def test_ordinal_codes(spark):
    train = spark.createDataFrame([("b",), ("a",), (None,)], "c string")
    model = OrdinalCoder(inputCols=["c"], outputCols=["k"]).fit(train)
    test = spark.createDataFrame([("a",), ("b",), (None,), ("z",)], "c string")
    assert [r["k"] for r in model.transform(test).collect()] == [1, 2, 3, 0]
    assert model.cardinalities() == [4]


def test_balanced_weights(spark):
    df = spark.createDataFrame([(0,), (0,), (0,), (1,)], "label long")
    got = sorted(r["weight"] for r in balanced_weights(df).collect())
    assert got == pytest.approx([2 / 3, 2 / 3, 2 / 3, 2.0])


def test_top_quantile_keeps_ties(spark):
    df = spark.createDataFrame([(0.1,), (0.2,), (0.9,), (0.9,), (0.9,)], "s double") \
        .withColumn("date", F.lit("d"))
    assert pf.top_quantile_flags(df, "s", 0.8).where("selected = 1").count() == 3


def test_wealth_and_drawdown(spark):
    df = spark.createDataFrame([(1, -0.10), (2, 0.05), (3, -0.02)], "date int, daily_ret double")
    rows = pf.wealth_curve(df).orderBy("date").collect()
    assert [r["cumulative_ret"] for r in rows] == pytest.approx([0.9, 0.945, 0.9261])
    assert rows[0]["max_drawdown"] == pytest.approx(-0.02)


def test_holdout_and_folds_do_not_depend_on_partitioning(spark):
    base = spark.range(0, 503).select(F.col("id").alias("sample_id"),
                                      (F.col("id") % 3 == 0).cast("long").alias("label"))
    a = {r["sample_id"] for r in stratified_holdout(base.repartition(1)).where("holdout").collect()}
    b = {r["sample_id"] for r in stratified_holdout(base.repartition(7)).where("holdout").collect()}
    assert a == b and len(a) == math.ceil(0.2 * 503)
    folds = stratified_folds(base.repartition(5)).groupBy("label", "fold").count().collect()
    sizes = {}
    for r in folds:
        sizes.setdefault(r["label"], []).append(r["count"])
    for counts in sizes.values():
        assert max(counts) - min(counts) <= 1


def test_exact_medians_match_brute_force(spark):
    import random
    from panelforge.operators.quantiles import exact_medians
    rnd = random.Random(3)
    rows = [(rnd.gauss(0, 1), float(rnd.randint(0, 5)), None) for _ in range(20001)]
    rows += [(float("inf"), float("nan"), None)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = exact_medians(df, ["a", "b", "c"])
    a = sorted(r[0] for r in rows if r[0] != float("inf"))
    b = sorted(r[1] for r in rows if r[1] == r[1])
    assert got["a"] == (a[(len(a) - 1) // 2] + a[len(a) // 2]) / 2
    assert got["b"] == (b[(len(b) - 1) // 2] + b[len(b) // 2]) / 2
    assert got["c"] != got["c"]


def test_vocabulary_table_gives_the_same_codes(spark, tmp_path):
    names = spark.range(0, 60_000, numPartitions=6).selectExpr(
        "concat('é', hex(hash(id))) AS a", "if(id % 3 = 0, NULL, id % 5) AS b")
    new = names.orderBy("a").limit(2000).union(
        spark.createDataFrame([("unseen", 99), (None, None)], "a string, b long"))
    rows = names.collect()
    codes = [{v: i for i, v in enumerate(sorted({"missing" if r[c] is None else str(r[c]) for r in rows}), 1)}
             for c in (0, 1)]
    fitted = VocabularyCoder(["a", "b"], ["x", "y"]).fit(names)
    fitted.write().save(str(tmp_path / "coder"))
    found = type(fitted).load(str(tmp_path / "coder")).transform(new).collect()
    assert len(found) == 2002 and max(r.x for r in found) > 1000
    for r in found:
        expected = [code.get("missing" if v is None else str(v), 0) for code, v in zip(codes, (r.a, r.b))]
        assert [r.x, r.y] == expected
