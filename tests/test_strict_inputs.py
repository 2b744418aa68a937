"""Rows must not get lost on the way in."""

import pytest
from pyspark.sql import functions as F

from panelforge.operators import models as md
from panelforge.operators.normalize import coerce_types
from panelforge.plans.classifiers import labelled, logistic_pipeline, score_rows
from panelforge.plans.prepare import normalized_broker_panel


def panel(spark, *dates):
    return spark.createDataFrame([(d, "XA000001", 1.5, 10.0, 2 ** 60 + 1) for d in dates],
                                 "date string, stock_code string, close double, volume double, "
                                 "lot long")


def test_dates_with_and_without_times_are_kept(spark):
    rows = coerce_types(panel(spark, "2020-01-01 00:00:00", "2020-01-02", "2020-01-03T09:30:00"))
    assert [str(r.date)[:10] for r in rows.orderBy("date").collect()] == \
        ["2020-01-01", "2020-01-02", "2020-01-03"]
    assert {r.lot for r in rows.collect()} == {2 ** 60 + 1}


def test_a_given_format_is_read_and_other_text_fails(spark):
    rows = coerce_types(panel(spark, "20200103"), "yyyyMMdd")
    assert str(rows.first().date)[:10] == "2020-01-03"
    with pytest.raises(Exception, match="Unreadable date"):
        coerce_types(panel(spark, "2020-01-02", "soon")).collect()


def samples(spark, n=300, categories=40):
    return spark.range(n).select(
        F.col("id").alias("sample_id"), (F.col("id") % 7 / 7.0).alias("x"),
        F.concat(F.lit("c"), F.col("id") % categories).alias("kind"),
        (F.col("id") % 3 == 0).cast("long").alias("Survived"))


def test_trees_take_more_than_32_categories(spark):
    pipeline = md.tree_pipeline(["x"], ["kind"], md.random_forest(5, 4))
    scored = score_rows(pipeline.fit(labelled(samples(spark))), samples(spark))
    assert scored.count() == 300


@pytest.mark.parametrize("learner", ["forest", "logistic"])
def test_fits_do_not_depend_on_shuffle_partitions(spark, sf0001, learner):
    rows = spark.read.parquet(f"{sf0001}/train_samples.parquet").dropDuplicates()
    before, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for parts in ("3", "8"):
            spark.catalog.clearCache()
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            pipeline = logistic_pipeline() if learner == "logistic" else \
                md.tree_pipeline(["ret_1d", "vol_20d"], ["market"], md.random_forest(5, 4))
            scored = score_rows(pipeline.fit(labelled(rows)), rows)
            found.append([r.prob for r in scored.orderBy("sample_id").collect()])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == pytest.approx(found[1], abs=1e-9)
