"""Layout of the rows that learners are fitted on."""

from pyspark.sql import functions as F

from panelforge.operators.sampling import fixed_layout, partitions_for


def test_training_rows_are_shared_between_cores(spark):
    rows = spark.range(60_000).withColumn("x", F.rand(1))
    out = fixed_layout(rows, "id")
    assert out.rdd.getNumPartitions() == 8 and out.count() == 60_000


def test_partitions_grow_with_memory_needed():
    assert [partitions_for(n) for n in (0, 7_000, 600_000, 3_600_000, 20_000_000)] == [1, 1, 48, 48, 100]
    assert [partitions_for(n, usual=1) for n in (60_000, 600_000)] == [1, 3]
