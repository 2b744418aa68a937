import corpus_pipeline


def test_one_row_of_each_group_stays_whatever_its_id(spark, odd_docs, no_docs):
    # Made-up texts: copies without an id, repeated rows, and ids that two texts share.
    first, second, third = (" ".join(f"{letter}{i}" for i in range(60)) for letter in "abc")
    rows = [(1, first), (1, first), (2, first), (2, second), (None, third), (None, third),
            (None, third + " end"), (3, None), (3, None), (None, "alone"), (5, "twice"), (5, "twice")]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows],
                                 "doc_id long, text string, source string")
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    found = [(r.doc_id, r.text) for r in kept.collect()]
    ends = [t for i, t in found if i is None and t != "alone"]
    assert len(ends) == 1 and ends[0] in (third, third + " end")
    assert sorted((str(i), str(t)) for i, t in found if i is not None or t == "alone") == sorted(
        (str(i), str(t)) for i, t in [(1, first), (2, second), (3, None), (3, None),
                                      (None, "alone"), (5, "twice")])
    odd = corpus_pipeline.one_of_each_group(spark, odd_docs, "")
    assert odd.columns == odd_docs.columns and odd.count() == odd_docs.count() - 2
    assert corpus_pipeline.one_of_each_group(spark, no_docs, "").count() == 0


def test_mix_takes_repeated_rows_as_often_as_it_says(spark, no_docs):
    # Made-up texts; twenty equal rows without an id, two texts with one id, clashing columns.
    rows = [(None, "a b c d", "s")] * 20 + [(1, "e f g h", "s"), (1, "i j k l", "s"), (2, None, "s")]
    docs = spark.createDataFrame([(*row, 1, "m", 2) for row in rows],
                                 "doc_id long, text string, source string, slot int, mark string, row int")
    mixed = corpus_pipeline.mixed_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    taken = mixed.groupBy("text").count().collect()
    assert abs(sum(r["count"] for r in taken) - 1.5 * 22) <= 1   # half the source comes twice
    assert {r.text: r["count"] for r in taken}["e f g h"] in (1, 2) and len(taken) == 3
    assert corpus_pipeline.mixed_sources(spark, no_docs, "").count() == 0


def test_whole_pipeline_and_empty_tables(spark, sf0001, tmp_path):
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.count() > 0 and "input_ids" in packed.columns
    for table in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{sf0001}/{table}.parquet").limit(0).write.parquet(
            str(tmp_path / f"{table}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
