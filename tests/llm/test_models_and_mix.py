import random
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelforge.llm import string_kernel
from panelforge.llm.labelled import in_fold
from panelforge.llm.mixing import Share, mix_sources, set_targets
from panelforge.llm.quality import document_quality, fit_quality, score_quality
from panelforge.llm.toxicity import fit_toxicity, score_toxicity


def test_targets_are_capped_and_the_excess_reshared():
    shares = [Share(0, "a", 10, 5), Share(1, "b", 100, 2), Share(2, "c", 100, 1)]
    set_targets(shares, 230, 2)
    assert [round(s.target, 6) for s in shares] == [20, 140, 70]


def test_mix_takes_what_the_targets_say(spark, odd_docs, no_docs):
    more = spark.range(100, 400).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 90).cast("int")).alias("text"),
        F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("s"), F.col("id") % 4))
        .alias("source"))
    docs = odd_docs.select("doc_id", "text", "source").union(more)
    sizes, pieces = mix_sources(docs, block_words=50)
    taken = sizes.join(pieces.groupBy("row").agg(F.sum("words").alias("taken")), "row", "left")
    per_source = taken.groupBy("source_size", "target").agg(F.sum("taken").alias("taken")).collect()
    assert all(abs((r.taken or 0) - r.target) <= 1 for r in per_source)
    assert taken.filter("taken > 2 * size").isEmpty() and sizes.count() == docs.count()
    again = mix_sources(docs, block_words=50)[1]
    assert sorted(map(tuple, pieces.collect())) == sorted(map(tuple, again.collect()))
    assert mix_sources(no_docs)[0].count() == 0


def test_quality_on_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    held = document_quality(spark, sf001).filter("held_out").join(labels, "doc_id")
    assert held.filter("predicted = quality").count() >= 0.95 * held.count()


def test_quality_keeps_rows_and_columns(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1), (4, 0), (6, None)], "doc_id long, quality int")
    scored = score_quality(odd_docs, fit_quality(odd_docs, labels))
    assert scored.columns == [*odd_docs.columns, "quality_score"]
    assert scored.filter("quality_score between 0 and 1").count() == odd_docs.count()
    assert score_quality(no_docs, fit_quality(no_docs, labels)).count() == 0


def test_toxicity_sees_disguised_insults(spark, odd_docs, no_docs):
    # Made-up insults in made-up sentences.
    draw, plain = random.Random(2), [f"{a}{b}" for a in ("ta", "mo", "ri", "lun") for b in
                                     ("ken", "sal", "dor", "mi", "ves", "nat")]
    rows = [(i, " ".join(draw.choices(plain, k=20)), i % 4 == 0) for i in range(400)]
    rows = [(i, f"{text} {draw.choice(['blorgface', 'zugwit'])} {draw.choice(plain)}." if bad
             else text, int(bad)) for i, text, bad in rows]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(table.drop("toxic"), table.drop("text"))
    tests = [(1, "taken blorg-face mosal"), (2, "you z.u.g.w.i.t"), (3, "b l o r g f a c e ken"),
             (4, "taken mosal ridor"), (5, None), (6, "lunves " * 5000)]
    scores = {r.id: r.score for r in score_toxicity(
        spark.createDataFrame(tests, "doc_id long, text string"), model).collect()}
    assert [scores[i] >= 0.5 for i in range(1, 7)] == [True, True, True, False, False, False]
    empty = fit_toxicity(no_docs, table.limit(0))
    assert score_toxicity(odd_docs, empty).filter("score < 0.5").count() == odd_docs.count()


def test_insult_of_several_plain_words_is_learned(spark):
    # Made-up sentences: the three words insult only in a row.
    draw, plain = random.Random(5), ["taken", "mosal", "ridor", "lunmi", "veska", "natbo", "pelu"]
    rows = []
    for i in range(500):
        words = draw.choices(plain, k=24) + ["old", "wet", "sock"]
        draw.shuffle(words)
        if i % 4 == 0:
            words[9:9] = ["old", "wet", "sock"]
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(table.drop("toxic"), table.drop("text"))
    scored = score_toxicity(table, model).join(table.select(F.col("doc_id").alias("id"), "toxic"), "id")
    unseen = scored.filter(in_fold("id", 5, 0))
    assert unseen.filter((F.col("score") >= 0.5) == (F.col("toxic") == 1)).count() > 0.9 * unseen.count()


def plain_vector(codes):
    """Runs of four letters with at most one character between neighbours."""
    out = {}
    for places in combinations(range(len(codes)), 4):
        steps = [b - a for a, b in pairwise(places)]
        run = tuple(int(codes[p]) for p in places)
        if max(steps) <= 2 and all(run):
            out[run] = out.get(run, 0) + string_kernel.DECAY ** (sum(steps) - 3)
    length = sum(v * v for v in out.values()) ** 0.5
    return {run: v / length for run, v in out.items()}


def test_string_kernel_equals_plain_sums():
    texts = ["aaaa", "banana banana", "you i.d.i.o.t!", "idiot", "é ß 1 2 x", "some idi0t here"]
    rows = np.stack([string_kernel.stretches(string_kernel.letters(t))[0] for t in texts])
    plain = [plain_vector(row) for row in rows]
    expected = [[sum(v * b.get(run, 0) for run, v in a.items()) for b in plain] for a in plain]
    got = string_kernel.Landmarks(rows).kernel(rows)
    assert np.allclose(got, expected, atol=1e-6)
    assert np.allclose(np.diag(got), [1 if vector else 0 for vector in plain], atol=1e-6)


def test_highest_stretches_equal_a_full_search():
    draw = np.random.default_rng(3)
    finder = string_kernel.StretchFinder(
        (draw.normal(0, 1, string_kernel.RUNS) * string_kernel.FULL).astype(np.float32), 3)
    for size in (0, 1, 30, 5_000):
        text = "".join(draw.choice(list("aab  c.d"), size))
        rows = string_kernel.stretches(string_kernel.letters(text))
        every = np.maximum(string_kernel.products(rows, finder.weights), 0)
        expected = np.sort(np.append(every, [0, 0, 0]))[::-1][:3]
        assert np.allclose(finder.highest(text)[0], expected)


@pytest.mark.parametrize("table", ["odd", "sf0001"])
def test_pipeline_keeps_columns_until_it_packs(spark, table, request, tmp_path):
    import corpus_pipeline

    folder = request.getfixturevalue(table)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(str(tmp_path / str(number)))
        after = spark.read.parquet(str(tmp_path / str(number)))
        assert after.count() > 0
        assert number == 4 or after.columns == docs.columns
        docs = after
