import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from panelforge.llm.lexical_search import benchmark_rankings, rank_documents
from panelforge.llm.url_rules import judge_urls, judged_pages
from panelforge.llm.whitening import whiten, whitened_embeddings

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def brute_rankings(docs, items, k=10):
    """Every document scored for every item, straight from the formula."""
    bags = [(i, Counter(TERM.findall(ascii_lower(text or "")))) for i, text in docs]
    lengths = [sum(bag.values()) for _, bag in bags]
    n, total = sum(size > 0 for size in lengths), sum(lengths)
    holding = Counter(term for _, bag in bags for term in bag)
    found = set()
    for item, text in items:
        scored = []
        query = TERM.findall(ascii_lower(text or ""))
        for (doc, bag), size in zip(bags, lengths):
            m = 25 + 75 * size * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1)))
                        * (10 ** 9 * bag[t] // (1000 * bag[t] + 8 * m)) for t in query if t in bag)
            if score > 0:
                scored.append((-score, doc is None, doc))
        found |= {(item, rank, doc, -score)
                  for rank, (score, _, doc) in enumerate(sorted(scored)[:k], 1)}
    return found


@pytest.mark.parametrize("table", ["odd", "sf001"])
def test_rankings_equal_brute_force_on_tables(spark, request, table):
    folder = request.getfixturevalue(table)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    items = set(map(tuple, spark.read.parquet(f"{folder}/benchmark.parquet").select(
        "item_id", "text").dropna(subset="text").collect()))
    found = benchmark_rankings(spark, folder).collect()
    assert {tuple(r) for r in found} == brute_rankings(docs, items)


def test_rankings_equal_brute_force_on_odd_rows(spark, odd_docs, no_docs):
    draw = random.Random(8)
    rows = [(i, " ".join(f"w{int(draw.expovariate(0.05))}" for _ in range(draw.randint(0, 60))))
            for i in range(20, 900)] + [(i, "w1 w2 W3") for i in range(900, 1300)]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(rows, "a long, b string"))
    items = [(1, "w1 w1 w7-W40 w55"), (2, None), (3, "?!"), (4, "word1 word2 ſk SK x"), (5, "w3"),
             (5, "w3"), (None, "ONE two"), (6, "w90 w0 w1 w2 w3 w4 w5")]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = [tuple(r) for r in rank_documents(docs.repartition(3), table, k=7).collect()]
    texts = [(r.doc_id, r.text) for r in docs.collect()]
    expected = brute_rankings(texts, dict.fromkeys(items), 7)
    assert set(found) == expected and len(found) == len(expected)
    assert rank_documents(no_docs, table).count() == rank_documents(docs, table.limit(0)).count() == 0


def plain_verdict(url, rules, default):
    at = (url or "").find("://")
    host, path = re.match(r"([^/?#]*)([^?#]*)", url[at + 3:]).groups() if at >= 0 else ("", "")
    host = ascii_lower(host)
    fitting = [(len(h + p), len(h), v, h + p) for h, p, v in rules
               if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fitting)[:1:-1] if fitting else (None, default)))


@pytest.mark.parametrize("table", ["odd", "sf001"])
def test_pages_are_judged_as_rule_by_rule(spark, request, table):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"),
             ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
    folder = request.getfixturevalue(table)
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url").collect()
    found = judged_pages(spark, folder).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(
        str((i, *plain_verdict(url, rules, "allow"))) for i, url in pages)


def test_nested_rules_and_odd_addresses(spark):
    draw = random.Random(4)
    names = ["a", "b", "ab", "com", "é"]
    host = lambda n: ".".join(draw.choices(names, k=draw.randint(1, n)))
    path = lambda n: "/" + "/".join(draw.choices(["x", "xy", "é", "-"], k=draw.randint(0, n)))
    rules = list({(host(3), path(3)): draw.choice(["allow", "block"]) for _ in range(150)}.items())
    rules = [(h, p, v) for (h, p), v in rules] + [("same.b", "/", "allow"), ("same.b", "/", "block")]
    urls = [f"http{draw.choice(['', 's'])}://{host(5)}{path(5)}{draw.choice(['', '?q=/x', '#/x'])}"
            for _ in range(3000)]
    urls += [None, "", "no address", "x://", "://B.A/x", "a://b://c/", "http://a.b./x", "http://.b/x",
             "http://x.same.b/", "http://a\n.b/x\ny"] + ["http://ab.com/x/"] * 2000
    pages = spark.createDataFrame([(i, url, "h", "v") for i, url in enumerate(urls)],
                                  "page_id long, url string, host string, verdict string")
    table = spark.createDataFrame([*rules, (None, "/", "block"), ("", "/", "block")],
                                  "host string, path string, verdict string")
    found = {r.id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, table, "none").collect()}
    for i, url in enumerate(urls):
        assert found[i] == plain_verdict(url, rules, "none"), url
    assert len(found) == len(urls) and judge_urls(pages.limit(0), table).count() == 0
    assert judge_urls(pages, table.limit(0)).filter("verdict = 'allow'").count() == len(urls)


def check_whitened(found, vectors):
    """Compare with the same steps in plain numpy, over all rows at once."""
    x = np.floor(64 * np.array([v for _, v in vectors], float)).astype(np.int64) + 1_000_000
    n, ids = len(x), [i for i, _ in vectors]
    values, axes = np.linalg.eigh(np.cov(x.T.astype(float), bias=True))
    size = min(32, int((values > values[-1] * 1e-12).sum()))
    got = {}
    for r in found:
        got.setdefault(r.id if "id" in r else r.vec_id, {})[r.component] = r
    assert sorted(got) == sorted(set(ids)) and len(found) == n * size
    deviation = dict(zip(ids, ((n * x - x.sum(0)) ** 2).sum(1).tolist()))
    white = np.array([[got[i][c].whitened for c in range(1, size + 1)] for i in ids])
    expected = (x - x.mean(0)) @ axes[:, ::-1][:, :size] / np.sqrt(values[::-1][:size])
    signs = np.sign((white * expected).sum(0))
    assert np.allclose(white, expected * signs, atol=1e-6)
    first = got[ids[0]]
    assert np.allclose([first[c].explained for c in range(1, size + 1)],
                       values[::-1][:size] / values.sum(), rtol=1e-6)
    for r in found:
        assert r.n == n and r.identity_error < 1e-9
        assert r.deviation == deviation[r.id if "id" in r else r.vec_id]


@pytest.mark.parametrize("table", ["odd", "sf001"])
def test_whitened_embeddings_equal_plain_steps(spark, request, table):
    folder = request.getfixturevalue(table)
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    good = [(r.vec_id, r.embedding) for r in rows if r.embedding is not None
            and all(c is not None and math.isfinite(c) for c in r.embedding)]
    if len({i for i, _ in good}) == len(good):
        check_whitened(whitened_embeddings(spark, folder).collect(), good)
    else:
        assert whitened_embeddings(spark, folder).count() == 32 * len(good)


def test_whitening_of_odd_vectors(spark):
    draw = random.Random(6)
    vectors = [(i, [draw.gauss(0, 2), draw.gauss(3, 1), 0.5, draw.gauss(0, 9)]) for i in range(300)]
    vectors += [(i, vectors[0][1]) for i in range(300, 900)]  # many copies of one vector
    odd = [(900, None), (901, [1.0, None, 1.0, 1.0]), (902, [float("nan")] * 4), (903, [float("inf")] * 4)]
    table = spark.createDataFrame([(i, v, i, "w") for i, v in vectors + odd],
                                  "vec_id long, embedding array<double>, n long, whitened string")
    found = whiten(table).collect()
    assert {r.component for r in found} == {1, 2, 3}  # the third entry never changes
    check_whitened(found, vectors)
    assert whiten(table.limit(0)).count() == 0 and whiten(table.filter("vec_id > 299")).count() == 0
    short = spark.createDataFrame([(1, [1.0]), (2, [1.0, 0.0]), (3, [0.0, 2.0])], "vec_id long, embedding array<double>")
    results = {(r.id, r.component): r.whitened for r in whiten(short).collect()}
    assert results[1, 1] == results[2, 1]
