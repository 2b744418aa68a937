"""The documents that best answer a text, by the words they share.

Documents are indexed in shards. For each term, a shard lists the documents that
hold it in compressed blocks, each with its greatest frequency and its shortest
document, which bound what the block can add to a score. A query reads its most
telling terms in full. Once the others together can't lift a new document into
the best ones, they are only looked up for documents found so far, and only in
blocks that could still make a difference.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import cached_property, reduce
from heapq import nsmallest
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelforge.llm.columns import renamed, saved, text_runs, whole_texts
from panelforge.llm.decontamination import item_blocks
from panelforge.sources.tables import read_table

SHARD_CHARS = 16_000_000
BLOCK = 128                    # documents in a block
LENGTH_WEIGHT = 75             # how much of a document's length counts, in percent
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32
                   for b in range(256))
INDEX = ("term binary, df long, widths string, last array<int>, most array<long>, "
         "least array<long>, blocks array<binary>, lengths array<long>")


def terms(text: str) -> list[bytes]:
    """Runs of ASCII letters and digits and of all other non-ASCII characters;
    only A-Z are lower-cased."""
    return text.encode("utf-8", "replace").translate(TERM_BYTES).split()


def _narrowest(values: np.ndarray) -> str:
    return np.min_scalar_type(int(values.max())).str[1:]


def _listed(term: bytes, docs: np.ndarray, counts: np.ndarray, lengths: np.ndarray) -> dict:
    """Index row of one term: gaps between documents and frequencies in blocks of
    the narrowest types that hold them."""
    gaps = np.diff(docs, prepend=-1)
    starts = np.arange(0, len(docs), BLOCK)
    widths = f"{_narrowest(gaps)},{_narrowest(counts)}"
    packed = np.empty(len(docs), widths)
    packed["f0"], packed["f1"] = gaps, counts
    return {"term": term, "df": len(docs), "widths": widths,
            "last": docs[np.append(starts[1:], len(docs)) - 1].tolist(),
            "most": np.maximum.reduceat(counts, starts).tolist(),
            "least": np.minimum.reduceat(lengths[docs], starts).tolist(),
            "blocks": [packed[at:at + BLOCK].tobytes() for at in starts]}


def index_documents(docs: DataFrame, wanted: frozenset[bytes]) -> DataFrame:
    """Shards of an index of ``docs`` (``id, text``) for the ``wanted`` terms.

    A shard is a row with the term "" and its documents' ids and lengths in terms,
    followed by a row for each term. All documents and all their terms count.
    """
    id_type = docs.select("id").limit(0).toArrow().schema.field(0).type
    schema = pa.schema([
        ("term", pa.binary()), ("df", pa.int64()), ("widths", pa.string()),
        ("last", pa.list_(pa.int32())), ("most", pa.list_(pa.int64())),
        ("least", pa.list_(pa.int64())), ("blocks", pa.list_(pa.binary())),
        ("lengths", pa.list_(pa.int64())), ("ids", pa.list_(id_type))])

    def index(batches):
        for batch in batches:
            texts = whole_texts(batch["text"])
            for start, end in text_runs(texts, SHARD_CHARS):
                lengths, found, owner, counts = [], [], [], []
                for doc, text in enumerate(texts[start:end]):
                    words = terms(text)
                    shared = Counter(filter(wanted.__contains__, words))
                    lengths.append(len(words))
                    found += shared
                    owner += [doc] * len(shared)
                    counts += shared.values()
                head = {"term": b"", "lengths": lengths, "ids": batch["id"][start:end].to_pylist()}
                rows = []
                if found:
                    names, number = np.unique(np.array(found, object), return_inverse=True)
                    order = np.argsort(number, kind="stable")
                    bounds = np.flatnonzero(np.diff(number[order])) + 1
                    sizes, owner, counts = map(np.array, (lengths, owner, counts))
                    rows = [_listed(name, owner[at], counts[at], sizes)
                            for name, at in zip(names, np.split(order, bounds))]
                yield pa.RecordBatch.from_pylist([head, *rows], schema)

    kind = docs.schema["id"].dataType.simpleString()
    return saved(docs.mapInArrow(index, f"{INDEX}, ids array<{kind}>"))


@dataclass
class Statistics:
    """What scores need to know of all documents: how many have a term, how many
    terms they have together, and the weight of each term of the queries."""
    documents: int
    length: int
    weights: dict[bytes, int]

    @classmethod
    def of(cls, index: DataFrame) -> Statistics:
        n, length = index.filter("term = X''").select(F.explode("lengths").alias("n")).agg(
            F.count_if(F.col("n") > 0), F.sum("n")).first()
        holding = index.filter("term != X''").groupBy("term").agg(F.sum("df").alias("df")).collect()
        return cls(n, length or 0, {bytes(row.term): floor(
            1000 * log((2 * n + 2) / (2 * row.df + 1))) for row in holding})

    def damping(self, lengths: list[int]) -> np.ndarray:
        """How much documents of these lengths hold term frequencies down."""
        return np.array([100 - LENGTH_WEIGHT + LENGTH_WEIGHT * n * self.documents
                         // max(1, self.length) for n in lengths], np.int64)


def _worth(counts: np.ndarray, damping: np.ndarray) -> np.ndarray:
    return 1_000_000_000 * counts // (1000 * counts + 8 * damping)


class TermList:
    """One term's documents in a shard, with bounds for each block."""

    def __init__(self, row: dict, weight: int, stats: Statistics, damping: np.ndarray):
        self.weight, self.damping = weight, damping
        self.widths, self.blocks = row["widths"], row["blocks"]
        self.last = np.array(row["last"], np.int64)
        self.bounds = weight * _worth(np.array(row["most"], np.int64), stats.damping(row["least"]))
        self.bound = int(self.bounds.max())

    def read(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents of the ``wanted`` blocks and what the term adds to each."""
        packed = np.frombuffer(b"".join(self.blocks[i] for i in wanted), self.widths)
        docs = packed["f0"].astype(np.int64)
        # Gaps go on from the block before, whether it is read or not.
        before = np.concatenate([[-1], self.last])[wanted]
        read_before = np.concatenate([[0], self.last[wanted][:-1]])
        docs[np.arange(len(wanted)) * BLOCK] += before - read_before
        docs, counts = np.cumsum(docs), packed["f1"].astype(np.int64)
        return docs, self.weight * _worth(counts, self.damping[docs])

    @cached_property
    def whole(self) -> tuple[np.ndarray, np.ndarray]:
        return self.read(np.arange(len(self.blocks)))


def shard_scores(lists: list[tuple[int, TermList]], size: int, least: int, k: int) -> np.ndarray:
    """Scores of a shard's ``size`` documents for a query of ``(times, list)``.

    They are exact for all that are among its ``k`` best and reach ``least``. Others
    may stay below their true score, or at 0.
    """
    scores = np.zeros(size, np.int64)
    lists = sorted(lists, key=lambda entry: -entry[0] * entry[1].bound)
    ahead = np.cumsum([times * entry.bound for times, entry in reversed(lists)])[::-1].tolist() + [0]
    alive = None
    for place, (times, entry) in enumerate(lists):
        if alive is None and ahead[place] >= least:
            docs, worth = entry.whole
            scores[docs] += times * worth
            if size > k:
                least = max(least, int(np.partition(scores, size - k)[size - k]))
            continue
        if alive is None:
            alive = np.flatnonzero(scores)
        alive = alive[scores[alive] + ahead[place] >= least]
        block = np.searchsorted(entry.last, alive)
        held = block < len(entry.last)
        most = np.where(held, times * entry.bounds[np.minimum(block, len(entry.last) - 1)], 0)
        hopeful = scores[alive] + most + ahead[place + 1] >= least
        alive, wanted = alive[hopeful], np.unique(block[hopeful & held])
        if not len(alive):
            break
        if len(wanted):
            docs, worth = entry.read(wanted)
            ours = np.isin(docs, alive, assume_unique=True)
            scores[docs[ours]] += times * worth[ours]
    return scores


def _search(index: DataFrame, queries: list[Counter], k: int, kind: str) -> DataFrame:
    """``query, id, score``: each task's ``k`` best documents for every query."""
    stats = Statistics.of(index)

    def look(batches):
        best: list[list[tuple]] = [[] for _ in queries]
        ids, damping, lists = [], None, {}
        id_type = None

        def finish():
            for number, query in enumerate(queries):
                held = [(times, lists[term]) for term, times in query.items() if term in lists]
                if not held:
                    continue
                least = -best[number][-1][0] if len(best[number]) == k else 1
                scores = shard_scores(held, len(ids), least, k)
                if len(ids) > k:
                    least = max(least, int(np.partition(scores, len(ids) - k)[len(ids) - k]))
                new = [(-int(scores[doc]), ids[doc] is None, ids[doc])
                       for doc in np.flatnonzero(scores >= least)]
                best[number] = nsmallest(k, best[number] + new)

        for batch in batches:
            id_type = batch.schema.field("ids").type.value_type
            for row in batch.to_pylist():
                if row["term"] == b"":
                    finish()
                    ids, damping, lists = row["ids"], stats.damping(row["lengths"]), {}
                elif weight := stats.weights[row["term"]]:
                    lists[row["term"]] = TermList(row, weight, stats, damping)
        finish()
        found = [(number, doc, -score) for number, held in enumerate(best) for score, _, doc in held]
        if found:
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, type_) for column, type_ in
                 zip(zip(*found), (pa.int64(), id_type, pa.int64()))], ["query", "id", "score"])

    return index.mapInArrow(look, f"query long, id {kind}, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id",
                   text_col: str = "text", item_col: str = "item_id",
                   item_text_col: str = "text") -> DataFrame:
    """``item_id, rank, id, score``: the ``k`` documents with the highest scores for
    every item, none with a score of 0. Equal scores are ranked by id, null last.

    A term of an item adds more to a score the fewer documents hold it, the more
    often this one does, and the shorter it is. Terms that an item repeats count
    as often.

    All documents are searched, for one block of at most about two million
    characters of items after another. Null and empty texts have no terms.
    Repeated documents are ranked each; repeated items once, and different texts of one
    item each for itself. Other columns are ignored.
    """
    rows = renamed(docs, id=id_col, text=text_col)
    kind = rows.schema["id"].dataType.simpleString()
    parts = []
    for block in item_blocks(items, item_col, item_text_col):
        block = list(dict.fromkeys(block))
        queries = [Counter(terms(text)) for _, text in block]
        found = _search(index_documents(rows, frozenset().union(*queries)), queries, k, kind)
        ranked = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
        names = docs.sparkSession.createDataFrame(
            [(number, item) for number, (item, _) in enumerate(block)],
            f"query long, item_id {items.schema[item_col].dataType.simpleString()}")
        parts.append(found.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k)
                     .join(F.broadcast(names), "query").select("item_id", "rank", "id", "score"))
    if parts:
        return reduce(DataFrame.unionAll, parts)
    item_kind = items.schema[item_col].dataType.simpleString()
    return docs.sparkSession.createDataFrame(
        [], f"item_id {item_kind}, rank int, id {kind}, score long")


def benchmark_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest to each item of the benchmark."""
    return rank_documents(read_table(spark, data_dir, "documents"),
                          read_table(spark, data_dir, "benchmark")).withColumnRenamed("id", "doc_id")
