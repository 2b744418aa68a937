"""Groups of documents that are copies of each other, or nearly so."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelforge.llm.columns import (broadcast_if_small, renamed, saved, small_batches,
                                    whole_texts)
from panelforge.llm.minhash import SHINGLE_WORDS, CirculantMinHash, Shingler
from panelforge.sources.tables import read_table

SIMILAR_PERCENT = 80
GROUP_SHINGLES = 100_000   # most shingles that are compared in one go, about


def packed(hashes: np.ndarray) -> bytes:
    """The distinct values of 64-bit hashes cut to 48 bits. Even two sets of 20,000
    shingles together have two with one value only three times in a million."""
    return np.unique(hashes & np.uint64((1 << 48) - 1)).astype("<u8").view(np.uint8) \
        .reshape(-1, 8)[:, :6].tobytes()


def unpacked(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // 6, 8), np.uint8)
    wide[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return wide.view("<u8").ravel()


def linked(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of ``sets`` that are similar enough, as many as it takes to connect
    all that any such pairs connect.

    A set is compared with all others at once. Sets of the largest group so far
    need no look of their own, as all others look at them.
    """
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    values, places = np.unique(np.concatenate(sets), return_inverse=True)
    group, unseen, found = np.arange(len(sets)), np.ones(len(sets), bool), []
    while True:
        rest = np.flatnonzero(unseen & (group != np.bincount(group).argmax()))
        if not len(rest):
            return found
        x = int(rest[0])
        unseen[x] = False
        own = np.zeros(len(values), np.int64)
        own[places[starts[x]:starts[x] + sizes[x]]] = 1
        common = np.add.reduceat(own[places], starts)
        near = 100 * common >= percent * (sizes[x] + sizes - common)
        for y in np.flatnonzero(near & (group != group[x])):
            if group[y] != group[x]:
                found.append((x, int(y)))
                group[group == group[y]] = group[x]


def shingled(docs: DataFrame, words: int) -> DataFrame:
    """``row, id, n, first, second, bands, shingles`` of every document with a
    word: size, two hashes of its whole set, band keys, and the set itself as
    six bytes per shingle."""
    def read(batches):
        shingler, minhash = Shingler(words), CirculantMinHash()
        for batch in small_batches(batches):
            sets = [shingler.shingles(text) for text in whole_texts(batch["text"])]
            bands = [minhash.bands(minhash.signature(s)) if len(s) else [] for s in sets]
            odd = np.uint64(0x9E3779B97F4A7C15)
            yield pa.RecordBatch.from_arrays([
                batch["row"], batch["id"], pa.array(map(len, sets), pa.int64()),
                pa.array([int(s.sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
                pa.array([int(((s ^ (s >> np.uint64(29))) * odd).sum(dtype=np.uint64)
                              .view(np.int64)) for s in sets], pa.int64()),
                pa.array(bands, pa.list_(pa.int64())),
                pa.array([packed(s) for s in sets], pa.binary())],
                ["row", "id", "n", "first", "second", "bands", "shingles"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.withColumn("row", F.monotonically_increasing_id()).select("row", "id", "text") \
        .mapInArrow(read, f"row long, id {kind}, n long, first long, second long, "
                          "bands array<long>, shingles binary")


def block_pairs(keyed: DataFrame) -> DataFrame:
    """``group, node, n`` from ``key, node, n, size``: all sets of a key, whose sizes add
    up to ``size``. A key with more shingles than fit one comparison is split into
    blocks, and every two of its blocks make a group, so that each pair still meets."""
    blocks = F.ceil(F.col("size") / GROUP_SHINGLES).cast("int")
    own = F.pmod(F.xxhash64(F.lit(3), "node"), blocks).cast("int")
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    members = keyed.select("key", "node", "n", own.alias("own"), other.alias("other"))
    return members.select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))
                          .alias("group"), "node", "n")


def candidate_groups(sets: DataFrame) -> DataFrame:
    """``group, node, n`` of all sets that share a band key with another one.

    Keys that the same sets share are looked at once. All keys are shuffled once,
    and then only those that several sets share.
    """
    keys = sets.select(F.explode("bands").alias("key"), "node", "n")
    same_key, same_sets = Window.partitionBy("key"), Window.partitionBy("members", "size", "mark")
    shared = (keys.select("key", "node", "n", F.count("*").over(same_key).alias("members"),
                          F.sum("n").over(same_key).alias("size"),
                          F.bit_xor(F.xxhash64("node")).over(same_key).alias("mark"))
              .filter("members > 1")
              .withColumn("first", F.min("key").over(same_sets)).filter("key = first"))
    return block_pairs(shared.select("key", "node", "n", "size"))


def merged_groups(groups: DataFrame) -> DataFrame:
    """``group, node`` in which all that met in ``groups`` still meet.

    Near copies share many groups, and each one means another shuffle of the whole
    set. So groups that overlap are made one wherever this sends fewer shingles.
    """
    least = F.min("node").over(Window.partitionBy("group"))
    roots = components(groups.select(least.alias("a"), F.col("node").alias("b")).filter("a != b"))
    placed = saved(groups.join(roots, "node"))
    nodes = placed.groupBy("root", "node").agg(F.max("n").alias("n"), F.sum("n").alias("sent"))
    sizes = nodes.groupBy("root").agg(F.sum("n").alias("size"), F.sum("sent").alias("sent"))
    sizes = saved(sizes.withColumn("merge", F.ceil(F.col("size") / GROUP_SHINGLES) * F.col("size")
                                   <= F.col("sent")))
    merged = nodes.drop("sent").join(sizes.filter("merge"), "root").withColumnRenamed("root", "key")
    apart = placed.join(sizes.filter("not merge"), "root")
    return block_pairs(merged).select("group", "node").union(apart.select("group", "node"))


def links(sets: DataFrame, percent: int) -> DataFrame:
    """``a, b``: enough of the similar pairs to connect all that belong together."""
    def compare(batches):
        group, nodes, held = None, [], []

        def found():
            pairs = linked(held, percent) if len(held) > 1 else []
            return pa.RecordBatch.from_arrays(
                [pa.array([nodes[x] for x, _ in pairs], pa.int64()),
                 pa.array([nodes[y] for _, y in pairs], pa.int64())], ["a", "b"])

        for batch in batches:
            for key, node, shingles in zip(batch["group"].to_pylist(), batch["node"].to_pylist(),
                                           batch["shingles"].to_pylist()):
                if key != group:
                    yield found()
                    group, nodes, held = key, [], []
                nodes.append(node)
                held.append(unpacked(shingles))
        yield found()

    groups = broadcast_if_small(saved(merged_groups(saved(candidate_groups(sets)))))
    return (sets.select("node", "shingles").join(groups, "node")
            .repartition("group").sortWithinPartitions("group", "node")
            .mapInArrow(compare, "a long, b long").distinct())


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` of every node with an edge: the smallest node it is
    connected with. Each round hands on the smallest root of a node's
    neighbours, then follows the root's own root."""
    edges = saved(edges.union(edges.select("b", "a")).distinct())
    roots = saved(edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
                  .select("node", F.least("node", "m").alias("root")))
    while True:
        heard = (edges.join(roots, edges["b"] == roots["node"]).groupBy("a")
                 .agg(F.min("root").alias("heard")))
        nearer = roots.join(heard, roots["node"] == heard["a"]).select(
            "node", F.col("root").alias("old"), F.least("root", "heard").alias("root"))
        onward = roots.select(F.col("node").alias("root"), F.col("root").alias("next"))
        step = saved(nearer.join(onward, "root", "left").select(
            "node", "old", F.least("root", F.coalesce("next", "root")).alias("root")))
        roots = step.select("node", "root")
        if step.filter("old != root").isEmpty():
            return roots


def near_duplicates(docs: DataFrame, percent: int = SIMILAR_PERCENT, words: int = SHINGLE_WORDS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_shingles, component_id, kept`` of every row of ``docs``.

    Two documents are linked if their sets of shingles, ``words`` words each, share at
    least ``percent`` of all they have together; a component is all that links
    connect, named by its smallest id. Equal sets are collapsed first. MinHash
    band keys then bring similar sets together (a pair just similar enough is
    missed three times in a million), and these are compared in full.

    Null and empty texts and texts of white space alone are linked with nothing.
    Repeated rows are linked with each other, and all of them count as kept if
    their id is the smallest one. A null id is never the name of a component
    unless all its ids are null. Other columns are ignored.
    """
    read = saved(shingled(renamed(docs, id=id_col, text=text_col), words))
    same = ["n", "first", "second"]
    classes = saved(read.filter("n > 0").groupBy(*same).agg(F.min("row").alias("node"),
                                                            F.min("id").alias("least")))
    first = broadcast_if_small(classes.select("node"))
    sets = read.withColumnRenamed("row", "node").join(first, "node", "left_semi")
    roots = components(links(sets, percent))
    rooted = classes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = saved(rooted.join(named, "root").select(*same, "component_id"))
    return (read.select("id", *same).join(broadcast_if_small(named), same, "left")
            .select("id", F.col("n").alias("n_shingles"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col("id").eqNullSafe(F.col("component_id"))))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, and whether it is
    the one of its group to keep. Documents are compared by four-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=4).withColumnRenamed(
        "id", "doc_id")
