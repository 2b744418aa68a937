"""Documents as token ids, packed into sequences of one fixed length."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from panelforge.llm.bpe import BatchEncoder
from panelforge.llm.columns import renamed, text_runs, whole_texts
from panelforge.llm.token_counts import load_merges, vocabulary_path
from panelforge.sources.tables import read_table

BLOCK_TOKENS = 4_000_000
ROWS_PER_BATCH = 256


class CapacityTree:
    """Which free capacities occur among open bins, as a segment tree.

    ``best(size)`` finds the smallest capacity that still holds ``size``.
    """

    def __init__(self, most: int):
        self.width = 1 << most.bit_length()
        self.open = [0] * (2 * self.width)

    def add(self, capacity: int, bins: int) -> None:
        node = self.width + capacity
        while node:
            self.open[node] += bins
            node //= 2

    def best(self, size: int) -> int | None:
        node = self.width + size
        if self.open[node]:
            return size
        while node > 1:
            if node % 2 == 0 and self.open[node + 1]:
                node += 1
                while node < self.width:
                    node = 2 * node if self.open[2 * node] else 2 * node + 1
                return node - self.width
            node //= 2
        return None


def best_fit_decreasing(sizes: list[int], length: int) -> list[list[int]]:
    """Bins of at most ``length``, each as the indices of its items. Items go
    largest first into the fullest bin that still holds them."""
    tree, with_room = CapacityTree(length), defaultdict(list)
    bins: list[list[int]] = []
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        capacity = tree.best(sizes[item])
        if capacity is None:
            capacity = length
            bins.append([])
            chosen = len(bins) - 1
        else:
            chosen = with_room[capacity].pop()
            tree.add(capacity, -1)
        bins[chosen].append(item)
        left = capacity - sizes[item]
        if left:
            with_room[left].append(chosen)
            tree.add(left, 1)
    return bins


def pack_documents(docs: DataFrame, vocabulary: str, length: int = 2048,
                   end_token: str = "<|endoftext|>", id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Token ids of all documents in rows of ``length`` ids.

    Every document is encoded whole and closed with ``end_token``. One longer
    than ``length`` is cut into full pieces and a rest, so that its pieces put
    together by ``doc_offsets`` give all its ids again. Each task packs blocks
    of about four million ids, best fit first, without a shuffle.

    Returns one row per packed sequence:

    * ``sequence_id`` - unique;
    * ``input_ids`` - ``length`` little-endian ids, two bytes each (four for
      vocabularies above 65,536), so that rows joined form a matrix; the end
      token fills what is left;
    * ``position_ids`` - as many positions of the same width, from 0 again at
      each segment; 0 in the filling;
    * ``cu_seqlens`` - cumulative segment lengths from 0;
    * ``doc_ids``, ``doc_offsets`` - each segment's document and the place of
      its first id there.

    A null or empty text is a segment of its end token alone. Repeated rows
    are packed as often as they occur, null ids stay null, and other columns
    of ``docs`` are ignored. An empty table gives no rows.
    """
    merges = load_merges(docs.sparkSession, vocabulary)

    def pack(batches):
        width = np.dtype("<u2" if max(merges.size, length) <= 1 << 16 else "<u4")

        def as_bytes(ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
            data, ends = ids.astype(width).tobytes(), (counts.cumsum() * width.itemsize).tolist()
            return [data[start:end] for start, end in zip([0, *ends], ends)]

        encoder = BatchEncoder(merges, as_bytes)
        end = np.array([merges.specials[end_token]], width).tobytes()
        most = length * width.itemsize
        first_id = TaskContext.get().partitionId() << 33
        segments: list[tuple] = []
        held = made = 0

        def rows() -> Iterator[pa.RecordBatch]:
            nonlocal made
            bins = best_fit_decreasing([len(s[2]) // width.itemsize for s in segments], length)
            for start in range(0, len(bins), ROWS_PER_BATCH):
                chosen = bins[start:start + ROWS_PER_BATCH]
                yield sequences([[segments[i] for i in items] for items in chosen],
                                first_id + made)
                made += len(chosen)

        def sequences(packed: list[list[tuple]], number: int) -> pa.RecordBatch:
            ids, positions, bounds = [], [], []
            for parts in packed:
                sizes = [len(part[2]) // width.itemsize for part in parts]
                joined = b"".join(part[2] for part in parts)
                ids.append(joined + end * (length - sum(sizes)))
                places = [np.arange(size, dtype=width) for size in sizes]
                places.append(np.zeros(length - sum(sizes), width))
                positions.append(np.concatenate(places).tobytes())
                bounds.append([0, *np.cumsum(sizes).tolist()])
            return pa.RecordBatch.from_arrays([
                pa.array(range(number, number + len(packed)), pa.int64()),
                pa.array(ids, pa.binary()), pa.array(positions, pa.binary()),
                pa.array(bounds, pa.list_(pa.int32())),
                pa.array([[part[0] for part in parts] for parts in packed], pa.list_(id_type)),
                pa.array([[part[1] for part in parts] for parts in packed],
                         pa.list_(pa.int64()))],
                ["sequence_id", "input_ids", "position_ids", "cu_seqlens", "doc_ids",
                 "doc_offsets"])

        id_type = pa.int64()
        for batch in batches:
            id_type = batch["id"].type
            texts, ids = whole_texts(batch["text"]), batch["id"].to_pylist()
            for start, stop in text_runs(texts):
                for doc, pieces in zip(ids[start:stop], encoder.encode(texts[start:stop])):
                    tokens = b"".join(pieces) + end
                    segments += [(doc, at // width.itemsize, tokens[at:at + most])
                                 for at in range(0, len(tokens), most)]
                    held += len(tokens)
                if held >= BLOCK_TOKENS * width.itemsize:
                    yield from rows()
                    segments, held = [], 0
        yield from rows()

    source = renamed(docs, id=id_col, text=text_col)
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(pack, "sequence_id long, input_ids binary, position_ids binary, "
                             f"cu_seqlens array<int>, doc_ids array<{kind}>, "
                             "doc_offsets array<long>")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as packed training sequences of 2,048 token ids."""
    return pack_documents(read_table(spark, data_dir, "documents"), vocabulary_path())
