"""Documents that hold items of a benchmark, word for word or slightly changed."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.columns import renamed, small_batches, whole_texts
from panelforge.llm.edit_search import PassageFinder
from panelforge.sources.tables import read_table

CHARS_PER_EDIT = 12   # eight edits per hundred characters
BLOCK_CHARS = 2_000_000


def item_blocks(items: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple]]:
    """All items that have a text, in blocks of bounded size. However long the
    benchmark is, one block at a time is searched for in all documents."""
    block, size = [], 0
    rows = renamed(items, id=item_col, text=text_col).dropna(subset=["text"])
    for row in rows.orderBy("id", "text").toLocalIterator():
        block.append((row.id, row.text))
        size += len(row.text)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_items(docs: DataFrame, items: DataFrame, chars_per_edit: int = CHARS_PER_EDIT,
               id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Every benchmark item that a document contains.

    Texts are compared by their lower-case words. An item may differ by one edit
    per ``chars_per_edit`` of its characters, so short ones must occur word for word.
    Null and empty texts match nothing. Of equally good places the first one counts.

    Returns ``id, item_id, edits, start, end`` for the best place of each item
    in each row of ``docs``; places are code points of the text. Repeated rows
    give repeated matches. Other columns are ignored, and there is no shuffle.
    """
    rows = renamed(docs, id=id_col, text=text_col)
    kind, item_kind = rows.schema["id"].dataType.simpleString(), \
        items.schema[item_col].dataType.simpleString()
    schema = f"id {kind}, item_id {item_kind}, edits int, start int, end int"

    def search(block):
        def find(batches):
            finder = PassageFinder(block, chars_per_edit)
            for batch in small_batches(batches):
                for at, text in enumerate(whole_texts(batch["text"])):
                    if found := finder.find(text):
                        ids = pa.concat_arrays([batch["id"].slice(at, 1)] * len(found))
                        yield pa.RecordBatch.from_arrays(
                            [ids, *map(pa.array, zip(*found))],
                            ["id", "item_id", "edits", "start", "end"]).cast(arrow_schema(ids))

        def arrow_schema(ids):
            return pa.schema([("id", ids.type), ("item_id", item_type), ("edits", pa.int32()),
                              ("start", pa.int32()), ("end", pa.int32())])

        return rows.mapInArrow(find, schema)

    item_type = items.select(item_col).limit(0).toArrow().schema.field(0).type
    parts = [search(block) for block in item_blocks(items, item_col, item_text_col)]
    return reduce(DataFrame.unionAll, parts) if parts else \
        docs.sparkSession.createDataFrame([], schema)


def without_items(docs: DataFrame, items: DataFrame, chars_per_edit: int = CHARS_PER_EDIT,
                  text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``docs`` without the rows in which ``find_items`` would find an item. All
    columns stay, and rows with a null or empty text stay."""
    def keep(block):
        def clean(batches):
            finder = PassageFinder(block, chars_per_edit)
            for batch in small_batches(batches, text_col):
                yield batch.filter(pa.array(
                    [not finder.find(text) for text in whole_texts(batch[text_col])], pa.bool_()))
        return clean

    for block in item_blocks(items, item_col, item_text_col):
        docs = docs.mapInArrow(keep(block), docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with items of the benchmark, so that they can be left out of
    training, and where each item stands."""
    found = find_items(read_table(spark, data_dir, "documents"),
                       read_table(spark, data_dir, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "item_id", "edits", "start", "end")
