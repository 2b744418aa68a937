"""Logged chats, reduced to whole conversations and formatted for training.

A chat log often holds a conversation several times, each snapshot a few turns
longer than the one before. Only those that no other one continues are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelforge.llm.columns import renamed
from panelforge.sources.tables import read_table

TURNS_PER_PART = 64     # of hashes
TURNS_PER_TEXT = 4096   # a longer conversation makes several texts
LAST = (1 << 62)


def _hash(seed: int, *columns: str) -> Column:
    """Hash in which a null differs from every value."""
    return F.xxhash64(F.lit(seed), *(c for name in columns
                                     for c in (F.col(name).isNull(), F.col(name))))


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """``conv, n, a, b, whole`` for every place in every conversation: turns up
    to there, two 64-bit hashes of them, and whether it is the end.

    The hashes of turns are joined by exclusive or. It is taken inside parts of
    64 turns first and then over the parts, so that no task has to hold one
    endless conversation.
    """
    steps = (turns.select("conv", "turn", _hash(1, "turn", "role", "text").alias("a"),
                          _hash(2, "turn", "role", "text").alias("b"))
             .groupBy("conv", "turn", "a", "b").agg(F.lit(1).alias("n"))
             .groupBy("conv", "turn").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"),
                                          F.count("n").alias("n"))
             .withColumn("part", F.floor(F.col("turn") / TURNS_PER_PART)))
    sums = {"n": F.sum, "a": F.bit_xor, "b": F.bit_xor}
    inside = Window.partitionBy("conv", "part").orderBy("turn")
    earlier = Window.partitionBy("conv").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    all_parts = Window.partitionBy("conv")
    parts = (steps.groupBy("conv", "part").agg(*(f(c).alias(c) for c, f in sums.items()))
             .select("conv", "part", F.sum("n").over(all_parts).alias("total"),
                     *(F.coalesce(f(c).over(earlier), F.lit(0)).alias(f"{c}0")
                       for c, f in sums.items())))
    joined = steps.withColumns({c: f(c).over(inside) for c, f in sums.items()}).join(
        parts, ["conv", "part"])
    return joined.select("conv", (F.col("n") + F.col("n0")).alias("n"),
                         F.col("a").bitwiseXOR(F.col("a0")).alias("a"),
                         F.col("b").bitwiseXOR(F.col("b0")).alias("b"),
                         (F.col("n") + F.col("n0") == F.col("total")).alias("whole"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv, n, copies`` of the conversations that are not the beginning of a
    longer one. Of equal conversations the smallest id stays."""
    places = prefix_hashes(turns)
    same = ["n", "a", "b"]
    ends = places.filter("whole").groupBy(*same).agg(F.min("conv").alias("conv"),
                                                     F.count("*").alias("copies"))
    continued = places.filter(~F.col("whole")).select(*same).distinct()
    return ends.join(continued, same, "left_anti").select("conv", "n", "copies")


def format_chats(conversations: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Maximal conversations as ChatML text: ``conv_id, part, n_turns, copies, text``.

    Conversations are compared by turn number, role and text of all turns.
    ``copies`` counts equal ones. Exactly repeated rows count once; different
    rows with one turn number all stay, in order of role and text. Turns without
    a number come last, and those without a conversation are ignored. A
    null role is rendered as ``unknown`` and a null text as an empty one.
    Markers of the format inside a text are broken up. A conversation of more than
    4,096 turns, too long for one task, is continued in further parts.
    """
    turns = (renamed(conversations, conv=conv_col, turn=turn_col, role=role_col, text=text_col)
             .filter(F.col("conv").isNotNull())
             .withColumn("turn", F.coalesce(F.col("turn").cast("long"), F.lit(LAST))))
    plain = lambda c: F.regexp_replace(c, r"<\|(im_start|im_end)\|>", "<| $1 |>")
    rendered = F.transform("turns", lambda t: F.concat(
        F.lit("<|im_start|>"), plain(F.coalesce(t.role, F.lit("unknown"))), F.lit("\n"),
        plain(F.coalesce(t.text, F.lit(""))), F.lit("<|im_end|>\n")))
    part = F.when(F.col("n") <= TURNS_PER_TEXT, 0).otherwise(
        F.least(F.floor(F.col("turn") / TURNS_PER_TEXT), "n"))
    return (turns.join(maximal_conversations(turns), "conv")
            .groupBy("conv", part.alias("part"))
            .agg(F.array_sort(F.collect_set(F.struct("turn", "role", "text"))).alias("turns"),
                 F.first("copies").alias("copies"))
            .select(F.col("conv").alias("conv_id"), "part", F.size("turns").alias("n_turns"),
                    "copies", F.array_join(rendered, "").alias("text")))


def chat_training_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged conversation once, at its full length, as training text."""
    return format_chats(read_table(spark, data_dir, "conversations"))
