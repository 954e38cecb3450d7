"""Renders logged conversations for chat training, each only in its longest snapshot.

A chat log often holds the same conversation several times, once after every
turn.  Rolling hashes over the turns name every prefix; a conversation whose
whole is a proper prefix of another, or equals one with a smaller id, goes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def turn_prefixes(conversations: DataFrame) -> DataFrame:
    """One row per distinct turn with the hash of the conversation up to it.

    Each turn hashes with its rank, so the XOR of the turns so far changes
    with content and order alike; two 64-bit sums make up the hash.  It is a
    running window, so even a very long conversation only streams through.
    """
    ordered = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turn = F.struct("turn", "role", "text")
    rows = (
        conversations.select("conv_id", "turn", "role", "text")
        .withColumn("repeats", F.coalesce(F.lag(turn).over(ordered).eqNullSafe(turn), F.lit(False)))
        .withColumn("rank", F.sum((~F.col("repeats")).cast("long")).over(so_far))
    )

    def rolling(seed: int) -> Column:
        said = F.xxhash64(F.lit(seed), F.col("rank"), F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
        return F.bit_xor(F.when(~F.col("repeats"), said).otherwise(F.lit(0).cast("long"))).over(so_far)

    return rows.withColumn("prefix", F.struct(rolling(1).alias("a"), rolling(2).alias("b"))).where(~F.col("repeats"))


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """Ids and turn counts of the conversations that no other one continues."""
    prefixes = turn_prefixes(conversations)
    last = F.max_by("prefix", "rank")
    whole = prefixes.groupBy("conv_id").agg(F.max("rank").alias("n_turns"), last.alias("prefix"))
    one_each = whole.groupBy("prefix").agg(F.min(F.struct("conv_id", "n_turns")).alias("first"))
    ends = F.lead("rank").over(Window.partitionBy("conv_id").orderBy("rank")).isNull()
    inner = prefixes.withColumn("ends", ends).where(~F.col("ends")).select("prefix").distinct()
    return one_each.join(inner, "prefix", "left_anti").select("first.*")


def format_chats(conversations: DataFrame) -> DataFrame:
    """One row per maximal conversation: conv_id, n_turns and the rendered text.

    Turns render in order as ``<|role|>``, a line break, the text and
    ``<|end|>``.  A repeated row counts once; turns with the same number stand
    in order of role and text, those without a number last.  A null role
    renders as ``unknown``, a null text as empty, and a marker inside a text
    is broken up so that it can't pose as a turn.  Rows without a conv_id form
    one conversation.  An empty table gives an empty result.
    """
    keep = maximal_conversations(conversations).select(F.col("conv_id").alias("kept_id"), "n_turns")
    turns = conversations.select("conv_id", "turn", "role", "text")
    spoken = F.concat(
        F.lit("<|"), F.coalesce("said.role", F.lit("unknown")), F.lit("|>\n"),
        F.replace(F.coalesce("said.text", F.lit("")), F.lit("<|"), F.lit("< |")), F.lit("<|end|>"),
    )
    return (
        turns.join(keep, turns["conv_id"].eqNullSafe(keep["kept_id"]))
        .select("conv_id", "n_turns", F.struct(F.col("turn").isNull().alias("unnumbered"), "turn", "role", "text").alias("said"))
        .withColumn("spoken", spoken)
        .groupBy("conv_id", "n_turns")
        .agg(F.array_sort(F.collect_set(F.struct("said", "spoken"))).alias("turns"))
        .select("conv_id", "n_turns", F.array_join("turns.spoken", "\n").alias("rendered"))
    )
