"""Preference pairs for training: one shared prompt and two masked completions.

A chosen and a rejected conversation usually begin alike. The turns that they
share are rendered once as the prompt; what follows becomes a completion of each
side, cut into segments that say whether the model learns from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _header(message: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(message["role"], F.lit("unknown")), F.lit("|>\n"))


def _body(message: Column) -> Column:
    return F.concat(F.coalesce(message["text"], F.lit("")), F.lit("<|end|>\n"))


def _segments(turns: Column) -> Column:
    """Headers and other people's words are masked; an assistant's words and its end mark are learned."""
    return F.flatten(F.transform(turns, lambda m: F.array(
        F.struct(_header(m).alias("text"), F.lit(False).alias("learned")),
        F.struct(_body(m).alias("text"), F.coalesce(m["role"] == "assistant", F.lit(False)).alias("learned")))))


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Pairs of conversations ``(conv_id, turn, role, text)`` with equal ids, formatted for preference training.

    Returns one row per conversation, ``conv_id, n_shared, prompt, chosen, rejected``. The
    prompt holds the longest run of first turns equal in number, role and text; ``n_shared``
    counts them. Completions are arrays of ``(text, learned)`` segments. Exact repeats of a turn count once; different
    messages under one turn number follow each other by role and text. Turns
    without a number or conversation are left out. A conversation missing on one
    side has an empty completion there; two equal ones have two empty ones. Other
    columns are ignored.
    """
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.where("conv_id is not null and turn is not null").select(
            "conv_id", "turn", F.lit(name).alias("side"), F.struct("role", "text").alias("message"))

    both = side(chosen, "chosen").unionByName(side(rejected, "rejected"))
    def said(name: str) -> Column:
        return F.array_sort(F.collect_set(F.when(F.col("side") == name, F.col("message")))).alias(name)
    turns = both.groupBy("conv_id", "turn").agg(said("chosen"), said("rejected"))
    splits = turns.groupBy("conv_id").agg(
        F.min(F.when(~F.col("chosen").eqNullSafe(F.col("rejected")), F.col("turn"))).alias("split"))
    shared = F.col("split").isNull() | (F.col("turn") < F.col("split"))

    def gathered(name: str, which: Column) -> Column:
        ordered = F.array_sort(F.collect_list(F.when(which, F.struct("turn", F.col(name).alias("messages")))))
        return F.flatten(F.transform(ordered, lambda t: t["messages"]))

    rows = turns.join(splits, "conv_id").groupBy("conv_id").agg(
        F.sum(F.when(shared, 1).otherwise(0)).alias("n_shared"), gathered("chosen", shared).alias("prompt"),
        gathered("chosen", ~shared).alias("chosen"), gathered("rejected", ~shared).alias("rejected"))
    prompt = F.array_join(F.transform("prompt", lambda m: F.concat(_header(m), _body(m))), "")
    return rows.select("conv_id", "n_shared", prompt.alias("prompt"), _segments(F.col("chosen")).alias("chosen"),
                       _segments(F.col("rejected")).alias("rejected"))
