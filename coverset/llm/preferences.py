"""Preference pairs as chat text: one shared prompt and two completions with loss masks.

Two conversations of a pair are compared turn by turn.  What they have in common from the start is
the prompt and is rendered once; what follows is rendered for the chosen and the rejected side.
Only assistant turns of the completions are trained on.

The result has a row for each rendered turn, so a conversation of any length is spread over tasks:
the texts of one part, in order of ``turn``, make up that part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPENING = ("<|im_start|>", "\n")
CLOSING = ("<|im_end|>", "\n")
TRAINED_ROLE = "assistant"


def turn_rows(turns: DataFrame, pair: str, side: int) -> DataFrame:
    return turns.select(
        F.col(pair).alias("pair"), F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), F.lit(side).alias("side"))


def first_differences(rows: DataFrame) -> DataFrame:
    """(pair, differs_at): the first turn that the two sides of a pair do not share."""
    by_turn = rows.groupBy("pair", "turn", "role", F.xxhash64("text").alias("text_hash")).agg(F.sum("side").alias("balance"))
    return by_turn.where("balance <> 0").groupBy("pair").agg(F.min("turn").alias("differs_at"))


def rendered(role: Column, text: Column) -> tuple[Column, Column, Column]:
    """A turn's text in the chat format, and from where to where in it the answer runs, its closing
    mark included."""
    head = F.concat(F.lit(OPENING[0]), role, F.lit(OPENING[1]))
    start = F.char_length(head)
    end = start + F.char_length(text) + len(CLOSING[0])
    return F.concat(head, text, F.lit("".join(CLOSING))), start, end


def preference_turns(chosen: DataFrame, rejected: DataFrame, pair: str) -> DataFrame:
    """(pair, part, turn, role, content, train_from, train_to) of all pairs.

    Both inputs have ``pair``, ``turn``, ``role`` and ``text``; other columns are ignored.  ``part``
    is ``prompt``, ``chosen`` or ``rejected``; characters ``train_from`` to ``train_to`` of
    ``content`` count for the loss (0 to 0: none).  Equal conversations are all prompt; a
    conversation without a counterpart is all completion.  A turn that is repeated on both sides
    equally often is shared and rendered as often.  Null turn numbers come first, as -1; null roles
    and texts are empty; null pair keys are one pair.
    """
    rows = turn_rows(chosen, pair, 1).union(turn_rows(rejected, pair, -1))
    split = first_differences(rows).withColumnRenamed("pair", "of")
    shared = F.col("differs_at").isNull() | (F.col("turn") < F.col("differs_at"))
    part = F.when(shared, "prompt").when(F.col("side") == 1, "chosen").otherwise("rejected")
    content, start, end = rendered(F.col("role"), F.col("text"))
    trained = ~shared & (F.col("role") == TRAINED_ROLE)
    return (
        rows.join(split, rows["pair"].eqNullSafe(split["of"]), "left").where(~shared | (F.col("side") == 1))
        .select(F.col("pair").alias(pair), part.alias("part"), "turn", "role", content.alias("content"),
                F.when(trained, start).otherwise(0).alias("train_from"), F.when(trained, end).otherwise(0).alias("train_to")))
