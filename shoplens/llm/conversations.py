"""Logged conversations reduced to the longest ones and written as training text.

A chat log often holds a conversation again after every turn. Rolling hashes over the first turns of
each conversation tell which ones only begin a longer one; those are dropped before any text moves.
"""

from __future__ import annotations

from string import Formatter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.tables import saved

TURN = "<|{role}|>\n{text}\n<|end|>\n"
"""How a turn is written; `role` and `text` are filled in."""


def _turns(conversations: DataFrame) -> DataFrame:
    columns = [F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), F.col("text").cast("string")]
    return conversations.select(*columns).where("conv_id is not null and turn is not null").distinct()


def longest_conversations(conversations: DataFrame) -> DataFrame:
    """`(conv_id, n_turns)` of the conversations that are no beginning of a longer one.

    Of equal conversations the one with the smallest conv_id stays.
    """
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hashes = [F.xxhash64(F.lit(seed), "place", F.col("role").isNull(), "role", F.col("text").isNull(), "text") for seed in (1, 2)]
    turns = (
        _turns(conversations).withColumn("place", F.row_number().over(ordered))
        .select("conv_id", "turn", "role", "text", "place", *[h.alias(f"h{n}") for n, h in enumerate(hashes)])
        .select("conv_id", "place", *[F.expr(f"bit_xor(h{n})").over(so_far).alias(f"prefix{n}") for n in range(2)],
                F.lead("place").over(ordered).isNull().alias("last"))
    )
    turns = saved(turns, "turns")
    prefix = ["place", "prefix0", "prefix1"]
    whole = turns.where("last").groupBy(*prefix).agg(F.min("conv_id").alias("conv_id"))
    begun = turns.where("not last").select(*prefix).distinct()
    return whole.join(begun, prefix, "left_anti").select("conv_id", F.col("place").cast("long").alias("n_turns"))


def format_conversations(conversations: DataFrame, turn_format: str = TURN) -> DataFrame:
    """`(conv_id, n_turns, text)`: each conversation that begins no longer one, written turn by turn.

    Turns are ordered by `turn`, then role and text where numbers repeat; repeated rows count once.
    Rows without conv_id or turn have no place in a conversation and are left out. A missing role is
    written as `unknown`, a missing text as an empty one. Other columns are ignored.
    """
    kept = longest_conversations(conversations)
    fields = {"role": F.coalesce("role", F.lit("unknown")), "text": F.coalesce("text", F.lit(""))}
    pieces = [p for fixed, name, *_ in Formatter().parse(turn_format) for p in [F.lit(fixed), *([fields[name]] if name else [])]]
    turns = _turns(conversations).select("conv_id", F.struct("turn", "role", "text", F.concat(*pieces).alias("written")).alias("turn"))
    return (
        turns.join(kept, "conv_id").groupBy("conv_id", "n_turns").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
        .select("conv_id", "n_turns", F.array_join(F.transform("turns", lambda t: t["written"]), "").alias("text"))
    )
