"""How filters of a corpus overlap: what each removes, in every order in which they could run.

A document that several filters would remove is lost to whichever runs first, so a filter's count in
one order says little about its worth. The audit first reduces the documents to cells, one for each
part of the corpus and set of filters that a document fails. Each cell is then folded across all
orders of the filters, and the results of a part's cells, at most 32, are added up element by element.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.tables import saved

FILTERS = "ABCDE"
"""A too short, B repetitive, C mostly capitals, D symbols, E a copy of an earlier document."""

MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
SYMBOLS = "[#$%&*|]"

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def _text_failures(text: Column) -> list[Column]:
    """Whether a text fails A, B, C and D. Words end at the ASCII white space characters."""
    words = F.array_remove(F.split(F.translate(text, "\t\n\x0b\f\r", " " * 5), " "), "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return [
        F.size(words) < MIN_WORDS,
        F.size(F.array_distinct(words)) * 100 < F.size(words) * MIN_DISTINCT_PERCENT,
        capitals * 100 > F.length(text) * MAX_CAPITALS_PERCENT,
        text.rlike(SYMBOLS),
    ]


def failing_filters(documents: DataFrame, part: str = "source") -> DataFrame:
    """`(doc_id, part, fails)` for every document: `fails` has bit n set if it fails filter n of `FILTERS`.

    A null text counts as empty, a null part as the empty string. A document is a copy if any smaller
    doc_id has the same text; rows without doc_id come after all others. Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    bits = sum(F.when(fails, 1 << bit).otherwise(0) for bit, fails in enumerate(_text_failures(text)))
    rows = saved(documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc_id"), F.col("doc_id").isNull().alias("no_id"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), bits.alias("fails"), F.unhex(F.sha2(text, 256)).alias("digest"),
    ), "filter_failures")
    # Joined on both columns, so the copies of one text spread over many tasks.
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.when(F.col("first").isNull(), 1 << FILTERS.index("E")).otherwise(0)
    return rows.join(first, ["digest", "doc_id"], "left").select(
        F.when(~F.col("no_id"), F.col("doc_id")).alias("doc_id"), "part", (F.col("fails") + copy).alias("fails"))


def _fold(order: Column) -> Column:
    """The counts of one cell after each step of one order of filters (an array of their numbers)."""
    zero = F.lit(0).cast("long")

    def step(state: Column, number: Column) -> Column:
        fails = F.getbit(F.col("fails"), number) == 1
        here = fails & ~state["gone"]
        gone = state["gone"] | fails
        counts = F.struct(
            F.when(gone, zero).otherwise(F.col("n")).alias("kept"),
            F.when(here, F.col("n")).otherwise(zero).alias("removed"),
            F.when(fails & state["gone"], F.col("n")).otherwise(zero).alias("redundant"),
            F.when(fails & (F.bit_count("fails") == 1), F.col("n")).otherwise(zero).alias("unique_fails"),
            F.when(here, F.col("good")).otherwise(zero).alias("good_lost"),
            F.when(here, F.col("toxic")).otherwise(zero).alias("toxic_lost"),
        )
        return F.struct(gone.alias("gone"), F.concat(state["steps"], F.array(counts)).alias("steps"))

    counts = ", ".join(f"{name}: bigint" for name in COUNTS)
    start = F.struct(F.lit(False).alias("gone"), F.array().cast(f"array<struct<{counts}>>").alias("steps"))
    return F.aggregate(order, start, step, lambda state: state["steps"])


def _added(results: Column) -> Column:
    """Arrays of counts added up element by element."""
    return F.aggregate(
        F.slice(results, 2, F.greatest(F.size(results) - 1, F.lit(0))), F.element_at(results, 1),
        lambda total, one: F.zip_with(total, one, lambda a, b: F.struct(*[(a[name] + b[name]).alias(name) for name in COUNTS])),
    )


def filter_audit(documents: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """What each filter removes from each part, for every order of the filters and every step.

    Returns `part, filter_order, step` with counts of documents: `kept` after the step, `removed` by it,
    `redundant` (fail it but were gone), `unique_fails` (fail nothing else), `good_lost` and `toxic_lost`
    (removed ones labelled so) and `shapley`, the removals of the step's filter summed over all orders.
    Documents without a label are neither good nor toxic; of repeated labels any 1 counts. No documents, no rows.
    """
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"))
    cells = failing_filters(documents, part).join(marks, "doc_id", "left").groupBy("part", "fails").agg(
        F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))
    orders = ["".join(order) for order in permutations(FILTERS)]
    numbers = F.array(*[F.array(*[F.lit(FILTERS.index(letter)) for letter in order]) for order in orders])
    folded = cells.select("part", F.flatten(F.transform(numbers, _fold)).alias("result"))
    merged = folded.groupBy("part").agg(_added(F.collect_list("result")).alias("result"))
    rows = merged.select("part", F.posexplode("result").alias("place", "counts")).select(
        "part", F.element_at(F.array(*[F.lit(order) for order in orders]), (F.col("place") / len(FILTERS)).cast("int") + 1).alias("filter_order"),
        (F.col("place") % len(FILTERS) + 1).cast("int").alias("step"), "counts.*")
    one_filter = Window.partitionBy("part", F.expr("substring(filter_order, step, 1)"))
    return rows.withColumn("shapley", F.sum("removed").over(one_filter))
