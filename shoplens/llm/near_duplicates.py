"""Near-duplicate texts by bottom-k sketches of their word shingles.

One hash function orders all shingles, and a text's sketch is its `SKETCH` smallest shingle hashes.
Inverted lists of the retained values bring texts together that may be alike, the overlap of two
sketches estimates their similarity, and what passes is confirmed on the full shingle sets.

Equal sets are one class from the start, so thousands of exact copies cost one comparison. Two texts
alike enough share at least 42% of their sketch values (the chance of fewer is below 1 in 10^8 at a
similarity of 0.75, even if one text only extends the other), so a text whose values are mostly its
own needs no comparison, and the others enter only the lists of their rarest shared values: a line
found in a third of all texts joins nobody. A list takes the smallest document that holds its value as its leader, and lists with one
leader are compared together. Large groups are cut into blocks, and the group's first text goes into each. What is not linked to it
that way is compared with all blocks; in a group of near copies little is left by then.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.components import components
from shoplens.llm.hash_sets import hash_set, with_members
from shoplens.llm.tables import saved
from shoplens.llm.words import shingles, split_words, text_parts

SKETCH = 64
LEAST_SHARED = 0.42
BLOCK_TEXTS = 1024
BLOCK_SHINGLES = 2_000_000

_SIGNATURE = "doc_id long, n_shingles long, set_hash long, set_check long, sketch array<long>"


def text_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct 5-word shingle hashes of each text."""
    found, first = shingles(split_words(texts))
    return [np.unique(found[first[i] : first[i + 1]]) for i in range(len(texts))]


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_parts(batches, "text"):
        sets = text_sets(part.column("text"))
        sketches = [s[:SKETCH] for s in sets]
        ends = np.concatenate([[0], np.cumsum([len(s) for s in sketches])]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                part.column("doc_id"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(np.array([s.sum() for s in sets], np.uint64).view(np.int64)),
                pa.array(np.array([np.bitwise_xor.reduce(s * s + s) for s in sets], np.uint64).view(np.int64)),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sketches).view(np.int64))),
            ],
            names=["doc_id", "n_shingles", "set_hash", "set_check", "sketch"],
        )


def shared_counts(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """How many values each two of the sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, value, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.argsort(value, kind="stable")
    order = order[count[value[order]] > 1]
    owner, value = owner[order], value[order]
    rank = np.cumsum(np.concatenate([[0], value[1:] != value[:-1]])) if len(value) else value
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(rank[-1]) + 1 if len(rank) else 0, columns):
        span = slice(*np.searchsorted(rank, [low, low + columns]))
        holds = np.zeros((len(sets), min(columns, int(rank[-1]) + 1 - low)), np.float32)
        holds[owner[span], rank[span] - low] = 1
        shared += holds @ holds.T
    np.fill_diagonal(shared, 0)
    return shared


def similar_groups(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the smallest id that it reaches over pairs of at least `percent` Jaccard similarity."""
    root = ids.copy()
    sketches = [s[:SKETCH] for s in sets]
    size = np.array([len(s) for s in sketches], np.float32)
    shared = shared_counts(sketches)
    # The sketch of a union has at most SKETCH values; those in both sketches bound the similarity estimated from it.
    likely = shared >= LEAST_SHARED * np.minimum(size[:, None] + size[None, :] - shared, SKETCH)
    likely &= shared > 0
    some = np.flatnonzero(likely.any(axis=1))
    if len(some) == 0:
        return root
    size = np.array([len(sets[i]) for i in some], np.float64)
    shared = shared_counts([sets[i] for i in some]).astype(np.float64)
    linked = likely[np.ix_(some, some)] & (100 * shared >= percent * (size[:, None] + size[None, :] - shared))
    reached = ids[some]
    while True:
        lower = np.minimum(reached, np.where(linked, reached[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (lower == reached).all():
            root[some] = reached
            return root
        reached = lower


def _compare(percent: int):
    def links(table: pa.Table) -> pa.Table:
        sets, ids = [], []
        for part in text_parts(table.select(["doc_id", "text"]).to_batches(), "text"):
            sets += text_sets(part.column("text"))
            ids.append(part.column("doc_id").to_numpy(zero_copy_only=False))
        ids = np.concatenate(ids)
        root = similar_groups(ids, sets, percent)
        tied = root != ids
        leader = np.full(int(tied.sum()), table.column("leader")[0].as_py(), dtype=np.int64)
        return pa.table({"leader": leader, "node": ids[tied], "root": root[tied]})

    return links


def _members(distinct: DataFrame) -> DataFrame:
    """`(leader, doc_id, n_shingles)`: the texts of each group whose members may be alike."""
    shared = (
        distinct.select("doc_id", "n_shingles", F.size("sketch").alias("kept"), F.explode("sketch").alias("value"))
        .withColumn("holders", F.count("*").over(Window.partitionBy("value")))
        .withColumn("leader", F.min("doc_id").over(Window.partitionBy("value")))
        .where("holders > 1")
    )
    needed = F.ceil(F.col("kept") * LEAST_SHARED)
    return (
        shared.groupBy("doc_id", "n_shingles", "kept")
        .agg(F.array_sort(F.collect_list(F.struct("holders", "value", "leader"))).alias("values"))
        .where(F.size("values") >= needed)
        .select("doc_id", "n_shingles", F.explode(F.array_distinct(F.transform(
            F.slice("values", 1, (F.size("values") - needed + 1).cast("int")), lambda v: v["leader"]))).alias("leader"))
    )


def _blocks(members: DataFrame) -> DataFrame:
    """`(leader, blocks, first)`: into how many blocks each group of several texts is cut, and its smallest doc_id."""
    groups = members.groupBy("leader").agg(
        F.count("*").alias("texts"), F.sum("n_shingles").alias("total"), F.min("doc_id").alias("first"))
    blocks = F.greatest(F.ceil(F.col("texts") / BLOCK_TEXTS), F.ceil(F.col("total") / BLOCK_SHINGLES)).cast("int")
    return groups.where("texts > 1").select("leader", blocks.alias("blocks"), "first")


def _own_block(count: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(count)).cast("int")


def _links(comparisons: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """`(leader, node, root)`: links found among the texts of each comparison `(leader, left, right, doc_id)`.

    Only texts to compare are shuffled, and always so: most others are left out by a bitmap of the wanted doc_ids.
    """
    wanted = documents.sparkSession.sparkContext.broadcast(hash_set(comparisons, "doc_id"))
    texts = with_members(documents, "doc_id", wanted)
    compared = comparisons.join(texts.hint("merge"), "doc_id")
    return saved(compared.groupBy("leader", "left", "right").applyInArrow(_compare(percent), "leader long, node long, root long"), "links")


def _similar(members: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """Links `(node, root)` that connect all texts of each group which similarities connect."""
    blocks = saved(_blocks(members), "blocks")
    placed = members.join(blocks, "leader").withColumn("own", _own_block("blocks"))
    # The smallest text of a group stands in each of its blocks, so what is like it is linked in one pass.
    firsts = blocks.select("leader", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("own"), F.col("first").alias("doc_id"))
    together = placed.select("leader", "own", "doc_id").unionByName(firsts).distinct()
    near = _links(saved(together.select("leader", F.col("own").alias("left"), F.col("own").alias("right"), "doc_id"), "comparisons"),
                  documents, percent)
    linked = near.select("leader", F.col("node").alias("doc_id"), F.col("root").alias("first"))
    large = placed.where("blocks > 1")
    loose = saved(large.where("doc_id <> first").join(linked, ["leader", "doc_id", "first"], "left_anti").select(
        "leader", "doc_id", "n_shingles", "own", "blocks"), "loose")
    if loose.isEmpty():
        return near.select("node", "root")
    sizes = loose.groupBy("leader").agg(F.count("*").alias("texts"), F.sum("n_shingles").alias("total")).select("leader", F.greatest(
        F.ceil(F.col("texts") / BLOCK_TEXTS), F.ceil(F.col("total") / BLOCK_SHINGLES)).cast("int").alias("parts"))
    ours = loose.join(sizes, "leader").select(
        "leader", _own_block("parts").alias("left"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("right"), "doc_id")
    theirs = large.join(sizes, "leader").select(
        "leader", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("left"), F.col("own").alias("right"), "doc_id")
    rest = _links(saved(ours.unionByName(theirs).distinct(), "comparisons"), documents, percent)
    return near.unionByName(rest).select("node", "root")


def near_duplicates(documents: DataFrame, percent: int = 75) -> DataFrame:
    """Groups of near-duplicate documents: `(doc_id, n_shingles, component_id, kept)`, one row per input row.

    Texts are lower-cased (A to Z) and split at ASCII white space. Two documents are linked if the
    Jaccard similarity of their distinct 5-word shingles is at least `percent` percent; a text of
    fewer than five words has its whole word sequence as its only shingle. `component_id` is the
    smallest doc_id that a document reaches over links, and `kept` marks the document that has it.

    A null or empty text has no shingles and is linked with nothing. Rows that share a doc_id count
    as one document. A row without doc_id is linked with nothing and is kept, with a null
    component_id. Other columns are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signatures = saved(documents.mapInArrow(_signatures, _SIGNATURE), "signatures")
    same = ["set_hash", "set_check", "n_shingles"]
    classes = signatures.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("class_id"))
    classes = saved(classes, "classes")
    distinct = signatures.join(classes.select(F.col("class_id").alias("doc_id"), *same), ["doc_id", *same], "left_semi")
    links = _similar(saved(_members(distinct), "members"), documents, percent)
    roots = components(links).select(F.col("node").alias("class_id"), F.col("root"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "class_id", "doc_id"))
    return (
        signatures.drop("sketch").join(classes.join(roots, "class_id", "left"), same, "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def without_near_duplicates(documents: DataFrame, percent: int = 75) -> DataFrame:
    """The rows of `documents`, all columns kept, but for near-duplicates of a document that stays.

    Of rows with one doc_id each text stays once; rows without doc_id all stay.
    """
    groups = saved(near_duplicates(documents, percent).select("doc_id", "kept"), "groups")
    dropped = groups.where(~F.col("kept")).select("doc_id").distinct()
    repeated = saved(groups.where("kept and doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    # Most documents stay without a question and are not shuffled.
    in_question = documents.sparkSession.sparkContext.broadcast(hash_set(dropped.unionByName(repeated), "doc_id"))
    rest = with_members(documents, "doc_id", in_question).join(dropped.hint("merge"), "doc_id", "left_anti").select(*documents.columns)
    if not repeated.isEmpty():
        once = rest.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
        rest = rest.join(repeated, "doc_id", "left_anti").unionByName(once).select(*documents.columns)
    return with_members(documents, "doc_id", in_question, inside=False).unionByName(rest)
