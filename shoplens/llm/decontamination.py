"""Benchmark decontamination: documents that repeat passages of test sets.

Every run of ten consecutive words of a benchmark item is a pattern, and one multi-pattern search
(Wu-Manber) finds all of them in whole documents. The documents are read once and never shuffled.
The patterns go to every executor, so a benchmark too large for that is searched in several passes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.patterns import PatternSet
from shoplens.llm.tables import saved
from shoplens.llm.words import text_parts, utf8_buffer

WINDOW = 10
MAX_BENCHMARK_CHARS = 50_000_000
"""About the most characters of benchmark text searched in one pass."""

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))

_REPORT = "doc_id long, n_words long, n_hit long, items array<string>"
_FOUND = "doc_id long, text_hash string, hit array<long>, items array<string>"


def spaced(text: bytes) -> bytes:
    """The words of a text in lower case, each with one space before it and one after the last."""
    words = text.translate(_WORDS).split()
    return b" %b " % b" ".join(words) if words else b""


class BenchmarkWindows:
    """The word windows of benchmark items, ready to be found in documents."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WINDOW):
        owners: dict[bytes, set[str]] = defaultdict(set)
        for item, text in items:
            words = spaced((text or "").encode()).split()
            for start in range(max(1, len(words) - window + 1) if words else 0):
                owners[b" %b " % b" ".join(words[start : start + window])] |= {item} - {None}
        self._length = [len(p.split()) for p in owners]
        self._items = [sorted(v) for v in owners.values()]
        self._patterns = PatternSet(owners)

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[list[str]]]:
        """For each text its words, the words inside occurrences of windows, and the items those belong to."""
        n_words, hit, items = self.hit_words(texts)
        n_hit = np.zeros(len(texts), np.int64)
        for row, places in hit.items():
            n_hit[row] = len(places)
        return n_words, n_hit, items

    def hit_words(self, texts: pa.Array) -> tuple[np.ndarray, dict[int, np.ndarray], list[list[str]]]:
        """Like `scan`, but with the numbers of the words that are hit, for each text that has any."""
        data, offsets = utf8_buffer(texts)
        whole = data.tobytes()
        rows = [spaced(whole[offsets[i] : offsets[i + 1]]) for i in range(len(texts))]
        starts = np.cumsum([0] + [len(r) + 1 for r in rows])
        n_words = np.array([max(0, r.count(b" ") - 1) for r in rows], np.int64)
        hit: dict[int, np.ndarray] = {}
        items: list[list[str]] = [[] for _ in rows]
        joined = b"\n".join(rows)
        found: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for place, number in self._patterns.search(joined):
            found[int(np.searchsorted(starts, place, side="right")) - 1].append((place, number))
        for row, hits in found.items():
            spaces = np.flatnonzero(np.frombuffer(rows[row], np.uint8) == 32)
            first = np.searchsorted(spaces, np.array([place for place, _ in hits]) - starts[row])
            edges = np.zeros(n_words[row] + 1, np.int64)
            np.add.at(edges, first, 1)
            np.add.at(edges, first + np.array([self._length[number] for _, number in hits]), -1)
            hit[row] = np.flatnonzero(np.cumsum(edges))
            items[row] = sorted({item for _, number in hits for item in self._items[number]})
        return n_words, hit, items


def benchmark_parts(benchmark: DataFrame, max_chars: int = MAX_BENCHMARK_CHARS) -> list[DataFrame]:
    """The items in parts of at most about `max_chars` characters, one part if all fit; an item is never divided."""
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    if size <= max_chars:
        return [items]
    # Twice the parts needed, since a hash doesn't divide the items evenly.
    count = -(-2 * size // max_chars)
    return [items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == part) for part in range(count)]


def _windows(items: DataFrame) -> BenchmarkWindows:
    return BenchmarkWindows([tuple(row) for row in items.collect()])


def _overlap_in_one_pass(documents: DataFrame, windows: BenchmarkWindows) -> DataFrame:
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_parts(batches, "text"):
            n_words, n_hit, items = windows.scan(part.column("text"))
            columns = [part.column("doc_id"), pa.array(n_words), pa.array(n_hit), pa.array(items, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_hit", "items"])

    return documents.mapInArrow(report, _REPORT)


def _found_words(documents: DataFrame, windows: BenchmarkWindows) -> DataFrame:
    """`(doc_id, text_hash, hit, items)` of the documents with hits: which words are hit, and by which items."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_parts(batches, "text"):
            _, hit, items = windows.hit_words(part.column("text"))
            rows = part.select(["doc_id", "text_hash"]).take(pa.array(list(hit), pa.int64()))
            columns = [*rows.columns, pa.array(list(hit.values()), pa.list_(pa.int64())), pa.array([items[n] for n in hit], pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_hash", "hit", "items"])

    return documents.mapInArrow(found, _FOUND)


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, max_chars: int = MAX_BENCHMARK_CHARS) -> DataFrame:
    """`(doc_id, n_words, n_hit, items)` for each document, in one pass over whole texts per part of the benchmark.

    Words are runs of ASCII letters and digits and of all characters beyond ASCII, in lower case
    (A to Z). `n_hit` counts the words inside any occurrence of ten consecutive words of an item; an
    item of fewer words is searched whole. `items` lists the item ids found, sorted as strings.
    A null or empty text has no words, and a null or empty item is found nowhere; an item without
    item_id still marks words but isn't listed. Other columns are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    parts = benchmark_parts(benchmark, max_chars)
    if len(parts) == 1:
        return _overlap_in_one_pass(documents, _windows(parts[0]))
    # Rows with equal id and text have equal hits, so these two tell them apart well enough.
    keyed = documents.withColumn("text_hash", F.sha2(F.coalesce("text", F.lit("")), 256))
    found = reduce(DataFrame.unionByName, [saved(_found_words(keyed, _windows(part)), "benchmark_hits") for part in parts])
    merged = found.distinct().groupBy("doc_id", "text_hash").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("hit")))).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    ).withColumnsRenamed({"doc_id": "found_id", "text_hash": "found_hash"})
    counted = keyed.select("doc_id", "text_hash", F.regexp_count("text", F.lit(WORD)).cast("long").alias("n_words"))
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash"))
    return counted.join(merged, same, "left").select(
        "doc_id", F.coalesce("n_words", F.lit(0)).cast("long").alias("n_words"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def without_benchmark(documents: DataFrame, benchmark: DataFrame, max_chars: int = MAX_BENCHMARK_CHARS) -> DataFrame:
    """The rows of `documents`, all columns kept, whose text holds no window of a benchmark item.

    A null or empty text holds none, so its row stays.
    """
    parts = benchmark_parts(benchmark, max_chars)
    for part in parts:
        documents = _clean(documents, _windows(part))
        if len(parts) > 1:
            documents = saved(documents, "clean_documents")
    return documents


def _clean(documents: DataFrame, windows: BenchmarkWindows) -> DataFrame:
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_parts(batches, "text"):
            yield part.filter(pa.array(windows.scan(part.column("text"))[1] == 0))

    return documents.mapInArrow(clean, documents.schema)
