"""Spelling variants: words of the corpus that differ by one letter, and the usual form of each rare one.

Comparing all words with each other is out of the question. Letters are therefore reduced to a few
symbols, and every reduced word generates all reduced words within one edit. A word and its variant
always meet this way, since one edit of a word changes its reduced form by at most one edit. The few
pairs that meet are then compared as written.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.hash_sets import hash_set, may_hold
from shoplens.llm.tables import saved
from shoplens.llm.words import mix

SYMBOLS = 8
"""Letters are hashed to so many symbols."""

MIN_LETTERS = 7
MIN_COUNT = 2
DOMINANCE = 10
"""A word's usual form is at least this many times as frequent."""

_PART_LETTERS = 1 << 17
_UP = np.uint64(0x9E3779B97F4A7C15)
_DOWN = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def document_words(documents: DataFrame) -> DataFrame:
    """`(doc_id, words)`: all runs of Latin letters of each whole text, A to Z in lower case. A null text has none."""
    lower = F.translate(F.col("text").cast("string"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = F.regexp_extract_all(lower, F.lit("[a-zÀ-ÿ]+"), F.lit(0))
    return documents.select(F.col("doc_id").cast("long"), F.coalesce(runs, F.array().cast("array<string>")).alias("words"))


def vocabulary(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """`(word, n)`: the distinct words in the arrays `words` with enough letters and occurrences."""
    long_words = words.select(F.explode("words").alias("word")).where(F.length("word") >= min_letters)
    return long_words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _reduced(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of all words, from 1 up, and where each word begins."""
    letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), dtype="<u4").astype(np.uint64)
    sizes = np.array([len(word) for word in words.to_pylist()], dtype=np.int64)
    return mix(letters) % np.uint64(SYMBOLS) + np.uint64(1), np.concatenate([[0], np.cumsum(sizes)])


def _powers(size: int) -> np.ndarray:
    steps = np.full(size, _UP, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _codes(symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A code of each reduced word (a sum of its symbols by place), with each letter's place value and the sum before it."""
    place = _powers(int(np.diff(first).max(initial=0)) + 2)[np.arange(len(symbols)) - np.repeat(first[:-1], np.diff(first))]
    sums = np.concatenate([[np.uint64(0)], np.cumsum(symbols * place, dtype=np.uint64)])
    before = sums[:-1] - np.repeat(sums[first[:-1]], np.diff(first))
    return sums[first[1:]] - sums[first[:-1]], place, before


def _neighbours(symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All codes within one edit of each reduced word, and the word that each belongs to."""
    codes, place, before = _codes(symbols, first)
    word = np.repeat(np.arange(len(codes)), np.diff(first))
    after = codes[word] - before - symbols * place
    found = [codes, before + after * _DOWN]
    owner = [np.arange(len(codes)), word]
    ends = _powers(int(np.diff(first).max(initial=0)) + 2)[np.diff(first)]
    for symbol in np.arange(1, SYMBOLS + 1, dtype=np.uint64):
        found += [before + symbol * place + after, before + symbol * place + (codes[word] - before) * _UP, codes + symbol * ends]
        owner += [word, word, np.arange(len(codes))]
    return np.concatenate(found), np.concatenate(owner)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts batches so that the neighbourhoods of a part stay small; a longer word is a part of its own."""
    for batch in batches:
        ends = np.cumsum([len(word) for word in batch.column("word").to_pylist()], dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + _PART_LETTERS, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def _with_code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in _parts(batches):
        codes = _codes(*_reduced(part.column("word")))[0]
        yield pa.RecordBatch.from_arrays([*part.columns, pa.array(mix(codes).view(np.int64))], names=["word", "n", "code"])


def near_words(words: DataFrame) -> DataFrame:
    """`(word, n, near, near_n)`: every pair of words of a vocabulary `(word, n)` exactly one letter apart, both ways round."""
    coded = saved(words.mapInArrow(_with_code, "word string, n long, code long"), "reduced_words")
    reduced = coded.groupBy("code").agg(F.min("word").alias("word"))
    known = coded.sparkSession.sparkContext.broadcast(hash_set(coded, "code"))

    def generate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            codes, owner = _neighbours(*_reduced(part.column("word")))
            codes = mix(codes)
            kept = may_hold(known.value, codes)
            pairs = np.unique(np.stack([owner[kept].astype(np.uint64), codes[kept]]), axis=1)
            own = part.column("code").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(own[pairs[0].astype(np.int64)]), pa.array(pairs[1].view(np.int64))], names=["code", "near_code"])

    links = reduced.mapInArrow(generate, "code long, near_code long")
    others = coded.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("code").alias("near_code"))
    pairs = links.join(others, "near_code").join(coded, "code")
    return pairs.where(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n")


def _roots(forms: DataFrame) -> DataFrame:
    """`(word, root)`: the end of the chain of forms that begins at each word.

    Every step of a chain is at least ten times as frequent as the one before, so chains are short; each
    round doubles the steps taken, and the loop ends when no root has a form of its own.
    """
    roots = saved(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = roots.join(onward, "root", "left")
        if joined.where("next IS NOT NULL").isEmpty():
            return roots
        roots = saved(joined.select("word", F.coalesce("next", "root").alias("root")), "roots")


def spelling_variants(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """The words of a corpus with their usual spelling: `word, n, n_near, form, form_n, root`.

    `words` has one array of words per document; null arrays and words are left out. `form` is the most
    frequent word one letter away (of equals the first in code point order), if it is at least ten times as
    frequent, else null; `root` is where following the forms ends, the word itself without a form.
    """
    known = saved(vocabulary(words, min_letters, min_count), "vocabulary")
    best = F.min(F.struct(-F.col("near_n"), "near")).alias("best")
    near = near_words(known).groupBy("word", "n").agg(F.count("*").alias("n_near"), best)
    usual = -F.col("best.col1") >= F.col("n") * DOMINANCE
    forms = saved(near.select(
        "word", "n_near", F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.col1")).alias("form_n")), "forms")
    roots = _roots(forms.where("form IS NOT NULL"))
    return known.join(forms, "word", "left").join(roots, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form", "form_n", F.coalesce("root", "word").alias("root"))
