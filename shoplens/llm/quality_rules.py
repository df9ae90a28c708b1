"""Quality rules: repetition and length checks, and how far a text departs from its language.

A document's shares of character classes and of common words are compared with the average shares
of its language over the distinct texts of the corpus that pass the other rules, by Jensen-Shannon
distance. Short texts have unreliable shares: below a minimum length they are not compared, and
above it the two distances may together reach `MAX_DISTANCE` plus an allowance that shrinks with
the number of words. A text whose language is unknown or too rare for an average is held against
the nearest language whose common words it uses; if there is none, the other rules alone decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.words import Words, mix, span_hashes, split_words, text_parts, utf8_buffer

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_DISTANCE = 0.42
SHORT_TEXT_ALLOWANCE = 4.0
MIN_LANGUAGE_TEXTS = 30
"""Distinct texts from which the average shares of a language are stable."""
MIN_COMMON_WORDS = 0.6
"""The part of a language's usual common words that a text in this language has at least."""

# The most common words of each language.
COMMON_WORDS = {
    "en": "the of and to in a is that for it was on are as with be at by this from",
    "fr": "de la le et les des en un du une que est pour qui dans par sur pas au avec",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "es": "de la que el en y a los se del las un por con no una su para es al",
}

# Character classes by their ASCII members; every character beyond ASCII is of one further class.
CHARACTER_CLASSES = (
    "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".,;:'\"-()?", "!", "#*$%&|<>",
)

_CLASS = np.full(256, len(CHARACTER_CLASSES) + 1, np.uint8)
_CLASS[128:192] = len(CHARACTER_CLASSES) + 2
_CLASS[192:] = len(CHARACTER_CLASSES)
for _number, _members in enumerate(CHARACTER_CLASSES):
    _CLASS[np.frombuffer(_members.encode(), np.uint8)] = _number
_CHARACTER_BINS = len(CHARACTER_CLASSES) + 2
_SYMBOL = CHARACTER_CLASSES.index("#*$%&|<>")
_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = ord(" ")

_REPORT = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "character_distance double, word_distance double, base_failed boolean, kept boolean"
)


def _common_hashes() -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the common words, small and capitalised, and the bin of each."""
    words = sorted({w for line in COMMON_WORDS.values() for w in line.split()})
    forms = [(form.encode(), number) for number, w in enumerate(words) for form in {w, w.capitalize()}]
    ends = np.cumsum([len(f) for f, _ in forms])
    hashes = span_hashes(np.frombuffer(b"".join(f for f, _ in forms), np.uint8), np.concatenate([[0], ends[:-1]]), ends)
    order = np.argsort(hashes)
    return hashes[order], np.array([n for _, n in forms])[order]


_COMMON, _COMMON_BIN = _common_hashes()
_WORD_BINS = int(_COMMON_BIN.max()) + 2


def _histograms(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Counts of character classes and of common words, a row for each text."""
    texts = len(words.count)
    classes = _CLASS[words.data]
    whole = classes < _CHARACTER_BINS
    doc = np.repeat(np.arange(texts), np.diff(words.offsets))
    characters = np.bincount(doc[whole] * _CHARACTER_BINS + classes[whole], minlength=texts * _CHARACTER_BINS)
    place = np.minimum(np.searchsorted(_COMMON, hashes), len(_COMMON) - 1)
    bins = np.where(_COMMON[place] == hashes, _COMMON_BIN[place], _WORD_BINS - 1)
    common = np.bincount(words.doc * _WORD_BINS + bins, minlength=texts * _WORD_BINS)
    return characters.reshape(texts, -1).astype(float), common.reshape(texts, -1).astype(float)


def _shares(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)


def jensen_shannon(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The Jensen-Shannon distance (0 to 1) between rows of shares."""
    middle = (left + right) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = np.where(left > 0, left * np.log2(left / middle), 0) + np.where(right > 0, right * np.log2(right / middle), 0)
    return np.sqrt(np.maximum(parts.sum(axis=-1) / 2, 0))


def _repeated_lines(words: Words) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text, for each text."""
    breaks = np.flatnonzero(words.data == 10)
    edges = np.union1d(words.offsets, breaks)
    start = np.where(np.isin(edges[:-1], breaks), edges[:-1] + 1, edges[:-1])
    start, end = np.concatenate([start, words.offsets[:-1]]), np.concatenate([edges[1:], words.offsets[:-1]])
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[filled], end[filled]
    doc = np.searchsorted(words.offsets, start, side="right") - 1
    lines = np.bincount(doc, minlength=len(words.count))
    own = mix(span_hashes(words.data, start, end) + doc.astype(np.uint64))
    _, first = np.unique(own, return_index=True)
    return lines - np.bincount(doc[first], minlength=len(words.count))


def _repeated_words(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Words inside a three-word window that its text holds twice or more, for each text."""
    total = len(hashes)
    if total < 3:
        return np.zeros(len(words.count), np.int64)
    window = hashes[:-2] * np.uint64(3) + mix(hashes[1:-1]) * np.uint64(5) + mix(mix(hashes[2:])) * np.uint64(7)
    inside = np.flatnonzero(words.doc[:-2] == words.doc[2:])
    own = mix(window[inside] + mix(words.doc[inside].astype(np.uint64)))
    order = np.argsort(own)
    same = own[order][1:] == own[order][:-1]
    twice = np.zeros(len(own), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = np.zeros(total, bool)
    for step in range(3):
        covered[inside[twice] + step] = True
    return np.bincount(words.doc[covered], minlength=len(words.count))


def _bare_word_shares(texts: pa.Array) -> np.ndarray:
    """Shares of common words, with all signs and digits around words taken off."""
    data, offsets = utf8_buffer(texts)
    bare = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(_LETTERS[data])])
    words = split_words(bare, lower=False)
    return _shares(_histograms(words, words.hashes())[1])


@dataclass
class LanguageReferences:
    """Average shares of character classes and common words by language."""

    characters: dict[str, np.ndarray]
    words: dict[str, np.ndarray]

    def distances(self, part: pa.RecordBatch, characters: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Both distances of each text from its language, or else the nearest that fits; NaN where none does."""
        found = np.full((2, part.num_rows), np.nan)
        characters, words = _shares(characters), _shares(words)
        languages = np.array(part.column("lang").to_pylist(), dtype=object)
        known = np.array([x in self.words for x in languages], dtype=bool)
        for language in set(languages[known]):
            own = np.flatnonzero(languages == language)
            found[:, own] = self._from(language, characters[own], words[own])
        others = np.flatnonzero(~known)
        if len(others) and self.words:
            bare = _bare_word_shares(part.column("text").take(pa.array(others)))[:, :-1]
            for language, usual in self.words.items():
                fits = np.minimum(bare, usual[:-1]).sum(axis=1) >= MIN_COMMON_WORDS * usual[:-1].sum()
                fits &= usual[:-1].sum() > 0
                rows = others[fits]
                distance = self._from(language, characters[rows], words[rows])
                nearer = ~(found[:, rows].sum(axis=0) <= distance.sum(axis=0))
                found[:, rows[nearer]] = distance[:, nearer]
        return found[0], found[1]

    def _from(self, language: str, characters: np.ndarray, words: np.ndarray) -> np.ndarray:
        return np.array([jensen_shannon(characters, self.characters[language]), jensen_shannon(words, self.words[language])])


def _base_failed(words: Words, repeated: np.ndarray) -> np.ndarray:
    return (words.count < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * words.count)


def _text_shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Language, hash and shares of each text that passes the base rules, once for each part."""
    for part in text_parts(batches, "text"):
        words = split_words(part.column("text"), lower=False)
        hashes = words.hashes()
        passed = np.flatnonzero(~_base_failed(words, _repeated_words(words, hashes)))
        shares = np.hstack([_shares(x) for x in _histograms(words, hashes)]).astype(np.float32)
        texts = span_hashes(words.data, words.offsets[:-1], words.offsets[1:]).view(np.int64)
        languages = part.column("lang").to_pylist()
        rows = {(languages[i], texts[i]): shares[i].tobytes() for i in passed}
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in rows], pa.string()), pa.array([k[1] for k in rows], pa.int64()), pa.array(rows.values(), pa.binary())],
            names=["lang", "text_hash", "shares"])


def _language_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of texts (place 0) and the sums of their shares by language."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        shares = np.frombuffer(b"".join(batch.column("shares").to_pylist()), np.float32).reshape(batch.num_rows, -1)
        languages = np.array(batch.column("lang").to_pylist(), dtype=object)
        for language in set(languages):
            own = shares[languages == language].astype(float)
            sums[language] = sums.get(language, 0) + np.concatenate([[len(own)], own.sum(axis=0)])
    rows = [{"lang": language, "place": i, "total": x} for language, total in sums.items() for i, x in enumerate(total.tolist())]
    yield pa.RecordBatch.from_pylist(rows, pa.schema([("lang", pa.string()), ("place", pa.int32()), ("total", pa.float64())]))


def language_references(documents: DataFrame) -> LanguageReferences:
    """Learns the references from the distinct texts that pass the base rules, each counting alike.

    Every language with `MIN_LANGUAGE_TEXTS` of them gets a reference, whatever its share of the corpus.
    """
    texts = (
        documents.where("lang is not null").select(F.col("text").cast("string"), F.col("lang").cast("string"))
        .mapInArrow(_text_shares, "lang string, text_hash long, shares binary")
        .groupBy("lang", "text_hash").agg(F.first("shares").alias("shares"))
    )
    totals = (
        texts.select("lang", "shares").mapInArrow(_language_totals, "lang string, place int, total double")
        .groupBy("lang", "place").agg(F.sum("total").alias("total"))
        .groupBy("lang").agg(F.map_from_entries(F.collect_list(F.struct("place", "total"))).alias("totals"))
        .where(F.col("totals")[0] >= MIN_LANGUAGE_TEXTS)
    )
    shares = {r["lang"]: np.array([x for _, x in sorted(r["totals"].items())]) for r in totals.collect()}
    shares = {language: total[1:] / total[0] for language, total in shares.items()}
    return LanguageReferences({k: v[:_CHARACTER_BINS] for k, v in shares.items()}, {k: v[_CHARACTER_BINS:] for k, v in shares.items()})


def judge(part: pa.RecordBatch, references: LanguageReferences) -> dict[str, np.ndarray]:
    """All measures of the texts in one part, and the verdict `kept`."""
    words = split_words(part.column("text"), lower=False)
    hashes = words.hashes()
    characters, common = _histograms(words, hashes)
    letters = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
    in_words = np.concatenate([[0], np.cumsum(letters[words.end] - letters[words.start])])
    repeated = _repeated_words(words, hashes)
    by_character, by_word = references.distances(part, characters, common)
    failed = _base_failed(words, repeated)
    too_far = by_character + by_word > MAX_DISTANCE + SHORT_TEXT_ALLOWANCE / np.maximum(words.count, 1)
    return {
        "n_words": words.count,
        "word_chars": in_words[words.first[1:]] - in_words[words.first[:-1]],
        "n_symbols": characters[:, _SYMBOL].astype(np.int64),
        "n_dup_lines": _repeated_lines(words),
        "n_repeat_words": repeated,
        "character_distance": by_character,
        "word_distance": by_word,
        "base_failed": failed,
        "kept": ~failed & ~too_far,
    }


def quality_report(documents: DataFrame) -> DataFrame:
    """The measures and the verdict for each document, from its whole text.

    Words are runs of characters other than ASCII white space. `base_failed` marks texts of fewer
    than 50 words, and those where over half of the words lie in three-word windows that recur in
    the text. `kept` is false for them and for texts far from the usual shares of their language.
    A null text counts as empty: no words, so it fails. Texts of a null or rare language are held
    against the nearest language that fits them; the distances are null if none does. Other columns
    are ignored.
    """
    references = language_references(documents)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_parts(batches, "text"):
            found = judge(part, references)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(x, from_pandas=True) for x in found.values())], names=["doc_id", *found])

    columns = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string"))
    return columns.mapInArrow(report, _REPORT)


def good_documents(documents: DataFrame) -> DataFrame:
    """The rows of `documents`, all columns kept, that the quality rules keep."""
    references = language_references(documents)

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_parts(batches, "text"):
            yield part.filter(pa.array(judge(part, references)["kept"]))

    return documents.mapInArrow(good, documents.schema)
