"""Toxic texts, found by abusive terms even where they are misspelled.

The terms are learned from labelled texts. A Levenshtein automaton that accepts one edit runs over the
trie of all terms at once; both are combined into one table of states before any text is read, so a
word costs a few lookups and most words end after two or three letters. Each match is then judged by the
words around it: a term inside quotation marks is reported speech, several close together are abuse.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.quality_classifier import held_out
from shoplens.llm.tables import saved
from shoplens.llm.words import text_parts

MAX_TRAINING_TEXTS = 20_000
"""Labelled texts that the terms and weights are learned from, chosen by a hash of their doc_id."""

MIN_TERM_SHARE = 0.004
"""A term stands in at least this share of the toxic texts, which bounds the number of terms."""

MIN_TERM_TEXTS = 2

FUZZY_LETTERS = 5
"""Terms of fewer letters must be spelled exactly."""

MISSPELLED_WEIGHT = 0.5
CONTEXT_WORDS = 12

WORD = r"[\p{L}\p{N}]+(?:[*@$][\p{L}\p{N}]+)*"
"""A word: letters and digits, and single marks that stand for a letter between them."""

_QUOTES = '"“”„«»'
_MASKS = "*@$"
_CODE_POINTS = 0x110000

Letters = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass
class Automaton:
    """Accepts every word within one edit of a term: state 0 accepts nothing any more, state 1 begins."""

    letters: dict[str, int]
    steps: np.ndarray
    term: np.ndarray


@dataclass
class Model:
    """Terms with their weights, weights of single spellings, and the weights of a text's features."""

    automaton: Automaton
    term_weights: np.ndarray
    spellings: dict[str, float]
    feature_weights: np.ndarray


def build_automaton(terms: list[str]) -> Automaton:
    """Intersects the one-edit automaton with the trie of `terms`; of several terms a word gets the nearest, then the first."""
    children: list[dict[str, int]] = [{}]
    ends: dict[int, int] = {}
    for number, term in enumerate(terms):
        node = 0
        for letter in term:
            if letter not in children[node]:
                children[node][letter] = len(children)
                children.append({})
            node = children[node][letter]
        ends[node] = number

    def follow(state: frozenset, letter: str | None) -> frozenset:
        reached = set()
        for node, edits in state:
            if letter in children[node]:
                reached.add((children[node][letter], edits))
            if not edits:
                reached.add((node, 1))
                for child in children[node].values():
                    reached.add((child, 1))
                    if letter in children[child]:
                        reached.add((children[child][letter], 1))
        return frozenset((node, edits) for node, edits in reached if not edits or (node, 0) not in reached)

    def accepted(state: frozenset) -> int:
        found = [(edits, ends[node]) for node, edits in state if node in ends]
        found += [(1, ends[child]) for node, edits in state if not edits for child in children[node].values() if child in ends]
        found = [(edits, number) for edits, number in found if not edits or len(terms[number]) >= FUZZY_LETTERS]
        return min(found)[1] if found else -1

    letters = {letter: number + 1 for number, letter in enumerate(sorted(set("".join(terms))))}
    numbers = {frozenset(): 0, frozenset([(0, 0)]): 1}
    states, steps, term = list(numbers), [], []
    for state in states:
        nearby = {letter for node, _ in state for letter in children[node]}
        nearby |= {letter for node, edits in state if not edits for child in children[node].values() for letter in children[child]}
        row = [None] * (len(letters) + 1)
        for letter in [None, *nearby]:
            after = follow(state, letter)
            if after not in numbers:
                numbers[after] = len(states)
                states.append(after)
            row[letters.get(letter, 0)] = numbers[after]
        steps.append([row[0] if step is None else step for step in row])
        term.append(accepted(state))
    return Automaton(letters, np.array(steps, dtype=np.int32), np.array(term, dtype=np.int32))


def _letter_tables(automaton: Automaton) -> Letters:
    """For every code point: its number in the automaton, whether words consist of it, and whether it is a quotation mark."""
    numbers = np.zeros(_CODE_POINTS, dtype=np.int16)
    for letter, number in automaton.letters.items():
        for form in {letter, letter.upper()}:
            if len(form) == 1:
                numbers[ord(form)] = number
    inside = np.fromiter((chr(point).isalnum() for point in range(_CODE_POINTS)), dtype=bool, count=_CODE_POINTS)
    quotes = np.zeros(_CODE_POINTS, dtype=bool)
    quotes[[ord(mark) for mark in _QUOTES]] = True
    return numbers, inside, quotes


@dataclass
class Matches:
    """Words of a part near a term: the text, term and spelling of each, and its surroundings."""

    text: np.ndarray
    term: np.ndarray
    spelling: list[str]
    quoted: np.ndarray
    window: tuple[np.ndarray, np.ndarray]
    words: np.ndarray


def find_matches(automaton: Automaton, tables: Letters, texts: list[str | None]) -> Matches:
    """Runs the automaton over all words of all texts at once, one letter of each word at a time."""
    numbers, inside, quotes = tables
    joined = "\0".join(text or "" for text in texts) + "\0\0"
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    in_word = inside[points]
    masks = np.isin(points[1:-1], [ord(mark) for mark in _MASKS])
    in_word[1:-1] |= masks & in_word[:-2] & in_word[2:]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], in_word, [False]]).astype(np.int8)))
    start, end = edges[::2], edges[1::2]
    symbols = numbers[points]

    term = np.full(len(start), -1, dtype=np.int32)
    running, state, place = np.arange(len(start)), np.ones(len(start), dtype=np.int32), start.copy()
    while len(running):
        state = automaton.steps[state, symbols[place]]
        place += 1
        done = place == end[running]
        term[running[done]] = automaton.term[state[done]]
        going = ~done & (state != 0)
        running, state, place = running[going], state[going], place[going]

    lengths = np.array([len(text or "") + 1 for text in texts], dtype=np.int64)
    last = np.searchsorted(start, np.cumsum(lengths))
    first = np.concatenate([[0], last[:-1]])
    hit = np.flatnonzero(term >= 0)
    text = np.searchsorted(last, hit, side="right")
    opening = np.maximum(first[text], hit - CONTEXT_WORDS)
    closing = np.minimum(last[text] - 1, hit + CONTEXT_WORDS)
    marks = np.concatenate([[0], np.cumsum(quotes[points])])
    before = marks[start[hit]] - marks[np.maximum(start[opening] - 1, 0)]
    after = marks[np.minimum(end[closing] + 1, len(points))] - marks[end[hit]]
    window = np.searchsorted(hit, opening), np.searchsorted(hit, closing, side="right")
    spelling = [joined[a:b].lower() for a, b in zip(start[hit], end[hit], strict=True)]
    return Matches(text, term[hit], spelling, (before % 2 == 1) & (after > 0), window, last - first)


def _features(model: Model, matches: Matches) -> np.ndarray:
    """A row per text: weight of its terms, of quoted ones, of the heaviest context window, of terms per word, and 1.

    A term repeated in a text counts once, but for the window.
    """
    count = len(matches.words)
    misspelled = np.maximum(model.term_weights * MISSPELLED_WEIGHT, 0)
    weight = np.array([max(0.0, model.spellings.get(word, misspelled[term])) for word, term in zip(matches.spelling, matches.term, strict=True)])
    plain = np.where(matches.quoted, 0.0, weight)
    summed = np.concatenate([[0.0], np.cumsum(plain)])
    heaviest = np.zeros(count)
    np.maximum.at(heaviest, matches.text, summed[matches.window[1]] - summed[matches.window[0]])

    def distinct(hits: np.ndarray) -> np.ndarray:
        chosen = np.flatnonzero(hits)
        pairs = matches.text[chosen].astype(np.int64) * len(model.term_weights) + matches.term[chosen]
        chosen = chosen[np.unique(pairs, return_index=True)[1]]
        return np.bincount(matches.text[chosen], weights=weight[chosen], minlength=count)

    total, quoted = distinct(plain > 0), distinct(matches.quoted)
    share = 100 * total / np.maximum(matches.words, 20)
    return np.stack([np.log1p(total), np.log1p(quoted), np.log1p(heaviest), np.log1p(share), np.ones(count)], axis=1)


def _fit(features: np.ndarray, labels: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Logistic regression by Newton's method, held near zero where the examples say little."""
    weights = np.zeros(features.shape[1])
    penalty = np.array([0.1] * (features.shape[1] - 1) + [0.001])
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (chance - labels) + penalty * weights
        curve = (features * (chance * (1 - chance))[:, None]).T @ features + np.diag(penalty)
        weights -= np.linalg.solve(curve, slope)
    return weights


def _examples(documents: DataFrame, labels: DataFrame, folds: int, fold: int, max_texts: int) -> DataFrame:
    """`(toxic, text)`: distinct labelled texts outside the held-out fold; a text labelled both ways is toxic."""
    known = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    known = known.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"), folds, fold)).dropDuplicates(["doc_id"])
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts)
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("text IS NOT NULL")
    return texts.join(F.broadcast(known), "doc_id").groupBy("text").agg(F.max("toxic").alias("toxic"))


def _word_counts(examples: DataFrame) -> DataFrame:
    """`(word, toxic, clean, contexts)`: texts of either label that hold a word, and the word pairs it follows in toxic ones.

    Near copies of one text repeat its rare words, but always after the same words.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0))
    rows = examples.select(F.monotonically_increasing_id().alias("id"), "toxic", words.alias("words"))
    placed = F.transform("words", lambda word, n: F.struct(
        word.alias("word"), F.when(n > 1, F.xxhash64(F.get("words", n - 1), F.get("words", n - 2))).alias("before")))
    return rows.select("id", "toxic", F.explode(placed).alias("w")).select("id", "toxic", "w.*").groupBy("word", "id", "toxic").agg(
        F.min("before").alias("before")
    ).groupBy("word").agg(
        F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("clean"),
        F.approx_count_distinct(F.when(F.col("toxic") == 1, F.col("before"))).alias("contexts"),
    )


def _log_odds(toxic: int, clean: int, n_toxic: int, n_clean: int) -> float:
    """How much likelier toxic texts are to hold a word, for counts smoothed by half a text."""
    return float(np.log((toxic + 0.5) / (n_toxic + 1)) - np.log((clean + 0.5) / (n_clean + 1)))


def _evidence(n_toxic: int, n_clean: int) -> Column:
    """The likelihood ratio statistic of a word's counts against its being as common in either kind of text."""
    def part(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.ln(seen / expected)).otherwise(0.0)

    total = F.col("toxic") + F.col("clean")
    return 2 * (part(F.col("toxic"), total * n_toxic / (n_toxic + n_clean)) + part(F.col("clean"), total * n_clean / (n_toxic + n_clean)))


def train(documents: DataFrame, labels: DataFrame, folds: int = 5, fold: int = 0, max_texts: int = MAX_TRAINING_TEXTS) -> Model | None:
    """Learns terms and weights from at most `max_texts` labelled texts outside the held-out fold (crc32 of doc_id).

    Rows without a 0 or 1 as label are no examples. Returns None if no word tells toxic texts from others.
    """
    examples = saved(_examples(documents, labels, folds, fold, max_texts), "toxicity_examples")
    totals = {row["toxic"]: row["count"] for row in examples.groupBy("toxic").count().collect()}
    n_toxic, n_clean = totals.get(1, 0), totals.get(0, 0)
    counts = saved(_word_counts(examples), "toxicity_words")
    needed = max(MIN_TERM_TEXTS, MIN_TERM_SHARE * n_toxic)
    # With very many words some look telling by chance; the bound leaves about one such word.
    telling = _evidence(n_toxic, n_clean) > 2 * np.log(max(2, counts.count()))
    more_toxic = F.col("toxic") * n_clean > F.col("clean") * n_toxic
    found = counts.where((F.col("toxic") >= needed) & (F.col("contexts") >= needed) & more_toxic & telling).collect()
    if not found:
        return None
    weights = {row["word"]: _log_odds(row["toxic"], row["clean"], n_toxic, n_clean) for row in found}
    terms = sorted(weights, key=lambda word: (-weights[word], word))
    automaton = build_automaton(terms)

    def near_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = _letter_tables(automaton)
        for batch in batches:
            yield batch.take(pa.array(np.unique(find_matches(automaton, tables, batch.column("word").to_pylist()).text)))

    # Spellings that the examples know are judged by their own counts: harmless words may look like a term.
    spellings = dict(weights)
    known = counts.where(F.col("toxic") + F.col("clean") >= MIN_TERM_TEXTS).select("word", "toxic", "clean")
    for row in known.mapInArrow(near_terms, "word string, toxic long, clean long").toLocalIterator():
        spellings[row["word"]] = _log_odds(row["toxic"], row["clean"], n_toxic, n_clean)
    model = Model(automaton, np.array([weights[term] for term in terms]), spellings, np.zeros(5))

    rows = examples.mapInArrow(_feature_rows(model), "toxic int, features array<double>").collect()
    rows.sort(key=lambda row: (row["toxic"], row["features"]))
    model.feature_weights = _fit(np.array([row["features"] for row in rows]), np.array([row["toxic"] for row in rows], dtype=float))
    return model


def _feature_rows(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = _letter_tables(model.automaton)
        for part in text_parts(batches, "text"):
            features = _features(model, find_matches(model.automaton, tables, part.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays([part.column("toxic"), pa.array(features.tolist(), pa.list_(pa.float64()))], names=["toxic", "features"])

    return run


def toxicity_scores(documents: DataFrame, model: Model | None, threshold: float = 0.5) -> DataFrame:
    """`(doc_id, score, predicted)`: how likely each whole text is toxic, from 0 to 1.

    A null or empty text holds no terms and gets the score of such texts; without a model every score is 0.
    Other columns are ignored, repeated rows are scored each.
    """
    columns = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    if model is None:
        return columns.select("doc_id", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = _letter_tables(model.automaton)
        for part in text_parts(batches, "text"):
            features = _features(model, find_matches(model.automaton, tables, part.column("text").to_pylist()))
            score = 1 / (1 + np.exp(-features @ model.feature_weights))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(score), pa.array((score >= threshold).astype(np.int32))], names=["doc_id", "score", "predicted"])

    return columns.mapInArrow(run, "doc_id long, score double, predicted int")
