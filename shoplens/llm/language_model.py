"""A hidden Markov language model over the whole corpus.

Latent states follow one another and emit word forms (a hash of a word's ending); a form emits the
word by its smoothed count in the training texts. Baum-Welch training adds up expected counts over
all partitions, and the scaled forward recursion gives the exact likelihood of a whole text.

The vocabulary grows with the corpus, so no task or broadcast holds it. Each part of the corpus asks
for the counts of its distinct words, the requests are dealt out by word hash, and every bucket
answers for its own words. A frequent word appears once in each request, so no bucket runs hot.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import saved
from shoplens.llm.words import mix, split_words, text_parts

FOLDS, HELD_OUT = 7, 2
STATES = 8
FORMS = 256
END = FORMS - 1
END_WORD = np.uint64(0x5EED0FF1CE)
ROUNDS = 5
STRETCH = 256
REQUESTS_PER_BUCKET = 2_000_000

_PARTS = ("part long, doc_ids array<long>, held_out array<boolean>, lengths array<int>, n_words long, "
          "forms binary, places binary, words binary, word_forms binary, counts binary")


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % FOLDS == HELD_OUT


def _pack(values: np.ndarray) -> bytes:
    """Compresses numbers byte by byte of equal weight, which suits small and repeated ones."""
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes(), 1)


def _unpack(packed: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(size, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of the corpus as numbers: word forms in order, and each word's place among the part's distinct ones."""
    number = TaskContext.get().partitionId() << 32
    schema = pa.schema([
        ("part", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())), ("lengths", pa.list_(pa.int32())),
        ("n_words", pa.int64()), *[(c, pa.binary()) for c in ("forms", "places", "words", "word_forms", "counts")]])
    for part in text_parts(batches, "text"):
        words = split_words(part.column("text"))
        last = words.data[words.end - 1].astype(np.uint64)
        before = np.where(words.end - words.start > 1, words.data[words.end - 2], 0).astype(np.uint64)
        ends = words.first[1:]
        forms = np.insert((mix(last << np.uint64(8) | before) % np.uint64(END)).astype(np.uint8), ends, END)
        distinct, first, places = np.unique(np.insert(words.hashes(), ends, END_WORD), return_index=True, return_inverse=True)
        ids = part.column("doc_id").to_pylist()
        held = [is_held_out(i) for i in ids]
        lengths = words.count + 1
        learned = np.repeat(~np.array(held), lengths)
        counts = np.bincount(places[learned], minlength=len(distinct)).astype(np.uint32)
        yield pa.RecordBatch.from_pylist([{
            "part": number, "doc_ids": ids, "held_out": held, "lengths": lengths.tolist(), "n_words": len(distinct),
            "forms": _pack(forms), "places": _pack(places.astype(np.uint32)), "words": distinct.tobytes(),
            "word_forms": forms[first].tobytes(), "counts": _pack(counts),
        }], schema)
        number += 1


def _requests(buckets: int):
    """Cuts each part's distinct words, which are in order of their hashes, into one range for each bucket that they fall into.

    A part asks at most as many buckets as it has words, however many there are.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, forms, counts = np.frombuffer(row["words"], np.uint64), row["word_forms"], _unpack(row["counts"], "<u4")
                bucket = ((words >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)
                starts = np.flatnonzero(np.diff(bucket, prepend=-1))
                ranges = list(zip(starts.tolist(), [*starts[1:].tolist(), len(words)], strict=True))
                yield pa.RecordBatch.from_pydict({
                    "bucket": pa.array(bucket[starts]), "part": pa.array([row["part"]] * len(ranges), pa.int64()),
                    "words": [words[a:b].tobytes() for a, b in ranges], "word_forms": [forms[a:b] for a, b in ranges],
                    "counts": [counts[a:b].tobytes() for a, b in ranges],
                })

    return run


def _answer(table: pa.Table) -> pa.Table:
    """Adds up the counts of one bucket's words; the row without a part has tokens and types by word form."""
    requests = table.to_pylist()
    words = np.concatenate([np.frombuffer(r["words"], np.uint64) for r in requests])
    forms = np.concatenate([np.frombuffer(r["word_forms"], np.uint8) for r in requests])
    counts = np.concatenate([np.frombuffer(r["counts"], np.uint32) for r in requests])
    _, first, places = np.unique(words, return_index=True, return_inverse=True)
    total = np.bincount(places, weights=counts, minlength=len(first)).astype(np.int64)
    known = total > 0
    by_form = np.concatenate([
        np.bincount(forms[first], weights=total, minlength=FORMS), np.bincount(forms[first][known], minlength=FORMS)]).astype(np.int64)
    ends = np.cumsum([len(r["word_forms"]) for r in requests])
    answers = [_pack(a) for a in np.split(total[places], ends[:-1])]
    bucket = requests[0]["bucket"]
    return pa.table({
        "bucket": pa.array([bucket] * (len(requests) + 1), pa.int32()), "part": pa.array([*[r["part"] for r in requests], None], pa.int64()),
        "totals": pa.array([*answers, by_form.tobytes()], pa.binary())})


def _add_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up tokens and types by word form over the buckets of a task."""
    total = np.zeros(2 * FORMS, np.int64)
    for batch in batches:
        total += np.frombuffer(b"".join(batch.column("totals").to_pylist()), np.int64).reshape(-1, 2 * FORMS).sum(axis=0)
    yield pa.RecordBatch.from_pydict({"place": pa.array(range(len(total)), pa.int32()), "value": total})


@dataclass
class HiddenMarkovModel:
    """Probabilities of first states, of state after state, and of word forms by state."""

    start: np.ndarray
    usual: np.ndarray
    follow: np.ndarray
    emit: np.ndarray

    @classmethod
    def fresh(cls) -> HiddenMarkovModel:
        random = np.random.default_rng(7)
        follow = np.eye(STATES) * STATES + random.random((STATES, STATES))
        emit = random.random((STATES, FORMS)) + 0.5
        even = np.full(STATES, 1 / STATES)
        return cls(even, even, follow / follow.sum(1, keepdims=True), emit / emit.sum(1, keepdims=True))

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> HiddenMarkovModel:
        """The model that fits expected counts best; a small constant keeps every form possible."""
        start, usual, follow, emit = np.split(counts + 0.01, np.cumsum([STATES, STATES, STATES * STATES]))
        follow, emit = follow.reshape(STATES, STATES), emit.reshape(STATES, FORMS)
        return cls(start / start.sum(), usual / usual.sum(), follow / follow.sum(1, keepdims=True), emit / emit.sum(1, keepdims=True))

    def expected_counts(self, forms: np.ndarray, begins: np.ndarray, lengths: np.ndarray, opening: np.ndarray) -> np.ndarray:
        """Expected counts over stretches of text (longest first), by the forward and backward recursions."""
        steps = int(lengths[0])
        active = np.searchsorted(-lengths, -np.arange(steps), side="left")
        likely = [self.emit.T[forms[begins[:n] + t]] for t, n in enumerate(active)]
        forward, scales = [], []
        state = np.where(opening[:, None], self.start, self.usual)
        for t, n in enumerate(active):
            state = (state[:n] if t == 0 else state[:n] @ self.follow) * likely[t]
            scales.append(state.sum(1, keepdims=True))
            state = state / scales[-1]
            forward.append(state)
        follow, emit = np.zeros((STATES, STATES)), np.zeros((STATES, FORMS))
        backward = np.ones((active[-1], STATES))
        for t in range(steps - 1, -1, -1):
            n = active[t]
            backward = np.vstack([backward, np.ones((n - len(backward), STATES))])
            occupied = forward[t] * backward
            for s in range(STATES):
                emit[s] += np.bincount(forms[begins[:n] + t], weights=occupied[:, s], minlength=FORMS)
            if t:
                ahead = likely[t] * backward / scales[t]
                follow += forward[t - 1][:n].T @ ahead
                backward = ahead @ self.follow.T
        return np.concatenate([occupied[opening].sum(0), emit.sum(1), (follow * self.follow).ravel(), emit.ravel()])

    def log_likelihoods(self, forms: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Log10 probability of each whole sequence of forms, all sequences in step."""
        order = np.argsort(-lengths, kind="stable")
        begins, lengths = begins[order], lengths[order]
        active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
        total, state = np.zeros(len(lengths)), np.broadcast_to(self.start, (len(lengths), STATES))
        by_form = np.ascontiguousarray(self.emit.T)
        for t, n in enumerate(active):
            state = (state[:n] if t == 0 else state[:n] @ self.follow) * by_form[forms[begins[:n] + t]]
            scale = state.sum(1)
            state = state / scale[:, None]
            total[:n] += np.log10(scale)
        result = np.empty(len(total))
        result[order] = total
        return result


def _expect(model: HiddenMarkovModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(STATES * (2 + STATES + FORMS))
        for batch in batches:
            for row in batch.to_pylist():
                forms, lengths = _unpack(row["forms"], "u1"), np.array(row["lengths"])
                begins = np.cumsum(lengths) - lengths
                learned = ~np.array(row["held_out"])
                begins, lengths = begins[learned], lengths[learned]
                pieces = -(-lengths // STRETCH)
                number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                size = np.minimum(STRETCH, np.repeat(lengths, pieces) - number * STRETCH)
                order = np.argsort(-size, kind="stable")
                if len(order):
                    total += model.expected_counts(
                        forms, (np.repeat(begins, pieces) + number * STRETCH)[order], size[order], (number == 0)[order])
        yield pa.RecordBatch.from_pydict({"place": pa.array(range(len(total)), pa.int32()), "value": total})

    return run


def train_states(parts: DataFrame, rounds: int = ROUNDS) -> HiddenMarkovModel:
    """Baum-Welch over all training texts, long ones in stretches of `STRETCH` words."""
    model = HiddenMarkovModel.fresh()
    for _ in range(rounds):
        sums = (
            parts.select("held_out", "lengths", "forms").mapInArrow(_expect(model), "place int, value double")
            .groupBy("place").agg(F.sum("value").alias("value")).collect()
        )
        if not sums:
            return model
        counts = np.zeros(len(sums))
        for row in sums:
            counts[row["place"]] = row["value"]
        model = HiddenMarkovModel.from_counts(counts)
    return model


def _score(model: HiddenMarkovModel, tokens: np.ndarray, types: np.ndarray):
    form_base = np.log10(tokens + types + 1.0)
    train_tokens, base = int(tokens.sum()), np.log10(tokens.sum() + types.sum() + 1.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                counts = np.concatenate([_unpack(a["totals"], "<i8") for a in sorted(row["answers"], key=lambda a: a["bucket"])])
                forms, counts = _unpack(row["forms"], "u1"), counts[_unpack(row["places"], "<u4")]
                lengths = np.array(row["lengths"])
                begins = np.cumsum(lengths) - lengths
                words = np.log10(counts + 1.0)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "held_out": row["held_out"], "n_tokens": lengths.astype(np.int64),
                    "n_known": np.add.reduceat((counts > 0).astype(np.int64), begins), "train_tokens": np.full(len(lengths), train_tokens),
                    "base_score": np.add.reduceat(words - base, begins),
                    "score": np.add.reduceat(words - form_base[forms], begins) + model.log_likelihoods(forms, begins, lengths),
                })

    return run


def score_texts(documents: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Log10 probabilities of whole texts: `(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)`.

    Tokens are the words between ASCII white space, lower-cased (A to Z), and one end for each text.
    Texts whose crc32(doc_id) leaves 2 on division by 7 are held out and never learned from.
    `base_score` is that of smoothed word counts alone, `score` that of the hidden Markov model.
    A null or empty text has only its end. A row without doc_id is learned from. Other columns are ignored.
    """
    columns = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    parts = saved(columns.mapInArrow(_encode, _PARTS), "parts")
    asked = parts.agg(F.sum("n_words")).first()[0] or 0
    buckets = max(16, -(-asked // REQUESTS_PER_BUCKET))
    requests = parts.select("part", "words", "word_forms", "counts").mapInArrow(
        _requests(buckets), "bucket int, part long, words binary, word_forms binary, counts binary")
    answers = saved(requests.groupBy("bucket").applyInArrow(_answer, "bucket int, part long, totals binary"), "answers")
    by_form = np.zeros(2 * FORMS, np.int64)
    sums = answers.where("part is null").select("totals").mapInArrow(_add_forms, "place int, value long")
    for row in sums.groupBy("place").agg(F.sum("value").alias("value")).collect():
        by_form[row["place"]] = row["value"]
    model = train_states(parts, rounds)
    answered = answers.where("part is not null").groupBy("part").agg(F.collect_list(F.struct("bucket", "totals")).alias("answers"))
    return parts.drop("words", "word_forms", "counts").join(answered, "part").mapInArrow(
        _score(model, by_form[:FORMS], by_form[FORMS:]),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
