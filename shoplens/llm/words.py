"""Whole texts as arrays: words, their 64-bit hashes and word shingles, for many documents at once.

Arrow hands a column of texts over as one buffer of UTF-8 bytes with offsets. The functions here
work on that buffer directly, so the cost per document is small and no text is ever cut: a part
always holds whole documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PART_BYTES = 1 << 20
"""Bytes of text handled together; a longer text is a part of its own."""

_BASE = 0x9E3779B97F4A7C15
_SHINGLE_WEIGHTS = (0x8CB92BA72F3D8DD7, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x589965CC75374CC3)

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def text_parts(batches: Iterator[pa.RecordBatch], column: str, part_bytes: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts batches between rows so that each part holds about `part_bytes` of text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + part_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offsets between them; a null text has no bytes."""
    filled = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(filled.buffers()[1], dtype=np.int64)[filled.offset : filled.offset + len(filled) + 1]
    data = filled.buffers()[2]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that any of their bits may serve as a hash."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < size:
        for name, factor in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, factor, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes in each span: equal bytes, equal hash, wherever they stand."""
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of the documents of one part: `doc` is the row in the part, `first` where each row's words begin."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    first: np.ndarray
    count: np.ndarray

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.start, self.end)


def split_words(texts: pa.Array, lower: bool = True) -> Words:
    """Splits texts at the ASCII white space characters; `lower` lower-cases A to Z first."""
    data, offsets = utf8_buffer(texts)
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~SPACE[data]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    begins[edges] = inside[1:-1][edges]
    stops[edges - 1] = inside[1:-1][edges - 1]
    start = np.flatnonzero(begins)
    end = np.flatnonzero(stops) + 1
    doc = np.searchsorted(offsets, start, side="right") - 1
    count = np.bincount(doc, minlength=len(texts)).astype(np.int64)
    first = np.concatenate([[0], np.cumsum(count)]).astype(np.int64)
    return Words(data, offsets, start, end, doc, first, count)


def shingles(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every `size`-word sequence and where each row's sequences begin.

    A text of fewer words, but not none, has its whole word sequence as its only shingle.
    """
    hashes = words.hashes()
    total = len(hashes)
    left = words.first[words.doc + 1] - np.arange(total)
    combined = np.zeros(total, dtype=np.uint64)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    for step in range(size):
        combined += np.where(left > step, padded[step : step + total], np.uint64(step)) * np.uint64(_SHINGLE_WEIGHTS[step])
    kept = left >= size
    short = np.flatnonzero((words.count > 0) & (words.count < size))
    kept[words.first[short]] = True
    count = np.where(words.count >= size, words.count - size + 1, np.minimum(words.count, 1))
    return mix(combined[kept]), np.concatenate([[0], np.cumsum(count)]).astype(np.int64)
