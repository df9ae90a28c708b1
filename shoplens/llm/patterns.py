"""Wu-Manber search for many byte strings at once, stepping through many places of a text side by side.

The last bytes of the current window select a shift: how far the search may jump because no pattern
has that block any nearer to its end. A shift of zero selects the bucket of patterns whose prefix
ends in the block, and a direct comparison confirms each occurrence. Patterns are searched in
classes of similar length, since the shortest one of a class bounds its jumps.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np

from shoplens.llm.words import mix

BLOCK = 8
TABLE_BITS = 20
LANE = 512


def _blocks(data: np.ndarray, size: int) -> np.ndarray:
    """At each place the `size` bytes that end there as one number; `data` starts with 8 spare bytes."""
    whole = np.ndarray(shape=(len(data) - 7,), dtype="<u8", buffer=data, strides=(1,))
    return whole if size == BLOCK else whole >> np.uint64(64 - 8 * size)


def _slot(blocks: np.ndarray) -> np.ndarray:
    return (mix(blocks) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


class _LengthClass:
    def __init__(self, patterns: list[bytes], numbers: list[int]):
        self.reach = min(map(len, patterns))
        self.block = min(BLOCK, self.reach)
        heads = np.zeros((len(patterns), 8 + self.reach), np.uint8)
        heads[:, 8:] = np.frombuffer(b"".join(p[: self.reach] for p in patterns), np.uint8).reshape(len(patterns), -1)
        self.shift = np.full(1 << TABLE_BITS, self.reach - self.block + 1, np.int32)
        self.buckets: dict[int, list[tuple[int, bytes]]] = defaultdict(list)
        for head, pattern, number in zip(heads, patterns, numbers, strict=True):
            ends = _blocks(head, self.block)[self.block :]
            np.minimum.at(self.shift, _slot(ends), np.arange(len(ends) - 1, -1, -1, dtype=np.int32))
            self.buckets[int(ends[-1])].append((number, pattern))

    def search(self, padded: np.ndarray, text: bytes) -> Iterator[tuple[int, int]]:
        blocks = _blocks(padded, self.block)
        last = len(text) - self.reach
        if last < 0:
            return
        begin = np.arange(0, last + 1, LANE)
        stop = np.minimum(begin + LANE, last + 1)
        while len(begin):
            block = blocks[begin + self.reach]
            shift = self.shift[_slot(block)]
            for place, key in zip(begin[shift == 0].tolist(), block[shift == 0].tolist(), strict=True):
                for number, pattern in self.buckets.get(key, ()):
                    if text.startswith(pattern, place):
                        yield place, number
            begin = begin + np.maximum(shift, 1)
            going = begin < stop
            begin, stop = begin[going], stop[going]


class PatternSet:
    """Finds every occurrence of each of the given byte strings, overlapping ones included."""

    def __init__(self, patterns: Iterable[bytes]):
        classes: dict[int, tuple[list[bytes], list[int]]] = defaultdict(lambda: ([], []))
        for number, pattern in enumerate(patterns):
            members, numbers = classes[len(pattern).bit_length()]
            members.append(pattern)
            numbers.append(number)
        self._classes = [_LengthClass(*classes[size]) for size in sorted(classes) if size]

    def search(self, text: bytes) -> list[tuple[int, int]]:
        """`(place, number of the pattern)` for each occurrence."""
        padded = np.frombuffer(bytes(8) + text, np.uint8)
        return [found for group in self._classes for found in group.search(padded, text)]
