"""Byte-level BPE encoding and decoding of whole texts, long ones by tree concatenation.

A long text is halved until its pieces are short. The pieces are encoded in parallel, and each two
neighbours are then joined: the tokens around the cut are encoded again as one window, which grows
until it begins and ends with tokens that the two sides have as well. From there on the sides are
what one pass over the whole text would give, so the result is exact and no step takes long.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.words import text_parts

PIECE_CHARS = 4096
WINDOW_TOKENS = 8
AGREE_TOKENS = 2
THREADS = 2

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How byte-level BPE vocabularies of this kind cut a text before merging."""


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in the vocabulary file: printable ones for themselves, the rest from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


class BytePairVocabulary:
    """The tokens of a `tokenizers` JSON file of byte-level BPE, whose ids follow the order of merges."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        letters = _byte_letters()
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.ranks = {
            bytes(letters[c] for c in token): number
            for token, number in content["model"]["vocab"].items() if token not in self.special
        }


class TextEncoder:
    """Encodes and decodes texts with one vocabulary; made once in each task."""

    def __init__(self, vocabulary: BytePairVocabulary, piece_chars: int = PIECE_CHARS, threads: int = THREADS):
        self._bpe = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=vocabulary.ranks, special_tokens=vocabulary.special)
        self._special = vocabulary.special
        self._cut = regex.compile("(%s)" % "|".join(map(regex.escape, vocabulary.special))) if vocabulary.special else None
        self._piece_chars = piece_chars
        self._threads = threads

    def _pieces(self, text: str) -> list[str]:
        """The text halved again and again, in order; always a power of two pieces."""
        pieces = [text]
        while len(pieces[0]) > self._piece_chars:
            pieces = [half for p in pieces for half in (p[: (len(p) + 1) // 2], p[(len(p) + 1) // 2 :])]
        return pieces

    def _bytes(self, token: int) -> bytes:
        return self._bpe.decode_single_token_bytes(token)

    def _join(self, left: list[int], right: list[int]) -> list[int]:
        if not left or not right:
            return left + right
        reach = WINDOW_TOKENS
        while True:
            start, stop = max(0, len(left) - reach), min(len(right), reach)
            while start and self._bytes(left[start])[0] & 0xC0 == 0x80:
                start -= 1
            while stop < len(right) and self._bytes(right[stop])[0] & 0xC0 == 0x80:
                stop += 1
            window = self._bpe.encode_ordinary(self._bpe.decode_bytes(left[start:] + right[:stop]).decode())
            same_start = start == 0 or window[:AGREE_TOKENS] == left[start : start + AGREE_TOKENS]
            same_stop = stop == len(right) or window[-AGREE_TOKENS:] == right[max(0, stop - AGREE_TOKENS) : stop]
            if same_start and same_stop:
                return left[:start] + window + right[stop:]
            reach *= 2

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Token ids of each text; the strings of special tokens become those tokens."""
        plan, pieces = [], []
        for text in texts:
            parts = self._cut.split(text) if self._cut else [text]
            cut = [self._special[p] if odd % 2 else self._pieces(p) for odd, p in enumerate(parts)]
            plan.append([c if isinstance(c, int) else len(c) for c in cut])
            pieces += [p for c in cut if not isinstance(c, int) for p in c]
        with ThreadPoolExecutor(self._threads) as pool:
            share = max(1, len(pieces) // (8 * self._threads))
            groups = [pieces[i : i + share] for i in range(0, len(pieces), share)]
            encoded = iter([ids for group in pool.map(lambda g: [self._bpe.encode_ordinary(p) for p in g], groups) for ids in group])
        result = []
        for steps in plan:
            ids: list[int] = []
            for odd, step in enumerate(steps):
                if odd % 2:
                    ids.append(step)
                    continue
                level = [next(encoded) for _ in range(step)]
                while len(level) > 1:
                    level = [self._join(*level[i : i + 2]) for i in range(0, len(level), 2)]
                ids += level[0]
            result.append(ids)
        return result

    def decode(self, ids: list[int]) -> str:
        return self._bpe.decode_bytes(ids).decode("utf-8", errors="replace")


def vocabulary_path(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The vocabulary file in `folder`, by default the one that the variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _encoded(encoder: TextEncoder, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_parts(batches, "text"):
        ids = encoder.encode([text or "" for text in part.column("text").to_pylist()])
        packed = pa.array([np.array(i, "<u4").tobytes() for i in ids], pa.binary())
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), packed], names=["doc_id", "tokens"])


def _decoded(encoder: TextEncoder, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_parts(batches, "tokens"):
        texts = [encoder.decode(np.frombuffer(packed or b"", "<u4").tolist()) for packed in part.column("tokens").to_pylist()]
        yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=["doc_id", "tokens", "text"])


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def encode_texts(documents: DataFrame, path: str) -> DataFrame:
    """`(doc_id, tokens)`: the token ids of each whole text as little-endian unsigned 32-bit integers.

    The ids equal those of one pass over the text with the vocabulary at `path`. A null or empty
    text has no tokens. Other columns are ignored.
    """
    vocabulary = BytePairVocabulary(path)
    return _texts(documents).mapInArrow(lambda batches: _encoded(TextEncoder(vocabulary), batches), "doc_id long, tokens binary")


def decode_tokens(encoded: DataFrame, path: str) -> DataFrame:
    """`(doc_id, tokens, text)`: the text that the tokens stand for, special tokens included."""
    vocabulary = BytePairVocabulary(path)
    return encoded.select("doc_id", "tokens").mapInArrow(
        lambda batches: _decoded(TextEncoder(vocabulary), batches), "doc_id long, tokens binary, text string")


def encode_and_decode(documents: DataFrame, path: str) -> DataFrame:
    """`decode_tokens` of `encode_texts` in one pass, so that a task holds the vocabulary once."""
    vocabulary = BytePairVocabulary(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(vocabulary)
        return _decoded(encoder, _encoded(encoder, batches))

    return _texts(documents).mapInArrow(run, "doc_id long, tokens binary, text string")
