"""The methods without Spark, against brute force or exact round trips on made-up text."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shoplens.llm import bpe, html_pages, language_model, near_duplicates, quality_classifier, quality_rules
from shoplens.llm.decontamination import BenchmarkWindows
from shoplens.llm.patterns import PatternSet


def test_pattern_search_finds_every_occurrence():
    rng = random.Random(1)
    for _ in range(60):
        patterns = list({bytes(rng.choices(b"ab c", k=rng.choice([1, 2, 9, 20, 40]))) for _ in range(12)})
        text = b"".join(rng.choice(patterns) + bytes(rng.choices(b"ab c", k=rng.randint(0, 300))) for _ in range(6))
        expected = {(i, n) for n, p in enumerate(patterns) for i in range(len(text)) if text.startswith(p, i)}
        found = PatternSet(patterns).search(text)
        assert len(found) == len(expected) and set(found) == expected


def test_benchmark_windows_count_words_once():
    passage = " ".join(f"w{n}" for n in range(12))
    windows = BenchmarkWindows([("7", passage), ("10", passage), ("3", "short one"), (None, None), ("4", "")])
    words, hits, items = windows.scan(pa.array([f"x {passage.upper()}! y", None, "", "a short, ONE", "shorts one"]))
    assert words.tolist() == [14, 0, 0, 3, 2]
    assert hits.tolist() == [12, 0, 0, 2, 0]
    assert items == [["10", "7"], [], [], ["3"], []]


@pytest.mark.parametrize("piece_chars", [1, 3, 20])
def test_joined_pieces_encode_like_the_whole_text(piece_chars):
    path = bpe.vocabulary_path()
    whole, encoder = Tokenizer.from_file(path), bpe.TextEncoder(bpe.BytePairVocabulary(path), piece_chars)
    rng = random.Random(piece_chars)
    # Deliberately awkward made-up pieces: contractions, runs of spaces, joined emoji, special tokens.
    parts = [" ", "  ", "\n", "'", "'s", "'re", "s", "re", " of", "12", "!!", "é", "👩‍👩‍👧", "中文", "<|endoftext|>", "<|end", "ab" * 9]
    texts = ["".join(rng.choices(rng.sample(parts, 5), k=rng.randint(0, 60))) for _ in range(1500)]
    encoded = encoder.encode(texts)
    assert encoded == [e.ids for e in whole.encode_batch(texts, add_special_tokens=False)]
    assert [encoder.decode(ids) for ids in encoded] == texts


def test_similar_groups_match_pairwise_comparison():
    rng = random.Random(5)
    base = [rng.choices("abcdefghij", k=200) for _ in range(3)]
    texts = [" ".join(w if rng.random() > change else "new%d" % rng.random().__hash__() for w in rng.choice(base))
             for change in [0.0, 0.01, 0.02, 0.04, 0.1] * 12]
    sets = near_duplicates.text_sets(pa.array(texts))
    root = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                same = len(np.intersect1d(a, b))
                if 100 * same >= 75 * (len(a) + len(b) - same):
                    root[i] = root[j] = min(root[i], root[j])
    assert near_duplicates.similar_groups(np.arange(len(sets)), sets, 75).tolist() == root


def test_a_text_that_extends_another_by_a_third_is_linked():
    rng = np.random.default_rng(3)
    for _ in range(15):
        longer = [np.unique(rng.integers(0, 1 << 63, 400).astype(np.uint64)) for _ in range(100)]
        sets = [s for whole in longer for s in (whole, np.sort(rng.permutation(whole)[:300]))]
        assert near_duplicates.similar_groups(np.arange(200), sets, 75).tolist() == [n - n % 2 for n in range(200)]


def test_page_blocks():
    page = """<html><body><nav><a href="/x">Menu</a></nav><article><h1>A &amp; B</h1><p><b>One
      <i>two</i><br>three<p>Four</p><script>var t = "</p>";</script></article><!-- <p>no</p> --><footer>&copy; me</footer>"""
    read = html_pages.read_page(page)
    texts = [(read.tag[element], text) for element, text, _ in read.blocks]
    assert texts == [("nav", "Menu"), ("h1", "A & B"), ("p", "One two three"), ("p", "Four"), ("footer", "© me")]


def test_jensen_shannon_distance():
    left, right = np.array([[0.5, 0.5, 0.0], [1.0, 0.0, 0.0]]), np.array([[0.5, 0.5, 0.0], [0.0, 0.0, 1.0]])
    assert quality_rules.jensen_shannon(left, right).tolist() == pytest.approx([0, 1])


def test_forward_recursion_sums_over_all_state_paths():
    model = language_model.HiddenMarkovModel.fresh()
    forms = np.array([3, 200, 7, 9, 255], np.uint8)
    paths = model.start * model.emit[:, forms[0]]
    for form in forms[1:4]:
        paths = np.array([sum(paths[i] * model.follow[i, j] for i in range(len(paths))) * model.emit[j, form] for j in range(len(paths))])
    found = model.log_likelihoods(forms, np.array([0, 4]), np.array([4, 1]))
    assert found[0] == pytest.approx(np.log10(paths.sum()))
    assert found[1] == pytest.approx(np.log10((model.start * model.emit[:, 255]).sum()))


def test_classifier_separates_marked_texts():
    rng = np.random.default_rng(2)
    rows = [(n % 2, np.array([n % 2, *rng.integers(2, 500, 5)]), np.full(6, 1 / 6)) for n in range(400)]
    odds, base = quality_classifier.fit(rows)
    right = [((shares @ odds[buckets] + base) > 0) == label for label, buckets, shares in rows]
    assert np.mean(right) > 0.95
