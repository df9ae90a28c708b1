"""Spelling variants against a comparison of all words, on made-up vocabularies."""

from __future__ import annotations

import random

from shoplens.llm.spelling import document_words, near_words, spelling_variants


def one_letter_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:n] + b[n + 1 :] == a for n in range(len(b)))


def test_near_words_equal_all_comparisons(spark):
    chance = random.Random(5)
    words = {"".join(chance.choice("abé") for _ in range(chance.randint(5, 7))) for _ in range(400)}
    words |= {"z" * 3000, "z" * 3001, "z" * 1500 + "a" + "z" * 1500}
    frame = spark.createDataFrame([(word, 2) for word in words], "word string, n long")
    found = [(row.word, row.near) for row in near_words(frame).collect()]
    assert len(found) == len(set(found))
    assert set(found) == {(a, b) for a in words for b in words if one_letter_apart(a, b)}


def test_forms_lead_to_the_usual_spelling(spark):
    # Misspelled on purpose.
    counts = {"separate": 300, "seperate": 20, "seperat": 2, "separated": 300, "unrelated": 5, "hapaxes": 1, "short": 50}
    texts = [(n, f"{word.upper()}, {word}!") for n, (word, times) in enumerate(counts.items()) for _ in range(times // 2)]
    documents = spark.createDataFrame([*texts, (90, None), (91, ""), (None, "hapaxes")], "doc_id long, text string")
    rows = {row.word: tuple(row)[1:] for row in spelling_variants(document_words(documents)).collect()}
    assert rows == {
        "separate": (300, 2, None, None, "separate"), "separated": (300, 1, None, None, "separated"),
        "seperate": (20, 2, "separate", 300, "separate"), "seperat": (2, 1, "seperate", 20, "separate"), "unrelated": (4, 0, None, None, "unrelated"),
    }
    assert spelling_variants(document_words(documents.limit(0))).count() == 0
