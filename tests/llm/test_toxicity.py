"""Toxicity on made-up texts: misspelled terms, quoted terms, and the automaton against plain edit distances."""

from __future__ import annotations

import random

from shoplens.llm.toxicity import _letter_tables, build_automaton, find_matches, toxicity_scores, train

TERMS = ["grumbold", "snorkish", "vile", "éclatron"]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_accepts_words_within_one_edit():
    chance = random.Random(3)
    words = list(TERMS)
    for _ in range(3000):
        word = list(chance.choice(TERMS))
        for _ in range(chance.randint(0, 2)):
            place = chance.randrange(len(word))
            word[place : place + chance.randint(0, 1)] = chance.choice(["", "a", "o", "é", "7", "sn"])
        words.append("".join(word) or "x")
    automaton = build_automaton(TERMS)
    found = find_matches(automaton, _letter_tables(automaton), words)
    expected = [n for n, word in enumerate(words) if any(edits(word, term) <= (len(term) >= 5) for term in TERMS)]
    assert found.text.tolist() == expected
    assert find_matches(automaton, _letter_tables(automaton), [None, ""]).text.tolist() == []


def test_scores(spark):
    # Invented insults in made-up sentences.
    chance = random.Random(4)
    plain = [f"{a}{b}" for a in ("ba", "ke", "li", "mo") for b in ("ron", "tas", "vel", "dim", "pol")]

    def text(*terms):
        words = [chance.choice(plain) for _ in range(40)]
        for term in terms:
            words.insert(chance.randrange(1, 40), term)
        return " ".join(words)

    rows = [(n, text(*chance.sample(TERMS, 2)), 1) for n in range(150)] + [(n, text(), 0) for n in range(150, 600)]
    documents = spark.createDataFrame([(n, t, "x") for n, t, _ in rows], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(n, label) for n, _, label in rows] + [(0, 1), (None, 1), (7000, None)], "doc_id long, toxic int")
    model = train(documents, labels)
    scores = {row.doc_id: row.predicted for row in toxicity_scores(documents, model).collect()}
    assert all(scores[n] == label for n, _, label in rows)

    odd = [(1, text("grumbld", "SNORK*SH!")), (2, text()), (3, None), (4, ""), (4, ""), (None, text("snorkish", "vile")), (5, "grumbold " * 50_000),
           (6, 'He wrote "you snorkish grumbold" in his letter, and ' + text())]
    found = toxicity_scores(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()
    assert sorted((row.doc_id or 0, row.predicted) for row in found) == [(0, 1), (1, 1), (2, 0), (3, 0), (4, 0), (4, 0), (5, 1), (6, 0)]
    assert toxicity_scores(documents.limit(0), model).count() == 0


def test_without_examples_nothing_is_toxic(spark):
    documents = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    model = train(documents, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [tuple(row) for row in toxicity_scores(documents, model).collect()] == [(1, 0.0, 0)]
