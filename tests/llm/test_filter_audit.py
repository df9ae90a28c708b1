"""The filter audit against a plain replay of every order, on made-up documents."""

from __future__ import annotations

import re
from itertools import permutations

from shoplens.llm.filter_audit import FILTERS, filter_audit

LONG = " ".join(f"word{n}" for n in range(60))
DOCUMENTS = [
    (1, LONG, "web"), (2, LONG, "web"), (3, LONG + " #", "book"), (4, "same " * 80, "web"), (5, "SHOUT", None), (6, None, "web"), (7, "", "book"),
    (7, "", "book"), (8, LONG.upper() + "$", "web"), (9, "SHOUT", "web"), (None, LONG, "web"), (10, "a\x0bb c " * 40, "book"),
]
LABELS = [(1, 1, 0), (2, 1, 1), (4, 0, 1), (4, None, None), (8, 1, 1), (None, 1, 1), (99, 1, 1)]


def failures(number, text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    copies = [n if n is not None else 1 << 63 for n, other, _ in DOCUMENTS if (other or "") == text]
    tests = [len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
             re.search(r"[#$%&*|]", text), min(copies) < (number if number is not None else 1 << 63)]
    return {letter for letter, fails in zip(FILTERS, tests, strict=True) if fails}


def replayed():
    results = {}
    labels = {n: (q, t) for n, q, t in LABELS if n is not None and q is not None}
    for part in {source or "" for _, _, source in DOCUMENTS}:
        docs = [(failures(n, text or ""), *labels.get(n, (0, 0))) for n, text, source in DOCUMENTS if (source or "") == part]
        removals = dict.fromkeys(FILTERS, 0)
        for order in map("".join, permutations(FILTERS)):
            left = docs
            for step, letter in enumerate(order, 1):
                out = [doc for doc in left if letter in doc[0]]
                redundant = sum(letter in doc[0] for doc in docs) - len(out)
                left = [doc for doc in left if letter not in doc[0]]
                removals[letter] += len(out)
                results[part, order, step] = [len(left), len(out), redundant, sum(doc[0] == {letter} for doc in docs),
                                              sum(doc[1] == 1 for doc in out), sum(doc[2] == 1 for doc in out)]
        for (name, order, step), counts in results.items():
            if name == part:
                counts.append(removals[order[step - 1]])
    return results


def test_all_orders(spark):
    documents = spark.createDataFrame([(*row, 0, "x") for row in DOCUMENTS], "doc_id long, text string, source string, fails int, part string")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    rows = filter_audit(documents, labels).collect()
    assert {(row.part, row.filter_order, row.step): list(row[3:]) for row in rows} == replayed()
    assert len(rows) == 3 * 600
    assert filter_audit(documents.limit(0), labels).count() == 0
