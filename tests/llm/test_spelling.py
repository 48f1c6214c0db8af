"""Spelling variants against a plain comparison of all words."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from zonekit.llm import spelling


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(words, shortest, fewest, dominance):
    n = {w: k for w, k in Counter(w for w in words if w).items() if len(w) >= shortest and k >= fewest}
    rows = {}
    for word in n:
        near = [v for v in n if one_apart(word, v)]
        best = min(near, key=lambda v: (-n[v], v), default=None)
        rows[word] = [best if best and n[best] >= dominance * n[word] else None, len(near)]
    out = set()
    for word, (form, near) in rows.items():
        root = word
        while rows[root][0]:
            root = rows[root][0]
        out.add((word, form, root, n[word], near, n.get(form)))
    return out


def test_variants_equal_a_plain_comparison(as_table):
    rng = random.Random(3)
    bases = ["".join(rng.choices("abcé", k=rng.randint(2, 9))) for _ in range(150)] + ["abababab", "aaaaaaa", "aaaaaaaa"]
    words = [None, "", "a", "ab", "b"]
    for base in bases:
        words += [base] * rng.choice((1, 3, 9, 30, 100))
        for _ in range(4):
            at = rng.randrange(len(base))
            words += [base[:at] + rng.choice(("", "a", "é", base[at] * 2)) + base[at + 1 :]] * rng.choice((1, 2, 6))
    found = spelling.spelling_variants(as_table([(w,) for w in words], "word string"), 2, 2, 3)
    assert {tuple(r) for r in found.collect()} == expected(words, 2, 2, 3)


def test_pairs_of_dense_words(as_table):
    rng = random.Random(5)
    words = sorted({"".join(rng.choices("ab", k=rng.randint(6, 8))) for _ in range(300)})
    found = spelling.near_words(as_table([(w, 1) for w in words], "word string, n long")).collect()
    assert sorted((r.word, r.near) for r in found) == [(a, b) for a in words for b in words if one_apart(a, b)]


@pytest.mark.parametrize("text, words", [(None, []), ("", []), ("12 ÀB-Éa Ōx", ["Àb", "Éa", "x"])])
def test_words_of_texts(as_table, text, words):
    docs = as_table([(1, text, 2)], "doc_id long, text string, word int")
    assert [r.word for r in spelling.words_of(docs).collect()] == words


def test_short_words_beside_a_long_one():
    index = spelling.WordIndex(["abcdefghijklmnopqrst", "abc", "abd"])
    pairs = index.one_error(np.arange(3), index.lengths // 2)
    assert [pair.tolist() for pair in pairs] == [[], []]
    assert [pair.tolist() for pair in index.one_error(np.arange(3), np.zeros(3, int))] == [[1, 2], [2, 1]]


def test_long_words_and_no_words(as_table):
    long = "ab" * 3_000
    words = as_table([(long,)] * 5 + [(long[1:],)], "word string")
    found = {(len(r.word), r.form and len(r.form), r.n_near) for r in spelling.spelling_variants(words, 6, 1).collect()}
    assert found == {(6_000, None, 1), (5_999, 6_000, 1)}
    assert spelling.spelling_variants(words.where("word IS NULL")).collect() == []
