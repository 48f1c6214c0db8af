"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from tests.llm.conftest import VOCABULARY
from zonekit.llm import lexical_search


def terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(lexical_search.TERM, lowered)


def expected(docs, items, best):
    """All scores by the formula, without an index."""
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    counted = [(doc_id, found) for doc_id, found in counted if found]
    total = sum(found.total() for _, found in counted)
    out = set()
    for item_id, text in items:
        scores = []
        for doc_id, found in counted:
            m = 25 + 75 * found.total() * len(counted) // total
            score = 0
            for term in terms(text):
                df = sum(term in other for _, other in counted)
                w = math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * df + 1)))
                score += w * (1_000_000_000 * found[term] // (1_000 * found[term] + 8 * m))
            if score > 0:
                scores.append((-score, doc_id))
        out |= {(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:best], 1)}
    return out


def test_ranks_equal_scoring_everything(spark, as_table, monkeypatch):
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", 7)
    rng = random.Random(2)
    words = [VOCABULARY[int(rng.paretovariate(0.6)) % 300] for _ in range(4_000)]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice((3, 30, 200)))).capitalize()) for i in range(300)]
    docs += [(i + 300, text) for i, text in docs[:40]] + [(900, None), (901, ""), (902, ".,!"), (903, "ÉA éA ４２ Éa")]
    items = [(i, " ".join(rng.choices(words, k=rng.choice((1, 5, 40))))) for i in range(20)] + [(50, "éA 42"), (51, None), (52, "zzzzz")]
    tables = as_table(docs, "doc_id long, text string"), as_table([*items, items[0]], "item_id int, text string")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    try:
        found = {tuple(r) for r in lexical_search.search(*tables).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == expected(docs, [i for i in items if i[1]], 10)


def test_reading_ends_before_the_lists_do():
    numbers = np.arange(100_000)
    falling = np.concatenate([np.full(12, 900.0), np.linspace(5, 1, 99_988)])
    read = []

    class Counted(np.ndarray):
        def __getitem__(self, key):
            if isinstance(key, slice):
                read.append(key.stop)
            return super().__getitem__(key)

    found, scores = lexical_search.resolve_best([(numbers.view(Counted), falling)], len(numbers), 10, 1.0)
    assert found.tolist() == list(range(12)) and set(scores) == {900.0}
    assert max(read) < 1_000


def test_odd_documents_and_empty_tables(as_table, odd_docs, no_docs):
    items = as_table([(None, "four WORDS here", 1), (1, "line", 2)], "item_id long, text string, doc_id int")
    found = lexical_search.search(odd_docs, items).collect()
    assert {r.doc_id for r in found if r.item_id is None} == {5}
    assert sorted(r["rank"] for r in found if r.item_id == 1) == [1, 2, 3]
    assert lexical_search.search(no_docs, items).collect() == []
    assert lexical_search.search(odd_docs, items.where("item_id = 7")).collect() == []
