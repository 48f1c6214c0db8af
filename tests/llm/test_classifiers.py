"""Toxicity and quality scores on held-out labels."""

from __future__ import annotations

import random
import zlib

import pytest

from tests.llm.conftest import DDL, prose, row
from zonekit.llm.rule_classifier import score_quality
from zonekit.llm.toxicity import score_toxicity

LABELS = "doc_id long, quality int, toxic int"
#: Made-up insults.
INSULTS = ["grumbold", "snorfles", "twazzock"]


@pytest.fixture(scope="module")
def labelled(as_table):
    rng = random.Random(5)
    docs, labels = [], []
    for i in range(900):
        words = prose(1_000 + i, 120).split(" ")
        toxic, good = rng.random() < 0.3, rng.random() < 0.7
        if toxic:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), f"you {rng.choice(INSULTS)}!")
        text = " ".join(words) if good else " ".join(f"{w}#$%" for w in words)
        docs.append(row(i, text))
        labels.append((i, int(good), int(toxic)))
    docs += [row(9_001, None), row(9_002, ""), row(None, "text without an id"), docs[0]]
    return as_table(docs, DDL), as_table([*labels, (None, 1, 1), (5_000, None, None), labels[0]], LABELS), labels


@pytest.mark.parametrize("score, column, least", [(score_toxicity, 2, 0.95), (score_quality, 1, 0.97)])
def test_held_out_labels_are_predicted(labelled, score, column, least):
    docs, labels, known = labelled
    rows = score(docs, labels).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    found = {r.doc_id: r for r in rows}
    for doc_id, r in found.items():
        assert r.held_out == (doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 1)
    held = [k for k in known if found[k[0]].held_out]
    assert sum(found[k[0]].predicted == k[column] for k in held) >= least * len(held)
    assert found[9_001].score == found[9_002].score


@pytest.mark.parametrize("score", [score_toxicity, score_quality])
def test_labels_that_teach_nothing(labelled, no_docs, as_table, score):
    docs, labels, _ = labelled
    assert {r.score for r in score(docs, labels.limit(0)).collect()} == {0.0}
    assert {r.score for r in score(docs, as_table([(i, 1, 1) for i in range(9)], LABELS)).collect()} == {1.0}
    assert score(no_docs, labels).count() == 0
