"""Repeated lines and near-duplicate documents against brute force."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.conftest import DDL, prose, row
from zonekit.llm import near_dedup
from zonekit.operators.components import connected_components
from zonekit.llm.line_dedup import drop_repeated_lines

SPACE = "\x20\x09\x0a\x0b\x0c\x0d"


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def kept_lines(docs: list[tuple[int | None, str | None]]) -> list[tuple]:
    owners = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            owners[lower(line.strip(SPACE))].add(doc_id)
    found = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        keys = [lower(line.strip(SPACE)) for line in lines]
        kept = [line for line, key in zip(lines, keys, strict=True) if len(key) < 10 or min(owners[key]) == doc_id]
        found.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(found)


@pytest.fixture(scope="module")
def common_line(as_table):
    """One line in every document, so that its run fills several ranges, and lines shared by some."""
    rng = random.Random(4)
    texts = ["\n".join(["This line is in every document"] * rng.randint(1, 3) + [f"shared line {rng.randint(0, 40)}" for _ in range(5)]) for _ in range(600)]
    return as_table([row(i, text) for i, text in enumerate(texts)], DDL)


@pytest.mark.parametrize("table", ["odd_docs", "common_line", "no_docs"])
def test_lines_stay_in_their_first_document(request, table):
    docs = request.getfixturevalue(table)
    found = drop_repeated_lines(docs)
    assert set(docs.columns) < set(found.columns)
    rows = sorted((r.doc_id, r.n_lines, r.n_dropped, r.kept_text) for r in found.collect())
    assert rows == kept_lines([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()])


def shingle_set(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(docs: dict[int, str | None]) -> dict[int, int]:
    sets = {i: shingle_set(text) for i, text in docs.items()}
    root = {i: i for i in docs}
    changed = True
    while changed:
        changed = False
        for a in docs:
            for b in docs:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 85 * len(sets[a] | sets[b]) and root[a] > root[b]:
                    root[a], changed = root[b], True
    return root


@pytest.fixture(scope="module")
def chained_copies(as_table):
    """Chains of copies, each a few words away from the last, that link only through their neighbours."""
    rows, rng = [], random.Random(8)
    for group in range(12):
        words = prose(100 + group, 240).split()
        for _ in range(9):
            rows.append(" ".join(words))
            for _ in range(3):
                words[rng.randrange(len(words))] = f"changed{rng.randrange(10**6)}"
    rng.shuffle(rows)
    return as_table([row(i, text) for i, text in enumerate(rows)], DDL)


@pytest.mark.parametrize("crowded, block", [(50, 1_500), (3, 4)])
@pytest.mark.parametrize("table", ["odd_docs", "chained_copies", "no_docs"])
def test_groups_of_near_copies(request, monkeypatch, table, crowded, block):
    monkeypatch.setattr(near_dedup, "CROWDED", crowded)
    monkeypatch.setattr(near_dedup, "BLOCK_DOCS", block)
    docs = request.getfixturevalue(table)
    texts = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    wanted = components(texts)
    rows = near_dedup.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in rows} == {
        (i, len(shingle_set(text)), wanted[i], wanted[i] == i) for i, text in texts.items()
    }


def test_the_corpus_keeps_one_of_a_pair_above_80_percent(spark, as_table):
    words = [f"word{i}" for i in range(404)]
    changed = [f"new{i}" if i % 100 == 50 and i < 400 else word for i, word in enumerate(words)]  # 380 of 420 shingles: 90 %
    further = [f"new{i}" if i % 50 == 25 and i < 400 else word for i, word in enumerate(words)]  # 360 of 440: 81.8 %
    other = [f"{word}x" for word in words]
    docs = as_table([row(1, " ".join(words)), row(2, " ".join(further)), row(3, " ".join(other))], DDL)
    assert {r.doc_id for r in near_dedup.one_of_each(docs).collect()} == {1, 2, 3}
    assert {r.doc_id for r in corpus_pipeline.near_deduplication(spark, docs, "").collect()} == {1, 3}
    near = as_table([row(1, " ".join(words)), row(2, " ".join(changed))], DDL)
    assert {r.doc_id for r in near_dedup.one_of_each(near).collect()} == {1}


def test_one_of_each_keeps_all_columns(odd_docs):
    kept = near_dedup.one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    assert 11 not in {r.doc_id for r in kept.collect()}  # document 10 with one more word


def test_links_of_a_long_path(spark):
    order = np.random.default_rng(3).permutation(400).tolist()
    links = spark.createDataFrame([(a, b) for a, b in zip(order, order[1:]) if a != 200 and b != 200], "a long, b long")
    roots = {r.node: r.root for r in connected_components(links).collect()}
    cut = order.index(200)
    for part in (order[:cut], order[cut + 1 :]):
        assert {roots.get(node, node) for node in part} <= {min(part, default=None)}
