"""Raked weights meet their targets, and documents are sampled accordingly."""

from __future__ import annotations

import numpy as np
import pytest

from zonekit.llm.mixing import MARGINS, TEMPERATURE, describe_documents, mix

DDL = "doc_id long, text string, source string, lang string, topic string, n_tokens long, _source int"


@pytest.fixture(scope="module")
def corpus(as_table):
    rng = np.random.default_rng(4)
    rows = []
    for i in range(6_000):
        source, lang, topic = (["abc"[k] for k in rng.choice(3, 3, p=[0.7, 0.2, 0.1])])
        rows.append((i, f"text {i}", source, lang if i % 50 else None, topic, int(rng.integers(0, 300)), 1))
    return as_table(rows, DDL)


def test_margins_are_met(corpus):
    rows = mix(corpus).toPandas().fillna({"lang": "unknown"})
    rows["expected"] = rows.n_tokens * rows.probability
    for margin in MARGINS:
        natural = rows.groupby(margin).n_tokens.sum() ** TEMPERATURE
        share = rows.groupby(margin).expected.sum() / rows.expected.sum()
        assert np.allclose(share, natural / natural.sum(), atol=2e-3)
        sampled = rows[rows.sampled].groupby(margin).n_tokens.sum() / rows[rows.sampled].n_tokens.sum()
        assert np.allclose(sampled, share, atol=0.04)
    assert rows.probability.max() == 1
    assert not rows[rows.n_tokens == 0].sampled.any()


def test_given_targets(spark, corpus):
    def shares(**values):
        return spark.createDataFrame(list(values.items()), "value string, target double")

    targets = {m: shares(a=0.5, b=0.5).withColumnRenamed("value", m) for m in MARGINS}
    rows = mix(corpus, targets).toPandas()
    assert set(rows[rows.sampled].source) == {"a", "b"}
    kept = rows[rows.probability > 0]
    assert abs((kept.n_tokens * kept.probability)[kept.source == "a"].sum() / (kept.n_tokens * kept.probability).sum() - 0.5) < 2e-3


def test_a_rare_source_does_not_shrink_the_sample(as_table):
    rows = [(i, f"text {i}", "hot", "en", "t", 10_000, 1) for i in range(2_000)] + [(9_999, "stray", "rare", "en", "t", 10, 1)]
    mixed = mix(as_table(rows, DDL), share=0.5).toPandas()
    assert abs((mixed.n_tokens * mixed.probability).sum() / mixed.n_tokens.sum() - 0.5) < 1e-6
    assert abs(mixed.sampled.mean() - 0.5) < 0.05
    rare = mixed[mixed.source == "rare"].iloc[0]
    assert rare.probability == 1 and rare.sampled and list(rare.missed) == ["source"]
    assert not mixed[mixed.source == "hot"].missed.map(len).any()


def test_topics_and_odd_documents(odd_docs, no_docs):
    rows = {r.doc_id: r for r in mix(describe_documents(odd_docs)).collect()}
    assert rows[1].n_tokens == rows[2].n_tokens == 0 and rows[1].topic == "0"
    assert rows[5].n_tokens == 4 and len({r.topic for r in rows.values()}) > 1
    assert mix(describe_documents(no_docs)).count() == 0
