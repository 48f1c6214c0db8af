"""The corpus pipeline on a small table with names that its stages use themselves."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.conftest import DDL, prose, row


def test_every_stage_keeps_the_columns(as_table, spark):
    texts = [prose(50 + i, 300) for i in range(40)]
    texts[7] = texts[3] + " End."
    rows = [row(i, text) for i, text in enumerate(texts)] + [row(90, None), row(91, "short"), row(92, "na " * 300)]
    docs = as_table(rows, DDL)
    counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.dtypes == docs.dtypes
        docs = as_table(kept.collect(), kept.schema)
        assert {(r.version, r._doc, r.weight) for r in docs.collect()} == {("v1", 7, 0.5)}
        counts.append(docs.count())
    assert counts[:2] == [40, 40] and counts[2] <= 40 and 0 < counts[3] <= counts[2]
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    assert len(encoded) == counts[3] and all(r.n_tokens == len(r.token_ids) > 0 for r in encoded)
    assert all(r.same_again for r in encoded)
