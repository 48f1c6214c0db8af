"""Quality scores from a sparse ensemble of rules over text statistics.

Shallow trees propose conditions such as "few distinct words and many capitals".
Lasso logistic regression keeps those that matter, and the kept rules become
one Spark column expression, which is the whole model.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonekit.llm.columns import arrow_column, keep_table
from zonekit.llm.labelled import held_out, share_of_ones, training_rows

THRESHOLD = 0.5
TREES, DEPTH = 12, 3
LASSO = 0.002
#: Rules with a smaller weight than this are left out.
MIN_WEIGHT = 1e-6
STATISTICS = (
    "log_words",
    "word_chars",
    "capitals",
    "digits",
    "symbols",
    "punctuation",
    "distinct_words",
    "echoed_words",
    "top_word",
    "line_words",
    "distinct_lines",
)
_KINDS = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "symbols": b"#*$%&|<>{}[]\\^~_=+@/",
    "punctuation": b".,;:!?'\"()-",
}

Condition = tuple[str, bool, float]  # statistic, whether it must lie above the bound, bound


def text_statistics(text: str | None) -> tuple[float, ...]:
    """The values of ``STATISTICS``; all but the first are shares or means."""
    raw = (text or "").encode()
    words = raw.split()
    if not words:
        return (0.0,) * len(STATISTICS)
    n, size = len(words), len(raw)
    kinds = [(size - len(raw.translate(None, chars))) / size for chars in _KINDS.values()]
    codes = np.fromiter(map(hash, words), np.int64, n)
    ordered = np.sort(codes)
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    most = int(np.diff(np.append(starts, n)).max())
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    return (
        float(np.log1p(n)),
        sum(map(len, words)) / n,
        *kinds,
        len(starts) / n,
        float((codes[1:] == codes[:-1]).sum()) / n,
        most / n,
        n / len(lines),
        len(set(lines)) / len(lines),
    )


def _statistics(texts: pa.Array) -> pa.Array:
    table = np.array([text_statistics(t.as_py()) for t in texts], float).reshape(-1, len(STATISTICS))
    return pa.StructArray.from_arrays([pa.array(column) for column in table.T], list(STATISTICS))


def quality_statistics(text: Column) -> Column:
    """Struct of ``STATISTICS`` for a text column; zeros for a text without words."""
    return arrow_column(_statistics, pa.struct([(name, pa.float64()) for name in STATISTICS]))(text)


def tree_paths(node, above: tuple[Condition, ...] = ()) -> Iterator[tuple[Condition, ...]]:
    """The conditions on the way to each node below the root of a fitted Spark tree."""
    if above:
        yield above
    if node.subtreeDepth():
        split = node.split()
        name, bound = STATISTICS[split.featureIndex()], split.threshold()
        yield from tree_paths(node.leftChild(), (*above, (name, False, bound)))
        yield from tree_paths(node.rightChild(), (*above, (name, True, bound)))


def rule_column(rule: tuple[Condition, ...]) -> Column:
    """1.0 where all conditions of a rule hold, else 0.0."""
    parts = [F.col(name) > bound if over else F.col(name) <= bound for name, over, bound in rule]
    return reduce(and_, parts).cast("double")


def fit_rules(rows: DataFrame) -> tuple[float, dict[tuple[Condition, ...], float]]:
    """Intercept and weighted rules for rows of ``label`` and ``STATISTICS``."""
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="onethird", seed=1)
    forest = forest.fit(VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(rows))
    rules = sorted({tuple(sorted(path)) for tree in forest._java_obj.trees() for path in tree_paths(tree.rootNode())})
    names = [f"rule_{i}" for i in range(len(rules))]
    table = rows.select("label", *(rule_column(rule).alias(name) for rule, name in zip(rules, names, strict=True)))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=LASSO, maxIter=60)
    model = lasso.fit(VectorAssembler(inputCols=names, outputCol="features").transform(table))
    weights = zip(rules, model.coefficients.toArray().tolist(), strict=True)
    return model.intercept, {rule: weight for rule, weight in weights if abs(weight) > MIN_WEIGHT}


def score_column(intercept: float, rules: dict[tuple[Condition, ...], float]) -> Column:
    """The fitted model as one column over ``STATISTICS``: a probability."""
    total = sum((rule_column(rule) * weight for rule, weight in rules.items()), F.lit(intercept))
    return 1 / (1 + F.exp(-total))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every row of ``docs``.

    Learns from ``labels.quality`` of documents that are not held out.  Null and
    empty texts are scored by statistics of zero.  If all usable labels are equal
    that label is every score; without labels scores are 0.
    """
    rows = training_rows(docs, labels, "quality").select("label", quality_statistics(F.col("text")).alias("s"))
    rows = keep_table(rows.select("label", "s.*"), "quality-training").coalesce(4)
    constant = share_of_ones(rows)
    score = F.lit(float(constant)) if constant is not None else score_column(*fit_rules(rows))
    described = docs.select("doc_id", quality_statistics(F.col("text")).alias("s")).select("doc_id", "s.*")
    return described.select("doc_id", held_out("doc_id").alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int")
    )
