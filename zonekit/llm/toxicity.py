"""Toxicity scores from gradient-boosted trees over a few dense features.

Abusive words are learned from labelled texts as word beginnings that occur
almost only in toxic ones, so compounds and inflected forms count in any
language.  Trees then weigh how dense those words are, how close they stand to
"you", and how a text uses capitals, exclamation marks and disguised letters.
Isotonic regression turns the trees' scores into probabilities.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonekit.llm.columns import arrow_column, keep_table
from zonekit.llm.labelled import held_out, share_of_ones, training_rows

THRESHOLD = 0.7
#: Lengths of the word beginnings that are counted.
STEM_CHARS = (4, 5, 6, 7)
#: A lexicon stem occurs in so many toxic texts at least, and in few others.
MIN_TOXIC_TEXTS = 5
MIN_TOXIC_SHARE = 0.8
MAX_STEMS = 5_000
#: Words between an abusive word and "you" that still make it personal.
NEAR_WORDS = 6
SECOND_PERSON = frozenset(
    "you your yours yourself du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre vos tú ti tus usted ustedes vosotros".split()
)
MARKS = ".,;:!?\"'()[]{}*"
DISGUISED = re.compile(r"[^\W\d_][@$*0135!]+[^\W\d_]")
FEATURES = ("stem_density", "stem_kinds", "personal_density", "capitals", "exclamations", "disguised")
TREES, DEPTH = 20, 3


def word_stems(text: str) -> set[str]:
    """The beginnings of all words, in lower case and without punctuation before them."""
    words = {w.lstrip(MARKS) for w in set(text.lower().split())}
    return {w[:n] for n in STEM_CHARS for w in words if len(w) >= n}


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts with each stem, toxic and all, counted within a part of the training rows."""
    toxic, every = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"].to_pylist(), strict=True):
            stems = word_stems(text.as_py())
            every.update(stems)
            if label:
                toxic.update(stems)
    stems = list(every)
    yield pa.RecordBatch.from_arrays(
        [pa.array(stems, pa.string()), pa.array([toxic[s] for s in stems], pa.int64()), pa.array([every[s] for s in stems], pa.int64())],
        ["stem", "toxic", "texts"],
    )


def learn_lexicon(rows: DataFrame) -> frozenset[str]:
    """Stems that mark toxic texts among training rows, the most frequent ``MAX_STEMS`` at most."""
    counts = rows.select("text", "label").mapInArrow(_count_stems, "stem string, toxic long, texts long")
    totals = counts.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
    telling = totals.where((F.col("toxic") >= MIN_TOXIC_TEXTS) & (F.col("toxic") >= MIN_TOXIC_SHARE * F.col("texts")))
    return frozenset(row.stem for row in telling.orderBy(F.desc("toxic"), "stem").limit(MAX_STEMS).collect())


def text_features(text: str | None, lexicon: frozenset[str]) -> tuple[float, ...]:
    """The values of ``FEATURES``; densities are for each hundred words."""
    text = text or ""
    words = text.lower().split()
    if not words:
        return (0.0,) * len(FEATURES)
    abusive = {w for w in set(words) if any((w.lstrip(MARKS) if w[0] in MARKS else w)[:n] in lexicon for n in STEM_CHARS)}
    personal = hits = 0
    if abusive:
        places = [i for i, w in enumerate(words) if w in abusive]
        hits = len(places)
        addressed = np.array([i for i, w in enumerate(words) if w.strip(MARKS) in SECOND_PERSON])
        if len(addressed):
            after = np.searchsorted(addressed, places)
            gaps = [np.abs(addressed[np.clip(after - d, 0, len(addressed) - 1)] - places) for d in (0, 1)]
            personal = int((np.minimum(*gaps) <= NEAR_WORDS).sum())
    raw = text.encode()
    capitals = len(raw) - len(raw.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    per_hundred = 100 / len(words)
    return (
        hits * per_hundred,
        float(len(abusive)),
        personal * per_hundred,
        capitals / len(raw),
        text.count("!") * per_hundred,
        len(DISGUISED.findall(text)) * per_hundred,
    )


def toxicity_features(text: Column, lexicon: frozenset[str]) -> Column:
    """Struct of ``FEATURES`` for a text column."""
    kind = pa.struct([(name, pa.float64()) for name in FEATURES])

    def of(texts: pa.Array) -> pa.Array:
        table = np.array([text_features(t.as_py(), lexicon) for t in texts], float).reshape(-1, len(FEATURES))
        return pa.StructArray.from_arrays([pa.array(column) for column in table.T], list(FEATURES))

    return arrow_column(of, kind)(text)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every row of ``docs``.

    Learns from ``labels.toxic`` of documents that are not held out.  Null and
    empty texts are scored like texts without any of the features.  If all usable
    labels are equal that label is every score; without labels scores are 0.
    """
    rows = keep_table(training_rows(docs, labels, "toxic"), "toxicity-training")
    constant = share_of_ones(rows)
    if constant is not None:
        scored = docs.select("doc_id", F.lit(float(constant)).alias("score"))
    else:
        lexicon = learn_lexicon(rows)
        assemble = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        prepared = rows.select("label", "calibrate", toxicity_features(F.col("text"), lexicon).alias("f"))
        prepared = keep_table(assemble.transform(prepared.select("label", "calibrate", "f.*")), "toxicity-features").coalesce(4)
        fitting = prepared.where("not calibrate")
        if share_of_ones(fitting) is not None:
            fitting = prepared
        trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1).fit(fitting)

        def raw_score(frame: DataFrame) -> DataFrame:
            return trees.transform(frame).withColumn("raw", vector_to_array("rawPrediction")[1])

        held = prepared.where("calibrate")
        calibration = raw_score(prepared if share_of_ones(held) is not None else held).select("label", "raw")
        isotonic = IsotonicRegression(featuresCol="raw", predictionCol="score").fit(calibration)
        described = docs.select("doc_id", toxicity_features(F.col("text"), lexicon).alias("f")).select("doc_id", "f.*")
        scored = isotonic.transform(raw_score(assemble.transform(described)))
    score = F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score"))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int")
    )
