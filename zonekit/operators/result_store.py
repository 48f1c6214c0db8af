"""The result store: answers kept for reuse while they are fresh.

A store row holds a question (``query_type, box_a, box_b, confidence_min,
bins``), its JSON ``response`` (without status) and the interval
``[computed_at, expires_at)`` in which it may be reused, under a
``namespace`` that names the data version: a new namespace acts as a flush.
Reuse is an ordinary join on the question with NULL equal to NULL; nothing
is looked up row by row.
"""

from __future__ import annotations

import datetime as dt
import json
import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonekit.operators.answering import answer_questions
from zonekit.operators.requests import QUERY_TYPES, QUESTION, distinct_requests, question_match
from zonekit.session import materialize

DEFAULT_NAMESPACE = "ns-main"
DEFAULT_TTL_SECONDS = 3600
STORE_COLUMNS = ("namespace", *QUESTION, "response", "computed_at", "expires_at")


def _ts(as_of: dt.datetime | str | Column) -> Column:
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, str):
        return F.lit(as_of).cast("timestamp")
    return F.lit(as_of)


def fresh_rows(store: DataFrame, as_of, namespace: str | None = None) -> DataFrame:
    """Stored rows valid at ``as_of`` (``computed_at <= as_of < expires_at``)."""
    t = _ts(as_of)
    rows = store.where((F.col("computed_at") <= t) & (t < F.col("expires_at")))
    if namespace is not None:
        rows = rows.where(F.col("namespace") == namespace)
    return rows


def newest_fresh(store: DataFrame, as_of, namespace: str) -> DataFrame:
    """Per question of ``namespace``, the fresh row with the greatest ``computed_at``."""
    best = F.max_by(F.struct("response", "computed_at"), "computed_at")
    return (
        fresh_rows(store, as_of, namespace)
        .groupBy(*QUESTION)
        .agg(best.alias("_best"))
        .select(*QUESTION, F.col("_best.response").alias("response"), F.col("_best.computed_at").alias("computed_at"))
    )


def fresh_result_lookup(parsed: DataFrame, store: DataFrame, as_of, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """For each valid request, the freshest stored answer at ``as_of``, or NULLs."""
    valid = parsed.where(F.col("error").isNull()).alias("r")
    fresh = newest_fresh(store, as_of, namespace).alias("s")
    return valid.join(fresh, question_match(valid, fresh), "left").select(
        F.col("r.request_id").alias("request_id"), F.col("s.response").alias("response"), F.col("s.computed_at").alias("computed_at")
    )


def answer_with_store(
    buildings: DataFrame,
    parsed: DataFrame,
    store: DataFrame,
    as_of,
    namespace: str = DEFAULT_NAMESPACE,
    ttl_seconds: int = DEFAULT_TTL_SECONDS,
) -> tuple[DataFrame, DataFrame]:
    """Answer typed requests, reusing fresh stored answers.

    Returns ``(responses, new_rows)``.  A request whose question has a fresh
    row in ``namespace`` is a HIT with the stored text (the newest one).  For
    the other questions the answer is computed once; the request with the
    lowest ``(ts, request_id)`` is the MISS and the rest are HITs.  The first
    request is found with ``min(struct(ts, request_id))`` per question, an
    aggregate that a hot question cannot skew.  Invalid requests get a NULL
    status and response.  ``new_rows`` holds one store row per computed
    question, fresh from ``as_of`` for ``ttl_seconds``; a hit never changes a
    stored row.  Both come from the same written answers, so a stored text is the
    text that was returned.  Callers should materialise ``responses`` before
    appending ``new_rows``, so a lazy re-read cannot see its own answers.
    """
    # Continue from written typed requests: the plan then starts from a scan,
    # which keeps the optimizer from folding a tiny input into every expression.
    parsed = materialize(parsed)
    valid = parsed.where(F.col("error").isNull()).alias("r")
    fresh = newest_fresh(store, as_of, namespace).alias("s")
    looked = valid.join(fresh, question_match(valid, fresh), "left").select(
        "r.*", F.col("s.response").alias("_stored")
    )
    reused = looked.where(F.col("_stored").isNotNull()).select(
        "request_id", F.upper("query_type").alias("consulta"), F.col("_stored").alias("response"), F.lit("HIT").alias("status"), "error"
    )
    todo = looked.where(F.col("_stored").isNull()).drop("_stored")
    questions = materialize(todo.groupBy(*QUESTION).agg(F.min(F.struct("ts", "request_id")).alias("_first")))
    answered = materialize(answer_questions(buildings, questions)).alias("a")
    t = todo.alias("t")
    computed = t.join(answered, question_match(t, answered), "inner").select(
        F.col("t.request_id").alias("request_id"),
        F.col("a.consulta").alias("consulta"),
        F.col("a.response").alias("response"),
        F.when(F.struct(F.col("t.ts"), F.col("t.request_id")) == F.col("a._first"), F.lit("MISS")).otherwise(F.lit("HIT")).alias("status"),
        F.col("t.error").alias("error"),
    )
    invalid = parsed.where(F.col("error").isNotNull()).select(
        "request_id", F.lit(None).cast("string").alias("consulta"), F.lit(None).cast("string").alias("response"),
        F.lit(None).cast("string").alias("status"), "error",
    )
    responses = reused.unionByName(computed).unionByName(invalid)
    start = _ts(as_of)
    new_rows = answered.select(
        F.lit(namespace).alias("namespace"),
        *[F.col(f"a.{c}").alias(c) for c in QUESTION],
        F.col("a.response").alias("response"),
        start.alias("computed_at"),
        (start + F.make_dt_interval(secs=F.lit(ttl_seconds))).alias("expires_at"),
    )
    return responses, new_rows


def compact_store(store: DataFrame, as_of) -> DataFrame:
    """Per namespace and question, only the newest row still fresh at ``as_of``."""
    keys = ["namespace", *QUESTION]
    others = [c for c in store.columns if c not in keys]
    best = F.max_by(F.struct(*others), "computed_at")
    return (
        fresh_rows(store, as_of)
        .groupBy(*keys)
        .agg(best.alias("_best"))
        .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in others])
        .select(*store.columns)
    )


def store_summary(store: DataFrame, as_of) -> DataFrame:
    """Rows, distinct questions and freshness per namespace and query type.

    Two-level grouping (question, then type) instead of a distinct count, so
    a type with very many questions is spread over tasks.
    """
    t = _ts(as_of)
    fresh = (F.col("computed_at") <= t) & (t < F.col("expires_at"))
    per_q = store.groupBy("namespace", *QUESTION).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(fresh).alias("_fresh"),
        F.min("computed_at").alias("_oldest"),
        F.max("computed_at").alias("_newest"),
    )
    return per_q.groupBy("namespace", "query_type").agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("questions"),
        F.sum("_fresh").cast("bigint").alias("fresh_rows"),
        F.count_if(F.col("_fresh") > 0).alias("fresh_questions"),
        F.min("_oldest").alias("oldest_computed_at"),
        F.max("_newest").alias("newest_computed_at"),
    )


def prewarm(
    buildings: DataFrame,
    parsed: DataFrame,
    store: DataFrame,
    as_of,
    namespace: str = DEFAULT_NAMESPACE,
    ttl_seconds: int = DEFAULT_TTL_SECONDS,
    k: int = 100,
) -> DataFrame:
    """New store rows for the ``k`` most asked questions without a fresh answer."""
    candidates = distinct_requests(parsed).orderBy(F.col("asked").desc(), F.col("cache_key").asc()).limit(k)
    fresh = fresh_rows(store, as_of, namespace).select(*QUESTION).alias("s")
    c = candidates.alias("c")
    missing = materialize(c.join(fresh, question_match(c, fresh), "left_anti").select(*QUESTION))
    answered = answer_questions(buildings, missing)
    start = _ts(as_of)
    return answered.select(
        F.lit(namespace).alias("namespace"),
        *QUESTION,
        "response",
        start.alias("computed_at"),
        (start + F.make_dt_interval(secs=F.lit(ttl_seconds))).alias("expires_at"),
    )


def _close(a, b, tol: float) -> bool:
    if isinstance(a, bool) or isinstance(b, bool):
        return a is b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        try:
            a, b = float(a), float(b)
        except OverflowError:  # an integer beyond all doubles
            return a == b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[x], b[x], tol) for x in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return type(a) is type(b) and a == b


def same_json(stored: str | None, current: str | None, tol: float = 1e-9) -> bool | None:
    """Whether two JSON objects agree: same keys, equal text, lists in order, numbers within ``tol``."""
    if stored is None or current is None:
        return None
    try:
        a = json.loads(stored)
    except (ValueError, TypeError, RecursionError):
        return None
    if not isinstance(a, dict):
        return None
    return _close(a, json.loads(current), tol)


@F.pandas_udf(T.BooleanType())
def _json_matches(stored: pd.Series, current: pd.Series) -> pd.Series:
    return pd.Series([same_json(s, c) for s, c in zip(stored, current)], dtype="object")


def _box_complete(b: Column) -> Column:
    return b.isNotNull() & b["lat_min"].isNotNull() & b["lat_max"].isNotNull() & b["lon_min"].isNotNull() & b["lon_max"].isNotNull()


def boxes_complete() -> Column:
    """Whether a store row has a known query type and all bounds that it needs."""
    qt = F.col("query_type")
    return F.coalesce(qt.isin(*QUERY_TYPES) & _box_complete(F.col("box_a")) & ((qt != "q4") | _box_complete(F.col("box_b"))), F.lit(False))


def stored_questions(store: DataFrame, default_bins: int = 5) -> DataFrame:
    """Store rows with the question that they answer in columns ``_q_...``, all NULL for an unusable one.

    A missing threshold means 0 and missing bins mean ``default_bins``.
    """
    qt = F.col("query_type")
    is_q4 = qt == "q4"
    is_q5 = qt == "q5"
    bins = F.coalesce(F.col("bins"), F.lit(default_bins))
    complete = boxes_complete() & (~is_q5 | (bins >= 1))
    return store.select(
        "*",
        F.when(complete, qt).alias("_q_query_type"),
        F.when(complete, F.col("box_a")).alias("_q_box_a"),
        F.when(complete & is_q4, F.col("box_b")).alias("_q_box_b"),
        F.when(complete & ~is_q5, F.coalesce(F.col("confidence_min"), F.lit(0.0))).alias("_q_confidence_min"),
        F.when(complete & is_q5, bins).cast("int").alias("_q_bins"),
    )


def verify_store(buildings: DataFrame, store: DataFrame, default_bins: int = 5) -> DataFrame:
    """Every store row with today's answer to its question and whether they match.

    The JSON comparison (numbers within 1e-9, key order ignored) is the one
    step Spark's built-ins cannot express generically; it runs as a vectorised
    pandas UDF over Arrow batches, on the store rows only.
    """
    keyed = stored_questions(store, default_bins)
    questions = materialize(
        keyed.where(F.col("_q_query_type").isNotNull()).select(*[F.col(f"_q_{c}").alias(c) for c in QUESTION]).distinct()
    )
    answered = answer_questions(buildings, questions).alias("a")
    k = keyed.alias("k")
    cond = None
    for c in QUESTION:
        e = F.col(f"k._q_{c}").eqNullSafe(F.col(f"a.{c}"))
        cond = e if cond is None else cond & e
    joined = k.join(answered, cond & F.col("k._q_query_type").isNotNull(), "left")
    out = joined.select(*[F.col(f"k.{c}") for c in store.columns], F.col("a.response").alias("current_response"))
    return out.withColumn("matches", _json_matches(F.col("response"), F.col("current_response")))
