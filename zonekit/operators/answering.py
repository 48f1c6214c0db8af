"""Answering tables of questions with the service's JSON responses.

All questions of a batch are answered together: they become distinct *tasks* (a
box with a threshold for Q1-Q4, a box with a bucket count for Q5).  Confidences are
rounded down to the thresholds and bucket edges in use, which changes no answer,
and totals of cells give each box its buildings by rounded confidence (see
``pyramid``), from which its tasks take theirs.  Responses are then assembled per
question from one or two task rows, so a question asked a million times is
computed once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonekit.functions.geometry import box_area_km2, density
from zonekit.functions.histogram import bucket_edge, bucket_of
from zonekit.operators.pyramid import box_totals, floor_to
from zonekit.operators.requests import QUESTION, question_match
from zonekit.session import materialize

_BOUNDS = ("lat_min", "lat_max", "lon_min", "lon_max")
_JSON_OPTIONS = {"ignoreNullFields": "false"}
#: Decimals of summed areas in m²; further ones depend on the order in which areas are added.
AREA_DECIMALS = 6
#: With more thresholds and bucket edges than this, confidences stay as they are.
MAX_CUTS = 250


def _task(box: Column, kind: str, param: Column) -> Column:
    return F.struct(box.alias("box"), F.lit(kind).alias("kind"), param.cast("double").alias("param"))


def _side_a_task() -> Column:
    is_q5 = F.col("query_type") == "q5"
    return F.when(is_q5, _task(F.col("box_a"), "h", F.col("bins"))).otherwise(
        _task(F.col("box_a"), "t", F.col("confidence_min"))
    )


def _side_b_task() -> Column:
    return F.when(F.col("query_type") == "q4", _task(F.col("box_b"), "t", F.col("confidence_min")))


def _confidence_cuts(tasks: DataFrame) -> list[float]:
    """Confidences at which some task tells buildings apart; none if they are too many."""
    params = tasks.select("_task.kind", "_task.param").distinct().limit(MAX_CUTS + 1).collect()
    cuts = {row.param for row in params if row.kind == "t"}
    for bins in {int(row.param) for row in params if row.kind == "h"}:
        cuts |= {i * (1.0 / bins) for i in range(bins)} | {1.0, math.nextafter(1.0, 2.0)}
    return sorted(cuts) if max(len(params), len(cuts)) <= MAX_CUTS else []


def task_stats(buildings: DataFrame, questions: DataFrame) -> DataFrame:
    """Aggregates of every distinct task of ``questions`` over clean buildings.

    Returns ``_task, n, area_sum, area_n, counts`` where ``counts`` maps a
    histogram bucket to its count (Q5 tasks only).  Members of a threshold
    task have confidence >= the threshold; members of a histogram task have
    confidence >= 0.
    """
    tasks = (
        questions.select(_side_a_task().alias("_task"))
        .unionByName(questions.select(_side_b_task().alias("_task")))
        .where(F.col("_task").isNotNull())
        .distinct()
    )
    tasks = materialize(tasks)
    boxes = materialize(tasks.select("_task.box").distinct().select("box", F.monotonically_increasing_id().alias("box_id")))
    cuts = _confidence_cuts(tasks)
    if cuts:
        rounded = floor_to(F.col("confidence"), cuts)
        buildings = buildings.withColumn("confidence", rounded).where(F.col("confidence").isNotNull())
    totals = box_totals(buildings, boxes.select("box_id", *[F.col("box")[b].alias(b) for b in _BOUNDS]))
    placed = tasks.join(boxes, tasks["_task.box"] == boxes["box"]).select("box_id", "_task.kind", "_task.param")
    kind = F.col("kind")
    param = F.col("param")
    members = totals.join(placed, "box_id").where(
        ((kind == "t") & (F.col("confidence") >= param)) | ((kind == "h") & (F.col("confidence") >= 0))
    )
    bucket = F.when(kind == "h", bucket_of(F.col("confidence"), param.cast("int")))
    # A box stands for its number until the end: numbers are quick to group by.
    per_bucket = materialize(members.groupBy("box_id", "kind", "param", bucket.alias("bucket")).agg(*_sums()))
    counts = F.map_from_entries(F.filter(F.collect_list(F.struct("bucket", "n")), lambda e: e["bucket"].isNotNull())).alias("counts")
    histograms = per_bucket.where(kind == "h").groupBy("box_id", "kind", "param").agg(*_sums(), counts)
    per_task = per_bucket.where(kind == "t").drop("bucket").unionByName(histograms, allowMissingColumns=True)
    return per_task.join(boxes, "box_id").select(
        F.struct("box", "kind", "param").alias("_task"), "n", F.round("area_sum", AREA_DECIMALS).alias("area_sum"), "area_n", "counts"
    )


def _sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("n", "area_sum", "area_n")]


def _area(box: Column) -> Column:
    return box_area_km2(box["lat_min"], box["lat_max"], box["lon_min"], box["lon_max"])


def _json(*fields: Column) -> Column:
    return F.to_json(F.struct(*fields), _JSON_OPTIONS)


def answer_questions(buildings: DataFrame, questions: DataFrame) -> DataFrame:
    """Add ``consulta`` and ``response`` (JSON text without status) to valid questions.

    ``questions`` holds the question columns ``query_type`` (q1..q5),
    ``box_a``, ``box_b``, ``confidence_min`` and ``bins``, one row per
    question; any other columns are carried through.

    Q1 ``{consulta, total_edificios}``; Q2 ``{consulta, avg_area, total_area, n}``;
    Q3 ``{consulta, density_per_km2, area_km2, count}``; Q4 ``{consulta,
    zona_a_density, zona_b_density, winner}``; Q5 ``{consulta, histograma}``
    with one ``{bucket, min, max, count}`` per bucket, ``[]`` for an empty box.
    """
    stats = materialize(task_stats(buildings, questions))
    sa = stats.select(
        F.col("_task").alias("_ta"),
        F.col("n").alias("_na"),
        F.col("area_sum").alias("_sum_a"),
        F.col("area_n").alias("_an_a"),
        F.col("counts").alias("_counts_a"),
    )
    sb = stats.select(F.col("_task").alias("_tb"), F.col("n").alias("_nb"))
    q = questions.withColumn("_ta", _side_a_task()).withColumn("_tb", _side_b_task())
    j = q.join(sa, "_ta", "left").join(sb, "_tb", "left")

    qt = F.col("query_type")
    n_a = F.coalesce(F.col("_na"), F.lit(0)).cast("bigint")
    n_b = F.coalesce(F.col("_nb"), F.lit(0)).cast("bigint")
    area_a = _area(F.col("box_a"))
    area_b = _area(F.col("box_b"))
    dens_a = density(n_a, area_a)
    dens_b = density(n_b, area_b)
    consulta = F.upper(qt)
    avg_area = F.when(n_a == 0, F.lit(0.0)).when(F.col("_an_a") > 0, F.col("_sum_a") / F.col("_an_a"))
    bins = F.col("bins")
    histogram = F.when(n_a == 0, F.array().cast("array<struct<bucket:int,min:double,max:double,count:bigint>>")).otherwise(
        F.transform(
            F.sequence(F.lit(0), bins - 1),
            lambda i: F.struct(
                i.cast("int").alias("bucket"),
                bucket_edge(i, bins).alias("min"),
                bucket_edge(i + 1, bins).alias("max"),
                F.coalesce(F.element_at(F.col("_counts_a"), i), F.lit(0)).cast("bigint").alias("count"),
            ),
        )
    )
    winner = F.when(dens_a == dens_b, F.lit("empate")).when(dens_a > dens_b, F.lit("zona_a")).otherwise(F.lit("zona_b"))
    response = (
        F.when(qt == "q1", _json(consulta.alias("consulta"), n_a.alias("total_edificios")))
        .when(
            qt == "q2",
            _json(
                consulta.alias("consulta"),
                avg_area.alias("avg_area"),
                F.coalesce(F.col("_sum_a"), F.lit(0.0)).alias("total_area"),
                n_a.alias("n"),
            ),
        )
        .when(qt == "q3", _json(consulta.alias("consulta"), dens_a.alias("density_per_km2"), area_a.alias("area_km2"), n_a.alias("count")))
        .when(
            qt == "q4",
            _json(consulta.alias("consulta"), dens_a.alias("zona_a_density"), dens_b.alias("zona_b_density"), winner.alias("winner")),
        )
        .when(qt == "q5", _json(consulta.alias("consulta"), histogram.alias("histograma")))
    )
    keep = [c for c in questions.columns]
    return j.select(*keep, consulta.alias("consulta"), response.alias("response"))


def answer_requests(buildings: DataFrame, parsed: DataFrame) -> DataFrame:
    """One answer per typed request (see ``parse_requests``); invalid rows keep their error.

    Identical questions are answered once and joined back; the join is on the
    question, so adaptive execution splits a hot question across tasks.
    """
    valid = parsed.where(F.col("error").isNull())
    questions = materialize(valid.select(*QUESTION).distinct())
    answered = answer_questions(buildings, questions)
    a = answered.alias("a")
    r = parsed.alias("r")
    joined = r.join(a, question_match(r, a), "left")
    return joined.select(
        F.col("r.request_id").alias("request_id"),
        F.col("a.consulta").alias("consulta"),
        F.col("a.response").alias("response"),
        F.col("r.error").alias("error"),
    )


def logged_questions(resolved: DataFrame, default_bins: int = 5) -> DataFrame:
    """Questions of logged requests whose zones were resolved to boxes.

    Q1-Q4 use the logged threshold, Q5 the logged bins (``default_bins`` when
    NULL).  Unknown zones, a Q4 without a second zone, an unknown query type
    or bins below 1 give an ``error``.
    """
    qt = F.col("query_type")
    is_q4 = qt == "q4"
    is_q5 = qt == "q5"
    bins = F.coalesce(F.col("bins"), F.lit(default_bins))
    error = F.coalesce(
        F.col("error"),
        F.when(~qt.isin("q1", "q2", "q3", "q4", "q5"), F.lit("unknown query type")),
        F.when(is_q4 & F.col("box_b").isNull(), F.lit("missing second zone")),
        F.when(is_q5 & (bins < 1), F.lit("invalid bins")),
        F.when(~is_q5 & F.col("confidence_min").isNull(), F.lit("missing confidence_min")),
    )
    ok = error.isNull()
    return resolved.select(
        "request_id",
        "run_id",
        "ts",
        qt.alias("query_type"),
        F.when(ok, F.col("box_a")).alias("box_a"),
        F.when(ok & is_q4, F.col("box_b")).alias("box_b"),
        F.when(ok & ~is_q5, F.col("confidence_min")).cast("double").alias("confidence_min"),
        F.when(ok & is_q5, bins).cast("int").alias("bins"),
        error.alias("error"),
    )


def zone_questions(zones: DataFrame, confidence_min: float, bins: int) -> DataFrame:
    """The Q1, Q2, Q3 (at ``confidence_min``) and Q5 (``bins``) questions of every zone."""
    box = F.struct(*[F.col(b).cast("double").alias(b) for b in _BOUNDS])
    types = F.array(*[F.lit(t) for t in ("q1", "q2", "q3", "q5")])
    return zones.select("zone_id", box.alias("box_a"), F.explode(types).alias("query_type")).select(
        "zone_id",
        "query_type",
        "box_a",
        F.lit(None).cast(box_a_type()).alias("box_b"),
        F.when(F.col("query_type") != "q5", F.lit(float(confidence_min))).alias("confidence_min"),
        F.when(F.col("query_type") == "q5", F.lit(int(bins))).cast("int").alias("bins"),
    )


def box_a_type() -> str:
    return "struct<lat_min:double,lat_max:double,lon_min:double,lon_max:double>"


def zone_responses(buildings: DataFrame, zones: DataFrame, confidence_min: float, bins: int) -> DataFrame:
    """JSON responses of Q1, Q2, Q3 and Q5 for every zone, one row per zone and query."""
    per_zone = zone_questions(zones, confidence_min, bins)
    questions = per_zone.select(*QUESTION).distinct()
    answered = answer_questions(buildings, questions).alias("a")
    z = per_zone.alias("z")
    return z.join(answered, question_match(z, answered), "inner").select(
        F.col("z.zone_id").alias("zone_id"), F.col("a.consulta").alias("consulta"), F.col("a.response").alias("response")
    )
