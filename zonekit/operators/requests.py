"""Typing, validating and collapsing query requests.

Raw requests carry a query type and a map of text parameters.  ``parse_requests``
types them strictly: one bad row gets an ``error`` and never fails the job.
A *question* is what a request asks, ``(query_type, box_a, box_b,
confidence_min, bins)`` compared as typed values with NULL equal to NULL, so
``0.7`` and ``0.70`` are one question.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonekit.functions.geometry import BOX_DDL, struct_key
from zonekit.functions.numbers import compact_double, strict_int, trim_space
from zonekit.functions.text import plain_decimal

QUERY_TYPES = ("q1", "q2", "q3", "q4", "q5")
QUESTION = ("query_type", "box_a", "box_b", "confidence_min", "bins")
DEFAULT_CONFIDENCE = 0.0
DEFAULT_BINS = 5
MAX_BINS = 1000
_BOUNDS = ("lat_min", "lat_max", "lon_min", "lon_max")


def question_match(left: DataFrame, right: DataFrame) -> Column:
    """Join condition: same question, NULL equal to NULL."""
    return _and_all([left[c].eqNullSafe(right[c]) for c in QUESTION])


def _and_all(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


_KEYS = tuple(f"{b}{sfx}" for sfx in ("", "_a", "_b") for b in _BOUNDS)


def _number_stage(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Add ``_v_<key>``: the strict double of each parameter, or NULL.

    The whole parameter map is parsed by one higher-order function, so each
    value is read once and the generated code stays small however many keys
    are looked up afterwards.
    """
    nums = df.select("*", F.transform_values("params", lambda k, v: compact_double(v)).alias("_nums"))
    return nums.select("*", *[F.try_element_at(F.col("_nums"), F.lit(k)).alias(f"_v_{k}") for k in keys])


def _box(suffix: str) -> tuple[Column, Column]:
    """The typed box of keys ``lat_min<suffix>``... and the error for a bad or missing bound."""
    box = F.struct(*[F.col(f"_v_{b}{suffix}").alias(b) for b in _BOUNDS])
    names = F.array(*[F.lit(f"{b}{suffix}") for b in _BOUNDS])
    bad = F.array_join(F.filter(names, lambda name: F.try_element_at(F.col("_nums"), name).isNull()), ", ")
    return box, F.concat(F.lit("missing or invalid "), F.nullif(bad, F.lit("")))


def _complete(suffix: str) -> Column:
    return _and_all([F.col(f"_v_{b}{suffix}").isNotNull() for b in _BOUNDS])


def parse_requests(raw: DataFrame) -> DataFrame:
    """One typed row per distinct ``request_id``, with an ``error`` for a malformed one.

    * ``query_type``: trimmed and lower-cased; anything but q1..q5 is an error.
    * ``box_a``: the four bounds (suffixed ``_a`` for q4); ``box_b``: the
      bounds suffixed ``_b`` for q4, else NULL.  Each bound must be a finite
      decimal or exponent number; ``12,5``, ``abc``, ``nan``, ``inf`` and an
      empty or missing value are errors.
    * ``confidence_min`` (q1-q4): 0.0 when absent, else a number as above.
    * ``bins`` (q5): 5 when absent, else an integer in digits from 1 to 1000.
    * A row with an error has NULL boxes, threshold and bins.
    """
    return type_requests(raw.dropDuplicates(["request_id"]))


def type_requests(raw: DataFrame) -> DataFrame:
    """Type and validate each raw row as ``parse_requests`` does, without removing repeats.

    Row by row, so it also applies to a stream whose repeats are removed by a
    watermarked deduplication instead.
    """
    # Texts are read in the step that parses the map: together with the look-ups after
    # it they would make generated code too long to be compiled.
    conf_text, bins_text = (F.try_element_at(F.col("params"), F.lit(key)) for key in ("confidence_min", "bins"))
    d = raw.select(
        "request_id",
        "ts",
        F.lower(trim_space(F.col("query_type"))).alias("query_type"),
        "params",
        conf_text.isNotNull().alias("_p_confidence_min"),
        bins_text.isNotNull().alias("_p_bins"),
        strict_int(bins_text).alias("_v_bins"),
    )
    staged = _number_stage(d, _KEYS + ("confidence_min",))
    qt = F.col("query_type")
    known = qt.isin(*QUERY_TYPES)
    is_q4 = qt == "q4"
    is_q5 = qt == "q5"
    plain_box, plain_err = _box("")
    a_box, a_err = _box("_a")
    b_box, b_err = _box("_b")
    conf_present = F.col("_p_confidence_min")
    conf_val = F.col("_v_confidence_min")
    bins_present = F.col("_p_bins")
    bins_val = F.col("_v_bins")
    conf_err = F.when(~is_q5 & conf_present & conf_val.isNull(), F.lit("invalid confidence_min"))
    bins_ok = bins_val.isNotNull() & (bins_val >= 1) & (bins_val <= MAX_BINS)
    bins_err = F.when(is_q5 & bins_present & ~bins_ok, F.lit("invalid bins"))
    box_errs = [F.when(is_q4, F.lit(None)).otherwise(plain_err), F.when(is_q4, a_err), F.when(is_q4, b_err)]
    error = F.when(~known, F.lit("unknown query type")).otherwise(F.concat_ws("; ", *box_errs, conf_err, bins_err))
    # Few requests have an error, and only for these is its text put together.
    right = known & F.when(is_q4, _complete("_a") & _complete("_b")).otherwise(_complete("")) & conf_err.isNull() & bins_err.isNull()
    wrong = ~F.coalesce(right, F.lit(False))
    typed = staged.select(
        "request_id",
        "ts",
        "query_type",
        F.when(is_q4, a_box).otherwise(plain_box).alias("_box_a"),
        F.when(is_q4, b_box).alias("_box_b"),
        F.when(~is_q5, F.coalesce(conf_val, F.lit(DEFAULT_CONFIDENCE))).alias("_conf"),
        F.when(is_q5, F.coalesce(bins_val, F.lit(DEFAULT_BINS))).alias("_bins"),
        F.when(wrong, error).alias("_error"),
    ).withColumn("error", F.nullif(F.col("_error"), F.lit("")))
    ok = F.col("error").isNull()
    return typed.select(
        "request_id",
        "ts",
        "query_type",
        F.when(ok, F.col("_box_a")).cast(BOX_DDL).alias("box_a"),
        F.when(ok, F.col("_box_b")).cast(BOX_DDL).alias("box_b"),
        F.when(ok, F.col("_conf")).cast("double").alias("confidence_min"),
        F.when(ok, F.col("_bins")).cast("int").alias("bins"),
        "error",
    )


def cache_key(query_type: Column, box_a: Column, box_b: Column, confidence_min: Column, bins: Column) -> Column:
    """The text key of a question, e.g. ``count:-2.89_-2.865_36.812_36.85:conf=0.7``."""
    a = struct_key(box_a)
    b = struct_key(box_b)
    conf = F.concat(F.lit(":conf="), plain_decimal(confidence_min))
    return (
        F.when(query_type == "q1", F.concat(F.lit("count:"), a, conf))
        .when(query_type == "q2", F.concat(F.lit("area:"), a, conf))
        .when(query_type == "q3", F.concat(F.lit("density:"), a, conf))
        .when(query_type == "q4", F.concat(F.lit("compare:density:"), a, F.lit(":"), b, conf))
        .when(query_type == "q5", F.concat(F.lit("confidence_dist:"), a, F.lit(":bins="), bins.cast("string")))
    )


def distinct_requests(parsed: DataFrame) -> DataFrame:
    """Valid requests collapsed to questions, with key text, count and first time."""
    q = (
        parsed.where(F.col("error").isNull())
        .groupBy(*QUESTION)
        .agg(F.count(F.lit(1)).alias("asked"), F.min("ts").alias("first_ts"))
    )
    key = cache_key(F.col("query_type"), F.col("box_a"), F.col("box_b"), F.col("confidence_min"), F.col("bins"))
    return q.select(*QUESTION, key.alias("cache_key"), "asked", "first_ts")


def request_validation_summary(parsed: DataFrame) -> DataFrame:
    """Valid and invalid requests per query type as received (trimmed, lower-cased)."""
    return parsed.groupBy("query_type").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("error").isNull()).alias("valid"),
        F.count_if(F.col("error").isNotNull()).alias("invalid"),
    )


def top_questions(parsed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most asked questions (ties by key text), ranked."""
    q = distinct_requests(parsed)
    order = [F.col("asked").desc(), F.col("cache_key").asc()]
    top = q.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "query_type", "cache_key", "asked"
    )


def approx_distinct_questions(parsed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact valid requests and an estimate (HyperLogLog++) of distinct questions per type."""
    q = F.struct("box_a", "box_b", "confidence_min", "bins")
    agg = (
        parsed.where(F.col("error").isNull())
        .groupBy("query_type")
        .agg(F.count(F.lit(1)).alias("requests"), F.approx_count_distinct(q, rsd).alias("_est"))
    )
    return agg.select("query_type", "requests", F.least("_est", "requests").alias("distinct_questions"))


def resolve_log_zones(log: DataFrame, zones: DataFrame) -> DataFrame:
    """Logged requests with their named zones replaced by box bounds.

    ``error`` is set exactly when the first zone, or a non-NULL second zone,
    is not in the zone table; an unknown side's box is NULL.
    """
    d = log.dropDuplicates(["request_id"])
    z = zones.dropDuplicates(["zone_id"])
    za = z.select(F.col("zone_id"), F.struct(*[F.col(b) for b in _BOUNDS]).alias("box_a"))
    zb = z.select(F.col("zone_id").alias("zone_b_id"), F.struct(*[F.col(b) for b in _BOUNDS]).alias("box_b"))
    joined = d.join(za, "zone_id", "left").join(zb, "zone_b_id", "left")
    unknown_a = F.col("box_a").isNull()
    unknown_b = F.col("zone_b_id").isNotNull() & F.col("box_b").isNull()
    error = F.concat_ws(
        "; ",
        F.when(unknown_a, F.concat(F.lit("unknown zone "), F.col("zone_id"))),
        F.when(unknown_b, F.concat(F.lit("unknown zone "), F.col("zone_b_id"))),
    )
    return joined.select(
        "request_id",
        "run_id",
        "query_type",
        F.col("box_a").cast(BOX_DDL).alias("box_a"),
        F.col("box_b").cast(BOX_DDL).alias("box_b"),
        F.when(error != "", error).alias("error"),
        *[c for c in d.columns if c not in ("request_id", "run_id", "query_type")],
    )
