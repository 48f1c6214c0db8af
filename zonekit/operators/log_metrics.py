"""Metrics of load runs from the client-side request log.

A log row is one request sent.  ``latency_ms`` NULL means no reply arrived;
``status`` is ``HIT``, ``MISS``, NULL (a reply without a status, counted as a
miss) or anything else (an unreadable reply, counted as an error).  Two
denominators follow from how the load client measured: errors count towards
responses, hit rate, throughput and percentiles, but not towards the mean
latencies or the cache efficiency.

Repeated deliveries of a request carry the same ``request_id`` and identical
values; every metric first keeps one row per id (a shuffle on the id, which is
evenly spread), and then aggregates with partial aggregates per task.  The exact
percentile of a single run holds that run's distinct latency values in one task;
metrics pooled over all runs use ``pooled_percentiles``, which never does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def _hit() -> Column:
    return F.col("status") == "HIT"


def _miss() -> Column:
    """A _miss(), or a reply without a status."""
    return (F.col("status") == "MISS") | F.col("status").isNull()


def _answered() -> Column:
    return F.col("latency_ms").isNotNull()

_MICROS_PER_SECOND = 1_000_000.0


def distinct_requests(log: DataFrame) -> DataFrame:
    """One row per ``request_id`` (repeats are identical copies)."""
    return log.dropDuplicates(["request_id"])


def outcome() -> Column:
    """HIT, MISS (including a reply without status) or ERROR."""
    return F.when(_hit(), "HIT").when(_miss(), "MISS").otherwise("ERROR")


def classify_responses(log: DataFrame) -> DataFrame:
    """Answered requests with their outcome as the run metrics count them."""
    return (
        distinct_requests(log)
        .where(_answered())
        .select("request_id", "run_id", "ts", "query_type", "zone_id", "latency_ms", outcome().alias("outcome"))
    )


def _seconds(start: str, end: str) -> Column:
    return (F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))) / F.lit(_MICROS_PER_SECOND)


def _response_aggs() -> list[Column]:
    """Aggregates over one group of distinct log rows."""
    lat = F.col("latency_ms")
    return [
        F.count_if(_answered()).alias("responses"),
        F.count_if(_answered() & _hit()).alias("hits"),
        F.count_if(_answered() & _miss()).alias("misses"),
        F.count_if(_answered() & ~_hit() & ~_miss()).alias("errors"),
        F.avg(F.when(_answered() & _hit(), lat)).alias("_hit_mean"),
        F.avg(F.when(_answered() & _miss(), lat)).alias("_miss_mean"),
    ]


def _with_rates(df: DataFrame) -> DataFrame:
    """Hit rate, mean latencies and cache efficiency from ``_response_aggs``."""
    hits, misses, responses = F.col("hits"), F.col("misses"), F.col("responses")
    t_cache = F.coalesce(F.col("_hit_mean"), F.lit(0.0))
    t_db = F.coalesce(F.col("_miss_mean"), F.lit(0.0))
    return (
        df.withColumn("hit_rate", F.when(responses > 0, F.lit(100.0) * hits / responses))
        .withColumn("t_cache", t_cache)
        .withColumn("t_db", t_db)
        .withColumn(
            "cache_efficiency",
            F.when(hits + misses > 0, (hits * t_cache - misses * t_db) / (hits + misses)).otherwise(F.lit(0.0)),
        )
        .drop("_hit_mean", "_miss_mean")
    )


def exact_percentiles(lat: Column, qs=(0.5, 0.95)) -> Column:
    """Exact percentiles with linear interpolation between closest ranks."""
    return F.percentile(lat, F.array(*[F.lit(float(q)) for q in qs]))


# Ranges of latency per doubling: each spans about 0.3 %.
_RANGES_PER_DOUBLING = 256


def pooled_percentiles(rows: DataFrame, key: str, value: str = "latency_ms", qs=(0.5, 0.95)) -> DataFrame:
    """``key`` and ``_p``, the exact percentiles of its values, for groups of any size.

    Equal values are counted first.  Counts per narrow range of values then tell
    which ranges hold the wanted ranks, and only those are sorted.  Missing values
    are left out, a missing key is a group of its own, and NaN is the largest value.
    """
    v = F.col(value)
    counts = rows.where(v.isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    endless = F.isnan(v) | (v == float("inf"))
    place = F.when(endless, F.lit(1 << 40)).when(v > 0, F.floor(F.log2(v) * _RANGES_PER_DOUBLING)).otherwise(F.lit(-(1 << 40)))
    counts = counts.withColumn("_range", place)
    up_to_here = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    position = [F.lit(float(q)) * (F.col("_total") - 1) for q in qs]
    ranks = F.array_distinct(F.array(*[f(p).cast("bigint") for p in position for f in (F.floor, F.ceil)]))

    def held(ranks: Column) -> Column:
        """Those ranks (from 0) that lie among the last ``_n`` of ``_upto`` values."""
        return F.filter(ranks, lambda r: (r >= F.col("_upto") - F.col("_n")) & (r < F.col("_upto")))

    ranges = (
        counts.groupBy(key, "_range")
        .agg(F.sum("_n").alias("_n"))
        .withColumn("_upto", F.sum("_n").over(up_to_here))
        .withColumn("_total", F.sum("_n").over(Window.partitionBy(key)))
        .withColumn("_ranks", held(ranks))
        .where(F.size("_ranks") > 0)
        .select(F.col(key).alias("_key"), F.col("_range").alias("_at"), (F.col("_upto") - F.col("_n")).alias("_before"), "_total", "_ranks")
    )
    in_range = Window.partitionBy(key, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_ranks = (
        counts.join(ranges, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_range") == F.col("_at")))
        .withColumn("_upto", F.col("_before") + F.sum("_n").over(in_range))
        .withColumn("_rank", F.explode(held(F.col("_ranks"))))
        .groupBy(key)
        .agg(F.first("_total").alias("_total"), F.map_from_entries(F.collect_list(F.struct("_rank", value))).alias("_value"))
    )

    def between(p: Column) -> Column:
        low, high = (F.element_at("_value", f(p).cast("bigint")) for f in (F.floor, F.ceil))
        return F.when(low == high, low).otherwise((F.ceil(p) - p) * low + (p - F.floor(p)) * high)

    return at_ranks.select(key, F.array(*map(between, position)).alias("_p"))


def _pooled_metrics(logged: DataFrame, key: str) -> DataFrame:
    """Response metrics and percentiles ``_p`` of distinct log rows pooled by ``key``."""
    agg = logged.groupBy(key).agg(*_response_aggs())
    percentiles = pooled_percentiles(logged, key).withColumnRenamed(key, "_key")
    return _with_rates(agg.join(percentiles, F.col(key).eqNullSafe(F.col("_key")), "left").drop("_key"))


def hit_rate(log: DataFrame, by: str = "run_id") -> DataFrame:
    """Status counts and hit rate (percent of responses) per group."""
    agg = distinct_requests(log).groupBy(by).agg(*_response_aggs())
    return _with_rates(agg).select(by, "responses", "hits", "misses", "errors", "hit_rate")


def throughput(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Responses per second of each run's wall-clock duration (NULL if not positive)."""
    per_run = distinct_requests(log).where(_answered()).groupBy("run_id").agg(F.count(F.lit(1)).alias("_r"))
    seconds = _seconds("started_at", "ended_at")
    return (
        runs.select("run_id", "started_at", "ended_at")
        .join(per_run, "run_id", "left")
        .select(
            "run_id",
            F.coalesce(F.col("_r"), F.lit(0)).cast("bigint").alias("responses"),
            seconds.alias("seconds"),
        )
        .withColumn("throughput", F.when(F.col("seconds") > 0, F.col("responses") / F.col("seconds")))
    )


def latency_percentiles(log: DataFrame, by: str | list[str] = "run_id") -> DataFrame:
    """Exact p50 and p95 latency of the responses of each group (ERROR replies included)."""
    keys = [by] if isinstance(by, str) else list(by)
    p = (
        distinct_requests(log)
        .where(_answered())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("responses"), exact_percentiles(F.col("latency_ms")).alias("_p"))
    )
    return p.select(*keys, "responses", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p95"))


def approx_latency_percentiles(log: DataFrame, by: str = "run_id", accuracy: int = 10_000) -> DataFrame:
    """Approximate p50 and p95 from mergeable sketches (rank error about n / accuracy)."""
    p = (
        distinct_requests(log)
        .where(_answered())
        .groupBy(by)
        .agg(
            F.count(F.lit(1)).alias("responses"),
            F.percentile_approx("latency_ms", [0.5, 0.95], accuracy).alias("_p"),
        )
    )
    return p.select(by, "responses", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p95"))


def latency_histogram(log: DataFrame, width_ms: int = 5) -> DataFrame:
    """Responses per run, outcome and latency bucket, with their share of the run's outcome.

    A bucket holds ``bucket_ms <= latency_ms < bucket_ms + width_ms``.  There is no
    last bucket, so slow outliers keep their own; latencies without end are left out.
    """
    bucket = (F.floor(F.col("latency_ms") / width_ms) * width_ms).cast("bigint")
    finite = ~F.isnan("latency_ms") & (F.abs("latency_ms") != float("inf"))
    counts = classify_responses(log).where(finite).groupBy("run_id", "outcome", bucket.alias("bucket_ms")).agg(F.count(F.lit(1)).alias("responses"))
    return counts.withColumn("share", F.col("responses") / F.sum("responses").over(Window.partitionBy("run_id", "outcome")))


def latency_by_status(log: DataFrame, by: str = "run_id") -> DataFrame:
    """Mean latency of hits (``t_cache``) and misses (``t_db``); 0 when there are none."""
    agg = distinct_requests(log).groupBy(by).agg(*_response_aggs())
    return _with_rates(agg).select(by, "t_cache", "t_db")


def cache_efficiency(log: DataFrame, by: str = "run_id") -> DataFrame:
    """``(hits*t_cache - misses*t_db) / (hits + misses)`` in ms, 0 with neither.

    Kept as the load test defines it: negative whenever misses take more total
    time than hits, and it rises when hits get slower.
    """
    agg = distinct_requests(log).groupBy(by).agg(*_response_aggs())
    return _with_rates(agg).select(by, "cache_efficiency")


def eviction_rate(samples: DataFrame, runs: DataFrame) -> DataFrame:
    """Evictions during each run (last minus first reading, at least 0) and per minute."""
    per_run = (
        samples.where(F.col("evicted_keys").isNotNull())
        .groupBy("run_id")
        .agg(
            F.min_by("evicted_keys", "ts").alias("_first"),
            F.max_by("evicted_keys", "ts").alias("_last"),
        )
    )
    minutes = _seconds("started_at", "ended_at") / F.lit(60.0)
    evictions = F.coalesce(F.greatest(F.lit(0), F.col("_last") - F.col("_first")), F.lit(0)).cast("bigint")
    return (
        runs.select("run_id", "started_at", "ended_at")
        .join(per_run, "run_id", "left")
        .select("run_id", evictions.alias("evictions"), minutes.alias("_minutes"))
        .select(
            "run_id",
            "evictions",
            F.when(F.col("_minutes") > 0, F.col("evictions") / F.col("_minutes")).otherwise(F.lit(0.0)).alias("eviction_rate"),
        )
    )


def run_report(log: DataFrame, runs: DataFrame, samples: DataFrame) -> DataFrame:
    """The six headline metrics of every run, one row per run.

    A run without responses reports ``responses = 0`` and NULL elsewhere.
    """
    r = runs.select("run_id", "distribution", "started_at", "ended_at")
    logged = distinct_requests(log).join(r.select("run_id"), "run_id", "left_semi")
    agg = logged.groupBy("run_id").agg(*_response_aggs(), exact_percentiles(F.col("latency_ms")).alias("_p"))
    metrics = _with_rates(agg)
    ev = eviction_rate(samples, runs)
    responses = F.coalesce(F.col("responses"), F.lit(0)).cast("bigint")
    has = responses > 0
    seconds = _seconds("started_at", "ended_at")

    def data(c: Column) -> Column:
        return F.when(has, c)

    return (
        r.join(metrics, "run_id", "left")
        .join(ev, "run_id", "left")
        .select(
            "run_id",
            "distribution",
            responses.alias("responses"),
            data(F.col("hits")).alias("hits"),
            data(F.col("misses")).alias("misses"),
            data(F.col("hit_rate")).alias("hit_rate"),
            data(F.when(seconds > 0, responses / seconds)).alias("throughput"),
            data(F.col("_p")[0]).alias("p50"),
            data(F.col("_p")[1]).alias("p95"),
            data(F.col("t_cache")).alias("t_cache"),
            data(F.col("t_db")).alias("t_db"),
            data(F.col("cache_efficiency")).alias("cache_efficiency"),
            data(F.col("evictions")).alias("evictions"),
            data(F.col("eviction_rate")).alias("eviction_rate"),
        )
    )


def distribution_comparison(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Response metrics pooled over all runs of each traffic distribution."""
    r = runs.select("run_id", "distribution")
    logged = distinct_requests(log).join(r, "run_id", "inner")
    metrics = _pooled_metrics(logged, "distribution")
    counts = r.groupBy("distribution").agg(F.count(F.lit(1)).alias("runs"))
    responses = F.coalesce(F.col("responses"), F.lit(0)).cast("bigint")
    has = responses > 0
    return counts.join(metrics, "distribution", "left").select(
        "distribution",
        "runs",
        responses.alias("responses"),
        *[F.when(has, F.col(c)).alias(c) for c in ("hits", "misses", "hit_rate")],
        F.when(has, F.col("_p")[0]).alias("p50"),
        F.when(has, F.col("_p")[1]).alias("p95"),
        *[F.when(has, F.col(c)).alias(c) for c in ("t_cache", "t_db", "cache_efficiency")],
    )


def zone_demand(log: DataFrame, runs: DataFrame, zones: DataFrame, exponent: float = 1.5) -> DataFrame:
    """Observed share of each zone in a run's requests beside the expected share.

    Expected: ``1/N`` for ``uniforme`` runs, ``rank^-a / sum(rank^-a)`` for
    ``zipf`` runs, NULL otherwise.  Only the first zone of a request counts.
    The output is every (run, zone) pair.
    """
    z = zones.select("zone_id", "zone_rank")
    n_zones, weights = z.agg(F.count(F.lit(1)), F.sum(F.pow(F.col("zone_rank").cast("double"), -exponent))).first()
    counts = distinct_requests(log).groupBy("run_id", "zone_id").agg(F.count(F.lit(1)).alias("_c"))
    grid = runs.select("run_id", "distribution").crossJoin(z)
    requests = F.coalesce(F.col("_c"), F.lit(0)).cast("bigint")
    total = F.sum("requests").over(Window.partitionBy("run_id"))
    expected = (
        F.when(F.col("distribution") == "uniforme", F.lit(1.0) / F.lit(n_zones))
        .when(F.col("distribution") == "zipf", F.pow(F.col("zone_rank").cast("double"), -exponent) / F.lit(weights))
    )
    return (
        grid.join(counts, ["run_id", "zone_id"], "left")
        .withColumn("requests", requests)
        .withColumn("_total", total)
        .select(
            "run_id",
            "zone_id",
            "requests",
            F.when(F.col("_total") > 0, F.col("requests") / F.col("_total")).alias("observed_share"),
            expected.alias("expected_share"),
        )
    )


def metrics_by_query_type(log: DataFrame) -> DataFrame:
    """Hit rate, percentiles and mean latencies per query type over all runs."""
    return _pooled_metrics(distinct_requests(log), "query_type").select(
        "query_type", "responses", "hits", "hit_rate",
        F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p95"), "t_cache", "t_db",
    )


def hit_rate_by_zone(log: DataFrame) -> DataFrame:
    """Requests, responses, hits and hit rate per requested (first) zone."""
    agg = distinct_requests(log).groupBy("zone_id").agg(F.count(F.lit(1)).alias("requests"), *_response_aggs())
    return _with_rates(agg).select("zone_id", "requests", "responses", "hits", "hit_rate")


def run_minute_timeline(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run and minute since its start: requests, responses, hits, misses, mean latency."""
    r = runs.select("run_id", "started_at")
    minute = F.floor((F.unix_micros("ts") - F.unix_micros("started_at")) / F.lit(60 * _MICROS_PER_SECOND)).cast("bigint")
    return (
        distinct_requests(log)
        .join(r, "run_id", "inner")
        .groupBy("run_id", minute.alias("minute"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(_answered()).alias("responses"),
            F.count_if(_answered() & _hit()).alias("hits"),
            F.count_if(_answered() & _miss()).alias("misses"),
            F.avg(F.when(_answered(), F.col("latency_ms"))).alias("mean_latency_ms"),
        )
    )


def slowest_requests(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` slowest answered requests of each run (latency desc, id asc).

    The rank filter becomes a per-task group limit before the shuffle, so a
    large run moves at most ``k`` rows per task.
    """
    w = Window.partitionBy("run_id").orderBy(F.col("latency_ms").desc(), F.col("request_id").asc())
    return (
        distinct_requests(log)
        .where(_answered())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("run_id", F.col("rank").cast("int").alias("rank"), "request_id", "ts", "query_type", "zone_id", "status", "latency_ms")
    )


def counter_reset_report(samples: DataFrame, runs: DataFrame) -> DataFrame:
    """Counter restarts per run and the eviction count corrected for them.

    Between consecutive readings ``p, q`` (by time, then value) the counter
    grew by ``q - p``, or by ``q`` when ``q < p`` (it restarted from zero).
    """
    readings = samples.where(F.col("evicted_keys").isNotNull()).select("run_id", "ts", "evicted_keys").distinct()
    w = Window.partitionBy("run_id").orderBy("ts", "evicted_keys")
    prev = F.lag("evicted_keys").over(w)
    stepped = readings.withColumn("_prev", prev)
    reset = F.col("evicted_keys") < F.col("_prev")
    step = F.when(F.col("_prev").isNull(), F.lit(None)).when(reset, F.col("evicted_keys")).otherwise(F.col("evicted_keys") - F.col("_prev"))
    per_run = stepped.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("_readings"),
        F.count_if(reset).alias("_resets"),
        F.sum(step).alias("_steps"),
    )
    return runs.select("run_id").join(per_run, "run_id", "left").select(
        "run_id",
        F.coalesce(F.col("_readings"), F.lit(0)).cast("bigint").alias("readings"),
        F.coalesce(F.col("_resets"), F.lit(0)).cast("bigint").alias("resets"),
        F.coalesce(F.col("_steps"), F.lit(0)).cast("bigint").alias("evictions_corrected"),
    )


QUERY_TYPES = ("q1", "q2", "q3", "q4", "q5")
STATUSES = ("HIT", "MISS", "ERROR")


def validate_request_log(log: DataFrame, runs: DataFrame, zones: DataFrame) -> DataFrame:
    """Every distinct logged request with the sorted list of its problems.

    Codes: ``unknown_run``, ``outside_run``, ``bad_query_type``,
    ``unknown_zone``, ``unknown_zone_b``, ``bad_status``, ``bad_latency``.
    All other log columns are kept so callers can split clean rows from the
    quarantine.
    """
    r = runs.select("run_id", F.col("started_at").alias("_start"), F.col("ended_at").alias("_end"), F.lit(True).alias("_run_ok"))
    za = zones.select(F.col("zone_id"), F.lit(True).alias("_za_ok")).distinct()
    zb = zones.select(F.col("zone_id").alias("zone_b_id"), F.lit(True).alias("_zb_ok")).distinct()
    lat = F.col("latency_ms")
    run_ok = F.col("_run_ok").isNotNull()
    checks = [
        F.when(~run_ok, F.lit("unknown_run")),
        F.when(run_ok & ((F.col("ts") < F.col("_start")) | (F.col("ts") > F.col("_end"))), F.lit("outside_run")),
        F.when(~F.col("query_type").isin(*QUERY_TYPES), F.lit("bad_query_type")),
        F.when(F.col("_za_ok").isNull(), F.lit("unknown_zone")),
        F.when((F.col("query_type") == "q4") & F.col("_zb_ok").isNull(), F.lit("unknown_zone_b")),
        F.when(F.col("status").isNotNull() & ~F.col("status").isin(*STATUSES), F.lit("bad_status")),
        F.when(lat.isNotNull() & (F.isnan(lat) | (F.abs(lat) == float("inf")) | (lat < 0)), F.lit("bad_latency")),
    ]
    problems = F.array_sort(F.array_distinct(F.filter(F.array(*checks), lambda c: c.isNotNull())))
    d = distinct_requests(log)
    return (
        d.join(r, "run_id", "left")
        .join(za, "zone_id", "left")
        .join(zb, "zone_b_id", "left")
        .withColumn("problems", problems)
        .select(*d.columns, "problems")
    )


def cache_warmup_curve(log: DataFrame) -> DataFrame:
    """Cumulative hits and hit rate after each response of a run, in time order."""
    w = Window.partitionBy("run_id").orderBy("ts", "request_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        distinct_requests(log)
        .where(_answered())
        .select(
            "request_id",
            "run_id",
            F.count(F.lit(1)).over(w).alias("seq"),
            F.sum(F.when(_hit(), 1).otherwise(0)).over(w).cast("bigint").alias("cumulative_hits"),
        )
        .withColumn("cumulative_hit_rate", F.lit(100.0) * F.col("cumulative_hits") / F.col("seq"))
    )


_BISECTION_STEPS = 80


def fit_zipf_exponent(log: DataFrame, runs: DataFrame, zones: DataFrame, upper: float = 10.0) -> DataFrame:
    """Maximum-likelihood Zipf exponent per run over the ranked zones, in [0, upper].

    ``L(a) = -a * sum(c_z ln r_z) - n ln(sum over all zones of r_z^-a)`` is
    concave, so its slope falls with ``a``; the root of the slope is found by
    bisection inside the JVM (``aggregate`` over a fixed number of steps) on
    one small row per run holding the zone ranks, never on the log rows.
    """
    z = zones.select("zone_id", "zone_rank")
    ranks = z.agg(F.collect_list(F.col("zone_rank").cast("double")).alias("ranks"))
    counts = (
        distinct_requests(log)
        .join(z, "zone_id", "inner")
        .groupBy("run_id")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.sum(F.log(F.col("zone_rank").cast("double"))).alias("_c_ln_r"),
        )
    )
    slope = (
        "(-_c_ln_r + requests * aggregate(ranks, 0D, (acc, r) -> acc + power(r, -{a}) * ln(r))"
        " / aggregate(ranks, 0D, (acc, r) -> acc + power(r, -{a})))"
    )
    bisect = (
        f"aggregate(sequence(1, {_BISECTION_STEPS}), named_struct('lo', 0D, 'hi', {float(upper)}D), "
        f"(s, i) -> IF({slope.format(a='((s.lo + s.hi) / 2)')} > 0, "
        "named_struct('lo', (s.lo + s.hi) / 2, 'hi', s.hi), named_struct('lo', s.lo, 'hi', (s.lo + s.hi) / 2)), "
        "s -> (s.lo + s.hi) / 2)"
    )
    a = (
        f"CASE WHEN {slope.format(a='0D')} <= 0 THEN 0D "
        f"WHEN {slope.format(a=repr(float(upper)) + 'D')} >= 0 THEN {float(upper)}D "
        f"ELSE {bisect} END"
    )
    fitted = counts.crossJoin(F.broadcast(ranks)).withColumn("zipf_exponent", F.expr(a))
    loglik = F.expr("-zipf_exponent * _c_ln_r - requests * ln(aggregate(ranks, 0D, (acc, r) -> acc + power(r, -zipf_exponent)))")
    return (
        runs.select("run_id", "distribution")
        .join(fitted, "run_id", "inner")
        .select("run_id", "distribution", "requests", "zipf_exponent", loglik.alias("log_likelihood"))
    )
