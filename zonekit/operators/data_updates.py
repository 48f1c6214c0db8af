"""What new buildings mean for stored answers: answer anew, or keep those they do not touch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonekit.operators.answering import MAX_CUTS, answer_questions
from zonekit.operators.pyramid import BOUNDS, box_totals, floor_to
from zonekit.operators.requests import QUESTION
from zonekit.operators.result_store import DEFAULT_TTL_SECONDS, boxes_complete, stored_questions
from zonekit.session import materialize


def answers_for_version(buildings: DataFrame, store: DataFrame, old: str, new: str, as_of, ttl_seconds: int = DEFAULT_TTL_SECONDS) -> DataFrame:
    """Store rows of namespace ``new`` that answer every question stored in ``old`` over ``buildings``.

    Each question gives one row, whether its stored answers are fresh or expired.
    """
    asked = stored_questions(store.where(F.col("namespace") == old)).where("_q_query_type IS NOT NULL")
    questions = materialize(asked.select(*(F.col(f"_q_{c}").alias(c) for c in QUESTION)).distinct())
    start = F.lit(as_of).cast("timestamp")
    return answer_questions(buildings, questions).select(
        F.lit(new).alias("namespace"),
        *QUESTION,
        "response",
        start.alias("computed_at"),
        (start + F.make_dt_interval(secs=F.lit(ttl_seconds))).alias("expires_at"),
    )


def _overlap() -> Column:
    """The box that lies in both boxes of a comparison; inverted if there is none."""
    sides = ((bound, F.greatest if bound.endswith("min") else F.least) for bound in BOUNDS)
    return F.struct(*(choose(F.col("box_a")[bound], F.col("box_b")[bound]).alias(bound) for bound, choose in sides))


def mark_touched(store: DataFrame, new_buildings: DataFrame) -> DataFrame:
    """Each stored answer with the number of ``new_buildings`` that it lacks, and ``retired`` if there are any.

    A comparison counts buildings in either box, those in both once.  Answers without a
    usable question lack none.  Boxes are looked up in totals of the new buildings, and
    the given data set is not read.
    """
    is_q4 = F.col("query_type") == "q4"
    threshold = F.when(F.col("query_type") == "q5", F.lit(0.0)).otherwise(F.coalesce("confidence_min", F.lit(0.0)))
    asked = store.where(boxes_complete()).select("box_a", F.when(is_q4, F.col("box_b")).alias("box_b"), threshold.alias("threshold"))
    areas = materialize(asked.distinct().withColumn("area_id", F.monotonically_increasing_id()))
    part = "struct<box:{0},sign:int>".format(store.schema["box_a"].dataType.simpleString())
    single = F.array(F.struct(F.col("box_a").alias("box"), F.lit(1).alias("sign")).cast(part))
    double = F.array(*(F.struct(box.alias("box"), F.lit(sign).alias("sign")).cast(part) for box, sign in ((F.col("box_a"), 1), (F.col("box_b"), 1), (_overlap(), -1))))
    parts = areas.select("area_id", "threshold", F.inline(F.when(F.col("box_b").isNull(), single).otherwise(double)))
    boxes = materialize(parts.select("box").distinct().withColumn("box_id", F.monotonically_increasing_id()))

    cuts = [row.threshold for row in areas.select("threshold").distinct().limit(MAX_CUTS + 1).collect()]
    if 0 < len(cuts) <= MAX_CUTS:
        new_buildings = new_buildings.withColumn("confidence", floor_to(F.col("confidence"), cuts)).where("confidence IS NOT NULL")
    inside = box_totals(new_buildings, boxes.select("box_id", "box.*")).select("box_id", "confidence", "n")
    counted = parts.join(boxes, "box").join(inside, "box_id").where("confidence >= threshold")
    counted = counted.groupBy("area_id").agg(F.sum(F.col("n") * F.col("sign")).alias("new_buildings"))
    found = areas.join(counted, "area_id").select(F.col("box_a").alias("_a"), F.col("box_b").alias("_b"), F.col("threshold").alias("_t"), "new_buildings")
    same = (F.col("box_a") == F.col("_a")) & F.when(is_q4, F.col("box_b")).eqNullSafe(F.col("_b")) & (threshold == F.col("_t"))
    marked = store.join(found, same & boxes_complete(), "left")
    n = F.coalesce("new_buildings", F.lit(0)).cast("bigint")
    return marked.select(*store.columns, n.alias("new_buildings"), (n > 0).alias("retired"))
