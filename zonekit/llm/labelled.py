"""Labelled documents for training, with a third of all documents held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Largest number of labelled rows, give or take a few per cent, that a model is fitted on.
MAX_TRAINING_ROWS = 20_000
#: One labelled row in so many is kept apart from the others to calibrate or check a model.
CALIBRATION_PART = 4


def held_out(doc_id: Column | str) -> Column:
    """Whether a document's label may not be learned from; false without an id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """``doc_id``, ``text``, ``label`` (0.0 or 1.0) and ``calibrate`` of about ``max_rows`` labelled documents.

    Labels are chosen by a hash of their document's id.  That bounds their number, so
    they are broadcast and no text moves before it is chosen.  Rows without an id or label, and ids with labels that disagree, are
    left out.
    """
    usable = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
    usable = usable.groupBy("doc_id").agg(F.min(label).alias("low"), F.max(label).alias("high")).where("low = high")
    share = min(1.0, max_rows / max(1, usable.count()))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    chosen = usable.where(draw < int(share * 1_000_000))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    calibrate = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(CALIBRATION_PART)) == 0
    return texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", F.col("low").cast("double").alias("label"), calibrate.alias("calibrate"))


def share_of_ones(rows: DataFrame) -> float | None:
    """Share of label 1 if all rows have the same label, 0.0 without rows, else null: a model can be fitted."""
    low, high = rows.agg(F.min("label"), F.max("label")).first()
    return None if low != high else low or 0.0
