"""Records of CSV files whose quoted texts may hold line breaks, read in parallel.

Spark can split a file only where lines end, which may be inside a quoted text.  Here
large files are split all the same: whether a line begins inside quotes follows from
the number of quotes before it, which a running sum gives within each part of a file
and a small table with one row for each part gives across them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name`` (path), ``line_no`` (number of the record, from 1) and ``line`` (its text) of all files in a folder.

    A record ends at a line feed outside quotes.  A quote that is never closed makes the
    rest of its file one record.
    """
    lines = spark.read.option("lineSep", "\n").text(folder).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("at"),
        "value",
        (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("quotes"),
    )
    before = Window.partitionBy("file_name", "part").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    lines = lines.withColumn("odd", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2)

    earlier = Window.partitionBy("file_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = lines.groupBy("file_name", "part").agg(F.sum("quotes").alias("quotes"), F.count_if(F.col("odd") == 0).alias("even_lines"), F.count("*").alias("lines"))
    parts = parts.withColumn("inside", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2)
    records = F.when(F.col("inside") == 0, F.col("even_lines")).otherwise(F.col("lines") - F.col("even_lines"))
    parts = parts.withColumn("records", records).withColumn("records_before", F.coalesce(F.sum("records").over(earlier), F.lit(0)))

    placed = lines.join(parts.select("file_name", "part", "inside", "records_before"), ["file_name", "part"])
    so_far = Window.partitionBy("file_name", "part").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    begins = (F.col("odd") == F.col("inside")).cast("bigint")
    numbered = placed.withColumn("line_no", F.col("records_before") + F.sum(begins).over(so_far))
    pieces = F.array_sort(F.collect_list(F.struct("part", "at", "value")))
    whole = F.array_join(F.transform(pieces, lambda piece: piece["value"]), "\n")
    return numbered.groupBy("file_name", "line_no").agg(whole.alias("line"))
