"""Raw CSV building exports held as text lines: typed rows, quarantine, file report.

The input has one row per line of an export file: ``file_name``, ``line_no``
(1 is the header) and ``line``.  Columns are found by header name in any order,
so every file may order or omit columns differently.  Each line is parsed with
Spark's CSV reader (``from_csv``: comma separated, double-quote quoting,
doubled quotes inside quotes) into as many text cells as the widest header,
then each wanted column is taken from its position in its file's header.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonekit.functions.numbers import compact_double, trim_space
from zonekit.sources.buildings import NUMERIC, REQUIRED

# Text that stands for a missing plus code (compared lower-cased, trimmed).
MISSING_TEXT = ("na", "nan", "n/a")
# Header tables up to this many files are broadcast to the line parser.
BROADCAST_MAX_FILES = 200_000
CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
TEXT_COLUMNS = ("full_plus_code",)


def _cells(line: Column, width: int) -> Column:
    schema = ", ".join(f"c{i} string" for i in range(width))
    parsed = F.from_csv(line, schema, CSV_OPTIONS)
    return F.array(*[parsed[f"c{i}"] for i in range(width)])


def header_width(lines: DataFrame) -> int:
    """An upper bound on the number of cells of any header line (a single number)."""
    w = lines.where(F.col("line_no") == 1).agg(F.max(F.size(F.split("line", ",", -1)))).first()[0]
    return int(w or 1)


def file_headers(lines: DataFrame, width: int, texts: Sequence[str] = ()) -> DataFrame:
    """Per file: the 1-based position of each known column (0 when absent) and usability."""
    names = F.transform(_cells(F.col("line"), width), lambda c: trim_space(c))
    heads = lines.where(F.col("line_no") == 1).select("file_name", names.alias("_names"))
    heads = heads.dropDuplicates(["file_name"])
    pos = [F.array_position("_names", c).cast("int").alias(f"_pos_{c}") for c in (*NUMERIC, *TEXT_COLUMNS, *texts)]
    usable = F.lit(True)
    for c in REQUIRED:
        usable = usable & (F.array_position("_names", c) > 0)
    missing = F.concat_ws(", ", *[F.when(F.array_position("_names", c) == 0, F.lit(c)) for c in REQUIRED])
    return heads.select("file_name", *pos, usable.alias("usable"), F.when(~usable, missing).alias("missing_columns"))


def _attach(data: DataFrame, headers: DataFrame) -> DataFrame:
    """Join data lines to their file's header positions.

    The header table has one row per file; it is broadcast when the number of
    files is below ``BROADCAST_MAX_FILES``, otherwise a shuffle join is used
    (adaptive execution splits a file that holds a large share of the lines).
    """
    n_files = headers.count()
    side = F.broadcast(headers) if n_files <= BROADCAST_MAX_FILES else headers
    return data.join(side, "file_name", "inner")


def _cell(cells: Column, pos: str) -> Column:
    return F.when(F.col(pos) > 0, F.try_element_at(cells, F.col(pos)))


def _plus_code(text: Column) -> Column:
    t = trim_space(text)
    return F.when((t != "") & ~F.lower(t).isin(*MISSING_TEXT), t)


def parse_exports(lines: DataFrame, texts: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Parse export lines into (parsed lines, per-file headers).

    There is one parsed line per data line of a usable file, repeated lines
    included.  Numeric cells are finite decimals after trimming, else NULL.
    The columns ``texts`` are kept as they are written.
    ``reason`` tells why a line is to be dropped and is NULL for good ones.  Write
    the parsed lines before taking both ``typed_rows`` and ``quarantined_lines``.
    """
    width = header_width(lines)
    headers = file_headers(lines, width, texts)
    data = lines.where(F.col("line_no") > 1)
    joined = _attach(data.select("file_name", "line_no", "line"), headers.where("usable"))
    cells = _cells(F.col("line"), width)
    staged = joined.withColumn("_cells", cells).select(
        "file_name",
        F.col("line_no").cast("bigint").alias("line_no"),
        "line",
        *[compact_double(_cell(F.col("_cells"), f"_pos_{c}")).alias(c) for c in NUMERIC],
        _plus_code(_cell(F.col("_cells"), "_pos_full_plus_code")).alias("full_plus_code"),
        *[_cell(F.col("_cells"), f"_pos_{c}").alias(c) for c in texts],
    )
    reason = F.concat_ws("; ", *[F.when(F.col(c).isNull(), F.lit(f"missing {c}")) for c in REQUIRED])
    return staged.withColumn("reason", F.when(reason != "", reason)), headers


def typed_rows(parsed: DataFrame) -> DataFrame:
    """Parsed lines with latitude, longitude and confidence; ``area_in_meters`` may be NULL."""
    return parsed.where(F.col("reason").isNull()).drop("line", "reason")


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Dropped lines as they were read, with the reason."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def file_report(lines: DataFrame, headers: DataFrame, typed: DataFrame) -> DataFrame:
    """Per file: lines, data lines, usability, rows kept and rows dropped."""
    counts = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("line_no") > 1).alias("data_lines"),
    )
    kept = typed.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows_kept"))
    out = counts.join(headers.select("file_name", "usable", "missing_columns"), "file_name", "left").join(
        kept, "file_name", "left"
    )
    rows_kept = F.coalesce(F.col("rows_kept"), F.lit(0)).cast("bigint")
    return out.select(
        "file_name",
        "lines",
        "data_lines",
        F.coalesce(F.col("usable"), F.lit(False)).alias("usable"),
        rows_kept.alias("rows_kept"),
        (F.col("data_lines") - rows_kept).alias("rows_dropped"),
        F.coalesce(F.col("missing_columns"), F.when(F.col("usable").isNull(), F.lit("no header line"))).alias(
            "missing_columns"
        ),
    )
