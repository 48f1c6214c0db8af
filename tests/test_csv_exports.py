"""CSV export ingest checked against a line-by-line parse with Python's csv module."""

from __future__ import annotations

import csv
import math

import pyarrow.parquet as pq

from tests.compare import assert_same_rows
from zonekit.sources import csv_exports as cx

LINES_DDL = "file_name string, line_no bigint, line string"
NUMERIC = ("latitude", "longitude", "area_in_meters", "confidence")


def _number(text):
    t = (text or "").strip()
    try:
        v = float(t)
    except ValueError:
        return None
    if not math.isfinite(v) or t.lower() in ("nan", "inf", "+inf", "-inf", "infinity", "-infinity", "+infinity"):
        return None
    if any(ch.isalpha() and ch not in "eE" for ch in t) or "_" in t:
        return None
    return v


def _code(text):
    t = (text or "").strip()
    return None if t == "" or t.lower() in ("na", "nan", "n/a") else t


def brute_force(rows):
    """Typed rows and per-file report from (file_name, line_no, line) tuples."""
    files = {}
    for f, n, line in rows:
        files.setdefault(f, []).append((n, line))
    typed, report = [], []
    for f, lines in files.items():
        header = [h.strip() for n, line in lines if n == 1 for h in next(csv.reader([line]))][:]
        usable = bool(header) and all(c in header for c in ("latitude", "longitude", "confidence"))
        data = [(n, line) for n, line in lines if n > 1]
        kept = 0
        if usable:
            for n, line in data:
                cells = next(csv.reader([line]), [])
                get = lambda c: cells[header.index(c)] if c in header and header.index(c) < len(cells) else None
                vals = {c: _number(get(c)) for c in NUMERIC}
                if vals["latitude"] is None or vals["longitude"] is None or vals["confidence"] is None:
                    continue
                kept += 1
                typed.append((f, n, vals["latitude"], vals["longitude"], vals["area_in_meters"], vals["confidence"], _code(get("full_plus_code"))))
        report.append((f, len(lines), len(data), usable, kept, len(data) - kept))
    return typed, report


def _run(lines):
    parsed, headers = cx.parse_exports(lines)
    typed, quarantined = cx.typed_rows(parsed), cx.quarantined_lines(parsed)
    return typed, quarantined, cx.file_report(lines, headers, typed)


def test_hand_built_exports(as_table):
    # Made-up export lines covering reordered headers, quoting and bad cells.
    rows = [
        ("a.csv", 1, " confidence , latitude,longitude,area_in_meters,full_plus_code"),
        ("a.csv", 2, '0.9,-2.5,36.8,"12.5",AB12+CD'),
        ("a.csv", 3, "0.8, -2.6 ,36.9,,  n/a "),
        ("a.csv", 4, "NA,-2.6,36.9,10,X"),
        ("a.csv", 5, "0.8,-2.6,inf,10,X"),
        ("a.csv", 6, "0.8,-2.6,36.9,abc,NaN"),
        ("a.csv", 7, "0.8,-2.6,36.9,abc,NaN"),
        ("a.csv", 8, "0.7,-2.7"),
        ("b.csv", 1, 'latitude,"note, with comma",longitude,confidence'),
        ("b.csv", 2, '-2.1,"he said ""hi"", twice",36.1,0.5'),
        ("b.csv", 3, '-2.2,plain,36.2,1e-1'),
        ("c.csv", 1, "latitude,longitude,area_in_meters"),
        ("c.csv", 2, "-2.1,36.1,5"),
        ("d.csv", 1, "latitude,longitude,confidence"),
    ]
    lines = as_table(rows, LINES_DDL)
    typed, quarantined, report = _run(lines)
    want_typed, want_report = brute_force(rows)
    assert_same_rows(typed, want_typed)
    assert_same_rows(report.drop("missing_columns"), want_report)
    assert sorted(r.line_no for r in quarantined.where("file_name = 'a.csv'").collect()) == [4, 5, 8]
    assert quarantined.where("file_name = 'c.csv'").count() == 0


def test_exports_match_brute_force(spark, sf001):
    path = f"{sf001}/building_csv_lines.parquet"
    rows = [tuple(r.values()) for r in pq.read_table(path, columns=["file_name", "line_no", "line"]).to_pylist()]
    typed, _, report = _run(spark.read.parquet(path))
    want_typed, want_report = brute_force(rows)
    assert_same_rows(typed, want_typed)
    assert_same_rows(report.drop("missing_columns"), want_report)
