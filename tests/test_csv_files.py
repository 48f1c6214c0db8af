"""CSV files with line breaks in quotes, cut into small parts, against Python's csv module."""

from __future__ import annotations

import csv
import io
import random

from zonekit.plans.export_jobs import load_csv_folder
from zonekit.sources.csv_files import read_records


def test_records_do_not_depend_on_how_files_are_split(spark, tmp_path):
    rng = random.Random(4)
    files = {}
    for name in ("a.csv", "b.csv"):
        text = io.StringIO()
        writer = csv.writer(text, lineterminator="\n")
        writer.writerow(["note", "latitude", "confidence", "longitude"])
        for i in range(400):
            writer.writerow([rng.choice(("plain", 'a "quoted"\nword', "\n\n", ",\n" * rng.randrange(40), "")), i / 100, 0.5, "x" if i % 50 == 0 else 2])
        (tmp_path / name).write_text(text.getvalue())
        files[name] = list(csv.reader(io.StringIO(text.getvalue())))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        found = read_records(spark, str(tmp_path)).collect()
        loaded = load_csv_folder(spark, str(tmp_path), ["note"]).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    for name, rows in files.items():
        records = [r.line for r in sorted((r for r in found if r.file_name.endswith(name)), key=lambda r: r.line_no)]
        assert [next(csv.reader(io.StringIO(record))) for record in records] == rows
        kept = {(r.line_no, r.note or "", r.latitude) for r in loaded if r.file_name.endswith(name)}
        assert kept == {(i + 1, row[0], float(row[1])) for i, row in enumerate(rows) if i and row[3] != "x"}
