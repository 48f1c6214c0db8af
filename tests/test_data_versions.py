"""New buildings and right answers become current together."""

from __future__ import annotations

import json

import pytest

from zonekit.operators.result_store import same_json, verify_store
from zonekit.plans import inputs, version_jobs
from zonekit.sources.csv_exports import parse_exports, typed_rows
from zonekit.sources.data_versions import read_data_set


@pytest.fixture(scope="module")
def small(sf0001):
    return sf0001


def new_buildings(spark, folder):
    return typed_rows(parse_exports(inputs.csv_lines(spark, folder))[0])


def test_published_answers_hold_for_the_new_buildings(spark, small, tmp_path):
    root = str(tmp_path / "set")
    answers = version_jobs.publish_building_version(spark, small, root)
    namespace, buildings, store = read_data_set(spark, root)
    assert namespace == "ns-next" and buildings.count() == new_buildings(spark, small).count()
    assert store.count() == inputs.cached_results(spark, small).count() + answers.count()
    checked = verify_store(buildings, store.where("namespace = 'ns-next'")).collect()
    assert checked and all(r.matches for r in checked)
    assert answers.select("query_type", "box_a", "box_b", "confidence_min", "bins").distinct().count() == answers.count()


def test_a_stop_before_the_switch_leaves_the_old_version(spark, small, tmp_path, monkeypatch):
    def stopped(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(version_jobs, "answers_for_version", stopped)
    with pytest.raises(RuntimeError, match="stopped"):
        version_jobs.publish_building_version(spark, small, str(tmp_path / "set"))
    namespace, buildings, store = read_data_set(spark, str(tmp_path / "set"))
    assert namespace == "ns-main" and buildings.count() == inputs.clean(spark, small).count()
    assert store.count() == inputs.cached_results(spark, small).count()


def test_only_touched_answers_retire(spark, small, tmp_path):
    marked = version_jobs.retire_touched_answers(spark, small, str(tmp_path / "set")).collect()
    points = [(r.latitude, r.longitude, r.confidence) for r in new_buildings(spark, small).collect()]

    def inside(box, point):
        return box.lat_min <= point[0] <= box.lat_max and box.lon_min <= point[1] <= box.lon_max

    for row in marked:
        boxes = [row.box_a, row.box_b] if row.query_type == "q4" else [row.box_a]
        least = 0.0 if row.query_type == "q5" else row.confidence_min or 0.0
        usable = row.query_type in ("q1", "q2", "q3", "q4", "q5") and all(b is not None and None not in b for b in boxes)
        wanted = sum(p[2] >= least and any(inside(b, p) for b in boxes) for p in points) if usable else 0
        assert (row.new_buildings, row.retired) == (wanted, wanted > 0)
    assert {r.retired for r in marked} == {True, False}
    _, buildings, store = read_data_set(spark, str(tmp_path / "set"))
    assert buildings.count() == inputs.clean(spark, small).count() + len(points)
    elsewhere = inputs.cached_results(spark, small).where("namespace != 'ns-main'").count()
    assert store.count() == elsewhere + sum(not r.retired for r in marked)


@pytest.mark.parametrize("stored, same", [("1" + "0" * 400, False), ("1.0", True), ("[" * 100_000, None)])
def test_stored_texts_of_any_kind_are_compared(stored, same):
    assert same_json(f'{{"n": {stored}}}' if same is not None else stored, json.dumps({"n": 1})) is same
