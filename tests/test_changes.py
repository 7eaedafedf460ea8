"""The nightly archive, registrations and parsers, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from rollcall import schemas
from rollcall.operators import changes, registry
from rollcall.plans import change_jobs
from rollcall.plans.common import table
from rollcall.sources import roster, snapshots

FRIDAY, SATURDAY = dt.date(2026, 2, 13), dt.date(2026, 2, 14)
STAMP = "2026-02-14 00:00:00"


def rows(df) -> list[str]:
    return sorted(map(str, df.collect()))


def test_archive_and_upsert_again(spark, tiny, tmp_path):
    out = str(tmp_path / "a")
    assert rows(change_jobs.attendance_archive(spark, tiny, out=out)) == \
        rows(change_jobs.attendance_archive(spark, tiny, out=out))
    out = tmp_path / "u"
    first = rows(change_jobs.history_upsert(spark, tiny, out=str(out)))
    files = set(out.rglob("*"))
    assert rows(change_jobs.history_upsert(spark, tiny, out=str(out))) == first
    assert set(out.rglob("*")) == files
    best = {}
    for r in table(spark, tiny, "attendance_history").collect():
        key = r.student_id, r.class_id, r.attendance_date
        best[key] = max(best.get(key, (0, dt.datetime.min)), (1, r.archived_at, r.attendance_id))
    for r in table(spark, tiny, "attendance").collect():
        key = r.student_id, r.class_id, r.attendance_date
        place = 2, r.updated_at or dt.datetime.min, r.attendance_id
        best[key] = max(best.get(key, (0,)), place)
    assert len(first) == len(best)
    ids = sorted(v[2] for v in best.values())
    got = change_jobs.history_upsert(spark, tiny, out=str(out)).select("attendance_id").collect()
    assert sorted(r[0] for r in got) == ids


def test_registrations_in_order(spark):
    rng = random.Random(6)
    students = [(str(k), "A", f"t{k}", True, "7-A", None, None, k) for k in range(3)]
    requests = [(k, str(rng.randint(0, 60)), rng.choice(["hot", f"t{rng.randint(0, 60)}"]))
                for k in range(150)]
    ids, tags, expected = {s[0] for s in students}, {s[2] for s in students}, {}
    for line, student, tag in requests:
        expected[line] = ("duplicate_id" if student in ids else "tag_taken" if tag in tags else None)
        if expected[line] is None:
            ids.add(student), tags.add(tag)
    got = registry.register_students(
        spark.createDataFrame(students, schemas.STUDENTS),
        spark.createDataFrame(requests, "line_id long, student_id string, rfid string"))
    assert {r.line_id: r.reject_reason for r in got.collect()} == expected


def test_only_whole_json_objects_are_read(spark):
    entry = '{"timeIn": "2026-01-05 08:00:00", "status": "In"}'
    good = ['{"a": %s}' % entry, ' {"a": 1, "a": %s}\n' % entry, '{"a": {"x": [1, {"y": "]}"}]}}']
    bad = ['{"a": 1}] x', '{"a": 1}} x', '{"a": NaN}', '{"a": 1}, {"b": 2}', '{"a": 1} 5', "{'a': 1}",
           '{"a": 1}, "body": {"b": 2}', "null", "[1]", "", '{"a": 01}', '{"a": 1,}']
    at = dt.datetime(2026, 1, 5, 9)
    table_ = spark.createDataFrame([(k, "h", at, "file", b) for k, b in enumerate(good + bad)],
                                   schemas.SNAPSHOTS)
    assert sorted({r.snapshot_id for r in snapshots.entries(table_).collect()}) == [0, 1, 2]


def test_roster_keeps_other_backslashes(spark):
    line = "('1','O\\'A\\\\B \\x','04',1,'7-A',NULL,NULL,2),"
    good, _ = roster.parse_lines(spark.createDataFrame([(1, "f", line)], schemas.ROSTER_LINES))
    assert good.first().full_name == "O'A\\\\B \\x"


def test_an_out_without_a_real_time_changes_nothing(spark):
    at = lambda minute: dt.datetime(2026, 2, 13, 8, minute)
    att = spark.createDataFrame([(1, "s", "c", FRIDAY, "absent", None, None, "system", None, None),
                                 (2, "s2", "c", FRIDAY, "absent", None, None, "system", None, None)],
                                schemas.ATTENDANCE)
    entry = ("attendance_id long, snapshot_id long, written_at timestamp_ntz, status string, "
             "time_in string, time_out string, start_time int, attendance_date date")
    placed = [(1, 1, at(1), "Out", "", "2026-02-30 08:00:00", 28_000, FRIDAY),
              (2, 1, at(1), "Out", "", "garbage", 28_000, FRIDAY),
              (2, 2, at(2), "Out", "", "2026-02-13 08:02:00", 28_000, FRIDAY),
              (2, 3, at(3), "Out", "", "2026-02-13 08:03:00", 28_000, FRIDAY)]
    got = changes.apply_snapshot_entries(att, spark.createDataFrame(placed, entry))
    assert {r.attendance_id: (r.time_out, r.updated_at) for r in got.collect()} == {
        1: (None, None), 2: (at(2), at(2))}
