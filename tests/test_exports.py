"""Exports read back equal, whatever the values hold."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rollcall import schemas
from rollcall.plans import change_jobs, report_jobs
from rollcall.plans.common import table, tables

#: Made-up cell texts that a careless CSV file would change.
TEXTS = [None, "", " ", " a ", '"', 'say "hi", she', "one\ntwo", "a\r\nb\r", "\\N", "\\", "\\\\N",
         "007", "null", ",", "#x", "täb\t\U0001f600", "'", '""', "NaN", "true"]


def test_schedules_of_each_teacher(spark, tiny, tmp_path):
    got = report_jobs.schedule_export(spark, tiny, str(tmp_path)).collect()
    classes, courses = tables(spark, tiny, "classes", "courses")
    names = {r.course_code: r.course_name for r in courses.collect()}
    days = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
    clock = lambda s: f"{s // 3600:02d}:{s // 60 % 60:02d}:{s % 60:02d}"
    expected, place = [], {}
    known = [r for r in classes.collect() if r.course_code in names]
    for report, rows in (("day", [r for r in known if r.day == "Fri"]), ("week", known)):
        rank = lambda r: days.index(r.day) if r.day in days else -1
        for r in sorted(rows, key=lambda r: (r.teacher_username, rank(r), r.start_time, r.class_id)):
            key = report, r.teacher_username
            place[key] = place.get(key, 0) + 1
            expected.append((*key, place[key], names[r.course_code], r.course_code,
                             r.grade_section, r.day if report == "week" else None,
                             clock(r.start_time), clock(r.end_time)))
    assert sorted(map(str, expected)) == sorted(str(tuple(r)) for r in got)
    file = next((tmp_path / "day").rglob("*.csv"))
    assert file.read_text().splitlines()[0] == \
        '"Course Name","Course Code","Grade Section","Start Time","End Time"'


def test_roster_keeps_times_of_rows_without_status(spark, tmp_path):
    at = dt.datetime(2026, 2, 13, 7, 1)
    day = dt.date(2026, 2, 13)
    made_up = {
        "classes": [("c1", "M1", "7-A", "t", "Fri", 25_200, 28_800)],
        "students": [("001", "A, B", "x", True, "7-A", None, None, 1)],
        "student_classes": [("001", "c1", "preset", day)],
        "attendance": [(1, "001", "c1", day, None, at, None, "t", " note\n", at)]}
    for name, rows in made_up.items():
        spark.createDataFrame(rows, schemas.SCHOOL_TABLES[name]).write.parquet(
            str(tmp_path / f"{name}.parquet"))
    row = report_jobs.class_roster(spark, str(tmp_path)).first()
    assert (row.status, row.time_in, row.remark) == ("absent", at, " note\n")
    back = report_jobs.report_export(spark, str(tmp_path)).first()
    assert (back.status, back.time_in, back.remark) == (None, at, " note\n")


def test_written_card_states_are_not_worked_out_again(spark, tiny, capsys):
    rows = change_jobs.snapshot_write(spark, tiny)
    assert not rows.isEmpty()
    capsys.readouterr()
    rows.explain()
    assert "Exchange" not in capsys.readouterr().out
