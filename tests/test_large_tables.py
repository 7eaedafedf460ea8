"""What jobs over large tables move between tasks, read from their plans and files."""

from __future__ import annotations

import datetime as dt
import re

from rollcall import schemas
from rollcall.operators import changes, history, presence
from rollcall.plans import followup_jobs, scan_jobs
from rollcall.workspace import run_folder

SCANS = "scan_id long, reader_id string, uid string, ts timestamp_ntz"
MONDAY = dt.datetime(2026, 1, 5, 8)


def plan(df) -> str:
    """The plan from before it runs, without broadcasts, as with tables too large for them."""
    conf, size = df.sparkSession.conf, "spark.sql.autoBroadcastJoinThreshold"
    before = conf.get(size)
    conf.set(size, "-1")
    try:
        return df.select("*")._jdf.queryExecution().executedPlan().toString()
    finally:
        conf.set(size, before)


def moves_by(df, *columns: str) -> int:
    """How often rows are moved by exactly these columns."""
    keys = ", ".join(rf"{c}#\d+L?" for c in columns)
    return len(re.findall(rf"Exchange hashpartitioning\({keys}, \d+\)", plan(df)))


def school(spark):
    accepted = spark.createDataFrame([(1, "R1", "AA", MONDAY), (2, "R1", "BB", MONDAY)], SCANS)
    students = spark.createDataFrame([("s1", "AA"), ("s2", "BB")], "student_id string, rfid string")
    return presence.toggle(accepted), students


def test_scans_stay_grouped_by_card_when_they_meet_rows(spark):
    trans, students = school(spark)
    day = MONDAY.date()
    targets = spark.createDataFrame(
        [(1, "s1", "c1", day, 28_000, 28_000, 28_800), (2, "s2", "c1", day, 28_000, 28_000, 28_799)],
        "attendance_id long, student_id string, class_id string, attendance_date date, "
        "start_time int, seg_start int, seg_end int")
    placed = changes.place_scans(trans, students, targets)
    assert [(r.attendance_id, r.scan_id) for r in placed.collect()] == [(1, 1)]
    assert moves_by(placed, "student_id", "_date") == 0 and moves_by(placed, "uid") == 1


def test_latest_rows_move_before_they_are_sorted_and_only_as_asked(spark):
    rows = spark.createDataFrame(
        [(k, "s", "c", MONDAY.date(), f"status {k}", "remark", MONDAY) for k in (1, 3, 2)],
        "attendance_id long, student_id string, class_id string, attendance_date date, "
        "status string, remark string, archived_at timestamp_ntz")
    latest = history.latest_per_key(rows, "status")
    assert [tuple(r) for r in latest.collect()] == [("s", "c", MONDAY.date(), "status 3")]
    steps = plan(latest)
    assert steps.rindex("Aggregate") < steps.index("Exchange") and "max_by(struct(remark" not in steps


def test_sketches_are_kept_for_own_days_only(spark):
    root = run_folder(spark, "scans-test")
    spark.createDataFrame([(1, "R1", "AA BB CC DD", MONDAY)] * 2, SCANS).write.parquet(
        f"{root}/scans.parquet")
    tags = scan_jobs.distinct_tags_per_day_approx(spark, root)
    assert [r.approx_tags for r in tags.collect()] == [1.0]
    steps = plan(tags)
    assert steps.rindex("approx_count_distinct") < steps.index("Exchange")


def test_all_dates_of_a_class_share_a_task_when_contacts_are_found(spark, tmp_path):
    days = [MONDAY + dt.timedelta(weeks=k) for k in range(3)]
    spark.createDataFrame(
        [(k * 10 + n, f"s{n}", "c1", day.date(), "present", day, None, "t", None, day)
         for k, day in enumerate(days) for n in range(3)], schemas.ATTENDANCE_HISTORY) \
        .write.parquet(f"{tmp_path}/attendance_history.parquet")
    spark.createDataFrame([("c1", "7-A", "M1", "t", "Mon", 28_800, 32_400)], schemas.CLASSES) \
        .write.parquet(f"{tmp_path}/classes.parquet")
    found = followup_jobs.class_contacts(spark, str(tmp_path))
    assert {tuple(r) for r in found.collect()} == {
        (a, b, 3, 180.0, days[-1].date()) for a, b in (("s0", "s1"), ("s0", "s2"), ("s1", "s2"))}
    assert moves_by(found, "class_id", "attendance_date") == 0 and moves_by(found, "class_id") > 0


def test_tags_of_scans_are_cleaned_and_packed_without_replacing_by_pattern(spark):
    scans = spark.createDataFrame(
        [(1, "R1", " \t0A 00 FF 1B\r\n", MONDAY), (2, "R1", "0a 00 FF 1B ", MONDAY),
         (3, "R1", " \n", MONDAY), (4, "R2", None, MONDAY)], SCANS)
    assert [(r.scan_id, r.uid) for r in presence.clean_scans(scans).collect()] == [
        (1, "0A 00 FF 1B"), (2, "0a 00 FF 1B")]
    back = presence.unpacked(presence.packed(presence.clean_scans(scans)))
    assert sorted(r.uid for r in back.collect()) == ["0A 00 FF 1B", "0a 00 FF 1B"]
    assert "regexp_replace" not in plan(back)
