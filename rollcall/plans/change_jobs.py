"""Jobs that change the current table or history: card check-ins and
check-outs, teachers' manual events and remarks, snapshots, bulk loads, the
archive, the nightly rollover and resets.

Inputs are never overwritten: a job writes the next version of a table into
its own folder under the shared checkpoint folder (``rollcall.workspace``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall import schemas
from rollcall.functions.clock import day_short
from rollcall.operators import changes as ch
from rollcall.operators import presence
from rollcall.operators import timetable as tt
from rollcall.operators.history import latest_per_key
from rollcall.operators.ledger import GRACE_SECONDS, span_dates
from rollcall.operators.reports import latest_attendance
from rollcall.plans.common import table, tables
from rollcall.sources import snapshots as snap
from rollcall.streaming.dated_store import DatedStore
from rollcall.workspace import run_folder, stored

ARCHIVE_STAMP = "2026-02-14 00:00:00"
NEXT_DATE = "2026-02-14"
LOAD_DATE = "2026-02-16"


def _placed_transitions(spark: SparkSession, root: str, status: str) -> tuple[DataFrame, DataFrame]:
    att, scans, students, classes = tables(spark, root, "attendance", "scans", "students",
                                           "classes")
    trans = presence.transitions(scans).filter(F.col("status") == status)
    targets = ch.target_segments(att, tt.chosen_segments(classes))
    return att, ch.place_scans(trans, students, targets)


def apply_check_ins(spark: SparkSession, root: str, grace: int = GRACE_SECONDS) -> DataFrame:
    """Card check-ins applied to the current table: the last In sets time_in and
    present or late; no row is inserted."""
    att, placed = _placed_transitions(spark, root, "In")
    return ch.apply_check_ins(att, placed, grace)


def apply_check_outs(spark: SparkSession, root: str) -> DataFrame:
    """Card check-outs applied to the current table: the first Out fills an empty time_out."""
    att, placed = _placed_transitions(spark, root, "Out")
    return ch.apply_check_outs(att, placed)


def validate_events(spark: SparkSession, root: str) -> DataFrame:
    """Manual events checked for missing fields, unknown status and bad timestamps."""
    v = ch.validate_events(table(spark, root, "manual_events"))
    return v.select("event_id", "reject_reason", "status_norm", "event_time")


def _manual(spark: SparkSession, root: str):
    att, events, classes = tables(spark, root, "attendance", "manual_events", "classes")
    placed, outcomes = ch.manual_event_outcomes(events, att, tt.chosen_segments(classes))
    return att, placed, outcomes


def manual_event_apply(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Teachers' manual check-ins and check-outs applied to the current table;
    refused events are written with their ``reject_reason``."""
    att, placed, outcomes = _manual(spark, root)
    path = out or run_folder(spark, "manual_events")
    outcomes.filter(F.col("reject_reason").isNotNull()).write.mode("overwrite") \
        .parquet(f"{path}/rejected")
    return ch.apply_manual_events(att, placed)


def change_summary(spark: SparkSession, root: str) -> DataFrame:
    """Manual events counted by outcome (NULL = applied)."""
    _, _, outcomes = _manual(spark, root)
    return outcomes.groupBy("reject_reason").agg(F.count(F.lit(1)).alias("n"))


def remark_apply(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Teachers' remarks applied to the rows of their class in session; refused
    remarks are written with their ``reject_reason``."""
    att, remarks, classes = tables(spark, root, "attendance", "remarks", "classes")
    placed, outcomes = ch.remark_outcomes(remarks, att, tt.chosen_segments(classes))
    path = out or run_folder(spark, "remarks")
    outcomes.filter(F.col("reject_reason").isNotNull()).write.mode("overwrite") \
        .parquet(f"{path}/rejected")
    return ch.apply_remarks(att, placed)


def load_attendance(spark: SparkSession, root: str, date: str = LOAD_DATE,
                    day: str = "Mon") -> DataFrame:
    """Bulk-append absent rows for every scheduled enrollment of a ``day`` class on
    ``date``, skipping keys that already exist."""
    att, sc, classes = tables(spark, root, "attendance", "student_classes", "classes")
    enr = tt.scheduled_enrollments(sc, classes).filter(F.col("day") == day)
    req = enr.select("student_id", "class_id", F.lit(date).cast("date").alias("attendance_date"))
    new = req.join(att.select(*ch.KEY), ch.KEY, "left_anti")
    rows = ch.with_new_ids(ch.absent_rows(new), att) \
        .withColumn("updated_at", F.lit(None).cast("timestamp_ntz"))
    return att.unionByName(rows.select(*schemas.ATTENDANCE_COLUMNS))


def prefill_absent(spark: SparkSession, root: str, start: str = "2026-01-05",
                   end: str = LOAD_DATE) -> DataFrame:
    """Absent rows for every scheduled enrollment and date with no record in the
    current table or the history."""
    att, hist, sc, classes = tables(spark, root, "attendance", "attendance_history",
                                    "student_classes", "classes")
    enr = tt.scheduled_enrollments(sc, classes)
    sess = enr.join(F.broadcast(span_dates(enr, start, end)), "day") \
        .select("student_id", "class_id", "attendance_date")
    known = att.select(*ch.KEY).unionByName(hist.select(*ch.KEY))
    new = sess.join(known, ch.KEY, "left_anti")
    return new.select(*ch.KEY, F.lit("absent").alias("status"), F.lit("system").alias("recorded_by"))


def archive_into(store: DatedStore, history: DataFrame, attendance: DataFrame, stamp: str) -> None:
    """Adds current rows to the log ``archived`` of ``store``, by date, stamped ``archived_at``.
    Rows that ``history`` or the log already holds with this stamp are not added again."""
    held = store.read_log("archived", schemas.ATTENDANCE_HISTORY, store.dates("archived"))
    stamped = F.col("archived_at") == F.lit(stamp).cast("timestamp_ntz")
    new = ch.archive_rows(history.unionByName(held).where(stamped), attendance, stamp)
    store.write("archived", new.select(*schemas.HISTORY_COLUMNS), "attendance_date")


def archived(store: DatedStore, history: DataFrame) -> DataFrame:
    """The stored history together with what was archived since."""
    return history.unionByName(
        store.read_log("archived", schemas.ATTENDANCE_HISTORY, store.dates("archived")))


def attendance_archive(spark: SparkSession, root: str, stamp: str = ARCHIVE_STAMP,
                       out: str | None = None) -> DataFrame:
    """Every history row plus every current row once, stamped ``archived_at``.  Only the current
    rows are written; archiving them again adds nothing."""
    att, hist = tables(spark, root, "attendance", "attendance_history")
    folder = out or run_folder(spark, "archive")
    store = DatedStore(spark, folder)
    archive_into(store, hist, att, stamp)
    store.commit()
    return archived(DatedStore(spark, folder), hist)


def rollover(store: DatedStore, attendance: DataFrame, history: DataFrame, classes: DataFrame,
             student_classes: DataFrame, date: str, stamp: str) -> None:
    """Nightly rollover: archives the current table and replaces it by absent rows for ``date``.

    The current table is the last one in ``store`` from before ``date``, or ``attendance`` if
    there is none.  Both changes count together or, if the run is interrupted, not at all; a
    date whose table exists is left as it is."""
    day = dt.date.fromisoformat(date)
    if day in store.dates("current"):
        return
    before = [d for d in store.dates("current") if d < day][-1:]
    if before:
        attendance = store.read("current", schemas.ATTENDANCE, before)
    archive_into(store, history, attendance, stamp)
    pairs = tt.scheduled_enrollments(student_classes, classes).filter(
        F.col("day") == day_short(F.lit(day))).select(
        "student_id", "class_id", F.lit(day).alias("attendance_date"))
    rows = ch.with_new_ids(ch.absent_rows(pairs), attendance).withColumn(
        "updated_at", F.lit(None).cast("timestamp_ntz"))
    store.write("current", rows.select(*schemas.ATTENDANCE_COLUMNS), "attendance_date", [day])
    store.commit()


def daily_rollover(spark: SparkSession, root: str, date: str = NEXT_DATE,
                   stamp: str = ARCHIVE_STAMP, out: str | None = None) -> DataFrame:
    """Archive the current table, empty it and prefill the new day; a second run
    for the same date changes nothing."""
    att, hist, sc, classes = tables(spark, root, "attendance", "attendance_history",
                                    "student_classes", "classes")
    folder = out or run_folder(spark, "rollover")
    rollover(DatedStore(spark, folder), att, hist, classes, sc, date, stamp)
    current = DatedStore(spark, folder).read("current", schemas.ATTENDANCE,
                                             [dt.date.fromisoformat(date)])
    return current.select("student_id", "class_id", "attendance_date", "status", "time_in",
                          "time_out", "recorded_by", "remark")


def history_upsert(spark: SparkSession, root: str, stamp: str = ARCHIVE_STAMP,
                   out: str | None = None) -> DataFrame:
    """History with exactly one row per attendance key, current rows replacing archived ones.

    Only dates that have current rows get a new version; a second run into the same folder finds
    them there and writes nothing."""
    att, hist = tables(spark, root, "attendance", "attendance_history")
    folder = out or run_folder(spark, "history_upsert")
    store = DatedStore(spark, folder)
    current = ch.to_history(latest_attendance(att).select(*schemas.ATTENDANCE_COLUMNS), stamp)
    dates = [r[0] for r in current.select("attendance_date").distinct().collect()]
    of_dates = F.col("attendance_date").isin(dates)
    rows = latest_per_key(hist.where(of_dates)).select(*schemas.HISTORY_COLUMNS) \
        .join(current.select(*ch.KEY), ch.KEY, "left_anti").select(*schemas.HISTORY_COLUMNS) \
        .unionByName(current.select(*schemas.HISTORY_COLUMNS))
    before = store.read("history", schemas.ATTENDANCE_HISTORY)
    same = [rows[c].eqNullSafe(before[c]) for c in schemas.HISTORY_COLUMNS]
    changed = sorted(r[0] for r in rows.join(before, same, "left_anti")
                     .select("attendance_date").distinct().collect())
    if changed:
        store.write("history", rows.where(F.col("attendance_date").isin(changed)),
                    "attendance_date", changed)
        store.commit()
    untouched = latest_per_key(hist.where(~of_dates)).select(*schemas.HISTORY_COLUMNS)
    return untouched.unionByName(
        DatedStore(spark, folder).read("history", schemas.ATTENDANCE_HISTORY))


def reset_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Empty six tables (schemas kept) and keep only users whose role is system or NULL."""
    path = out or run_folder(spark, "reset")
    for name in ("students", "courses", "classes", "student_classes", "attendance",
                 "attendance_history"):
        table(spark, root, name).limit(0).write.mode("overwrite").parquet(f"{path}/{name}")
    users = table(spark, root, "users")
    kept = users.filter((F.col("role") == "system") | F.col("role").isNull())
    kept.write.mode("overwrite").parquet(f"{path}/users")
    return spark.read.parquet(f"{path}/users")


# ---------------------------------------------------------------------------
# Snapshots


def snapshot_ingest(spark: SparkSession, root: str) -> DataFrame:
    """One row per card entry of every readable snapshot body."""
    e = snap.entries(table(spark, root, "snapshots"))
    return e.select("snapshot_id", "host", "written_at", "source", "uid", "time_in", "status",
                    "time_out")


def validate_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Whole-structure validity of each snapshot."""
    return snap.validate_snapshots(table(spark, root, "snapshots"))


def validate_entries(spark: SparkSession, root: str) -> DataFrame:
    """Per-entry check of readable snapshots."""
    return snap.validate_entries(snap.entries(table(spark, root, "snapshots")))


def merge_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Each host's final card state after its files and patches."""
    return snap.merge(table(spark, root, "snapshots"))


def snapshot_write(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Current card state from the reader log, written as tag-keyed JSON files."""
    state = presence.latest_state(presence.transitions(table(spark, root, "scans")))
    fmt = "yyyy-MM-dd HH:mm:ss"
    rows = stored(state.select("uid", "status", F.date_format("time_in", fmt).alias("time_in"),
                               F.date_format("time_out", fmt).alias("time_out")), "card-state")
    path = out or run_folder(spark, "snapshot_write")
    snap.write_state(rows, path)
    return rows


def snapshot_apply(spark: SparkSession, root: str, grace: int = GRACE_SECONDS) -> DataFrame:
    """Valid snapshots applied to the current table at the time each was written."""
    att, snaps, students, classes = tables(spark, root, "attendance", "snapshots", "students",
                                           "classes")
    valid = snap.validate_snapshots(snaps).filter("valid").select("snapshot_id")
    e = snap.entries(snaps).join(valid, "snapshot_id", "left_semi")
    ok = snap.validate_entries(e).filter("ok").select("snapshot_id", "uid")
    e = e.join(ok, ["snapshot_id", "uid"], "left_semi")
    people = students.select("student_id", F.col("rfid").alias("uid"))
    events = e.join(people, "uid").select("snapshot_id", "written_at", "student_id", "status",
                                          "time_in", "time_out")
    targets = ch.target_segments(att, tt.chosen_segments(classes))
    placed = ch.place_on_rows(events, targets, "written_at")
    return ch.apply_snapshot_entries(att, placed, grace)
