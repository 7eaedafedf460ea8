"""Changes to the current attendance table.

Every operator returns the next version of the table (one row per
``attendance_id``) and, where events can be refused, the events with a
``reject_reason``.  Updates are joins: events are folded per target row with
aggregates (last In wins, first Out wins), then left-joined onto the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.clock import at_second, day_short, parse_local_time, second_of_day
from rollcall.operators.ledger import arrival_status
from rollcall.schemas import ATTENDANCE_COLUMNS, HISTORY_COLUMNS

KEY = ["student_id", "class_id", "attendance_date"]


def target_segments(attendance: DataFrame, segments: DataFrame) -> DataFrame:
    """Attendance rows with the second ranges in which their class is its
    teacher's chosen class on the row's date: ``attendance_id, student_id,
    class_id, attendance_date, start_time, seg_start, seg_end``."""
    a = attendance.select("attendance_id", *KEY, day_short(F.col("attendance_date")).alias("_day"))
    s = segments.select("class_id", F.col("day").alias("_sday"), "start_time", "seg_start",
                        "seg_end")
    return a.join(s, (a["class_id"] == s["class_id"]) & (a["_day"] == s["_sday"])) \
        .drop(s["class_id"]).drop("_day", "_sday")


def place_on_rows(events: DataFrame, targets: DataFrame, ts_col: str) -> DataFrame:
    """Events with ``student_id`` placed on the attendance rows of that student
    whose class is chosen at ``ts_col`` on ``date(ts_col)``.  Equi-join on
    (student_id, date) with a second-of-day range residual."""
    e = events.withColumn("_date", F.to_date(F.col(ts_col))) \
        .withColumn("_sod", second_of_day(F.col(ts_col)))
    t = targets.select(F.col("student_id").alias("_sid"), F.col("attendance_date").alias("_tdate"),
                       "attendance_id", "class_id", "attendance_date", "start_time", "seg_start",
                       "seg_end")
    cond = ((e["student_id"] == t["_sid"]) & (e["_date"] == t["_tdate"])
            & (t["seg_start"] <= e["_sod"]) & (e["_sod"] <= t["seg_end"]))
    return e.join(t, cond).drop("_sid", "_tdate", "_date", "_sod", "seg_start", "seg_end")


def overlay(attendance: DataFrame, changes: DataFrame) -> DataFrame:
    """Left-join per-row changes (``attendance_id`` plus ``new_*`` columns) and
    take each new value where it is set."""
    j = attendance.join(changes, "attendance_id", "left")
    cols = []
    for c in ATTENDANCE_COLUMNS:
        new = f"new_{c}"
        if new in changes.columns:
            cols.append(F.when(F.col(f"has_{c}"), F.col(new)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


def check_in_changes(placed_ins: DataFrame, grace: int) -> DataFrame:
    """Last In per row in (ts, order) order sets time_in, status and updated_at."""
    last = F.max_by(F.struct("ts", "start_time", "attendance_date"), F.struct("ts", "_order"))
    g = placed_ins.groupBy("attendance_id").agg(last.alias("_l"))
    t = F.col("_l.ts")
    return g.select("attendance_id", t.alias("new_time_in"),
                    arrival_status(t, F.col("_l.attendance_date"), F.col("_l.start_time"), grace)
                    .alias("new_status"), t.alias("new_updated_at"),
                    F.lit(True).alias("has_time_in"), F.lit(True).alias("has_status"),
                    F.lit(True).alias("has_updated_at"))


def apply_check_ins(attendance: DataFrame, placed_ins: DataFrame, grace: int = 900) -> DataFrame:
    """``placed_ins``: In transitions placed on rows (``attendance_id, ts, _order,
    start_time, attendance_date``)."""
    return overlay(attendance, check_in_changes(placed_ins, grace))


def apply_check_outs(attendance: DataFrame, placed_outs: DataFrame) -> DataFrame:
    """First Out per row fills an empty time_out and sets updated_at."""
    first = F.min_by(F.col("ts"), F.struct("ts", "_order"))
    g = placed_outs.groupBy("attendance_id").agg(first.alias("_t"))
    open_rows = attendance.filter(F.col("time_out").isNull()).select("attendance_id")
    g = g.join(open_rows, "attendance_id", "left_semi")
    ch = g.select("attendance_id", F.col("_t").alias("new_time_out"),
                  F.col("_t").alias("new_updated_at"), F.lit(True).alias("has_time_out"),
                  F.lit(True).alias("has_updated_at"))
    return overlay(attendance, ch)


def place_scans(trans: DataFrame, students: DataFrame, targets: DataFrame) -> DataFrame:
    """Transitions placed on the attendance rows of their card's holders whose class is chosen at
    ``ts``, with an ``_order`` tie-break column.

    The rows, which are few beside the log, are given their student's card and the time they
    cover, so transitions, which come grouped by card, stay where they are."""
    day = F.col("attendance_date")
    t = targets.join(students.select("student_id", F.col("rfid").alias("_rfid")), "student_id").select(
        "_rfid", "student_id", "attendance_id", "class_id", "attendance_date", "start_time",
        at_second(day, F.greatest("seg_start", F.lit(0))).alias("_from"),
        at_second(day, F.least("seg_end", F.lit(86_399)) + 1).alias("_until"))
    e = trans.select("scan_id", "uid", "ts", "status").withColumn("_order", F.col("scan_id"))
    return e.join(t, (e["uid"] == t["_rfid"]) & (e["ts"] >= t["_from"]) & (e["ts"] < t["_until"])) \
        .drop("_rfid", "_from", "_until")


# ---------------------------------------------------------------------------
# Manual events and remarks


def validate_events(events: DataFrame) -> DataFrame:
    """Adds ``reject_reason``, ``status_norm`` and ``event_time``.

    'missing_field' when student_id, status or timestamp is NULL or '';
    'bad_status' unless the lower-cased status is exactly in or out;
    'bad_timestamp' unless the timestamp (spaces trimmed) is a real
    ``yyyy-MM-dd HH:mm:ss`` local time.
    """
    def blank(c: str) -> Column:
        return F.col(c).isNull() | (F.col(c) == "")

    low = F.lower(F.col("status"))
    parsed = parse_local_time(F.trim(F.col("timestamp")))
    reason = (F.when(blank("student_id") | blank("status") | blank("timestamp"),
                     F.lit("missing_field"))
              .when(~low.isin("in", "out"), F.lit("bad_status"))
              .when(parsed.isNull(), F.lit("bad_timestamp")))
    ok = reason.isNull()
    return events.select("*", reason.alias("reject_reason"),
                         F.when(ok, low).alias("status_norm"),
                         F.when(ok, parsed).alias("event_time"))


def manual_event_outcomes(events: DataFrame, attendance: DataFrame, segments: DataFrame
                          ) -> tuple[DataFrame, DataFrame]:
    """(placed, outcomes).

    ``placed``: accepted events placed on target rows (one row per event and
    row).  ``outcomes``: every event with its ``reject_reason`` ('no_class',
    'no_row', or a validation reason; an 'out' that finds every target row
    already checked out is 'no_row'); NULL when it changed at least one row.
    """
    from rollcall.operators.timetable import chosen_class_at

    v = validate_events(events)
    ok = v.filter(F.col("reject_reason").isNull())
    with_class = chosen_class_at(ok, segments, "received_at")
    cls = with_class.filter(F.col("class_id").isNotNull())
    rows = attendance.select("attendance_id", *KEY, "time_out")
    placed = cls.join(rows, (cls["student_id"] == rows["student_id"])
                      & (cls["class_id"] == rows["class_id"])
                      & (F.to_date(cls["received_at"]) == rows["attendance_date"])) \
        .select(cls["event_id"], cls["received_at"], cls["status_norm"], cls["event_time"],
                rows["attendance_id"], rows["time_out"].alias("_old_out"))
    # An out changes a row only when it is the row's first out and the row had no time_out.
    outs = placed.filter(F.col("status_norm") == "out")
    first_out = outs.groupBy("attendance_id").agg(
        F.min(F.struct("received_at", "event_id")).alias("_first"))
    effective_outs = (outs.join(first_out, "attendance_id")
                      .filter(F.col("_old_out").isNull()
                              & (F.struct("received_at", "event_id") == F.col("_first")))
                      .select("event_id").distinct())
    effective = placed.filter(F.col("status_norm") == "in").select("event_id").distinct() \
        .unionByName(effective_outs)
    tried = placed.select("event_id").distinct().withColumn("_placed", F.lit(True))
    eff = effective.withColumn("_eff", F.lit(True))
    classed = with_class.select("event_id", F.col("class_id").isNotNull().alias("_has_class"))
    out = (v.select("event_id", "reject_reason").join(classed, "event_id", "left")
           .join(tried, "event_id", "left").join(eff, "event_id", "left"))
    reason = (F.when(F.col("reject_reason").isNotNull(), F.col("reject_reason"))
              .when(~F.col("_has_class"), F.lit("no_class"))
              .when(F.col("_placed").isNull() | F.col("_eff").isNull(), F.lit("no_row")))
    return placed, out.select("event_id", reason.alias("reject_reason"))


def apply_manual_events(attendance: DataFrame, placed: DataFrame) -> DataFrame:
    """'in': time_in = event time, status present, updated_at = received_at (last
    in wins).  'out': time_out = event time where empty (first out wins)."""
    order = F.struct("received_at", "event_id")
    ins = placed.filter(F.col("status_norm") == "in").groupBy("attendance_id").agg(
        F.max_by(F.struct("event_time", "received_at"), order).alias("_in"))
    outs = placed.filter((F.col("status_norm") == "out") & F.col("_old_out").isNull()) \
        .groupBy("attendance_id").agg(F.min_by(F.struct("event_time", "received_at"), order)
                                      .alias("_out"))
    ch = ins.join(outs, "attendance_id", "full")
    upd = F.greatest(F.col("_in.received_at"), F.col("_out.received_at"))
    ch = ch.select("attendance_id",
                   F.col("_in.event_time").alias("new_time_in"),
                   F.col("_in").isNotNull().alias("has_time_in"),
                   F.lit("present").alias("new_status"),
                   F.col("_in").isNotNull().alias("has_status"),
                   F.col("_out.event_time").alias("new_time_out"),
                   F.col("_out").isNotNull().alias("has_time_out"),
                   upd.alias("new_updated_at"), F.lit(True).alias("has_updated_at"))
    return overlay(attendance, ch)


def remark_outcomes(remarks: DataFrame, attendance: DataFrame, segments: DataFrame
                    ) -> tuple[DataFrame, DataFrame]:
    """(placed, outcomes) of teachers' remarks; reasons 'blank',
    'missing_student', 'no_class', 'no_row'."""
    from rollcall.operators.timetable import chosen_class_at

    blank = F.col("remark").isNull() | (F.regexp_replace("remark", r"^\s+|\s+$", "") == "")
    no_student = F.col("student_id").isNull() | (F.col("student_id") == "")
    r = remarks.withColumn("_pre", F.when(blank, F.lit("blank"))
                           .when(no_student, F.lit("missing_student")))
    ok = r.filter(F.col("_pre").isNull())
    with_class = chosen_class_at(ok, segments, "received_at")
    cls = with_class.filter(F.col("class_id").isNotNull())
    rows = attendance.select("attendance_id", *KEY)
    placed = cls.join(rows, (cls["student_id"] == rows["student_id"])
                      & (cls["class_id"] == rows["class_id"])
                      & (F.to_date(cls["received_at"]) == rows["attendance_date"])) \
        .select(cls["event_id"], cls["received_at"], cls["teacher_username"], cls["remark"],
                rows["attendance_id"])
    tried = placed.select("event_id").distinct().withColumn("_placed", F.lit(True))
    classed = with_class.select("event_id", F.col("class_id").isNotNull().alias("_has_class"))
    out = r.select("event_id", "_pre").join(classed, "event_id", "left") \
        .join(tried, "event_id", "left")
    reason = (F.when(F.col("_pre").isNotNull(), F.col("_pre"))
              .when(~F.col("_has_class"), F.lit("no_class"))
              .when(F.col("_placed").isNull(), F.lit("no_row")))
    return placed, out.select("event_id", reason.alias("reject_reason"))


def apply_remarks(attendance: DataFrame, placed: DataFrame) -> DataFrame:
    """Last remark per row in (received_at, event_id) order sets remark,
    recorded_by and updated_at."""
    last = F.max_by(F.struct("remark", "teacher_username", "received_at"),
                    F.struct("received_at", "event_id"))
    g = placed.groupBy("attendance_id").agg(last.alias("_r"))
    ch = g.select("attendance_id", F.col("_r.remark").alias("new_remark"),
                  F.col("_r.teacher_username").alias("new_recorded_by"),
                  F.col("_r.received_at").alias("new_updated_at"),
                  *[F.lit(True).alias(f"has_{c}") for c in ("remark", "recorded_by", "updated_at")])
    return overlay(attendance, ch)


# ---------------------------------------------------------------------------
# Archive, prefill and load


def to_history(attendance: DataFrame, stamp: str) -> DataFrame:
    """Current rows in history form: ``updated_at`` dropped, ``archived_at`` = stamp."""
    return attendance.withColumn("archived_at", F.lit(stamp).cast("timestamp_ntz")) \
        .select(*HISTORY_COLUMNS)


def archive_rows(history: DataFrame, attendance: DataFrame, stamp: str) -> DataFrame:
    """Rows to append: current rows not already archived with this stamp (so the
    archive of one stamp is idempotent)."""
    new = to_history(attendance, stamp)
    ident = ["attendance_id", *KEY, "archived_at"]
    return new.join(history.select(*ident), ident, "left_anti")


def absent_rows(pairs: DataFrame, date_col: Column | None = None) -> DataFrame:
    """Prefilled absent rows (recorded by system) for ``pairs`` of
    (student_id, class_id, attendance_date)."""
    return pairs.select(*KEY, F.lit("absent").alias("status"),
                        F.lit(None).cast("timestamp_ntz").alias("time_in"),
                        F.lit(None).cast("timestamp_ntz").alias("time_out"),
                        F.lit("system").alias("recorded_by"),
                        F.lit(None).cast("string").alias("remark"))


def with_new_ids(rows: DataFrame, existing: DataFrame) -> DataFrame:
    """Give ``rows`` attendance ids above every id in ``existing``: the largest
    existing id plus a distributed 1-based position in key order."""
    from rollcall.operators.reports import global_row_number

    top = existing.agg(F.coalesce(F.max("attendance_id"), F.lit(0))).scalar()
    n = global_row_number(rows, KEY, "_pos")
    return n.withColumn("attendance_id", (top + F.col("_pos")).cast("long")).drop("_pos")


def apply_snapshot_entries(attendance: DataFrame, placed: DataFrame, grace: int = 900
                           ) -> DataFrame:
    """Apply snapshot entries placed on rows (``attendance_id, written_at,
    snapshot_id, status, time_in, time_out`` text, ``start_time``,
    ``attendance_date``).

    In: time_in = timeIn parsed (NULL when not a real time), late or present
    (present when NULL), updated_at = written_at; the latest snapshot wins.
    Out: time_out = timeOut parsed where time_out is empty, updated_at = written_at;
    the first Out with a real time fills it, all others change nothing.
    """
    order = F.struct("written_at", "snapshot_id")
    p = placed.withColumn("_tin", parse_local_time(F.trim("time_in"))) \
        .withColumn("_tout", parse_local_time(F.trim("time_out")))
    ins = p.filter(F.col("status") == "In").groupBy("attendance_id").agg(
        F.max_by(F.struct("_tin", "written_at", "start_time", "attendance_date"), order)
        .alias("_in"))
    open_rows = attendance.filter(F.col("time_out").isNull()).select("attendance_id")
    outs = (p.filter((F.col("status") == "Out") & F.col("_tout").isNotNull())
            .join(open_rows, "attendance_id", "left_semi").groupBy("attendance_id")
            .agg(F.min_by(F.struct("_tout", "written_at"), order).alias("_fill"))
            .select("attendance_id", F.col("_fill._tout").alias("_out"),
                    F.col("_fill.written_at").alias("_out_at")))
    ch = ins.join(outs, "attendance_id", "full")
    tin = F.col("_in._tin")
    status = F.when(tin.isNull(), F.lit("present")).otherwise(
        arrival_status(tin, F.col("_in.attendance_date"), F.col("_in.start_time"), grace))
    ch = ch.select("attendance_id",
                   tin.alias("new_time_in"), F.col("_in").isNotNull().alias("has_time_in"),
                   status.alias("new_status"), F.col("_in").isNotNull().alias("has_status"),
                   F.col("_out").alias("new_time_out"),
                   F.col("_out").isNotNull().alias("has_time_out"),
                   F.greatest(F.col("_in.written_at"), F.col("_out_at")).alias("new_updated_at"),
                   F.lit(True).alias("has_updated_at"))
    return overlay(attendance, ch)
