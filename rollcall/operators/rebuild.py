"""Attendance rebuilt from its sources: enrollments, card scans, manual events and remarks.

Every change to a row has a place in one order: its time, then cards before manual events before
remarks, then the smaller id.  What the changes leave behind, one after another, can be read
from a few of them: the last In, the first Out and the last remark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators import ledger as lg
from rollcall.operators import timetable as tt
from rollcall.operators.changes import KEY, validate_events


def _card_times(trans: DataFrame, students: DataFrame, enrolled: DataFrame,
                segments: DataFrame) -> DataFrame:
    """When a card last came to each session, last came late and first left.  Only times are kept,
    as cards change nearly every row, teachers few."""
    moves = lg.applied_transitions(trans, students, tt.enrolled_segments(enrolled, segments))
    status = lg.arrival_status(F.col("ts"), F.col("attendance_date"), F.col("start_time"))
    is_in, is_out = (F.lower("status") == does for does in ("in", "out"))
    return moves.groupBy(*KEY).agg(
        F.max(F.when(is_in, F.col("ts"))).alias("card_in"),
        F.max(F.when(is_in & (status == "late"), F.col("ts"))).alias("card_late"),
        F.min(F.when(is_out, F.col("ts"))).alias("card_out"))


def _placed(sent: DataFrame, enrolled: DataFrame, segments: DataFrame, start: str, end: str
            ) -> DataFrame:
    """What teachers sent, with the class chosen at ``received_at`` and why it can't apply: the
    ``reason`` already found, no class in session, or no row of that student."""
    placed = tt.chosen_class_at(sent, segments, "received_at").withColumn(
        "attendance_date", F.to_date("received_at"))
    rows = enrolled.select("student_id", "class_id", F.lit(True).alias("has_row"))
    in_span = F.col("attendance_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    return placed.join(rows, ["student_id", "class_id"], "left").withColumn(
        "reject_reason", F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.col("class_id").isNull(), "no_class")
        .when(F.col("has_row").isNull() | ~in_span, "no_row"))


def rebuild_attendance(trans: DataFrame, students: DataFrame, classes: DataFrame,
                       student_classes: DataFrame, events: DataFrame, remarks: DataFrame,
                       start: str, end: str) -> tuple[DataFrame, DataFrame]:
    """``(rows, rejected)``: the attendance rows of every scheduled session of the span, and the
    manual events and remarks that apply to none, by ``source`` and ``event_id``, with a
    ``reject_reason``.

    An In by card is late more than the grace after the class began, one by a teacher never is.
    An Out only fills an empty ``time_out``."""
    enrolled, segments = tt.scheduled_enrollments(student_classes, classes), \
        tt.chosen_segments(classes)
    events = _placed(validate_events(events).withColumnRenamed("reject_reason", "reason"),
                     enrolled, segments, start, end)
    blank = F.coalesce(F.regexp_replace("remark", r"^\s+|\s+$", ""), F.lit("")) == ""
    nobody = F.coalesce("student_id", F.lit("")) == ""
    remarks = _placed(remarks.withColumn("reason", F.when(blank, "blank")
                                         .when(nobody, "missing_student")),
                      enrolled, segments, start, end)

    applied = F.col("reject_reason").isNull()
    sent = events.where(applied).select(
        *KEY, "received_at", "event_id", F.col("status_norm").alias("does"),
        F.col("event_time").alias("time"), F.lit("present").alias("status")).unionByName(
        remarks.where(applied).select(*KEY, "received_at", "event_id", F.lit("remark").alias("does"),
                                      "remark", "teacher_username"), allowMissingColumns=True)

    def one(pick, does: str, *columns: str):
        is_it, place = F.col("does") == does, F.struct("received_at", "event_id")
        value = F.struct(F.col("received_at").alias("at"), *columns)
        return pick(F.when(is_it, value), F.when(is_it, place))

    by_teacher = sent.groupBy(*KEY).agg(
        one(F.max_by, "in", "time", "status").alias("came"),
        one(F.min_by, "out", "time").alias("left"),
        one(F.max_by, "remark", "remark", "teacher_username").alias("noted"))
    rows = lg.sessions(enrolled, lg.span_dates(enrolled, start, end)).select(*KEY) \
        .join(_card_times(trans, students, enrolled, segments), KEY, "left") \
        .join(by_teacher, KEY, "left")

    # At one instant the card comes first: the last In is then the teacher's, the first Out is not.
    late = F.when(F.col("card_late") == F.col("card_in"), "late").otherwise("present")
    card_in = F.struct(F.col("card_in").alias("at"), F.col("card_in").alias("time"),
                       late.alias("status"))
    card_out = F.struct(F.col("card_out").alias("at"), F.col("card_out").alias("time"))
    came_by_card = F.col("card_in").isNotNull() & (F.col("came").isNull()
                                                   | (F.col("card_in") > F.col("came.at")))
    left_by_card = F.col("card_out").isNotNull() & (F.col("left").isNull()
                                                    | (F.col("card_out") <= F.col("left.at")))
    rows = rows.withColumns({"came": F.when(came_by_card, card_in).otherwise(F.col("came")),
                             "left": F.when(left_by_card, card_out).otherwise(F.col("left"))})
    rejected = [t.where(~applied).select(F.lit(name).alias("source"), "event_id", "reject_reason")
                for name, t in (("manual_events", events), ("remarks", remarks))]
    return rows.select(
        *KEY, F.coalesce("came.status", F.lit("absent")).alias("status"),
        F.col("came.time").alias("time_in"), F.col("left.time").alias("time_out"),
        F.coalesce("noted.teacher_username", F.lit("system")).alias("recorded_by"),
        F.col("noted.remark").alias("remark"),
        F.greatest("came.at", "left.at", "noted.at").alias("updated_at")), \
        rejected[0].unionByName(rejected[1])
