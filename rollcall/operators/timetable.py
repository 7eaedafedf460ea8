"""Matching instants to the timetable.

A class meets on its weekday between ``start_time`` and ``end_time`` seconds
after midnight, both bounds inclusive; a class that ends before it starts never
meets.  When several classes of one teacher are in session at once, the
*chosen* class is the one with the latest start, then the smallest class_id.

``chosen_segments`` resolves that rule once, on the timetable, into disjoint
``[seg_start, seg_end]`` second ranges per (teacher, day).  Events then find
their class with an equi-join on (teacher, day) -- or (student, day) through
enrollments -- plus a range check, never a join of every event to every class.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.clock import day_short, second_of_day

#: Enrollment types that schedule a student into a class.
SCHEDULED_TYPES = ["preset", "manual"]


def meeting_classes(classes: DataFrame) -> DataFrame:
    """Classes that can be in session at all (``start_time <= end_time``)."""
    return classes.filter(F.col("start_time") <= F.col("end_time"))


def probe_parts(ts: Column) -> tuple[Column, Column]:
    """Weekday name and whole second of day of an instant."""
    return day_short(ts), second_of_day(ts)


def active_classes(probes: DataFrame, classes: DataFrame, probe_key: str,
                   teacher_col: str = "teacher_username", ts_col: str = "received_at"
                   ) -> DataFrame:
    """Every class of the probe's teacher in session at the probe instant.

    One row per (probe, class) with ``class_id, start_time`` added.  Equi-join on
    (teacher, weekday) with a ``between`` residual.
    """
    day, sod = probe_parts(F.col(ts_col))
    p = probes.withColumn("_day", day).withColumn("_sod", sod)
    c = meeting_classes(classes).select(
        F.col("teacher_username").alias("_teacher"), F.col("day").alias("_cday"),
        "class_id", "start_time", "end_time")
    cond = ((p[teacher_col] == c["_teacher"]) & (p["_day"] == c["_cday"])
            & (c["start_time"] <= p["_sod"]) & (p["_sod"] <= c["end_time"]))
    return p.join(c, cond, "inner").drop("_teacher", "_cday", "_day", "_sod", "end_time")


def pick_active_class(matches: DataFrame, probe_key: str) -> DataFrame:
    """Keep one match per probe: latest ``start_time``, then smallest ``class_id``.

    A partial + final aggregate (``min_by``) instead of a sort per probe.
    """
    best = F.min_by(F.struct("class_id", "start_time"),
                    F.struct(-F.col("start_time"), F.col("class_id")))
    return (matches.groupBy(probe_key).agg(best.alias("_c"))
            .select(probe_key, "_c.class_id", "_c.start_time"))


def chosen_segments(classes: DataFrame) -> DataFrame:
    """Disjoint second ranges in which each class is its teacher's chosen class.

    Output: ``teacher_username, day, class_id, start_time, seg_start, seg_end``
    (closed ranges).  Built from elementary intervals between the class
    boundaries of each (teacher, day); a (teacher, day) has at most 86,401
    distinct boundaries, so the windows here stay small whatever the data size.
    """
    m = meeting_classes(classes).select("teacher_username", "day", "class_id",
                                        "start_time", "end_time")
    points = (m.select("teacher_username", "day",
                       F.explode(F.array(F.col("start_time"), F.col("end_time") + 1)).alias("p"))
              .distinct())
    w = Window.partitionBy("teacher_username", "day").orderBy("p")
    elem = (points.withColumn("q", F.lead("p").over(w))
            .filter(F.col("q").isNotNull())
            .select("teacher_username", "day", F.col("p").alias("seg_start"),
                    (F.col("q") - 1).alias("seg_end")))
    cover = elem.join(m, ["teacher_username", "day"]).filter(
        (F.col("start_time") <= F.col("seg_start")) & (F.col("seg_start") <= F.col("end_time")))
    best = F.min_by(F.struct("class_id", "start_time"),
                    F.struct(-F.col("start_time"), F.col("class_id")))
    return (cover.groupBy("teacher_username", "day", "seg_start", "seg_end")
            .agg(best.alias("_c"))
            .select("teacher_username", "day", "_c.class_id", "_c.start_time",
                    "seg_start", "seg_end"))


def chosen_class_at(events: DataFrame, segments: DataFrame, ts_col: str,
                    teacher_col: str = "teacher_username", how: str = "left") -> DataFrame:
    """Attach the teacher's chosen class at ``ts_col`` (``class_id``, ``start_time``).

    With ``how='left'`` events without a class in session keep NULLs.
    """
    day, sod = probe_parts(F.col(ts_col))
    e = events.withColumn("_day", day).withColumn("_sod", sod)
    s = segments.select(F.col("teacher_username").alias("_teacher"), F.col("day").alias("_sday"),
                        "class_id", "start_time", "seg_start", "seg_end")
    cond = ((e[teacher_col] == s["_teacher"]) & (e["_day"] == s["_sday"])
            & (s["seg_start"] <= e["_sod"]) & (e["_sod"] <= s["seg_end"]))
    return e.join(s, cond, how).drop("_teacher", "_sday", "_day", "_sod", "seg_start", "seg_end")


def scheduled_enrollments(student_classes: DataFrame, classes: DataFrame) -> DataFrame:
    """Distinct (student_id, class_id) with type exactly preset or manual whose
    class exists, with the class's ``day``, ``start_time`` and ``teacher_username``."""
    e = (student_classes.filter(F.col("enrollment_type").isin(SCHEDULED_TYPES))
         .select("student_id", "class_id").distinct())
    return e.join(classes.select("class_id", "day", "start_time", "end_time", "teacher_username"),
                  "class_id")


def enrolled_segments(enrollments: DataFrame, segments: DataFrame) -> DataFrame:
    """Per enrolled student, the ranges in which one of their classes is chosen:
    ``student_id, day, class_id, start_time, seg_start, seg_end``."""
    return (enrollments.select("student_id", "class_id")
            .join(segments.drop("teacher_username"), "class_id")
            .select("student_id", "day", "class_id", "start_time", "seg_start", "seg_end"))
