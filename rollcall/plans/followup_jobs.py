"""Reports that a school office acts on: notices to guardians, contact tracing, and checks of
readers and of manual check-ins against the card log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions import clock, tags
from rollcall.operators import changes, history, presence
from rollcall.operators import timetable as tt
from rollcall.plans import report_jobs
from rollcall.plans.common import CURRENT_DATE, tables
from rollcall.sources.scanlog import split_clean

NOTICE_SECOND = 13 * 3600


def absence_notices(spark: SparkSession, root: str, date: str = CURRENT_DATE,
                    second: int = NOTICE_SECOND) -> DataFrame:
    """Students absent from a class of ``date`` that was over at ``second`` of the day: their
    guardian's contact and the courses missed, in class order."""
    classes, courses, students = tables(spark, root, "classes", "courses", "students")
    over = tt.meeting_classes(classes).where(F.col("end_time") < second).join(
        courses.dropDuplicates(["course_code"]), "course_code", "left").select(
        "class_id", "start_time", F.coalesce("course_name", "course_code").alias("course"))
    missed = F.col("status") == "absent"
    entry = F.when(missed, F.struct("start_time", "class_id", "course"))
    found = (report_jobs.class_roster(spark, root, date).join(over, "class_id")
             .groupBy("student_id").agg(
                 F.count_if(missed).alias("n_missed"),
                 F.sort_array(F.collect_list(entry))["course"].alias("missed"),
                 F.every(missed).alias("all_missed")).where("n_missed > 0"))
    people = students.dropDuplicates(["student_id"]).select("student_id", "full_name",
                                                            "guardian_contact")
    return found.join(people, "student_id").select(
        "student_id", "full_name", "guardian_contact", "n_missed", "missed", "all_missed")


def class_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of students who sat in the same class at the same time: how often, for how long
    and when last.

    A stay without a usable check-out lasts until the class ends.  Stays meet only within one
    class on one date, so a pair costs no more than the class is large.  All dates of a class are
    worked on in one task, which moves each pair on once and not once for each date."""
    archive, classes = tables(spark, root, "attendance_history", "classes")
    day = F.col("attendance_date")
    begins, ends = clock.at_second(day, F.col("start_time")), clock.at_second(day, F.col("end_time"))
    left = F.when(F.col("time_out") >= F.col("time_in"), F.col("time_out"))
    stays = (history.latest_per_key(archive, "time_in", "time_out", together=["class_id"])
             .where("time_in is not null")
             .join(tt.meeting_classes(classes).select("class_id", "start_time", "end_time"), "class_id")
             .select("class_id", "attendance_date", "student_id",
                     F.greatest("time_in", begins).alias("since"),
                     F.least(F.coalesce(left, ends), ends).alias("until"))
             .where("since < until and attendance_date is not null"))
    present = stays.groupBy("class_id", "attendance_date").agg(
        F.array_sort(F.collect_list(F.struct("student_id", "since", "until"))).alias("all"))
    together = (present.select("attendance_date", "all", F.posexplode("all").alias("place", "a"))
                .select("attendance_date", "a", F.explode(F.slice(
                    "all", F.col("place") + 2, F.size("all"))).alias("b"))
                .where("a.student_id < b.student_id and a.since < b.until and b.since < a.until"))
    shared = F.timestamp_diff("MICROSECOND", F.greatest("a.since", "b.since"),
                              F.least("a.until", "b.until"))
    return together.groupBy(F.col("a.student_id").alias("student_a"),
                            F.col("b.student_id").alias("student_b")).agg(
        F.count(F.lit(1)).alias("n_sessions"), (F.sum(shared) / 6e7).alias("shared_minutes"),
        F.max("attendance_date").alias("last_date"))


def reader_rooms(spark: SparkSession, root: str) -> DataFrame:
    """The teacher in whose room each reader seems to stand: the one whose students, during
    their class, account for most of its accepted scans."""
    scans, students, classes, enrolled = tables(spark, root, "scans", "students", "classes",
                                                "student_classes")
    expected = (tt.scheduled_enrollments(enrolled, classes).select("student_id", "class_id")
                .join(tt.chosen_segments(classes).where("teacher_username is not null"), "class_id")
                .join(students.select("student_id", F.col("rfid").alias("uid")), "student_id")
                .select("uid", "day", "teacher_username", "seg_start", "seg_end").distinct())
    accepted = presence.debounce(scans).select("reader_id", "uid", "ts").checkpoint()
    day, second = tt.probe_parts(F.col("ts"))
    spoken = (accepted.withColumns({"day": day, "second": second}).join(expected, ["uid", "day"])
              .where("second between seg_start and seg_end")
              .groupBy("reader_id", "teacher_username").agg(F.count(F.lit(1)).alias("n_matched")))
    counted = accepted.groupBy("reader_id").agg(F.count(F.lit(1)).alias("n_scans"))
    best = F.min_by(F.struct("teacher_username", "n_matched"),
                    F.when(F.col("n_matched") > 0, F.struct(-F.col("n_matched"), "teacher_username")))
    return (counted.unionByName(spoken, allowMissingColumns=True).groupBy("reader_id")
            .agg(F.sum("n_scans").alias("n_scans"), best.alias("best"))
            .select("reader_id", "n_scans", "best.teacher_username",
                    F.coalesce("best.n_matched", F.lit(0)).alias("n_matched")))


def manual_checkin_audit(spark: SparkSession, root: str) -> DataFrame:
    """Manual check-ins against the card log: was the student's card read during that class
    ('class'), at another time of the date ('day') or not at all ('none')?  NULL where the
    registered card can't be one."""
    events, scans, students, classes, enrolled = tables(
        spark, root, "manual_events", "scans", "students", "classes", "student_classes")
    card = F.upper(tags.clean_uid(F.col("rfid")))
    cards = students.dropDuplicates(["student_id"]).select(
        "student_id", F.when(tags.is_well_formed(card), card).alias("card"))
    ins = changes.validate_events(events).where("status_norm = 'in'").select(
        "teacher_username", "student_id", "received_at")
    sessions = (tt.chosen_class_at(ins, tt.chosen_segments(classes), "received_at", how="inner")
                .groupBy("student_id", "class_id", F.to_date("received_at").alias("attendance_date"))
                .agg(F.count(F.lit(1)).alias("n_events"))
                .join(tt.scheduled_enrollments(enrolled, classes), ["student_id", "class_id"])
                .join(cards, "student_id"))
    seen = split_clean(scans)[0].select("uid", "scan_date", clock.second_of_day(F.col("ts"))
                                        .alias("second")).distinct()
    key = ["student_id", "class_id", "attendance_date"]
    within = F.col("second").between(F.col("start_time"), F.col("end_time"))
    matched = sessions.join(seen, (F.col("card") == F.col("uid"))
                            & (F.col("attendance_date") == F.col("scan_date")), "left")
    return matched.groupBy(*key, "teacher_username", "n_events", "card").agg(
        F.when(F.col("card").isNull(), F.lit(None)).when(F.max(within), "class")
        .when(F.count("second") > 0, "day").otherwise("none").alias("card_seen")).select(
        *key, "teacher_username", "n_events", "card_seen")
