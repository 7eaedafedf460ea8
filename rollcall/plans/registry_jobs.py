"""Registration and timetable/enrollment checking jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from rollcall.operators import presence
from rollcall.operators import registry as rg
from rollcall.operators import timetable as tt
from rollcall.plans.common import table, tables
from rollcall.sources import roster
from rollcall.workspace import run_folder

ENROLL_DATE = "2026-02-16"


def roster_import(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Student records parsed from SQL dump lines; unparsable tuple lines are
    quarantined.  Both are written to a staging folder."""
    good, bad = roster.parse_lines(table(spark, root, "roster_lines"))
    path = out or run_folder(spark, "roster_import")
    bad.write.mode("overwrite").parquet(f"{path}/quarantine")
    good.write.mode("overwrite").parquet(f"{path}/students")
    return spark.read.parquet(f"{path}/students")


def registry_repairs(spark: SparkSession, root: str) -> DataFrame:
    """Students whose card or section matches nothing only because of case or outer white space,
    with the value that would match and what it gains."""
    students, classes, scans = tables(spark, root, "students", "classes", "scans")
    return rg.tag_repairs(students, presence.distinct_scans(scans)).unionByName(
        rg.section_repairs(students, classes))


def student_registration(spark: SparkSession, root: str, date: str = ENROLL_DATE,
                         out: str | None = None) -> DataFrame:
    """Register parsed roster students: refuse repeated ids and taken tags, clear
    irregular sections, append, and enroll regular students by section."""
    lines, students, classes = tables(spark, root, "roster_lines", "students", "classes")
    requests, _ = roster.parse_lines(lines)
    decided = rg.register_students(students, requests)
    accepted = decided.filter(F.col("reject_reason").isNull()).withColumn(
        "grade_section", F.when(F.col("is_regular"), F.col("grade_section")))
    enroll = rg.enroll_by_section(accepted, classes, date)
    counts = enroll.groupBy("student_id").agg(F.count(F.lit(1)).cast("int").alias("_n"))
    path = out or run_folder(spark, "student_registration")
    accepted.drop("line_id", "reject_reason").write.mode("overwrite").parquet(f"{path}/students")
    enroll.write.mode("overwrite").parquet(f"{path}/student_classes")
    decided.filter(F.col("reject_reason").isNotNull()).write.mode("overwrite") \
        .parquet(f"{path}/rejected")
    acc_counts = accepted.select("line_id", "student_id").join(counts, "student_id", "left")
    out_df = decided.select("line_id", "student_id", "reject_reason").join(
        acc_counts.select("line_id", "_n"), "line_id", "left")
    return out_df.select("line_id", "student_id", "reject_reason",
                         F.coalesce("_n", F.lit(0)).cast("int").alias("enrolled"))


def tag_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Roster requests whose tag already belongs to a student."""
    lines, students = tables(spark, root, "roster_lines", "students")
    requests, _ = roster.parse_lines(lines)
    taken = students.select("rfid")
    return requests.join(taken, "rfid", "left_semi").select("line_id", "student_id", "rfid")


def register_courses(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """A course requested for every course code the timetable uses."""
    courses, classes = tables(spark, root, "courses", "classes")
    req = classes.select("course_code").distinct().withColumn("course_name", F.col("course_code"))
    r = rg.register_keyed(courses, req, "course_code", "course_code")
    path = out or run_folder(spark, "register_courses")
    courses.unionByName(r.filter(F.col("reject_reason").isNull()).select("course_code",
                                                                         "course_name")) \
        .write.mode("overwrite").parquet(f"{path}/courses")
    return r.select("course_code", "reject_reason")


def _seconds(hhmm):
    """Seconds after midnight of ``HH:mm`` text."""
    return F.substring(hhmm, 1, 2).cast("int") * 3600 + F.substring(hhmm, 4, 2).cast("int") * 60


def enroll_by_section(spark: SparkSession, root: str, date: str = ENROLL_DATE) -> DataFrame:
    """Preset enrollments of every regular student in every class of their section."""
    students, classes = tables(spark, root, "students", "classes")
    return rg.enroll_by_section(students, classes, date)


def enroll_manual(spark: SparkSession, root: str, date: str = ENROLL_DATE) -> DataFrame:
    """Manual enrollments of irregular students from their listed classes."""
    students, sc = tables(spark, root, "students", "student_classes")
    manual = sc.filter(F.col("enrollment_type") == "manual").select("student_id", "class_id")
    lists = manual.groupBy("student_id").agg(
        F.array_sort(F.collect_set("class_id")).alias("class_ids"))
    req = students.filter(~F.col("is_regular")).select("student_id").join(
        lists, "student_id", "left").withColumn(
        "class_ids", F.coalesce("class_ids", F.array().cast("array<string>")))
    return rg.enroll_listed(req, date)


def reenroll(spark: SparkSession, root: str, date: str = ENROLL_DATE,
             out: str | None = None) -> DataFrame:
    """Replace all enrollments with the section join and report kept, added and
    dropped pairs."""
    students, classes, sc = tables(spark, root, "students", "classes", "student_classes")
    new = rg.enroll_by_section(students, classes, date, regular_only=False)
    old = sc.groupBy("student_id", "class_id").agg(
        F.min_by("enrollment_type", F.struct("enrollment_date", "enrollment_type"))
        .alias("enrollment_type"), F.min("enrollment_date").alias("enrollment_date"))
    path = out or run_folder(spark, "reenroll")
    new.write.mode("overwrite").parquet(f"{path}/student_classes")
    flagged = new.join(old.select("student_id", "class_id").withColumn("_old", F.lit(True)),
                       ["student_id", "class_id"], "left")
    kept_added = flagged.select(
        "student_id", "class_id", "enrollment_type", "enrollment_date",
        F.when(F.col("_old"), F.lit("kept")).otherwise(F.lit("added")).alias("change"))
    dropped = old.join(new.select("student_id", "class_id"), ["student_id", "class_id"],
                       "left_anti").withColumn("change", F.lit("dropped"))
    return kept_added.unionByName(dropped)


def enrollment_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Enrollment pairs that point nowhere, repeat, carry an unknown type or
    contradict the student's section; one row per (pair, reason)."""
    sc, students, classes = tables(spark, root, "student_classes", "students", "classes")
    t = F.col("enrollment_type")
    pairs = sc.groupBy("student_id", "class_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.bool_or(t.isNull() | ~t.isin("preset", "manual")).alias("_bad_type"),
        F.bool_or(F.coalesce(t == "preset", F.lit(False))).alias("_preset"))
    s = students.select("student_id", F.col("grade_section").alias("_s_sec"),
                        F.lit(True).alias("_s_ok")).dropDuplicates(["student_id"])
    c = classes.select("class_id", F.col("grade_section").alias("_c_sec"),
                       F.lit(True).alias("_c_ok"))
    j = pairs.join(s, "student_id", "left").join(c, "class_id", "left")
    s_ok, c_ok = F.col("_s_ok").isNotNull(), F.col("_c_ok").isNotNull()
    mismatch = F.col("_preset") & s_ok & c_ok & ~F.col("_s_sec").eqNullSafe(F.col("_c_sec"))
    reasons = F.array_compact(F.array(
        F.when(~s_ok, F.lit("unknown_student")), F.when(~c_ok, F.lit("unknown_class")),
        F.when(F.col("_bad_type"), F.lit("bad_type")),
        F.when(F.col("n_rows") > 1, F.lit("duplicate")),
        F.when(mismatch, F.lit("section_mismatch"))))
    return j.select("student_id", "class_id", F.explode(reasons).alias("reason"), "n_rows")


def timetable_conflicts(spark: SparkSession, root: str, bin_seconds: int = 3600) -> DataFrame:
    """Pairs of one teacher's classes on one day whose times overlap.

    Interval join by time bins: class A is listed under every bin it covers,
    class B only under the bin of its start; a pair meets once, in the bin of
    the later start, so only classes that are near each other are compared."""
    m = tt.meeting_classes(table(spark, root, "classes")).filter(
        F.col("start_time") < F.col("end_time")).select(
        "teacher_username", "day", "class_id", "start_time", "end_time")
    a = m.select("teacher_username", "day", F.col("class_id").alias("a_id"),
                 F.col("start_time").alias("a_start"), F.col("end_time").alias("a_end"),
                 F.explode(F.sequence(F.floor(F.col("start_time") / bin_seconds),
                                      F.floor((F.col("end_time") - 1) / bin_seconds)))
                 .alias("_bin"))
    b = m.select("teacher_username", "day", F.col("class_id").alias("b_id"),
                 F.col("start_time").alias("b_start"), F.col("end_time").alias("b_end"),
                 F.floor(F.col("start_time") / bin_seconds).alias("_bin"))
    later = (F.col("b_start") > F.col("a_start")) | (
        (F.col("b_start") == F.col("a_start")) & (F.col("b_id") > F.col("a_id")))
    j = a.join(b, ["teacher_username", "day", "_bin"]).filter(
        later & (F.col("b_start") < F.col("a_end")))
    overlap = F.least("a_end", "b_end") - F.col("b_start")
    return j.select("teacher_username", "day", F.least("a_id", "b_id").alias("class_a"),
                    F.greatest("a_id", "b_id").alias("class_b"),
                    overlap.cast("int").alias("overlap_seconds"))


def active_classes(spark: SparkSession, root: str) -> DataFrame:
    """For each manual event, its teacher's classes in session at that instant."""
    events, classes = tables(spark, root, "manual_events", "classes")
    m = tt.active_classes(events.select("event_id", "teacher_username", "received_at"), classes,
                          "event_id")
    return m.select("event_id", "class_id", "teacher_username", "start_time")


def pick_active_class(spark: SparkSession, root: str) -> DataFrame:
    """One in-session class per manual event: latest start, then smallest id."""
    return tt.pick_active_class(active_classes(spark, root), "event_id")
