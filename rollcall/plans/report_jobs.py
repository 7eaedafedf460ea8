"""Timetable, roster, listing and label reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall import schemas
from rollcall.functions import clock, tags, text
from rollcall.operators import reports as rp
from rollcall.plans.common import CURRENT_DATE, table, tables
from rollcall.sources import exports
from rollcall.workspace import run_folder

LIVE_INSTANT = "2026-02-13 10:00:00"


def class_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Classes with their course names."""
    classes, courses = tables(spark, root, "classes", "courses")
    return rp.class_catalog(classes, courses)


def day_schedule(spark: SparkSession, root: str, date: str = CURRENT_DATE) -> DataFrame:
    """Each teacher's classes on ``date``, in start order."""
    return rp.day_schedule(class_catalog(spark, root), date)


def week_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Each teacher's week, Monday to Sunday, by start time."""
    return rp.week_schedule(class_catalog(spark, root))


def timetable_grid(spark: SparkSession, root: str) -> DataFrame:
    """School-wide slot x weekday grid of class starts."""
    return rp.timetable_grid(class_catalog(spark, root))


def _roster(spark: SparkSession, root: str, date: str) -> DataFrame:
    classes, students, sc, att = tables(spark, root, "classes", "students", "student_classes",
                                        "attendance")
    day = clock.day_short(F.lit(date).cast("date"))
    class_rows = classes.filter(F.col("day") == day).select("class_id")
    return rp.roster_rows(class_rows, students, sc, att, date)


def class_roster(spark: SparkSession, root: str, date: str = CURRENT_DATE) -> DataFrame:
    """Every enrolled student of every class meeting on ``date``; no record is absent."""
    r = _roster(spark, root, date)
    return r.select(
        "class_id", "attendance_date", "student_id", "full_name", "grade_section",
        F.coalesce("status", F.lit("absent")).alias("status"), "time_in", "time_out", "remark")


def ordered_roster(spark: SparkSession, root: str, date: str = CURRENT_DATE) -> DataFrame:
    """Export form of the day's rosters: NULL sections first, status left NULL."""
    r = rp.numbered(_roster(spark, root, date), "class_id", nulls_first=True)
    return r.select("class_id", "row_no", "student_id", "full_name", "grade_section", "status",
                    "time_in", "remark")


def report_export(spark: SparkSession, root: str, out: str | None = None,
                  date: str = CURRENT_DATE) -> DataFrame:
    """Write each class's export roster as its own CSV folder, in row order; returns the rows
    read back."""
    r = ordered_roster(spark, root, date)
    path = exports.export_by_folder(spark, r, "class_id", ["row_no"], out, job="roster_export")
    return exports.read_export(spark, path, r.schema, "class_id").select(r.columns)


def schedule_export(spark: SparkSession, root: str, out: str | None = None,
                    date: str = CURRENT_DATE) -> DataFrame:
    """Write each teacher's schedule of the day and of the week as files of their own; returns
    the rows read back, numbered as they stand in the files."""
    folder = out or run_folder(spark, "schedules")
    catalog = class_catalog(spark, root)
    reports = []
    for name, rows in (("day", rp.day_schedule(catalog, date)), ("week", rp.week_schedule(catalog))):
        rows = rows.drop("course_code").join(catalog.select("class_id", "course_code"), "class_id")
        for c in ("start_time", "end_time"):
            rows = rows.withColumn(c, clock.day_clock(F.col(c)))
        columns = [c for c in rp.SCHEDULE_COLUMNS if c != "day" or name == "week"]
        path = exports.export_by_folder(spark, rows, "teacher_username", ["position"],
                                        f"{folder}/{name}", columns=columns, display=True)
        reports.append(rp.read_schedule(exports.read_export(
            spark, path, rows.select(*columns, "teacher_username").schema, "teacher_username"),
            name))
    return reports[0].unionByName(reports[1])


def export_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the seven school tables under display headers, each to a folder of its own; returns
    a manifest of what the files hold."""
    folder = out or run_folder(spark, "tables")
    parts = []
    for name, schema in schemas.SCHOOL_TABLES.items():
        exports.export_table(table(spark, root, name), f"{folder}/{name}")
        parts.append(exports.manifest(spark, f"{folder}/{name}", name, schema))
    return reduce(DataFrame.unionByName, parts)


def live_roster(spark: SparkSession, root: str, instant: str = LIVE_INSTANT) -> DataFrame:
    """For every teacher at ``instant``: the roster of the chosen class, numbered."""
    classes, students, sc, att = tables(spark, root, "classes", "students", "student_classes",
                                        "attendance")
    chosen = rp.chosen_classes_at(classes, instant)
    date = instant[:10]
    r = rp.roster_rows(chosen, students, sc, att, date)
    r = rp.numbered(r, "class_id", nulls_first=False)
    return r.select("teacher_username", "class_id", "row_no", "student_id", "full_name",
                    "grade_section", F.coalesce("status", F.lit("absent")).alias("status"),
                    "time_in", "time_out", "remark")


def enrollment_listing(spark: SparkSession, root: str) -> DataFrame:
    """All enrollments with names, numbered by section (NULL first) then name."""
    sc, students = tables(spark, root, "student_classes", "students")
    people = students.select("student_id", "full_name", "grade_section")
    rows = sc.join(people, "student_id").select(
        "student_id", "full_name", "grade_section", "class_id", "enrollment_type",
        "enrollment_date")
    order = [F.col("grade_section").asc_nulls_first(), "full_name", "student_id", "class_id",
             F.col("enrollment_type").asc_nulls_first(), "enrollment_date"]
    numbered = rp.global_row_number(rows, order)
    return numbered.select("row_no", "student_id", "full_name", "grade_section", "class_id",
                           "enrollment_type", "enrollment_date")


def flagged_remarks(spark: SparkSession, root: str) -> DataFrame:
    """Current rows carrying a remark, with student, course, who and when."""
    att, students, classes, courses = tables(spark, root, "attendance", "students", "classes",
                                             "courses")
    flagged = att.filter(F.col("remark").isNotNull())
    return (flagged.join(students.select("student_id", "full_name"), "student_id")
            .join(classes.select("class_id", "course_code"), "class_id")
            .join(courses, "course_code")
            .select("attendance_id", "student_id", "full_name", "class_id", "course_name",
                    "attendance_date", "remark", F.col("recorded_by").alias("flagged_by"),
                    F.col("updated_at").alias("flagged_at")))


def student_directory(spark: SparkSession, root: str) -> DataFrame:
    """All students in card-issue order (``rfid_no`` is the position)."""
    return table(spark, root, "students").orderBy("rfid_no", "student_id")


def user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Name and role of each user who teaches a class."""
    users, classes = tables(spark, root, "users", "classes")
    teachers = classes.select(F.col("teacher_username").alias("username"))
    return users.join(teachers, "username", "left_semi").select("username", "full_name", "role")


def search_rows(spark: SparkSession, root: str, text_: str = "Viña") -> DataFrame:
    """Students whose displayed cells contain the text, ignoring case."""
    return rp.search_rows(table(spark, root, "students"), text_)


def number_rows(spark: SparkSession, root: str) -> DataFrame:
    """Students numbered within their section by name."""
    s = table(spark, root, "students")
    w = F.row_number().over(Window.partitionBy("grade_section").orderBy("full_name", "student_id"))
    return s.select("grade_section", "student_id", w.alias("row_no"))


def column_widths(spark: SparkSession, root: str) -> DataFrame:
    """Export column widths of the student table."""
    return rp.column_widths(table(spark, root, "students"))


def clock_labels(spark: SparkSession, root: str) -> DataFrame:
    """Long and short clock labels of each current arrival time."""
    a = table(spark, root, "attendance")
    return a.select("attendance_id", clock.long_clock_label(F.col("time_in")).alias("long_label"),
                    clock.short_clock_label(F.col("time_in")).alias("short_label"))


def flag_time_labels(spark: SparkSession, root: str) -> DataFrame:
    """When each flagged current row was last changed, as a label."""
    a = table(spark, root, "attendance").filter(F.col("remark").isNotNull())
    return a.select("attendance_id", clock.flag_time_label(F.col("updated_at"))
                    .alias("flagged_label"))


def calendar_parts(spark: SparkSession, root: str) -> DataFrame:
    """Local date, second of day and weekday names of every scan."""
    s = table(spark, root, "scans").select("scan_id", "ts").dropDuplicates(["scan_id"])
    ts = F.col("ts")
    return s.select("scan_id", F.to_date(ts).alias("local_date"),
                    clock.second_of_day(ts).alias("second_of_day"),
                    clock.day_short(ts).alias("day_short"), clock.day_long(ts).alias("day_long"))


def format_tags(spark: SparkSession, root: str) -> DataFrame:
    """Each student's card number rendered as reader tag text."""
    s = table(spark, root, "students")
    return s.select("student_id", tags.tag_from_int(F.col("rfid_no")).alias("tag"))


def derive_usernames(spark: SparkSession, root: str) -> DataFrame:
    """Login names re-derived from full names, flagged where they differ."""
    u = table(spark, root, "users")
    d = text.derive_username(F.col("full_name"))
    return u.select("username", d.alias("derived"),
                    F.coalesce(d == F.col("username"), F.lit(False)).alias("matches"))


def derive_class_ids(spark: SparkSession, root: str) -> DataFrame:
    """Class ids re-derived from section, course, day and start, format-checked."""
    c = table(spark, root, "classes")
    d = text.derive_class_id(F.col("grade_section"), F.col("course_code"), F.col("day"),
                             text.hhmm_text(F.col("start_time")))
    return c.select("class_id", d.alias("derived"), text.is_valid_class_id(d).alias("valid"),
                    F.coalesce(d == F.col("class_id"), F.lit(False)).alias("matches"))


def title_case_names(spark: SparkSession, root: str) -> DataFrame:
    """Student names title-cased as on the reports."""
    s = table(spark, root, "students")
    return s.select("student_id", "full_name", text.title_case(F.col("full_name")).alias("title"))


def display_labels(spark: SparkSession, root: str) -> DataFrame:
    """Shortened course names and name-with-code labels."""
    c = table(spark, root, "courses")
    return c.select("course_code", text.short_course_name(F.col("course_name")).alias("short_name"),
                    F.concat(F.col("course_name"), F.lit(" - "), F.col("course_code")).alias("label"))


def split_sections(spark: SparkSession, root: str) -> DataFrame:
    """Grade and section name of each student's grade section."""
    s = table(spark, root, "students")
    return s.select("student_id", text.split_part_or_null(F.col("grade_section"), 0).alias("grade"),
                    text.split_part_or_null(F.col("grade_section"), 1).alias("section"))


MONTHS_LONG = ["january", "february", "march", "april", "may", "june", "july", "august",
               "september", "october", "november", "december"]


def resolve_periods(spark: SparkSession, root: str, as_of: str = CURRENT_DATE) -> DataFrame:
    """Requested month names and years turned into numbers; a missing or unknown
    part resets both to the as-of month and year."""
    h = table(spark, root, "attendance_history").select(F.col("attendance_date").alias("d")).distinct()
    full = h.select("d", F.lit("full").alias("form"), F.upper(F.date_format("d", "MMMM")).alias("m"),
                    F.year("d").cast("string").alias("y"))
    short = h.select("d", F.lit("short").alias("form"), F.lower(F.date_format("d", "MMM")).alias("m"),
                     F.year("d").cast("string").alias("y"))
    req = full.unionByName(short)
    m = F.lower(F.col("m"))
    longs = F.array(*[F.lit(x) for x in MONTHS_LONG])
    shorts = F.array(*[F.lit(x[:3]) for x in MONTHS_LONG])
    month_no = F.greatest(F.array_position(longs, m), F.array_position(shorts, m))
    year_no = F.col("y").try_cast("int")
    ok = month_no.isNotNull() & (month_no > 0) & year_no.isNotNull()
    a = F.lit(as_of).cast("date")
    return req.select("d", "form",
                      F.when(ok, month_no).otherwise(F.month(a)).cast("int").alias("month"),
                      F.when(ok, year_no).otherwise(F.year(a)).cast("int").alias("year"))


def scan_table(spark: SparkSession, root: str, name: str = "classes") -> DataFrame:
    """Any school table read with its declared schema (default: classes)."""
    return table(spark, root, name)
