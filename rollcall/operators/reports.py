"""Report operators over the timetable, the students and the current table:
catalogs, schedules, rosters, listings and display helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.functions.clock import DAYS_SHORT, day_short, second_of_day
from rollcall.functions.text import hhmm_text
from rollcall.operators import timetable as tt
from rollcall.workspace import run_folder

#: School-day slot starts of the weekly grid, seconds after midnight (07:30 + k * 90 min).
SLOT_STARTS = [27000 + 5400 * k for k in range(6)]
WEEKDAYS = DAYS_SHORT[:5]


def class_catalog(classes: DataFrame, courses: DataFrame) -> DataFrame:
    """Classes whose course exists, with ``course_name``."""
    return classes.join(courses, "course_code").select(
        "class_id", "course_code", "course_name", "grade_section", "teacher_username", "day",
        "start_time", "end_time")


def day_schedule(catalog: DataFrame, date: str) -> DataFrame:
    """Classes meeting on ``date``'s weekday, numbered per teacher in start order."""
    day = day_short(F.lit(date).cast("date"))
    w = Window.partitionBy("teacher_username").orderBy("start_time", "class_id")
    return catalog.filter(F.col("day") == day).select(
        "teacher_username", F.row_number().over(w).alias("position"), "class_id", "course_code",
        "course_name", "grade_section", "start_time", "end_time")


def day_rank(day: Column) -> Column:
    """Mon 1 .. Sun 7; anything else (or NULL) 0."""
    return F.coalesce(F.array_position(F.array(*[F.lit(d) for d in DAYS_SHORT]), day),
                      F.lit(0)).cast("int")


def week_schedule(catalog: DataFrame) -> DataFrame:
    w = Window.partitionBy("teacher_username").orderBy(day_rank(F.col("day")), "start_time",
                                                       "class_id")
    return catalog.select(
        "teacher_username", F.row_number().over(w).alias("position"), "class_id", "day",
        "course_name", "grade_section", "start_time", "end_time")


#: Columns of a teacher's schedule file, in order; the one for a single day leaves out the day.
SCHEDULE_COLUMNS = ["course_name", "course_code", "grade_section", "day", "start_time", "end_time"]


def read_schedule(rows: DataFrame, report: str) -> DataFrame:
    """Rows read from schedule files, numbered per teacher in the order they stand there."""
    order = Window.partitionBy("teacher_username").orderBy("line")
    day = F.col("day") if "day" in rows.columns else F.lit(None).cast("string")
    return (rows.withColumn("line", F.monotonically_increasing_id()).withColumn("day", day)
            .select(F.lit(report).alias("report"), "teacher_username",
                    F.row_number().over(order).alias("position"), *SCHEDULE_COLUMNS))


CELL = T.ArrayType(T.StructType([
    T.StructField("teacher_username", T.StringType()),
    T.StructField("course_name", T.StringType()),
    T.StructField("grade_section", T.StringType()),
]))


def timetable_grid(catalog: DataFrame, slots: list[int] | None = None) -> DataFrame:
    """Slot x Mon..Fri grid; a cell lists the classes starting exactly at the slot."""
    slots = slots or SLOT_STARTS
    spark = catalog.sparkSession
    cell = F.array_sort(F.collect_list(F.struct("teacher_username", "course_name",
                                                "grade_section")))
    grid = (catalog.filter(F.col("day").isin(WEEKDAYS) & F.col("start_time").isin(slots))
            .groupBy("start_time").pivot("day", WEEKDAYS).agg(cell))
    slot_df = spark.createDataFrame([(s,) for s in slots], "start_time int")
    slot_df = slot_df.withColumn("slot", hhmm_text(F.col("start_time")))
    out = F.broadcast(slot_df).join(grid, "start_time", "left")
    empty = F.array().cast(CELL)
    return out.select("slot", "start_time",
                      *[F.coalesce(F.col(d), empty).cast(CELL).alias(d.lower()) for d in WEEKDAYS])


def latest_attendance(attendance: DataFrame) -> DataFrame:
    """One current row per attendance key: latest ``updated_at`` (NULL oldest),
    then largest ``attendance_id``."""
    key = ["student_id", "class_id", "attendance_date"]
    others = [c for c in attendance.columns if c not in key]
    best = F.max_by(F.struct(*others), F.struct("updated_at", "attendance_id"))
    return attendance.groupBy(*key).agg(best.alias("_r")).select(*key, *[f"_r.{c}" for c in others])


def roster_rows(class_rows: DataFrame, students: DataFrame, student_classes: DataFrame,
                attendance: DataFrame, date: str) -> DataFrame:
    """Every distinct enrolled student (any type) of each class in ``class_rows``
    who exists in ``students``, with the key's attendance row of ``date`` (left)."""
    enrolled = student_classes.select("student_id", "class_id").distinct()
    people = students.select("student_id", "full_name", "grade_section")
    d = F.lit(date).cast("date")
    att = latest_attendance(attendance.filter(F.col("attendance_date") == d)).select(
        "student_id", "class_id", "status", "time_in", "time_out", "remark")
    return (class_rows.join(enrolled, "class_id").join(people, "student_id")
            .join(att, ["student_id", "class_id"], "left")
            .withColumn("attendance_date", d))


def numbered(df: DataFrame, by: str, nulls_first: bool, out: str = "row_no") -> DataFrame:
    """Row numbers per ``by`` ordered by grade_section (NULLs first or last),
    full_name, student_id."""
    sec = F.col("grade_section").asc_nulls_first() if nulls_first else \
        F.col("grade_section").asc_nulls_last()
    w = Window.partitionBy(by).orderBy(sec, "full_name", "student_id")
    return df.withColumn(out, F.row_number().over(w))


def chosen_classes_at(classes: DataFrame, instant: str) -> DataFrame:
    """Each teacher's chosen class at ``instant`` (``teacher_username, class_id``)."""
    ts = F.lit(instant).cast("timestamp_ntz")
    m = tt.meeting_classes(classes).filter(
        (F.col("day") == day_short(ts)) & (F.col("start_time") <= second_of_day(ts))
        & (second_of_day(ts) <= F.col("end_time")))
    best = F.min_by(F.col("class_id"), F.struct(-F.col("start_time"), F.col("class_id")))
    return m.groupBy("teacher_username").agg(best.alias("class_id"))


def global_row_number(df: DataFrame, order: list, out: str = "row_no") -> DataFrame:
    """1-based position over the whole frame in ``order``, without a single-task window.

    The frame is range-partitioned and sorted by ``order``; each row's position
    is its index inside its partition plus the row count of earlier partitions
    (a table with one row per partition).
    """
    ordered = df.orderBy(*order)
    tagged = ordered.withColumn("_pid", F.spark_partition_id()) \
        .withColumn("_mid", F.monotonically_increasing_id())
    # Written once: a second evaluation of the range sort could split the rows differently.
    path = run_folder(df.sparkSession, "numbered")
    tagged.write.parquet(path)
    tagged = df.sparkSession.read.schema(tagged.schema).parquet(path)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"),
                                        F.min("_mid").alias("_first"))
    counts = counts.withColumn("_offset", F.coalesce(
        F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)))
    j = tagged.join(F.broadcast(counts.select("_pid", "_offset", "_first")), "_pid")
    return j.withColumn(out, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1)
                        .cast("long")).drop("_pid", "_mid", "_offset", "_first")


def display_cells(students: DataFrame) -> list[Column]:
    """The student table's cells as displayed: text, is_regular as 1/0, rfid_no decimal."""
    return [F.col("student_id"), F.col("full_name"), F.col("rfid"),
            F.when(F.col("is_regular"), F.lit("1")).when(~F.col("is_regular"), F.lit("0")),
            F.col("grade_section"), F.col("profile_image"), F.col("guardian_contact"),
            F.col("rfid_no").cast("string")]


def search_rows(students: DataFrame, text: str) -> DataFrame:
    """Students whose displayed cells contain ``text``, ignoring case, literally."""
    if text == "":
        return students
    joined = F.concat_ws("\n", *[F.coalesce(c, F.lit("")) for c in display_cells(students)])
    return students.filter(F.lower(joined).contains(F.lower(F.lit(text))))


def column_widths(students: DataFrame) -> DataFrame:
    """Per column: greatest(header length, longest displayed value) + 5.
    NULL, '0' and '' count as length 0."""
    from rollcall.sources.exports import display_header

    names = students.columns
    cells = display_cells(students)
    lens = [F.max(F.when(c.isNull() | c.isin("", "0"), F.lit(0)).otherwise(F.char_length(c)))
            .alias(n) for n, c in zip(names, cells)]
    wide = students.agg(*lens)
    pairs = ", ".join(f"'{n}', '{display_header(n)}', `{n}`" for n in names)
    long = wide.selectExpr(f"stack({len(names)}, {pairs}) as (column, header, longest)")
    return long.select("column", "header",
                       (F.greatest(F.char_length("header"), F.coalesce("longest", F.lit(0)))
                        + 5).cast("int").alias("width"))
