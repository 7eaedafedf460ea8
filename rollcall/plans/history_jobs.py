"""Reports over the archived history: monthly sheets, totals and attendance analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators import history as h
from rollcall.operators import ledger as lg
from rollcall.plans.common import table, tables
from rollcall.sources import exports

YEAR, MONTH = 2026, 1


def _month(spark: SparkSession, root: str, year: int | None, month: int) -> DataFrame:
    hist, students = tables(spark, root, "attendance_history", "students")
    return h.month_rows(hist, students, year, month)


def _reduced(spark: SparkSession, root: str) -> DataFrame:
    return h.latest_per_key(table(spark, root, "attendance_history"))


def month_history(spark: SparkSession, root: str, year: int | None = YEAR,
                  month: int = MONTH) -> DataFrame:
    """One month of archived rows with student names (``year=None``: any year)."""
    return _month(spark, root, year, month)


def monthly_totals(spark: SparkSession, root: str, year: int | None = YEAR,
                   month: int = MONTH) -> DataFrame:
    """Present, late and absent counts per (class, student) for one month."""
    return h.monthly_totals(_month(spark, root, year, month))


def daily_status_list(spark: SparkSession, root: str, year: int | None = YEAR,
                      month: int = MONTH) -> DataFrame:
    """Compact ``day:status`` list per (class, student) in date order."""
    return h.daily_status_list(_month(spark, root, year, month))


def nested_history(spark: SparkSession, root: str, year: int | None = YEAR,
                   month: int = MONTH) -> DataFrame:
    """A month's records nested per (class, student) as an ordered array."""
    return h.nested_history(_month(spark, root, year, month))


def month_sheet(spark: SparkSession, root: str, year: int | None = YEAR,
                month: int = MONTH) -> DataFrame:
    """Numbered monthly sheet per class with totals and 31 day cells."""
    return h.month_sheet(_month(spark, root, year, month))


def month_grid(spark: SparkSession, root: str, year: int | None = YEAR,
               month: int = MONTH) -> DataFrame:
    """On-screen P/L/A month grid per (class, student)."""
    return h.month_grid(_month(spark, root, year, month))


def monthly_sheet_export(spark: SparkSession, root: str, out: str | None = None,
                         year: int | None = YEAR, month: int = MONTH) -> DataFrame:
    """Write the monthly sheet as CSV with a header, one folder per class, rows
    in ``row_no`` order; returns the rows read back."""
    sheet = month_sheet(spark, root, year, month)
    path = exports.export_by_folder(spark, sheet, "class_id", ["row_no"], out, job="monthly_sheet")
    return exports.read_export(spark, path, sheet.schema, "class_id").select(sheet.columns)


def absence_streaks(spark: SparkSession, root: str, min_length: int = 3) -> DataFrame:
    """Runs of three or more consecutive absences per (student, class)."""
    return h.absence_streaks(_reduced(spark, root), min_length)


def chronic_absence(spark: SparkSession, root: str, year: int = YEAR, month: int = MONTH,
                    threshold: float = 0.10) -> DataFrame:
    """Students absent from at least ``threshold`` of their sessions in a month."""
    rows = h.in_month(_reduced(spark, root), year, month)
    agg = rows.groupBy("student_id").agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.count_if(F.col("status") == "absent").cast("long").alias("n_absent"))
    agg = agg.withColumn("absence_rate", F.col("n_absent") / F.col("n_sessions"))
    return agg.filter(F.col("absence_rate") >= threshold)


def perfect_attendance(spark: SparkSession, root: str, year: int = YEAR,
                       month: int = MONTH) -> DataFrame:
    """Students present on time at every recorded session of the month."""
    rows = h.in_month(_reduced(spark, root), year, month)
    agg = rows.groupBy("student_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("status") == "present").alias("_n_present"))
    return agg.filter(F.col("_n_present") == F.col("n_records")).select("student_id", "n_records")


def _with_section(spark: SparkSession, root: str) -> DataFrame:
    classes = table(spark, root, "classes").select("class_id", "grade_section")
    return _reduced(spark, root).join(classes, "class_id")


def weekly_attendance_trend(spark: SparkSession, root: str) -> DataFrame:
    """Weekly (Monday-start) attended rate per section."""
    rows = _with_section(spark, root).withColumn(
        "week_start", F.date_sub(F.col("attendance_date"), F.weekday("attendance_date")))
    agg = rows.groupBy("week_start", "grade_section").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("status").isin("present", "late")).cast("long").alias("n_attended"))
    return agg.withColumn("attended_rate", F.col("n_attended") / F.col("n_records"))


def section_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Present, late and absent counts per (section, date)."""
    return h.status_counts(_with_section(spark, root), ["grade_section", "attendance_date"])


def late_rate_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Per class: status counts and the share of arrivals that were late."""
    c = h.status_counts(_reduced(spark, root), ["class_id"])
    arrived = F.col("n_present") + F.col("n_late")
    return c.withColumn("late_rate", F.when(arrived > 0, F.col("n_late") / arrived))


def time_in_class(spark: SparkSession, root: str) -> DataFrame:
    """Minutes between check-in and check-out of each reduced record."""
    r = h.latest_per_key(table(spark, root, "attendance_history"), "time_in", "time_out").filter(
        F.col("time_in").isNotNull() & F.col("time_out").isNotNull()
        & (F.col("time_out") >= F.col("time_in")))
    minutes = F.timestamp_diff("MICROSECOND", F.col("time_in"), F.col("time_out")) / F.lit(6e7)
    return r.select("student_id", "class_id", "attendance_date", minutes.alias("minutes"))


def history_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Attendance keys archived more than once, and whether the copies agree."""
    return h.duplicate_keys(table(spark, root, "attendance_history"))


def classify_arrivals(spark: SparkSession, root: str, grace: int = lg.GRACE_SECONDS
                      ) -> DataFrame:
    """Present or late for every archived arrival, against start + grace."""
    hist, classes = tables(spark, root, "attendance_history", "classes")
    r = hist.filter(F.col("time_in").isNotNull()).join(
        classes.select("class_id", "start_time"), "class_id")
    return r.select("attendance_id", "attendance_date", "archived_at", "student_id", "class_id",
                    "time_in", lg.arrival_status(F.col("time_in"), F.col("attendance_date"),
                                              F.col("start_time"), grace).alias("arrival_status"))


def arrival_delay_quantiles_approx(spark: SparkSession, root: str,
                                   accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of arrival delay per class
    (``percentile_approx``: bounded memory per group, mergeable partials)."""
    classes = table(spark, root, "classes").select("class_id", "start_time")
    r = _reduced(spark, root).filter(F.col("time_in").isNotNull()).join(classes, "class_id")
    d = h.delay_seconds(F.col("time_in"), F.col("attendance_date"), F.col("start_time"))
    q = F.percentile_approx(d, [0.5, 0.9], accuracy)
    return (r.groupBy("class_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("class_id", "n", F.col("_q")[0].cast("double").alias("p50"),
                    F.col("_q")[1].cast("double").alias("p90")))


def absence_risk_scores(spark: SparkSession, root: str, as_of: str = "2026-02-13",
                        prior_weight: float = 4.0, half_life_days: float = 14.0) -> DataFrame:
    """Chance that each enrolled student is absent at each of next week's sessions.

    Learned from the reduced archive as a recency-weighted absence rate per
    (student, class), shrunk towards the class's rate by ``prior_weight``
    pseudo-sessions (so a student with little history scores near the class).
    One row per scheduled (student, class) session date in the week after
    ``as_of``.  All steps are grouped aggregates and joins.
    """
    from rollcall.operators import timetable as tt

    hist, sc, classes = tables(spark, root, "attendance_history", "student_classes", "classes")
    r = h.latest_per_key(hist).filter(F.col("attendance_date") <= F.lit(as_of).cast("date"))
    age = F.datediff(F.lit(as_of).cast("date"), F.col("attendance_date"))
    w = F.pow(F.lit(0.5), age / F.lit(half_life_days))
    absent = F.coalesce(F.col("status") == "absent", F.lit(False)).cast("double")
    r = r.withColumn("_w", w).withColumn("_a", absent * w)
    per_pair = r.groupBy("student_id", "class_id").agg(F.sum("_w").alias("_sw"),
                                                       F.sum("_a").alias("_sa"))
    per_class = r.groupBy("class_id").agg((F.sum("_a") / F.sum("_w")).alias("_class_rate"))
    enr = tt.scheduled_enrollments(sc, classes)
    nxt = lg.span_dates(enr, _next_day(as_of, 1), _next_day(as_of, 7))
    sess = enr.join(F.broadcast(nxt), "day").select("student_id", "class_id", "attendance_date")
    j = sess.join(per_pair, ["student_id", "class_id"], "left").join(per_class, "class_id", "left")
    prior = F.coalesce(F.col("_class_rate"), F.lit(0.0))
    score = (F.coalesce(F.col("_sa"), F.lit(0.0)) + prior_weight * prior) / \
        (F.coalesce(F.col("_sw"), F.lit(0.0)) + prior_weight)
    return j.select("student_id", "class_id", "attendance_date",
                    F.coalesce(F.col("_sw"), F.lit(0.0)).alias("evidence_weight"),
                    score.alias("p_absent"))


def _next_day(date: str, days: int) -> str:
    import datetime as dt

    return (dt.date.fromisoformat(date) + dt.timedelta(days=days)).isoformat()
