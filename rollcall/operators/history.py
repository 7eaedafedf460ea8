"""Operators over the archived daily history (``attendance_history``).

History may hold an attendance key more than once (an archive that ran twice,
re-archived rows).  Reports either keep every stored row (the monthly sheet's
totals) or first reduce to the latest row per key (``latest_per_key``).
All grouping here is by (class, student), (student), (class) or (section,
date): partial + final hash aggregates, no per-key sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.clock import at_second, month_end, month_start
from rollcall.functions.text import title_case
from rollcall.schemas import HISTORY_COLUMNS

KEY = ["student_id", "class_id", "attendance_date"]
DAYS_IN_SHEET = 31


def latest_per_key(history: DataFrame, *columns: str, together: list[str] = KEY) -> DataFrame:
    """One row per attendance key: latest ``archived_at``, ties by largest
    ``attendance_id``.  ``columns`` names those wanted beside the key, by default all.

    Keys are hardly ever repeated, so rows are brought together by key before any is
    dropped; a task then sorts its share of the keys and not a whole piece of a file.
    ``together`` names the columns of the key whose rows have to share a task."""
    others = list(columns) or [c for c in history.columns if c not in KEY]
    best = F.max_by(F.struct(*others), F.struct("archived_at", "attendance_id"))
    rows = history.select(*dict.fromkeys([*KEY, *others, "archived_at", "attendance_id"]))
    return rows.repartition(*together).groupBy(*KEY).agg(best.alias("_r")).select(*KEY, *[f"_r.{c}" for c in others])


def in_month(rows: DataFrame, year: int | None, month: int, col: str = "attendance_date"
             ) -> DataFrame:
    """Rows dated in ``month`` of ``year``; ``year=None`` matches the month of any year.

    With a year the predicate is a date range, which prunes date partitions and
    Parquet row groups.
    """
    d = F.col(col)
    if year is None:
        return rows.filter(F.month(d) == month)
    return rows.filter((d >= F.lit(month_start(year, month)).cast("date"))
                       & (d <= F.lit(month_end(year, month)).cast("date")))


def month_rows(history: DataFrame, students: DataFrame, year: int | None, month: int
               ) -> DataFrame:
    """A month of stored history rows whose student exists, with ``full_name``."""
    names = students.select("student_id", "full_name").dropDuplicates(["student_id"])
    return in_month(history, year, month).join(names, "student_id").select(
        *HISTORY_COLUMNS, "full_name")


def monthly_totals(rows: DataFrame) -> DataFrame:
    s = F.col("status")
    return rows.groupBy("class_id", "student_id").agg(
        F.count_if(s == "present").cast("long").alias("total_present"),
        F.count_if(s == "late").cast("long").alias("total_late"),
        F.count_if(s == "absent").cast("long").alias("total_absent"))


def _ordered_list(items, *sort_keys):
    """Array of ``items`` ordered by ``sort_keys`` (a group's rows of one month)."""
    arr = F.array_sort(F.collect_list(F.struct(*sort_keys, items.alias("_v"))))
    return F.transform(arr, lambda x: x["_v"])


def daily_status_list(rows: DataFrame) -> DataFrame:
    """``D:status`` items joined by ',' in (date, archived_at, attendance_id) order;
    NULL statuses drop out; NULL when none is left."""
    item = F.concat(F.dayofmonth("attendance_date").cast("string"), F.lit(":"), F.col("status"))
    listed = F.array_join(_ordered_list(item, "attendance_date", "archived_at", "attendance_id"),
                          ",")
    return rows.groupBy("class_id", "student_id").agg(
        F.when(F.count("status") > 0, listed).alias("statuses"))


def nested_history(rows: DataFrame) -> DataFrame:
    rec = F.struct("attendance_date", "status", "time_in", "time_out", "recorded_by", "remark")
    return rows.groupBy("class_id", "student_id").agg(
        F.first("full_name").alias("full_name"),
        _ordered_list(rec, "attendance_date", "archived_at", "attendance_id").alias("records"))


def _day_columns(pick, render) -> list:
    dom = F.dayofmonth("attendance_date")
    order = F.struct("archived_at", "attendance_id")
    return [render(pick(F.col("status"), F.when(dom == n, order))).alias(f"d{n}")
            for n in range(1, DAYS_IN_SHEET + 1)]


def month_sheet(rows: DataFrame) -> DataFrame:
    """Numbered sheet per class: title-cased name, three totals over stored rows
    and 31 day cells (status of the day's latest archived row, '' if none)."""
    s = F.col("status")
    days = _day_columns(F.max_by, lambda v: F.coalesce(v, F.lit("")))
    agg = rows.groupBy("class_id", "student_id").agg(
        F.first("full_name").alias("full_name"),
        F.count_if(s == "present").cast("long").alias("total_present"),
        F.count_if(s == "late").cast("long").alias("total_late"),
        F.count_if(s == "absent").cast("long").alias("total_absent"),
        *days)
    w = Window.partitionBy("class_id").orderBy("full_name", "student_id")
    return agg.select(
        "class_id", F.row_number().over(w).alias("row_no"),
        title_case(F.col("full_name")).alias("name"), "student_id",
        "total_present", "total_late", "total_absent",
        *[f"d{n}" for n in range(1, DAYS_IN_SHEET + 1)])


def month_grid(rows: DataFrame) -> DataFrame:
    """P, L or A per day from the day's earliest archived row; no row is A."""
    def render(v):
        return (F.when(v == "present", F.lit("P")).when(v == "late", F.lit("L"))
                .otherwise(F.lit("A")))
    return rows.groupBy("class_id", "student_id").agg(*_day_columns(F.min_by, render))


def status_counts(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``n_records, n_present, n_late, n_absent`` per key (exact statuses)."""
    s = F.col("status")
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(s == "present").cast("long").alias("n_present"),
        F.count_if(s == "late").cast("long").alias("n_late"),
        F.count_if(s == "absent").cast("long").alias("n_absent"))


def absence_streaks(reduced: DataFrame, min_length: int = 3) -> DataFrame:
    """Maximal runs of consecutive 'absent' records per (student, class).

    Gaps and islands: the difference of two row numbers is constant along a run.
    Windows are per (student, class), a few dozen rows each.
    """
    absent = F.coalesce(F.col("status") == "absent", F.lit(False))
    w_all = Window.partitionBy("student_id", "class_id").orderBy("attendance_date")
    w_abs = Window.partitionBy("student_id", "class_id", "_absent").orderBy("attendance_date")
    runs = (reduced.select("student_id", "class_id", "attendance_date", absent.alias("_absent"))
            .withColumn("_grp", F.row_number().over(w_all) - F.row_number().over(w_abs))
            .filter("_absent"))
    return (runs.groupBy("student_id", "class_id", "_grp")
            .agg(F.min("attendance_date").alias("streak_start"),
                 F.max("attendance_date").alias("streak_end"),
                 F.count(F.lit(1)).cast("int").alias("length"))
            .filter(F.col("length") >= min_length)
            .drop("_grp"))


def delay_seconds(time_in, attendance_date, start_time):
    """Seconds from class start to arrival (negative when early), as a double."""
    return F.timestamp_diff("MICROSECOND", at_second(attendance_date, start_time),
                            time_in) / F.lit(1e6)


def duplicate_keys(history: DataFrame) -> DataFrame:
    """Attendance keys stored more than once, with whether all copies agree."""
    vals = F.struct("status", "time_in", "time_out", "recorded_by", "remark")
    return (history.groupBy(*KEY)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.min("archived_at").alias("first_archived_at"),
                 F.max("archived_at").alias("last_archived_at"),
                 F.min(vals).eqNullSafe(F.max(vals)).alias("same_values"))
            .filter(F.col("n_rows") >= 2))
