"""Jobs over the raw reader log: debounce, toggle and reader analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators import presence, readers
from rollcall.plans.common import table, tables


def scan_debounce(spark: SparkSession, root: str, seconds: int = presence.DEBOUNCE_SECONDS
                  ) -> DataFrame:
    """Accepted scans after the per-reader repeat-tap debounce."""
    return presence.debounce(table(spark, root, "scans"), seconds)


def presence_toggle(spark: SparkSession, root: str) -> DataFrame:
    """In/Out transition of every accepted scan, with the card's state after it."""
    t = presence.transitions(table(spark, root, "scans"))
    return t.select("scan_id", "uid", "ts", "status", "time_in", "time_out")


def burst_rate_by_reader(spark: SparkSession, root: str) -> DataFrame:
    """Per reader: clean scans, accepted scans and the share the debounce drops."""
    scans = table(spark, root, "scans")
    clean = presence.distinct_scans(scans).groupBy("reader_id").agg(
        F.count(F.lit(1)).alias("n_clean"))
    acc = presence.debounce(scans).groupBy("reader_id").agg(
        F.count(F.lit(1)).alias("n_accepted"))
    j = clean.join(acc, "reader_id", "left").fillna(0, ["n_accepted"])
    return j.select("reader_id", "n_clean", "n_accepted",
                    (F.col("n_clean") - F.col("n_accepted")).alias("n_dropped"),
                    ((F.col("n_clean") - F.col("n_accepted")) / F.col("n_clean")).alias("drop_rate"))


def reader_load_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Scans per reader and hour of day, with the share of all clean scans."""
    s = presence.distinct_scans(table(spark, root, "scans"))
    total = s.agg(F.count(F.lit(1))).scalar()
    g = s.groupBy("reader_id", F.hour("ts").alias("hour")).agg(F.count(F.lit(1)).alias("n_scans"))
    return g.select("reader_id", "hour", "n_scans", (F.col("n_scans") / total).alias("share"))


def unknown_tag_report(spark: SparkSession, root: str) -> DataFrame:
    """Cards seen by readers that belong to no student."""
    scans, students = tables(spark, root, "scans", "students")
    s = presence.distinct_scans(scans)
    unknown = s.join(students.select(F.col("rfid").alias("uid")), "uid", "left_anti")
    return unknown.groupBy("uid").agg(
        F.count(F.lit(1)).alias("n_scans"), F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"), F.count_distinct("reader_id").alias("n_readers"))


def distinct_tags_per_day_approx(spark: SparkSession, root: str, rsd: float = 0.01
                                 ) -> DataFrame:
    """Approximate distinct cards per (date, reader): HyperLogLog++ sketches, so no
    per-day set of tags is ever held.  A sketch takes 13 KB, so the scans of a reader's
    day are brought together first and each task holds sketches of its own days only."""
    s = presence.distinct_scans(table(spark, root, "scans")).select(
        F.to_date("ts").alias("scan_date"), "reader_id", "uid")
    return s.repartition("scan_date", "reader_id").groupBy("scan_date", "reader_id").agg(
        F.approx_count_distinct("uid", rsd).cast("double").alias("approx_tags"))


def first_last_scan_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Each student's first and last accepted scan of each day."""
    scans, students = tables(spark, root, "scans", "students")
    acc = presence.debounce(scans)
    s = students.select("student_id", F.col("rfid").alias("uid"))
    return (acc.join(s, "uid").groupBy("student_id", F.to_date("ts").alias("scan_date"))
            .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                 F.count(F.lit(1)).alias("n_scans")))


def late_arrival_report(spark: SparkSession, root: str, late_seconds: int = 600) -> DataFrame:
    """Per reader: scans, scans that reached the log late, and the worst lateness."""
    s = readers.arrival_lateness(presence.distinct_scans(table(spark, root, "scans")))
    late = F.col("lateness_s") > late_seconds
    return s.groupBy("reader_id").agg(
        F.count(F.lit(1)).alias("n_scans"),
        F.count_if(late).cast("long").alias("n_late"),
        F.coalesce(F.max(F.when(late, F.col("lateness_s"))), F.lit(0)).cast("long")
        .alias("max_lateness_s"))


def reader_activity_sessions(spark: SparkSession, root: str, gap_seconds: int = 600
                             ) -> DataFrame:
    """Reader activity sessions separated by ``gap_seconds`` of quiet."""
    s = presence.distinct_scans(table(spark, root, "scans"))
    return readers.activity_sessions(s, gap_seconds)


def _owners(students: DataFrame) -> DataFrame:
    """The student of each card, the smallest id if several hold it."""
    return students.groupBy(F.col("rfid").alias("uid")).agg(F.min("student_id").alias("student_id"))


def proxy_tap_pairs(spark: SparkSession, root: str, least_dates: int = 3) -> DataFrame:
    """Pairs of students whose cards are tapped right after each other on several days, as when
    one taps in for the other."""
    scans, students = tables(spark, root, "scans", "students")
    return readers.tap_pairs(presence.debounce(scans).checkpoint(), _owners(students), least_dates)


def resolve_tags(spark: SparkSession, root: str) -> DataFrame:
    """Each clean scan's student (smallest student_id holding the tag), or unknown."""
    scans, students = tables(spark, root, "scans", "students")
    s = presence.distinct_scans(scans)
    owners = _owners(students)
    j = s.join(owners, "uid", "left")
    return j.select("scan_id", "uid", "student_id",
                    F.when(F.col("student_id").isNull(), F.lit("unknown_tag")).alias("reject_reason"))
