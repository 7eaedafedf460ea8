"""Reader-log analytics: load, lateness, activity sessions and unknown cards.

Per-reader sequences are never put into one window partition: activity
sessions are built from per-(reader, time bucket) summaries, and arrival
lateness from per-block running maxima over ``scan_id`` ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.clock import epoch_micros

#: scan_id block used to compute running maxima in arrival order.
ID_BLOCK = 1 << 20


def activity_sessions(scans: DataFrame, gap_seconds: int = 600) -> DataFrame:
    """Per reader, scans in ts order form one session while each gap is under
    ``gap_seconds``.  Output: ``reader_id, session_start, session_end, n_scans``.

    Scans are first summarised per (reader, bucket of ``gap_seconds // 2``):
    two scans in one bucket are always in one session, so sessions are built
    from the small bucket table (at most one row per reader per bucket).
    """
    half = max(gap_seconds // 2, 1) * 1_000_000
    gap = gap_seconds * 1_000_000
    b = (scans.withColumn("_t", epoch_micros(F.col("ts")))
         .groupBy("reader_id", F.floor(F.col("_t") / F.lit(half)).alias("_b"))
         .agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"),
              F.min("_t").alias("_tf"), F.max("_t").alias("_tl"),
              F.count(F.lit(1)).alias("_n")))
    w = Window.partitionBy("reader_id").orderBy("_b")
    new = F.coalesce(F.col("_tf") - F.lag("_tl").over(w) >= gap, F.lit(True))
    b = b.withColumn("_new", new.cast("int"))
    b = b.withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (b.groupBy("reader_id", "_sid")
            .agg(F.min("_first").alias("session_start"), F.max("_last").alias("session_end"),
                 F.sum("_n").cast("long").alias("n_scans"))
            .drop("_sid"))


def arrival_lateness(scans: DataFrame, block: int = ID_BLOCK) -> DataFrame:
    """Each scan's lateness: how far the latest ts among scans with a smaller
    ``scan_id`` lies after its own ts, in whole seconds (NULL when none earlier).

    Running maximum in ``scan_id`` order, computed per block of ids and carried
    across blocks through a one-row-per-block summary.
    """
    s = scans.withColumn("_blk", F.floor(F.col("scan_id") / F.lit(block)).cast("long"))
    w = Window.partitionBy("_blk").orderBy("scan_id").rowsBetween(Window.unboundedPreceding, -1)
    s = s.withColumn("_prior", F.max("ts").over(w))
    blocks = s.groupBy("_blk").agg(F.max("ts").alias("_bmax"))
    blocks = blocks.withColumn("_carry", F.max("_bmax").over(
        Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1))).drop("_bmax")
    s = s.join(blocks, "_blk", "left")
    prior = F.greatest(F.col("_prior"), F.col("_carry"))
    return s.withColumn("lateness_s", F.timestamp_diff("SECOND", F.col("ts"), prior)) \
        .drop("_blk", "_prior", "_carry")


def joint_taps(accepted: DataFrame, seconds: int = 5, bucket_seconds: int = 3600) -> DataFrame:
    """Accepted scans of two cards that directly follow each other on a reader, less than
    ``seconds`` apart: ``first_uid, uid, ts`` (of the later one).

    Readers are cut into time buckets.  Each bucket also gets the scans of the last ``seconds``
    before it, among which the one before its first scan must be if it counts."""
    at = epoch_micros(F.col("ts"))
    own = F.floor(at / (bucket_seconds * 1_000_000))
    following = F.floor((at + seconds * 1_000_000) / (bucket_seconds * 1_000_000))
    s = accepted.select("reader_id", "uid", "ts", "scan_id", at.alias("at"), own.alias("own"),
                        F.explode(F.array_distinct(F.array(own, following))).alias("bucket"))
    order = Window.partitionBy("reader_id", "bucket").orderBy("at", "scan_id")
    s = s.withColumn("first_uid", F.lag("uid").over(order)).withColumn(
        "gap", F.col("at") - F.lag("at").over(order))
    return s.where((F.col("own") == F.col("bucket")) & (F.col("first_uid") != F.col("uid"))
                   & (F.col("gap") < seconds * 1_000_000)).select("first_uid", "uid", "ts")


def tap_pairs(accepted: DataFrame, owners: DataFrame, least_dates: int = 3) -> DataFrame:
    """Pairs of students with joint taps on at least ``least_dates`` dates: ``student_a`` (the
    smaller id), ``student_b``, ``n_dates``, ``n_taps`` and ``n_shared_dates``, on which both
    used a reader at all.  ``owners`` gives the ``student_id`` of each ``uid``."""
    first = owners.select(F.col("uid").alias("first_uid"), F.col("student_id").alias("first_id"))
    taps = joint_taps(accepted).join(owners, "uid").join(first, "first_uid")
    pair = [F.least("first_id", "student_id").alias("student_a"),
            F.greatest("first_id", "student_id").alias("student_b")]
    pairs = taps.groupBy(*pair, F.to_date("ts").alias("date")).agg(F.count(F.lit(1)).alias("n")) \
        .groupBy("student_a", "student_b").agg(F.count(F.lit(1)).alias("n_dates"),
                                               F.sum("n").alias("n_taps")) \
        .where(F.col("n_dates") >= least_dates)
    days = accepted.select("uid", F.to_date("ts").alias("date")).distinct().join(owners, "uid")
    a = days.select(F.col("student_id").alias("student_a"), "date").distinct()
    b = days.select(F.col("student_id").alias("student_b"), "date").distinct()
    shared = pairs.select("student_a", "student_b").join(a, "student_a") \
        .join(b, ["student_b", "date"]).groupBy("student_a", "student_b").agg(
        F.count(F.lit(1)).alias("n_shared_dates"))
    return pairs.join(shared, ["student_a", "student_b"])
