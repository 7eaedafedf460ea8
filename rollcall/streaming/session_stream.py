"""Activity sessions of readers, kept up to date from the log read as a stream.

A scan may come up to a set time after later ones and still start, extend or join sessions.
Once no such scan can change a session any more, it is closed and leaves the state that each
micro-batch reads.  Scans that come later still are set aside and merged in on reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.functions.clock import plus_seconds
from rollcall.operators import readers
from rollcall.streaming import presence_days as pd
from rollcall.streaming.dated_store import DatedStore
from rollcall.streaming.ledger_stream import run_batches

GAP_SECONDS = 600
LATE_SECONDS = 172_800

SESSIONS = T.StructType([T.StructField("reader_id", T.StringType()),
                         T.StructField("session_start", T.TimestampNTZType()),
                         T.StructField("session_end", T.TimestampNTZType()),
                         T.StructField("n_scans", T.LongType())])


def joined(sessions: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Sessions of a reader that overlap or lie less than ``gap_seconds`` apart as one."""
    order = Window.partitionBy("reader_id").orderBy("session_start", "session_end")
    earlier = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("session_start") >= plus_seconds(earlier, gap_seconds), F.lit(True))
    numbered = sessions.withColumn("apart", apart.cast("int")).withColumn(
        "number", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("reader_id", "number").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("n_scans").alias("n_scans")).select(SESSIONS.names)


def run_sessions(spark: SparkSession, source: str, store: str, gap_seconds: int = GAP_SECONDS,
                 late_seconds: int = LATE_SECONDS) -> None:
    """Reads the log in ``source`` on from where the last run stopped.

    The bound lies ``late_seconds`` behind the latest scan of any reader in earlier batches.
    That scan's session is always among the open ones."""
    def write(batch: DataFrame, batch_id: int) -> None:
        kept = DatedStore(spark, store)
        scans, dates = pd.add_scans(kept, batch)
        if dates:
            before = kept.read("open", SESSIONS)
            latest = before.agg(F.max("session_end")).first()[0]
            in_time = F.lit(True)
            if latest is not None:
                bound = plus_seconds(F.lit(latest), -late_seconds)
                in_time = F.col("ts") >= bound
                # The date alone rules out most files.
                kept.write("late", scans.where((F.col("scan_date") <= F.to_date(bound)) & ~in_time),
                           "scan_date")
            found = readers.activity_sessions(scans.where(in_time), gap_seconds)
            day = F.to_date("session_start")
            now, _ = kept.write("sessions", joined(before.unionByName(found), gap_seconds)
                                .withColumn("day", day), "day", [])
            # Scans that came too late are older than the latest, so sessions tell it.
            latest = max(filter(None, (latest, now.agg(F.max("session_end")).first()[0])))
            closed = plus_seconds(F.col("session_end"), gap_seconds) <= plus_seconds(
                F.lit(latest), -late_seconds)
            kept.write("closed", now.where(closed), "day")
            still_open = now.where(~closed)
            days = {r[0] for r in still_open.select("day").distinct().collect()}
            kept.write("open", still_open, "day", sorted(days.union(kept.dates("open"))))
        kept.commit()

    run_batches(spark, source, store, write)


def read_sessions(spark: SparkSession, store: str, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """All sessions so far: closed ones, open ones and what very late scans make of them."""
    kept = DatedStore(spark, store)
    late = readers.activity_sessions(kept.read_log("late", pd.SCANS, kept.dates("late")),
                                     gap_seconds)
    closed = kept.read_log("closed", SESSIONS, kept.dates("closed"))
    return joined(closed.unionByName(kept.read("open", SESSIONS)).unionByName(late), gap_seconds)
