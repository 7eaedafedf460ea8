"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.sources.tables import scan_table

#: Span covered by the reader log and the timetable history.
SPAN_START = "2026-01-05"
SPAN_END = "2026-02-13"
#: The current school day.
CURRENT_DATE = "2026-02-13"


def tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [scan_table(spark, root, n) for n in names]


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return scan_table(spark, root, name)
