"""Column expressions on hand-made values (edge cases of names, tags and clocks)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rollcall.functions import clock, tags


def _one(spark, col, value, typ="string"):
    df = spark.createDataFrame([(value,)], f"v {typ}")
    return df.select(col(F.col("v")).alias("o")).first().o


def test_tag_rendering(spark):
    assert _one(spark, tags.tag_from_bytes, bytes.fromhex("0A00FF1B"), "binary") == "0A 00 FF 1B"
    assert _one(spark, tags.tag_from_int, 0x0A00FF1B, "long") == "0A 00 FF 1B"
    assert _one(spark, tags.tag_from_int, 1, "long") == "00 00 00 01"


def test_clock_labels(spark):
    t = dt.datetime(2026, 2, 13, 0, 5, 9)
    noon = dt.datetime(2026, 2, 13, 12, 0, 0)
    assert _one(spark, clock.long_clock_label, t, "timestamp_ntz") == "12:05:09 AM"
    assert _one(spark, clock.short_clock_label, noon, "timestamp_ntz") == "12:00 pm"
    assert _one(spark, clock.long_clock_label, None, "timestamp_ntz") == ""
    late = dt.datetime(2026, 2, 13, 13, 5, 0)
    assert _one(spark, clock.flag_time_label, late, "timestamp_ntz") == "Fri Feb 13, 01:05 PM"


def test_parse_local_time(spark):
    ok = _one(spark, clock.parse_local_time, "2026-01-05 07:24:28")
    assert ok == dt.datetime(2026, 1, 5, 7, 24, 28)
    for bad in ["2026-13-45 99:00:00", "2026-02-30 10:00:00", "2026-01-05T07:24:28Z",
                "01/05/2026 7:24 AM", "", "2026-01-05 07:24:60"]:
        assert _one(spark, clock.parse_local_time, bad) is None
