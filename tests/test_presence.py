"""Debounce and toggle against a sequential model, plus hand-made edge cases."""

from __future__ import annotations

import datetime as dt
import os

import models
import pytest

from rollcall.operators import presence
from rollcall.schemas import SCANS

T0 = dt.datetime(2026, 1, 5, 7, 0, 0)


def _scans(spark, rows):
    return spark.createDataFrame(rows, SCANS)


def _rows(df):
    return [(r.scan_id, r.reader_id, r.uid, r.ts) for r in df.collect()]


@pytest.mark.parametrize("which", ["tiny", "odd"])
@pytest.mark.parametrize("bucket", [3600, 60])
def test_transitions_match_model(spark, request, which, bucket):
    root = request.getfixturevalue(which)
    if not os.path.exists(f"{root}/scans.parquet"):
        pytest.skip("no scans table")
    scans = spark.read.parquet(f"{root}/scans.parquet")
    got = {r.scan_id: (r.uid, r.ts, r.status, r.time_in, r.time_out)
           for r in presence.transitions(scans, bucket_seconds=bucket).collect()}
    expected = models.toggle(models.debounce(models.clean(_rows(scans))))
    assert got == expected


def test_debounce_keeps_first_and_sixth_second(spark):
    rows = [(i, "R1", "AA BB CC DD", T0 + dt.timedelta(seconds=s))
            for i, s in enumerate([0, 2, 4, 6])]
    kept = sorted(r.scan_id for r in presence.debounce(_scans(spark, rows)).collect())
    assert kept == [0, 3]


def test_debounce_interleaved_tags_and_exact_interval(spark):
    # Tags A, B, A one second apart all pass; the same tag 5 s apart passes too.
    rows = [(1, "R1", "0A 00 00 01", T0), (2, "R1", "0A 00 00 02", T0 + dt.timedelta(seconds=1)),
            (3, "R1", "0A 00 00 01", T0 + dt.timedelta(seconds=2)),
            (4, "R2", "0A 00 00 03", T0), (5, "R2", "0A 00 00 03", T0 + dt.timedelta(seconds=5))]
    kept = sorted(r.scan_id for r in presence.debounce(_scans(spark, rows)).collect())
    assert kept == [1, 2, 3, 4, 5]


def test_bursts_across_bucket_edges(spark):
    # A burst every second across several one-minute buckets: model and Spark agree.
    rows = [(i, "R1", "0A 0B 0C 0D", T0 + dt.timedelta(seconds=50 + i)) for i in range(130)]
    rows += [(1000 + i, "R1", " 0a 0b 0c 0d\r\n", T0) for i in range(2)]
    got = sorted(r.scan_id for r in presence.debounce(_scans(spark, rows), bucket_seconds=60)
                 .collect())
    expected = sorted(r[0] for r in models.debounce(models.clean(rows)))
    assert got == expected


def test_toggle_across_midnight(spark):
    t1 = dt.datetime(2026, 1, 5, 23, 59, 0)
    rows = [(1, "R1", "0A 0B 0C 0D", t1), (2, "R2", "0A 0B 0C 0D", t1 + dt.timedelta(minutes=2)),
            (3, "R1", "0A 0B 0C 0D", t1 + dt.timedelta(minutes=4))]
    out = {r.scan_id: r for r in presence.transitions(_scans(spark, rows)).collect()}
    last = out[3]
    assert last.status == "In"
    assert last.time_in == t1 + dt.timedelta(minutes=4)
    assert last.time_out == t1 + dt.timedelta(minutes=2)


def test_cleaning_rules(spark):
    rows = [(1, "R1", " 0A 0B 0C 0D\r\n", T0), (2, "R1", "", T0), (3, "R1", "0a 0b 0c 0d", T0),
            (4, "R1", "0A 0B 0C", T0), (5, "R1", "0A0B 0C 0D", T0), (6, "R1", "\t\r\n", T0)]
    c = presence.clean_scans(_scans(spark, rows))
    got = {r.scan_id: (r.uid, r.well_formed) for r in c.collect()}
    assert got == {1: ("0A 0B 0C 0D", True), 3: ("0a 0b 0c 0d", False),
                   4: ("0A 0B 0C", False), 5: ("0A0B 0C 0D", False)}
    assert presence.distinct_scans(_scans(spark, rows + rows)).count() == 1


def test_each_scan_is_moved_once_for_its_reader_and_once_for_its_card(spark, capsys):
    rows = [(i, "R1", f"0A 0B 0C {i % 3:02X}", T0 + dt.timedelta(seconds=9 * i)) for i in range(30)]
    moves = presence.toggle(_scans(spark, rows))
    moves.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Join" not in plan
    moves = presence.transitions(_scans(spark, rows), bucket_seconds=60)
    assert moves.where("status = 'In'").count() == 15


def test_packed_tags_keep_every_text(spark):
    # Tags made up for the test.
    tags = ["04 AA BB CC", "00 00 00 01", "FF FF FF FF", "04 aa BB CC", "04AABBCC", "", None]
    scans = spark.createDataFrame(list(enumerate(tags)), "scan_id long, uid string")
    packed = presence.packed(scans)
    assert [r.scan_id for r in packed.where("card is not null").collect()] == [0, 1, 2]
    assert [r.uid for r in presence.unpacked(packed).orderBy("scan_id").collect()] == tags
