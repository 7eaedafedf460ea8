"""Snapshot bodies, roster dump lines and exports."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from rollcall import schemas
from rollcall.sources import roster, snapshots

W = dt.datetime(2026, 1, 5, 10, 0, 0)


def _snaps(spark, bodies, source="file"):
    rows = [(i, "kiosk-1", W + dt.timedelta(minutes=i), source, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.SNAPSHOTS)


def test_unreadable_bodies_give_no_rows(spark):
    df = _snaps(spark, ["", "{}", "[1]", "{bad", "  "])
    assert snapshots.entries(df).count() == 0
    v = {r.snapshot_id: r.reject_reason for r in snapshots.validate_snapshots(df).collect()}
    assert v == {0: "unreadable", 1: "empty", 2: "unreadable", 3: "unreadable", 4: "unreadable"}


def test_repeated_key_keeps_later_value(spark):
    body = '{"0A 0B 0C 0D": {"timeIn": "2026-01-05 07:00:00", "status": "In"}, ' \
           '"0A 0B 0C 0D": {"timeIn": "2026-01-05 08:00:00", "status": 5}}'
    e = snapshots.entries(_snaps(spark, [body])).collect()
    assert len(e) == 1 and e[0].time_in == "2026-01-05 08:00:00" and e[0].status == "5"
    ok = snapshots.validate_entries(snapshots.entries(_snaps(spark, [body]))).first()
    assert not ok.ok and ok.reject_reason == "bad_entry"


def test_one_bad_entry_rejects_snapshot(spark):
    good = '"0A 0B 0C 0D": {"timeIn": "2026-01-05 07:00:00", "status": "In"}'
    bodies = ["{" + good + "}", "{" + good + ', "0a 0b 0c 0d": {"timeIn": "x", "status": "In"}}',
              '{"0A 0B 0C 0D": {"timeIn": "2026-13-45 99:00:00", "status": "In"}}',
              '{"0A 0B 0C 0D": {"timeIn": "2026-01-05 07:00:00", "status": "in"}}']
    v = {r.snapshot_id: r.valid for r in snapshots.validate_snapshots(_snaps(spark, bodies)).collect()}
    assert v == {0: True, 1: False, 2: True, 3: False}


def test_state_round_trip(spark):
    state = spark.createDataFrame(
        [("0A 0B 0C 0D", "In", "2026-01-05 07:00:00", None),
         ("0A 0B 0C 0E", "Out", "2026-01-05 07:00:00", "2026-01-05 08:00:00")],
        "uid string, status string, time_in string, time_out string")
    path = os.path.join(tempfile.mkdtemp(prefix="state-"), "out")
    snapshots.write_state(state, path, buckets=2)
    raw = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path)
                  if f.startswith("part-"))
    assert raw.count("timeOut") == 1
    back = sorted(tuple(r) for r in snapshots.read_state(spark, path).collect())
    assert back == sorted(tuple(r) for r in state.select("uid", "status", "time_in",
                                                          "time_out").collect())


def test_roster_lines(spark):
    # Made-up dump lines for the parser, including an escaped quote and a bad tuple.
    lines = ["-- roster export", "", "INSERT INTO `students` VALUES",
             "('00000000001','ALPHA, ONE','00 00 00 01',1,'11-A',NULL,NULL,1),\r",
             "  ('00000000002','O\\'BETA, TWO','00 00 00 02',0,'11-A',NULL,NULL,2);  ",
             "('00000000003','BROKEN','00 00 00 03',1,'11-A',NULL,3),"]
    df = spark.createDataFrame([(i, "f.sql", s) for i, s in enumerate(lines)], schemas.ROSTER_LINES)
    good, bad = roster.parse_lines(df)
    g = {r.line_id: r for r in good.collect()}
    assert set(g) == {3, 4}
    assert g[3].full_name == "ALPHA, ONE" and g[3].is_regular and g[3].profile_image is None
    assert g[4].full_name == "O'BETA, TWO" and not g[4].is_regular and g[4].rfid_no == 2
    assert [(r.line_id, r.reject_reason) for r in bad.collect()] == [(5, "field_count")]
