"""Queries compared with their reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import collections
import datetime as dt
import os

import duckdb
import pytest

from rollcall.oracles import ORACLES
from rollcall.plans import history_jobs, report_jobs, scan_jobs

JOBS = {
    "monthly_totals": history_jobs.monthly_totals,
    "month_history": history_jobs.month_history,
    "late_rate_by_class": history_jobs.late_rate_by_class,
    "chronic_absence": history_jobs.chronic_absence,
    "section_daily_summary": history_jobs.section_daily_summary,
    "history_duplicate_keys": history_jobs.history_duplicate_keys,
    "time_in_class": history_jobs.time_in_class,
    "absence_streaks": history_jobs.absence_streaks,
    "class_catalog": report_jobs.class_catalog,
    "user_profiles": report_jobs.user_profiles,
    "week_schedule": report_jobs.week_schedule,
    "reader_load_hourly": scan_jobs.reader_load_hourly,
    "unknown_tag_report": scan_jobs.unknown_tag_report,
    "resolve_tags": scan_jobs.resolve_tags,
}
TABLES = ["users", "students", "courses", "classes", "student_classes", "attendance",
          "attendance_history", "scans", "manual_events", "remarks", "snapshots", "roster_lines"]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _duck(root, sql):
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_query_matches_reference_sql(spark, request, which, name):
    root = request.getfixturevalue(which)
    df = JOBS[name](spark, root)
    cols, rows = _duck(root, ORACLES[name])
    idx = [cols.index(c) for c in df.columns]
    want = collections.Counter(tuple(_norm(r[i]) for i in idx) for r in rows)
    got = collections.Counter(tuple(_norm(v) for v in r) for r in df.collect())
    assert got == want
