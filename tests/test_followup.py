"""Notices, contacts, reader rooms and the audit of manual check-ins, each against a plain
sequential model."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import models
import pytest

from rollcall.plans import followup_jobs, report_jobs
from rollcall.plans.common import tables
from test_rebuild import parsed, rows_of

TYPES = ("preset", "manual")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def read(spark, root, *names):
    return [rows_of(t) for t in tables(spark, root, *names)]


def at(date: dt.date, second: int) -> dt.datetime:
    return dt.datetime.combine(date, dt.time()) + dt.timedelta(seconds=second)


def keyed(df, *key) -> dict:
    rows = rows_of(df)
    found = {tuple(r[k] for k in key): r for r in rows}
    assert len(found) == len(rows)
    return found


def test_absence_notices(spark, root):
    classes, courses, students = read(spark, root, "classes", "courses", "students")
    known = {c["class_id"]: c for c in classes}
    names = {c["course_code"]: c["course_name"] for c in courses}
    people = {s["student_id"]: s for s in students}
    held = defaultdict(list)
    for r in rows_of(report_jobs.class_roster(spark, root)):
        c = known[r["class_id"]]
        if c["start_time"] <= c["end_time"] < 13 * 3600:
            name = names.get(c["course_code"]) or c["course_code"]
            held[r["student_id"]].append((c["start_time"], c["class_id"], name, r["status"]))
    want = {}
    for s, of in held.items():
        missed = [name for _, _, name, status in sorted(of) if status == "absent"]
        if missed:
            want[s,] = (len(missed), missed, len(missed) == len(of))
    got = keyed(followup_jobs.absence_notices(spark, root), "student_id")
    assert want and {k: (r["n_missed"], r["missed"], r["all_missed"]) for k, r in got.items()} == want
    assert all(r["guardian_contact"] == people[s]["guardian_contact"] for (s,), r in got.items())


def test_class_contacts(spark, root):
    history, classes = read(spark, root, "attendance_history", "classes")
    known = {c["class_id"]: c for c in classes}
    latest = {}
    for r in history:
        key = r["student_id"], r["class_id"], r["attendance_date"]
        if key not in latest or (r["archived_at"], r["attendance_id"]) > (
                latest[key]["archived_at"], latest[key]["attendance_id"]):
            latest[key] = r
    sessions = defaultdict(list)
    for (student, class_id, date), r in latest.items():
        if r["time_in"] and class_id in known and student is not None and date:
            first, last = (at(date, known[class_id][k]) for k in ("start_time", "end_time"))
            out = r["time_out"] if r["time_out"] and r["time_out"] >= r["time_in"] else last
            since, until = max(first, r["time_in"]), min(last, out)
            if since < until:
                sessions[class_id, date].append((student, since, until))
    want = {}
    for (_, date), stays in sessions.items():
        stays.sort()
        for k, (a, since, until) in enumerate(stays):
            for b, start, end in stays[k + 1:]:
                shared = (min(until, end) - max(since, start)).total_seconds() / 60
                if shared > 0:
                    n, total, last = want.get((a, b), (0, 0.0, date))
                    want[a, b] = n + 1, total + shared, max(last, date)
    got = keyed(followup_jobs.class_contacts(spark, root), "student_a", "student_b")
    assert want and got.keys() == want.keys()
    for key, (n, total, last) in want.items():
        assert (got[key]["n_sessions"], got[key]["last_date"]) == (n, last)
        assert got[key]["shared_minutes"] == pytest.approx(total)


def timetable(spark, root):
    classes, enrolled = read(spark, root, "classes", "student_classes")
    known = {c["class_id"]: c for c in classes}
    mine, taught = defaultdict(set), defaultdict(list)
    for e in enrolled:
        if e["enrollment_type"] in TYPES and e["class_id"] in known:
            mine[e["student_id"]].add(e["class_id"])
    for c in known.values():
        taught[c["teacher_username"]].append(c)
    return known, mine, taught


def test_reader_rooms(spark, root):
    scans, students = read(spark, root, "scans", "students")
    known, mine, taught = timetable(spark, root)
    holders = defaultdict(set)
    for s in students:
        holders[s["rfid"]].add(s["student_id"])
    total, spoken = Counter(), defaultdict(Counter)
    for scan in models.debounce(models.clean([tuple(s.values()) for s in scans])):
        _, reader, uid, ts = scan[:4]
        total[reader,] += 1
        teachers = set()
        for student in holders.get(uid, ()):
            for c in (known[i] for i in mine[student]):
                teacher = c["teacher_username"]
                if teacher and models.chosen(taught[teacher], teacher, ts) is c:
                    teachers.add(teacher)
        spoken[reader,].update(teachers)
    want = {}
    for reader, n in total.items():
        best = min(((-k, t) for t, k in spoken[reader].items()), default=(0, None))
        want[reader] = n, best[1], -best[0]
    got = keyed(followup_jobs.reader_rooms(spark, root), "reader_id")
    assert {k: (r["n_scans"], r["teacher_username"], r["n_matched"]) for k, r in got.items()} == want


def test_manual_checkin_audit(spark, root):
    events, scans, students = read(spark, root, "manual_events", "scans", "students")
    known, mine, taught = timetable(spark, root)
    cards = {s["student_id"]: (s["rfid"] or "").strip(" \t\r\n").upper() for s in students}
    seen = defaultdict(set)
    for scan in models.clean([tuple(s.values()) for s in scans]):
        seen[scan[2], scan[3].date()].add(models.sod(scan[3]))
    want = {}
    for e in events:
        student, teacher, ts = e["student_id"], e["teacher_username"], e["received_at"]
        if (e["status"] or "").lower() != "in" or not parsed(e["timestamp"]) or student not in cards:
            continue
        c = models.chosen(taught.get(teacher, []), teacher, ts) if teacher else None
        if c and c["class_id"] in mine[student]:
            card, times = cards[student], seen[cards[student], ts.date()]
            state = "class" if any(c["start_time"] <= x <= c["end_time"] for x in times) else \
                "day" if times else "none"
            if len(card) != 11 or any(len(x) != 2 or set(x) - set("0123456789ABCDEF")
                                      for x in card.split(" ")):
                state = None
            key = student, c["class_id"], ts.date()
            want[key] = teacher, want.get(key, (0, 0))[1] + 1, state
    got = keyed(followup_jobs.manual_checkin_audit(spark, root), "student_id", "class_id",
                "attendance_date")
    assert want and {k: (r["teacher_username"], r["n_events"], r["card_seen"])
                     for k, r in got.items()} == want
