"""Attendance rebuilt from its sources, proxy taps and registry repairs, each against a plain
sequential model."""

from __future__ import annotations

import datetime as dt
import re

import models
import pytest

from rollcall import schemas
from rollcall.operators.rebuild import rebuild_attendance
from rollcall.operators import presence, readers, registry
from rollcall.plans import scan_jobs
from rollcall.plans.common import tables

START, END = dt.date(2026, 1, 19), dt.date(2026, 2, 13)


def rows_of(df) -> list[dict]:
    return [r.asDict() for r in df.collect()]


def parsed(text: str | None) -> dt.datetime | None:
    text = (text or "").strip(" ")
    if not re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def rebuilt(scans, students, classes, enrolled, events, remarks):
    """Applies everything to the rows one after another."""
    known = {c["class_id"]: c for c in classes}
    pairs = {(e["student_id"], e["class_id"]) for e in enrolled
             if e["enrollment_type"] in ("preset", "manual") and e["class_id"] in known}
    table = {}
    for k in range((END - START).days + 1):
        day = START + dt.timedelta(days=k)
        for s, c in pairs:
            if known[c]["day"] == models.DAYS[day.weekday()]:
                table[s, c, day] = ["absent", None, None, "system", None, None]
    holders, mine, of_teacher = {}, {}, {}
    for s in students:
        holders.setdefault(s["rfid"], []).append(s["student_id"])
    for s, c in pairs:
        mine.setdefault(s, []).append(known[c])
    for c in classes:
        of_teacher.setdefault(c["teacher_username"], []).append(c)
    chosen = lambda teacher, ts: models.chosen(of_teacher.get(teacher, []), teacher, ts)
    todo, rejected = [], {}
    for scan_id, (uid, ts, status, _, _) in models.toggle(models.debounce(models.clean(
            [tuple(s.values()) for s in scans]))).items():
        for student in holders.get(uid, []):
            for c in mine.get(student, []):
                if chosen(c["teacher_username"], ts) is c:
                    todo.append((ts, 0, scan_id, (student, c["class_id"], ts.date()), status, ts,
                                 None))
    for kind, sent in ((1, events), (2, remarks)):
        for e in sent:
            what, time, why = "remark", None, None
            if kind == 1:
                what = (e["status"] or "").lower()
                time = parsed(e["timestamp"])
                if not e["student_id"] or not e["status"] or not e["timestamp"]:
                    why = "missing_field"
                elif what not in ("in", "out"):
                    why = "bad_status"
                elif time is None:
                    why = "bad_timestamp"
            elif not (e["remark"] or "").strip():
                why = "blank"
            elif not e["student_id"]:
                why = "missing_student"
            c = chosen(e["teacher_username"], e["received_at"])
            key = (e["student_id"], c and c["class_id"], e["received_at"].date())
            why = why or ("no_class" if c is None else None if key in table else "no_row")
            if why:
                rejected[kind, e["event_id"]] = why
            else:
                todo.append((e["received_at"], kind, e["event_id"], key, what.capitalize(), time, e))
    for at, kind, _, key, what, time, sent in sorted(todo, key=lambda t: t[:3]):
        row = table.get(key)
        if row is None or (what == "Out" and row[2] is not None):
            continue
        if what == "In":
            limit = dt.datetime.combine(key[2], dt.time()) + dt.timedelta(
                seconds=known[key[1]]["start_time"] + 900)
            row[0], row[1] = "late" if kind == 0 and time > limit else "present", time
        elif what == "Out":
            row[2] = time
        else:
            row[3], row[4] = sent["teacher_username"], sent["remark"]
        row[5] = at
    return table, rejected


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_rebuild_equals_applying_one_after_another(spark, request, folder):
    names = "scans", "students", "classes", "student_classes", "manual_events", "remarks"
    scans, *sources = tables(spark, request.getfixturevalue(folder), *names)
    rows, rejected = rebuild_attendance(presence.transitions(scans), *sources, str(START), str(END))
    table, refused = rebuilt(*map(rows_of, (scans, *sources)))
    got = {tuple(r)[:3]: list(r)[3:] for r in rows.collect()}
    assert got == table
    kinds = {"manual_events": 1, "remarks": 2}
    assert {(kinds[r.source], r.event_id): r.reject_reason for r in rejected.collect()} == refused
    assert {r[3] for r in table.values()} != {"system"}


def test_a_card_and_a_teacher_at_one_instant(spark, capsys):
    # A school day made up for the test: the card comes first, then what the teacher sends.
    at = lambda minute: dt.datetime(2026, 1, 19, 8, minute)
    students = spark.createDataFrame([(s, "A", f"04 AA BB C{s}", True, None, None, None, 1)
                                      for s in "123"], schemas.STUDENTS)
    classes = spark.createDataFrame([("c", "M", "7", "t", "Mon", 28_800, 32_400)], schemas.CLASSES)
    enrolled = spark.createDataFrame([(s, "c", "preset", at(0).date()) for s in "123"],
                                     schemas.STUDENT_CLASSES)
    scans = spark.createDataFrame(
        [(k, "r", f"04 AA BB C{s}", at(minute)) for k, (s, minute) in enumerate(
            [("1", 20), ("1", 30), ("2", 20), ("2", 30)])], schemas.SCANS)
    events = spark.createDataFrame(
        [(k, "t", s, status, f"2026-01-19 08:{said}:00", at(minute)) for k, (s, status, said, minute)
         in enumerate([("1", "in", "01", 20), ("1", "out", "59", 30), ("2", "in", "02", 19),
                       ("2", "out", "58", 29), ("3", "out", "57", 40)])], schemas.MANUAL_EVENTS)
    remarks = spark.createDataFrame([], schemas.REMARKS)
    rows, _ = rebuild_attendance(presence.transitions(scans), students, classes, enrolled, events,
                                 remarks, "2026-01-19", "2026-01-19")
    assert {r.student_id: (r.status, r.time_in, r.time_out, r.updated_at) for r in rows.collect()} \
        == {"1": ("present", at(1), at(30), at(30)), "2": ("late", at(20), at(58), at(29)),
            "3": ("absent", None, at(57), at(40))}
    # What cards do is summed up in columns of fixed width, without sorting it first.
    rows.explain()
    assert re.search(r"HashAggregate\(keys=\[student_id#\d+, class_id#\d+, attendance_date#\d+\], "
                     r"functions=\[partial_max", capsys.readouterr().out)


def test_joint_taps_across_bucket_edges(spark, tiny):
    scans, students = tables(spark, tiny, "scans", "students")
    accepted = models.debounce(models.clean([tuple(r) for r in scans.collect()]))
    owner = {}
    for s in students.collect():
        owner[s.rfid] = min(s.student_id, owner.get(s.rfid, s.student_id))
    dates, taps, days, last = {}, {}, {}, {}
    for scan_id, reader, uid, ts in sorted(accepted, key=lambda r: (r[3], r[0])):
        if uid in owner:
            days.setdefault(owner[uid], set()).add(ts.date())
        before = last.get(reader)
        last[reader] = uid, ts
        if before and before[0] != uid and (ts - before[1]).total_seconds() < 5 \
                and {uid, before[0]} <= set(owner):
            pair = tuple(sorted((owner[uid], owner[before[0]])))
            dates.setdefault(pair, set()).add(ts.date())
            taps[pair] = taps.get(pair, 0) + 1
    for least in (1, 3):
        expected = sorted((*p, len(d), taps[p], len(days[p[0]] & days[p[1]]))
                          for p, d in dates.items() if len(d) >= least)
        got = scan_jobs.proxy_tap_pairs(spark, tiny, least)
        assert sorted(tuple(r) for r in got.collect()) == expected
    small = readers.joint_taps(presence.debounce(scans), bucket_seconds=7)
    assert small.join(students, small["uid"] == students["rfid"], "left_semi").count() > 0
    assert small.exceptAll(readers.joint_taps(presence.debounce(scans))).isEmpty()
    assert small.count() == readers.joint_taps(presence.debounce(scans)).count()


def test_repairs(spark):
    # Cards and sections made up for the test.
    student = lambda n, rfid, section: (n, "A", rfid, True, section, None, None, 1)
    students = spark.createDataFrame([
        student("1", "04 aa bb cc", "7-oak "), student("2", "04 AA BB CC", "7-Oak"),
        student("3", " 04 AA BB CD\t", "8-PINE"), student("4", "04 AA BB", None),
        student("5", "04\u00a0AA BB CE", "9-None"), student("6", "04 AA BB CF", "\n7-Oak")],
        schemas.STUDENTS)
    klass = lambda n, section: (n, "M", section, "t", "Mon", 1, 2)
    classes = spark.createDataFrame([klass("a", "7-Oak"), klass("b", "7-Oak"), klass("c", "8-Pine"),
                                     klass("d", "8-pine"), klass("e", "9-X")], schemas.CLASSES)
    at = dt.datetime(2026, 1, 5, 8)
    scans = spark.createDataFrame([(k, "r", uid, at) for k, uid in enumerate(
        ["04 AA BB CD", "04 AA BB CD", "04 AA BB CC"])], schemas.SCANS)
    got = registry.tag_repairs(students, scans).unionByName(
        registry.section_repairs(students, classes)).collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        ("1", "rfid", "04 aa bb cc", "04 AA BB CC", 1, True),
        ("3", "rfid", " 04 AA BB CD\t", "04 AA BB CD", 2, False),
        ("1", "grade_section", "7-oak ", "7-Oak", 2, False),
        ("6", "grade_section", "\n7-Oak", "7-Oak", 2, False),
        ("3", "grade_section", "8-PINE", None, 0, True)], key=str)
