"""Small sequential Python models of the scan pipeline, used as brute-force
references for the Spark operators on small tables."""

from __future__ import annotations

import datetime as dt
import re

TAG = re.compile(r"[0-9A-F]{2}( [0-9A-F]{2}){3}")
EDGE = re.compile(r"^[ \t\r\n]+|[ \t\r\n]+$")
DAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


def clean(rows):
    """rows: (scan_id, reader_id, uid, ts) -> one cleaned well-formed row per scan_id."""
    out = {}
    for sid, rd, uid, ts in rows:
        u = EDGE.sub("", uid)
        if u and TAG.fullmatch(u):
            out[sid] = (sid, rd, u, ts)
    return list(out.values())


def debounce(rows, seconds=5):
    by_reader = {}
    for r in rows:
        by_reader.setdefault(r[1], []).append(r)
    kept = []
    for lst in by_reader.values():
        lst.sort(key=lambda r: (r[3], r[0]))
        last = None
        for r in lst:
            if last and last[2] == r[2] and (r[3] - last[3]).total_seconds() < seconds:
                continue
            last = r
            kept.append(r)
    return kept


def toggle(rows):
    """-> dict scan_id -> (uid, ts, status, time_in, time_out)."""
    by_uid = {}
    for r in rows:
        by_uid.setdefault(r[2], []).append(r)
    out = {}
    for uid, lst in by_uid.items():
        lst.sort(key=lambda r: (r[3], r[0]))
        tin = tout = None
        for i, r in enumerate(lst):
            if i % 2 == 0:
                tin, st = r[3], "In"
            else:
                tout, st = r[3], "Out"
            out[r[0]] = (uid, r[3], st, tin, tout)
    return out


def sod(ts):
    return ts.hour * 3600 + ts.minute * 60 + ts.second


def chosen(classes, teacher, ts):
    """classes: list of dicts. The teacher's chosen class at ts or None."""
    day = DAYS[ts.weekday()]
    s = sod(ts)
    cands = [c for c in classes if c["teacher_username"] == teacher and c["day"] == day
             and c["start_time"] <= s <= c["end_time"]]
    if not cands:
        return None
    return sorted(cands, key=lambda c: (-c["start_time"], c["class_id"]))[0]


def session_ledger(scans, students, classes, enrollments, start, end, grace=900):
    trans = toggle(debounce(clean(scans)))
    cls = {c["class_id"]: c for c in classes}
    enr = {(e["student_id"], e["class_id"]) for e in enrollments
           if e["enrollment_type"] in ("preset", "manual") and e["class_id"] in cls}
    by_rfid = {}
    for s in students:
        by_rfid.setdefault(s["rfid"], []).append(s["student_id"])
    by_student = {}
    for sid, cid in enr:
        by_student.setdefault(sid, []).append(cls[cid])
    applied = {}
    for scan_id, (uid, ts, st, _, _) in trans.items():
        for sid in by_rfid.get(uid, []):
            for c in by_student.get(sid, []):
                ch = chosen(classes, c["teacher_username"], ts)
                if ch is not None and ch["class_id"] == c["class_id"]:
                    applied.setdefault((sid, c["class_id"], ts.date()), []).append((ts, scan_id, st))
    out = {}
    d = start
    while d <= end:
        day = DAYS[d.weekday()]
        for sid, cid in enr:
            c = cls[cid]
            if c["day"] != day:
                continue
            evs = sorted(applied.get((sid, cid, d), []))
            ins = [e[0] for e in evs if e[2] == "In"]
            outs = [e[0] for e in evs if e[2] == "Out"]
            tin = ins[-1] if ins else None
            tout = outs[0] if outs else None
            upd = evs[-1][0] if evs else None
            if tin is None:
                status = "absent"
            else:
                thr = dt.datetime.combine(d, dt.time()) + dt.timedelta(seconds=c["start_time"] + grace)
                status = "late" if tin > thr else "present"
            out[(sid, cid, d)] = (status, tin, tout, upd)
        d += dt.timedelta(days=1)
    return out


def carried_state(scans, students, classes, enrollments):
    """(class_id, date, student_id) -> (trigger_scan_id, status, time_in, time_out)."""
    acc = debounce(clean(scans))
    trans = toggle(acc)
    teachers = {c["teacher_username"] for c in classes}
    triggers = {}
    for sid, _, _, ts in acc:
        for t in teachers:
            ch = chosen(classes, t, ts)
            if ch is None:
                continue
            key = (ch["class_id"], ts.date())
            if key not in triggers or (ts, sid) < triggers[key]:
                triggers[key] = (ts, sid)
    cls = {c["class_id"] for c in classes}
    enr = {(e["student_id"], e["class_id"]) for e in enrollments
           if e["enrollment_type"] in ("preset", "manual") and e["class_id"] in cls}
    by_uid = {}
    for scan_id, (uid, ts, st, tin, tout) in trans.items():
        by_uid.setdefault(uid, []).append(((ts, scan_id), st, tin, tout))
    rfid = {s["student_id"]: s["rfid"] for s in students}
    out = {}
    for (cid, d), trig in triggers.items():
        for sid, c in enr:
            if c != cid or sid not in rfid or rfid[sid] not in by_uid:
                continue
            before = [e for e in by_uid[rfid[sid]] if e[0] <= trig]
            if not before:
                continue
            last = max(before)
            out[(cid, d, sid)] = (trig[1], last[1], last[2], last[3])
    return out
