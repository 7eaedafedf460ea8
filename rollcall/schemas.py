"""Declared schemas of the school tables.

IDs are strings (they carry leading zeros), class bounds are integer seconds
after midnight and all times are zone-less school-local timestamps.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
B = T.BooleanType()
D = T.DateType()
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


COURSES = _struct(("course_code", S), ("course_name", S))
USERS = _struct(("username", S), ("full_name", S), ("role", S))
STUDENTS = _struct(
    ("student_id", S), ("full_name", S), ("rfid", S), ("is_regular", B),
    ("grade_section", S), ("profile_image", S), ("guardian_contact", S), ("rfid_no", I),
)
CLASSES = _struct(
    ("class_id", S), ("course_code", S), ("grade_section", S), ("teacher_username", S),
    ("day", S), ("start_time", I), ("end_time", I),
)
STUDENT_CLASSES = _struct(
    ("student_id", S), ("class_id", S), ("enrollment_type", S), ("enrollment_date", D),
)
_ATTENDANCE_BASE = (
    ("attendance_id", L), ("student_id", S), ("class_id", S), ("attendance_date", D),
    ("status", S), ("time_in", TS), ("time_out", TS), ("recorded_by", S), ("remark", S),
)
ATTENDANCE = _struct(*_ATTENDANCE_BASE, ("updated_at", TS))
ATTENDANCE_HISTORY = _struct(*_ATTENDANCE_BASE, ("archived_at", TS))
SCANS = _struct(("scan_id", L), ("reader_id", S), ("uid", S), ("ts", TS))
MANUAL_EVENTS = _struct(
    ("event_id", L), ("teacher_username", S), ("student_id", S), ("status", S),
    ("timestamp", S), ("received_at", TS),
)
REMARKS = _struct(
    ("event_id", L), ("teacher_username", S), ("student_id", S), ("remark", S),
    ("received_at", TS),
)
SNAPSHOTS = _struct(
    ("snapshot_id", L), ("host", S), ("written_at", TS), ("source", S), ("body", S),
)
ROSTER_LINES = _struct(("line_id", L), ("file_name", S), ("line", S))

#: The seven tables of the school database, then the event and log inputs.
SCHOOL_TABLES = {
    "users": USERS,
    "students": STUDENTS,
    "courses": COURSES,
    "classes": CLASSES,
    "student_classes": STUDENT_CLASSES,
    "attendance": ATTENDANCE,
    "attendance_history": ATTENDANCE_HISTORY,
}
INPUT_TABLES = {
    "scans": SCANS,
    "manual_events": MANUAL_EVENTS,
    "remarks": REMARKS,
    "snapshots": SNAPSHOTS,
    "roster_lines": ROSTER_LINES,
}
ALL_TABLES = {**SCHOOL_TABLES, **INPUT_TABLES}

ATTENDANCE_COLUMNS = [f.name for f in ATTENDANCE.fields]
HISTORY_COLUMNS = [f.name for f in ATTENDANCE_HISTORY.fields]
LEDGER_COLUMNS = [
    "student_id", "class_id", "attendance_date", "status", "time_in", "time_out", "updated_at",
]
