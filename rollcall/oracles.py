"""Reference SQL (DuckDB dialect) stating what some queries return, written
over views named like the tables.  The tests run each statement in DuckDB and
compare it with the Spark query of the same name."""

#: Latest archived row per attendance key (latest archived_at, then largest id).
_REDUCED = """
WITH reduced AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY student_id, class_id, attendance_date
                                 ORDER BY archived_at DESC, attendance_id DESC) AS rn
    FROM attendance_history) WHERE rn = 1)
"""

#: Cleaned, well-formed scans, one per scan_id.
_CLEAN_SCANS = r"""
WITH cleaned AS (
  SELECT DISTINCT scan_id, reader_id,
         regexp_replace(uid, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS uid, ts
  FROM scans),
clean AS (
  SELECT * FROM cleaned WHERE regexp_full_match(uid, '[0-9A-F]{2}( [0-9A-F]{2}){3}'))
"""

MONTHLY_TOTALS = """
SELECT h.class_id, h.student_id,
       CAST(count(*) FILTER (WHERE status = 'present') AS BIGINT) AS total_present,
       CAST(count(*) FILTER (WHERE status = 'late') AS BIGINT) AS total_late,
       CAST(count(*) FILTER (WHERE status = 'absent') AS BIGINT) AS total_absent
FROM attendance_history h JOIN students s USING (student_id)
WHERE attendance_date BETWEEN DATE '2026-01-01' AND DATE '2026-01-31'
GROUP BY h.class_id, h.student_id
"""

MONTH_HISTORY = """
SELECT h.*, s.full_name
FROM attendance_history h JOIN students s USING (student_id)
WHERE attendance_date BETWEEN DATE '2026-01-01' AND DATE '2026-01-31'
"""

CLASS_CATALOG = """
SELECT c.class_id, c.course_code, co.course_name, c.grade_section, c.teacher_username,
       c.day, c.start_time, c.end_time
FROM classes c JOIN courses co USING (course_code)
"""

USER_PROFILES = """
SELECT username, full_name, role FROM users
WHERE username IN (SELECT teacher_username FROM classes)
"""

LATE_RATE_BY_CLASS = _REDUCED + """
SELECT class_id, count(*) AS n_records,
       count(*) FILTER (WHERE status = 'present') AS n_present,
       count(*) FILTER (WHERE status = 'late') AS n_late,
       count(*) FILTER (WHERE status = 'absent') AS n_absent,
       CASE WHEN count(*) FILTER (WHERE status IN ('present', 'late')) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE status = 'late') * 1.0
                 / count(*) FILTER (WHERE status IN ('present', 'late')) END AS late_rate
FROM reduced GROUP BY class_id
"""

CHRONIC_ABSENCE = _REDUCED + """
SELECT student_id, count(*) AS n_sessions,
       count(*) FILTER (WHERE status = 'absent') AS n_absent,
       count(*) FILTER (WHERE status = 'absent') * 1.0 / count(*) AS absence_rate
FROM reduced
WHERE attendance_date BETWEEN DATE '2026-01-01' AND DATE '2026-01-31'
GROUP BY student_id
HAVING count(*) FILTER (WHERE status = 'absent') * 1.0 / count(*) >= 0.10
"""

SECTION_DAILY_SUMMARY = _REDUCED + """
SELECT c.grade_section, r.attendance_date, count(*) AS n_records,
       count(*) FILTER (WHERE status = 'present') AS n_present,
       count(*) FILTER (WHERE status = 'late') AS n_late,
       count(*) FILTER (WHERE status = 'absent') AS n_absent
FROM reduced r JOIN classes c USING (class_id)
GROUP BY c.grade_section, r.attendance_date
"""

HISTORY_DUPLICATE_KEYS = """
SELECT student_id, class_id, attendance_date, count(*) AS n_rows,
       min(archived_at) AS first_archived_at, max(archived_at) AS last_archived_at,
       count(DISTINCT (status, time_in, time_out, recorded_by, remark)) = 1 AS same_values
FROM attendance_history
GROUP BY student_id, class_id, attendance_date
HAVING count(*) >= 2
"""

TIME_IN_CLASS = _REDUCED + """
SELECT student_id, class_id, attendance_date,
       epoch_us(time_out - time_in) / 60000000.0 AS minutes
FROM reduced
WHERE time_in IS NOT NULL AND time_out IS NOT NULL AND time_out >= time_in
"""

WEEK_SCHEDULE = """
SELECT c.teacher_username,
       CAST(row_number() OVER (PARTITION BY c.teacher_username ORDER BY
         coalesce(list_position(['Mon','Tue','Wed','Thu','Fri','Sat','Sun'], c.day), 0),
         c.start_time, c.class_id) AS INTEGER) AS position,
       c.class_id, c.day, co.course_name, c.grade_section, c.start_time, c.end_time
FROM classes c JOIN courses co USING (course_code)
"""

READER_LOAD_HOURLY = _CLEAN_SCANS + """
SELECT reader_id, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS n_scans,
       count(*) * 1.0 / (SELECT count(*) FROM clean) AS share
FROM clean GROUP BY reader_id, hour(ts)
"""

UNKNOWN_TAG_REPORT = _CLEAN_SCANS + """
SELECT uid, count(*) AS n_scans, min(ts) AS first_ts, max(ts) AS last_ts,
       count(DISTINCT reader_id) AS n_readers
FROM clean WHERE uid NOT IN (SELECT rfid FROM students)
GROUP BY uid
"""

RESOLVE_TAGS = _CLEAN_SCANS + """
SELECT c.scan_id, c.uid, o.student_id,
       CASE WHEN o.student_id IS NULL THEN 'unknown_tag' END AS reject_reason
FROM clean c LEFT JOIN (SELECT rfid, min(student_id) AS student_id FROM students GROUP BY rfid) o
  ON c.uid = o.rfid
"""

ABSENCE_STREAKS = _REDUCED + """
, flagged AS (
  SELECT student_id, class_id, attendance_date, coalesce(status = 'absent', false) AS a,
         row_number() OVER (PARTITION BY student_id, class_id ORDER BY attendance_date)
       - row_number() OVER (PARTITION BY student_id, class_id,
                                         coalesce(status = 'absent', false)
                            ORDER BY attendance_date) AS grp
  FROM reduced)
SELECT student_id, class_id, min(attendance_date) AS streak_start,
       max(attendance_date) AS streak_end, CAST(count(*) AS INTEGER) AS length
FROM flagged WHERE a GROUP BY student_id, class_id, grp HAVING count(*) >= 3
"""

ORACLES: dict[str, str] = {
    "monthly_totals": MONTHLY_TOTALS,
    "month_history": MONTH_HISTORY,
    "class_catalog": CLASS_CATALOG,
    "user_profiles": USER_PROFILES,
    "late_rate_by_class": LATE_RATE_BY_CLASS,
    "chronic_absence": CHRONIC_ABSENCE,
    "section_daily_summary": SECTION_DAILY_SUMMARY,
    "history_duplicate_keys": HISTORY_DUPLICATE_KEYS,
    "time_in_class": TIME_IN_CLASS,
    "week_schedule": WEEK_SCHEDULE,
    "reader_load_hourly": READER_LOAD_HOURLY,
    "unknown_tag_report": UNKNOWN_TAG_REPORT,
    "resolve_tags": RESOLVE_TAGS,
    "absence_streaks": ABSENCE_STREAKS,
}
