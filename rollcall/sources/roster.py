"""Student roster dumps: lines of SQL ``INSERT INTO `students` VALUES`` files.

A tuple line, after trimming spaces, tabs, CR and LF, starts with '(' and ends
with '),' or ');'.  Fields are separated by commas outside single quotes; a
quoted field loses its quotes and turns \\' into '; an unquoted NULL is NULL.
A quoted 'NULL' is that text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.tags import EDGE_WHITESPACE

FIELDS = ["student_id", "full_name", "rfid", "is_regular", "grade_section", "profile_image",
          "guardian_contact", "rfid_no"]
QUOTED = r"'(?:[^'\\]|\\.)*'"
FIELD = rf"\s*({QUOTED}|[^,']*)\s*(?:,|$)"


def _value(raw: Column) -> Column:
    """A field's text without its quotes, or NULL for an unquoted NULL.  Only quotes within it
    lose their backslash."""
    bare = F.trim(raw)
    quoted = F.regexp_replace(F.regexp_replace(raw, "^'|'$", ""), r"\\'", "'")
    return F.when(raw.startswith("'"), quoted).when(bare != "NULL", bare)


def parse_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(students, quarantine) from ``roster_lines``.

    Students: ``line_id`` plus the eight student columns.  Quarantine: tuple
    lines that do not give exactly eight fields, a 0/1 ``is_regular`` and an
    integer ``rfid_no``, with ``reject_reason``.
    """
    t = F.btrim(F.col("line"), F.lit(EDGE_WHITESPACE))
    tup = lines.withColumn("_t", t).filter(
        F.col("_t").startswith("(") & (F.col("_t").endswith("),") | F.col("_t").endswith(");")))
    inner = F.expr("substring(_t, 2, char_length(_t) - 3)")
    tup = tup.withColumn("_inner", inner)
    n_fields = F.size(F.split(F.regexp_replace(F.col("_inner"), QUOTED, ""), ",", -1))
    raw = F.regexp_extract_all(F.col("_inner"), F.lit(FIELD), F.lit(1))
    parsed = tup.withColumn("_n", n_fields).withColumn(
        "_raw", raw).withColumn("_r", F.struct(*[
            _value(F.get("_raw", F.lit(k))).alias(c) for k, c in enumerate(FIELDS)]))
    flag = F.col("_r.is_regular")
    rfid_no = F.col("_r.rfid_no").try_cast("int")
    reason = (F.when(F.col("_n") != len(FIELDS), F.lit("field_count"))
              .when(~F.coalesce(flag.isin("0", "1"), F.lit(False)), F.lit("bad_is_regular"))
              .when(rfid_no.isNull(), F.lit("bad_rfid_no")))
    parsed = parsed.withColumn("reject_reason", reason)
    good = parsed.filter(F.col("reject_reason").isNull()).select(
        "line_id", *[F.col(f"_r.{c}").alias(c) for c in FIELDS[:3]],
        (flag == "1").alias("is_regular"),
        *[F.col(f"_r.{c}").alias(c) for c in FIELDS[4:7]], rfid_no.alias("rfid_no"))
    bad = parsed.filter(F.col("reject_reason").isNotNull()).select(
        "line_id", "file_name", "line", "reject_reason")
    return good, bad
