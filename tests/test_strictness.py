"""Parsers refuse what isn't valid, exports keep outer spaces, numbering is gapless.

The lines, bodies and names here are made up for the tests."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from rollcall.operators.reports import global_row_number
from rollcall.sources import roster, snapshots
from rollcall.workspace import checkpoint_root


def test_quoted_null_is_text(spark):
    line = r"('01','O\'NEIL, A, NULL, B','NULL',1,NULL,NULL,'',7),"
    good, bad = roster.parse_lines(spark.createDataFrame([(1, "f", line)],
                                                         "line_id long, file_name string, line string"))
    r = good.first()
    assert (r.full_name, r.rfid, r.grade_section, r.guardian_contact, r.rfid_no) == \
        ("O'NEIL, A, NULL, B", "NULL", None, "", 7)
    assert bad.count() == 0


def test_only_whole_json_objects_are_read(spark):
    bodies = ['{"a": {"b": 1}}\n', '{"a": 1} x', "{'a': 1}", "[1]", "", "{}", '{"a": 1}, {"b": 2}', None]
    rows = snapshots.parsed(spark.createDataFrame(list(enumerate(bodies)), "k int, body string"))
    assert [r.k for r in rows.where("_map is not null").orderBy("k").collect()] == [0, 5]


def test_row_numbers_are_gapless_over_many_rows(spark):
    df = spark.range(300_000).select((F.col("id") % 7).alias("k"), F.rand(3).alias("other"))
    got = global_row_number(df, ["k"]).agg(F.countDistinct("row_no"), F.min("row_no"),
                                           F.max("row_no")).first()
    assert tuple(got) == (300_000, 1, 300_000)


def test_a_cluster_needs_a_shared_folder():
    conf = SimpleNamespace(get=lambda name, default=None: default)
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(conf=conf, sparkContext=context))
