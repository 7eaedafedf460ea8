"""Registration of users, courses, classes, students and enrollments.

Requests are processed in request order: the first request for a key wins and
later ones are duplicates.  "First" is a per-key ``min`` aggregate joined back,
so no key's requests are ever sorted in one task.  Student registration, where
a refused request can free its id for a later one, accepts requests in rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.tags import clean_uid, is_well_formed
from rollcall.workspace import checkpoint_root


def first_per_key(requests: DataFrame, key: str, order: str, eligible) -> DataFrame:
    """Adds ``_first``: whether the request is the earliest eligible one of its key."""
    e = requests.filter(eligible).groupBy(key).agg(F.min(order).alias("_min"))
    j = requests.join(e, key, "left")
    return j.withColumn("_first", F.coalesce(eligible & (F.col(order) == F.col("_min")),
                                             F.lit(False))).drop("_min")


def register_keyed(existing_keys: DataFrame, requests: DataFrame, key: str, order: str,
                   valid=None, invalid_reason: str = "bad_format") -> DataFrame:
    """Generic keyed registration: ``invalid_reason`` when ``valid`` fails, else
    'duplicate' when the key exists or an earlier valid request holds it."""
    ok = valid if valid is not None else F.lit(True)
    ex = existing_keys.select(F.col(key)).distinct().withColumn("_exists", F.lit(True))
    r = requests.withColumn("_valid", F.coalesce(ok, F.lit(False))).join(ex, key, "left") \
        .withColumn("_exists", F.coalesce("_exists", F.lit(False)))
    r = first_per_key(r, key, order, F.col("_valid") & ~F.col("_exists"))
    reason = (F.when(~F.col("_valid"), F.lit(invalid_reason))
              .when(~F.col("_first"), F.lit("duplicate")))
    return r.withColumn("reject_reason", reason).drop("_valid", "_exists", "_first")


def enroll_by_section(students: DataFrame, classes: DataFrame, date: str,
                      regular_only: bool = True) -> DataFrame:
    """Preset enrollments: each (regular) student in every class of their section
    (byte-equal ``grade_section``)."""
    s = students.filter(F.col("is_regular")) if regular_only else students
    return (s.select("student_id", "grade_section")
            .join(classes.select("class_id", "grade_section"), "grade_section")
            .select("student_id", "class_id", F.lit("preset").alias("enrollment_type"),
                    F.lit(date).cast("date").alias("enrollment_date")))


def enroll_listed(requests: DataFrame, date: str) -> DataFrame:
    """Manual enrollments from ``student_id, class_ids``; an empty list gives none."""
    return requests.select("student_id", F.explode("class_ids").alias("class_id")).select(
        "student_id", "class_id", F.lit("manual").alias("enrollment_type"),
        F.lit(date).cast("date").alias("enrollment_date"))


def accepted_in_order(requests: DataFrame) -> DataFrame:
    """The requests (``line_id, student_id, rfid``) whose id and tag no earlier accepted one has.

    Each round accepts every request that is the first of those left for both its id and its
    tag, and drops all others with one of these ids or tags.  NULL equals nothing."""
    checkpoint_root(requests.sparkSession)
    left = requests.select("line_id", "student_id", "rfid").checkpoint()
    accepted = left.limit(0)
    while not left.isEmpty():
        first = left
        for key in ("student_id", "rfid"):
            least = left.groupBy(key).agg(F.min("line_id").alias("least"))
            first = first.join(least, key, "left").where("least is null or least = line_id") \
                .drop("least")
        first = first.select(left.columns).checkpoint()
        accepted = accepted.unionByName(first)
        left = (left.join(first, "line_id", "left_anti")
                .join(first.select("student_id"), "student_id", "left_anti")
                .join(first.select("rfid"), "rfid", "left_anti").checkpoint())
    return accepted


def register_students(students: DataFrame, requests: DataFrame) -> DataFrame:
    """Adds ``reject_reason`` to parsed roster requests (in ``line_id`` order):
    'duplicate_id' when the id is a student's or an earlier accepted request's,
    else 'tag_taken' when the tag is, else NULL."""
    ex_id = students.select("student_id").distinct().withColumn("_ex_id", F.lit(True))
    ex_tag = students.select(F.col("rfid")).distinct().withColumn("_ex_tag", F.lit(True))
    r = (requests.join(ex_id, "student_id", "left").join(ex_tag, "rfid", "left")
         .fillna(False, ["_ex_id", "_ex_tag"]))
    cand = r.filter(~F.col("_ex_id") & ~F.col("_ex_tag")).select("line_id", "student_id", "rfid")
    acc = accepted_in_order(cand)
    first_id = acc.groupBy("student_id").agg(F.min("line_id").alias("_acc_id"))
    first_tag = acc.groupBy("rfid").agg(F.min("line_id").alias("_acc_tag"))
    r = r.join(first_id, "student_id", "left").join(first_tag, "rfid", "left")
    dup_id = F.col("_ex_id") | F.coalesce(F.col("_acc_id") < F.col("line_id"), F.lit(False))
    taken = F.col("_ex_tag") | F.coalesce(F.col("_acc_tag") < F.col("line_id"), F.lit(False))
    reason = F.when(dup_id, F.lit("duplicate_id")).when(taken, F.lit("tag_taken"))
    return r.withColumn("reject_reason", reason).drop("_ex_id", "_ex_tag", "_acc_id", "_acc_tag")


def _plain_tag(tag: Column) -> Column:
    """A tag as readers print it: no outer white space, ASCII letters in upper case."""
    lower = "abcdefghijklmnopqrstuvwxyz"
    return F.translate(clean_uid(tag), lower, lower.upper())


def tag_repairs(students: DataFrame, scans: DataFrame) -> DataFrame:
    """Cards that no reader line can match as stored, but would in the form that readers print.

    ``n_gained`` counts the clean ``scans`` of that form; ``conflict`` tells that another
    student's card has the same one."""
    forms = students.select("student_id", F.col("rfid").alias("stored"),
                            _plain_tag(F.col("rfid")).alias("proposed"))
    broken = forms.where(~is_well_formed(F.col("stored")) & is_well_formed(F.col("proposed")))
    wanted = broken.select(F.col("proposed").alias("uid")).distinct()
    holders = forms.join(wanted, forms["proposed"] == wanted["uid"], "left_semi").groupBy(
        "proposed").agg(F.count_distinct("student_id").alias("holders"))
    seen = scans.join(wanted, "uid", "left_semi").groupBy(F.col("uid").alias("proposed")).agg(
        F.count(F.lit(1)).alias("n"))
    return broken.join(holders, "proposed").join(seen, "proposed", "left").select(
        "student_id", F.lit("rfid").alias("field"), "stored", "proposed",
        F.coalesce("n", F.lit(0)).alias("n_gained"), (F.col("holders") > 1).alias("conflict"))


def section_repairs(students: DataFrame, classes: DataFrame) -> DataFrame:
    """Sections that no class has as stored, but would but for case and outer white space.

    Where the classes write the section in several ways, none is proposed and ``conflict`` is
    true.  ``n_gained`` counts the classes that the student would then share."""
    plain = lambda c: F.lower(clean_uid(F.col(c)))
    known = classes.groupBy("grade_section").agg(F.count(F.lit(1)).alias("n"))
    forms = known.groupBy(plain("grade_section").alias("form")).agg(
        F.min("grade_section").alias("text"), F.count(F.lit(1)).alias("ways"),
        F.sum("n").alias("n"))
    unknown = students.where("grade_section is not null").join(known, "grade_section", "left_anti")
    clear = F.col("ways") == 1
    return unknown.withColumn("form", plain("grade_section")).join(forms, "form").select(
        "student_id", F.lit("grade_section").alias("field"),
        F.col("grade_section").alias("stored"), F.when(clear, F.col("text")).alias("proposed"),
        F.when(clear, F.col("n")).otherwise(0).alias("n_gained"), (~clear).alias("conflict"))
