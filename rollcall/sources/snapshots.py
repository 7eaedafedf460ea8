"""Tag-state snapshot files: a JSON object from card tag to
``{"timeIn", "status", "timeOut"?}``.

Reading: ``entries`` turns each body into one row per key (a repeated key keeps
its later value; unreadable bodies give no rows).  Writing: ``write_state``
emits JSON object files keyed by tag, one file per hash bucket of tags.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.tags import TAG_PATTERN

#: Timestamp shape checked by the snapshot validator (digits only).
TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
MEMBERS = {"time_in": "timeIn", "status": "status", "time_out": "timeOut"}


def parsed(snapshots: DataFrame) -> DataFrame:
    """Snapshots with ``_map``: the body as a map from key to raw value text
    (NULL when the body is empty, invalid JSON or not an object).

    The body is read twice, as the only item of an array and as the only member of an object:
    text after its end would be ignored if it closed what encloses the body, and can't close
    both."""
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    items = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")),
                        "array<map<string,string>>", strict)
    member = F.from_json(F.concat(F.lit('{"body":'), F.col("body"), F.lit("}")),
                         "map<string,map<string,string>>", strict)
    whole = (F.size(items) == 1) & (F.size(member) == 1) & member["body"].isNotNull()
    return snapshots.withColumn("_map", F.when(whole, items[0]))


def _member_type(value: Column, member: str) -> Column:
    v = F.try_parse_json(value)
    return F.schema_of_variant(F.try_variant_get(v, f"$.{member}", "variant"))


def entries(snapshots: DataFrame) -> DataFrame:
    """One row per (snapshot, key): ``snapshot_id, host, written_at, source, uid,
    time_in, status, time_out`` as text, plus ``_value`` (raw JSON text) and
    ``_pos``.  When a key appears twice, the later occurrence wins."""
    p = parsed(snapshots).select("snapshot_id", "host", "written_at", "source",
                                 F.posexplode("_map").alias("_pos", "uid", "_value"))
    last = Window.partitionBy("snapshot_id", "uid")
    p = p.withColumn("_last", F.max("_pos").over(last)).filter(F.col("_pos") == F.col("_last"))
    cols = [F.get_json_object(F.col("_value"), f"$.{m}").alias(c) for c, m in MEMBERS.items()]
    return p.select("snapshot_id", "host", "written_at", "source", "uid", *cols, "_value", "_pos")


def entry_checks(e: DataFrame) -> DataFrame:
    """Per-entry type checks of ``entries`` output: ``_is_object`` and the JSON
    type name of each member (``STRING``, ``BIGINT``, ``VOID`` for null, NULL
    when missing)."""
    obj = F.coalesce(F.schema_of_variant(F.try_parse_json(F.col("_value"))).startswith("OBJECT"),
                     F.lit(False))
    return e.select("*", obj.alias("_is_object"),
                    *[_member_type(F.col("_value"), m).alias(f"_t_{c}") for c, m in MEMBERS.items()])


def validate_entries(e: DataFrame) -> DataFrame:
    """An entry can be applied when timeIn and status are JSON strings and, for
    status 'out' in any case, timeOut is a JSON string."""
    c = entry_checks(e)
    is_str = {k: F.coalesce(F.col(f"_t_{k}") == "STRING", F.lit(False)) for k in MEMBERS}
    out_needs = F.when(F.lower(F.col("status")) == "out", is_str["time_out"]).otherwise(F.lit(True))
    ok = c["_is_object"] & is_str["time_in"] & is_str["status"] & out_needs
    return c.select("snapshot_id", "uid", ok.alias("ok"),
                    F.when(~ok, F.lit("bad_entry")).alias("reject_reason"))


def _has_time_shape(col: Column) -> Column:
    return F.coalesce(F.trim(col).rlike(TIME_SHAPE), F.lit(False))


def validate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Whole-snapshot structure check: 'unreadable', 'empty', 'bad_entry' or valid."""
    c = entry_checks(entries(snapshots))
    is_str = {k: F.coalesce(F.col(f"_t_{k}") == "STRING", F.lit(False)) for k in MEMBERS}
    out_absent = F.col("_t_time_out").isNull() | (F.col("_t_time_out") == "VOID") | \
        (is_str["time_out"] & (F.col("time_out") == ""))
    good = (F.coalesce(F.col("uid").rlike(TAG_PATTERN), F.lit(False)) & c["_is_object"]
            & is_str["time_in"] & (F.col("time_in") != "") & _has_time_shape(F.col("time_in"))
            & is_str["status"] & F.col("status").isin("In", "Out")
            & (out_absent | (is_str["time_out"] & _has_time_shape(F.col("time_out")))))
    per = c.groupBy("snapshot_id").agg(F.bool_and(good).alias("_all_good"))
    base = parsed(snapshots).select("snapshot_id", F.size("_map").alias("_n"),
                                    F.col("_map").isNull().alias("_unreadable"))
    j = base.join(per, "snapshot_id", "left")
    reason = (F.when(F.col("_unreadable"), F.lit("unreadable"))
              .when(F.col("_n") == 0, F.lit("empty"))
              .when(~F.col("_all_good"), F.lit("bad_entry")))
    return j.select("snapshot_id", reason.isNull().alias("valid"), reason.alias("reject_reason"))


def merge(snapshots: DataFrame) -> DataFrame:
    """Final card state per host: the host's last readable 'file' snapshot replaces
    the whole state, later 'patch' snapshots replace single entries.

    Set-based: per host find the last file; keep entries of that file and of
    later patches (all patches when the host has no file); per (host, uid) the
    entry of the latest snapshot wins.  Output: ``host, uid, time_in, status,
    time_out, snapshot_id``.
    """
    readable = parsed(snapshots).filter(F.col("_map").isNotNull()) \
        .select("snapshot_id", "host", "written_at", "source")
    order = F.struct("written_at", "snapshot_id")
    last_file = (readable.filter(F.col("source") == "file").groupBy("host")
                 .agg(F.max(order).alias("_file_order")))
    e = entries(snapshots).withColumn("_order", order).join(last_file, "host", "left")
    e = e.filter(F.col("_file_order").isNull() | (F.col("_order") >= F.col("_file_order")))
    e = e.filter((F.col("source") == "patch") | (F.col("_order") == F.col("_file_order")))
    best = F.max_by(F.struct("time_in", "status", "time_out", "snapshot_id"), F.col("_order"))
    return (e.groupBy("host", "uid").agg(best.alias("_e"))
            .select("host", "uid", "_e.time_in", "_e.status", "_e.time_out", "_e.snapshot_id"))


def write_state(state: DataFrame, path: str, buckets: int = 64) -> None:
    """Write card state as JSON object files keyed by tag.

    ``state`` has ``uid, status, time_in, time_out`` (text).  Tags are spread over
    ``buckets`` files by hash; ``timeOut`` is omitted while it is NULL (JSON
    writers skip NULL members).
    """
    member = F.struct(F.col("time_in").alias("timeIn"), F.col("status").alias("status"),
                      F.col("time_out").alias("timeOut"))
    b = state.withColumn("_bucket", F.pmod(F.xxhash64("uid"), F.lit(buckets)))
    files = b.groupBy("_bucket").agg(
        F.to_json(F.map_from_entries(F.collect_list(F.struct("uid", member)))).alias("value"))
    files.select("value").write.mode("overwrite").text(path)


def read_state(spark, path: str) -> DataFrame:
    """Read JSON object files written by ``write_state`` back into rows."""
    t = spark.read.text(path)
    m = F.from_json("value", "map<string,struct<timeIn:string,status:string,timeOut:string>>")
    return (t.select(F.explode(m).alias("uid", "v"))
            .select("uid", "v.status", F.col("v.timeIn").alias("time_in"),
                    F.col("v.timeOut").alias("time_out")))
