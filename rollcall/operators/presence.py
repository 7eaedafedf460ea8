"""From the raw reader log to accepted scans and per-card In/Out transitions.

Three steps, each a set-based DataFrame operator:

* ``clean_scans``   trims tag text, drops empty lines, splits off malformed tags.
* ``debounce``      drops a repeat tap of the reader's last accepted card that comes
                    less than ``seconds`` after it (dropped taps never extend the
                    interval).
* ``toggle``        numbers each card's accepted scans across readers and days:
                    odd positions are In, even positions Out, and carries the
                    card's latest time in and time out.

Both debounce and toggle are recurrences over an ordered sequence (per reader,
per card).  A busy entrance reader's history is long, so debounce cuts it into
time buckets, each of which also sees the last seconds of the one before.  The
result is exact for any bucket size; the bucket size only bounds the work of one
task.  A card's history is short, as one person carries it, so toggle orders it
whole, and no scan crosses the network twice for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.clock import epoch_micros
from rollcall.functions.tags import clean_uid, is_well_formed, tag_from_int, tag_to_int
from rollcall.workspace import stored

DEBOUNCE_SECONDS = 5
#: Default time bucket that bounds the rows of one reader in one task.
BUCKET_SECONDS = 3600


def clean_scans(scans: DataFrame) -> DataFrame:
    """Trimmed, non-empty reader lines with a ``well_formed`` flag.

    Case and inner text are kept; only spaces, tabs, CR and LF at either end go.
    """
    return (scans
            .withColumn("uid", clean_uid(F.col("uid")))
            .filter(F.col("uid") != "")
            .withColumn("well_formed", is_well_formed(F.col("uid"))))


def well_formed_scans(scans: DataFrame) -> DataFrame:
    """Cleaned scans with a well-formed tag, copies of one ``scan_id`` still present."""
    return clean_scans(scans).filter("well_formed").drop("well_formed")


def distinct_scans(scans: DataFrame) -> DataFrame:
    """Cleaned, well-formed scans, one row per ``scan_id`` (copies are identical)."""
    return well_formed_scans(scans).dropDuplicates(["scan_id"])


def packed(scans: DataFrame) -> DataFrame:
    """Scans with their tag as a number, ``card``, which takes a third of the room when rows are
    moved or written.  ``uid`` keeps only text that is no well-formed tag."""
    card = tag_to_int(F.col("uid"))
    return scans.withColumns({"card": card, "uid": F.when(card.isNull(), F.col("uid"))})


def unpacked(scans: DataFrame) -> DataFrame:
    """Undoes ``packed``."""
    return scans.withColumn("uid", F.coalesce(tag_from_int(F.col("card")), "uid")).drop("card")


def debounce(scans: DataFrame, seconds: int = DEBOUNCE_SECONDS,
             bucket_seconds: int = BUCKET_SECONDS, cleaned: bool = False,
             numbered: bool = False) -> DataFrame:
    """Accepted scans ``(scan_id, reader_id, uid, ts)`` of a reader log, or with ``numbered``
    ``(scan_id, reader_id, card, uid, ts)`` as ``packed`` gives them.

    Per reader, in ``(ts, scan_id)`` order, a scan is dropped when its uid equals
    the reader's last *accepted* uid and it comes less than ``seconds`` after
    that accepted scan.  Different readers never debounce each other.

    A scan whose uid differs from the previous scan's, or that comes at least
    ``seconds`` after it, is always accepted and starts a *burst*: a run of one
    uid with every gap under ``seconds``.  Later scans of a burst are dropped
    outright while they are less than ``seconds`` from its start (nearly all of
    them).  The few others are folded in order with ``aggregate``: a scan is kept
    when it is ``seconds`` or more after the last kept one.
    """
    gap, width = seconds * 1_000_000, max(seconds, bucket_seconds) * 1_000_000
    base = scans if cleaned else well_formed_scans(scans)
    t = epoch_micros(F.col("ts"))
    own = F.floor(t / F.lit(width)).cast("long")
    # The next bucket has to know the scans less than ``seconds`` before it.
    buckets = F.when(F.floor((t + gap) / F.lit(width)) > own, F.array(own, own + 1)) \
        .otherwise(F.array(own))
    columns = ["scan_id", "reader_id", "card", "uid", "ts"]
    s = packed(base).select(*columns, F.explode(buckets).alias("_b"))

    w = Window.partitionBy("reader_id", "_b").orderBy("ts", "scan_id")
    # Copies of a scan share its time, so they follow each other.
    s = s.withColumn("_copy", F.coalesce(F.lag("scan_id").over(w) == F.col("scan_id"),
                                         F.lit(False))).where("not _copy")
    same_tag = F.coalesce(*[F.lag(c).over(w) == F.col(c) for c in ("card", "uid")])
    continues = F.coalesce(same_tag & (t - epoch_micros(F.lag("ts").over(w)) < gap), F.lit(False))
    s = s.withColumn("_starts", ~continues).withColumn("_own", own.eqNullSafe(F.col("_b")))
    start = F.max(F.when(F.col("_own") & F.col("_starts"), t)).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    s = s.withColumn("_start", start).where(
        F.col("_own") & (F.col("_starts") | F.col("_start").isNull() | (t - F.col("_start") >= gap)))
    s = stored(s.select(*columns, "_b", "_starts", "_start"), "debounce")

    # A burst that began in an earlier bucket is that reader's last one there.
    before = Window.partitionBy("reader_id").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = s.groupBy("reader_id", "_b").agg(
        F.max(F.when(F.col("_starts"), F.col("_start"))).alias("_last")).select(
        "reader_id", "_b", F.max("_last").over(before).alias("_carry"))
    bursts = (s.where("not _starts").join(carried, ["reader_id", "_b"], "left")
              .withColumn("_start", F.coalesce("_start", "_carry"))
              .groupBy("reader_id", "_start").agg(
                  F.array_sort(F.collect_list(F.struct(t.alias("_t"), "scan_id", "card", "uid", "ts")))
                  .alias("_rows")))
    empty = F.filter(F.col("_rows"), lambda x: F.lit(False))
    folded = F.aggregate(
        F.col("_rows"), F.struct(F.col("_start").alias("last"), empty.alias("kept")),
        lambda st, x: F.when(st["last"].isNull() | (x["_t"] - st["last"] >= gap),
                             F.struct(x["_t"].alias("last"),
                                      F.array_append(st["kept"], x).alias("kept")))
        .otherwise(st),
        lambda st: st["kept"])
    kept = (bursts.select("reader_id", F.explode(folded).alias("k"))
            .select("k.scan_id", "reader_id", "k.card", "k.uid", "k.ts"))
    accepted = s.where("_starts").select(columns).unionByName(kept)
    return accepted if numbered else unpacked(accepted)


def toggle(accepted: DataFrame, tag: str = "uid") -> DataFrame:
    """In/Out transitions of accepted scans.

    Per uid, over accepted scans in ``(ts, scan_id)`` order across readers and
    days, never reset: the first is In, then Out, In, and so on.  Each row
    carries the card's state after it: In sets ``time_in`` and keeps the earlier
    ``time_out``; Out sets ``time_out`` and keeps ``time_in``.  As the two take
    turns, what a row keeps is the time of the scan before it.

    Output: ``scan_id, reader_id, uid, ts, status, time_in, time_out``, where the column ``tag``
    that tells cards apart stands for ``uid``.
    """
    w = Window.partitionBy(tag).orderBy("ts", "scan_id")
    rows = accepted.select("scan_id", "reader_id", tag, "ts",
                           (F.row_number().over(w) % 2 == 1).alias("_odd"),
                           F.lag("ts").over(w).alias("_before"))
    is_in = F.col("_odd") & F.col("ts").isNotNull()
    return rows.select(
        "scan_id", "reader_id", tag, "ts",
        F.when(is_in, F.lit("In")).otherwise(F.lit("Out")).alias("status"),
        F.when(is_in, F.col("ts")).otherwise(F.col("_before")).alias("time_in"),
        F.when(is_in, F.col("_before")).otherwise(F.col("ts")).alias("time_out"),
    )


def transitions(scans: DataFrame, seconds: int = DEBOUNCE_SECONDS,
                bucket_seconds: int = BUCKET_SECONDS, numbered: bool = False) -> DataFrame:
    """Raw reader log to In/Out transitions: clean, debounce, toggle.

    With ``numbered`` they have each tag's number, ``card``, instead of its text.  That is lighter
    to move; no scan lacks it, as only well-formed tags are accepted."""
    return toggle(debounce(scans, seconds, bucket_seconds, numbered=numbered),
                  "card" if numbered else "uid")


def latest_state(trans: DataFrame) -> DataFrame:
    """Each card's state after its last accepted scan: ``uid, status, time_in,
    time_out, last_scan_id``.  A partial + final aggregate, no sort per card."""
    last = F.max_by(F.struct("status", "time_in", "time_out", "scan_id"),
                    F.struct("ts", "scan_id"))
    return (trans.groupBy("uid").agg(last.alias("s"))
            .select("uid", "s.status", "s.time_in", "s.time_out",
                    F.col("s.scan_id").alias("last_scan_id")))

