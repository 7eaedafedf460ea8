"""Passages of at least 400 bytes that occur more than once, cut out of the documents.

Two places hold the same passage if the suffixes that begin there agree in their first
400 bytes, so suffixes are sorted only that deep, by most significant digits first.  A pass
keeps only the groups that still have several members:

1. The first digit is a stretch of bytes at an anchor, a position that the bytes around it
   single out.  All suffixes that begin between two anchors share the digit of the second.
2. The next digit is everything that these suffixes cover together.  Where it is equal, all
   of them are, and no suffix needs a row of its own.
3. Groups that agree in the first digit but not in the second are told apart suffix by
   suffix, by all 400 bytes.

A suffix without an anchor in its first bytes goes straight to the last digit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.llm import tables, words

LENGTH = 400
REACH = 32          # an anchor is the least of the positions within this distance
GRAM = 16           # bytes that rank a position
DIGIT = 200         # bytes of the first digit
SLICE_BYTES = 2 << 20
SENT_ROWS = 1 << 20     # a list of up to so many text keys may go to every task


def anchors(sums: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions whose next ``GRAM`` bytes have the least hash within ``REACH`` on both sides,
    all inside one text."""
    count = len(sums) - GRAM
    if count <= 2 * REACH:
        return np.zeros(0, np.int64)
    start = np.arange(count)
    rank = (words.range_hash(sums, start, start + GRAM) >> np.uint64(32)).astype(np.uint32)
    least, width = rank, 1
    while width < REACH:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    at = np.arange(REACH, count - REACH)
    here = rank[at]
    at = at[(here < least[at - REACH]) & (here <= least[at + 1])]
    text = np.searchsorted(offsets, at, side="right") - 1
    return at[(at - REACH >= offsets[text]) & (at + REACH + GRAM <= offsets[text + 1])]


def _first_digits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of suffixes that begin from ``low`` to ``high`` in a text, with their first digit
    and the hash of all that they cover."""
    for batch in batches:
        keys = np.asarray(batch["text_key"])
        for part in words.slices(batch["text"], SLICE_BYTES):
            sums = words.prefix_hash(part.data)
            begin, last = part.offsets[:-1], part.offsets[1:] - LENGTH
            at = anchors(sums, part.offsets)
            text = np.searchsorted(part.offsets, at, side="right") - 1
            low = begin[text]
            follows = np.flatnonzero(text[1:] == text[:-1]) + 1
            low[follows] = at[follows - 1] - REACH + 1
            low = np.maximum(low, at + DIGIT - LENGTH)
            high = np.minimum(at - REACH, last[text])
            used = low <= high
            at, text, low, high = at[used], text[used], low[used], high[used]
            # Suffixes outside these ranges stand alone.
            inside = np.zeros(len(part.data) + 1, np.int32)
            long_ = last >= begin
            np.add.at(inside, begin[long_], 1)
            np.add.at(inside, last[long_] + 1, -1)
            inside[low] -= 1
            inside[high + 1] += 1
            alone = np.flatnonzero(np.cumsum(inside[:-1]) > 0)
            of = np.searchsorted(part.offsets, alone, side="right") - 1
            whole = words.range_hash(sums, alone, alone + LENGTH)
            covered = words.range_hash(sums, low, high + LENGTH) + (at - low).astype(np.uint64)
            owner = np.concatenate((text, of))
            shift = begin[owner]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate((words.range_hash(sums, at, at + DIGIT), whole))
                         .view(np.int64)),
                pa.array(np.concatenate((words.mix(covered), whole)).view(np.int64)),
                pa.array(keys[part.first + owner]),
                pa.array((np.concatenate((low, alone)) - shift).astype(np.int32)),
                pa.array((np.concatenate((high, alone)) - shift).astype(np.int32))],
                ["digit", "covered", "text_key", "low", "high"])


def _last_digits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each suffix of the given ranges, with the hash of its 400 bytes."""
    for batch in batches:
        for k in range(len(batch)):
            data = np.frombuffer(batch["text"][k].as_buffer(), np.uint8)
            sums = words.prefix_hash(data)
            held = batch["ranges"][k].values
            start = np.unique(np.concatenate([np.arange(a, b + 1) for a, b in zip(
                held.field("low").to_pylist(), held.field("high").to_pylist())]))
            yield pa.RecordBatch.from_arrays([
                pa.array(words.range_hash(sums, start, start + LENGTH).view(np.int64)),
                pa.array(np.full(len(start), batch["text_key"][k].as_py())),
                pa.array(start.astype(np.int32))], ["digit", "text_key", "low"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the bytes that their ranges of suffixes cover."""
    for batch in batches:
        removed, spans, kept, digest = [], [], [], []
        for text, ranges in zip(batch["text"], batch["ranges"]):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            edge = np.zeros(len(data) + 1, np.int64)
            np.add.at(edge, np.asarray(ranges.values.field("low")), 1)
            np.add.at(edge, np.asarray(ranges.values.field("high")) + LENGTH, -1)
            gone = np.cumsum(edge[:-1]) > 0
            rest = data[~gone].tobytes()
            removed.append(int(gone.sum()))
            spans.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
            kept.append(rest)
            digest.append(hashlib.sha256(rest).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array([len(x.as_buffer()) for x in batch["text"]], pa.int64()),
             pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
             pa.array(digest, pa.string()), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def _ranges() -> Column:
    """All ranges of a text, each once however many copies of the text have it."""
    return F.collect_set(F.struct("low", "high")).alias("ranges")


def _with_ranges(texts: DataFrame, ranges: DataFrame) -> DataFrame:
    """The texts that have ranges, with these.  A short list of keys first goes to all tasks,
    so that the other texts aren't moved; a long one doesn't, and the join moves all."""
    if ranges.count() <= SENT_ROWS:
        texts = texts.join(F.broadcast(ranges.select("text_key")), "text_key", "left_semi")
    return texts.join(ranges, "text_key")


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document without every byte that lies in a 400-byte string which begins anywhere
    else too, in the same document or another: its length, the bytes and the runs removed,
    and what is kept (``kept``, bytes) with its digest.

    All strings are judged on the input; overlaps count.  NULL is an empty text.  Rows that
    repeat a text are copies of each other, whatever their ids."""
    held = tables.texts(docs, doc_id, text).select(
        "doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    held = held.withColumn("text_key", F.xxhash64("text"))
    suffixes = held.where(F.length("text") >= LENGTH).mapInArrow(
        _first_digits, "digit long, covered long, text_key long, low int, high int")
    first = Window.partitionBy("digit")
    second = Window.partitionBy("digit", "covered")
    alive = tables.stored(
        suffixes.withColumn("n", F.count("*").over(first)).where("n > 1")
        .withColumn("equal", F.count("*").over(second))
        .withColumn("place", F.row_number().over(second.orderBy("text_key", "low")))
        .drop("covered"), "suffixes")
    # One member of each group that the second digit leaves, where it leaves several.
    apart = alive.where("equal < n and place = 1").groupBy("text_key").agg(_ranges())
    single = _with_ranges(held.select("text_key", "text"), tables.stored(apart, "apart"))
    last = single.mapInArrow(_last_digits, "digit long, text_key long, low int").distinct()
    again = last.withColumn("n", F.count("*").over(first)).where("n > 1").select(
        "text_key", "low", F.col("low").alias("high"))
    repeated = tables.stored(
        alive.where("equal > 1").select("text_key", "low", "high").union(again)
        .groupBy("text_key").agg(_ranges()), "repeated")
    cut = _with_ranges(held, repeated).select("doc_id", "text", "ranges").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
        "kept binary")
    rest = held.join(F.broadcast(repeated.select("text_key")) if repeated.count() <= SENT_ROWS
                     else repeated.select("text_key"), "text_key", "left_anti")
    none = F.lit(0).cast("long")
    return cut.union(rest.select("doc_id", F.length("text").cast("long"), none, none,
                                 F.sha2("text", 256), "text"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What long repeated passages leave of each document."""
    return without_repeats(tables.read(spark, root, "documents")).drop("kept")
