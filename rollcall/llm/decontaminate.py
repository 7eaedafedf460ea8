"""Passages of a benchmark inside documents, found by spaced seeds.

A seed is a mask over neighbouring words; words at its gaps are ignored, so a seed
still hits where a word was replaced.  The hashes of all seeds of the benchmark are
joined with those of every document position, and around each hit the two texts are
compared word by word.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm import tables, words

# Any 15 words with 3 replaced, 13 with 2 or 20 with 4 keep one of these masks whole.
MASKS = ("110111", "10100001011")
MIN_WORDS = 13
MIN_MATCH = 0.8
EXACT_WORDS = 5         # items of up to so many words must agree word for word
LEAST_WORDS = 3         # a name or a plain "yes" stands in too many texts to tell anything
BLOCK_BYTES = 8 << 20

_TYPE = "array<struct<item_id:long,start:long,end:long,n_matched:long>>"
_OVERLAPS = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int64()),
                                ("end", pa.int64()), ("n_matched", pa.int64())]))


def seeds(hashes: np.ndarray, mask: str) -> np.ndarray:
    """The mask's hash at each position where it fits."""
    steps = words.powers(len(mask) + 1)[0]
    count = max(len(hashes) - len(mask) + 1, 0)
    total = np.full(count, len(mask), np.uint64)
    for k, used in enumerate(mask):
        if used == "1":
            total += hashes[k:k + count] * steps[k + 1]
    return words.mix(total)


def least_equal(n: int) -> int:
    """How many of ``n`` neighbouring words must be equal."""
    return n if n <= EXACT_WORDS else math.ceil(MIN_MATCH * n - 1e-9)


def anchors(at: np.ndarray) -> dict[str, np.ndarray]:
    """For each mask, the word numbers at which it is laid on items that begin at ``at``.

    Items of ``MIN_WORDS`` or more get every mask at every place.  A shorter one is cut into
    one part more than it may have replaced words, so one part is always whole; the masks of
    its parts ignore all its other words."""
    length = np.diff(at)
    doc = np.repeat(np.arange(len(length)), length)
    found: dict[str, list[np.ndarray]] = {}
    for mask in MASKS:
        place = np.arange(max(len(doc) - len(mask) + 1, 0))
        inside = doc[place] == doc[place + len(mask) - 1]
        found[mask] = [place[inside & (length[doc[place]] >= MIN_WORDS)]]
    for n in range(LEAST_WORDS, MIN_WORDS):
        parts = n - least_equal(n) + 1
        width = n // parts
        found.setdefault("1" * width, []).extend(
            at[:-1][length == n] + k * width for k in range(parts))
    return {mask: np.concatenate(places) for mask, places in found.items()}


def best_overlap(equal: np.ndarray, least: int) -> tuple[int, int, int] | None:
    """The widest range that the windows of ``least`` words with enough equal words cover,
    and the equal words in it; None without such a window."""
    sums = np.concatenate(([0], np.cumsum(equal)))
    good = np.flatnonzero(sums[least:] - sums[:-least] >= least_equal(least))
    if not len(good):
        return None
    start, end = int(good[0]), int(good[-1]) + least
    return start, end, int(sums[end] - sums[start])


def _blocks(benchmark: DataFrame) -> list[list[tuple[int, str]]]:
    """The benchmark's rows in lists of about ``BLOCK_BYTES`` of text."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = 1 + size // BLOCK_BYTES
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(count))
    for k in range(count):
        yield [(r.item_id, r.text) for r in benchmark.where(part == k).collect()]


def _finder(items: list[tuple[int, str]]):
    """A column function that finds passages of ``items``."""
    held = next(words.slices(pa.array([t for _, t in items], pa.string()), 1 << 40), None)
    found = words.words(held, plain=True) if held else None
    at = words.bounds(found.doc, len(items)) if held else np.zeros(1, int)
    ids = [i for i, _ in items]
    tables_ = []
    for mask, place in anchors(at).items() if held else ():
        keys = seeds(found.hash, mask)[place]
        order = np.argsort(keys, kind="stable")
        tables_.append((mask, keys[order], place[order]))
    item_hash, item_doc = (found.hash, found.doc) if held else (None, None)

    @F.arrow_udf(_TYPE)
    def overlaps(column: pa.Array) -> pa.Array:
        out: list[list[dict]] = [[] for _ in range(len(column))]
        for part in words.slices(column) if item_hash is not None else ():
            here = words.words(part, plain=True)
            begins = words.bounds(here.doc, len(part))
            lines = set()
            for mask, keys, place in tables_:
                mine = seeds(here.hash, mask)
                if not len(keys) or not len(mine):
                    continue
                low = np.searchsorted(keys, mine)
                hit = np.flatnonzero(keys[np.minimum(low, len(keys) - 1)] == mine)
                high = np.searchsorted(keys, mine[hit], side="right")
                for p, a, b in zip(hit.tolist(), low[hit].tolist(), high.tolist()):
                    d = int(here.doc[p])
                    lines.update((d, int(item_doc[q]), p - int(q)) for q in place[a:b])
            best: dict[tuple[int, int], tuple[int, int, int]] = {}
            for d, i, shift in lines:
                first = max(at[i], begins[d] - shift)
                last = min(at[i + 1], begins[d + 1] - shift)
                least = min(MIN_WORDS, int(at[i + 1] - at[i]))
                if last - first < least:
                    continue
                equal = item_hash[first:last] == here.hash[first + shift:last + shift]
                if got := best_overlap(equal, least):
                    start = int(first + shift - begins[d])
                    range_ = (got[2], start + got[0], start + got[1])
                    best[d, i] = max(best.get((d, i), range_), range_)
            for (d, i), (matched, start, end) in sorted(best.items()):
                out[part.first + d].append({"item_id": ids[i], "start": start, "end": end,
                                            "n_matched": matched})
        return pa.array(out, _OVERLAPS)

    return overlaps


def overlaps(text: Column, benchmark: DataFrame, item_id: str = "item_id",
             item_text: str = "text") -> Column:
    """For each text, the benchmark items of which it holds a passage: the range in words
    and how many of them are equal.

    A passage counts when at least 80% of some 13 neighbouring words (of the whole item,
    if shorter) agree in place; words are runs of letters and digits in lower case.  Items of
    three to five words must agree word for word.  Shorter items, NULL and empty texts match
    nothing.  A benchmark of any size
    is handled in blocks of bounded size, each sent to the tasks once."""
    items = benchmark.select(F.col(item_id).cast("long").alias("item_id"),
                             F.col(item_text).alias("text")).where("text is not null")
    return F.concat(*[_finder(block)(text) for block in _blocks(items)])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that hold no passage of the benchmark, with all their columns."""
    return docs.where(F.size(overlaps(F.col(text), benchmark)) == 0)


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """One row for each document and benchmark item of which it holds a passage."""
    docs = tables.texts(tables.read(spark, root, "documents"))
    found = docs.select("doc_id", F.explode(overlaps(
        F.col("text"), tables.read(spark, root, "benchmark"))).alias("o"))
    return found.select("doc_id", "o.*",
                        (F.col("o.n_matched") / (F.col("o.end") - F.col("o.start")))
                        .alias("similarity"))
