"""Periodic runs of words: stretches in which a text keeps repeating the same few words.

A run with period ``q`` is a stretch of at least ``2 * q`` words in which words ``q`` apart are
equal, and which can't be made longer on either side.  One of its first ``q`` rotations is a
Lyndon word, the longest one beginning at its place under one of two opposite orders of words.
So a text of n words has at most 2 n candidates.  Each is extended both ways as far as it goes.
How far two places agree is read from the suffix trees of the text and of its reversal, as the
depth of the lowest common ancestor of two leaves.

Most texts hold no run.  Each word of one lies in a window of words that occurs again nearby,
so only stretches made of such windows get trees.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm import tables, words

MIN_WORDS = 12

_FOUND = ("struct<n_words: long, runs: array<struct<start: long, length: long, period: long>>, "
          "collapsed: string>")


class Tree(NamedTuple):
    """The leaves of a suffix tree: each suffix's place in the tour, and tables of the least
    depth that the tour returns to within stretches of 1, 2, 4 ... leaves."""

    place: np.ndarray
    depths: list[np.ndarray]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words the suffixes from ``a`` and from ``b``, all different, have in common."""
        first, last = self.place[a], self.place[b]
        first, last = np.minimum(first, last), np.maximum(first, last)
        level = np.frexp(last - first)[1] - 1
        out = np.empty(len(first), np.int64)
        for k in np.unique(level):
            at, depth = level == k, self.depths[k]
            out[at] = np.minimum(depth[first[at]], depth[last[at] - (1 << int(k))])
        return out


def suffix_tree(symbols: list[int]) -> Tree:
    """The tree over ``symbols`` (positive numbers), built from left to right in linear time."""
    text = [*symbols, 0]
    width = max(text) + 1
    start, end, link, suffix = [0], [0], [0], [-1]
    child: dict[int, int] = {}      # by node * width + first symbol of the edge
    leaves = 0
    node = edge = length = waiting = 0
    endless = len(text)
    for i, symbol in enumerate(text):
        waiting += 1
        unlinked = 0
        while waiting:
            if not length:
                edge = i
            key = node * width + text[edge]
            below = child.get(key)
            if below is None:
                child[key] = len(start)
                start.append(i), end.append(endless), link.append(0), suffix.append(leaves)
                leaves += 1
                if unlinked:
                    link[unlinked] = node
                    unlinked = 0
            else:
                span = end[below] - start[below]
                if length >= span:
                    edge, length, node = edge + span, length - span, below
                    continue
                at = start[below]
                if text[at + length] == symbol:
                    length += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                split = len(start)
                child[key] = split
                start.append(at), end.append(at + length), link.append(0), suffix.append(-1)
                start[below] = at + length
                child[split * width + text[at + length]] = below
                child[split * width + symbol] = split + 1
                start.append(i), end.append(endless), link.append(0), suffix.append(leaves)
                leaves += 1
                if unlinked:
                    link[unlinked] = split
                unlinked = split
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - waiting + 1
    return _toured(child, width, start, end, suffix)


def _toured(child: dict[int, int], width: int, start: list[int], end: list[int],
            suffix: list[int]) -> Tree:
    """Walks round the tree once, noting each leaf and the depth it turns at after each."""
    keys = np.fromiter(child.keys(), np.int64, len(child))
    order = np.argsort(keys)
    below = np.fromiter(child.values(), np.int64, len(child))[order].tolist()
    first = np.searchsorted(keys[order] // width, np.arange(len(start) + 1)).tolist()
    depth = [0] * len(start)
    leaves, turns, open_nodes = [], [], [0]
    while open_nodes:
        node = open_nodes.pop()
        if node < 0:
            turns.append(depth[~node])
        elif suffix[node] >= 0:
            leaves.append(suffix[node])
        else:
            base = depth[node]
            for next_node in reversed(below[first[node]:first[node + 1]]):
                depth[next_node] = base + end[next_node] - start[next_node]
                open_nodes += next_node, ~node
            open_nodes.pop()
    place = np.empty(len(leaves), np.int64)
    place[leaves] = np.arange(len(leaves))
    depths = [np.array(turns, np.int32)]
    while len(depths[-1]) > 1 << (len(depths) - 1):
        half = 1 << (len(depths) - 1)
        depths.append(np.minimum(depths[-1][:-half], depths[-1][half:]))
    return Tree(place, depths)


def _next_smaller(values: list[int]) -> list[int]:
    """For each place, the next one with a smaller value, or the number of values."""
    found = [len(values)] * len(values)
    rising: list[int] = []
    for k, value in enumerate(values):
        while rising and values[rising[-1]] > value:
            found[rising.pop()] = k
        rising.append(k)
    return found


def runs(symbols: list[int], least: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of at least ``least`` symbols, in order."""
    n = len(symbols)
    ahead, back = suffix_tree(symbols), suffix_tree(symbols[::-1])
    place = ahead.place[:n]
    begin = np.tile(np.arange(n), 2)
    after = np.array(_next_smaller(place.tolist()) + _next_smaller((-place).tolist()))
    fits = 2 * (after - begin) <= n
    begin, after = begin[fits], after[fits]
    first = begin - back.common(n - begin, n - after)
    last = after + ahead.common(begin, after)
    period = after - begin
    whole = last - first >= np.maximum(least, 2 * period)
    # The end of the text can make a word count that is itself a repetition; the run's
    # smallest period is there as well.
    least_period: dict[tuple[int, int], int] = {}
    for start, length, q in np.stack([first, last - first, period], 1)[whole].tolist():
        least_period[start, length] = min(q, least_period.get((start, length), q))
    return sorted(((*at, q) for at, q in least_period.items()), key=lambda r: (r[0], r[2]))


def _stretches(found: words.Words, hashes: np.ndarray, least: int) -> np.ndarray:
    """First and last word (exclusive) of all stretches that may hold a run.

    A run of period q and length at least ``max(least, 2 * q)`` consists of windows of half
    ``least`` words that occur again in it, q words away or nearer."""
    size = (least + 1) // 2
    count = max(len(hashes) - size + 1, 0)
    window = np.zeros(count, np.uint64)
    for k, step in enumerate(words.powers(size)[0]):
        window += hashes[k:k + count] * step
    window = words.mix(window) + words.mix(found.doc[:count].astype(np.uint64) + np.uint64(1))
    at = np.flatnonzero(found.doc[:count] == found.doc[size - 1:]) if count else np.zeros(0, int)
    at = at[np.argsort(window[at], kind="stable")]
    again = window[at[1:]] == window[at[:-1]]
    gap = np.where(again, at[1:] - at[:-1], len(hashes))
    nearest = np.minimum(np.append(gap, len(hashes)), np.insert(gap, 0, len(hashes)))[:len(at)]
    new_text = np.append(True, found.doc[1:] != found.doc[:-1])
    bounds = np.zeros((0, 2), np.int64)
    for _ in range(3):
        change = np.zeros(len(hashes) + 1, np.int64)
        change[at] += 1
        change[at + size] -= 1
        inside = np.append(np.cumsum(change)[:-1] > 0, False)
        before = np.append(False, inside[:-1])
        edge = np.append(new_text[:len(hashes)], True)
        bounds = np.stack([np.flatnonzero(inside & (~before | edge)),
                           np.flatnonzero(before & (~inside | edge))], 1)
        if not len(at):
            break
        length = np.diff(bounds)[np.searchsorted(bounds[:, 0], at, side="right") - 1, 0]
        stay = (length >= least) & (2 * nearest <= length)
        at, nearest = at[stay], nearest[stay]
    return bounds[np.diff(bounds)[:, 0] >= least]


def collapse(text: Column, least: int = MIN_WORDS) -> Column:
    """The number of words of each text, its runs of at least ``least`` words by start and then
    period, and its words joined by single spaces without those that a run repeats."""
    @F.arrow_udf(_FOUND)
    def search(column: pa.Array) -> pa.Array:
        counts, n_runs, flat, texts = [], [], [], []
        for part in words.slices(column):
            found = words.words(part)
            hashes = words.range_hash(words.prefix_hash(part.data), found.start, found.end)
            first = words.bounds(found.doc, len(part))
            suspects: dict[int, list] = {}
            if len(hashes):
                for a, b in _stretches(found, hashes, least).tolist():
                    suspects.setdefault(int(found.doc[a]), []).append((a, b))
            data = part.data.tobytes()
            for k in range(len(part)):
                own = data[part.offsets[k]:part.offsets[k + 1]].split()
                counts.append(len(own))
                here = []
                for a, b in suspects.get(k, ()):
                    a, b = a - int(first[k]), b - int(first[k])
                    number: dict[bytes, int] = {}
                    symbols = [number.setdefault(w, len(number) + 1) for w in own[a:b]]
                    here += [(a + start, length, q) for start, length, q in runs(symbols, least)]
                n_runs.append(len(here))
                flat += here
                if here:
                    kept = np.ones(len(own), bool)
                    for start, length, q in here:
                        kept[start + q:start + length] = False
                    own = [own[i] for i in np.flatnonzero(kept)]
                texts.append(b" ".join(own))
        fields = np.array(flat, np.int64).reshape(-1, 3)
        each = pa.StructArray.from_arrays([pa.array(fields[:, k]) for k in range(3)],
                                          ["start", "length", "period"])
        starts = pa.array(np.concatenate(([0], np.cumsum(n_runs))), pa.int32())
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.ListArray.from_arrays(starts, each),
             pa.array(texts, pa.binary()).cast(pa.string())], ["n_words", "runs", "collapsed"])

    return search(text)


def periodic_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  least: int = MIN_WORDS) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for every row of ``docs``.

    Words are told apart by case.  A NULL text and one without words have no runs and collapse
    to an empty text.  Repeated rows and NULL ids stay; other columns go."""
    return tables.texts(docs, doc_id, text).select("doc_id", collapse(F.col("text"), least)
                                                   .alias("found")).select("doc_id", "found.*")


def run_summary(docs: DataFrame) -> DataFrame:
    """Each document's number of runs, its longest run (of equal ones the first, then that of
    the smallest period), how often that repeats in thousandths, and digests of all runs and of
    the collapsed text."""
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("back"), (-r["period"]).alias("often"))))
    lines = F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    length, period = F.col("best.length"), -F.col("best.often")
    return periodic_runs(docs).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.back")).alias("start"), length.alias("length"), period.alias("period"),
        F.floor(length * 1000 / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))


def stored_runs(spark: SparkSession, root: str) -> DataFrame:
    """The runs of the stored documents."""
    return run_summary(tables.read(spark, root, "documents"))
