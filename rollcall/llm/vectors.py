"""Near-duplicate vectors by sorted projection passes.

In each pass every vector gets a code of random hyperplane signs, taken from the table's
mean, and the vectors are put in order of their codes, so that similar ones tend to stand
close.  Each is compared with a window of its successors.  Passes go in rounds, each with a
larger window, until a round joins almost nothing that earlier ones left apart: the larger
and the more crowded the table, the more rounds.  Within the components so found, every
pair is then compared in blocks, so that links between members of a crowd larger than the
window are counted too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm import tables
from rollcall.llm.components import components

PASSES = 6          # of each round; there are two rounds at least
WINDOW = 128        # of the first round; each further one doubles it
WIDEST = 1024       # what a task compares at once; from there on only passes are added
SETTLED = 10_000    # rounds end when one adds less than this part of the links so far
MIN_COSINE = 0.95
BLOCK = 512


def _unit(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of norm 1, in double precision."""
    x = np.asarray(vectors.flatten(), np.float64).reshape(len(vectors), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _by_length(vectors: pa.Array) -> Iterator[np.ndarray]:
    """Row numbers of the vectors of each length."""
    length = np.asarray(vectors.value_lengths())
    for n in np.unique(length):
        yield np.flatnonzero(length == n)


def _centres(sound: DataFrame) -> dict[int, np.ndarray]:
    """The mean direction of the vectors of each length."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _by_length(batch["vector"]):
                x = _unit(batch["vector"].take(pa.array(rows)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(x.shape[1], x.shape[1])), pa.array(np.arange(x.shape[1])),
                     pa.array(x.sum(axis=0)), pa.array(np.full(x.shape[1], len(x)))],
                    ["length", "place", "total", "n"])

    mean = (sound.select("vector").mapInArrow(sums, "length long, place long, total double, n long")
            .groupBy("length", "place").agg((F.sum("total") / F.sum("n")).alias("mean")).collect())
    out = {r.length: np.zeros(r.length) for r in mean}
    for r in mean:
        out[r.length][r.place] = r.mean
    return out


def _codes(vector: Column, passes: int, centres: dict[int, np.ndarray], turn: int) -> Column:
    @F.arrow_udf("array<long>")
    def codes(column: pa.Array) -> pa.Array:
        out = np.empty((len(column), passes), np.int64)
        for rows in _by_length(column):
            x = _unit(column.take(pa.array(rows)))
            x -= centres[x.shape[1]]
            rng = np.random.default_rng([x.shape[1], turn])
            for k in range(passes):
                signs = x @ rng.normal(size=(x.shape[1], 62)) > 0
                out[rows, k] = signs @ (1 << np.arange(61, -1, -1, dtype=np.int64))
        return pa.FixedSizeListArray.from_arrays(pa.array(out.ravel()), passes).cast(
            pa.list_(pa.int64()))

    return codes(vector)


def _window_links(least: float, window: int):
    """For rows in order: links between rows at most ``window`` apart, given as those between
    their components so far, where these differ.  Of a row's links, the first is given and
    those that its first neighbour does not share, which leaves the same components with
    about one link for each row."""
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail = None
        for batch in batches:
            now = pa.Table.from_batches([batch])
            rows = pa.concat_tables([tail, now]) if tail is not None else now
            fresh = rows.num_rows - now.num_rows
            vectors = rows["vector"].combine_chunks()
            ids = np.asarray(rows["component"])
            turn = np.asarray(rows["turn"])
            found = []
            for same in _by_length(vectors):
                x = _unit(vectors.take(pa.array(same)))
                for at in range(0, len(same), window):
                    part = x[at:at + 2 * window]
                    near = np.triu(part @ part.T >= least, 1)
                    gap = np.arange(len(part))
                    near &= gap[None, :] - gap[:, None] <= window
                    here = same[at:at + 2 * window]
                    near &= turn[here][None, :] == turn[here][:, None]
                    near &= ids[here][None, :] != ids[here][:, None]
                    first = near.argmax(axis=1)
                    shared = near[first] & near.any(axis=1)[:, None]
                    shared[gap, first] = False
                    a, b = np.nonzero(near[:window] & ~shared[:window])
                    a, b = same[a + at], same[b + at]
                    found.append(np.stack([ids[a], ids[b]])[:, b >= fresh])
            pairs = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])
            tail = rows.slice(max(rows.num_rows - window, 0))

    return links


def _count(least: float):
    """Links of each vector with the other block of a component, or within its own."""
    def counts(group: pa.Table) -> pa.Table:
        ids = np.asarray(group["vec_id"])
        total = np.zeros(len(ids), np.int64)
        side = np.asarray(group["block"]) == np.asarray(group["other"])
        vectors = group["vector"].combine_chunks()
        for same in _by_length(vectors):
            x = _unit(vectors.take(pa.array(same)))
            near = x @ x.T >= least
            np.fill_diagonal(near, False)
            if not side.all():
                block = np.asarray(group["block"])[same]
                near &= block[:, None] != block[None, :]
            total[same] += near.sum(axis=1)
        return pa.table({"vec_id": ids, "n": total})

    return counts


def _members(sound: DataFrame, least: float, passes: int, window: int) -> DataFrame:
    """``vec_id`` and ``component`` of each vector that links with another."""
    centres = _centres(sound)
    member, total, turn = None, 0, 0
    while True:
        rows = sound.withColumn("component", F.col("vec_id")) if member is None else \
            sound.join(member, "vec_id", "left").withColumn(
                "component", F.coalesce("component", "vec_id"))
        ordered = (rows.select("vec_id", "component", "vector", F.posexplode(
            _codes(F.col("vector"), passes, centres, turn)).alias("turn", "code"))
            .repartitionByRange("turn", "code", "vec_id")
            .sortWithinPartitions("turn", "code", "vec_id"))
        links = tables.stored(ordered.select("component", "vector", "turn").mapInArrow(
            _window_links(least, window), "a long, b long").distinct(), "vector-links")
        new = links.count()
        if new or member is None:
            joined = components(links).toDF("node", "joined")
            if member is None:
                member = joined.toDF("vec_id", "component")
            else:
                # A vector that was alone so far is a component of its own.
                member = member.join(joined, member.component == joined.node, "full").select(
                    F.coalesce("vec_id", "node").alias("vec_id"),
                    F.coalesce("joined", "component").alias("component"))
            member = tables.stored(member, "vector-components")
        total += new
        if turn and new * SETTLED <= total:
            return member
        turn, window = turn + 1, max(window, min(2 * window, WIDEST))


def near_duplicates(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding",
                    min_cosine: float = MIN_COSINE, passes: int = PASSES,
                    window: int = WINDOW) -> DataFrame:
    """One row for each vector id: how many other vectors it links with, its component (the
    smallest id reachable by links) and whether it stands for it.

    Two vectors link at a cosine of at least ``min_cosine``.  Vectors that are NULL, empty or
    zero, or hold NULL or non-finite numbers, link with nothing; so do those of different
    lengths.  Of rows that repeat an id the smallest vector counts; a NULL id stays alone."""
    one = vectors.groupBy(F.col(vec_id).cast("long").alias("vec_id")).agg(
        F.min(F.col(vector).cast("array<double>")).alias("vector"))
    one = tables.stored(one, "vectors")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    sound = one.where(F.col("vec_id").isNotNull() & F.forall("vector", finite)
                      & F.exists("vector", lambda x: x != 0))
    member = _members(sound, min_cosine, passes, window)
    size = member.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    placed = (sound.join(member, "vec_id").join(size, "component")
              .withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))
              .select("vec_id", "vector", "component", "block",
                      F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
              .withColumn("low", F.least("block", "other"))
              .withColumn("high", F.greatest("block", "other")))
    counted = placed.groupBy("component", "low", "high").applyInArrow(
        _count(min_cosine), "vec_id long, n long").groupBy("vec_id").agg(F.sum("n").alias("n"))
    return (one.join(member, "vec_id", "left")
            .join(counted, "vec_id", "left")
            .select("vec_id", F.coalesce("n", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def embedding_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicates among all stored embeddings, whatever their labels."""
    return near_duplicates(tables.read(spark, root, "embeddings"))
