"""Documents whose sets of five-word shingles have a Jaccard similarity of at least 0.8.

Shingles are hashed into groups, and the numbers of a document's shingles in each group
are its point.  Two documents share at most the sum of their coordinates' minima, which
holds for the boxes around many points too, so a tree of boxes rules out whole blocks of
pairs before any sets are compared.

Trees over all documents at once would rule out little, as unrelated texts of one length
have similar counts.  So documents are first dealt into families: two similar sets share
many of their rarest shingles, and sets chained by such shingles make a family.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.llm import tables, words
from rollcall.llm.components import components

PERCENT = 80        # least similarity
GROUPS = 256        # coordinates of a point
LEAF = 128          # points in a leaf of the tree
LEAF_BYTES = 1 << 20    # of its sets, beyond which a leaf takes no further one
SLICE_BYTES = 1 << 20   # of texts that a task handles at once
PAIRS = 8               # pairs of leaves that a task handles at once
FILTERS = 3         # times that sets with too few shared shingles are left out
COMMON = 1 << 16    # shingles known as common, which only decides how families are found


def sets(texts: words.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers and distinct shingle hashes, ascending within each text."""
    doc, shingle = words.shingles(words.words(texts), len(texts))
    at = words.bounds(doc, len(texts))
    for a, b in zip(at[:-1], at[1:]):
        shingle[a:b].sort()
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (shingle[1:] != shingle[:-1])
    return doc[new], shingle[new]


def _set_ids(doc: np.ndarray, shingle: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The size of each text's set, and a hash of its content."""
    size = np.bincount(doc, minlength=n)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words.mix(shingle))))
    at = words.bounds(doc, n)
    return size, words.mix(sums[at[1:]] - sums[at[:-1]] + size.astype(np.uint64)).view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each text with its set's size and id, and a row for each shingle that
    several different sets of the same slice hold."""
    for batch in batches:
        for part in words.slices(batch["text"], SLICE_BYTES):
            doc, shingle = sets(part)
            size, ids = _set_ids(doc, shingle, len(part))
            once = np.zeros(len(part), bool)
            once[np.unique(ids, return_index=True)[1]] = True
            shared, count = np.unique(shingle[once[doc]], return_counts=True)
            shared, count = shared[count > 1], count[count > 1]
            rows, more = len(part), len(shared)
            yield pa.RecordBatch.from_arrays([
                *[pa.concat_arrays([batch[x].slice(part.first, rows), pa.nulls(more, pa.int64())])
                  for x in ("doc_id", "place")],
                pa.array(np.concatenate((size, count))),
                pa.array(np.concatenate((ids, shared.view(np.int64)))),
                pa.array(np.arange(rows + more) >= rows)],
                ["doc_id", "place", "n", "key", "is_shingle"])


def _rarest(common: np.ndarray, often: np.ndarray):
    """Each set's first shingles in an order that puts common ones last.  Of sets as similar
    as asked, each has at least 80% of its n shingles in common with the other, so among the
    first n - ceil(0.8 n) + k of either they share k, the smaller set's ``n // 10`` or 1."""
    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch["text"], SLICE_BYTES):
                doc, shingle = sets(part)
                size, ids = _set_ids(doc, shingle, len(part))
                want = size + (-PERCENT * size // 100) + np.maximum(size // 10, 1)
                share = np.maximum(PERCENT * size // 100 // 10, 1)
                place = np.minimum(np.searchsorted(common, shingle), len(common) - 1)
                known = common[place] == shingle
                at = words.bounds(doc, len(part))
                before = np.concatenate(([0], np.cumsum(~known)))
                take = ~known & (before[:-1] - before[at[doc]] < want[doc])
                for d in np.flatnonzero((before[at[1:]] - before[at[:-1]] < want) & (size > 0)):
                    rows = at[d] + np.flatnonzero(known[at[d]:at[d + 1]])
                    rank = np.lexsort((shingle[rows], often[place[rows]]))
                    take[rows[rank[:want[d] - (~known[at[d]:at[d + 1]]).sum()]]] = True
                once = np.zeros(len(part), bool)
                once[np.unique(ids, return_index=True)[1]] = True
                take &= once[doc]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shingle[take].view(np.int64)), pa.array(ids[doc[take]]),
                     pa.array(share[doc[take]])], ["shingle", "set_id", "share"])

    return first


def _similar(a: np.ndarray, b: np.ndarray) -> bool:
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= PERCENT * (len(a) + len(b) - shared)


def _packed_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts' sets as bytes, of texts that have the set they are asked for."""
    for batch in batches:
        for part in words.slices(batch["text"], SLICE_BYTES):
            doc, shingle = sets(part)
            at = words.bounds(doc, len(part))
            found = pa.RecordBatch.from_arrays(
                [batch[x].slice(part.first, len(part)) for x in ("family", "set_id")]
                + [pa.array([shingle[a:b].tobytes() for a, b in zip(at[:-1], at[1:])],
                            pa.binary())], ["family", "set_id", "shingles"])
            own = pa.array(_set_ids(doc, shingle, len(part))[1])
            yield found.filter(pc.equal(found["set_id"], own))


def _near_centre(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whether each set is as similar as asked to its family's centre."""
    for batch in batches:
        near = [_similar(np.frombuffer(a.as_buffer(), np.uint64),
                         np.frombuffer(b.as_buffer(), np.uint64))
                for a, b in zip(batch["shingles"], batch["centre"])]
        yield pa.RecordBatch.from_arrays(
            [batch["family"], batch["set_id"], batch["shingles"], pa.array(near, pa.bool_())],
            ["family", "set_id", "shingles", "near"])


_LEAF = ("family long, near boolean, leaf long, least long, most long, top array<int>, "
         "ids array<long>, sets array<binary>")


def _leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring sets of one family as leaves: the smallest set's size, the largest count
    of each coordinate, and the sets."""
    from pyspark import TaskContext

    number = TaskContext.get().partitionId() << 33
    kinds = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32()),
             pa.list_(pa.int64()), pa.list_(pa.binary())]
    for batch in batches:
        key = list(zip(batch["family"].to_pylist(), batch["near"].to_pylist()))
        size = np.concatenate(([0], np.cumsum(pc.binary_length(batch["shingles"]))))
        begin = sent = 0
        out: dict[str, list] = {x.split()[0]: [] for x in _LEAF.split(", ")}
        while begin < len(key):
            end = begin + 1
            while (end < len(key) and end - begin < LEAF and key[end] == key[begin]
                   and size[end] - size[begin] < LEAF_BYTES):
                end += 1
            held = [x.as_py() for x in batch["shingles"].slice(begin, end - begin)]
            top = np.max([_point(np.frombuffer(x, np.uint64)) for x in held], axis=0)
            for name, value in zip(out, (*key[begin], number, min(map(len, held)) // 8,
                                         max(map(len, held)) // 8, top,
                                         batch["set_id"].slice(begin, end - begin).to_pylist(),
                                         held)):
                out[name].append(value)
            number += 1
            if end == len(key) or size[end] - size[sent] >= SLICE_BYTES:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, k) for v, k in zip(out.values(), kinds)], list(out))
                sent = end
                for values in out.values():
                    values.clear()
            begin = end


def _point(shingles: np.ndarray) -> np.ndarray:
    return np.bincount((shingles % GROUPS).astype(np.int64), minlength=GROUPS)


def _leaf_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the sets of two leaves, enough to connect all that are similar."""
    for batch in batches:
        links = []
        for k in range(len(batch)):
            row = batch.slice(k, 1).to_pylist()[0]
            a, b = ([np.frombuffer(x, np.uint64) for x in row[side]]
                    for side in ("sets", "sets_b"))
            points = [np.array([_point(x) for x in side]) for side in (a, b)]
            size = [np.array([len(x) for x in side]) for side in (a, b)]
            head = {x: x for x in row["ids"] + row["ids_b"]}

            def find(x: int) -> int:
                while head[x] != x:
                    head[x] = x = head[head[x]]
                return x

            for i, x in enumerate(row["ids"]):
                bound = np.minimum(points[0][i], points[1]).sum(axis=1)
                may = (100 + PERCENT) * bound >= PERCENT * (size[0][i] + size[1])
                for j in np.flatnonzero(may):
                    y = row["ids_b"][j]
                    if find(x) != find(y) and _similar(a[i], b[j]):
                        head[find(x)] = find(y)
                        links.append((x, y))
        yield pa.RecordBatch.from_arrays(
            [pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])


def _links(docs: DataFrame, described: DataFrame) -> DataFrame:
    """Links between set ids that connect all similar sets."""
    often = (described.where("is_shingle").groupBy("key").agg(F.sum("n").alias("n"))
             .orderBy(F.desc("n"), "key").limit(COMMON).collect())
    common = np.array([r.key for r in often] or [0], np.int64).view(np.uint64)
    order = np.argsort(common)
    counts = np.array([r.n for r in often] or [0])[order]
    rare = docs.select("text").mapInArrow(_rarest(common[order], counts),
                                          "shingle long, set_id long, share long")
    for _ in range(FILTERS):
        same = Window.partitionBy("shingle")
        rare = tables.stored(
            rare.withColumn("several", F.min("set_id").over(same) != F.max("set_id").over(same))
            .where("several").select("shingle", "set_id", "share").distinct(), "shared-shingles")
        enough = rare.groupBy("set_id").agg(F.count("*").alias("n"), F.max("share").alias("share"))
        rare = rare.join(enough.where("n >= share").select("set_id"), "set_id", "left_semi")
    chained = rare.select("set_id", F.lag("set_id").over(
        Window.partitionBy("shingle").orderBy("set_id")).alias("before"))
    family = components(chained.where("before <> set_id").toDF("a", "b"))

    chosen = (described.where("not is_shingle").groupBy(F.col("key").alias("node"))
              .agg(F.min("place").alias("place")).join(family, "node")
              .select("place", F.col("node").alias("set_id"), F.col("component").alias("family")))
    members = tables.stored(
        docs.join(chosen, "place").select("family", "set_id", "text").mapInArrow(
            _packed_sets, "family long, set_id long, shingles binary")
        .dropDuplicates(["set_id"]), "shingle-sets")
    centres = members.where("set_id = family").select("family", F.col("shingles").alias("centre"))
    judged = members.join(centres, "family").mapInArrow(
        _near_centre, "family long, set_id long, shingles binary, near boolean")
    judged = tables.stored(judged, "judged-sets")
    leaves = tables.stored(
        judged.repartitionByRange("family", "near", F.length("shingles"), "set_id")
        .sortWithinPartitions("family", "near", F.length("shingles"), "set_id")
        .mapInArrow(_leaves, _LEAF), "leaves")
    other = leaves.toDF(*[f"{x}_b" if x != "family" else x for x in leaves.columns])
    bound = F.aggregate(F.zip_with("top", "top_b", lambda x, y: F.least(x, y)), F.lit(0), lambda s, x: s + x)
    pairs = leaves.join(other, "family").where(
        (F.col("leaf") <= F.col("leaf_b")) & ~(F.col("near") & F.col("near_b"))
        & (100 * F.col("most") >= PERCENT * F.col("least_b"))
        & (100 * F.col("most_b") >= PERCENT * F.col("least"))
        & ((100 + PERCENT) * bound >= PERCENT * (F.col("least") + F.col("least_b"))))
    # A pair holds two leaves' sets, so a batch of Spark's usual length would fill the memory.
    conf, length = docs.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = conf.get(length)
    conf.set(length, str(PAIRS))
    try:
        found = tables.stored(pairs.select("ids", "sets", "ids_b", "sets_b").mapInArrow(
            _leaf_links, "a long, b long"), "leaf-links")
    finally:
        conf.set(length, usual)
    return found.union(judged.where("near").select("set_id", "family"))


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: the number of its distinct five-word shingles and its
    component, the smallest id that links reach.

    Two documents link at a Jaccard similarity of at least 0.8.  A text of fewer than five
    words has its whole sequence as one shingle; a NULL text or one without words links with
    nothing.  Rows that repeat an id are rows of their own here, and link like others."""
    docs = tables.texts(docs, doc_id, text)
    # Where to find a text again; if several share a place, their sets tell them apart.
    docs = docs.withColumn("place", F.coalesce("doc_id", F.xxhash64("text")))
    described = tables.stored(docs.mapInArrow(
        _describe, "doc_id long, place long, n long, key long, is_shingle boolean"), "described")
    group = tables.stored(components(_links(docs, described)), "similar-sets")
    rows = (described.where("not is_shingle").join(group, described.key == group.node, "left")
            .select("doc_id", "n", F.when(F.col("n") > 0, F.coalesce("component", "key"))
                    .alias("group")))
    least = rows.where("n > 0").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return rows.join(least, "group", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of near copies."""
    return similar_documents(tables.read(spark, root, "documents"))
