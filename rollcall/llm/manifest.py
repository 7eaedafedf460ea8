"""A Merkle manifest: one digest that fixes every row of a table, and for each row the short
proof that it belongs there.

Rows of a group (a language, a source) are the leaves of one tree; the groups' roots are the
leaves of a last one.  The leaves of a tree are dealt into blocks of equal length, each hashed
by one task.  The blocks then work out the rest of the tree without any block seeing more than
a few others: in each round, ``fanout`` blocks that lie a power of ``fanout`` apart swap the
roots of the subtrees around them, and each hashes the node above for itself.  After the last
round every block knows the root and all siblings on its way there, so nothing has to be sent
down again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.llm import tables

FANOUT = 2
#: Leaves of a block are at most this many, the nearest power of the fanout below.
BLOCK_LEAVES = 4096
DOCUMENT = ("doc_id", "source", "lang", "n_chars", "text")

_STEPS = "array<struct<left: string, right: string>>"


def record_digest(*columns: Column | str) -> Column:
    """Lower-case hex SHA-256 of some columns' values, each written as its length in bytes,
    a colon and its text, or as ``-`` if NULL, so that no two records share a form."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
        for t in texts]).cast("binary"), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(
        F.concat(step["left"], node, step["right"]).cast("binary"), 256))


def sibling_digest(proof: Column) -> Column:
    """One digest of all siblings in a proof, from the leaf's up to the root's."""
    joined = F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), "")
    return F.sha2(joined.cast("binary"), 256)


def _levels(leaves: list[bytes], fanout: int, height: int | None) -> list[list[bytes]]:
    """The nodes of a tree over ``leaves``, level by level, up to ``height`` levels above them
    or, without one, until a single node is left."""
    levels = [leaves]
    while len(levels) <= height if height is not None else len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([sha256(b"".join(below[i:i + fanout])).hexdigest().encode()
                       for i in range(0, len(below), fanout)])
    return levels


def _block_height(total: int, fanout: int, height: int) -> int | None:
    return height if total > fanout ** height else None


def _block_roots(fanout: int, height: int):
    def roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = [_levels([x.encode() for x in leaves], fanout,
                             _block_height(total, fanout, height))[-1][0].decode()
                     for total, leaves in zip(batch["total"].to_pylist(),
                                              batch["leaves"].to_pylist())]
            kept = batch.select(["tree", "total", "block"])
            yield kept.append_column("node", pa.array(nodes, pa.string()))
    return roots


def _opened(fanout: int, height: int):
    """Rows of each block with their proofs: siblings within the block, then the block's own."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                leaves = batch["rows"][k].values
                digests = [x.encode() for x in leaves.field("leaf").to_pylist()]
                levels = _levels(digests, fanout,
                                 _block_height(batch["total"][k].as_py(), fanout, height))
                left, right, at = [], [], []
                place = np.arange(len(digests))
                for nodes in levels[:-1]:
                    at.append(place + len(left))
                    place = place // fanout
                    for i in range(len(nodes)):
                        first = i - i % fanout
                        left.append(b"".join(nodes[first:i]))
                        right.append(b"".join(nodes[i + 1:first + fanout]))
                for step in batch["above"][k].as_py():
                    at.append(np.full(len(digests), len(left)))
                    left.append(step["left"].encode())
                    right.append(step["right"].encode())
                order = pa.array(np.stack(at, 1).ravel() if at else np.zeros(0, np.int64))
                steps = pa.StructArray.from_arrays(
                    [pa.array(left, pa.binary()).cast(pa.string()).take(order),
                     pa.array(right, pa.binary()).cast(pa.string()).take(order)],
                    ["left", "right"])
                proof = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(digests) + 1) * len(at), pa.int32()), steps)
                same = pa.array(np.zeros(len(digests), np.int64))
                yield pa.RecordBatch.from_arrays(
                    [leaves.field("row"), leaves.field("leaf"),
                     batch["subroot"].slice(k, 1).take(same),
                     batch["root"].slice(k, 1).take(same), proof],
                    ["row", "leaf", "subroot", "root", "proof"])
    return rows


def _placed(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Every row with ``place``, its number among the rows of its ``tree`` in ``order``, and
    ``total``, how many these are.  No task sees more than its share of a tree."""
    rows = rows.withColumn("copy", F.monotonically_increasing_id())
    keys = ["tree", *order, "leaf", "copy"]
    ordered = tables.stored(
        rows.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("copy")
        .withColumn("id", F.monotonically_increasing_id()), "manifest_order")
    ordered = ordered.withColumn("part", F.shiftright("id", 33))
    parts = ordered.groupBy("tree", "part").agg(F.min("id").alias("first"),
                                                F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col("tree").alias("of_tree"), F.col("part").alias("of_part"), "first",
                         F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
                         F.sum("n").over(tree).alias("total"))
    return (ordered.join(parts, ordered["tree"].eqNullSafe(parts["of_tree"])
                         & (ordered["part"] == parts["of_part"]))
            .withColumn("place", F.col("before") + F.col("id") - F.col("first"))
            .drop("of_tree", "of_part", "first", "before", "id", "part"))


def _exchanged(nodes: DataFrame, fanout: int, block_leaves: int) -> DataFrame:
    """``above``, the siblings from each block up to its tree's root, and the root as ``node``.

    A tree whose number of blocks is no power of the fanout is filled up with empty blocks.
    They take part in every swap, so each partner finds the subtree it needs in its place."""
    largest = nodes.agg(F.max("total")).first()[0] or 0
    widths = [1]
    while widths[-1] * block_leaves < largest:
        widths.append(widths[-1] * fanout)
    blocks = F.ceil(F.col("total") / block_leaves)
    width = F.array_min(F.filter(F.array(*[F.lit(w).cast("long") for w in widths]),
                                 lambda w: w >= blocks))
    at = nodes.withColumn("blocks", blocks).withColumn("width", width)
    turns = F.explode(F.sequence(F.lit(0), F.lit(fanout - 1))).alias("turn")
    at = (at.select("*", turns)
          .withColumn("node", F.when(F.col("turn") == 0, F.col("node")))
          .withColumn("block", F.col("block") + F.col("turn") * F.col("blocks"))
          .where((F.col("turn") == 0) | (F.col("block") < F.col("width")))
          .select("tree", "blocks", "width", "block", "node",
                  F.array().cast(_STEPS).alias("above")))
    for reach in widths[:-1]:
        swap = [F.floor(F.col("block") / (reach * fanout)).alias("high"),
                (F.col("block") % reach).alias("low")]
        members = F.sort_array(F.collect_list(F.struct("block", "node", "above")))
        at = (at.groupBy("tree", "blocks", "width", *swap).agg(members.alias("members"))
              .select("*", F.explode("members").alias("own")))

        def others(keep: Callable[[Column], Column]) -> Column:
            return F.array_join(F.transform(F.filter("members", keep), lambda m: m["node"]), "")

        own, everyone = F.col("own.block"), others(lambda m: F.lit(True))
        growing = F.col("width") > reach
        step = F.struct(others(lambda m: m["block"] < F.col("own.block")).alias("left"),
                        others(lambda m: m["block"] > F.col("own.block")).alias("right"))
        parent = F.when(everyone != "", F.sha2(everyone.cast("binary"), 256))
        at = at.select("tree", "blocks", "width", own.alias("block"),
                       F.when(growing, parent).otherwise(F.col("own.node")).alias("node"),
                       F.when(growing, F.concat("own.above", F.array(step)))
                       .otherwise(F.col("own.above")).alias("above"))
    return at.where("block < blocks").select("tree", "block", "node", "above")


def _forest(rows: DataFrame, order: list[Column], fanout: int, block_leaves: int, top: bool
            ) -> DataFrame:
    """``row, leaf, subroot, root, proof`` for rows of ``tree, leaf, row``."""
    height = 0
    while fanout ** (height + 1) <= block_leaves:
        height += 1
    size = fanout ** height
    placed = _placed(rows, order)
    members = F.sort_array(F.collect_list(F.struct("place", "leaf", "row")))
    blocks = tables.stored(
        placed.groupBy("tree", "total", F.floor(F.col("place") / size).alias("block"))
        .agg(members.alias("rows")), "manifest_blocks")
    kind = blocks.schema["tree"].dataType.simpleString()
    nodes = blocks.select("tree", "total", "block", F.col("rows.leaf").alias("leaves")).mapInArrow(
        _block_roots(fanout, height), f"tree {kind}, total long, block long, node string")
    above = tables.stored(_exchanged(tables.stored(nodes, "manifest_nodes"), fanout, size),
                          "manifest_above")
    if top:
        above = above.withColumnsRenamed({"node": "root"}).withColumn("subroot", F.col("root"))
    else:
        trees = above.where("block = 0").select(
            F.lit(0).alias("tree"), F.col("node").alias("leaf"), F.struct("tree").alias("row"))
        last = _forest(trees, [F.col("row.tree")], fanout, block_leaves, top=True).select(
            F.col("row.tree").alias("of_tree"), "root", "proof")
        above = above.join(last, above["tree"].eqNullSafe(last["of_tree"])).select(
            "tree", "block", F.col("node").alias("subroot"), "root",
            F.concat("above", "proof").alias("above"))
    above = above.withColumnsRenamed({"tree": "of_tree", "block": "of_block"})
    row = blocks.schema["rows"].dataType.elementType["row"]
    schema = (T.StructType([row]).add("leaf", "string").add("subroot", "string")
              .add("root", "string").add("proof", above.schema["above"].dataType))
    return (blocks.join(above, blocks["tree"].eqNullSafe(above["of_tree"])
                        & (blocks["block"] == above["of_block"]))
            .select("total", "rows", "subroot", "root", "above")
            .mapInArrow(_opened(fanout, height), schema))


def manifest(rows: DataFrame, leaf: Column, group: str, order: str, fanout: int = FANOUT,
             block_leaves: int = BLOCK_LEAVES) -> DataFrame:
    """All columns of ``rows`` with ``leaf`` (the digest given for the row), ``subroot`` (of the
    row's ``group``), ``root`` (of the table) and ``proof``, the siblings to the left and right
    on each level from the leaf to the root.  Columns of the same names are replaced.

    Leaves of a group ascend by ``order``, NULL first.  Rows that are equal there ascend by
    their digest, so repeated rows are leaves as often as they occur, and the root doesn't
    depend on how the table is stored.  Every ``fanout`` consecutive nodes become one (the last
    ones may be fewer, even one) until a single node is left; a lone leaf is its own root.  The
    groups' roots ascend by group, NULL first, and are joined in the same way.  An empty table
    gives no rows."""
    names = [c for c in rows.columns if c not in ("leaf", "subroot", "root", "proof")]
    leaves = tables.stored(rows.select(F.col(group).alias("tree"), leaf.alias("leaf"),
                                       F.struct(*names).alias("row")), "manifest_leaves")
    return _forest(leaves, [F.col(f"row.{order}")], fanout, block_leaves, top=False).select(
        "row.*", "leaf", "subroot", "root", "proof")


def checked_documents(docs: DataFrame, delivered: Column | None = None) -> DataFrame:
    """Whether each document, as some reader received it, still belongs to the table.

    ``delivered`` is the record digest of the received row, NULL where nothing changed.  The
    manifest covers the rows as stored, by language; ``folded_root`` is what the received row
    and its stored proof lead to, ``verified`` whether that is the table's root."""
    received = F.lit(None).cast("string") if delivered is None else delivered
    rows = docs.select("doc_id", "lang", record_digest(*DOCUMENT).alias("digest"),
                       received.alias("received"))
    proved = manifest(rows, F.col("digest"), "lang", "doc_id")
    return proved.select(
        "doc_id", "leaf", "subroot", "root", sibling_digest(F.col("proof")).alias("proof_sha256"),
        folded(F.coalesce("received", "leaf"), F.col("proof")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
