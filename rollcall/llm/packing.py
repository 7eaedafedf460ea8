"""Training sequences packed from similar documents.

Documents are put in order along a Hilbert curve through a few random projections of
their hashed byte trigrams, so neighbours on the curve share vocabulary and language.
Their tokens are laid end to end in that order and cut into sequences.
"""

from __future__ import annotations

import base64
import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm import tables, words

SEQUENCE = 1024
END = 0
AXES = 3
AXIS_BITS = 12
FEATURE_BITS = 10
KNOWN_PIECES = 400_000
TEXT_END = ("<|endoftext|>", 50256)     # the vocabulary's one special token

# How the byte-level vocabulary parts a text before merging.
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

_encoders: dict[str, Encoder] = {}


class Encoder(dict):
    """Token ids of texts as little-endian 32-bit bytes.

    No token spans a single space between two other characters, except by beginning
    with it.  So a text is cut there, and the ids of each piece, looked up by what follows
    its space, are computed once for all its occurrences."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, "rb") as f:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
        self._coder = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks,
                                        special_tokens={})

    def plain(self, text: str) -> bytes:
        return array("I", self._coder.encode_ordinary(text)).tobytes()

    def __missing__(self, piece: str) -> bytes:
        if not piece or piece[0].isspace() or piece[-1].isspace():
            raise LookupError("the space before this piece may belong to a longer blank")
        if len(self) >= KNOWN_PIECES:
            self.clear()
        ids = self[piece] = self.plain(" " + piece)
        return ids

    def encode(self, text: str) -> bytes:
        if TEXT_END[0] in text:
            return array("I", TEXT_END[1:]).tobytes().join(
                [self.encode(x) for x in text.split(TEXT_END[0])])
        first, *rest = text.split(" ")
        if not first[-1:].isspace():
            try:
                return b"".join([self.plain(first), *[self[x] for x in rest]])
            except LookupError:
                pass
        return self.plain(text)


def encoder(path: str) -> Encoder:
    """The encoder of a vocabulary file, kept for later tasks of the same process."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def _projections(text: Column) -> Column:
    """A few random projections of each text's normalised counts of hashed trigrams."""
    @F.arrow_udf("array<double>")
    def project(column: pa.Array) -> pa.Array:
        size = 1 << FEATURE_BITS
        matrix = np.random.default_rng(5).normal(size=(size, AXES))
        out = np.zeros((len(column), AXES))
        for part in words.slices(column):
            data = part.data.astype(np.uint32)
            key = np.zeros(len(data), np.uint32)
            key[:-2] = data[:-2] * 65536 + data[1:-1] * 256 + data[2:] if len(data) > 2 else 0
            key = (key * np.uint32(2654435761)) >> np.uint32(32 - FEATURE_BITS)
            row = np.repeat(np.arange(len(part), dtype=np.int64) * size, np.diff(part.offsets))
            counts = np.sqrt(np.bincount(row + key, minlength=len(part) * size)).reshape(-1, size)
            norm = np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1)
            out[part.first:part.first + len(part)] = counts / norm @ matrix
        return pa.FixedSizeListArray.from_arrays(pa.array(out.ravel()), AXES).cast(
            pa.list_(pa.float64()))

    return project(text)


def hilbert(cells: np.ndarray, bits: int) -> np.ndarray:
    """The position on the Hilbert curve of each row of ``cells``, whole numbers below
    ``2**bits`` on each axis.  Neighbours on the curve are neighbours in space."""
    x = cells.T.astype(np.int64).copy()
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for k in range(len(x)):
            turned = (x[k] & bit) > 0
            swap = np.where(turned, 0, (x[0] ^ x[k]) & below)
            x[0] ^= np.where(turned, below, swap)
            x[k] ^= swap
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = (key << 1) | ((axis >> level) & 1)
    return key


def curve_order(docs: DataFrame, text: str = "text") -> Column:
    """The Hilbert position of each document, with every axis scaled by the spread of the
    whole table."""
    at = _projections(F.col(text))
    spread = docs.select(at.alias("p")).agg(
        *[f(F.col("p")[k]).alias(f"{f.__name__}{k}") for k in range(AXES)
          for f in (F.avg, F.stddev_pop)]).first()
    middle = np.array([spread[2 * k] or 0.0 for k in range(AXES)])
    width = np.array([max(spread[2 * k + 1] or 0.0, 1e-9) for k in range(AXES)])

    @F.arrow_udf("long")
    def position(projected: pa.Array) -> pa.Array:
        x = np.asarray(projected.flatten()).reshape(-1, AXES)
        cells = np.clip(((x - middle) / width + 3) / 6, 0, 1) * ((1 << AXIS_BITS) - 1)
        return pa.array(hilbert(cells.astype(np.int64), AXIS_BITS))

    return position(at)


_PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
           "sequence_id long, offset long")


def _packer(path: str, size: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(path)
        end = array("I", [END]).tobytes()
        next_id = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []
        waiting: list[tuple] = []   # of the sequence being filled: doc, start, ids, doc tokens
        room = size

        def close(pieces: list[tuple]) -> None:
            nonlocal next_id
            offset = 0
            for doc, start, ids, total in pieces:
                rows.append((doc, start, len(ids) // 4, zlib.crc32(ids), total, next_id, offset))
                offset += len(ids) // 4
            next_id += 1

        def batch() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [[]] * 7
            names = [x.split()[0] for x in _PIECES.split(", ")]
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

        for part in batches:
            for doc, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                ids = (coder.encode(text) if text else b"") + end
                total, start = len(ids) // 4, 0
                while start < total:
                    take = min(room, total - start)
                    waiting.append((doc, start, ids[4 * start:4 * (start + take)], total))
                    start, room = start + take, room - take
                    if not room:
                        close(waiting)
                        waiting, room = [], size
            yield batch()
        # The rest is cut into sequences whose lengths are powers of two, which need no padding.
        left = size - room
        while left:
            room = 1 << (left.bit_length() - 1)
            left -= room
            full = []
            while room:
                doc, start, ids, total = waiting.pop(0)
                take = min(room, len(ids) // 4)
                full.append((doc, start, ids[:4 * take], total))
                if 4 * take < len(ids):
                    waiting.insert(0, (doc, start + take, ids[4 * take:], total))
                room -= take
            close(full)
        yield batch()

    return pack


def pack(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text",
         size: int = SEQUENCE) -> DataFrame:
    """Documents cut into pieces that fill sequences of ``size`` tokens, one row for each
    piece: where it lies in its document and in its sequence, and a checksum of its ids.

    Every document ends with the token id 0; a NULL or empty text has that alone.  Repeated
    rows are packed as often as they occur.  Each partition of the curve fills its own
    sequences and ends in some whose lengths are powers of two, so nothing is padded."""
    rows = tables.texts(docs, doc_id, text)
    ordered = (rows.withColumn("at", curve_order(rows))
               .repartitionByRange("at", "doc_id")
               .sortWithinPartitions("at", "doc_id", F.xxhash64("text")))
    return ordered.select("doc_id", "text").mapInArrow(_packer(vocabulary, size), _PIECES)


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed, with the vocabulary in ``tokenizer_dir`` (by default the folder
    that the environment variable TOKENIZER_DIR names)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack(tables.read(spark, root, "documents"),
                os.path.join(folder, "byte_bpe_50k.tiktoken"))
