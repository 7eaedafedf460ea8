"""Words and hashes of many texts at once, as numpy arrays over their UTF-8 bytes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, with A-Z lower-cased.  A word's hash is a polynomial of
its bytes modulo 2**64 with a final mix, so equal words have equal hashes in
every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
BLANKS = (9, 10, 11, 12, 13, 32)

_BASE = 0x9E3779B97F4A7C15 | 1
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[list(BLANKS)] = False
IN_PLAIN_WORD = np.zeros(256, dtype=bool)
IN_PLAIN_WORD[128:] = True
for _first, _last in ((48, 57), (65, 90), (97, 122)):
    IN_PLAIN_WORD[_first:_last + 1] = True

_powers: dict[str, np.ndarray] = {}


class Texts(NamedTuple):
    """Some rows of a batch: their bytes end to end, and where each text begins."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    """Every word in order: its text's number, byte range and hash."""

    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """The rows of a string column in runs of at most ``limit`` bytes (a longer text
    comes alone), so that arrays over the bytes stay small.  NULL is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:][:len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        at = offsets[first:last + 1]
        yield Texts(first, data[at[0]:at[-1]], at - at[0])
        first = last


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash base to the powers 0 to n - 1, and their inverses modulo 2**64."""
    if len(_powers.get("up", ())) < n:
        size = max(n, SLICE_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers in which every input bit counts."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``range_hash`` reads the hash of any byte range."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * powers(len(data))[0], out=sums[1:])
    return sums


def range_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges ``[start, end)``, equal wherever the bytes are."""
    return mix((sums[end] - sums[start]) * powers(len(sums))[1][start]
               + (end - start).astype(np.uint64))


def words(texts: Texts, plain: bool = False) -> Words:
    """The words of ``texts``.  With ``plain``, only letters and digits count, so
    punctuation parts words and never belongs to them."""
    inside = (IN_PLAIN_WORD if plain else _IN_WORD)[texts.data]
    edge = np.zeros(len(inside) + 1, bool)
    edge[texts.offsets] = True
    before = np.concatenate(([False], inside))
    after = np.concatenate((inside, [False]))
    start = np.flatnonzero(after & (~before | edge))
    end = np.flatnonzero(before & (~after | edge))
    sums = prefix_hash(LOWER[texts.data])
    doc = np.searchsorted(texts.offsets, start, side="right") - 1
    return Words(doc, start, end, range_hash(sums, start, end))


def bounds(doc: np.ndarray, n: int) -> np.ndarray:
    """Where each of ``n`` texts begins in an array ordered by text number."""
    return np.searchsorted(doc, np.arange(n + 1))


def shingles(found: Words, n: int, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers and hashes of all runs of ``size`` words in ``n`` texts, in order.
    A text with fewer words gives its whole sequence as one; one without words, none.

    The first byte of a hash tells the run's length in bytes, longest first.  Long words
    are rare ones, so the lowest hashes of a text are those least shared by chance."""
    steps = powers(size + 1)[0]
    length = found.end - found.start
    count = max(len(found.hash) - size + 1, 0)
    run, width = np.zeros(count, np.uint64), np.zeros(count, np.int64)
    for k in range(size):
        run += found.hash[k:k + count] * steps[k]
        width += length[k:k + count]
    whole = found.doc[:count] == found.doc[size - 1:] if count else np.zeros(0, bool)
    at = bounds(found.doc, n)
    words_in = np.diff(at)
    short = np.flatnonzero((words_in > 0) & (words_in < size))
    few, few_width = words_in[short].astype(np.uint64), np.zeros(len(short), np.int64)
    for k in range(size - 1):
        has = words_in[short] > k
        few[has] += found.hash[at[short[has]] + k] * steps[k]
        few_width[has] += length[at[short[has]] + k]
    doc = np.concatenate((found.doc[:count][whole], short))
    order = np.argsort(doc, kind="stable") if len(short) else slice(None)
    first = 255 - np.minimum(np.concatenate((width[whole], few_width)), 255)
    hashes = mix(np.concatenate((run[whole], few))) >> np.uint64(8)
    return doc[order], (hashes | first.astype(np.uint64) << np.uint64(56))[order]
