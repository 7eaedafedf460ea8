"""A toxicity classifier over bags of subwords.

Every character n-gram of a word has a vector; a word's vector is their mean, a passage
is the mean of its words, and a linear softmax tells toxic from clean.  Vectors and
softmax are trained together in numpy, so a misspelt word that was never seen is near the
word it shares n-grams with.  A text is as toxic as its worst passage of a few words: one
insult in a long text counts as much as in a short one.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm import tables, words

SIZES = (3, 4, 5)
BUCKET_BITS = 20
PASSAGE = 8
WIDTH = 8
LEAST_TEXTS = 5         # n-grams of fewer texts say nothing
SLICE_BYTES = 1 << 20   # texts scored at once: each byte begins several n-grams
SAMPLE_ROWS = 1200      # labelled texts of each class to learn from
SAMPLE_CHARS = 6_000_000    # characters of each class to learn from


class Model(NamedTuple):
    """The share of each bucket in the softmax's margin, and the margin's constant.

    Means and the softmax's margin are linear, so one number for each bucket scores
    exactly as its vector would."""

    margin: np.ndarray
    bias: float


def subwords(texts: words.Texts) -> tuple[words.Words, np.ndarray, np.ndarray]:
    """The plain words of some texts, and the word number and bucket of each n-gram.
    Words carry a mark at both ends; their whole form is an n-gram too."""
    found = words.words(texts, plain=True)
    if not len(found.start):
        return found, np.zeros(0, np.int64), np.zeros(0, np.int64)
    length = found.end - found.start
    at = np.concatenate(([0], np.cumsum(length + 2)))
    marked = np.full(at[-1], 32, np.uint8)
    inner = np.repeat(found.start - at[:-1] - 1, length + 2) + np.arange(at[-1])
    is_letter = np.ones(at[-1], bool)
    is_letter[at[:-1]] = is_letter[at[1:] - 1] = False
    marked[is_letter] = words.LOWER[texts.data[inner[is_letter]]]
    word = np.repeat(np.arange(len(length)), length + 2)
    sums = words.prefix_hash(marked)
    who, keys = [np.arange(len(length))], [found.hash]
    for n in SIZES:
        start = np.flatnonzero(word[:-n + 1] == word[n - 1:]) if len(word) >= n else word[:0]
        who.append(word[start])
        keys.append(words.range_hash(sums, start, start + n))
    bucket = (np.concatenate(keys) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    return found, np.concatenate(who), bucket


def _passages(value: np.ndarray, doc: np.ndarray, n: int) -> np.ndarray:
    """The largest mean of ``value`` over ``PASSAGE`` neighbouring words of each text (over
    all of a shorter one); minus infinity without words."""
    best = np.full(n, -np.inf)
    at = words.bounds(doc, n)
    sums = np.concatenate(([0.0], np.cumsum(value)))
    full = np.arange(max(len(value) - PASSAGE + 1, 0))
    full = full[doc[full] == doc[full + PASSAGE - 1]]
    if len(full):
        which = doc[full]
        first = np.flatnonzero(np.concatenate(([True], which[1:] != which[:-1])))
        best[which[first]] = np.maximum.reduceat((sums[full + PASSAGE] - sums[full]) / PASSAGE,
                                                 first)
    length = np.diff(at)
    few = np.flatnonzero((length > 0) & (length < PASSAGE))
    best[few] = (sums[at[few + 1]] - sums[at[few]]) / length[few]
    return best


def _vocabulary(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each word of the texts in order, its text's number and its own among the distinct
    words; and for each n-gram of the distinct words, that number and its bucket."""
    doc, hashes, spelled = [], [], {}
    for part in words.slices(pa.array(texts, pa.string())):
        found = words.words(part, plain=True)
        doc.append(found.doc + part.first)
        hashes.append(found.hash)
        for key, at in zip(*np.unique(found.hash, return_index=True)):
            if key not in spelled:
                spelled[key] = part.data[found.start[at]:found.end[at]].tobytes()
    distinct = sorted(spelled)
    listed = pa.array([b" ".join(spelled[key] for key in distinct)], pa.binary())
    _, who, bucket = subwords(next(words.slices(listed)))
    return (np.concatenate(doc), np.searchsorted(np.array(distinct, np.uint64),
                                                 np.concatenate(hashes)), who, bucket)


def train(texts: list[str], toxic: list[int]) -> Model:
    """Learn from labelled texts.  Each fifth text of both classes is set aside and only tells
    where toxic begins: at the odds with the fewest errors, each class weighing the same.
    With under ten such texts in a class, all are learned from."""
    label = np.asarray(toxic, int)
    aside = np.where(label == 1, np.cumsum(label == 1), np.cumsum(label == 0)) % 5 == 0
    if min(np.sum(aside & (label == side)) for side in (0, 1)) < 10:
        return _learn(texts, toxic)
    pick = lambda chosen: [texts[k] for k in np.flatnonzero(chosen)]
    model = _learn(pick(~aside), label[~aside].tolist())
    odds = np.clip(log_odds(pa.array(pick(aside), pa.string()), model), -500, 500)
    order = np.argsort(odds)
    odds, label = odds[order], label[aside][order]
    missed, passed = np.cumsum(label)[:-1], np.cumsum(1 - label)[:-1]
    errors = missed * np.sum(label == 0) + (np.sum(label == 0) - passed) * np.sum(label)
    best = np.flatnonzero(errors == errors.min())
    at = best[np.argmax(odds[best + 1] - odds[best])]
    return Model(model.margin, model.bias - (odds[at] + odds[at + 1]) / 2)


def _learn(texts: list[str], toxic: list[int], steps: int = 60, seed: int = 7) -> Model:
    """Vectors and softmax from labelled texts.  At first every passage bears its text's label; later only
    the worst passage of a toxic text does, and all passages of clean ones stay clean."""
    buckets = 1 << BUCKET_BITS
    if len(set(toxic)) < 2:
        return Model(np.zeros(buckets, np.float32), 4.0 if set(toxic) == {1} else -4.0)
    text_of, word, who, bucket = _vocabulary(texts)
    n_words = int(word.max(initial=-1)) + 1
    if not n_words:
        return Model(np.zeros(buckets, np.float32), -4.0)
    grams = np.bincount(who, minlength=n_words)[:, None].astype(np.float32)
    in_texts = np.bincount(np.unique(word * len(texts) + text_of) // len(texts), None, n_words)
    common = np.bincount(bucket, in_texts[who], buckets) >= LEAST_TEXTS
    who, bucket = who[common[bucket]], bucket[common[bucket]]
    known, bucket = np.unique(bucket, return_inverse=True)
    starts = words.bounds(text_of, len(texts))
    passage = np.concatenate([np.arange(b - a) // PASSAGE for a, b in zip(starts, starts[1:])])
    key = text_of * (passage.max() + 2) + passage
    _, head, passage = np.unique(key, return_index=True, return_inverse=True)
    size = np.bincount(passage)[:, None].astype(np.float32)
    doc = text_of[head]
    label = np.asarray(toxic)[doc]
    change = np.flatnonzero(np.concatenate(([True], doc[1:] != doc[:-1])))

    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (len(known), WIDTH)).astype(np.float32)
    softmax = rng.normal(0, 0.5, WIDTH + 1).astype(np.float32)
    softmax[-1] = 0
    # Sums of rows[chosen] for each index, a column at a time to hold little at once.
    summed = lambda index, rows, chosen, n: np.stack(
        [np.bincount(index, rows[chosen, k], n).astype(np.float32)
         for k in range(rows.shape[1])], 1)
    state = [[np.zeros_like(x), np.zeros_like(x)] for x in (vectors, softmax)]
    for step in range(1, steps + 1):
        of_word = summed(who, vectors, bucket, n_words) / grams
        of_passage = summed(passage, of_word, word, len(head)) / size
        margin = of_passage @ softmax[:-1] + softmax[-1]
        weight = np.ones(len(head), np.float32)
        if step > steps // 3:
            worst = np.repeat(np.maximum.reduceat(margin, change),
                              np.diff(np.append(change, len(doc))))
            weight[(label == 1) & (margin < worst)] = 0
        for side in (0, 1):
            weight[label == side] /= max(weight[label == side].sum(), 1)
        slope = weight * (1 / (1 + np.exp(-margin)) - label)
        back = slope[:, None] * softmax[:-1] / size
        to_word = summed(word, back, passage, n_words) / grams
        steps_ = (summed(bucket, to_word, who, len(known)),
                  np.append(slope @ of_passage, slope.sum()).astype(np.float32))
        for values, grad, (mean, square) in zip((vectors, softmax), steps_, state):
            mean += 0.1 * (grad - mean)
            square += 0.01 * (grad * grad - square)
            values -= 0.1 * (mean / (1 - 0.9 ** step)) / (
                np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    margin = np.zeros(buckets, np.float32)
    margin[known] = vectors @ softmax[:-1]
    return Model(margin, float(softmax[-1]))


def log_odds(texts: pa.Array, model: Model) -> np.ndarray:
    """The log odds of being toxic of each text; minus infinity for a text without words."""
    out = np.empty(len(texts))
    for part in words.slices(texts, SLICE_BYTES):
        found, who, bucket = subwords(part)
        n = len(found.start)
        value = np.bincount(who, model.margin[bucket], n) / np.maximum(np.bincount(who, None, n), 1)
        best = _passages(value, found.doc, len(part))
        out[part.first:part.first + len(part)] = best + model.bias
    return out


def scores(texts: pa.Array, model: Model) -> np.ndarray:
    """The chance of being toxic of each text; a text without words has none."""
    return 1 / (1 + np.exp(-np.clip(log_odds(texts, model), -500, 500)))


def toxicity(text: Column, model: Model) -> Column:
    """The chance that each text of a column is toxic.  NULL counts as an empty text."""
    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(scores(column, model), pa.float64())

    return score(text)


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Train on at most ``SAMPLE_ROWS`` labelled texts and ``SAMPLE_CHARS`` characters of each
    class, chosen by a hash of their ids from ``labels`` (columns ``doc_id`` and ``toxic``).

    Texts are taken whole, whatever their length.  Only those that alone would take a
    fiftieth of the characters come last, and the one at the limit is cut there.  An id with
    both labels counts as toxic; of rows that repeat an id, one is learned from."""
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(
        F.max("toxic").alias("toxic"))
    chosen = [known.where(F.col("toxic") == side).orderBy(F.xxhash64("doc_id"), "doc_id")
              .limit(2 * SAMPLE_ROWS) for side in (0, 1)]
    texts = docs.where("text is not null").select("doc_id", "text")
    sizes = (texts.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").groupBy("doc_id", "toxic")
             .agg(F.max(F.length("text")).alias("size"))
             .withColumn("rank", F.xxhash64("doc_id")).collect())
    sizes.sort(key=lambda r: (r.size * 50 > SAMPLE_CHARS, r["rank"], r.doc_id))
    taken = []
    for side in (0, 1):
        left = SAMPLE_CHARS
        for r in [r for r in sizes if r.toxic == side][:SAMPLE_ROWS]:
            if left > 0:
                taken.append((r.doc_id, side, min(r.size, left)))
                left -= r.size
    reach = docs.sparkSession.createDataFrame(taken, "doc_id long, toxic int, reach int")
    rows = texts.join(F.broadcast(reach), "doc_id").select(
        "doc_id", F.expr("left(text, reach)").alias("text"), "toxic").dropDuplicates(
        ["doc_id"]).collect()
    rows.sort(key=lambda r: (r.toxic, r.doc_id))
    return train([r.text for r in rows], [r.toxic for r in rows])


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Each document's chance of being toxic, learned from the labels of four fifths of
    the documents."""
    docs = tables.texts(tables.read(spark, root, "documents"))
    labels = tables.read(spark, root, "labels").select("doc_id", "toxic")
    model = fit(docs, labels.where(~tables.held_out(F.col("doc_id"), 5)))
    return docs.select("doc_id", tables.held_out(F.col("doc_id"), 5).alias("held_out"),
                       toxicity(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
