"""Whether a document is worth keeping, judged by its text and by where it comes from.

A logistic classifier weighs simple measures of the text.  Beside it, the labelled share of
good documents of each host, and of each section below it, says what to expect there.  Both
shares are shrunk by empirical Bayes: a section towards its host and a host towards the
whole corpus, the more the fewer labels it has and the more alike sites are.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm import tables, words

MEASURES = 10
SLICE_BYTES = 1 << 20   # of texts that a task measures at once
SAMPLE_ROWS = 20_000    # labelled documents that the classifier learns from
SENT_SITES = 100_000    # sites whose shares may go to every task
SITE = ("source", "lang")

_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(x) for x in "#$%&*+/<=>@[\\]^_`{|}~"]] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_CAPITAL = np.zeros(256, bool)
_CAPITAL[65:91] = True


class Classifier(NamedTuple):
    middle: np.ndarray
    width: np.ndarray
    weights: np.ndarray


def measures(texts: pa.Array) -> np.ndarray:
    """A row of measures for each text: its length, its words' mean length and share of long
    words, repeats of the word before, distinct words, symbols, digits, capitals, words
    without any letter, and text outside words.  A text without words has zeros."""
    out = np.zeros((len(texts), MEASURES))
    for part in words.slices(texts, SLICE_BYTES):
        found, n = words.words(part), len(part)
        count = np.bincount(found.doc, minlength=n)
        size = np.maximum(np.diff(part.offsets), 1)
        per_word, length = np.maximum(count, 1), found.end - found.start
        of_word = lambda x: np.bincount(found.doc, x, n) / per_word
        of_byte = lambda table: np.diff(np.concatenate(
            ([0], np.cumsum(table[part.data])))[part.offsets]) / size
        again = np.zeros(len(found.hash), bool)
        again[1:] = (found.hash[1:] == found.hash[:-1]) & (found.doc[1:] == found.doc[:-1])
        key = words.mix(found.hash + found.doc.astype(np.uint64))
        first = np.zeros(len(key), bool)
        first[np.unique(key, return_index=True)[1]] = True
        letters = np.concatenate(([0], np.cumsum(words.IN_PLAIN_WORD[part.data])))
        bare = letters[found.end] == letters[found.start]
        out[part.first:part.first + n] = np.stack([
            np.log1p(count), of_word(length), of_word(length > 14), of_word(again),
            of_word(first) * np.log1p(count), of_byte(_SYMBOL), of_byte(_DIGIT),
            of_byte(_CAPITAL), of_word(bare), 1 - np.bincount(found.doc, length, n) / size], 1)
        out[part.first:part.first + n][count == 0] = 0
    return out


def _terms(x: np.ndarray, middle: np.ndarray, width: np.ndarray) -> np.ndarray:
    x = np.clip((x - middle) / width, -8, 8)
    return np.concatenate([x, x * x, np.ones((len(x), 1))], axis=1)


def train(x: np.ndarray, good: np.ndarray, rounds: int = 25) -> Classifier:
    """Logistic regression on the measures and their squares by Newton's method."""
    if not len(x):
        x, good = np.zeros((1, MEASURES)), np.ones(1)
    middle, width = x.mean(axis=0), x.std(axis=0) + 1e-6
    terms = _terms(x, middle, width)
    weights = np.zeros(terms.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(terms @ weights, -30, 30)))
        slope = terms.T @ (good - p) - 0.1 * weights
        bend = (terms * (p * (1 - p))[:, None]).T @ terms + 0.1 * np.eye(len(weights))
        weights = weights + np.linalg.solve(bend, slope)
    return Classifier(middle, width, weights)


def _measured(text: Column) -> Column:
    @F.arrow_udf("array<double>")
    def measure(column: pa.Array) -> pa.Array:
        return pa.array(list(measures(column)), pa.list_(pa.float64()))

    return measure(text)


def _evidence(text: Column, model: Classifier) -> Column:
    @F.arrow_udf("double")
    def evidence(column: pa.Array) -> pa.Array:
        return pa.array(_terms(measures(column), model.middle, model.width) @ model.weights)

    return evidence(text)


def _strength(groups: DataFrame, share: Column) -> Column:
    """How many labels the expected share is worth: the fewer, the more the groups' own shares
    differ beyond chance (by the method of moments)."""
    n, good = F.col("n"), F.col("good")
    chance = share * (1 - share)
    spread = F.sum(n * F.pow(good / n - share, 2) - chance) / F.greatest(
        F.sum(n) - F.sum(n * n) / F.sum(n), F.lit(1e-9))
    row = groups.agg(F.avg(chance).alias("c"), spread.alias("s")).first()
    return F.lit(min(max((row.c or 0.0) / max(row.s or 0.0, 1e-9), 1.0), 1e6))


def site_shares(labelled: DataFrame, site: tuple[str, str] = SITE) -> DataFrame:
    """For each host and section, the expected share of good documents and what it adds to a
    document's log odds against the whole corpus (``odds``)."""
    host, section = site
    counts = tables.stored(labelled.groupBy(host, section).agg(
        F.count("*").alias("n"), F.sum("good").alias("good")), "site-counts")
    total = counts.agg(F.sum("n"), F.sum("good")).first()
    overall = F.lit(((total[1] or 0) + 1) / ((total[0] or 0) + 2))
    hosts = counts.groupBy(host).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    weight = _strength(hosts, overall)
    hosts = hosts.select(F.col(host).alias("_host"), (
        (F.col("good") + weight * overall) / (F.col("n") + weight)).alias("expected"))
    joined = counts.join(hosts, F.col(host).eqNullSafe(F.col("_host"))).drop("_host")
    weight = _strength(joined, F.col("expected"))
    share = (F.col("good") + weight * F.col("expected")) / (F.col("n") + weight)
    return joined.select(host, section, share.alias("share"), (
        F.log(share / (1 - share)) - F.log(overall / (1 - overall))).alias("odds"))


def with_quality(docs: DataFrame, labels: DataFrame, site: tuple[str, str] = SITE) -> DataFrame:
    """``docs`` with ``quality_score``, the chance of being good, from 0 to 1.

    ``labels`` (``doc_id``, ``quality`` 0 or 1) teaches the classifier, on at most
    ``SAMPLE_ROWS`` documents chosen by a hash of their ids, and gives the shares of all
    sites.  Sites without labels, NULL ones included, count as the corpus does.  All rows stay,
    repeated ones too, with all their columns but an earlier ``quality_score``; NULL and empty texts are judged like texts without words."""
    host, section = site
    known = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(
        F.min("quality").alias("good"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(
        _measured(F.col("text")).alias("x"), "good").toArrow()
    x = np.array(rows["x"].to_pylist(), float).reshape(-1, MEASURES)
    model = train(x, np.asarray(rows["good"], float))
    shares = tables.stored(site_shares(docs.select("doc_id", host, section).join(known, "doc_id"),
                                       site), "site-shares").select(
        F.col(host).alias("_host"), F.col(section).alias("_section"), F.col("odds").alias("_odds"))
    if shares.count() <= SENT_SITES:
        shares = F.broadcast(shares)
    odds = _evidence(docs["text"], model) + F.coalesce(shares["_odds"], F.lit(0.0))
    return docs.join(shares, docs[host].eqNullSafe(shares["_host"])
                     & docs[section].eqNullSafe(shares["_section"]), "left").select(
        *[docs[c] for c in docs.columns if c != "quality_score"],
        (1 / (1 + F.exp(-odds))).alias("quality_score"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Each document's chance of being good, and whether it is kept."""
    return with_quality(tables.read(spark, root, "documents"),
                        tables.read(spark, root, "labels")).select(
        "doc_id", "source", "lang", "quality_score",
        (F.col("quality_score") >= 0.5).alias("kept"))
