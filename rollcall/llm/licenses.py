"""Licence wordings inside documents, found with MinHash and DataFrame functions alone.

Text is cut into overlapping windows of about a template's length.  A window and a
template that share most of their five-word shingles agree on the minimum of at least
one of many hash functions (a band of one row each), which retrieves the template; the
share of the template's shingles in the window then decides.

A template of n shingles is sought in windows of 2c shingles, where c is the power of two
with c/2 < n <= c, taken every c shingles, so one window holds the whole passage.  With
80% of the template there the two sets have a Jaccard similarity of at least 0.19, and 48
bands of one row miss such a pair with a chance below 1 in 20,000.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm import tables
from rollcall.llm.license_texts import LICENSES

SHINGLE = 5
BANDS = 48
MIN_CONTAINED = 0.8
NOT_WORD = "[^a-z0-9\\x{80}-\\x{10ffff}]+"


def _once(array: Column) -> Column:
    """The same value as a generated row.  The optimizer copies a plain expression into each
    later filter and lambda that uses it, where it would be computed for every element."""
    return F.explode(F.array(array))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), NOT_WORD), "")


def _shingles(words: str) -> Column:
    """Hashes of every run of five words, in order; none for a shorter text."""
    at = lambda i: F.element_at(words, i)
    return F.when(F.size(words) < SHINGLE, F.array().cast("array<long>")).otherwise(
        F.transform(F.sequence(F.lit(1), F.greatest(F.size(words) - SHINGLE + 1, F.lit(1))),
                    lambda i: F.xxhash64(*[at(i + k) for k in range(SHINGLE)])))


def _hash(band: int) -> Callable[[Column], Column]:
    return lambda shingle: F.xxhash64(shingle, F.lit(band))


def _with_hash(band: int) -> Callable[[Column], Column]:
    return lambda shingle: F.struct(_hash(band)(shingle).alias("h"), shingle.alias("s"))


def _minima(shingles: Column) -> Column:
    """The least value of each band's hash function over a set of shingles."""
    return F.array(*[F.array_min(F.transform(shingles, _hash(b))) for b in range(BANDS)])


def _templates(spark: SparkSession, licenses: Mapping[str, Sequence[str]]) -> DataFrame:
    rows = [(name, k, text) for name, texts in licenses.items() for k, text in enumerate(texts)]
    held = (spark.createDataFrame(rows, "license string, wording int, text string")
            .withColumn("words", _words(F.col("text")))
            .select("license", "wording", F.array_distinct(_shingles("words")).alias("wanted"))
            .where(F.size("wanted") > 0))
    # Collected once, so that the shingles are constants in every later expression.
    rows = [(*r, 1 << (len(r.wanted) - 1).bit_length()) for r in held.collect()]
    return spark.createDataFrame(
        rows, "license string, wording int, wanted array<long>, span int")


def find_licenses(docs: DataFrame, licenses: Mapping[str, Sequence[str]] = LICENSES) -> DataFrame:
    """One row for each document (columns ``doc_id`` and ``text``) and licence whose wording
    it holds: the wording with the largest contained share, that share, and the word at which
    its window begins.

    At least 80% of a wording's five-word shingles must lie in one window.  NULL, empty and
    shorter texts hold none; rows that repeat a ``doc_id`` count as one document.  The
    wordings are a fixed small table, which every task gets."""
    templates = _templates(docs.sparkSession, licenses)
    spans = [r.span for r in templates.select("span").distinct().orderBy("span").collect()]
    if not spans:
        return docs.select("doc_id", F.lit("").alias("license"), F.lit(0).alias("wording"),
                           F.lit(0.0).alias("contained"), F.lit(0).alias("start")).limit(0)
    # Only a window with the shingle that gives a template its minimum can share that minimum.
    least = templates.select(F.explode(F.array(*[
        F.array_min(F.transform("wanted", _with_hash(b))) for b in range(BANDS)])).alias("m"))
    telling = F.lit(sorted({r.s for r in least.select("m.s").collect()}))
    bands = docs.sparkSession.createDataFrame(
        templates.select("*", F.posexplode(_minima(F.col("wanted"))).alias("band", "least"))
        .collect(), "license string, wording int, wanted array<long>, span int, band int, least long")
    spans = F.array(*[F.lit(x) for x in spans])
    windows = (
        docs.select("doc_id", _once(_words(F.col("text"))).alias("words"))
        .select("doc_id", _once(_shingles("words")).alias("shingles"))
        .where(F.arrays_overlap("shingles", telling))
        .select("doc_id", "shingles", F.explode(spans).alias("span"))
        .select("*", F.explode(F.sequence(F.lit(0), F.size("shingles") - 1, F.col("span")))
                .alias("start"))
        .select("doc_id", "span", "start",
                _once(F.slice("shingles", F.col("start") + 1, F.col("span") * 2)).alias("window"))
        .where(F.arrays_overlap("window", telling)))
    pairs = (windows.select("*", F.posexplode(_minima(F.col("window"))).alias("band", "least"))
             .join(F.broadcast(bands), ["span", "band", "least"]))
    contained = F.size(F.array_intersect("wanted", "window")) / F.size("wanted")
    found = pairs.select("doc_id", "license", "wording", "start", contained.alias("contained"))
    best = F.max_by(F.struct("wording", "contained", "start"),
                    F.struct("contained", -F.col("start"), -F.col("wording")))
    return (found.where(F.col("contained") >= MIN_CONTAINED).groupBy("doc_id", "license")
            .agg(best.alias("best")).select("doc_id", "license", "best.*"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licences stated anywhere in each document."""
    return find_licenses(tables.texts(tables.read(spark, root, "documents")))
