"""Secrets in source code, configuration and prose, found by reading assignments.

Three plain patterns find values behind telling words, cloud access keys and long
hexadecimal strings.  Beside them a small lexer reads ``name = literal`` pairs in
the syntax of common languages and configuration files, follows constants that are
assigned to further names, and scores each literal by the most sensitive name that
it reaches.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm import tables

KINDS = ("assign", "access", "hex", "literal")
MIN_SCORE = 0.5
NAME_REACH = 120        # characters before an operator in which its name is looked for

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"""([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")

# How sensitive a part of a name is, and parts that say the value is something else.
SENSITIVE = {"password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0,
             "token": 0.9, "apikey": 1.0, "credential": 0.9, "credentials": 0.9, "auth": 0.7,
             "bearer": 0.8, "pass": 0.8, "signature": 0.6, "salt": 0.6, "dsn": 0.6}
KEY_OF = {"api", "private", "access", "secret", "encryption", "signing", "master", "account"}
HARMLESS = {"id", "name", "path", "file", "url", "uri", "length", "size", "count", "type", "field",
            "hint", "label", "prompt", "policy", "expiry", "ttl", "public", "column", "regex"}
PLACEHOLDER = re.compile(r"x+|\*+|\.+|none|null|nil|true|false|undefined|test|changeme|"
                         r"password|secret|token|todo", re.IGNORECASE)
STAND_IN = re.compile(r"(?=(example|placeholder|your|<|\$\{|\{\{|%\())", re.IGNORECASE)

_OPERATOR = re.compile(r"(?<![=!<>:+*/-])(?::=|=>|=|:)(?![=:/])")
# What stands before an operator, read backwards from it: a name, or a name and its type.
_NAME = re.compile(r"""\s{0,3}(?:\]?["'`]|\])?([\w$.-]*[A-Za-z_$])""")
_TYPED = re.compile(r"\s?[\w<>\[\].]*[A-Za-z_]\s?:\s?([\w$]*[A-Za-z_$])")
_QUOTED = re.compile(r""""(?:\\.|[^"\\\n])*"|'(?:\\.|[^'\\\n])*'|`[^`\n]*`""")
_BARE = re.compile(r"""[^\s"'`,;(){}\[\]<>]+""")
_BLANK = re.compile(r"\s")
_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|\d+")


class Assignment(NamedTuple):
    """A name and the range of the literal assigned to it, without quotes."""

    name: str
    start: int
    end: int
    quoted: bool


def assignments(text: str) -> Iterator[Assignment]:
    """The ``name = value`` pairs of a text in order.

    A bare value reaches to the end of its run, further operators included, so values of
    one run overlap.  Each run is read once, however many values begin in it."""
    run_end = 0
    for at in _OPERATOR.finditer(text):
        end = at.start()
        while end and text[end - 1] in " \t":       # names in aligned columns
            end -= 1
        before = text[max(0, end - NAME_REACH):end][::-1]
        name, typed = _NAME.match(before), _TYPED.match(before) if at[0] == "=" else None
        if not name and not typed:
            continue
        names = [m[1][::-1] for m in (typed, name) if m]
        name = max(names, key=sensitivity)
        start = at.end()
        while start < len(text) and text[start] in " \t":
            start += 1
        if value := _QUOTED.match(text, start):
            yield Assignment(name, start + 1, value.end() - 1, True)
            continue
        if start >= run_end:
            value = _BARE.match(text, start)
            run_end = value.end() if value else start
        if start < run_end and text[run_end:run_end + 1] not in ("(", "["):
            yield Assignment(name, start, run_end, False)


@lru_cache(maxsize=10_000)
def sensitivity(name: str) -> float:
    """0 to 1: how likely a thing of this name is to be secret."""
    parts = [x.lower() for x in _WORD.findall(name)]
    score = max((SENSITIVE.get(x, 0.0) for x in parts), default=0.0)
    if any(a in KEY_OF and b in ("key", "keys") for a, b in zip(parts, parts[1:])):
        score = 1.0
    return score * (0.3 if parts and parts[-1] in HARMLESS else 1.0)


class Secrecy:
    """0 to 1 for a range of a text: how much a literal looks like a secret and not like a
    word or a stand-in."""

    def __init__(self, text: str):
        self.text = text
        self.stand_ins: list[tuple[int, int]] | None = None
        self.known: dict[tuple[int, int], float] = {}

    def __call__(self, start: int, end: int, quoted: bool) -> float:
        if (start, end) not in self.known:
            self.known[start, end] = self._measure(start, end, quoted)
        return self.known[start, end]

    def _measure(self, start: int, end: int, quoted: bool) -> float:
        if end - start < 6 or PLACEHOLDER.fullmatch(self.text, start, end):
            return 0.0
        if quoted and _BLANK.search(self.text, start, end):
            return 0.0
        if self.stand_ins is None:
            self.stand_ins = [m.span(1) for m in STAND_IN.finditer(self.text)]
        first = bisect_left(self.stand_ins, (start, 0))
        if first < len(self.stand_ins) and self.stand_ins[first][1] <= end:
            return 0.0
        # A longer range never holds fewer bits, so the first 24 settle the matter.
        bits, size = 0.0, 64
        while bits < 24:
            part = self.text[start:min(end, start + size)]
            bits = sum(n * math.log2(len(part) / n) for n in Counter(part).values())
            if start + size >= end:
                break
            size *= 8
        return min(1.0, bits / 24)


def literals(text: str) -> list[tuple[int, int, str, float]]:
    """Range, most sensitive target name and score of each suspect literal.

    A bare value that is the name of an earlier assignment stands for that literal,
    so ``A = "..."`` followed by ``password = A`` scores the literal as a password."""
    secrecy = Secrecy(text)
    known: dict[str, Assignment] = {}
    best: dict[tuple[int, int], tuple[float, str]] = {}
    for item in assignments(text):
        origin = item
        if not item.quoted and item.end - item.start <= NAME_REACH:
            origin = known.get(text[item.start:item.end], item)
        known[item.name] = origin
        score = sensitivity(item.name)
        if score >= MIN_SCORE:
            score *= secrecy(origin.start, origin.end, origin.quoted)
        if score >= MIN_SCORE:
            place = (origin.start, origin.end)
            best[place] = max(best.get(place, (0.0, "")), (score, item.name))
    return [(a, b, name, score) for (a, b), (score, name) in sorted(best.items())]


def scan(text: str) -> list[dict]:
    """Every secret of one text, by start and then in the order of ``KINDS``."""
    found = []
    if ":" in text or "=" in text:
        for m in ASSIGN.finditer(text):
            if len(m[2]) >= 6:
                found.append((m.start(), 0, m.end(), m[1], 1.0))
        begins, ends = [x[0] for x in found], [x[2] for x in found]
        for start, end, name, score in literals(text):
            before = bisect_right(begins, start) - 1
            if before < 0 or ends[before] < end:
                found.append((start, 3, end, name, score))
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), None, 1.0) for m in ACCESS.finditer(text)
                  if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), None, 1.0) for m in HEX.finditer(text)]
    return [{"kind": KINDS[k], "start": a, "end": b, "name": name, "score": score}
            for a, k, b, name, score in sorted(found, key=lambda x: x[:3])]


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                             ("name", pa.string()), ("score", pa.float64())]))


def spans(text: Column) -> Column:
    """The secrets of a text column: kind, start and end (code points, end exclusive),
    target name and score.  NULL and empty texts have none."""
    @F.arrow_udf("array<struct<kind:string,start:long,end:long,name:string,score:double>>")
    def find(column: pa.Array) -> pa.Array:
        return pa.array([scan(x.as_py() or "") for x in column], _SPANS)

    return find(text)


def redact(docs: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``.  All rows and columns
    stay; where secrets overlap, their union is replaced once."""
    @F.arrow_udf("string")
    def clean(column: pa.Array) -> pa.Array:
        out = []
        for x in column.to_pylist():
            done, parts = 0, []
            for s in scan(x or ""):
                if s["end"] > done:
                    if s["start"] >= done:
                        parts += [x[done:s["start"]], mark]
                    done = s["end"]
            out.append("".join([*parts, x[done:]]) if parts else x)
        return pa.array(out, pa.string())

    return docs.withColumn(text, clean(F.col(text)))


def _listed(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"],
                                                                 s["end"])), ",")


def secrets_by_document(docs: DataFrame) -> DataFrame:
    """Each row's secrets (``doc_id``, ``text``): counts by kind, all ranges, and a digest of
    the ranges that the plain patterns give."""
    found = docs.select("doc_id", spans(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    plain = F.filter("found", lambda s: s["kind"] != "literal")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
        count("hex").alias("n_hex"), F.sha2(_listed(plain), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"), count("literal").alias("n_literal"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """The secrets of all documents."""
    return secrets_by_document(tables.texts(tables.read(spark, root, "documents")))
