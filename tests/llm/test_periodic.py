"""Periodic runs against a search that tries every period at every place."""

from __future__ import annotations

import random
from hashlib import sha256

from pyspark.sql import functions as F

from rollcall.llm import periodic


def every_run(words: list, least: int) -> list[tuple[int, int, int]]:
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            first = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            length = i - first + q
            if i > first and length >= max(least, 2 * q):
                found.setdefault((first, length), q)
            i += i == first
    return sorted(((*at, q) for at, q in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_of_short_sequences():
    rng = random.Random(3)
    for _ in range(3000):
        kinds = rng.randint(1, 4)
        symbols = rng.choices(range(1, kinds + 1), k=rng.randint(1, 40))
        symbols += (symbols[-rng.randint(1, 6):] * 4)[:rng.randint(0, 20)]
        least = rng.choice([1, 2, 5, 12])
        assert periodic.runs(symbols, least) == every_run(symbols, least)


def texts() -> list:
    """Made-up texts: plain ones, ones with repeated phrases nearby, far apart or in a row."""
    rng = random.Random(8)
    names = [f"w{k}" for k in range(400)] + ["naïve", "A", "a", "\U0001f600"]
    out = [None, "", " \t\n", "one", "a A " * 20, "same " * 50, "x y " * 9]
    for _ in range(150):
        parts = rng.choices(names, k=rng.randint(0, 300))
        for _ in range(rng.randint(0, 4)):
            at, size = rng.randint(0, len(parts)), rng.randint(1, 30)
            phrase = parts[at:at + size]
            parts[at:at] = (phrase * rng.randint(1, 9))[:rng.randint(0, 120)]
            if rng.random() < 0.5:
                parts += phrase
        out.append(rng.choice([" ", "\n", " \t "]).join(parts))
    out.append(" ".join(rng.choices(names[:3], k=5000)))
    return out


def test_documents(spark):
    rows = [(k // 2 if k % 9 else None, t, "x") for k, t in enumerate(texts() * 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").coalesce(3)
    expected = []
    for doc_id, text, _ in rows:
        parts = [w.decode() for w in (text or "").encode().split()]
        found = every_run(parts, 12)
        repeated = {i for start, length, q in found for i in range(start + q, start + length)}
        kept = " ".join(w for i, w in enumerate(parts) if i not in repeated)
        best = min(found, key=lambda r: (-r[1], r[0], r[2]), default=None)
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in found)
        expected.append((doc_id, len(found), *(best or [None] * 3),
                         best and best[1] * 1000 // best[2], sha256(lines.encode()).hexdigest(),
                         sha256(kept.encode()).hexdigest()))
    got = [tuple(r) for r in periodic.run_summary(docs).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert sum(r[1] for r in expected) > 200


def test_empty_table_and_other_lengths(spark):
    docs = spark.createDataFrame([(1, "a b a b a b c")], "doc_id long, text string")
    found = periodic.periodic_runs(docs, least=4).first()
    assert [tuple(r) for r in found.runs] == [(0, 6, 2)] and found.collapsed == "a b c"
    assert periodic.periodic_runs(docs.where(F.lit(False))).count() == 0
