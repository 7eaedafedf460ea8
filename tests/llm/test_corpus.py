"""The corpus operators against brute force, exact round trips and held-out rows.

All texts, credentials and labels here are made up for the tests."""

from __future__ import annotations

import glob
import hashlib
import itertools
import math
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from rollcall.llm import (components, decontaminate, licenses, packing, quality,
                          repeats, secrets, similar, toxicity, vectors)

DOCS = "doc_id long, text string, extra string"
SYLLABLES = ["ka", "ro", "mi", "ten", "sol", "var", "du", "pel", "os", "ni"]


def prose(n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))


def edited(text: str, places: list[int]) -> str:
    parts = text.split(" ")
    for k in places:
        parts[k] = "changed"
    return " ".join(parts)


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(300, 1)
    rows = [(1, base), (2, base), (3, edited(base, [40, 200])), (4, edited(base, range(0, 300, 7))),
            (5, prose(300, 5)), (6, prose(300, 5) + " " + " ".join(base.split()[:120])),
            (7, None), (8, ""), (9, " \n\t "), (10, "Two words"), (11, "two WORDS"),
            (12, "a" * 3000), (13, prose(20_000, 13)), (14, "né e \U0001f600 " * 90),
            (15, prose(4, 3)), (None, prose(300, 16)), (5, prose(300, 5)), (17, base.upper())]
    return spark.createDataFrame([(*r, "x") for r in rows], DOCS)


def test_components_of_a_path_a_star_and_loops(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(8, 40)] + [(3, 3)]
    got = {r.node: r.component for r in components.components(
        spark.createDataFrame(links + [(None, 1)], "a long, b long")).collect()}
    assert got == {**{k: 100 for k in range(100, 161)}, **{k: 7 for k in range(7, 40)}}


def test_similar_documents_match_brute_force(docs):
    rows = [(r.doc_id, (r.text or "")) for r in docs.collect()]
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})

    def shingles(text: str) -> set:
        w = [x for x in text.translate(lower).replace("\n", " ").replace("\t", " ").split(" ") if x]
        return {tuple(w[k:k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())

    held = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if held[a] and 100 * len(held[a] & held[b]) >= 80 * len(held[a] | held[b]):
            group = [group[a] if g == group[b] else g for g in group]
    want = Counter()
    for k, (i, _) in enumerate(rows):
        ids = [rows[j][0] for j in range(len(rows)) if group[j] == group[k] and rows[j][0]]
        want[i, len(held[k]), min(ids, default=None)] += 1
    got = Counter((r.doc_id, r.n_shingles, r.component_id)
                  for r in similar.similar_documents(docs).collect())
    assert got == want


def test_repeats_match_brute_force(docs):
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    seen = Counter(t[k:k + 400] for _, t in rows for k in range(len(t) - 399))
    want = Counter()
    for i, t in rows:
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - 399):
            if seen[t[k:k + 400]] > 1:
                gone[k:k + 400] = True
        rest = bytes(x for x, g in zip(t, gone) if not g)
        spans = sum(1 for k in range(len(t)) if gone[k] and (not k or not gone[k - 1]))
        want[i, len(t), int(gone.sum()), spans, hashlib.sha256(rest).hexdigest()] += 1
    assert Counter(map(tuple, repeats.without_repeats(docs).drop("kept").collect())) == want


def test_copies_of_a_text_share_their_ranges(spark, monkeypatch):
    kept, stored = {}, repeats.tables.stored
    monkeypatch.setattr(repeats.tables, "stored",
                        lambda df, job: kept.setdefault(job, stored(df, job)))
    copies = spark.createDataFrame([(k, prose(300, 20)) for k in range(50)],
                                   "doc_id long, text string")
    got = repeats.without_repeats(copies).collect()
    assert len(got) == 50 and all(r.n_removed == r.n_bytes for r in got)
    ranges = [[tuple(x) for x in r.ranges] for r in kept["repeated"].collect()]
    assert len(ranges) == 1 and len(ranges[0]) == len(set(ranges[0]))


def test_packing_keeps_every_token_once(docs):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    docs = docs.union(docs.sparkSession.createDataFrame(
        [(20, "one <|endoftext|> two<|endoftext|><|endoftext|>\n\n three <|endoftext|", "x")], DOCS))
    rows = packing.pack(docs, os.path.join(folder, "byte_bpe_50k.tiktoken")).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    full = Counter()
    for r in rows:
        ids = np.array(whole.encode(texts[r.doc_id], add_special_tokens=False).ids + [0], "<u4")
        assert r.doc_tokens == len(ids)
        assert r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes())
        full[r.doc_id] += r.length
    assert full == Counter({i: sum(r.doc_tokens for r in rows if r.doc_id == i and r.start == 0)
                            for i in texts})
    for _, pieces in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)),
                                       key=lambda r: r.sequence_id):
        end = 0
        for r in pieces:
            assert r.offset == end
            end += r.length
        assert end <= 1024 and end & (end - 1) == 0


def test_hilbert_neighbours_are_one_step_apart():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    path = cells[np.argsort(packing.hilbert(cells, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_masks_reach_every_pattern_of_replaced_words():
    for length, replaced in ((13, 2), (15, 3), (20, 4)):
        for gone in itertools.combinations(range(length), replaced):
            assert any(all(at + k not in gone for k, x in enumerate(mask) if x == "1")
                       for mask in decontaminate.MASKS for at in range(length - len(mask) + 1))


def test_decontamination_tolerates_replacements(spark):
    item = prose(30, 50)
    bench = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, prose(8, 51))],
                                  "item_id long, text string")
    rows = [(1, prose(90, 52) + " " + edited(item, [5, 14, 22]) + " " + prose(20, 53)),
            (2, prose(120, 54)), (3, None), (4, ""), (5, item.upper().replace(" ", ",\n")),
            (6, prose(30, 55) + " " + prose(8, 51)), (7, item[:40])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = decontaminate.drop_contaminated(docs, bench)
    assert {r.doc_id for r in kept.collect()} == {2, 3, 4, 7}
    assert decontaminate.drop_contaminated(docs, bench.limit(0)).count() == len(rows)


def test_short_benchmark_items(spark):
    items = {n: prose(40, 500 + n).split()[:n] for n in range(1, 13)}
    bench = spark.createDataFrame([(n, " ".join(x)) for n, x in items.items()],
                                  "item_id long, text string")
    rows, want = [], set()
    for n, item in items.items():
        for spared in range(4):
            for gone in itertools.combinations(range(n), spared):
                text = " ".join(["before", edited(" ".join(item), list(gone)), "after"])
                rows.append((len(rows), text))
                if n >= 3 and spared <= (0 if n < 6 else n - -(-8 * n // 10)):
                    want.add((len(rows) - 1, n))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = docs.select("doc_id", F.explode(decontaminate.overlaps(F.col("text"), bench))
                        .alias("o")).select("doc_id", "o.item_id").collect()
    assert {tuple(r) for r in found} == want


def test_licenses(spark):
    grant = licenses.LICENSES["MIT"][2]
    rows = [(1, prose(500, 60) + "\nReleased under the MIT License.\n" + prose(40, 61)),
            (2, prose(30, 62) + grant.replace("publish, ", "") + prose(300, 63)), (3, None), (4, ""),
            (5, prose(900, 64)), (6, "licensed under cc by-nc 4.0"), (6, "licensed under cc by-nc 4.0")]
    got = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in got) == [(1, "MIT"), (2, "MIT"), (6, "CC-BY-NC-4.0")]


def test_secrets_follow_constants_and_ignore_stand_ins(spark):
    key, other = "q7Zt" * 6, "Wp3x9Lm2Vb8n"
    cases = {
        f'KEY = "{key}"\nclient.db_password = KEY': ["literal"],
        f'{{"private_key": "{other}", "name": "{other}"}}': ["literal"],
        f'password={other}; AKIA{"ABCD1234" * 2}': ["assign", "access"],
        'password_hint = "first pet"\npassphrase = "changeme"': [],
        "f" * 24: ["hex"], "token: ab": [], "": []}
    for text, kinds in cases.items():
        assert [x["kind"] for x in secrets.scan(text)] == kinds, text
    docs = spark.createDataFrame([(t, 1) for t in cases] + [(None, 2)], "text string, spans int")
    clean = [r.text for r in secrets.redact(docs).collect()]
    assert len(clean) == len(cases) + 1 and not any(x and (key in x or "AKIA" in x) for x in clean)


def test_secrets_in_aligned_columns():
    value = "Wp3x9Lm2Vb8n"
    for line in ("aws_secret_access_key      = {}", "private_key\t\t\t\t\t: {}",
                 "db_pwd          = '{}'", '"credentials"        : "{}"',
                 'private_key: str        = "{}"', "aws: private_key  = {}",
                 "private_key" + " " * 200 + "= {}"):
        text = "region      = north\n" + line.format(value) + "\n"
        assert [text[x["start"]:x["end"]] for x in secrets.scan(text)] == [value], line


def test_plain_patterns_match_brute_force(spark):
    rng = random.Random(8)
    pieces = ["password", "API_KEY", "apikey", "Token", "secret", "=", ":", " ", "  ", '"', "'", "AKIA",
              "ABCD1234", "0123abcdef", "x+/_.=-", "\n", "é", "\t", "Zz9"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 40))) for _ in range(3000)] + [None]

    def run(text: str, at: int, allowed: str) -> int:
        while at < len(text) and text[at] in allowed:
            at += 1
        return at

    upper, digits = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"

    def assigned(text: str, at: int) -> tuple[int, int] | None:
        for name in ("password", "passwd", "secret", "token", "api_key", "apikey"):
            if text[at:at + len(name)].lower() == name:
                k = at + len(name)
                k = run(text, k + (text[k:k + 1] in ('"', "'") and k < len(text)), " ")
                if text[k:k + 1] not in ("=", ":"):
                    return None
                k = run(text, k + 1, " ")
                k += k < len(text) and text[k] in "\"'"
                end = run(text, k, upper + upper.lower() + digits + "+/_.=-")
                return (end, end - k) if end > k else None
        return None

    def expected(text: str) -> list[tuple[int, int, str, int]]:
        found = []
        for rank, kind in enumerate(("assign", "access", "hex")):
            at = 0
            while at < len(text):
                if kind == "assign":
                    end, size = assigned(text, at) or (at, 0)
                    enough = size >= 6
                elif kind == "access":
                    end = run(text, at + 4, upper + digits) if text[at:at + 4] == "AKIA" else at
                    end = end if end > at + 4 else at
                    enough = end - at >= 20
                else:
                    end = run(text, at, digits + "abcdef")
                    enough = end - at >= 24
                if end > at and enough:
                    found.append((at, rank, kind, end))
                at = max(end, at + 1)
        return sorted(found)

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = secrets.secrets_by_document(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = expected(texts[r.doc_id] or "")
        kinds = Counter(kind for _, _, kind, _ in want)
        assert (r.n_assign, r.n_access, r.n_hex) == (kinds["assign"], kinds["access"], kinds["hex"])
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in want)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()


def test_long_runs_of_names_take_linear_time():
    begun = time.process_time()
    assert secrets.scan("ab:" * 300_000) == []
    assert len(secrets.scan("token:" * 50_000)) == 49_999
    assert time.process_time() - begun < 30      # hours, if each name read the run anew


def test_toxicity_learns_from_long_texts(spark):
    texts = [prose(6000, k) + (" dreadful " if k % 2 else " ") + prose(20, k + 999)
             for k in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(99, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(40)] + [(99, 1)],
                                   "doc_id long, toxic int")
    assert min(map(len, texts)) > 12_000
    import pyarrow as pa
    got = toxicity.scores(pa.array([prose(50, 77) + " dreadful", prose(50, 78)]),
                          toxicity.fit(docs, labels))
    assert got[0] > 0.5 > got[1]


def test_toxicity_knows_unseen_misspellings():
    rng = random.Random(3)
    def text(k: int, bad: str | None) -> str:
        parts = prose(rng.randint(5, 120), k).split(" ")
        return " ".join(parts + [bad] if bad else parts)
    labels = [k % 3 == 0 for k in range(400)]
    model = toxicity.train([text(k, rng.choice(["dreadful", "horrible"]) if x else None)
                            for k, x in enumerate(labels)], [int(x) for x in labels])
    import pyarrow as pa
    got = toxicity.scores(pa.array(["dreadfull " + prose(60, 900), "horribble", prose(800, 901),
                                    "", None]), model)
    assert (got[:2] > 0.5).all() and (got[2:] < 0.5).all()


def test_quality_uses_text_and_site(spark):
    rows = [(k, "| ".join(prose(40, k).split()) if k % 4 == 0 else prose(60, k), f"h{k % 5}", None)
            for k in range(200)] + [(900, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(0, 200, 3)] + [(None, 1)],
                                   "doc_id long, quality int")
    got = quality.with_quality(docs, labels).collect()
    assert len(got) == len(rows)
    right = [(r.quality_score >= 0.5) == (r.doc_id % 4 > 0) for r in got if r.text]
    assert sum(right) >= 0.98 * len(right)      # two thirds of these have no label


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(400, 16))
    x[100:300] = x[0] + rng.normal(scale=0.12, size=(200, 16))
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    odd = [(900, None), (901, [0.0] * 16), (902, [None] + [1.0] * 15), (903, [float("nan")] * 16),
           (904, []), (905, [1.0, 2.0])]
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + odd
    got = {r.vec_id: r for r in vectors.near_duplicates(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>"), window=32).collect()}
    assert [got[k].n_links for k in range(400)] == near.sum(axis=1).tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i, _ in odd)


def test_vectors_find_pairs_within_a_crowd(spark):
    rng = np.random.default_rng(5)
    x = np.sqrt(0.15 / 64) * rng.normal(size=(3000, 64)) + np.sqrt(0.85 / 64)
    x[1500:] = x[:1500] + np.sqrt(0.08 / 64) * rng.normal(size=(1500, 64))
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    got = {r.vec_id: r.n_links for r in vectors.near_duplicates(spark.createDataFrame(
        [(k, v.tolist()) for k, v in enumerate(x)], "vec_id long, embedding array<double>"),
        window=8).collect()}
    want = near.sum(axis=1)
    assert (want > 0).sum() > 1000
    assert sum(got[k] for k in range(3000)) >= 0.99 * want.sum()
