"""The manifest's roots and proofs against a tree built in one piece."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from rollcall.llm import manifest

ROWS = "doc_id long, source string, lang string, n_chars long, text string, root string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def record(row) -> str:
    values = [None if row[c] is None else str(row[c]) for c in manifest.DOCUMENT]
    return digest(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def root_and_siblings(leaves: list[str], fanout: int) -> tuple[str, list[list[str]]]:
    """The root, and for each leaf its siblings from the bottom up."""
    siblings = [[] for _ in leaves]
    spans, nodes = [[k] for k in range(len(leaves))], list(leaves)
    while len(nodes) > 1:
        above, wider = [], []
        for k in range(0, len(nodes), fanout):
            run = nodes[k:k + fanout]
            for j, span in enumerate(spans[k:k + fanout]):
                for leaf in span:
                    siblings[leaf] += run[:j] + run[j + 1:]
            above.append(digest(*run))
            wider.append([leaf for span in spans[k:k + fanout] for leaf in span])
        nodes, spans = above, wider
    return nodes[0], siblings


def table(spark, counts: dict):
    rows = [(k * 7919 % 10007, "s", lang, None if k % 5 == 0 else k, f"täxt {k}", "x")
            for lang, n in counts.items() for k in range(n)]
    return spark.createDataFrame(rows, ROWS)


@pytest.mark.parametrize("fanout, block", [(2, 4), (2, 1), (3, 10), (2, 4096)])
def test_manifest_equals_one_tree(spark, fanout, block):
    docs = table(spark, {"en": 83, "fr": 1, None: 13, "de": 16, "ée": 5})
    docs = docs.union(docs.where("doc_id % 10 = 3")).union(
        spark.createDataFrame([(None, None, "en", None, None, None)] * 3, ROWS))
    groups = {}
    for r in docs.collect():
        groups.setdefault(r.lang, []).append((r.doc_id is not None, r.doc_id or 0, record(r)))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: root_and_siblings([x[2] for x in sorted(groups[g])], fanout) for g in order}
    root, tops = root_and_siblings([trees[g][0] for g in order], fanout)
    expected = sorted(
        (x[2], trees[g][0], root, digest(*own, *tops[order.index(g)]))
        for g in order for x, own in zip(sorted(groups[g]), trees[g][1]))

    got = manifest.manifest(docs, manifest.record_digest(*manifest.DOCUMENT), "lang", "doc_id",
                            fanout, block)
    assert got.columns == ["doc_id", "source", "lang", "n_chars", "text", "leaf", "subroot",
                           "root", "proof"]
    rows = got.select("leaf", "subroot", "root",
                      manifest.sibling_digest(F.col("proof")).alias("p"),
                      manifest.folded(F.col("leaf"), F.col("proof")).alias("back")).collect()
    assert sorted(tuple(r)[:4] for r in rows) == expected
    assert {r.back for r in rows} == {root}


def test_changed_rows_are_found(spark):
    docs = table(spark, {"en": 40, "fr": 9})
    changed = manifest.record_digest("doc_id", "source", "lang", "n_chars", F.lit("other"))
    got = manifest.checked_documents(docs, F.when(F.col("doc_id") % 3 == 0, changed))
    assert {(r.doc_id % 3 == 0, r.verified) for r in got.collect()} == {(True, False), (False, True)}


def test_empty_table(spark):
    assert manifest.checked_documents(spark.createDataFrame([], ROWS)).count() == 0
