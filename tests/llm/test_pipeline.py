"""Each stage of the corpus pipeline on NULLs, repeated ids, an empty table and extra columns.

All texts, credentials and labels here are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from rollcall.llm import similar

COLUMNS = ("doc_id long, text string, lang string, source string, n_chars long, "
           "_odds string, place string, component_id long")
KEY = "AKIA" + "Q7" * 9


def prose(seed: int, n: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(["ka", "ro", "mi", "ten", "sol", "du"], k=rng.randint(1, 4)))
                    for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels that call texts of bars and symbols bad, and one benchmark item."""
    root = tmp_path_factory.mktemp("tables")
    labels = [(k, int(k < 60), 0) for k in range(0, 80)] + [(None, 1, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        str(root / "labels.parquet"))
    spark.createDataFrame([(1, prose(500, 20))], "item_id long, text string").write.parquet(
        str(root / "benchmark.parquet"))
    return str(root)


def documents(spark):
    row = lambda k, text, lang="en": (k, text, lang, None if k == 3 else "s", 1, "x", "y", 7)
    near = prose(1).split()
    near[50] = "other"
    rows = [row(k, prose(k)) for k in range(60)]
    rows += [row(k, "| # " * 30 + "%% <> 77 " * 20) for k in range(60, 80)]
    rows += [row(200, " ".join(near)), row(5, prose(5)), row(5, prose(201)), row(None, prose(202)),
             row(None, prose(203)), row(204, None, None), row(205, ""),
             row(206, prose(206) + " " + prose(500, 20) + " " + prose(207)),
             row(208, f"{prose(208)} aws_secret_access_key = {KEY}")]
    return spark.createDataFrame(rows, COLUMNS)


def test_stages(spark, folder):
    docs = documents(spark)
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, folder)
        assert result.columns == docs.columns
        assert stage(spark, docs.limit(0), folder).count() == 0
        kept[name] = result.collect()
    ids = {name: {r.doc_id for r in rows} for name, rows in kept.items()}
    assert not ids["quality"] & set(range(60, 80)) and set(range(60)) <= ids["quality"]
    assert 200 not in ids["near_copies"] and {1, 3, 5, 204, 205} <= ids["near_copies"]
    assert sum(r.doc_id is None for r in kept["near_copies"]) == 2
    assert ids["decontamination"] == {r.doc_id for r in docs.collect()} - {206}
    assert len(kept["secrets"]) == docs.count()
    assert not any(KEY in (r.text or "") for r in kept["secrets"])
    name, pack = corpus_pipeline.STAGES[-1]
    pieces = pack(spark, docs, folder).collect()
    assert name == "packing" and {r.doc_id for r in pieces} == {r.doc_id for r in docs.collect()}
    assert pack(spark, docs.limit(0), folder).count() == 0


def test_near_copies_of_texts_that_share_an_id_or_have_none(spark):
    def near(seed: int) -> str:
        parts = prose(seed).split()
        parts[60] = "other"
        return " ".join(parts)

    rows = [(1, prose(1)), (1, prose(2)), (3, near(1)), (4, near(2)), (None, prose(5)), (6, near(5))]
    got = similar.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    found = {r.doc_id: r.component_id for r in got.collect()}
    assert found == {1: 1, 3: 1, 4: 1, None: 6, 6: 6}
