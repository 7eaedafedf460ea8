"""WARC archives against the pages they were written from."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from rollcall.llm import warc

PAGES = "page_id long, url string, html string, value string"
HEAD = ("WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:{}>\r\n"
        "Content-Type: text/plain\r\nContent-Length: {}\r\n\r\n")


def forged(page_id: int, text: str) -> str:
    """A made-up record, to be hidden in a page."""
    return HEAD.format(page_id, len(text)) + text


def pages() -> list:
    rng = random.Random(2)
    plain = ["<p>" + "".join(rng.choices("abc é\r\n\U0001f600", k=rng.randint(90, 400))) + "</p>"
             for _ in range(60)]
    hidden = ["about WARC/1.1 and WARC/1.", "WARC/1.1\r\n\r\n", forged(900, "x" * 200),
              forged(901, "y") + "\r\n\r\n" + forged(902, "z" * 150) + "\r\n\r\n",
              "text " + forged(903, "short"), "WARC/1.1\r\nContent-Length: 99999999\r\n\r\n" * 3]
    texts = plain + hidden + [h + "x" * 120 for h in hidden] + [None, "", "", "\r\n\r\n", "small"]
    texts += ["small"] + rng.choices(plain + hidden, k=40) + ["copy " * 40] * 50
    order = rng.sample(range(1000), len(texts))
    return [(i, f"http://example.org/ü/{i}\r\nX: {i}" if i % 3 else None, t, "x")
            for i, t in zip(order, texts)]


@pytest.mark.parametrize("stretch", ["128m", "700b"])
def test_pages_come_back(spark, tmp_path, stretch):
    rows = pages()
    folder = str(tmp_path / "archive")
    warc.write(spark.createDataFrame(rows, PAGES).repartition(3), folder)
    expected = []
    for page_id, url, text, _ in rows:
        content = (text or "").encode()
        first = min(i for i, _, t, _ in rows if (t or "").encode() == content)
        again = len(content) >= 100 and first != page_id
        expected.append((page_id, url and url.replace("\r\n", "%0D%0A"),
                         "revisit" if again else "response", first if again else None,
                         len(content), sha256(content).hexdigest(), None if again else True))
    kept = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes",
                                           "spark.sql.files.openCostInBytes")}
    for name in kept:
        spark.conf.set(name, stretch)
    try:
        got = [tuple(r) for r in warc.read(spark, folder).collect()]
    finally:
        for name, value in kept.items():
            spark.conf.set(name, value)
    assert sorted(got) == sorted(expected)


def test_nulls_repeated_ids_and_an_empty_table(spark, tmp_path):
    text = "made up " * 20
    rows = [(5, "a", text, ""), (5, "a", text, ""), (None, None, text, ""), (7, "b", text, ""),
            (None, None, None, None)]
    table = spark.createDataFrame(rows, PAGES)
    warc.write(table, str(tmp_path / "a"))
    got = [(r.page_id, r.record_type, r.refers_to) for r in
           warc.read(spark, str(tmp_path / "a")).collect()]
    assert sorted(got, key=str) == sorted(
        [(5, "response", None)] * 2 + [(7, "revisit", 5), (None, "revisit", 5),
                                       (None, "response", None)], key=str)
    warc.write(table.limit(0), str(tmp_path / "b"))
    assert warc.read(spark, str(tmp_path / "b")).count() == 0


def test_a_damaged_file_is_read_up_to_the_damage(spark, tmp_path):
    folder = tmp_path / "c"
    folder.mkdir()
    whole = [forged(k, "text") + "\r\n\r\n" for k in range(6)]
    (folder / "part.warc").write_bytes("".join(whole[:3] + ["lost"] + whole[3:]).encode())
    got = warc.read(spark, str(folder)).collect()
    assert sorted(r.page_id for r in got) == [0, 1, 2]
    assert {r.payload_bytes for r in got} == {4}
