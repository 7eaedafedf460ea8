"""Web pages written to WARC archives, and read back from any place in them.

Writing: the text writer puts down one record a row.  Of pages with equal content, one is a
response with that content and the others are revisits that refer to it.

Reading: archives are split among tasks at the bytes that open a record.  A page may hold such
bytes too, even whole records, so each of these places is only a candidate: its header names
the length of its record and thereby its successor.  Records are the candidates on the chain
that begins at the start of a file.  Within a task's stretch a chain is followed as long as each
candidate leads to the next one; from there on, links between the breaks are doubled in length
until they span the file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.llm import tables
from rollcall.workspace import run_folder

#: Smaller pages are always stored in full.
LEAST_BYTES = 100
#: Copies of one page are spread over this many tasks while they are matched.
SPREAD = 16

_OPENS = "WARC/1."
_LINE = "\r\n"
_GAP = _LINE * 2
_ID = "urn:page:"


def _digest(content: Column) -> Column:
    return F.sha2(content.cast("binary"), 256)


def _line(name: str, value: Column) -> Column:
    """A header line, or nothing for NULL."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(_LINE)), F.lit(""))


def _marked(pages: DataFrame, page_id: str, url: str, content: str) -> DataFrame:
    """``page_id, url, content, digest`` and, for revisits, ``refers_to``."""
    body = F.coalesce(F.col(content).cast("binary"), F.lit(b"")).cast("string")
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"),
                        F.col(url).cast("string").alias("url"), body.alias("content"))
    rows = rows.withColumn("digest", _digest(F.col("content")))
    parts = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))
    copied = tables.stored(
        rows.where(F.octet_length("content") >= LEAST_BYTES).groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
        .select(F.col("digest").alias("of_digest"), "first_id", parts.alias("of_part")),
        "copied_pages")
    part = F.pmod(F.xxhash64("page_id", "url"), F.lit(SPREAD))
    first = F.col("first_id")
    return (rows.join(copied, (rows["digest"] == copied["of_digest"])
                      & (part == copied["of_part"]), "left")
            .select("page_id", "url", "content", "digest",
                    F.when(~F.col("page_id").eqNullSafe(first), first).alias("refers_to")))


def write(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url",
          content: str = "html") -> None:
    """Writes a record for each row of ``pages`` to WARC files in the new folder ``folder``.

    NULL content is empty.  Equal contents of at least ``LEAST_BYTES`` bytes are stored once,
    under the smallest page id; rows that repeat this id are stored in full as well.  A NULL
    page id comes after all others.  Line breaks in addresses are percent-encoded."""
    revisit = F.col("refers_to").isNotNull()
    kind = F.when(revisit, "revisit").otherwise("response")
    address = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    size = F.octet_length("content")
    answer = F.concat(F.lit(f"HTTP/1.1 200 OK{_LINE}Content-Type: text/html; charset=utf-8{_LINE}"
                            "Content-Length: "), size.cast("string"), F.lit(_GAP))
    stored = F.when(revisit, F.lit("")).otherwise(F.col("content"))
    name = lambda number: F.concat(F.lit(f"<{_ID}"), number.cast("string"), F.lit(">"))
    now = F.date_format(F.convert_timezone(None, F.lit("UTC"), F.localtimestamp()),
                        "yyyy-MM-dd'T'HH:mm:ss'Z'")
    profile = F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    header = F.concat(
        F.lit(f"{_OPENS}1{_LINE}"), _line("WARC-Type", kind),
        _line("WARC-Record-ID", F.coalesce(name(F.col("page_id")), F.lit(f"<{_ID}>"))),
        _line("WARC-Date", now), _line("WARC-Target-URI", address),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        _line("WARC-Refers-To", name(F.col("refers_to"))), _line("WARC-Profile", profile),
        _line("Content-Type", F.lit("application/http; msgtype=response")),
        _line("Content-Length", (F.octet_length("answer") + F.octet_length("stored"))
              .cast("string")), F.lit(_LINE))
    (_marked(pages, page_id, url, content)
     .select("*", answer.alias("answer"), stored.alias("stored"))
     .select(F.concat(header, "answer", "stored").alias("value"))
     .write.option("lineSep", _GAP).text(folder))


def _field(head: Column, name: str, form: str) -> Column:
    """The part in brackets of a header field's value, NULL if no field has that form."""
    found = F.regexp_extract(head, rf"(?i)\r\n{name}:[ \t]*{form}[ \t]*(?=\r\n|\z)", 1)
    return F.when(found != "", found)


def _bytes(text: Column, first: Column, count: Column) -> Column:
    return F.substring(text.cast("binary"), first + 1, count)


def _pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The files' texts between places that open a record, numbered within a task's stretch."""
    return (spark.read.option("lineSep", _OPENS).text(folder)
            .select("value", F.col("_metadata.file_path").alias("file"),
                    F.col("_metadata.file_block_start").alias("stretch"),
                    F.monotonically_increasing_id().alias("id"),
                    F.sha2(F.col("value").cast("binary"), 256).alias("piece")))


def _candidates(pieces: DataFrame) -> DataFrame:
    """Each piece's size, the length of the record that its header announces, the header's
    fields, and the digest of the content if the record ends with the piece."""
    head, value, gap = F.col("head"), F.col("value"), len(_GAP)
    size = (F.octet_length("value") + len(_OPENS)).cast("long")
    known = head.rlike(r"^\d\r\n") & value.contains(_GAP)
    is_http = _field(head, "Content-Type", r"(application/http)[^\r\n]*").isNotNull()
    answer = F.when(is_http, F.octet_length(F.substring_index(value, _GAP, 2)) + gap
                    - F.col("opens")).otherwise(0)
    block = F.when(known, _field(head, "Content-Length", r"(\d{1,18})").cast("long"))
    length = len(_OPENS) + F.col("opens") + F.col("block") + gap
    content = _bytes(value, F.col("opens") + F.col("answer"),
                     (F.col("block") - F.col("answer")).cast("int"))
    of_answer = F.concat(F.lit(_LINE), _bytes(value, F.col("opens"), F.col("answer") - gap)
                         .cast("string"))
    return (pieces.withColumn("head", F.substring_index("value", _GAP, 1))
            .withColumn("opens", F.octet_length("head") + gap)
            .withColumn("answer", answer).withColumn("block", block)
            .select("file", "stretch", "id", "piece", "opens", "answer", "block",
                    size.alias("size"), length.alias("length"),
                    _field(head, "WARC-Type", r"(\w+)").alias("record_type"),
                    _field(head, "WARC-Record-ID", rf"<{_ID}(-?\d+)>").cast("long")
                    .alias("page_id"),
                    _field(head, "WARC-Refers-To", rf"<{_ID}(-?\d+)>").cast("long")
                    .alias("refers_to"),
                    _field(head, "WARC-Target-URI", r"([^\r\n]*?)").alias("url"),
                    _field(head, "WARC-Payload-Digest", r"sha256:(\w+)").alias("named_digest"),
                    _field(of_answer, "Content-Length", r"(\d{1,18})").cast("long")
                    .alias("named_bytes"),
                    F.when(length == size, _digest(content)).alias("digest")))


def _placed(candidates: DataFrame) -> DataFrame:
    """Candidates with ``at``, where in its file each begins, and ``breaks``, where the chain
    from it first fails to lead to the next candidate of the same stretch."""
    stretch = Window.partitionBy("file", "stretch").orderBy("id")
    local = candidates.withColumn("at", F.coalesce(F.sum("size").over(
        stretch.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) - len(_OPENS))
    leads_on = (F.col("length") == F.col("size")) & F.lead("id").over(stretch).isNotNull()
    local = local.withColumn("end", F.when(F.coalesce(~leads_on, F.lit(True)), F.col("at")))
    local = local.withColumn("breaks", F.min("end").over(
        stretch.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    earlier = Window.partitionBy("file").orderBy("stretch").rowsBetween(
        Window.unboundedPreceding, -1)
    base = candidates.groupBy("file", "stretch").agg(F.sum("size").alias("size")).select(
        "file", "stretch", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("base"))
    return (local.join(base, ["file", "stretch"])
            .withColumn("at", F.col("at") + F.col("base"))
            .withColumn("breaks", F.col("breaks") + F.col("base"))
            .drop("base", "end", "stretch", "id"))


def _reached(placed: DataFrame) -> DataFrame:
    """``file, breaks, since``: on the way from a file's start, the chain that ends at
    ``breaks`` is entered at ``since``."""
    reached = placed.where("at = 0").select("file", "breaks", F.col("at").alias("since"))
    entered = placed.select("file", F.col("at").alias("since"), F.col("breaks").alias("to"))
    links = tables.stored(
        placed.where("at = breaks").select("file", F.col("at").alias("from"),
                                           (F.col("at") + F.col("length")).alias("since"))
        .join(entered, ["file", "since"]), "warc_links")
    while not links.isEmpty():
        onward = links.select("file", F.col("from").alias("breaks"), "to",
                              F.col("since").alias("next"))
        reached = tables.stored(reached.union(
            reached.join(onward, ["file", "breaks"]).select("file", "to", "next")), "warc_reached")
        links = tables.stored(
            links.select("file", "from", F.col("to").alias("breaks"))
            .join(onward, ["file", "breaks"])
            .select("file", "from", F.col("next").alias("since"), "to"), "warc_links")
    return reached


def _joined_digests(spark: SparkSession, folder: str, placed: DataFrame, records: DataFrame
                    ) -> DataFrame:
    """``file, at, joined``: digests of contents that themselves hold places which look like
    the start of a record, put together from their pieces."""
    starts = records.where("length <> size").select(
        "file", "at", F.struct("at", "length", "opens", "answer", "block").alias("record"))
    inner = placed.join(records, ["file", "at"], "left_anti").select(
        "file", "at", "piece").unionByName(
        placed.join(starts, ["file", "at"], "left_semi").select("file", "at", "piece"))
    last = Window.partitionBy("file").orderBy("at")
    inner = (inner.join(starts, ["file", "at"], "left")
             .withColumn("record", F.last("record", ignorenulls=True).over(last))
             .where("at < record.at + record.length"))
    texts = (_pieces(spark, folder).join(inner.select("piece").distinct(), "piece", "left_semi")
             .select("piece", "value").dropDuplicates(["piece"]))
    parts = F.sort_array(F.collect_list(F.struct("at", "value")))
    whole = F.array_join(F.transform(parts, lambda p: p["value"]), _OPENS)
    record = F.col("record")
    content = _bytes(F.col("whole"), record["opens"] + record["answer"],
                     (record["block"] - record["answer"]).cast("int"))
    return (inner.join(texts, "piece").groupBy("file", "record").agg(whole.alias("whole"))
            .select("file", record["at"].alias("at"), _digest(content).alias("joined")))


def read(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all WARC files in ``folder``: ``page_id, url, record_type, refers_to,
    payload_bytes, payload_digest, intact``.

    Size and digest are those of the page's full content.  For responses they are taken from
    the bytes read, and ``intact`` tells whether the header names the same digest.  Revisits
    hold no content, so theirs are the header's, and ``intact`` is NULL.  A file is read up to
    the first record whose length doesn't lead to another one; files without records give no
    rows."""
    placed = tables.stored(_placed(tables.stored(_candidates(_pieces(spark, folder)),
                                                 "warc_candidates")), "warc_placed")
    records = tables.stored(placed.join(_reached(placed), ["file", "breaks"])
                            .where("at >= since and length is not null"), "warc_records")
    if not records.where("length <> size").isEmpty():
        joined = _joined_digests(spark, folder, placed, records)
        records = records.join(joined, ["file", "at"], "left").withColumn(
            "digest", F.coalesce("digest", "joined"))
    revisit = F.col("record_type") == "revisit"
    return records.select(
        "page_id", "url", "record_type", "refers_to",
        F.when(revisit, F.col("named_bytes")).otherwise(F.col("block") - F.col("answer"))
        .alias("payload_bytes"),
        F.when(revisit, F.col("named_digest")).otherwise(F.col("digest")).alias("payload_digest"),
        F.when(~revisit, F.col("named_digest") == F.col("digest")).alias("intact"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """The stored pages, written to archives and read back from them."""
    folder = run_folder(spark, "warc")
    write(tables.read(spark, root, "pages"), folder)
    return read(spark, folder).select("page_id", "payload_bytes", "payload_digest",
                                      "record_type", "refers_to")
