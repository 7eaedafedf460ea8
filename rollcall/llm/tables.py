"""Reading the corpus tables, and writing what a job needs more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.workspace import stored


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Only the id and the text of each document, under those names."""
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))


def held_out(doc_id: Column, parts: int) -> Column:
    """Whether a document belongs to the fixed part of ``1 / parts`` that nothing learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == 0, F.lit(False))
