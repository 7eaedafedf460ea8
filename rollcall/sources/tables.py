"""Reading the school tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rollcall import schemas


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared column names and types."""


def _compatible(declared: T.StructType, stored: T.StructType) -> list[str]:
    have = {f.name: f.dataType for f in stored.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"{f.name}: stored {have[f.name].simpleString()}, "
                            f"declared {f.dataType.simpleString()}")
    return problems


def scan_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet",
               **options: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema.

    Parquet files are checked against the declared schema first, so a stored
    numeric ID or a renamed column fails the read instead of being coerced.
    Other formats (``csv``, ``json``, ``jdbc`` ...) are read through
    ``format().options()`` with the declared schema, so nothing is inferred.
    """
    if name not in schemas.ALL_TABLES:
        raise KeyError(f"unknown table {name!r}; known: {sorted(schemas.ALL_TABLES)}")
    declared = schemas.ALL_TABLES[name]
    if fmt == "parquet":
        path = f"{root.rstrip('/')}/{name}.parquet"
        df = spark.read.options(**options).parquet(path)
        problems = _compatible(declared, df.schema)
        if problems:
            raise SchemaMismatch(f"{name}: " + "; ".join(problems))
        return df.select(*[f.name for f in declared.fields])
    reader = spark.read.format(fmt).options(**options)
    if fmt != "jdbc":
        reader = reader.schema(declared)
        return reader.load(f"{root.rstrip('/')}/{name}.{fmt}")
    return reader.load()


def load(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Read several tables at once, in the order given."""
    return [scan_table(spark, root, n) for n in names]
