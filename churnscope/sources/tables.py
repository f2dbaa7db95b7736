"""Loading the raw tables with declared schemas, and describing them.

A table is located as ``<root>/<name>.<format>`` (a file or a folder of part
files), or as a catalog table when ``fmt`` is ``"table"``.  Loading checks
that every declared column is present before any job is planned, and
projects the columns to their declared types, so downstream operators can
rely on names and types.  Reads stay lazy: only the file footers are touched
here, and Catalyst pushes later filters and projections into the scan.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from churnscope.sources.schemas import TABLE_SCHEMAS


class MissingColumnsError(ValueError):
    """A source lacks columns that its declared schema requires."""


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def conform(df: DataFrame, schema: StructType, name: str = "table") -> DataFrame:
    """Check that ``df`` has every column of ``schema`` and project to it.

    Casts are no-ops when the stored type already matches, so they cost
    nothing and do not block filter pushdown.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnsError(f"{name} lacks required columns: {', '.join(missing)}")
    return df.select(
        [
            (F.col(f.name) if df.schema[f.name].dataType == f.dataType else F.col(f.name).try_cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def load_table(
    spark: SparkSession,
    root: str,
    name: str,
    fmt: str = "parquet",
    schema: StructType | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Open one table lazily, validated against its declared schema."""
    schema = schema if schema is not None else TABLE_SCHEMAS.get(name)
    if fmt == "table":
        df = spark.table(name)
    else:
        reader = spark.read.format(fmt).options(**(options or {}))
        # Text formats are read by column name, as text, and then cast to the declared types.
        if fmt == "csv":
            reader = reader.option("header", "true")
        elif fmt == "json":
            reader = reader.option("primitivesAsString", "true")
        df = reader.load(table_path(root, name, fmt))
    return conform(df, schema, name) if schema is not None else df


def load_tables(
    spark: SparkSession,
    root: str,
    names: Iterable[str] = tuple(TABLE_SCHEMAS),
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Open several tables by name; the result maps name to DataFrame."""
    return {n: load_table(spark, root, n, fmt, options=options) for n in names}


def files_version(spark: SparkSession, root: str, names: Iterable[str] = tuple(TABLE_SCHEMAS), fmt: str = "parquet") -> str:
    """Changes when a file of these tables is added, removed or rewritten; only the file listing is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load([table_path(root, n, fmt) for n in names])
    row = F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)")
    count, total = files.agg(F.count(F.lit(1)), F.sum(row)).first()
    return hashlib.md5(f"{count} {total}".encode()).hexdigest()


SUMMARY_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("column_name", StringType()),
        StructField("position", IntegerType()),
        StructField("data_type", StringType()),
        StructField("row_count", LongType()),
        StructField("column_count", IntegerType()),
    ]
)


def table_summary(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table and column: position, type, row and column counts.

    Row counts come from one ``count`` aggregate per table, which Spark
    answers from Parquet metadata where it can; the column listing is a tiny
    literal table joined to it, so nothing is collected to the driver.
    """
    parts = []
    for name, df in tables.items():
        cols = spark.createDataFrame(
            [(name, f.name, i + 1, f.dataType.simpleString(), len(df.columns)) for i, f in enumerate(df.schema.fields)],
            "table_name string, column_name string, position int, data_type string, column_count int",
        )
        counts = df.agg(F.count(F.lit(1)).alias("row_count")).withColumn("table_name", F.lit(name))
        parts.append(cols.join(counts, "table_name"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select([f.name for f in SUMMARY_SCHEMA.fields])
