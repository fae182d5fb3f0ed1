"""General-purpose DataFrame operators: positional field splitting, lookups and counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions import field, plain_split


def split_fields(lines: DataFrame, sep: str, names: Sequence[str], line_col: str = "line",
                 keep: Sequence[str] = ()) -> DataFrame:
    """Split each line on sep (no quoting) and name the fields by position.

    Extra fields are ignored and missing ones are NULL, so a short line never fails the job.
    """
    parts = plain_split(line_col, sep)
    return lines.select(*keep, *[field(parts, i).alias(n) for i, n in enumerate(names, start=1)])


def find_rows(df: DataFrame, predicate: Column | None = None, key: str = "id") -> DataFrame:
    """Rows matching a predicate (all rows without one), ordered by key.

    Simple comparisons are pushed into the scan (Parquet row groups or the JDBC query).
    """
    out = df if predicate is None else df.filter(predicate)
    return out.orderBy(key)


def count_rows(df: DataFrame, predicate: Column | None = None) -> DataFrame:
    """One row with the number of rows matching the predicate (all rows without one)."""
    out = df if predicate is None else df.filter(predicate)
    return out.agg(F.count(F.lit(1)).alias("count"))


def register_sql(spark: SparkSession, functions: Sequence[str] = (), **views: DataFrame) -> None:
    """Make DataFrames queryable by name from SQL text, and define SQL functions.

    `functions` holds CREATE TEMPORARY FUNCTION statements; their bodies are SQL expressions,
    so they run inside the JVM like built-ins.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    for statement in functions:
        spark.sql(statement)
