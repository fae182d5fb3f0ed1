"""Partitioned text datasets: write, read back, compact and route raw lines by key."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logweave.sinks.fs import ClusterFs

COMPRESSION_CODECS = ("deflate", "gzip", "bzip2", "lz4", "snappy")

# Text written exactly as the values are: no quoting, no whitespace trimming, NULL as empty.
_TSV_WRITE_OPTIONS = {
    "sep": "\t",
    "header": "false",
    "quote": "",
    "escapeQuotes": "false",
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
}

def _check_codec(compression: str | None) -> None:
    if compression is not None and compression not in COMPRESSION_CODECS:
        raise ValueError(f"compression must be one of {COMPRESSION_CODECS} or None")


def write_tsv_partitioned(df: DataFrame, path: str, by: str | list[str],
                          compression: str | None = None, one_file_per_partition: bool = False,
                          mode: str = "errorifexists") -> None:
    """Write tab-separated text with one <by>=<value> folder per key; the key is not in the files.

    A NULL key lands in Spark's default partition folder. With one_file_per_partition every key
    is written by one task, so each folder holds exactly one file.
    """
    _check_codec(compression)
    keys = [by] if isinstance(by, str) else list(by)
    if one_file_per_partition:
        df = df.repartition(*keys)
    else:
        # Few files per key folder; adaptive execution may still split a very large key.
        df = df.hint("rebalance", *keys)
    writer = df.write.mode(mode).partitionBy(*keys).options(**_TSV_WRITE_OPTIONS)
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)


def read_tsv_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a partitioned TSV dataset back with a declared schema.

    The schema names the partition columns too, so a key such as y or batch stays text
    (inference would turn '01' into 1). Lines are split by position: the CSV reader would skip rows
    whose fields are all empty.
    """
    keys = [c for c in spark.read.text(path).columns if c != "value"]
    lines = spark.read.schema(", ".join(["value string", *[f"`{k}` string" for k in keys]])).option("lineSep", "\n").text(path)
    fields = [f for f in schema.fields if f.name not in keys]
    parts = F.split("value", "\t", -1)
    columns = {f.name: F.nullif(F.get(parts, F.lit(i)), F.lit("")).try_cast(f.dataType) for i, f in enumerate(fields)}
    return lines.select(*[columns.get(f.name, F.col(f.name)).alias(f.name) for f in schema.fields])


def compact_partitions(spark: SparkSession, src: str, dst: str, by: str, schema: StructType,
                       compression: str | None = None) -> None:
    """Rewrite a partitioned TSV dataset so every <by> folder holds exactly one file.

    The source is only read: writing over the folder being read would lose data, so dst must be
    a new folder outside src. Rows and their text are unchanged.
    """
    s, d = src.rstrip("/"), dst.rstrip("/")
    if s == d or d.startswith(s + "/") or s.startswith(d + "/"):
        raise ValueError("compaction must write to a folder outside the one it reads")
    data = read_tsv_partitioned(spark, src, schema)
    write_tsv_partitioned(data, dst, by, compression=compression, one_file_per_partition=True)


def write_lines_by_key(lines: DataFrame, path: str, key: str = "y", line_col: str = "line",
                       mode: str = "errorifexists") -> None:
    """Route each unchanged line into the single file of its key (<key>=<value>/part-...).

    The text is written as it came, so '2850.00' is never re-rendered as a number.
    """
    (
        lines.select(F.col(key), F.col(line_col).alias("value"))
        .repartition(key)
        .write.mode(mode)
        .partitionBy(key)
        .text(path)
    )


def data_files(spark: SparkSession, folder: str) -> list[str]:
    """Data files (not markers such as _SUCCESS or hidden files) directly in a folder."""
    return [
        name for name in ClusterFs(spark).list_files(folder)
        if not name.startswith(("_", "."))
    ]


def replace_folder(spark: SparkSession, staged: str, target: str) -> None:
    """Put a fully written staged folder in place of target with renames.

    An existing target is moved to a hidden sibling <parent>/_superseded/<name>-<id> (readers of
    the parent skip names starting with '_'), never deleted.
    """
    fs = ClusterFs(spark)
    target = target.rstrip("/")
    parent, name = target.rsplit("/", 1)
    if fs.exists(target):
        fs.mkdirs(f"{parent}/_superseded")
        fs.rename(target, f"{parent}/_superseded/{name}-{uuid.uuid4().hex[:12]}")
    fs.mkdirs(parent)
    fs.rename(staged, target)
