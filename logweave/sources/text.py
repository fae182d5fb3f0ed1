"""Delimited text sources: one row per line, and headerless TSV with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

ACCESS_LOG_FIELDS = ["domain", "traffic", "url", "ip", "access_time"]
ACCESS_LOG_SCHEMA = StructType([StructField(name, StringType()) for name in ACCESS_LOG_FIELDS])


def read_lines(spark: SparkSession, path: str, with_file_name: bool = False) -> DataFrame:
    """One row per line of text (column `line`), optionally with the source file's name."""
    df = spark.read.text(path).withColumnRenamed("value", "line")
    if with_file_name:
        df = df.select("line", F.col("_metadata.file_name").alias("file_name"))
    return df


def read_tsv(spark: SparkSession, path: str, schema: StructType,
             with_file_name: bool = False) -> DataFrame:
    """Headerless tab-separated files with a declared schema, read permissively.

    A field is exactly the text between tabs. Empty fields and those that a short line lacks are NULL, as
    is one that does not read as its type. Only empty lines are skipped: the CSV reader would also skip
    lines of nothing but tabs or spaces.
    """
    parts = F.split("line", "\t", -1)
    fields = [F.nullif(F.get(parts, F.lit(i)), F.lit("")).try_cast(f.dataType).alias(f.name)
              for i, f in enumerate(schema.fields)]
    lines = read_lines(spark, path, with_file_name).filter(F.length("line") > 0)
    return lines.select(*fields, *["file_name"] * with_file_name)


def read_access_log_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Raw access-log files: five string fields plus the name of the file each row came from."""
    return read_tsv(spark, path, ACCESS_LOG_SCHEMA, with_file_name=True)
