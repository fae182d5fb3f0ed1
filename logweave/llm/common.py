"""Helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.session import new_work_dir

# Sides of a join are broadcast only when their stored size is at most this many bytes.
BROADCAST_BYTES = 16 << 20


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Write df once to a fresh folder under spark.checkpoint.dir and read it back.

    Later steps read the stored rows, so a lost executor costs the reading task, not the work that
    made the rows, and steps that need the rows twice do not compute them twice.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_bytes(df: DataFrame) -> int:
    """Size of the files behind a DataFrame that store() returned."""
    spark = df.sparkSession
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for name in df.inputFiles():
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
        total += path.getFileSystem(conf).getFileStatus(path).getLen()
    return total


def broadcast_if_stored_small(df: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Broadcast a stored side after checking its size; a larger one is joined by shuffling."""
    return F.broadcast(df) if stored_bytes(df) <= limit else df


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def sql_text(value: str) -> str:
    """A SQL string literal that holds exactly this value (for regular expressions)."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def drop_rows(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """docs without the rejected rows (doc_id, text_hash); repeated ids are told apart by their texts."""
    rejected = store(rejected.select("doc_id", "text_hash").distinct(), "rejected")
    return docs.alias("d").join(broadcast_if_stored_small(rejected).alias("r"),
                                F.expr("d.doc_id <=> r.doc_id AND xxhash64(d.text) = r.text_hash"), "left_anti")
