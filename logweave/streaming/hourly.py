"""Hourly traffic per site from a message stream, each hour published once, when it is final.

An hour is final once the stream has moved `delay_hours` past its end; records that arrive later are not
counted. Everything a later run needs lies in one folder:

    positions/  end offset of each partition and the latest broker time, one file per micro-batch
    open/       sums per hour and site that each micro-batch added
    final/      hours that a micro-batch closed

A new query over the next delivery starts at the saved positions, whatever became of the earlier query's
checkpoint. The position file is written last and commits its micro-batch: a replayed batch finds its own
files and adds nothing, and sums of a batch that never committed are ignored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweave.functions import exact_sum
from logweave.operators.messages import WEBLOG_TOPIC, weblog_fields
from logweave.session import broadcast_if_small
from logweave.sinks.fs import ClusterFs
from logweave.streaming.partials import publish_batch, trigger_options

POSITIONS = "partition int, next_offset bigint, latest timestamp_ntz"
SUMS = "domain string, hour timestamp_ntz, records bigint, total_traffic bigint"


def _stored(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    schema += ", batch_id string"
    return spark.read.schema(schema).parquet(folder) if ClusterFs(spark).exists(folder) else spark.createDataFrame([], schema)


def saved_stream_positions(spark: SparkSession, store: str) -> DataFrame:
    """(partition, next_offset, latest): where the next run starts."""
    return _stored(spark, f"{store}/positions", POSITIONS).groupBy("partition").agg(
        F.max("next_offset").alias("next_offset"), F.max("latest").alias("latest"))


def final_hours(spark: SparkSession, store: str) -> DataFrame:
    """(domain, hour, records, total_traffic) of all hours published so far."""
    return _stored(spark, f"{store}/final", SUMS).drop("batch_id")


def count_hours(batch: DataFrame, batch_id: str, store: str, delay_hours: int) -> None:
    """Add one micro-batch to the store and publish the hours that it closes."""
    spark = batch.sparkSession
    delay = F.expr(f"INTERVAL '{delay_hours + 1}' HOUR")
    committed = _stored(spark, f"{store}/positions", POSITIONS).where(F.col("batch_id") != batch_id)
    before = committed.agg(F.max("latest")).first()[0]
    records = batch.where(F.col("topic") == WEBLOG_TOPIC)
    starts = broadcast_if_small(committed.groupBy("partition").agg(F.max("next_offset").alias("start")))
    new = records.join(starts, "partition", "left").where("start IS NULL OR offset >= start").dropDuplicates(["partition", "offset"])
    rows = weblog_fields(new).where("access_ts IS NOT NULL").withColumn("hour", F.date_trunc("hour", "access_ts").cast("timestamp_ntz"))
    in_time = rows.where(F.col("ts") < F.col("hour") + delay)
    if before is not None:
        in_time = in_time.where(F.lit(before) < F.col("hour") + delay)
    publish_batch(in_time.groupBy("domain", "hour").agg(F.count("*").alias("records"), exact_sum("traffic").alias("total_traffic")),
                  f"{store}/open", batch_id)

    ends = records.groupBy("partition").agg((F.max("offset") + 1).alias("next_offset"), F.max("ts").alias("latest"))
    latest = ends.agg(F.max("latest")).first()[0]
    if latest is not None and (before is None or latest > before):
        closed = _stored(spark, f"{store}/open", SUMS).where(F.col("hour") <= F.lit(latest) - delay)
        if before is not None:
            closed = closed.where(F.col("hour") > F.lit(before) - delay)
        valid = committed.select("batch_id").distinct().unionByName(spark.createDataFrame([(batch_id,)], "batch_id string"))
        publish_batch(closed.join(broadcast_if_small(valid), "batch_id", "left_semi").groupBy("domain", "hour").agg(
            F.sum("records").alias("records"), exact_sum("total_traffic").alias("total_traffic")), f"{store}/final", batch_id)
    publish_batch(ends, f"{store}/positions", batch_id, single_file=True)


def start_hourly_traffic(stream: DataFrame, store: str, checkpoint: str, delay_hours: int = 2,
                         trigger: str | None = "10 seconds") -> StreamingQuery:
    """Start counting at the positions that earlier runs saved in `store`, or at the first record."""
    run = uuid.uuid5(uuid.NAMESPACE_URL, checkpoint.rstrip("/")).hex
    return (
        stream.writeStream.foreachBatch(lambda batch, i: count_hours(batch, f"{run}-{i}", store, delay_hours))
        .option("checkpointLocation", checkpoint).trigger(**trigger_options(trigger)).start()
    )
