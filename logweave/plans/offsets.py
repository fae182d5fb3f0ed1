"""Offset-ledger jobs over the `messages` and `offset_ledger` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.offsets import commit_offsets as commit_to_ledger
from logweave.operators.offsets import (
    consumption_faults,
    partition_bounds,
    resume_positions as resume_points,
)
from logweave.session import stored
from logweave.sources.tables import read_table


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "offset_ledger")


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "messages").select("topic", "partition", "offset")


def resume_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start position of every consumer group on every partition, earliest where none is saved.

    Consumer groups are a handful of names, so they are listed on the driver and every partition
    row is fanned out to each group inside the scan; no cross join is planned.
    """
    ledger = _ledger(spark, data_dir)
    groups = sorted(r[0] for r in ledger.select("group_id").distinct().collect())
    return resume_points(_messages(spark, data_dir), ledger, groups)


SAVED_POSITIONS_SQL = """
(SELECT group_id, topic, partition, arg_max(next_offset, (committed_at, next_offset)) AS next_offset
 FROM offset_ledger GROUP BY 1, 2, 3)
"""
PARTITION_BOUNDS_SQL = """
(SELECT topic, partition, min("offset") AS first_offset, max("offset") + 1 AS end_offset
 FROM messages GROUP BY 1, 2)
"""

RESUME_POSITIONS_SQL = f"""
WITH g AS (SELECT DISTINCT group_id FROM offset_ledger),
     keys AS (SELECT g.group_id, b.topic, b.partition FROM g, {PARTITION_BOUNDS_SQL} b
              UNION SELECT group_id, topic, partition FROM {SAVED_POSITIONS_SQL})
SELECT k.group_id, k.topic, k.partition, coalesce(s.next_offset, b.first_offset) AS start_offset,
       s.next_offset IS NOT NULL AS saved
FROM keys k LEFT JOIN {SAVED_POSITIONS_SQL} s USING (group_id, topic, partition)
LEFT JOIN {PARTITION_BOUNDS_SQL} b USING (topic, partition)
"""


def commit_offsets(spark: SparkSession, data_dir: str, group: str = "wordcount-sink",
                   mode: str = "upsert") -> DataFrame:
    """The current ledger after saving one group's end offsets for every partition with records.

    The new ledger is stored in a folder of its own and returned from there.
    """
    ends = partition_bounds(_messages(spark, data_dir)).select(
        "topic", "partition", F.col("end_offset").alias("until_offset")
    )
    return stored(commit_to_ledger(_ledger(spark, data_dir), ends, group, mode), "offset-ledger")


COMMIT_OFFSETS_SQL = f"""
WITH cur AS {SAVED_POSITIONS_SQL},
     new AS (SELECT 'wordcount-sink' AS group_id, topic, partition, end_offset AS next_offset FROM {PARTITION_BOUNDS_SQL})
SELECT group_id, topic, partition, next_offset FROM cur
WHERE NOT EXISTS (SELECT 1 FROM new WHERE new.group_id = cur.group_id AND new.topic = cur.topic
                  AND new.partition = cur.partition)
UNION ALL SELECT group_id, topic, partition, next_offset FROM new
"""


def ledger_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset ranges that a consumer group skipped or consumed twice between its commits."""
    return consumption_faults(read_table(spark, data_dir, "offset_commits").dropDuplicates(["commit_id"]))


LEDGER_GAP_AUDIT_SQL = """
WITH commits AS (SELECT DISTINCT * FROM offset_commits WHERE until_offset > from_offset),
steps AS (
  SELECT group_id, topic, partition, pos, sum(step) AS step FROM (
    SELECT group_id, topic, partition, from_offset AS pos, 1 AS step FROM commits
    UNION ALL SELECT group_id, topic, partition, until_offset, -1 FROM commits) GROUP BY ALL),
levels AS (
  SELECT *, sum(step) OVER w AS level, lead(pos) OVER w AS until FROM steps
  WINDOW w AS (PARTITION BY group_id, topic, partition ORDER BY pos)),
pieces AS (
  SELECT *, CASE WHEN level = 0 THEN 'skipped' WHEN level > 1 THEN 'repeated' ELSE '' END AS status
  FROM levels WHERE until IS NOT NULL),
runs AS (
  SELECT *, sum(starts) OVER (PARTITION BY group_id, topic, partition ORDER BY pos) AS run FROM (
    SELECT *, CASE WHEN status = lag(status) OVER (PARTITION BY group_id, topic, partition ORDER BY pos) THEN 0 ELSE 1 END AS starts
    FROM pieces))
SELECT group_id, topic, partition, min(pos) AS from_offset, max(until) AS until_offset, status
FROM runs WHERE status <> '' GROUP BY group_id, topic, partition, run, status
"""
