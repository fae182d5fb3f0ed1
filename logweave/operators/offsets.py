"""Consumer offsets: saved positions, resume points, commits and consumption per group.

The ledger holds (group_id, topic, partition, next_offset, committed_at) rows, one per commit.
A group's saved position for a partition is the next_offset of its latest commit (ties going to
the larger offset); exact repeated rows change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.session import broadcast_if_small

LEDGER_KEY = ["group_id", "topic", "partition"]


def saved_positions(ledger: DataFrame, group: str | None = None) -> DataFrame:
    """(group_id, topic, partition, next_offset) of the latest commit per key."""
    df = ledger if group is None else ledger.filter(F.col("group_id") == group)
    return df.groupBy(*LEDGER_KEY).agg(
        F.max_by("next_offset", F.struct("committed_at", "next_offset")).alias("next_offset")
    )


def partition_bounds(messages: DataFrame) -> DataFrame:
    """(topic, partition, first_offset, end_offset) of the records present; end is last + 1."""
    return messages.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), (F.max("offset") + 1).alias("end_offset")
    )


def resume_positions(messages: DataFrame, ledger: DataFrame, groups: list[str]) -> DataFrame:
    """Where each listed group resumes each partition: its saved position, else the earliest.

    One row per group and per partition that has records or a saved position of that group.
    """
    saved = saved_positions(ledger).filter(F.col("group_id").isin(*groups))
    bounds = partition_bounds(messages)
    per_group = bounds.select(
        F.explode(F.array(*[F.lit(g) for g in groups])).alias("group_id"),
        "topic", "partition", "first_offset",
    )
    joined = per_group.join(saved, LEDGER_KEY, "full_outer")
    return joined.select(
        *LEDGER_KEY,
        F.coalesce("next_offset", "first_offset").alias("start_offset"),
        F.col("next_offset").isNotNull().alias("saved"),
    )


def commit_offsets(ledger: DataFrame, ranges: DataFrame, group: str,
                   mode: str = "upsert") -> DataFrame:
    """The current ledger (one row per key) after saving a group's new end offsets.

    `ranges` carries (topic, partition, until_offset). mode 'insert' fails if the group already
    has a position for any of those partitions and 'update' fails if any is missing; 'upsert'
    does both. The checks are small aggregate queries on the key sets.
    """
    if mode not in ("upsert", "insert", "update"):
        raise ValueError("mode must be upsert, insert or update")
    current = saved_positions(ledger)
    new = ranges.groupBy("topic", "partition").agg(F.max("until_offset").alias("next_offset")) \
        .withColumn("group_id", F.lit(group))
    if mode != "upsert":
        existing = current.filter(F.col("group_id") == group).select("topic", "partition")
        if mode == "insert":
            clash = new.join(existing, ["topic", "partition"], "left_semi").limit(1).count()
            if clash:
                raise ValueError(f"group {group} already has saved positions for these partitions")
        else:
            missing = new.join(existing, ["topic", "partition"], "left_anti").limit(1).count()
            if missing:
                raise ValueError(f"group {group} has no saved position for some partitions")
    kept = current.join(new.select(*LEDGER_KEY), LEDGER_KEY, "left_anti")
    return kept.unionByName(new.select(*LEDGER_KEY, "next_offset"))


def consume_from_ledger(messages: DataFrame, ledger: DataFrame, group: str) -> DataFrame:
    """A group's ledger after consuming every record at or past its start, with counts.

    Each partition starts at the group's saved position, or at its earliest record when there is
    none. next_offset becomes one past the largest offset consumed, or stays the saved position
    when nothing was consumed; consumed counts the records taken, redelivered copies included.
    """
    saved = saved_positions(ledger, group).select(
        "topic", "partition", F.col("next_offset").alias("saved")
    )
    starts = partition_bounds(messages).join(saved, ["topic", "partition"], "full_outer").select(
        "topic", "partition", "saved",
        F.coalesce("saved", "first_offset").alias("start"),
    )
    taken = (
        messages.select("topic", "partition", "offset")
        .join(broadcast_if_small(starts.select("topic", "partition", "start")),
              ["topic", "partition"])
        .filter(F.col("offset") >= F.col("start"))
        .groupBy("topic", "partition")
        .agg(F.count(F.lit(1)).alias("consumed"), (F.max("offset") + 1).alias("end"))
    )
    out = starts.join(taken, ["topic", "partition"], "left")
    return out.select(
        F.lit(group).alias("group_id"), "topic", "partition",
        F.coalesce("end", "saved").alias("next_offset"),
        F.coalesce("consumed", F.lit(0).cast("bigint")).alias("consumed"),
    )


def starting_positions(ledger: DataFrame, group: str, partitions: DataFrame) -> DataFrame:
    """(topic, partition, offset) to start a new query of a group: saved, or -2 for earliest.

    `partitions` lists every (topic, partition) the query will read, because a source given
    explicit starting offsets must be told about all of them.
    """
    saved = saved_positions(ledger, group).select("topic", "partition", "next_offset")
    return partitions.select("topic", "partition").distinct().join(
        saved, ["topic", "partition"], "left"
    ).select("topic", "partition", F.coalesce("next_offset", F.lit(-2)).alias("offset"))


def consumption_faults(commits: DataFrame, block: int = 1 << 20) -> DataFrame:
    """Longest runs of offsets that no commit or more than one commit consumed, with their status.

    commits has group_id, topic, partition, from_offset and until_offset, one row per commit. How
    many commits cover an offset is a running sum over range ends. It is taken within blocks of
    offsets on top of each block's starting level, so one busy partition is shared among tasks.
    """
    keys = ["group_id", "topic", "partition"]
    ends = F.explode(F.expr("array(struct(from_offset AS at, 1L AS step), struct(until_offset AS at, -1L AS step))"))
    steps = (
        commits.filter("until_offset > from_offset").select(*keys, ends.alias("e")).groupBy(*keys, "e.at")
        .agg(F.sum("e.step").alias("step")).filter("step != 0").withColumn("block", F.expr(f"at div {block}"))
    )
    by_block = Window.partitionBy(*keys).orderBy("block")
    before = steps.groupBy(*keys, "block").agg(F.sum("step").alias("total")).select(
        *keys, "block", (F.sum("total").over(by_block) - F.col("total")).alias("before")
    )
    within = Window.partitionBy(*keys, "block").orderBy("at")
    levels = steps.join(before, [*keys, "block"]).withColumn("level", F.col("before") + F.sum("step").over(within))

    def status(level: str) -> str:
        return f"CASE WHEN {level} = 0 THEN 'skipped' WHEN {level} > 1 THEN 'repeated' ELSE 'once' END"

    changes = levels.select(*keys, "at", F.expr(status("level")).alias("status"),
                            F.expr(status("(level - step)")).alias("earlier")).filter("status != earlier")
    until = F.lead("at").over(Window.partitionBy(*keys).orderBy("at"))
    return changes.select(*keys, F.col("at").alias("from_offset"), until.alias("until_offset"), "status").filter(
        "status != 'once' AND until_offset IS NOT NULL"
    )
