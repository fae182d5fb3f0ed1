"""Session settings, shared work folders and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Lookup tables (province prefixes, blocklists) are broadcast only below this many rows; larger
# ones fall back to a shuffled join that adaptive execution can split when a key is hot.
DEFAULT_BROADCAST_ROW_LIMIT = 1_000_000

# Settings for large inputs. Shuffles start wide and adaptive execution coalesces them to about
# the advisory size per task, splits skewed join partitions and rebalanced writes, and turns a
# join into a broadcast when the runtime size of one side is small.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "logweave", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution, skew splitting and large-input split sizes.

    shuffle_partitions is the initial width of every shuffle (for 100 TB, a few thousand);
    adaptive execution merges small partitions afterwards.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    for key, value in {**conf, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    It comes from the session (spark.checkpoint.dir or SparkContext.setCheckpointDir); a job never
    picks a machine-local folder of its own.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    context_dir = spark.sparkContext.getCheckpointDir()
    if context_dir:
        return context_dir.rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job outputs")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/logweave-{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write df to a fresh work folder and read it back: cuts the lineage, and later steps share the rows."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make DataFrame.checkpoint() usable: register the configured root with the context."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROW_LIMIT,
                       bound: DataFrame | None = None) -> DataFrame:
    """Broadcast a lookup side only after checking its size; above the limit it stays shuffled.

    The check counts at most max_rows + 1 rows, so a side that turns out to be large is not read
    in full just to decide. `bound` may name a cheaper DataFrame with at least as many rows (the
    raw table behind a deduplicated lookup), which avoids computing the lookup twice. A
    shuffled join still gets adaptive skew splitting.
    """
    n = (df if bound is None else bound).limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
