"""Incremental, rerunnable loads into a day-partitioned dataset.

Layout under root:
  good/day=<d>/        typed rows, partitioned by day
  quarantine/          rejected rows with their reason
  _manifest/           one row per (source file, day) loaded, the index of which days hold
                       rows of which source file

A load names its source files. It replaces every row earlier loaded from those files and keeps
all other rows. Only the days touched by the new rows, or by the earlier rows of the same files
(found through the manifest, not by scanning data), are rewritten: their kept rows are read with
partition pruning, unioned with the new rows and written to a staging folder, and each affected
day folder is then swapped in with two renames. Reloading the same files therefore leaves both
outputs unchanged, and late rows of one file never wipe rows of another file on the same day.
Replaced folders move under root/_superseded (hidden from readers) instead of being deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.session import broadcast_if_small
from logweave.sinks.fs import ClusterFs

MANIFEST_SCHEMA = "file_name string, day date"


def _of_files(rows: DataFrame, files: DataFrame, how: str) -> DataFrame:
    """rows whose file_name is among `files` (left_semi) or not (left_anti); NULL is a name like any other."""
    return rows.join(files.withColumnRenamed("file_name", "_loaded"), F.col("file_name").eqNullSafe(F.col("_loaded")), how)


def _swap(fs: ClusterFs, staged: str, target: str, superseded: str) -> None:
    if fs.exists(target):
        fs.mkdirs(superseded.rsplit("/", 1)[0])
        fs.rename(target, superseded)
    if fs.exists(staged):
        parent = target.rsplit("/", 1)[0]
        fs.mkdirs(parent)
        fs.rename(staged, target)


def load_files_by_day(spark: SparkSession, good: DataFrame, bad: DataFrame, root: str,
                      good_schema: str, bad_schema: str) -> None:
    """Replace the rows of the source files present in `good` or `bad` under root.

    `good` carries day and file_name; `bad` carries file_name. Only lists of touched days come
    to the driver (one entry per day), to name the folders to swap.
    """
    fs = ClusterFs(spark)
    root = root.rstrip("/")
    run = uuid.uuid4().hex[:12]
    staging = f"{root}/_staging-{run}"
    superseded = f"{root}/_superseded/{run}"

    good_path, q_path = f"{root}/good", f"{root}/quarantine"
    manifest_path = f"{root}/_manifest"
    has_good, has_bad, has_manifest = (fs.exists(p) for p in (good_path, q_path, manifest_path))

    # The load's source files, as a small (size-checked, broadcast) join side rather than a
    # literal list, which would bloat the plan for loads of thousands of files. Only needed when
    # earlier loads left rows to keep.
    files = None
    if has_good or has_bad or has_manifest:
        files = broadcast_if_small(
            good.select("file_name").union(bad.select("file_name")).distinct()
        )

    manifest = (spark.read.schema(MANIFEST_SCHEMA).parquet(manifest_path) if has_manifest
                else spark.createDataFrame([], MANIFEST_SCHEMA))
    old_days: set = set()
    if has_manifest:
        old_days = {
            r[0] for r in
            _of_files(manifest, files, "left_semi").select("day").distinct().collect()
        }

    if has_good:
        new_days = {r[0] for r in good.select("day").distinct().collect()}
        touched = sorted(d for d in new_days | old_days if d is not None)
        stored = spark.read.schema(good_schema).parquet(good_path).filter(F.col("day").isin(touched))
        kept = _of_files(stored, files, "left_anti")
        staged_good = kept.unionByName(good)
    else:
        staged_good = good
    staged_good.hint("rebalance", "day").write.partitionBy("day").parquet(f"{staging}/good")

    kept_bad = (_of_files(spark.read.schema(bad_schema).parquet(q_path), files, "left_anti")
                if has_bad else spark.createDataFrame([], bad_schema))
    kept_bad.unionByName(bad).write.parquet(f"{staging}/quarantine")

    new_manifest = good.select("file_name", "day").distinct()
    if has_manifest:
        new_manifest = _of_files(manifest, files, "left_anti").unionByName(new_manifest)
    # One file, but repartition leaves the search for distinct entries to many tasks, which coalesce would not.
    new_manifest.repartition(1).write.parquet(f"{staging}/_manifest")

    # Days to swap: those written now (listed, no query) and those that only lose rows.
    staged_days = {
        d.split("=", 1)[1] for d in fs.list_dirs(f"{staging}/good") if d.startswith("day=")
    }
    days = sorted(staged_days | {str(d) for d in old_days if d is not None})

    for day in days:
        _swap(fs, f"{staging}/good/day={day}", f"{good_path}/day={day}",
              f"{superseded}/good/day={day}")
    fs.mkdirs(good_path)  # a load of nothing but bad rows leaves an empty dataset, not a missing one
    _swap(fs, f"{staging}/quarantine", q_path, f"{superseded}/quarantine")
    _swap(fs, f"{staging}/_manifest", manifest_path, f"{superseded}/_manifest")
    fs.remove_own_tree(staging)
