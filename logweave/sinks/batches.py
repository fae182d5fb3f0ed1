"""Idempotent batch loads: <root>/<dataset>/batch=<batch>/y=<year>, replaced whole on reload.

A load writes every row of its batches to a staging folder first. Only when that write has
succeeded does the driver swap each batch folder into place with two renames, so a failed load
keeps the previous batch and a reload replaces every year of the batch, including years that are
no longer present. The replaced folder is moved under <root>/<dataset>/_superseded/ (hidden from
readers) rather than deleted; retention of that folder is the operator's decision. The swap is
not atomic on object stores; the design assumes one writer per batch.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from logweave.sinks.fs import ClusterFs
from logweave.sinks.partitioned import _TSV_WRITE_OPTIONS, read_tsv_partitioned

_BATCH_FILE = re.compile(r"([A-Za-z0-9_]+)-([0-9]+)\.txt")


def parse_batch_file_name(name: str) -> tuple[str, str]:
    """(dataset, batch) of a file name <dataset>-<digits>.txt; any other name is an error."""
    m = _BATCH_FILE.fullmatch(os.path.basename(name.rstrip("/")))
    if not m:
        raise ValueError(f"not a batch file name (<dataset>-<digits>.txt): {name!r}")
    return m.group(1), m.group(2)


def replace_batches(spark: SparkSession, rows: DataFrame, root: str,
                    batches: Iterable[tuple[str, str]], by: str = "y") -> None:
    """Replace the listed (dataset, batch) pairs under root with `rows`.

    `rows` carries dataset and batch columns plus the data and the `by` key. Every listed batch is
    replaced, even when `rows` has no row for it (the batch becomes empty).
    """
    run = uuid.uuid4().hex[:12]
    root = root.rstrip("/")
    staging = f"{root}/_staging-{run}"
    fs = ClusterFs(spark)
    # Rebalance on the folder keys: each (dataset, batch, year) is written by few tasks instead
    # of one file per task, while adaptive execution still splits a very large year.
    (
        rows.hint("rebalance", "dataset", "batch", by)
        .write.mode("errorifexists")
        .partitionBy("dataset", "batch", by)
        .options(**_TSV_WRITE_OPTIONS)
        .csv(staging)
    )
    for dataset, batch in sorted(set(batches)):
        target_parent = f"{root}/{dataset}"
        target = f"{target_parent}/batch={batch}"
        staged = f"{staging}/dataset={dataset}/batch={batch}"
        fs.mkdirs(target_parent)
        if fs.exists(target):
            fs.mkdirs(f"{target_parent}/_superseded")
            fs.rename(target, f"{target_parent}/_superseded/batch={batch}-{run}")
        if fs.exists(staged):
            fs.rename(staged, target)
        else:
            fs.mkdirs(target)
    fs.remove_own_tree(staging)


def read_batches(spark: SparkSession, root: str, data_schema: StructType,
                 by: str = "y") -> DataFrame:
    """Every stored batch of every dataset under root, with dataset, batch and the key as text."""
    fs = ClusterFs(spark)
    root = root.rstrip("/")
    schema = StructType(
        data_schema.fields + [StructField("batch", StringType()), StructField(by, StringType())]
    )
    frames = []
    for dataset in sorted(d for d in fs.list_dirs(root) if not d.startswith(("_staging-", "."))):
        path = f"{root}/{dataset}"
        df = (
            read_tsv_partitioned(spark, path, schema)
            .withColumn("dataset", F.lit(dataset))
        )
        frames.append(df)
    if not frames:
        return spark.createDataFrame([], schema.add("dataset", StringType()))
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out
