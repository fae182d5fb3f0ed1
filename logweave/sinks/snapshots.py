"""The current version of every employee as a bucketed table that new deliveries are merged into.

The table is split by employee number when it is written. A merge sorts and moves the new rows alone: they go to
the buckets of the stored rows, which stay where they are, and the result is bucketed in the same way.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.operators.employees import SNAPSHOT_ORDER, latest_versions
from logweave.session import new_work_dir

BUCKETS = 16  # for a snapshot of some GB; take more for a larger one


def merge_snapshot(snapshot: DataFrame | None, new_rows: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Keep, per employee, the version from the later batch, of the stored snapshot or of the new rows.

    A first snapshot is dealt to the buckets here, so that each is written as one file.
    """
    new = latest_versions(new_rows)
    if snapshot is None:
        return new.repartition(buckets, "emp_no")
    columns = new.columns[1:]
    old, new = (df.select("emp_no", F.struct(*columns).alias(name)) for df, name in ((snapshot, "old"), (new, "new")))
    def order(name: str) -> str:
        return f"struct({', '.join(f'{name}.{c}' for c in SNAPSHOT_ORDER)})"
    # The merge hint keeps a small delivery from being broadcast, which a full join cannot use.
    return old.join(new.hint("merge"), "emp_no", "full").selectExpr(
        "emp_no", f"CASE WHEN old IS NULL OR {order('new')} >= {order('old')} THEN new ELSE old END AS v").select(
        "emp_no", *[F.col(f"v.{c}").alias(c) for c in columns])


def store_snapshot(snapshot: DataFrame, buckets: int = BUCKETS) -> str:
    """Write a snapshot as a new table and return its name; earlier tables stay until their owner drops them."""
    name = f"employee_snapshot_{uuid.uuid4().hex[:12]}"
    path = new_work_dir(snapshot.sparkSession, "employee-snapshot")
    snapshot.write.option("path", path).bucketBy(buckets, "emp_no").sortBy("emp_no").saveAsTable(name)
    return name
