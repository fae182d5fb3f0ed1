"""Management chains: depth and top manager of every employee, by pointer doubling.

Each employee points at its manager when that manager is itself an employee; otherwise the
employee is the top of its chain. Every round joins the unfinished employees with the state of
the employee they point at, so the distance followed doubles per round and a chain of length d
finishes in about log2(d) rounds. Because chains are contiguous, a round that finishes nobody
means every remaining employee is on, or leads into, a cycle: those get NULL depth and top.

Each round's state is checkpointed to the shared checkpoint folder, which cuts the lineage and
lets a lost executor recompute only the current round. A manager with many reports is a hot join
key on one side only; adaptive execution splits that partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.session import ensure_checkpoint_dir


def chain_depths(nodes: DataFrame, node_col: str = "emp_no", parent_col: str = "mgr",
                 max_rounds: int = 64) -> DataFrame:
    """(node, depth, top) for every node; NULL depth and top for nodes on or into a cycle.

    `nodes` must hold one row per node. A NULL parent, or one that names no node, ends the chain.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    base = nodes.select(F.col(node_col).alias("node"), F.col(parent_col).alias("parent"))
    known = base.select(F.col("node").alias("_known"))
    linked = base.join(known, base["parent"] == known["_known"], "left").select(
        "node", F.col("_known").alias("next")
    )
    state = linked.select(
        "node",
        F.col("next").alias("ptr"),
        F.when(F.col("next").isNotNull(), F.lit(1)).alias("dist"),
        F.col("next").isNull().alias("done"),
        F.when(F.col("next").isNull(), F.col("node")).alias("top"),
        F.when(F.col("next").isNull(), F.lit(0)).alias("depth"),
    ).checkpoint()
    totals = state.agg(F.count(F.lit(1)), F.count_if("done")).first()
    nodes_total, finished = totals[0], totals[1]
    for _ in range(max_rounds):
        if finished == nodes_total:
            break
        target = state.select(
            F.col("node").alias("p"), F.col("ptr").alias("p_ptr"), F.col("dist").alias("p_dist"),
            F.col("done").alias("p_done"), F.col("top").alias("p_top"),
            F.col("depth").alias("p_depth"),
        )
        open_ = state.filter(~F.col("done"))
        stepped = open_.join(target, open_["ptr"] == target["p"], "left").select(
            "node",
            F.when(~F.col("p_done"), F.col("p_ptr")).alias("ptr"),
            F.when(~F.col("p_done"), F.col("dist") + F.col("p_dist")).alias("dist"),
            F.col("p_done").alias("done"),
            F.when(F.col("p_done"), F.col("p_top")).alias("top"),
            F.when(F.col("p_done"), F.col("dist") + F.col("p_depth")).alias("depth"),
        )
        state = state.filter("done").unionByName(stepped).checkpoint()
        now_finished = state.filter("done").count()
        if now_finished == finished:
            break
        finished = now_finished
    return state.select(
        F.col("node"),
        F.when(F.col("done"), F.col("depth")).cast("int").alias("depth"),
        F.when(F.col("done"), F.col("top")).alias("top"),
    )
