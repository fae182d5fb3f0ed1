"""Saved positions, resume points and commits of consumer offsets."""

from __future__ import annotations

import datetime

import pytest

from logweave.operators.offsets import (
    commit_offsets,
    consume_from_ledger,
    resume_positions,
    saved_positions,
)

LEDGER = "group_id string, topic string, partition int, next_offset bigint, committed_at timestamp"
MSG = "topic string, partition int, offset bigint"
T0 = datetime.datetime(2026, 3, 1)


def at(minutes):
    return T0 + datetime.timedelta(minutes=minutes)


def test_store_read_and_update_ten_partitions(spark):
    ledger = spark.createDataFrame([], LEDGER)
    ranges = spark.createDataFrame([("t", p, 100) for p in range(10)],
                                   "topic string, partition int, until_offset bigint")
    stored = commit_offsets(ledger, ranges, "g", mode="insert")
    assert {(r["partition"], r["next_offset"]) for r in stored.collect()} == {(p, 100) for p in range(10)}
    as_ledger = stored.selectExpr("*", "timestamp'2026-03-01 00:00:00' AS committed_at")
    with pytest.raises(ValueError):
        commit_offsets(as_ledger, ranges, "g", mode="insert")
    bumped = spark.createDataFrame([("t", p, 999) for p in range(10)],
                                   "topic string, partition int, until_offset bigint")
    updated = commit_offsets(as_ledger, bumped, "g", mode="update")
    assert {r["next_offset"] for r in updated.collect()} == {999}
    with pytest.raises(ValueError):
        commit_offsets(as_ledger, bumped, "other", mode="update")


def test_saved_position_is_latest_commit_and_groups_stay_apart(spark):
    ledger = spark.createDataFrame([
        ("g", "t", 0, 50, at(5)), ("g", "t", 0, 40, at(9)), ("g", "t", 0, 45, at(9)),
        ("g", "t", 0, 45, at(9)), ("h", "t", 0, 7, at(1)),
    ], LEDGER)
    got = {(r["group_id"], r["partition"]): r["next_offset"] for r in saved_positions(ledger).collect()}
    assert got == {("g", 0): 45, ("h", 0): 7}


def test_resume_and_consume_leave_no_gap_or_overlap(spark):
    messages = spark.createDataFrame([("t", 0, o) for o in (5, 6, 9)] + [("t", 1, 3), ("t", 1, 3)], MSG)
    ledger = spark.createDataFrame([("g", "t", 0, 6, at(1)), ("g", "t", 2, 11, at(1)),
                                    ("h", "t", 1, 0, at(1))], LEDGER)
    starts = {(r["group_id"], r["partition"]): (r["start_offset"], r["saved"])
              for r in resume_positions(messages, ledger, ["g", "h"]).collect()}
    assert starts == {("g", 0): (6, True), ("g", 1): (3, False), ("g", 2): (11, True),
                      ("h", 0): (5, False), ("h", 1): (0, True)}
    after = {r["partition"]: (r["next_offset"], r["consumed"])
             for r in consume_from_ledger(messages, ledger, "g").collect()}
    assert after == {0: (10, 2), 1: (4, 2), 2: (11, 0)}
