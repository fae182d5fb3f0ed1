"""Member-table changes as DataFrames and through a JDBC table (embedded, in-memory Derby)."""

from __future__ import annotations

import datetime
import uuid
from logweave.plans import members as plans
from tests.conftest import data_dir

ROW = "name string, age int, address string"
KEYED = "id bigint, name string, age int, address string"
EDITS = ("edit_id bigint, member_id bigint, op string, name string, age int, address string, "
         "edited_at timestamp")


def test_member_counts_and_find(spark):
    folder = data_dir("0.001")
    counts = plans.count_members(spark, folder, min_age=60).first()
    found = plans.find_members(spark, folder, min_age=60).collect()
    assert counts["matching"] == len(found)
    assert [r["id"] for r in found] == sorted(r["id"] for r in found)
