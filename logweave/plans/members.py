"""Member-table jobs over the `members` and `member_edits` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.members import (
    MEMBER_COLUMNS,
    apply_deletes,
    apply_inserts,
    apply_member_edits,
    apply_updates,
    deleted_ids,
    effective_updates,
    insert_edits,
)
from logweave.sources.tables import read_table


def _members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "members").select(*MEMBER_COLUMNS)


def _edits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "member_edits")


def member_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole member table in ascending id order."""
    return _members(spark, data_dir).orderBy("id")


MEMBER_LISTING_SQL = "SELECT id, name, age, address FROM members ORDER BY id"


def find_members(spark: SparkSession, data_dir: str, min_age: int = 60) -> DataFrame:
    """Members aged at least min_age (NULL age never matches), in id order."""
    return _members(spark, data_dir).filter(F.col("age") >= min_age).orderBy("id")


FIND_MEMBERS_SQL = "SELECT id, name, age, address FROM members WHERE age >= 60 ORDER BY id"


def count_members(spark: SparkSession, data_dir: str, min_age: int = 60) -> DataFrame:
    """One row: all members and those aged at least min_age."""
    return _members(spark, data_dir).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("age") >= min_age).alias("matching"),
    )


COUNT_MEMBERS_SQL = (
    "SELECT count(*) AS total, count(*) FILTER (WHERE age >= 60) AS matching FROM members"
)


def insert_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Existing members plus one new member per valid insert edit, with fresh unique ids."""
    members = _members(spark, data_dir)
    return apply_inserts(members, insert_edits(_edits(spark, data_dir)))


def update_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member, with the latest valid update applied to existing ids only."""
    return apply_updates(_members(spark, data_dir), effective_updates(_edits(spark, data_dir)))


_EDITS_DUCK = (
    "(SELECT DISTINCT ON (edit_id) edit_id, member_id, lower(trim(op)) AS op, name, age, address, "
    "edited_at FROM member_edits)"
)
_UPDATES_DUCK = f"""
(SELECT member_id AS id, arg_max({{'name': name, 'age': age, 'address': address}}, {{'t': edited_at, 'e': edit_id}}) AS v
 FROM {_EDITS_DUCK} WHERE op = 'update' AND name IS NOT NULL AND member_id IS NOT NULL GROUP BY 1)
"""

UPDATE_MEMBERS_SQL = f"""
SELECT m.id, CASE WHEN u.id IS NULL THEN m.name ELSE u.v.name END AS name,
       CASE WHEN u.id IS NULL THEN m.age ELSE u.v.age END AS age,
       CASE WHEN u.id IS NULL THEN m.address ELSE u.v.address END AS address
FROM members m LEFT JOIN {_UPDATES_DUCK} u ON m.id = u.id
"""


def delete_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members not named by any delete edit, unchanged."""
    return apply_deletes(_members(spark, data_dir), deleted_ids(_edits(spark, data_dir)))


DELETE_MEMBERS_SQL = f"""
SELECT id, name, age, address FROM members
WHERE id NOT IN (SELECT member_id FROM {_EDITS_DUCK} WHERE op = 'delete' AND member_id IS NOT NULL)
"""


def apply_member_edits_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The member table after applying every insert, update and delete edit."""
    return apply_member_edits(_members(spark, data_dir), _edits(spark, data_dir))
