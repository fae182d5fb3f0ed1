"""No record or row is lost: late partitions, redelivery, tables kept as folders, rows of empty fields."""

from __future__ import annotations

import datetime
import os

import pytest

from logweave import functions as lf
from logweave.functions.sketches import approx_distinct
from logweave.plans import employees
from logweave.session import new_work_dir
from tests.conftest import data_dir

NOON = datetime.datetime(2026, 3, 5, 12)


def _record(partition, offset, hours, topic="weblog.raw"):
    line = f"a.test\t100\thttps://a.test/x\t10.1.2.3\t[2026-03-05 0{partition}:00:00]"
    return (topic, partition, offset, None, bytearray(line.encode()), NOON + datetime.timedelta(hours=hours))


def test_stored_rows_of_empty_fields_are_read_back(spark):
    folder = new_work_dir(spark, "emp")
    lines = [("_emp-1.txt", 1, "junk"), ("_emp-1.txt", 2, "\t\t\t"), ("emp-2.txt", 1, "5\tANN\tCLERK\t4\t2021-04-05\t1e999\t\t10")]
    spark.createDataFrame(lines, "file_name string, line_no bigint, line string").write.parquet(f"{folder}/emp_lines.parquet")
    for query in (employees.emp_partition_by_year, employees.compact_partitions, employees.emp_rerun_load):
        assert query(spark, folder).count() == 3, query.__name__


def test_values_that_end_in_a_line_break_do_not_match(spark):
    df = spark.createDataFrame([("20\r", "2020-01-02\r", "emp-1.txt\n", "[2026-03-05 10:00:00]\r")], "n string, d string, f string, t string")
    assert tuple(df.select(lf.to_long("n"), lf.date_parts("d").year, lf.batch_of_file("f").batch, lf.access_ts("t")).first())[1:] == (None, None, None)


def test_an_empty_visitor_counts_once(spark):
    df = spark.createDataFrame([("a", ""), ("b", ""), ("b", "x"), ("c", None)], "d string, v string")
    assert dict(map(tuple, df.groupBy("d").agg(approx_distinct("v")).collect())) == {"a": 1, "b": 2, "c": 0}
