"""Queries without reference SQL, checked against brute-force Spark computations."""

from __future__ import annotations

import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from logweave.functions import strict_long, trim_ctl
from logweave.operators.employees import (
    current_snapshot,
    permissive_scan,
    snapshot_candidates,
    with_batch,
)
import os

import pytest

from logweave.plans import analytics, employees, weblog_reports as reports
from logweave.sinks.snapshots import merge_snapshot, store_snapshot
from tests.conftest import DATA_ROOT, data_dir

FOLDER = data_dir("0.01")
# The generated tables and the small copy full of NULLs, repeated rows and repeated keys.
FOLDERS = [FOLDER, os.path.join(DATA_ROOT, "odd")]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_quantiles_are_within_the_rank_tolerance(spark, folder):
    got = {r["domain"]: r for r in reports.approx_traffic_quantiles_by_domain(spark, folder).collect()}
    log = spark.read.parquet(f"{folder}/access_log.parquet").select(
        trim_ctl("domain").alias("domain"), strict_long("traffic").alias("t")
    ).filter(F.col("t").isNotNull())
    w = Window.partitionBy("domain").orderBy("t")
    ranked = log.withColumn("lo", F.rank().over(w)).withColumn("hi", F.count(F.lit(1)).over(
        w.rangeBetween(Window.unboundedPreceding, Window.currentRow)))
    spans = ranked.groupBy("domain", "t").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    counts = dict(log.groupBy("domain").count().collect())
    span = {(r["domain"], r["t"]): (r["lo"], r["hi"]) for r in spans.collect()}
    assert set(got) == set(counts)
    for domain, r in got.items():
        n = counts[domain]
        assert r["n"] == n
        tol = math.ceil(0.01 * n)
        for q, col in ((0.5, "p50"), (0.95, "p95")):
            lo, hi = span[(domain, r[col])]
            target = math.ceil(q * n)
            assert lo - tol <= target <= hi + tol, (domain, col)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_counts_are_within_ten_percent(spark, folder):
    approx = dict(reports.approx_distinct_ips_by_domain(spark, folder).collect())
    exact = {r["domain"]: r["distinct_ips"]
             for r in reports.distinct_ips_by_domain(spark, folder).collect()}
    assert set(approx) == set(exact)
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.1 * v, k
        if v == 1:
            assert approx[k] == 1
    uv = {r["visit_date"]: r["uv"] for r in analytics.uv_by_day(spark, folder).collect()}
    for day, est in analytics.approx_uv_by_day(spark, folder).collect():
        assert abs(est - uv[day]) <= 0.1 * uv[day]


def test_report_runner_writes_the_four_reports(spark):
    summary = {r["report"]: r for r in reports.log_reports_entry(spark, FOLDER).collect()}
    direct = {
        "traffic_by_domain": reports.traffic_by_domain(spark, FOLDER),
        "top_provinces": reports.top_provinces(spark, FOLDER),
        "top_path_by_domain": reports.top_path_by_domain(spark, FOLDER),
        "top_urls": reports.top_urls(spark, FOLDER),
    }
    assert set(summary) == set(direct)
    for name, df in direct.items():
        written = spark.read.parquet(summary[name]["path"])
        assert rows(written) == rows(df)
        assert summary[name]["rows"] == df.count()


def test_snapshot_merge_equals_snapshot_of_all_batches(spark):
    lines = spark.read.parquet(f"{FOLDER}/emp_lines.parquet")
    versions = permissive_scan(with_batch(lines).filter(F.col("dataset") == "emp"),
                               keep=("batch", "line_no"))
    batches = sorted(r[0] for r in versions.select("batch").distinct().collect())
    snapshot = snapshot_candidates(versions.filter(F.col("batch") == batches[0]))
    snapshot = current_snapshot(versions.filter(F.col("batch") == batches[0]))
    for b in batches[1:]:
        snapshot = merge_snapshot(snapshot, snapshot_candidates(versions.filter(F.col("batch") == b)))
    assert rows(snapshot) == rows(current_snapshot(versions))


def test_merge_leaves_the_stored_snapshot_in_place(spark):
    """Only the new rows are moved: every exchange of the plan lies on their side of the join."""
    lines = spark.read.parquet(f"{FOLDER}/emp_lines.parquet")
    versions = snapshot_candidates(permissive_scan(with_batch(lines), keep=("batch", "line_no")))
    table = store_snapshot(merge_snapshot(None, versions))
    plan = merge_snapshot(spark.table(table), versions)._jdf.queryExecution().executedPlan().toString()
    stored_side = plan[plan.index("SortMergeJoin"):plan.index(table)]
    assert "Exchange" not in stored_side and "Exchange" in plan


def test_batch_numbers_of_any_length(spark):
    rows = [("emp-9.txt", 1, "7\told\tx"), (f"emp-{'1' * 40}.txt", 1, "7\tnew\tx"), (f"emp-{'9' * 39}.txt", 1, "7\tmid\tx")]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    assert [r.ename for r in current_snapshot(permissive_scan(with_batch(lines), keep=("batch", "line_no"))).collect()] == ["new"]


def test_tables_without_valid_batch_files(spark, tmp_dir):
    spark.createDataFrame([("emp.txt", 1, "7\ta")], "file_name string, line_no bigint, line string").write.parquet(f"{tmp_dir}/emp_lines.parquet")
    assert employees.emp_rerun_load(spark, tmp_dir).count() == 0
    assert employees.emp_batch_year_inventory(spark, tmp_dir).count() == 0
    assert employees.emp_snapshot_merge(spark, tmp_dir).count() == 0


def test_traffic_sums_that_leave_64_bits_on_the_way(spark, tmp_dir):
    log = [("a.test", str(2 ** 63 - 1)), ("a.test", "5"), ("a.test", "-10"), ("b.test", str(-2 ** 63)), ("b.test", "-1"), ("c.test", "7")]
    spark.createDataFrame([(*r, None, None, None, None) for r in log], "domain string, traffic string, url string, ip string, access_time string, "
                          "file_name string").write.parquet(f"{tmp_dir}/access_log.parquet")
    got = {r.domain: r.total_traffic for r in reports.traffic_by_domain(spark, tmp_dir).collect()}
    assert got == {"a.test": 2 ** 63 - 6, "b.test": None, "c.test": 7}
    assert [r.rows for r in reports.log_quality_by_file(spark, tmp_dir).collect()] == [6]


def test_rows_without_a_file_name_load_once(spark, tmp_dir):
    log = spark.createDataFrame([("a.test", "5", "u", "10.1.1.1", "[2026-03-01 00:00:00]", None), ("", "5", "u", "i", "t", None)],
                                "domain string, traffic string, url string, ip string, access_time string, file_name string")
    prefixes = spark.createDataFrame([], "entry_no bigint, prefix string, province string")
    for _ in range(2):
        reports.ingest_access_log(log, prefixes, f"{tmp_dir}/log")
        assert spark.read.parquet(f"{tmp_dir}/log/good").count() == spark.read.parquet(f"{tmp_dir}/log/quarantine").count() == 1
