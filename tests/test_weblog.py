"""Log reports on small hand-built logs: ordering, ties, lookups, blocklists and reloads."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from logweave.operators.ranking import top_k, top_n_per_group
from logweave.operators.weblog import (
    drop_blocked,
    flag_blocked,
    resource_hits,
    with_province,
)
from logweave.plans import weblog_history
from logweave.plans import weblog_reports as reports
from logweave.sinks.partitioned import data_files
from logweave.sources.text import read_access_log_tsv

LOG_SCHEMA = "domain string, traffic string, url string, ip string, access_time string, file_name string"
PREFIXES = [
    (1, "192.168", "黑龙江"), (2, "172.0", "吉林"), (3, "172.10", "福建"), (4, "172.20", "内蒙古"),
    (5, "172.30", "新疆"), (6, "10.0", "浙江"), (7, "10.10", "辽宁"), (8, "10.20", "宁夏"),
    (9, "172.30", "广东"), (10, "10.20", "广西"),
]


def prefixes(spark):
    return spark.createDataFrame(PREFIXES, "entry_no bigint, prefix string, province string")


def test_province_lookup_later_entry_wins_and_misses_default(spark):
    ips = ["192.168.1.1", "10.168.1.1", "10.0.1.1", "10.10.1.1", "172.0.1.1", "172.30.0.9",
           "10.20.3.3", None, "unknown"]
    df = spark.createDataFrame([(ip,) for ip in ips], "ip string")
    got = [r["province"] for r in with_province(df, prefixes(spark)).collect()]
    assert sorted(got) == sorted(["黑龙江", "湖南", "浙江", "辽宁", "吉林", "广东", "广西", "湖南", "湖南"])
    assert df.count() == len(got)


def test_blocklist_flags_and_drops_without_multiplying_rows(spark):
    rows = [("k", 8888), ("k", 9999), ("k", 7777), ("t", 1), ("f", 2), ("both", 3), (None, 4),
            (" t ", 5)]
    data = spark.createDataFrame(rows, "domain string, value bigint")
    blocklist = spark.createDataFrame(
        [("other", True), ("t", True), ("t", True), ("f", False), ("both", True), ("both", False),
         (None, True), ("k", None)],
        "domain string, blocked boolean",
    )
    flagged = {(r["domain"], r["value"]): r["blocked"] for r in flag_blocked(data, blocklist).collect()}
    assert len(flagged) == len(rows)
    assert flagged[("t", 1)] and flagged[("both", 3)] and flagged[(" t ", 5)]
    assert not flagged[("k", 8888)] and not flagged[("f", 2)] and not flagged[(None, 4)]
    kept = sorted(r["value"] for r in drop_blocked(data, blocklist).collect())
    assert kept == [2, 4, 7777, 8888, 9999]


def test_ranking_ties_resolve_by_key(spark):
    hits = spark.createDataFrame(
        [("d", "/b", 2), ("d", "/a", 2), ("d", "/c", 1), ("e", None, 5), ("e", "/z", 5)],
        "domain string, resource string, hits bigint",
    )
    order = [F.col("hits").desc(), F.col("resource").asc_nulls_last()]
    top1 = {r["domain"]: r["resource"] for r in top_n_per_group(hits, ["domain"], order, 1).collect()}
    assert top1 == {"d": "/a", "e": "/z"}
    top2 = top_k(hits, order, 2).collect()
    assert [(r["resource"], r["rank"]) for r in top2] == [("/z", 1), (None, 2)]


def test_reports_return_rows_in_order(spark):
    folder = "/".join([os.environ["TEST_DATA_DIR"], "sf0.001"])
    rows = reports.traffic_by_domain(spark, folder).collect()
    keys = [(-r["total_traffic"], r["domain"] is None, r["domain"] or "") for r in rows]
    assert keys == sorted(keys)
    provinces = reports.top_provinces(spark, folder, k=3).collect()
    assert [r["rank"] for r in provinces] == [1, 2, 3]
    assert [r["pv"] for r in provinces] == sorted((r["pv"] for r in provinces), reverse=True)


def test_tsv_reader_keeps_short_lines_and_file_names(spark, tmp_dir):
    path = os.path.join(tmp_dir, "access-2026030100-edge1.log")
    with open(path, "w", encoding="utf-8") as f:
        f.write("a.test\t100\thttps://a.test/x?y=1\t10.0.0.1\t[2026-03-01 00:00:01]\n")
        f.write("b.test\t1BB\n")
        f.write("\t\t\n\n \n")  # a line of tabs and one of a space are rows, an empty one is not
        f.write("c.test\t\"5\"\thttps://c.test/\"q\"\t10.0.0.2\t[2026-03-01 00:00:02]\textra\n")
    open(os.path.join(tmp_dir, "access-2026030101-edge1.log"), "w").close()
    df = read_access_log_tsv(spark, tmp_dir)
    got = {r["domain"]: r for r in df.collect()}
    assert set(got) == {"a.test", "b.test", "c.test", None, " "}
    assert df.count() == 5
    assert got["b.test"]["traffic"] == "1BB" and got["b.test"]["url"] is None
    assert got["c.test"]["traffic"] == '"5"' and got["c.test"]["url"] == 'https://c.test/"q"'
    assert got["a.test"]["file_name"] == "access-2026030100-edge1.log"
    hits = resource_hits(df).collect()
    assert {(r["domain"], r["resource"]) for r in hits} >= {("a.test", "a.test/x"), ("b.test", None)}


def test_daily_ingest_is_rerunnable_and_keeps_other_files(spark, tmp_dir):
    log = spark.createDataFrame(
        [
            ("a.test", "10", "https://a.test/p", "10.0.0.1", "[2026-03-02 01:00:00]", "access-2026030201-e.log"),
            ("a.test", "10", "https://a.test/p", "10.0.0.1", "[2026-03-02 01:00:00]", "access-2026030201-e.log"),
            # A late row of the next file, back in the earlier day.
            ("b.test", "x", "https://b.test/q", "10.0.0.2", "[2026-03-02 23:59:00]", "access-2026030300-e.log"),
            ("c.test", "5", "https://c.test/r", "10.0.0.3", "[2026-03-03 00:10:00]", "access-2026030300-e.log"),
            ("", "5", "https://c.test/r", "10.0.0.3", "[2026-03-03 00:10:00]", "access-2026030300-e.log"),
            ("d.test", "5", "https://d.test/r", "10.0.0.3", "[-]", "access-2026030300-e.log"),
        ],
        LOG_SCHEMA,
    )
    pre = prefixes(spark)
    first = log.filter(F.col("file_name") == "access-2026030201-e.log")
    second = log.filter(F.col("file_name") == "access-2026030300-e.log")
    reports.ingest_access_log(first, pre, tmp_dir)
    reports.ingest_access_log(second, pre, tmp_dir)

    def snapshot():
        good = sorted(tuple(r) for r in reports.read_ingested(spark, tmp_dir).collect())
        bad = sorted(tuple(r) for r in spark.read.parquet(f"{tmp_dir}/quarantine").collect())
        return good, bad

    good, bad = snapshot()
    assert len(good) == 3 and len(bad) == 2
    assert {r[0] for r in good if str(r[-1]) == "2026-03-02"} == {
        "access-2026030201-e.log", "access-2026030300-e.log"}
    reports.ingest_access_log(second, pre, tmp_dir)
    reports.ingest_access_log(first, pre, tmp_dir)
    assert snapshot() == (good, bad)
    assert all(len(data_files(spark, f"{tmp_dir}/good/{d}")) >= 1
               for d in ("day=2026-03-02", "day=2026-03-03"))


def test_daily_ingest_of_nothing_but_bad_rows_is_empty(spark, tmp_dir):
    log = spark.createDataFrame([("", "5", None, None, "[-]", "access-2026030300-e.log")], LOG_SCHEMA)
    reports.ingest_access_log(log, prefixes(spark), tmp_dir)
    reports.ingest_access_log(log, prefixes(spark), tmp_dir)
    assert reports.read_ingested(spark, tmp_dir).count() == 0
    assert spark.read.parquet(f"{tmp_dir}/quarantine").count() == 1


def test_client_visits_of_odd_rows(spark, tmp_dir):
    """Repeated rows, missing sites and clients, a pause of exactly half an hour and one a second longer."""
    rows = [("a", " 1.1.1.1", "[2026-03-01 23:50:00]"), ("a", "1.1.1.1", "[2026-03-01 23:50:00]"), ("b ", "1.1.1.1", "[2026-03-02 00:20:00]"),
            (None, "1.1.1.1", "[2026-03-02 00:21:00]"), ("a", "1.1.1.1", "[2026-03-02 00:51:01]"), (None, "2.2.2.2", "[2026-03-01 08:00:00]"),
            ("a", None, "[2026-03-01 08:00:00]"), ("a", " ", "[2026-03-01 08:00:00]"), ("a", "1.1.1.1", None), ("a", "1.1.1.1", "soon")]
    spark.createDataFrame(rows, "domain string, ip string, access_time string").write.parquet(f"{tmp_dir}/access_log.parquet")
    at = datetime.datetime
    assert sorted(map(tuple, weblog_history.client_sessions(spark, tmp_dir).collect())) == [
        ("1.1.1.1", at(2026, 3, 1, 23, 50), at(2026, 3, 2, 0, 21), 4, 2),
        ("1.1.1.1", at(2026, 3, 2, 0, 51, 1), at(2026, 3, 2, 0, 51, 1), 1, 1),
        ("2.2.2.2", at(2026, 3, 1, 8), at(2026, 3, 1, 8), 1, 0),
    ]


def test_weekly_traffic_reads_only_the_chosen_weeks(spark, tmp_dir):
    log = spark.createDataFrame(
        [("a.test", "10", None, None, f"[2026-03-{day:02} 23:59:59]", "access-2026030201-e.log") for day in (1, 2, 8, 9)],
        LOG_SCHEMA,
    )
    reports.ingest_access_log(log, prefixes(spark), tmp_dir)
    week = datetime.date(2026, 3, 2)
    chosen = weblog_history.weekly_traffic(spark, tmp_dir, week, week)
    assert [tuple(r) for r in chosen.collect()] == [("a.test", week, 2, 20)]
    assert {r.week_start.day: r.rows for r in weblog_history.weekly_traffic(spark, tmp_dir).collect()} == {23: 1, 2: 2, 9: 1}
    plan = chosen._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
    with pytest.raises(ValueError):
        weblog_history.weekly_traffic(spark, tmp_dir, datetime.date(2026, 3, 3))


def test_broadcast_only_below_the_row_limit(spark):
    from logweave.session import broadcast_if_small

    small = spark.range(3)
    assert broadcast_if_small(small, max_rows=2) is small
    assert broadcast_if_small(small, max_rows=3) is not small
    assert broadcast_if_small(small, max_rows=2, bound=spark.range(1)) is not small
    assert broadcast_if_small(small, max_rows=2, bound=spark.range(5)) is small
