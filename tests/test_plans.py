"""Physical plans stay in the JVM, prune columns, push filters and avoid needless shuffles."""

from __future__ import annotations

import contextlib
import io

from logweave.operators import weblog
from logweave.plans import members, weblog_history, weblog_reports as reports
from logweave.sources.tables import read_table
from tests.conftest import data_dir


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_flagship_reads_two_columns_and_aggregates_partially(spark):
    text = plan_text(reports.traffic_by_domain(spark, data_dir("0.001")))
    assert "ReadSchema: struct<domain:string,traffic:string>" in text
    assert "partial_sum" in text
    assert "EvalPython" not in text and "ArrowEvalPython" not in text


def test_per_group_top_k_limits_before_the_shuffle(spark):
    text = plan_text(reports.top_resources_by_domain(spark, data_dir("0.001")))
    assert "WindowGroupLimit" in text


def test_global_top_k_takes_ordered_rows_without_a_full_sort(spark):
    text = plan_text(reports.top_urls(spark, data_dir("0.001"), k=5))
    assert "TakeOrderedAndProject" in text


def test_lookups_are_broadcast(spark):
    for df in (reports.pv_by_province(spark, data_dir("0.001")),
               reports.blocklist_drop(spark, data_dir("0.001"))):
        assert "BroadcastHashJoin" in plan_text(df)


def first_step_after_the_log(df) -> str:
    lines = plan_text(df).splitlines()
    return lines[next(i for i, line in enumerate(lines) if line.endswith("Scan parquet  (1)")) - 1]


def test_log_rows_are_dealt_out_before_they_are_compared(spark):
    # Comparing them at the scan would hold a whole input split in one task's memory.
    assert "Exchange" in first_step_after_the_log(reports.access_log_dedup(spark, data_dir("0.001")))


def test_a_load_deals_log_rows_out_before_it_compares_them(spark):
    log, prefixes = (read_table(spark, data_dir("0.001"), name) for name in ("access_log", "ip_prefixes"))
    assert "Exchange" in first_step_after_the_log(reports.classify_log_rows(log, prefixes))


def test_a_long_log_is_compared_by_more_tasks_than_the_session_shuffles_to(spark, monkeypatch):
    # With a fixed number of tasks the memory of each would grow with the log.
    monkeypatch.setattr(weblog, "ROWS_COMPARED_BY_TASK", 100)
    log = read_table(spark, data_dir("0.001"), "access_log")
    rows = weblog.distinct_log_rows(log.union(log))
    assert rows.rdd.getNumPartitions() >= 2 * log.count() / 100 > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sorted(map(str, rows.collect())) == sorted({str(r) for r in log.select(*weblog.RAW_COLUMNS).collect()})


def test_client_visits_send_only_counts_per_site(spark):
    # Nearly every log row has a client, half hour and site of its own: times sent along with these cost the most.
    lines = plan_text(weblog_history.client_sessions(spark, data_dir("0.001"))).splitlines()
    sent = [lines[i + 1] for i, line in enumerate(lines) if line.endswith("Exchange")]
    per_site = [x for x in sent if "domain#" in x and "session_start#" not in x]
    assert per_site and all(x.startswith("Input [4]:") for x in per_site)


def test_member_filter_reaches_the_scan(spark):
    text = plan_text(members.find_members(spark, data_dir("0.001"), min_age=60))
    assert "PushedFilters: [IsNotNull(age), GreaterThanOrEqual(age,60)]" in text


def test_no_report_uses_python_evaluation(spark):
    folder = data_dir("0.001")
    for fn in (reports.parse_access_log_report, reports.log_quality_by_file,
               reports.access_log_with_province, reports.numeric_traffic_by_domain,
               reports.url_path_report, reports.hourly_pv_by_domain):
        assert "EvalPython" not in plan_text(fn(spark, folder)), fn.__name__
