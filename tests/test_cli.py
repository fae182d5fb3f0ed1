"""The command-line runner writes a job's result to a new folder."""

from __future__ import annotations

from logweave.__main__ import main
from tests.conftest import data_dir


def test_runner_writes_the_job_result(spark, tmp_dir):
    out = f"{tmp_dir}/top_urls"
    main(["weblog_reports.top_urls", data_dir("0.001"), out])
    written = spark.read.parquet(out).collect()
    assert [r["rank"] for r in written] == [1]
