"""Run one job from the command line and save its result.

    python -m logweave weblog_reports.traffic_by_domain /data/weblog /out/traffic_by_domain
    python -m logweave employees.emp_current_snapshot /data/hr --show 20

The job is `<module>.<function>` of logweave.plans, called with (spark, data_dir). The result is
written as Parquet to a new output folder (it must not exist), or printed with --show.
"""

from __future__ import annotations

import argparse
import importlib

from logweave.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m logweave", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function> in logweave.plans")
    parser.add_argument("data_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("out", nargs="?", help="new folder for the result (Parquet)")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"logweave.plans.{module_name}"), func_name)
    spark = build_session(f"logweave-{func_name}", args.master, args.shuffle_partitions)
    result = job(spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
