"""Run one job from the command line.

    spark-submit --py-files touchline.zip touchline/__main__.py campaign_mart s3://bucket/attribution
    python -m touchline visitors_daily /data/attribution --show 20
    python -m touchline funnel_paid /data/attribution --output s3://bucket/reports/funnel_paid

A job reads the four input tables from DATA_DIR. Its result is shown, or
written as Parquet to --output (which must not exist yet).
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from touchline.plans import jobs
from touchline.streaming import jobs as stream_jobs

_NOT_JOBS = {"dataset_folder", "stored_table", "data_inputs", "summary_of"}


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every batch job of :mod:`touchline.plans.jobs` and streaming job, by name."""
    found = {}
    for prefix, module in (("", jobs), ("streaming_", stream_jobs)):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in _NOT_JOBS:
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
                found[prefix + name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="touchline", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding sessions, leads, vk_ads and ya_ads")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing (default 20)")
    parser.add_argument("--output", help="write the result as Parquet to this new path")
    parser.add_argument("--shuffle-partitions", type=int, help="starting shuffle partition count")
    args = parser.parse_args(argv)
    if args.list:
        for name, fn in sorted(known.items()):
            print(f"{name:32} {(inspect.getdoc(fn) or '').splitlines()[0] if inspect.getdoc(fn) else ''}")
        return 0
    if args.job not in known or not args.data_dir:
        parser.error(f"give a job name and a data folder; jobs: {', '.join(sorted(known))}")
    from touchline.session import build_session

    spark = build_session(f"touchline {args.job}", args.shuffle_partitions)
    result = known[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
