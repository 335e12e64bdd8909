"""Run one job from the command line.

    python -m commitlens daily_rollup /data/preconf --show 40
    python -m commitlens bidder_spend /data/preconf --output /data/reports/bidder_spend.parquet

The job is any function of ``commitlens.jobs`` taking (spark, base_dir). The
result is shown, written as Parquet, or both.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from commitlens import jobs, session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m commitlens", description="Run one commitlens job.")
    parser.add_argument("job", choices=job_names(), metavar="job", help="job name, one of: " + ", ".join(job_names()))
    parser.add_argument("base_dir", help="folder holding <table>.parquet")
    parser.add_argument("--output", help="write the result to this Parquet path (must not exist)")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 prints none)")
    args = parser.parse_args(argv)

    spark = session.configure(SparkSession.builder.appName(f"commitlens-{args.job}").getOrCreate())
    result = getattr(jobs, args.job)(spark, args.base_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
