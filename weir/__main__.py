"""Command line: run a job over the tables under a root folder.

    python -m weir list
    python -m weir run JOB ROOT [--out PATH] [--format parquet|csv|json] [--show N]
    spark-submit --py-files weir.zip weir/__main__.py run JOB ROOT --out PATH

Under spark-submit the cluster's session is used; without a configured master a
local session is started.  With ``--out`` the result is written (replacing
earlier output); otherwise the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from pyspark import SparkConf
from pyspark.sql import SparkSession

from weir.jobs import table_jobs
from weir.session import local_session


def session() -> SparkSession:
    if SparkConf().contains("spark.master"):
        return SparkSession.builder.appName("weir").getOrCreate()
    return local_session()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="weir", description="Run a weir job over a folder of tables.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("root", help="folder holding the tables as <name>.parquet")
    run.add_argument("--out", help="write the result here instead of printing it")
    run.add_argument("--format", default="parquet", choices=("parquet", "csv", "json"))
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    jobs = table_jobs()
    if args.command == "list":
        for name, fn in sorted(jobs.items()):
            doc = (fn.__doc__ or "").strip().split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'python -m weir list'")
    spark = session()
    result = jobs[args.job](spark, args.root)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
