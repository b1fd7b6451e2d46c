"""Run one job from the command line.

    spark-submit --conf spark.checkpoint.dir=hdfs:///shared/aerolog \\
        -m aerolog monthly_punctuality /data/airline /data/out/monthly

or locally ``python -m aerolog monthly_punctuality /data/airline``.  The job
reads the tables of the data folder, or text files when their paths are given:

    python -m aerolog monthly_punctuality_report --flights '/data/*.csv' --out /data/out/monthly

A job that writes text leaves its lines in ``lines`` and the rejected rows in
``rejects`` of the output folder.  The result of any other job is written there
as Parquet, or its first rows are shown when no folder is given.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from aerolog.plans import analyses, exploration, headline, streams, tables, text_reports
from aerolog.sources.tables import TextFiles

PLAN_MODULES = (headline, analyses, tables, exploration, streams, text_reports)
TEXT_OPTIONS = {"flights": "flight lines", "carriers": "quoted carrier rows", "airports": "quoted airport rows", "text_lines": "log lines", "flight_lines": "a new delivery of flight lines"}


def find_job(name: str):
    for module in PLAN_MODULES:
        job = getattr(module, name, None)
        if callable(job) and getattr(job, "__module__", "") == module.__name__ and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="aerolog", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, e.g. monthly_punctuality")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("out_dir", nargs="?", help="folder to write the result to (must not exist)")
    parser.add_argument("--out", help="the same, for runs on text files")
    for name, what in TEXT_OPTIONS.items():
        parser.add_argument(f"--{name.replace('_', '-')}", help=f"text files with {what}")
    args = parser.parse_args(argv)
    paths = {name: getattr(args, name) for name in TEXT_OPTIONS if getattr(args, name)}
    if bool(paths) == bool(args.data_dir):
        parser.error("give either a data folder or text files")
    job, out = find_job(args.job), args.out_dir or args.out
    source = TextFiles(**paths) if paths else args.data_dir
    spark = SparkSession.builder.appName(f"aerolog-{args.job}").getOrCreate()
    if out and "out" in inspect.signature(job).parameters:
        job(spark, source, out=out)
        return
    result = job(spark, source)
    if out:
        result.write.mode("errorifexists").parquet(out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
