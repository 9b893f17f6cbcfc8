"""Command line: run one job over a delivery folder.

    python -m keyloom list
    python -m keyloom run <job> <delivery folder> [--show N] [--output PATH]

A job is any ``run_<job>`` function of :mod:`keyloom.plans` or
:mod:`keyloom.streaming.keywords`. Without ``--output`` the first rows are
shown; with it the result is written there as Parquet.
"""

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from keyloom.plans import (
    careers, corrections, history, labor, maintenance, messages, music, search, search_index, weather)
from keyloom.streaming import keywords

MODULES = (music, careers, history, maintenance, corrections, labor, weather, search, search_index, messages, keywords)


def jobs() -> dict:
    """Job name -> its ``run_`` function, found in the job modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("run_") and fn.__module__ == module.__name__:
                found[name[4:]] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="keyloom")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job over a delivery folder")
    run.add_argument("job")
    run.add_argument("folder")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--output")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").split("\n")[0]
            print(f"{name:45s} {doc}")
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see `python -m keyloom list`")
    spark = SparkSession.builder.appName(f"keyloom-{args.job}").getOrCreate()
    result = available[args.job](spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
