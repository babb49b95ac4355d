"""Command line: run one job over a tables folder and show or save its result.

    python -m trialkit --list
    python -m trialkit trials_by_type_phase /data/registry --show 20
    python -m trialkit registry_load /data/registry --output /data/out/studies

Jobs are the ``*_job(spark, tables_dir)`` functions of ``trialkit.plans`` and
``trialkit.streaming``, named without the ``_job`` suffix.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_PACKAGES = ("trialkit.plans", "trialkit.streaming")


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job entry point, by name."""
    jobs = {}
    for package_name in _PACKAGES:
        package = importlib.import_module(package_name)
        for info in pkgutil.iter_modules(package.__path__):
            module = importlib.import_module(f"{package_name}.{info.name}")
            for name, fn in inspect.getmembers(module, inspect.isfunction):
                if name.endswith("_job") and fn.__module__ == module.__name__:
                    jobs[name[: -len("_job")]] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="trialkit", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--output", help="write the result here as Parquet instead of printing")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").split("\n")[0]
            print(f"{name:40s} {doc}")
        return 0
    if args.job not in jobs or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables folder; see --list")

    spark = SparkSession.builder.appName(f"trialkit-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    elif args.show:
        result.show(args.show, truncate=False)
    return 0
