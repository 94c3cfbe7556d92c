"""Run a named job over a folder of tables and write its result.

    python -m tablescope --list
    python -m tablescope rollup_daily /data/tables /out/rollup_daily --format parquet
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

PLAN_MODULES = ("timeseries", "profiling", "features", "service", "analysis", "files", "pipelines", "streams")


def jobs() -> dict:
    """Every public ``(spark, data_dir)`` function of the plan modules, by name."""
    found = {}
    for mod_name in PLAN_MODULES:
        module = importlib.import_module(f"tablescope.plans.{mod_name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tablescope", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("output", nargs="?", help="folder to write the result to (must not exist)")
    parser.add_argument("--format", default="parquet", choices=("parquet", "json", "csv"))
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[*]; default: from spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry or not args.data_dir or not args.output:
        parser.error("give a known job, a data folder and an output folder")
    from pyspark.sql import SparkSession

    from tablescope.session import RECOMMENDED_CONF
    builder = SparkSession.builder.appName(f"tablescope-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = registry[args.job](spark, args.data_dir)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", "true").csv(args.output)
    elif args.format == "json":
        writer.option("ignoreNullFields", "false").json(args.output)
    else:
        writer.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
