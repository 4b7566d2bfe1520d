"""Run one report job from the command line.

    python -m fieldlens JOB BASE_DIR [--output PATH] [--format parquet|csv] [--show N]
    spark-submit --py-files fieldlens.zip -m fieldlens JOB BASE_DIR --output PATH

``JOB`` is the name of a function in ``fieldlens.jobs`` (``--list`` prints them).
With ``--output`` the result is written to a new folder at that path (an
existing path is an error, never overwritten); otherwise the first rows are
printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from fieldlens import jobs


def available_jobs() -> dict:
    """Every ``(spark, base_dir)`` job of ``fieldlens.jobs`` by name."""
    found = {}
    for name, func in inspect.getmembers(jobs, inspect.isfunction):
        if func.__module__ != jobs.__name__ or name.startswith("load_"):
            continue
        params = list(inspect.signature(func).parameters)
        if params[:2] == ["spark", "base_dir"]:
            found[name] = func
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fieldlens", description="Run one field-sales report job.")
    parser.add_argument("job", nargs="?", help="job name, as listed by --list")
    parser.add_argument("base_dir", nargs="?", help="folder holding sales_lines, rep_calls, workbooks, filter_presets")
    parser.add_argument("--output", help="new folder to write the result to")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    registry = available_jobs()
    if args.list:
        for name, func in sorted(registry.items()):
            summary = (func.__doc__ or "").strip().split("\n")[0]
            print(f"{name:32s} {summary}")
        return 0
    if not args.job or not args.base_dir:
        parser.error("JOB and BASE_DIR are required")
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see --list")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"fieldlens-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.base_dir)
    if args.output:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer.option("header", "true").csv(args.output)
        else:
            writer.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
