"""Run one job from the command line, for example under ``spark-submit``.

    python -m ledgerflow bank.scheduled_mart_run /data/bank \\
        --param run=2026-03-02T06:00:00+00:00 --lake /shared/lake --output /shared/out/mart

The job is named as ``<module>.<function>`` of ``ledgerflow.plans`` or
``ledgerflow.streaming``.  Its result is written as Parquet to ``--output``,
or a sample is printed.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

PACKAGES = ("ledgerflow.plans", "ledgerflow.streaming")


def resolve(job: str):
    """The job function named ``<module>.<function>``."""
    module_name, _, function = job.rpartition(".")
    for package in PACKAGES:
        try:
            module = importlib.import_module(f"{package}.{module_name}")
        except ModuleNotFoundError:
            continue
        fn = getattr(module, function, None)
        if callable(fn) and not function.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {job!r}")


def _value(text: str):
    """A parameter value: an integer or a number when it reads as one, else the text."""
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerflow", description="Run one ledgerflow job.")
    parser.add_argument("job", help="<module>.<function>, e.g. bank.balance_mart")
    parser.add_argument("base_dir", help="folder holding the source tables (<table>.parquet)")
    parser.add_argument("--lake", help="root folder of written tables (shared storage)")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                        help="a job parameter; numbers are read as numbers")
    parser.add_argument("--output", help="write the result here as Parquet, replacing it")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    fn = resolve(args.job)
    kwargs = {name: _value(value) for name, value in (p.split("=", 1) for p in args.param)}
    if args.lake:
        kwargs["lake"] = args.lake
    spark = SparkSession.builder.appName(f"ledgerflow {args.job}").getOrCreate()
    result = fn(spark, args.base_dir, **kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
