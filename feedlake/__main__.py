"""Run one feedlake job: ``python -m feedlake JOB DATA_DIR [--with NAME=VALUE ...] [--out PATH] [--show N]``.

The job's result is written as Parquet to ``--out`` when given, else printed (``--show`` rows). ``--with`` sets an argument of
the job, such as ``bucket=s3a://archive``. An entry of an argument that holds options follows a dot:
``kafka_options.subscribe=pins.raw``.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import SparkSession

from feedlake.jobs import JOBS


def job_arguments(job: Callable, settings: list[str]) -> dict:
    """The keyword arguments that ``NAME=VALUE`` settings give to ``job``. Numbers are read as such where the default is one."""
    known = {name: p.default for name, p in list(inspect.signature(job).parameters.items())[2:]}
    found: dict = {}
    for setting in settings:
        path, equals, value = setting.partition("=")
        name, dot, option = path.partition(".")
        if not equals or name not in known:
            raise ValueError(f"{setting!r} is no NAME=VALUE with one of these names: {', '.join(known) or 'none'}")
        if dot:
            found.setdefault(name, {})[option] = value
        else:
            found[name] = int(value) if type(known[name]) is int else value
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m feedlake", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir", help="folder holding the feed's tables")
    parser.add_argument("--with", dest="settings", action="append", default=[], metavar="NAME=VALUE", help="set an argument of the job")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    try:
        settings = job_arguments(JOBS[args.job], args.settings)
    except ValueError as error:
        parser.error(str(error))
    spark = SparkSession.builder.appName(f"feedlake-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.data_dir, **settings)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
