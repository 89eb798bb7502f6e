"""Run one job from the command line:

    python -m kensa daily_area_sales /data/landing --out /data/marts/daily \\
        --param as_of=2024-12-01

(on a cluster: ``spark-submit --py-files kensa.zip kensa/__main__.py ...``).

The job's result is written as Parquet to ``--out`` (or shown when omitted).
Parameters are passed as ``name=value``; the value is read as the kind that the
parameter's default has.  Dates are ISO dates.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from kensa.plans import jobs


def job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not n.startswith("_")
                  and list(inspect.signature(f).parameters)[:2] == ["spark", "landing"])


def read_parameter(job: str, text: str) -> tuple[str, object]:
    """The name and typed value of a ``name=value`` argument of a job."""
    name, _, value = text.partition("=")
    parameter = inspect.signature(getattr(jobs, job)).parameters.get(name)
    if parameter is None:
        raise ValueError(f"{job} has no parameter {name}")
    kind = type(parameter.default)
    if kind is bool:
        if value.lower() not in ("true", "false"):
            raise ValueError(f"{name} must be true or false")
        return name, value.lower() == "true"
    return name, kind(value) if kind in (int, float) else value


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="kensa", description="Run a kensa job over a landing folder.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("landing", help="folder holding <table>.parquet for each feed")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--param", action="append", default=[], help="name=value, repeatable")
    args = parser.parse_args(argv)
    params = dict(read_parameter(args.job, p) for p in args.param)
    spark = SparkSession.builder.appName(f"kensa-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.landing, **params)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
