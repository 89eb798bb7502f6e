"""Sink for check results: dated, headed CSV reports.

A report of a dataset's checks is written to
``<dest>/<DATASET>_CheckResult_<yyyyMMdd-HHmmss>`` (a folder of CSV part
files, as Spark writes it); table suites prefix the layer:
``DWH_TRANSACTION_DATA_CheckResult_...``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REPORT_SCHEMA = ("dataset string, check_id string, metric string, value bigint, "
                 "outcome string, run_ts timestamp")


def report_name(dataset: str, run_ts: dt.datetime, layer: str | None = None) -> str:
    stamp = run_ts.strftime("%Y%m%d-%H%M%S")
    prefix = f"{layer.upper()}_" if layer else ""
    return f"{prefix}{dataset.upper()}_CheckResult_{stamp}"


def write_results(results: DataFrame, dest: str, dataset: str, run_ts: dt.datetime,
                  layer: str | None = None) -> str:
    """Write one suite's results as a headed CSV report; return its path."""
    path = f"{dest.rstrip('/')}/{report_name(dataset, run_ts, layer)}"
    (results.select(F.lit(dataset.upper()).alias("dataset"), "check_id", "metric",
                    "value", "outcome",
                    F.lit(run_ts).cast("timestamp").alias("run_ts"))
     .repartition(1)
     .write.mode("overwrite").option("header", True).csv(path))
    return path


def read_results(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Rows of written reports, typed."""
    return (spark.read.option("header", True).schema(REPORT_SCHEMA).csv(paths))
