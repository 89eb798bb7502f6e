"""Landing CSV reads and writes, file listings, archives and copies on small
made-up rows."""

import datetime as dt
import os
import tempfile

import pytest
from kensa.sources.results import read_results, write_results


def write_text(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_result_reports_are_named_and_read_back(spark):
    folder = tempfile.mkdtemp(prefix="kensa-rep-")
    results = spark.createDataFrame([("missing_count:a", "missing_count", 3, "fail")],
                                    "check_id string, metric string, value bigint, outcome string")
    path = write_results(results, folder, "maker_master", dt.datetime(2024, 12, 31, 23, 59, 59), layer="dwh")
    assert path.endswith("DWH_MAKER_MASTER_CheckResult_20241231-235959")
    back = read_results(spark, [path]).collect()
    assert [(r["dataset"], r["value"], r["run_ts"]) for r in back] == [
        ("MAKER_MASTER", 3, dt.datetime(2024, 12, 31, 23, 59, 59))]
