"""Whole rows are shuffled only where their key may repeat."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kensa.plans import feeds, reports
from kensa.plans.landing import Landing

ROWS, WIDTH = 2000, 1000


def shuffled_bytes(node) -> int:
    """Bytes that a finished plan wrote into shuffles."""
    name = node.getClass().getSimpleName()
    if name == "AdaptiveSparkPlanExec":
        return shuffled_bytes(node.executedPlan())
    if name.endswith("QueryStageExec"):
        return shuffled_bytes(node.plan())
    own = node.metrics().apply("dataSize").value() if name == "ShuffleExchangeExec" else 0
    children = node.children()
    return own + sum(shuffled_bytes(children.apply(i)) for i in range(children.size()))


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    """Long rows with a key of their own each, and one key in two files."""
    feed = feeds.TRANSACTIONS
    ids = spark.range(ROWS).select(F.col("id").cast("string").alias("row_id"), F.lit("T_20240101.csv").alias("file_name"))
    again = spark.createDataFrame([("7", "T_20240102.csv")], "row_id string, file_name string")
    text = F.concat(F.lpad("row_id", WIDTH, "x"), "file_name")
    rows = ids.union(again).select("row_id", *[(text if c == "product_name" else F.lit(None).cast("string")).alias(c)
                                               for c in feed.names[1:]],
                                   "file_name", F.lit(dt.datetime(2024, 1, 3)).alias("file_modified_at"))
    folder = str(tmp_path_factory.mktemp("landing"))
    rows.repartition(4).write.parquet(f"{folder}/{feed.table}.parquet")
    return Landing(spark, folder)


@pytest.mark.parametrize("report, expected", [
    (lambda land: land.lines().filter("row_id = 7 or row_id = 8").selectExpr("int(row_id)", "right(product_name, 14)"),
     {(7, "T_20240102.csv"), (8, "T_20240101.csv")}),
    (lambda land: reports.file_load_summary(land.raw("transaction_data"), feeds.TRANSACTIONS).drop("file_date"),
     {("T_20240101.csv", ROWS, 0, ROWS, 0, ROWS - 1, 1), ("T_20240102.csv", 1, 0, 1, 0, 1, 0)}),
    (lambda land: reports.duplicate_row_ids(land.raw("transaction_data")), {("7", 2, 2, 2)}),
], ids=["current lines", "file summary", "repeated ids"])
def test_rows_with_a_key_of_their_own_are_not_shuffled_whole(spark, landing, report, expected):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for more keys than can be broadcast
    try:
        found = report(landing)
        assert {tuple(r) for r in found.collect()} == expected
        assert shuffled_bytes(found._jdf.queryExecution().executedPlan()) < ROWS * WIDTH / 2
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
