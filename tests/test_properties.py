"""Properties: idempotent upserts and refreshes, suites independent of
partitioning, aggregation before every shuffle of a batch resolution."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kensa.operators import checks as C
from kensa.operators import merge
from kensa.operators.suite import run_suite
from kensa.plans import loads

from test_merge import SCHEMA, TINY

ROWS = st.lists(st.tuples(st.sampled_from(["1", "2", "3", "x", None]), st.sampled_from(["a", "b", None]),
                          st.integers(1, 4)), min_size=1, max_size=12)


def as_rows(items):
    return [(k, v, None, f"TINY_2024010{d}.csv", dt.datetime(2024, 1, d)) for k, v, d in items]


@settings(max_examples=8, deadline=None)
@given(ROWS, ROWS)
def test_upsert_latest_is_idempotent(spark, first, second):
    a = loads.feed_batch(spark.createDataFrame(as_rows(first), SCHEMA), TINY).current
    b = loads.feed_batch(spark.createDataFrame(as_rows(second), SCHEMA), TINY).current
    once = merge.upsert_latest(a, b, ["k"])
    twice = merge.upsert_latest(once, b, ["k"])
    rows = lambda df: sorted((int(r["k"]), r["v"] or "") for r in df.collect())
    assert rows(once) == rows(twice)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(0, 9)), min_size=1, max_size=20))
def test_refresh_window_is_idempotent(spark, items):
    base = dt.date(2024, 1, 1)
    target = spark.createDataFrame([(base + dt.timedelta(days=d), v) for d, v in items], "d date, v int")
    fresh = spark.createDataFrame([(base + dt.timedelta(days=d), v + 1) for d, v in items if d >= 20],
                                  "d date, v int")
    since = base + dt.timedelta(days=20)
    once = merge.refresh_window(target, fresh, "d", since)
    twice = merge.refresh_window(once, fresh, "d", since)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_suite_does_not_depend_on_partitioning(spark):
    df = spark.createDataFrame([(i % 11, None if i % 4 == 0 else f"v{i % 6}") for i in range(200)],
                               "a int, b string")
    checks = [C.missing("b"), C.duplicates(["a"]), C.surplus_rows(["a", "b"], "s"),
              C.invalid("b", F.col("b") != "v1")]
    one = sorted(tuple(r) for r in run_suite(df.repartition(1), checks).collect())
    many = sorted(tuple(r) for r in run_suite(df.repartition(7, "b"), checks).collect())
    assert one == many


def test_batch_resolution_aggregates_before_each_shuffle(spark):
    # made-up batch where one key holds most rows, spread over two files
    rows = [("1", "a" if i % 3 else "b", None, f"TINY_2024010{1 + i % 2}.csv",
             dt.datetime(2024, 1, 1 + i % 2)) for i in range(200)]
    rows += [(str(k), "z", None, "TINY_20240101.csv", dt.datetime(2024, 1, 1)) for k in range(2, 30)]
    df = spark.createDataFrame(rows, SCHEMA)
    current = loads.feed_batch(df, TINY).current
    plan = current._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan and "partial_max_by" in plan
    assert {int(r["k"]) for r in current.collect()} == set(range(2, 30))  # key 1 conflicts in both files
