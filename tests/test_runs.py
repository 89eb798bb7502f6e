"""Restartable loads, the daily run loop and the one-pass replay."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from kensa.functions import parse
from kensa.operators.tables import TableStore
from kensa.plans import feeds, jobs, loads, mart, runs
from kensa.plans.landing import Landing
from kensa.session import new_workspace

from compare import rows_of_spark


def test_resume_after_crash_equals_full_load(spark, sf0001):
    raw = Landing(spark, sf0001).raw(feeds.TRANSACTIONS)
    root = new_workspace(spark, "resume-test")
    loader = runs.IncrementalFeedLoad(TableStore(spark, root), feeds.TRANSACTIONS)
    loader.run(raw, batch_files=100, max_batches=2)
    # a run that died while writing its version leaves an uncommitted folder
    broken = os.path.join(root.replace("file:", ""), "dwh", "transaction_data", "v=00000099")
    os.makedirs(broken)
    loader2 = runs.IncrementalFeedLoad(TableStore(spark, root), feeds.TRANSACTIONS)
    assert loader2.run(raw, batch_files=100) > 0
    assert loader2.run(raw, batch_files=100) == 0
    full = jobs.load_transactions(spark, sf0001)
    cols = feeds.TRANSACTIONS.names
    assert rows_of_spark(loader2.table(), cols) == rows_of_spark(full, cols)


def test_replay_equals_daily_runs(spark, sf0001):
    land = Landing(spark, sf0001)
    start, end = dt.date(2024, 12, 20), dt.date(2024, 12, 31)
    store = TableStore(spark, new_workspace(spark, "replay-test"))
    budgets = land.budgets()
    tx, rt = land.raw(feeds.TRANSACTIONS), land.raw(feeds.RETURNS)
    day = start
    while day <= end:
        seen = F.lit(day)
        for feed, raw in ((feeds.TRANSACTIONS, tx), (feeds.RETURNS, rt)):
            rows = raw.filter(parse.file_date(F.col(feeds.FILE_NAME)) <= seen)
            runs.IncrementalFeedLoad(store, feed).run(rows, batch_files=10_000)
        fresh = mart.daily_area_sales(loads.warehouse_rows(store, feeds.TRANSACTIONS), budgets,
                                      loads.warehouse_rows(store, feeds.RETURNS), day)
        looped = runs.refresh_mart(store, fresh, day)
        day += dt.timedelta(days=1)
    one_pass = runs.replay_daily_mart(tx, rt, budgets, start, end)
    cols = list(mart.MART_COLUMNS)
    assert rows_of_spark(one_pass, cols) == rows_of_spark(looped, cols)


def test_order_day_filter_reaches_warehouse_scan(spark, sf0001):
    store = TableStore(spark, new_workspace(spark, "pushdown"))
    loads.apply_batch(store, Landing(spark, sf0001).raw(feeds.TRANSACTIONS), feeds.TRANSACTIONS)
    lines = loads.warehouse_rows(store, feeds.TRANSACTIONS)
    fresh = mart.daily_area_sales(lines, Landing(spark, sf0001).budgets(),
                                  Landing(spark, sf0001).returns(), dt.date(2024, 12, 1))
    plan = fresh._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(order_day), GreaterThanOrEqual(order_day" in plan
    assert "EvalPython" not in plan


def test_daily_upsert_rewrites_only_touched_months(spark, sf0001):
    raw = Landing(spark, sf0001).raw(feeds.TRANSACTIONS)
    store = TableStore(spark, new_workspace(spark, "partial"))
    fd = parse.file_date(F.col(feeds.FILE_NAME))
    day = raw.agg(F.max(fd)).first()[0]
    loads.apply_batch(store, raw.filter(fd < F.lit(day)), feeds.TRANSACTIONS)
    first = store.partitions(loads.WAREHOUSE, feeds.TRANSACTIONS.table)
    loads.apply_batch(store, raw.filter(fd == F.lit(day)), feeds.TRANSACTIONS)
    after = store.partitions(loads.WAREHOUSE, feeds.TRANSACTIONS.table)
    rewritten = {f for f, v in after.items() if first.get(f) != v}
    assert 0 < len(rewritten) < len(first) / 4
    full = jobs.load_transactions(spark, sf0001)
    cols = feeds.TRANSACTIONS.names
    assert rows_of_spark(loads.warehouse_rows(store, feeds.TRANSACTIONS), cols) == \
        rows_of_spark(raw.sparkSession.createDataFrame([], full.schema).unionByName(full), cols)


def test_feed_reports_exist_before_anything_lands(spark, sf0001, tmp_path):
    class Closed(TableStore):
        """A warehouse that takes no table."""
        def write(self, *args, **kwargs):
            raise RuntimeError("closed")

    land = Landing(spark, sf0001)
    raw = {f.table: land.raw(f) for f in feeds.ALL_FEEDS}
    with pytest.raises(RuntimeError, match="closed"):
        runs.DailyRun(spark, Closed(spark, str(tmp_path / "tables")), str(tmp_path / "reports")).run(raw, raw, "2024-12-30")
    names = {name.split("_FEED_")[0] for name in os.listdir(tmp_path / "reports")}
    assert names == {"BUDGET", "TRANSACTION", "PRECIPITATION", "TEMPERATURE", "RETURN"}
