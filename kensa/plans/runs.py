"""Scheduled runs: master landing, the daily run, restartable file loads and
the replay of a period of daily mart refreshes.

Every run keeps its tables in one ``TableStore``; each table write is a new
committed version that records the files applied so far, so a run stopped at
any point and started again skips what is committed and redoes the rest.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kensa.functions import parse
from kensa.operators import merge
from kensa.operators.tables import TableStore, partition_dir
from kensa.plans import feeds, loads, mart, suites
from kensa.plans.feeds import FILE_MODIFIED_AT, FILE_NAME, Feed
from kensa.sources.results import read_results, write_results


def file_list(raw: DataFrame) -> list[tuple]:
    """Distinct files of a feed in application order: (date, modified, name).

    This is metadata (one row per landed file), small enough for the driver."""
    files = (raw.groupBy(FILE_NAME).agg(F.max(FILE_MODIFIED_AT).alias("m"))
             .select(parse.file_date(FILE_NAME).alias("d"), "m", FILE_NAME))
    return sorted((tuple(r) for r in files.collect()),
                  key=lambda r: (r[0] or dt.date.min, r[1] or dt.datetime.min, r[2]))


class IncrementalFeedLoad:
    """Upsert a file feed into the warehouse in batches of files, in order,
    recording applied files with every committed version.

    ``run`` applies pending files ``batch_files`` at a time and may stop after
    ``max_batches`` (a later run continues).  A version that was being
    written when a run died has no commit marker and is ignored, so its files
    are still pending on restart.
    """

    def __init__(self, store: TableStore, feed: Feed):
        self.store, self.feed = store, feed

    def pending(self, raw: DataFrame) -> list[str]:
        done = self.store.applied_files(loads.WAREHOUSE, self.feed.table)
        return [name for _, _, name in file_list(raw) if name not in done]

    def run(self, raw: DataFrame, batch_files: int = 64, max_batches: int | None = None) -> int:
        """Apply pending files; return the number of batches applied."""
        pending = self.pending(raw)
        batches = [pending[i:i + batch_files] for i in range(0, len(pending), batch_files)]
        if max_batches is not None:
            batches = batches[:max_batches]
        for names in batches:
            rows = raw.filter(F.col(FILE_NAME).isin(*names))
            loads.apply_batch(self.store, rows, self.feed, files=names)
        return len(batches)

    def table(self) -> DataFrame | None:
        return loads.warehouse_rows(self.store, self.feed)


# ---------------------------------------------------------------------------
# Master landing
# ---------------------------------------------------------------------------

def load_masters(spark: SparkSession, store: TableStore, raw: dict[str, DataFrame],
                 run_ts: dt.datetime, reports: str) -> DataFrame:
    """Validate, stage and replace makers, area managers, post codes,
    customers and products, in that order.  Returns one row per master:
    table, rows loaded, checks run and checks failed."""
    suite_of = {
        "maker_master": lambda: suites.validate_makers(raw["maker_master"]),
        "area_managers": lambda: suites.validate_area_managers(raw["area_managers"]),
        "post_code_data": lambda: suites.validate_post_codes(raw["post_code_data"]),
        "customer_master": lambda: suites.validate_customers(raw["customer_master"],
                                                             raw["post_code_data"]),
        "product_master": lambda: suites.validate_products(raw["product_master"],
                                                           raw["maker_master"]),
    }
    summary = []
    for feed in feeds.MASTERS:
        path = write_results(suite_of[feed.table](), reports, feed.table, run_ts)
        outcomes = [r[0] for r in spark.read.option("header", True).csv(path).select("outcome").collect()]
        table = loads.replace_master(store, raw[feed.table], feed)
        summary.append((feed.table, table.count(), len(outcomes),
                        sum(1 for o in outcomes if o == "fail")))
    return spark.createDataFrame(summary, "table string, rows_loaded bigint, checks bigint, failed bigint")


# ---------------------------------------------------------------------------
# Daily run
# ---------------------------------------------------------------------------

DAILY_FEEDS = (feeds.TRANSACTIONS, feeds.PRECIPITATION, feeds.TEMPERATURE, feeds.RETURNS)


class DailyRun:
    """The daily landing of budgets, transactions, weather and returns,
    followed by layer checks, the mart refresh and its reconciliation."""

    def __init__(self, spark: SparkSession, store: TableStore, reports: str):
        self.spark, self.store, self.reports = spark, store, reports

    def _day_rows(self, raw: DataFrame, day: dt.date) -> DataFrame:
        return raw.filter(parse.arrival_date(FILE_NAME) <= F.lit(day))

    def bootstrap(self, raw: dict[str, DataFrame], before: dt.date) -> None:
        """Load every file dated before ``before`` in one batch per feed."""
        for feed in DAILY_FEEDS:
            rows = raw[feed.table].filter(parse.arrival_date(FILE_NAME) < F.lit(before))
            loads.apply_batch(self.store, rows, feed)

    def run(self, raw: dict[str, DataFrame], masters: dict[str, DataFrame], day,
            run_ts: dt.datetime | None = None) -> DataFrame:
        """One daily run for ``day``; returns the check results of the run
        (suite, check_id, metric, value, outcome)."""
        day = mart.as_date(day)
        run_ts = run_ts or dt.datetime.combine(day, dt.time(23, 0))
        results: dict[str, DataFrame] = {}

        def report(item):
            name, df = item
            path = write_results(df, self.reports, name.replace("validate_", ""), run_ts)
            return (read_results(self.spark, [path])
                    .select(F.lit(name).alias("suite"), "check_id", "metric", "value", "outcome"))

        def reported() -> list[DataFrame]:
            """Write the reports so far.  They are independent jobs; running a few at once
            keeps the cores busy."""
            with ThreadPoolExecutor(max_workers=4) as pool:
                written = list(pool.map(report, results.items()))
            results.clear()
            return written

        # 1. feed checks on the day's files and the budget feed, before anything lands
        todays = {f.table: raw[f.table].filter(parse.file_date(F.col(FILE_NAME)) == F.lit(day))
                  for f in DAILY_FEEDS}
        results["validate_budget_feed"] = suites.validate_budgets(raw["budget_master"],
                                                                  masters["area_managers"])
        results["validate_transaction_feed"] = suites.validate_transactions(
            todays["transaction_data"], masters["customer_master"], masters["post_code_data"],
            masters["area_managers"], masters["product_master"])
        results["validate_precipitation_feed"] = suites.validate_precipitation(todays["precipitation_obs"])
        results["validate_temperature_feed"] = suites.validate_temperature(todays["temperature_obs"])
        results["validate_return_feed"] = suites.validate_returns(todays["return_marks"])
        parts = reported()
        # 2. land: budgets whole, file feeds from the files not yet applied
        loads.load_budgets(self.spark, self.store, raw["budget_master"])
        for feed in DAILY_FEEDS:
            IncrementalFeedLoad(self.store, feed).run(self._day_rows(raw[feed.table], day),
                                                      batch_files=10_000)
        # 3. layer checks
        staged = {f.table: loads.typed_feed(todays[f.table], f, keep_file=False) for f in DAILY_FEEDS}
        results["validate_staging_keys"] = suites.validate_keys(
            {"transaction": (staged["transaction_data"], ["row_id"]),
             "return": (staged["return_marks"], ["order_id"]),
             "precipitation": (staged["precipitation_obs"], list(feeds.WEATHER_KEY)),
             "temperature": (staged["temperature_obs"], list(feeds.WEATHER_KEY))},
            surplus={"transaction.order_product": (staged["transaction_data"], ["order_id", "product_id"])})
        lines = loads.warehouse_rows(self.store, feeds.TRANSACTIONS)
        typed_masters = {f.table: f.typed(masters[f.table]) for f in feeds.MASTERS}
        results["validate_warehouse_transactions"] = suites.validate_warehouse_transactions(
            lines, staged["transaction_data"], typed_masters["customer_master"],
            typed_masters["post_code_data"], typed_masters["area_managers"],
            typed_masters["product_master"], day)
        results["validate_warehouse_keys"] = suites.validate_keys(
            {"return": (loads.warehouse_rows(self.store, feeds.RETURNS), ["order_id"]),
             "precipitation": (loads.warehouse_rows(self.store, feeds.PRECIPITATION), list(feeds.WEATHER_KEY)),
             "temperature": (loads.warehouse_rows(self.store, feeds.TEMPERATURE), list(feeds.WEATHER_KEY))})
        # 4. mart refresh and reconciliation
        budgets = loads.warehouse_rows(self.store, feeds.BUDGETS)
        returns = loads.warehouse_rows(self.store, feeds.RETURNS)
        fresh = mart.daily_area_sales(lines, budgets, returns, day)
        refreshed = refresh_mart(self.store, fresh, day)
        recon = suites.reconcile_distinct_days(refreshed, lines, mart.window_start(day))
        results["validate_mart_days"] = recon.select("check_id", F.lit("reconcile").alias("metric"),
                                                     "value", "outcome")
        parts += reported()
        return reduce(DataFrame.unionByName, parts)


MART_TABLE = "daily_area_sales"


def refresh_mart(store: TableStore, fresh: DataFrame, as_of,
                 days: int = mart.WINDOW_DAYS) -> DataFrame:
    """Replace the mart rows dated on or after ``as_of - days`` with ``fresh``
    and keep older rows.

    The mart is partitioned by order month.  Only the months from the window
    start onward are rewritten (carrying the older days of the first month);
    earlier months stay in the versions that hold them, and a rewritten month
    left without rows disappears from the table."""
    since = mart.window_start(as_of, days)
    fresh = mart.with_order_month(fresh).filter(F.col("order_day") >= F.lit(since))
    column = "order_month"
    current = store.read(loads.WAREHOUSE, MART_TABLE)
    if current is None:
        store.write(loads.WAREHOUSE, MART_TABLE, fresh, partition_by=(column,))
    else:
        first = since.strftime("%Y-%m")
        prefix = f"{column}="
        touched = [f for f in store.partitions(loads.WAREHOUSE, MART_TABLE)
                   if f[len(prefix):] >= first and f != partition_dir(column, None)]
        kept = current.filter((F.col(column) >= F.lit(first)) & (F.col("order_day") < F.lit(since)))
        new = kept.unionByName(fresh.select(*current.columns))
        store.write_partitions(loads.WAREHOUSE, MART_TABLE, new, column, touched)
    return store.read(loads.WAREHOUSE, MART_TABLE).select(*mart.MART_COLUMNS)


# ---------------------------------------------------------------------------
# Replay of a period of daily runs in one pass
# ---------------------------------------------------------------------------

def _version_intervals(raw: DataFrame, feed: Feed, end: dt.date) -> DataFrame:
    """Per key, each version that some end-of-day state holds, with the
    interval of file dates ``[valid_from, valid_to)`` during which it is the
    current one (``valid_to`` NULL: still current).  Files dated after
    ``end`` are not seen."""
    seen = raw.filter(parse.arrival_date(FILE_NAME) <= F.lit(end))
    current_per_file = loads.feed_batch_versions(seen, feed)
    day = parse.arrival_date(F.col(merge.ORDER).getField("file_name"))
    per_day = (current_per_file.groupBy(*feed.key, day.alias("valid_from"))
               .agg(F.max_by(merge.VERSION, merge.ORDER).alias(merge.VERSION)))
    w = Window.partitionBy(*feed.key).orderBy("valid_from")
    return per_day.withColumn("valid_to", F.lead("valid_from").over(w))


def replay_daily_mart(raw_lines: DataFrame, raw_returns: DataFrame, budgets: DataFrame,
                      start, end, days: int = mart.WINDOW_DAYS) -> DataFrame:
    """The mart left by daily runs from ``start`` to ``end`` (mart empty before
    ``start``), computed in one pass.

    The run of day r rebuilds order days on or after r - days from the files
    dated on or before r, so the final row of order day d comes from the
    state of cutoff c(d) = min(d + days, end).  A line version (or return
    mark) counts for day d when it is current at c(d): its file date is on or
    before c(d) and no later version arrived by then.  Versions are windowed
    per key (a handful per key), so the replay is one pass over the feeds
    instead of one warehouse rewrite per day.
    """
    start, end = mart.as_date(start), mart.as_date(end)
    first_day = start - dt.timedelta(days=days)
    # only row ids with a version ordered on or after the first mart day matter
    feed = feeds.TRANSACTIONS
    key = feeds.typed_value(F.col("row_id"), feed.kind("row_id"))
    day = feeds.typed_value(F.col("order_day"), feed.kind("order_day"))
    recent = (raw_lines.filter(day >= F.lit(first_day)).select(key.alias("_recent_key"))
              .filter(F.col("_recent_key").isNotNull()).distinct())
    raw_lines = raw_lines.join(recent, key == F.col("_recent_key"), "left_semi")
    versions = _version_intervals(raw_lines, feeds.TRANSACTIONS, end)
    typed = feeds.TRANSACTIONS.typed(versions.select(f"{merge.VERSION}.*", "valid_from", "valid_to"),
                                     keep=("valid_from", "valid_to"))
    cutoff = F.least(F.date_add("order_day", days), F.lit(end))
    lines = typed.filter((F.col("order_day") >= F.lit(first_day))
                         & (F.col("valid_from") <= cutoff)
                         & (F.col("valid_to").isNull() | (F.col("valid_to") > cutoff)))
    per_order = (lines.groupBy("order_day", "area", "order_id")
                 .agg(F.sum("sales").alias("sales"), F.sum("profit").alias("profit"),
                      F.sum("quantity").alias("quantity"))
                 .withColumn("_cutoff", F.least(F.date_add("order_day", days), F.lit(end))))
    marks = _version_intervals(raw_returns, feeds.RETURNS, end)
    marks = (marks.filter(F.col(merge.VERSION).getField("return_flag") == mart.RETURNED_MARK)
             .select("order_id", "valid_from", "valid_to"))
    returned = per_order.join(marks, "order_id", "left").withColumn(
        "_returned", F.col("valid_from").isNotNull() & (F.col("valid_from") <= F.col("_cutoff"))
        & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("_cutoff"))))
    per_order = (returned.groupBy("order_day", "area", "order_id")
                 .agg(F.first("sales").alias("sales"), F.first("profit").alias("profit"),
                      F.first("quantity").alias("quantity"),
                      F.max(F.col("_returned").cast("int")).alias("_returned")))
    per_order = per_order.withColumn("_returned", F.when(F.col("_returned") == 1, F.lit(1)))
    return mart.mart_from_orders(per_order, budgets)
