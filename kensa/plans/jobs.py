"""Runnable jobs over a landing folder.

Each function takes a ``SparkSession`` and the landing folder that holds the
feeds as ``<table>.parquet`` and returns a DataFrame.  Jobs that write
(staging, warehouse, mart, reports) do so in a new workspace under the
session's shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kensa.functions import parse
from kensa.operators import merge
from kensa.operators.declared import ColumnCheck, QueryCheck, query, run_checks
from kensa.operators.suite import QualityGateError
from kensa.operators.suite import quality_gate as gate
from kensa.operators.tables import TableStore
from kensa.plans import feeds, loads, mart, models, repairs, reports, runs, suites, trends
from kensa.plans.landing import Landing
from kensa.session import new_workspace
from kensa.sources import files
from kensa.sources.results import read_results, write_results

# Dates the jobs run on when no date is given: the last days of the landed
# history, so that windows hold data.
DEFAULT_AS_OF = dt.date(2024, 12, 1)
DEFAULT_RUN_DATE = dt.date(2024, 12, 30)


def _store(spark: SparkSession, name: str) -> TableStore:
    return TableStore(spark, new_workspace(spark, name))


# ---------------------------------------------------------------------------
# Loads
# ---------------------------------------------------------------------------

def load_transactions(spark: SparkSession, landing: str) -> DataFrame:
    """Land every transaction file, in file order, into the warehouse."""
    return loads.load_file_feed(spark, _store(spark, "load-transactions"),
                                Landing(spark, landing).raw(feeds.TRANSACTIONS), feeds.TRANSACTIONS)


def load_returns(spark: SparkSession, landing: str) -> DataFrame:
    return loads.load_file_feed(spark, _store(spark, "load-returns"),
                                Landing(spark, landing).raw(feeds.RETURNS), feeds.RETURNS)


def load_precipitation(spark: SparkSession, landing: str) -> DataFrame:
    return loads.load_file_feed(spark, _store(spark, "load-precipitation"),
                                Landing(spark, landing).raw(feeds.PRECIPITATION), feeds.PRECIPITATION)


def load_temperature(spark: SparkSession, landing: str) -> DataFrame:
    return loads.load_file_feed(spark, _store(spark, "load-temperature"),
                                Landing(spark, landing).raw(feeds.TEMPERATURE), feeds.TEMPERATURE)


def load_budgets(spark: SparkSession, landing: str) -> DataFrame:
    return loads.load_budgets(spark, _store(spark, "load-budgets"),
                              Landing(spark, landing).raw(feeds.BUDGETS))


def _replace(spark: SparkSession, landing: str, feed: feeds.Feed) -> DataFrame:
    return loads.replace_master(_store(spark, f"load-{feed.table}"),
                                Landing(spark, landing).raw(feed), feed)


def load_customer_master(spark: SparkSession, landing: str) -> DataFrame:
    return _replace(spark, landing, feeds.CUSTOMERS)


def load_product_master(spark: SparkSession, landing: str) -> DataFrame:
    return _replace(spark, landing, feeds.PRODUCTS)


def load_post_codes(spark: SparkSession, landing: str) -> DataFrame:
    return _replace(spark, landing, feeds.POST_CODES)


def load_makers(spark: SparkSession, landing: str) -> DataFrame:
    return _replace(spark, landing, feeds.MAKERS)


def load_area_managers(spark: SparkSession, landing: str) -> DataFrame:
    return _replace(spark, landing, feeds.AREA_MANAGERS)


# ---------------------------------------------------------------------------
# Daily mart
# ---------------------------------------------------------------------------

def daily_area_sales(spark: SparkSession, landing: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Refresh the daily area mart for ``as_of`` from the current lines,
    budgets and return marks, and return the mart."""
    land = Landing(spark, landing)
    lines = land.lines_since(mart.window_start(as_of))
    fresh = mart.daily_area_sales(lines, land.budgets(), land.returns(), as_of)
    return runs.refresh_mart(_store(spark, "daily-mart"), fresh, as_of)


# ---------------------------------------------------------------------------
# Check suites
# ---------------------------------------------------------------------------

def _report(spark: SparkSession, results: DataFrame, dataset: str, run_ts=None,
            layer: str | None = None, dest: str | None = None) -> DataFrame:
    """Write a suite's results as a dated CSV report and return them read back."""
    run_ts = run_ts or dt.datetime.now().replace(microsecond=0)
    dest = dest or new_workspace(spark, "reports")
    path = write_results(results, dest, dataset, run_ts, layer)
    return read_results(spark, [path]).select(*results.columns)


FEED_SUITES = {
    "validate_maker_feed": ("maker_master", lambda raw: suites.validate_makers(raw(feeds.MAKERS))),
    "validate_area_manager_feed": ("area_managers",
                                   lambda raw: suites.validate_area_managers(raw(feeds.AREA_MANAGERS))),
    "validate_post_code_feed": ("post_code_data", lambda raw: suites.validate_post_codes(raw(feeds.POST_CODES))),
    "validate_customer_feed": ("customer_master", lambda raw: suites.validate_customers(
        raw(feeds.CUSTOMERS), raw(feeds.POST_CODES))),
    "validate_product_feed": ("product_master", lambda raw: suites.validate_products(
        raw(feeds.PRODUCTS), raw(feeds.MAKERS))),
    "validate_budget_feed": ("budget_master", lambda raw: suites.validate_budgets(
        raw(feeds.BUDGETS), raw(feeds.AREA_MANAGERS))),
    "validate_transaction_feed": ("transaction_data", lambda raw: suites.validate_transactions(
        raw(feeds.TRANSACTIONS), raw(feeds.CUSTOMERS), raw(feeds.POST_CODES),
        raw(feeds.AREA_MANAGERS), raw(feeds.PRODUCTS))),
    "validate_return_feed": ("return_marks", lambda raw: suites.validate_returns(raw(feeds.RETURNS))),
    "validate_precipitation_feed": ("precipitation_obs", lambda raw: suites.validate_precipitation(
        raw(feeds.PRECIPITATION))),
    "validate_temperature_feed": ("temperature_obs", lambda raw: suites.validate_temperature(
        raw(feeds.TEMPERATURE))),
}


def feed_suite_results(spark: SparkSession, landing: str,
                       names=tuple(FEED_SUITES)) -> dict[str, tuple[str, DataFrame]]:
    """Feed suites as lazy result tables: suite name -> (table, results)."""
    raw = Landing(spark, landing).raw
    return {name: (FEED_SUITES[name][0], FEED_SUITES[name][1](raw)) for name in names}


def _feed_suite(name: str):
    def job(spark: SparkSession, landing: str, run_ts=None) -> DataFrame:
        table, results = feed_suite_results(spark, landing, (name,))[name]
        return _report(spark, results, table, run_ts)
    job.__name__ = name
    return job


def validate_maker_feed(spark: SparkSession, landing: str, run_ts=None) -> DataFrame:
    """Key uniqueness, required values and lengths of the maker feed."""
    return _feed_suite("validate_maker_feed")(spark, landing, run_ts)


def validate_area_manager_feed(spark: SparkSession, landing: str, run_ts=None) -> DataFrame:
    """At least ten rows, unique areas, required values and lengths."""
    return _feed_suite("validate_area_manager_feed")(spark, landing, run_ts)


def validate_post_code_feed(spark: SparkSession, landing: str, run_ts=None) -> DataFrame:
    """Unique post codes, seven required columns and their lengths."""
    return _feed_suite("validate_post_code_feed")(spark, landing, run_ts)


def validate_customer_feed(spark: SparkSession, landing: str, run_ts=None) -> DataFrame:
    """Customer ids, values, formats and addresses against post codes."""
    return _feed_suite("validate_customer_feed")(spark, landing, run_ts)


def validate_product_feed(spark: SparkSession, landing: str, run_ts=None) -> DataFrame:
    """Product ids, values, formats, makers, sale period, price against cost."""
    return _feed_suite("validate_product_feed")(spark, landing, run_ts)


def validate_budget_feed(spark: SparkSession, landing: str, run_ts=None) -> DataFrame:
    """Budget keys, values, known areas, month labels and integer budgets."""
    return _feed_suite("validate_budget_feed")(spark, landing, run_ts)


def validate_transaction_feed(spark: SparkSession, landing: str, run_ts=None) -> DataFrame:
    """The 36 checks of the raw transaction feed."""
    return _feed_suite("validate_transaction_feed")(spark, landing, run_ts)


def validate_return_feed(spark: SparkSession, landing: str, run_ts=None) -> DataFrame:
    """Order ids, required values, lengths and allowed return marks."""
    return _feed_suite("validate_return_feed")(spark, landing, run_ts)


def validate_precipitation_feed(spark: SparkSession, landing: str, run_ts=None) -> DataFrame:
    """The 41 checks of the precipitation feed."""
    return _feed_suite("validate_precipitation_feed")(spark, landing, run_ts)


def validate_temperature_feed(spark: SparkSession, landing: str, run_ts=None) -> DataFrame:
    """The 48 checks of the temperature feed."""
    return _feed_suite("validate_temperature_feed")(spark, landing, run_ts)


def staged_file(land: Landing, feed: feeds.Feed, file_day) -> DataFrame:
    """Staging as a daily load leaves it: typed rows of the feed's files dated
    ``file_day``, repeats kept, nothing quarantined."""
    raw = land.raw(feed)
    day = raw.filter(parse.file_date(F.col(feeds.FILE_NAME)) == F.lit(mart.as_date(file_day)))
    return loads.typed_feed(day, feed, keep_file=False)


def validate_staging_keys(spark: SparkSession, landing: str, file_date=DEFAULT_RUN_DATE,
                          run_ts=None) -> DataFrame:
    """Key checks of the four file feeds' staging tables after a day's files."""
    land = Landing(spark, landing)
    tx = staged_file(land, feeds.TRANSACTIONS, file_date)
    results = suites.validate_keys(
        {"transaction": (tx, ["row_id"]),
         "return": (staged_file(land, feeds.RETURNS, file_date), ["order_id"]),
         "precipitation": (staged_file(land, feeds.PRECIPITATION, file_date), list(feeds.WEATHER_KEY)),
         "temperature": (staged_file(land, feeds.TEMPERATURE, file_date), list(feeds.WEATHER_KEY))},
        surplus={"transaction.order_product": (tx, ["order_id", "product_id"])})
    return _report(spark, results, "transaction_data", run_ts, layer="stg")


def validate_warehouse_transactions(spark: SparkSession, landing: str, as_of=DEFAULT_RUN_DATE,
                                    run_ts=None) -> DataFrame:
    """The 26 checks of the warehouse transaction table."""
    land = Landing(spark, landing)
    results = suites.validate_warehouse_transactions(
        land.lines(), staged_file(land, feeds.TRANSACTIONS, as_of),
        land.master(feeds.CUSTOMERS), land.master(feeds.POST_CODES),
        land.master(feeds.AREA_MANAGERS), land.master(feeds.PRODUCTS), mart.as_date(as_of))
    return _report(spark, results, "transaction_data", run_ts, layer="dwh")


def validate_warehouse_keys(spark: SparkSession, landing: str, run_ts=None) -> DataFrame:
    """Unique keys of the warehouse returns and weather tables."""
    land = Landing(spark, landing)
    results = suites.validate_keys(
        {"return": (land.returns(), ["order_id"]),
         "precipitation": (land.current(feeds.PRECIPITATION), list(feeds.WEATHER_KEY)),
         "temperature": (land.current(feeds.TEMPERATURE), list(feeds.WEATHER_KEY))})
    return _report(spark, results, "warehouse_keys", run_ts, layer="dwh")


def validate_mart_days(spark: SparkSession, landing: str, as_of=DEFAULT_AS_OF,
                       check_date=DEFAULT_AS_OF) -> DataFrame:
    """Distinct order days since ``check_date``: mart minus warehouse."""
    land = Landing(spark, landing)
    lines = land.lines_since(min(mart.window_start(as_of), mart.as_date(check_date)))
    fresh = mart.daily_area_sales(lines, land.budgets(), land.returns(), as_of)
    return suites.reconcile_distinct_days(fresh, lines, mart.as_date(check_date))


def quality_gate(spark: SparkSession, landing: str, stop: bool = False) -> DataFrame:
    """One verdict per feed suite, written as a table; with ``stop``, the job
    then fails if any suite failed."""
    results = {name: r for name, (_, r) in feed_suite_results(spark, landing).items()}
    written = _store(spark, "quality-gate").write_once("reports", "quality_gate", gate(spark, results))
    if stop:
        failed = sorted(r["suite"] for r in written.filter(~F.col("passed")).collect())
        if failed:
            raise QualityGateError(f"failed suites: {', '.join(failed)}")
    return written


def export_check_results(spark: SparkSession, landing: str,
                         run_ts=dt.datetime(2024, 12, 31, 23, 59, 59)) -> DataFrame:
    """Write each feed suite's results as a dated CSV report; return the rows
    read back from all reports."""
    dest = new_workspace(spark, "reports")
    suites_ = list(feed_suite_results(spark, landing).values())
    with ThreadPoolExecutor(max_workers=4) as pool:
        paths = list(pool.map(lambda tr: write_results(tr[1], dest, tr[0], run_ts), suites_))
    return read_results(spark, paths)


def check_results_trend(spark: SparkSession, landing: str, history: str | None = None) -> DataFrame:
    """Evaluate the dated feeds' suites for every day, keep the results in the
    ``history`` folder, and return each check's value over time."""
    history = history or new_workspace(spark, "report-history")
    trends.keep_reports(trends.daily_results(Landing(spark, landing)), history)
    return trends.results_trend(spark, history)


# ---------------------------------------------------------------------------
# Listings and profiles
# ---------------------------------------------------------------------------

SENTINELS = ("未定", "-", "NA", "")


def duplicate_row_ids(spark: SparkSession, landing: str) -> DataFrame:
    """Row ids repeated in the transaction feed, with rows, versions and files."""
    return reports.duplicate_row_ids(Landing(spark, landing).raw(feeds.TRANSACTIONS))


def orphan_transaction_lines(spark: SparkSession, landing: str) -> DataFrame:
    """Current lines whose customer, product or area is unknown to its master."""
    land = Landing(spark, landing)
    return reports.orphan_transaction_lines(land.lines(), land.master(feeds.CUSTOMERS),
                                            land.master(feeds.PRODUCTS),
                                            land.master(feeds.AREA_MANAGERS))


def master_attribute_mismatches(spark: SparkSession, landing: str) -> DataFrame:
    """Line attributes that differ from the customer, post-code or product master."""
    land = Landing(spark, landing)
    return reports.master_attribute_mismatches(land.lines(), land.master(feeds.CUSTOMERS),
                                               land.master(feeds.POST_CODES),
                                               land.master(feeds.PRODUCTS))


def sales_above_list_price(spark: SparkSession, landing: str) -> DataFrame:
    land = Landing(spark, landing)
    return reports.sales_above_list_price(land.lines(), land.master(feeds.PRODUCTS))


def profit_formula_violations(spark: SparkSession, landing: str) -> DataFrame:
    land = Landing(spark, landing)
    return reports.profit_formula_violations(land.lines(), land.master(feeds.PRODUCTS))


def same_day_shipping_violations(spark: SparkSession, landing: str) -> DataFrame:
    return reports.same_day_shipping_violations(Landing(spark, landing).lines())


def incomplete_weather_records(spark: SparkSession, landing: str) -> DataFrame:
    land = Landing(spark, landing)
    return reports.incomplete_weather_records(land.current(feeds.PRECIPITATION),
                                              land.current(feeds.TEMPERATURE))


def precipitation_above_daily_max(spark: SparkSession, landing: str) -> DataFrame:
    return reports.precipitation_above_daily_max(Landing(spark, landing).current(feeds.PRECIPITATION))


def customer_address_mismatches(spark: SparkSession, landing: str) -> DataFrame:
    land = Landing(spark, landing)
    return reports.customer_address_mismatches(land.raw(feeds.CUSTOMERS), land.raw(feeds.POST_CODES))


def quarantine_invalid_transactions(spark: SparkSession, landing: str) -> DataFrame:
    """Split the raw transaction feed into quarantine and clean rows, write
    both, and return the quarantine listing (file, row id, failed columns)."""
    land = Landing(spark, landing)
    bad, clean = reports.quarantine_invalid_transactions(
        land.raw(feeds.TRANSACTIONS), land.raw(feeds.CUSTOMERS), land.raw(feeds.PRODUCTS),
        land.raw(feeds.AREA_MANAGERS))
    store = _store(spark, "quarantine")
    written = store.write_once(loads.QUARANTINE, feeds.TRANSACTIONS.table, bad)
    store.write(loads.STAGING, "transaction_data_clean", clean)
    return written.select(feeds.FILE_NAME, "row_id", "failed")


def transaction_column_profile(spark: SparkSession, landing: str) -> DataFrame:
    return reports.transaction_column_profile(Landing(spark, landing).raw(feeds.TRANSACTIONS))


def missing_with_sentinels(spark: SparkSession, landing: str, sentinels=SENTINELS) -> DataFrame:
    return reports.missing_with_sentinels(Landing(spark, landing).raw(feeds.BUDGETS), sentinels)


def discount_distribution_distance(spark: SparkSession, landing: str,
                                   edges=reports.DISCOUNT_EDGES,
                                   weights=reports.DISCOUNT_WEIGHTS) -> DataFrame:
    lines = Landing(spark, landing).lines()
    return reports.distribution_distance(F.col("discount_rate"), lines, edges, weights,
                                         "distribution:discount_rate")


# ---------------------------------------------------------------------------
# Analytics and marts
# ---------------------------------------------------------------------------

def approx_distinct_customers(spark: SparkSession, landing: str) -> DataFrame:
    return reports.approx_distinct_customers(Landing(spark, landing).lines())


def approx_sales_quantiles(spark: SparkSession, landing: str) -> DataFrame:
    return reports.approx_sales_quantiles(Landing(spark, landing).lines())


def top_customers_by_sales(spark: SparkSession, landing: str) -> DataFrame:
    return reports.top_customers_by_sales(Landing(spark, landing).lines())


def top_products_by_area(spark: SparkSession, landing: str) -> DataFrame:
    return reports.top_products_by_area(Landing(spark, landing).lines())


def lines_missed_by_mart(spark: SparkSession, landing: str) -> DataFrame:
    return reports.lines_missed_by_mart(Landing(spark, landing).raw(feeds.TRANSACTIONS))


def category_budget_achievement(spark: SparkSession, landing: str) -> DataFrame:
    land = Landing(spark, landing)
    return mart.category_budget_achievement(land.lines(), land.budgets())


def monthly_area_budget(spark: SparkSession, landing: str) -> DataFrame:
    return mart.monthly_area_budget(Landing(spark, landing).budgets())


def unbudgeted_sales_months(spark: SparkSession, landing: str) -> DataFrame:
    land = Landing(spark, landing)
    return mart.unbudgeted_sales_months(land.lines(), land.budgets())


def monthly_area_achievement(spark: SparkSession, landing: str) -> DataFrame:
    land = Landing(spark, landing)
    return mart.monthly_area_achievement(land.lines(), land.budgets())


def returns_by_area_month(spark: SparkSession, landing: str) -> DataFrame:
    land = Landing(spark, landing)
    return mart.returns_by_area_month(land.lines(), land.returns())


# ---------------------------------------------------------------------------
# Files, archives, typed copies and table edits
# ---------------------------------------------------------------------------

MANIFEST_KEYWORDS = ("TRANSACTION", "RETURNS", "METEOROLOGY")
COPY_PATTERNS = ("^RETURNS_2024", "_2024123[01][.]csv$")


def _file_feed_rows(land: Landing) -> list[DataFrame]:
    return [land.raw(f) for f in feeds.FILE_FEEDS]


def feed_file_manifest(spark: SparkSession, landing: str, keywords=MANIFEST_KEYWORDS) -> DataFrame:
    """Landed files of all file feeds selected by keywords, with arrival date,
    modification time and row count."""
    return files.file_manifest(_file_feed_rows(Landing(spark, landing)), keywords)


def archive_by_arrival_day(spark: SparkSession, landing: str, dest: str | None = None) -> DataFrame:
    """Archive every feed row under feed/year/month/day of arrival (source
    kept) and report each partition read back from the archive.

    The four feeds are written as concurrent Spark jobs: each write spends
    much of its time committing one folder per day, which overlaps well."""
    land = Landing(spark, landing)
    dest = dest or new_workspace(spark, "archive")

    def archive(feed: feeds.Feed) -> DataFrame:
        raw = land.raw(feed)
        target = f"{dest}/{feed.table}"
        files.archive_by_arrival_day(raw, target)
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in raw.schema.fields)
        back = files.read_archive(spark, target, schema)
        return back.groupBy(*files.ARCHIVE_PARTS).agg(F.count(F.lit(1)).alias("rows"))

    with ThreadPoolExecutor(max_workers=len(feeds.FILE_FEEDS)) as pool:
        counts = list(pool.map(archive, feeds.FILE_FEEDS))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def copy_files_by_pattern(spark: SparkSession, landing: str, patterns=COPY_PATTERNS,
                          dest: str | None = None) -> DataFrame:
    """Copy the rows of files matching any pattern and report per file."""
    land = Landing(spark, landing)
    dest = dest or new_workspace(spark, "copy")
    counts = []
    for feed in feeds.FILE_FEEDS:
        target = f"{dest}/{feed.table}"
        files.copy_by_pattern(land.raw(feed), patterns, target)
        counts.append(spark.read.parquet(target).groupBy(feeds.FILE_NAME)
                      .agg(F.count(F.lit(1)).alias("rows")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def typed_transaction_feed(spark: SparkSession, landing: str) -> DataFrame:
    """Every raw transaction row typed, file columns kept, written over the
    target and read back."""
    raw = Landing(spark, landing).raw(feeds.TRANSACTIONS)
    typed = loads.typed_feed(raw, feeds.TRANSACTIONS, keep_file=True, keep_modified=True)
    return _store(spark, "typed").write_once(loads.STAGING, "transaction_data_typed", typed)


def append_transaction_files(spark: SparkSession, landing: str) -> DataFrame:
    """Append each transaction file's typed rows to a history table once."""
    raw = Landing(spark, landing).raw(feeds.TRANSACTIONS)
    history = loads.FileHistory(spark, new_workspace(spark, "history"))
    history.append(raw, feeds.TRANSACTIONS)
    history.append(raw, feeds.TRANSACTIONS)  # a rerun appends nothing
    return history.read()


def delete_old_transactions(spark: SparkSession, landing: str, cutoff=dt.date(2023, 1, 1)) -> DataFrame:
    """Delete warehouse lines ordered before ``cutoff`` (NULL days stay) and
    rewrite the month-partitioned table without emptied months.  Without a
    cutoff all lines are deleted."""
    store = _store(spark, "delete")
    lines = Landing(spark, landing).lines()
    table = lines.withColumn("order_month", F.date_format("order_day", "yyyy-MM"))
    store.write(loads.WAREHOUSE, "transaction_data", table, partition_by=("order_month",))
    current = store.read(loads.WAREHOUSE, "transaction_data")
    old = F.lit(True) if cutoff is None else F.col("order_day") < F.lit(mart.as_date(cutoff))
    kept = merge.delete_where(current, old)
    store.write(loads.WAREHOUSE, "transaction_data", kept, partition_by=("order_month",))
    return store.read(loads.WAREHOUSE, "transaction_data").select(*feeds.TRANSACTIONS.names)


def reload_staging(spark: SparkSession, landing: str, keyword: str = "TRANSACTION_DATA",
                   file_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Empty the transaction staging table and load every landed file of one
    day whose name contains ``keyword``; with no such file staging stays."""
    store = _store(spark, "reload-staging")
    return loads.reload_staging(store, Landing(spark, landing).raw(feeds.TRANSACTIONS),
                                feeds.TRANSACTIONS, keyword, mart.as_date(file_date))


# A user transformation: lines per area and month since a date.
TRANSFORM_SQL = """
SELECT area, date_format(order_day, 'yyyy-MM') AS order_month, count(*) AS lines,
       sum(sales) AS total_sales
FROM {warehouse_transaction_data}
WHERE order_day >= :since
GROUP BY area, date_format(order_day, 'yyyy-MM')
"""


def sql_transform(spark: SparkSession, landing: str, sql: str = TRANSFORM_SQL, since=dt.date(2024, 1, 1),
                  target: str = "transform_result", mode: str = "replace", warehouse: str = "") -> DataFrame:
    """Run user SQL and load its result into a target table by replace or append.

    The SQL names any feed in braces, as ``{budget_master}``, and its warehouse table as
    ``{warehouse_budget_master}``; ``:since`` is a date.  The target lies in the
    ``warehouse`` folder, so that later calls can append to it."""
    store = TableStore(spark, warehouse) if warehouse else _store(spark, "sql-transform")
    # Only the parameters that the text names may be passed.
    params = {"since": mart.as_date(since)} if ":since" in sql else {}
    return loads.load_result(store, query(spark, sql, Landing(spark, landing).table, params), target, mode)


# A user metric: lines whose profit exceeds their sales; expected none.
METRIC_SQL = "SELECT count(*) FROM {warehouse_transaction_data} WHERE profit > sales"


def custom_sql_metric(spark: SparkSession, landing: str, sql: str = METRIC_SQL, name: str = "profit_above_sales",
                      operator: str = "==", threshold: int = 0) -> DataFrame:
    """Evaluate a scalar SQL metric over any feeds and warehouse tables, named as in
    ``sql_transform``, against a threshold."""
    check = QueryCheck(name, sql, operator, threshold)
    return run_checks(spark, [check], Landing(spark, landing).table).select(
        F.lit(f"sql_metric:{name}").alias("check_id"), F.lit("sql_metric").alias("metric"),
        F.col("value").cast("bigint").alias("value"), "outcome")


# ---------------------------------------------------------------------------
# Runs
# ---------------------------------------------------------------------------

REPLAY_START = dt.date(2024, 10, 1)
REPLAY_END = dt.date(2024, 12, 31)


def load_masters_run(spark: SparkSession, landing: str, run_ts=None) -> DataFrame:
    """Validate, stage and replace the five masters in order; one summary row
    per master (rows loaded, checks, failed checks)."""
    land = Landing(spark, landing)
    raw = {f.table: land.raw(f) for f in feeds.MASTERS}
    run_ts = run_ts or dt.datetime.now().replace(microsecond=0)
    return runs.load_masters(spark, _store(spark, "masters-run"), raw, run_ts,
                             new_workspace(spark, "reports"))


def load_daily_run(spark: SparkSession, landing: str, day=DEFAULT_RUN_DATE) -> DataFrame:
    """The daily run of ``day`` on a warehouse holding every earlier file:
    feed checks, landing, layer checks, mart refresh and reconciliation.
    Returns the run's check results."""
    land = Landing(spark, landing)
    raw = {f.table: land.raw(f) for f in feeds.ALL_FEEDS}
    masters = {f.table: raw[f.table] for f in feeds.MASTERS}
    daily = runs.DailyRun(spark, _store(spark, "daily-run"), new_workspace(spark, "reports"))
    daily.bootstrap(raw, mart.as_date(day))
    return daily.run(raw, masters, day)


def replay_daily_mart(spark: SparkSession, landing: str, start=REPLAY_START,
                      end=REPLAY_END) -> DataFrame:
    """The mart left by the daily runs of ``start`` to ``end``, each seeing
    only files arrived by its day, computed in one pass and written."""
    land = Landing(spark, landing)
    replayed = runs.replay_daily_mart(land.raw(feeds.TRANSACTIONS), land.raw(feeds.RETURNS),
                                      land.budgets(), start, end)
    store = _store(spark, "replay")
    store.write(loads.WAREHOUSE, runs.MART_TABLE, mart.with_order_month(replayed),
                partition_by=("order_month",))
    return store.read(loads.WAREHOUSE, runs.MART_TABLE).select(*mart.MART_COLUMNS)


def resume_transaction_load(spark: SparkSession, landing: str, batch_files: int = 256) -> DataFrame:
    """Load the transaction files in batches, stopping after the first batch
    as an interrupted job would, then restart until done; a further restart
    finds nothing pending.  Returns the warehouse table."""
    raw = Landing(spark, landing).raw(feeds.TRANSACTIONS)
    loader = runs.IncrementalFeedLoad(_store(spark, "resume"), feeds.TRANSACTIONS)
    loader.run(raw, batch_files=batch_files, max_batches=1)
    loader.run(raw, batch_files=batch_files)
    loader.run(raw, batch_files=batch_files)
    return loader.table()


# ---------------------------------------------------------------------------
# Models
# ---------------------------------------------------------------------------

def return_risk_model(spark: SparkSession, landing: str, split=dt.date(2024, 10, 1)) -> DataFrame:
    """Return probability of every order dated on or after ``split``, from a
    model trained on earlier orders."""
    land = Landing(spark, landing)
    labelled = models.labelled_orders(land.lines(), land.returns(), land.master(feeds.CUSTOMERS), land.master(feeds.PRODUCTS))
    return models.return_risk(_store(spark, "return-risk").write_once("scratch", "labelled_orders", labelled), split)


def daily_sales_forecast(spark: SparkSession, landing: str, horizon: int = 30) -> DataFrame:
    """Each area's daily sales forecast for the 30 days after its history."""
    return models.daily_sales_forecast(Landing(spark, landing).lines(), horizon)


def forecast_backtest(spark: SparkSession, landing: str, cutoff=dt.date(2024, 12, 1),
                      horizon: int = 30) -> DataFrame:
    """Mean absolute error per area of the forecast made from lines ordered
    before ``cutoff`` against the actual daily sales of the next days."""
    return models.forecast_backtest(Landing(spark, landing).lines(), mart.as_date(cutoff), horizon)


def file_load_summary(spark: SparkSession, landing: str) -> DataFrame:
    """Per transaction file: rows, bad keys, conflicting, current and superseded keys."""
    return reports.file_load_summary(Landing(spark, landing).raw(feeds.TRANSACTIONS), feeds.TRANSACTIONS)


# ---------------------------------------------------------------------------
# Declared checks, repairs and cross-table marts
# ---------------------------------------------------------------------------

UNKNOWN_RETURN_ORDERS = """
SELECT count(DISTINCT order_id) FROM {return_marks} AS r
WHERE order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM {transaction_data} AS t WHERE t.order_id = r.order_id)
"""

DECLARED_CHECKS = (
    ColumnCheck("budget_master", "year_month", "invalid_count", "date"),
    ColumnCheck("budget_master", "budget", "invalid_count", "decimal"),
    ColumnCheck("product_master", "list_price", "invalid_count", "decimal"),
    ColumnCheck("temperature_obs", "max_temperature_the_day", "invalid_count", "decimal"),
    ColumnCheck("transaction_data", "customer_name", "missing_count", where=f"customer_type = '{suites.CONSUMER_TYPE}'"),
    QueryCheck("unknown_return_orders", UNKNOWN_RETURN_ORDERS),
)


def declared_checks(spark: SparkSession, landing: str, checks=DECLARED_CHECKS, run_ts=None) -> DataFrame:
    """Run a user's own checks over the raw feeds, and keep the results with the run's time."""
    results = run_checks(spark, checks, Landing(spark, landing).table)
    stamped = results.withColumn("run_ts", F.lit(run_ts or dt.datetime.now().replace(microsecond=0)))
    return _store(spark, "declared-checks").write_once("reports", "declared_checks", stamped).drop("run_ts")


def repair_transaction_feed(spark: SparkSession, landing: str, dest: str | None = None) -> DataFrame:
    """Write the transaction feed with repaired notation to ``dest``, and list each change."""
    land = Landing(spark, landing)
    marked = repairs.repaired_feed(land.raw(feeds.TRANSACTIONS), land.raw(feeds.AREA_MANAGERS))
    repairs.with_repairs(marked).write.mode("errorifexists").parquet(dest or new_workspace(spark, "repaired-feed"))
    return repairs.listed_repairs(marked)


def weather_sales_days(spark: SparkSession, landing: str) -> DataFrame:
    """Each prefecture's daily sales beside its rain and temperature."""
    land = Landing(spark, landing)
    return mart.weather_sales_days(land.lines(), land.current(feeds.PRECIPITATION), land.current(feeds.TEMPERATURE))


def products_bought_together(spark: SparkSession, landing: str) -> DataFrame:
    """Products that customers order together, and how much more often than by chance."""
    baskets = _store(spark, "baskets").write_once("scratch", "baskets", reports.order_baskets(Landing(spark, landing).lines()))
    return reports.products_bought_together(baskets)
