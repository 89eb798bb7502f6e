"""Check results of the dated feeds over time.

A feed has one run per date in its file names, which checks that day's rows only.  The
runs of all days are evaluated together, and each is kept as a dated report.  The trend is
read from the kept reports, so it also covers days whose feed rows are gone.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kensa.functions import parse
from kensa.plans import feeds, suites
from kensa.plans.landing import Landing

RUN_DATE = "run_date"
REPORT = "check_id string, metric string, value bigint, outcome string, file_rows bigint"


def daily_results(land: Landing) -> dict[str, DataFrame]:
    """Per suite, one row per run date and check, and the run's feed rows before any lookup."""
    def dated(feed: feeds.Feed) -> DataFrame:
        return land.raw(feed).withColumn(RUN_DATE, parse.file_date(feeds.FILE_NAME)).filter(f"{RUN_DATE} is not null")

    lines, returns, rain, temperature = map(dated, feeds.FILE_FEEDS)
    masters = [land.raw(f) for f in (feeds.CUSTOMERS, feeds.POST_CODES, feeds.AREA_MANAGERS, feeds.PRODUCTS)]
    by = [RUN_DATE]
    results = {
        "validate_transaction_feed": (lines, suites.validate_transactions(lines, *masters, by=by)),
        "validate_return_feed": (returns, suites.validate_returns(returns, by)),
        "validate_precipitation_feed": (rain, suites.validate_precipitation(rain, by)),
        "validate_temperature_feed": (temperature, suites.validate_temperature(temperature, by))}
    return {name: checked.join(rows.groupBy(RUN_DATE).agg(F.count("*").alias("file_rows")), RUN_DATE)
            for name, (rows, checked) in results.items()}


def keep_reports(results: dict[str, DataFrame], history: str) -> None:
    """Write each run's results to ``<history>/suite=<name>/run_date=<date>``.  A run that
    is evaluated again replaces its report; the reports of other days stay."""
    def keep(item: tuple[str, DataFrame]) -> None:
        name, rows = item
        (rows.repartition(RUN_DATE).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .option("header", "true").partitionBy(RUN_DATE).csv(f"{history}/suite={name}"))

    with ThreadPoolExecutor(len(results)) as pool:
        list(pool.map(keep, results.items()))


def results_trend(spark: SparkSession, history: str) -> DataFrame:
    """Kept results with their change since the suite's run before; NULL at its first run."""
    reports = (spark.read.option("header", "true").option("enforceSchema", "false")
               .schema(f"{REPORT}, suite string, {RUN_DATE} date").csv(history))
    runs = Window.partitionBy("suite", "check_id").orderBy(RUN_DATE)
    return reports.select("suite", "check_id", RUN_DATE, "file_rows", "value", "outcome",
                          (F.col("value") - F.lag("value").over(runs)).alias("change"))
