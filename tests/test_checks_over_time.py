"""Kept check results, declared checks, and repaired notation, worked out by hand."""

import pytest
from pyspark.sql import functions as F
from test_lookups import table

from kensa.operators.declared import ColumnCheck, QueryCheck, run_checks
from kensa.plans import feeds, jobs, mart, repairs, reports, trends
from kensa.plans.landing import Landing


def dated(rows, feed, *files):
    """Rows with the date of their file."""
    names = F.array(*[F.lit(f"{feed.table.upper()}_{day}.csv") for day in files])
    return rows.withColumn("file_name", F.element_at(names, F.col(feed.names[0]).cast("int")))


def test_trend_of_kept_reports(spark, tmp_path):
    def land(days):
        for feed in feeds.ALL_FEEDS:
            rows = table(spark, feed)
            if feed is feeds.RETURNS:
                rows = table(spark, feed, *({"order_id": str(i + 1), "return_flag": flag} for i, flag in enumerate("x○xx"[:days])))
                rows = dated(rows, feed, "20240101", "20240101", "20240105", "20240105").replace("4", "3", subset=["order_id"])
            elif feed.has_files:
                rows = rows.withColumn("file_name", F.lit("").cast("string"))
            rows.write.mode("overwrite").parquet(f"{tmp_path}/landing/{feed.table}.parquet")

    def trend(check):
        found = jobs.check_results_trend(spark, f"{tmp_path}/landing", f"{tmp_path}/history").filter(F.col("check_id") == check)
        return sorted((str(r["run_date"]), r["file_rows"], r["value"], r["outcome"], r["change"]) for r in found.collect())

    land(2)
    assert trend("invalid_count:return_flag") == [("2024-01-01", 2, 1, "fail", None)]
    land(4)
    assert trend("invalid_count:return_flag") == [("2024-01-01", 2, 1, "fail", None), ("2024-01-05", 2, 2, "fail", 1)]
    assert trend("duplicate_count:order_id") == [("2024-01-01", 2, 0, "pass", None), ("2024-01-05", 2, 1, "fail", 1)]


def test_suites_of_all_days_equal_those_of_one(spark, sf0001):
    land = Landing(spark, sf0001)
    found = trends.daily_results(land)["validate_temperature_feed"].collect()
    day = max(r["run_date"] for r in found)
    one = jobs.suites.validate_temperature(land.raw(feeds.TEMPERATURE).filter(F.col("file_name").endswith(f"_{day:%Y%m%d}.csv")))
    assert {(r["check_id"], r["value"]) for r in found if r["run_date"] == day} == {(r["check_id"], r["value"]) for r in one.collect()}


def test_declared_checks(spark):
    rows = spark.createDataFrame([("1.5", "a"), ("-2", "a"), ("+3.", "b"), (".5", "b"), ("１", None), (None, "a"), ("1\n", "b")], "v string, k string")
    checks = [ColumnCheck("t", "v", "invalid_count", "decimal"), ColumnCheck("t", "k", "invalid_count", "[ab]"),
              ColumnCheck("t", "v", "missing_count", where="k = 'b'"), QueryCheck("most", "SELECT max(v) FROM {t} WHERE k = 'z'"),
              QueryCheck("rows", "SELECT count(*) FROM {t}", ">=", 7)]
    got = [tuple(r) for r in run_checks(spark, checks, {"t": rows}.get).collect()]
    assert got == [("invalid_count:t.v", 4.0, "fail"), ("invalid_count:t.k", 0.0, "pass"), ("missing_count:t.v", 0.0, "pass"),
                   ("query:most", None, "fail"), ("query:rows", 7.0, "pass")]
    with pytest.raises(ValueError):
        run_checks(spark, [ColumnCheck("t", "v", "invalid_count")], {"t": rows}.get)


REPAIRS = [("sales", "1,280", "1280"), ("sales", " -12,345,678.00 ", "-12345678"), ("quantity", "３", "3"), ("quantity", "3.0", "3"),
           ("quantity", "3.5", None), ("quantity", "1,28", None), ("profit", "-5", None), ("profit", None, None), ("profit", "abc", None),
           ("discount_rate", "15%", "0.15"), ("discount_rate", "5%", "0.05"), ("discount_rate", "100%", "1.00"), ("discount_rate", ".2", "0.2"),
           ("discount_rate", "0.155", None), ("discount_rate", "0.1", None), ("order_day", "2024-1-5", "2024/01/05"),
           ("order_day", "20240229", "2024/02/29"), ("order_day", "20230229", None), ("order_day", "2024/1/5", None),
           ("shipping_day", "　2024.12.31", "2024/12/31"), ("shipping_mode", "セカンドクラス", "セカンド クラス"),
           ("shipping_mode", "即日", None), ("area", " 関東", "関東"), ("area", "関 西", "関 西 "), ("area", "海外", None)]


def test_repairs(spark):
    areas = table(spark, feeds.AREA_MANAGERS, {"area": "関東"}, {"area": "関東"}, {"area": "関西　"}, {"area": "関 西 "}, {})
    lines = table(spark, feeds.TRANSACTIONS, *({"order_id": str(i), column: old} for i, (column, old, _) in enumerate(REPAIRS)))
    lines = lines.withColumn("file_name", F.col("order_id"))
    marked = repairs.repaired_feed(lines, areas)
    got = {int(r["file_name"]): (r["column_name"], r["old_value"], r["new_value"]) for r in repairs.listed_repairs(marked).collect()}
    assert got == {i: repair for i, repair in enumerate(REPAIRS) if repair[2] is not None}
    again = repairs.with_repairs(marked)
    assert again.columns == lines.columns and again.count() == lines.count()
    assert repairs.listed_repairs(repairs.repaired_feed(again, areas)).count() == 0


def test_weather_beside_sales(spark):
    lines = spark.createDataFrame([("P", "2024-01-01", "O1", 5, 1), ("P", "2024-01-01", "O1", None, 2), ("P", None, "O2", 9, 9)],
                                  "prefecture string, order_day string, order_id string, sales int, quantity int").withColumn("order_day", F.col("order_day").cast("date"))
    rain = spark.createDataFrame([("P", 2024, 1, 1, 3.5), ("P", 2024, 1, 1, 1.0), ("P", 2024, 2, 30, 9.0), ("Q", 2024, 1, 2, 0.5)],
                                 "prefectures string, year_now int, month_now int, day_now int, max_value_the_day double")
    heat = rain.limit(0).withColumnRenamed("max_value_the_day", "max_temperature_the_day")
    got = {(r["prefecture"], str(r["day"]), int(r["total_sales"]), int(r["total_quantity"]), r["orders"], r["max_precipitation"])
           for r in mart.weather_sales_days(lines, rain, heat).collect()}
    assert got == {("P", "2024-01-01", 5, 3, 1, 3.5), ("Q", "2024-01-02", 0, 0, 0, 0.5)}


def test_products_of_the_same_orders(spark):
    lines = spark.createDataFrame([("1", "a"), ("1", "b"), ("1", "b"), ("2", "a"), ("2", "b"), ("3", "c"), ("4", "a"), (None, "c")],
                                  "order_id string, product_id string")
    got = reports.products_bought_together(reports.order_baskets(lines)).collect()
    assert [tuple(r) for r in got] == [("a", "b", 2, 3, 2, pytest.approx(2 * 4 / 6))]


def test_user_sql_reads_any_table_and_appends(spark, sf0001, tmp_path):
    sql = "SELECT count(*) AS n FROM {maker_master} WHERE maker_id IN (SELECT maker_id FROM {warehouse_product_master})"
    for calls in (1, 2):
        rows = jobs.sql_transform(spark, sf0001, sql, target="known_makers", mode="append", warehouse=str(tmp_path))
        assert rows.count() == calls
    with pytest.raises(ValueError, match="unknown table"):
        jobs.sql_transform(spark, sf0001, "SELECT * FROM {makers}")
