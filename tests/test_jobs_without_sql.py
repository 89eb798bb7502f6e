"""Jobs whose result no single SQL statement states: held-out accuracy,
brute-force recomputation, or the shape and counts of their summaries."""

import datetime as dt
import math

from pyspark.sql import functions as F

from kensa.plans import feeds, jobs, models
from kensa.plans.landing import Landing


def test_return_model_is_no_worse_than_base_rate_on_held_out_orders(spark, sf001):
    land = Landing(spark, sf001)
    scored = jobs.return_risk_model(spark, sf001)
    labels = land.returns().filter(F.col("return_flag").isin("○", "1")).select("order_id", F.lit(1.0).alias("y"))
    held = scored.join(labels, "order_id", "left").fillna({"y": 0.0}).collect()
    base = sum(r["y"] for r in held) / len(held)
    p_base = min(max(base, 1e-6), 1 - 1e-6)

    def loss(p, y):
        p = min(max(p, 1e-6), 1 - 1e-6)
        return -(y * math.log(p) + (1 - y) * math.log(1 - p))
    model_loss = sum(loss(r["probability"], r["y"]) for r in held) / len(held)
    base_loss = sum(loss(p_base, r["y"]) for r in held) / len(held)
    assert model_loss <= base_loss * 1.05 + 0.01


def test_forecast_beats_forecasting_nothing(spark, sf001):
    bt = jobs.forecast_backtest(spark, sf001).collect()
    assert bt and all(r["days"] == 30 for r in bt)
    squared = sum(r["rmse"] ** 2 for r in bt)
    zero = sum(r["rmse_zero"] ** 2 for r in bt)
    assert squared < zero


def test_sql_transform_matches_dataframe(spark, sf001):
    got = {(r["area"], r["order_month"]): (r["lines"], r["total_sales"])
           for r in jobs.sql_transform(spark, sf001).collect()}
    lines = Landing(spark, sf001).lines().filter(F.col("order_day") >= F.lit(dt.date(2024, 1, 1)))
    want = {(r[0], r[1]): (r[2], r[3]) for r in lines.groupBy(
        "area", F.date_format("order_day", "yyyy-MM")).agg(F.count(F.lit(1)), F.sum("sales")).collect()}
    assert got == want


def test_custom_sql_metric_matches_dataframe(spark, sf001):
    row = jobs.custom_sql_metric(spark, sf001).first()
    lines = Landing(spark, sf001).lines()
    assert row["value"] == lines.filter(F.col("profit") > F.col("sales")).count()
    assert row["outcome"] == ("pass" if row["value"] == 0 else "fail")


def test_master_run_loads_every_row_and_runs_every_check(spark, sf0001):
    got = {r["table"]: (r["rows_loaded"], r["checks"]) for r in jobs.load_masters_run(spark, sf0001).collect()}
    checks = {"maker_master": 5, "area_managers": 6, "post_code_data": 15, "customer_master": 24,
              "product_master": 21}
    for feed in feeds.MASTERS:
        n = spark.read.parquet(f"{sf0001}/{feed.table}.parquet").count()
        assert got[feed.table] == (n, checks[feed.table])


def test_daily_run_reports_every_suite(spark, sf0001):
    results = jobs.load_daily_run(spark, sf0001)
    per_suite = {r[0]: r[1] for r in results.groupBy("suite").count().collect()}
    assert per_suite == {"validate_budget_feed": 10, "validate_transaction_feed": 36,
                         "validate_precipitation_feed": 41, "validate_temperature_feed": 48,
                         "validate_return_feed": 5, "validate_staging_keys": 5,
                         "validate_warehouse_transactions": 26, "validate_warehouse_keys": 3,
                         "validate_mart_days": 1}
    keys = {r["check_id"]: r["value"] for r in results.filter(F.col("suite") == "validate_warehouse_keys").collect()}
    assert set(keys.values()) == {0}
    assert results.filter(F.col("check_id") == "reconcile:order_days").first()["value"] == 0


def test_quality_gate_writes_then_stops(spark, sf0001):
    import pytest
    from kensa.operators.suite import QualityGateError
    verdict = jobs.quality_gate(spark, sf0001)
    assert verdict.count() == 10
    if verdict.filter(~F.col("passed")).count():
        with pytest.raises(QualityGateError):
            jobs.quality_gate(spark, sf0001, stop=True)


def test_file_load_summary_adds_up(spark, sf001):
    summary = jobs.file_load_summary(spark, sf001)
    totals = summary.agg(*[F.sum(c).alias(c) for c in ("rows", "bad_key_rows", "current_keys")]).first()
    raw = spark.read.parquet(f"{sf001}/transaction_data.parquet")
    assert totals["rows"] == raw.count()
    assert totals["current_keys"] == jobs.load_transactions(spark, sf001).count()
    assert summary.filter(F.col("superseded_keys") < 0).count() == 0
    assert summary.count() == raw.select("file_name").distinct().count()
