"""Approximate answers within their stated bounds; the model's calibration law."""

import datetime as dt

from pyspark.sql import functions as F
from kensa.plans import jobs
from kensa.plans.landing import Landing


def test_approx_quantiles_rank_within_one_percent(spark, sf001):
    got = {r["category"]: r for r in jobs.approx_sales_quantiles(spark, sf001).collect()}
    lines = Landing(spark, sf001).lines().filter(F.col("sales").isNotNull())
    by_cat = {}
    for r in lines.select("category", "sales").collect():
        by_cat.setdefault(r[0], []).append(r[1])
    assert set(by_cat) == set(got)
    for cat, values in by_cat.items():
        values.sort()
        n = len(values)
        assert got[cat]["lines"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[cat][name]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (cat, name)
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1, (cat, name)


def test_return_risk_mean_matches_training_share(spark, sf001):
    scored = jobs.return_risk_model(spark, sf001)
    stats = scored.agg(F.avg("probability"), F.min("probability"), F.max("probability"),
                       F.count(F.lit(1)), F.count_distinct("order_id")).first()
    land = Landing(spark, sf001)
    orders = (land.lines().filter(F.col("order_id").isNotNull() & F.col("order_day").isNotNull())
              .groupBy("order_id").agg(F.min("order_day").alias("d")))
    marked = land.returns().filter(F.col("return_flag").isin("○", "1")).select("order_id", F.lit(1).alias("y"))
    labelled = orders.join(marked, "order_id", "left")
    share = labelled.filter(F.col("d") < F.lit(dt.date(2024, 10, 1))).agg(
        F.avg(F.coalesce("y", F.lit(0)))).first()[0]
    to_score = orders.filter(F.col("d") >= F.lit(dt.date(2024, 10, 1))).count()
    assert stats[3] == stats[4] == to_score
    assert 0 <= stats[1] <= stats[2] <= 1
    assert abs(stats[0] - share) <= 0.02


def test_forecast_covers_thirty_days_per_area(spark, sf0001):
    fc = jobs.daily_sales_forecast(spark, sf0001)
    per_area = fc.groupBy("area").agg(F.count(F.lit(1)).alias("n"), F.min("forecast_sales").alias("m")).collect()
    assert per_area and all(r["n"] == 30 and r["m"] >= 0 for r in per_area)


def test_archive_rerun_replaces_partitions(spark, sf0001):
    from kensa.session import new_workspace
    dest = new_workspace(spark, "archive-test")
    first = {tuple(r[:4]): r[4] for r in jobs.archive_by_arrival_day(spark, sf0001, dest).collect()}
    second = {tuple(r[:4]): r[4] for r in jobs.archive_by_arrival_day(spark, sf0001, dest).collect()}
    assert first == second
    raw = spark.read.parquet(f"{sf0001}/return_marks.parquet")
    assert sum(v for k, v in second.items() if k[0] == "RETURNS") == raw.count()
    assert all(len(k[1]) == 4 and len(k[2]) == 2 and len(k[3]) == 2 for k in second)
