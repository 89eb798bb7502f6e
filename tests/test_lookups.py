"""Feed suites count joined rows, and lookups stand a customer with half of all lines."""

from pyspark.sql import functions as F

from kensa.plans import feeds, suites


def table(spark, feed, *rows):
    """Feed rows from dicts; columns not given are NULL."""
    schema = ", ".join(f"{c} string" for c in feed.names)
    return spark.createDataFrame([tuple(r.get(c) for c in feed.names) for r in rows], schema)


def values(results):
    return {r["check_id"]: r["value"] for r in results.collect()}


def test_repeated_master_rows_multiply_every_count(spark):
    customers = table(spark, feeds.CUSTOMERS, {"customer_id": "C1", "customer_name": "A", "post_code": "1234567"},
                      {"customer_id": "C1", "customer_name": "B"})
    codes = table(spark, feeds.POST_CODES, {"post_code": "1234567", "municipality": "M", "town": "T"},
                  {"post_code": "1234567", "municipality": "M", "town": "U"})
    lines = table(spark, feeds.TRANSACTIONS, {"row_id": "1", "customer_id": "C1", "customer_name": "A", "sales": "1,0"},
                  {"row_id": "2", "customer_id": "C9"})
    got = values(suites.validate_transactions(lines, customers, codes, table(spark, feeds.AREA_MANAGERS),
                                              table(spark, feeds.PRODUCTS)))
    # Line 1 stands for three rows: customer A with two towns, and customer B.  Line 2 for one.
    assert got["duplicate_count:row_id"] == 1
    assert got["invalid_count:sales"] == 3 and got["missing_count:sales"] == 1
    assert got["missing_count:order_id"] == 4
    assert got["invalid_count:customer_id"] == 1
    assert got["mismatch_count:customer_name"] == 2
    got = values(suites.validate_customers(customers, codes))
    assert got["duplicate_count:customer_id"] == 1 and got["missing_count:post_code"] == 1
    assert got["missing_count:gender"] == 3


def test_lines_of_a_very_large_customer_are_split(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"}
    before = {k: spark.conf.get(k, None) for k in settings}
    lines = spark.range(100_000, numPartitions=8).select(
        F.when(F.col("id") % 2 == 0, "large").otherwise(F.concat(F.lit("C"), "id")).alias("customer_id"))
    customers = spark.range(50_000).select(F.concat(F.lit("C"), "id").alias("_id")).union(spark.sql("SELECT 'large'"))
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        known = suites.flag_known(lines, "customer_id", customers, "_id", "_known").groupBy("_known").count()
        numbered = lines.join(suites.with_ordinal(customers, "_id", "_n"), F.col("customer_id") == F.col("_id"), "left")
        for result in (known, numbered.groupBy("_n").count()):
            assert sum(r["count"] for r in result.collect()) == 100_000
            assert "skew=true" in result._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
