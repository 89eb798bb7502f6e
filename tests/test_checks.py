import datetime as dt

from pyspark.sql import functions as F

from kensa.operators import checks as C
from kensa.operators.suite import QualityGateError, quality_gate, run_suite


def values(df):
    return {r["check_id"]: (r["value"], r["outcome"]) for r in df.collect()}


def test_duplicates_count_values_not_rows(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), (None,), (None,)], "k string")
    got = values(run_suite(df, [C.duplicates(["k"]), C.surplus_rows(["k"], "surplus_rows:k")]))
    assert got["duplicate_count:k"] == (1, "fail")
    assert got["surplus_rows:k"] == (4, "fail")   # 6 rows - 2 distinct non-NULL values


def test_surplus_concatenation_collides(spark):
    df = spark.createDataFrame([("AB", "C"), ("A", "BC"), ("X", None)], "a string, b string")
    got = values(run_suite(df, [C.surplus_rows(["a", "b"], "s"), C.duplicates(["a", "b"], "d")]))
    assert got["s"] == (2, "fail") and got["d"] == (0, "pass")


def test_missing_invalid_and_row_count(spark):
    df = spark.createDataFrame([("12",), ("x",), (None,), ("未定",)], "v string")
    checks = [C.missing("v"), C.missing("v", sentinels=["未定"], check_id="m2"),
              C.invalid("v", F.col("v").rlike(r"^[0-9]+\z")),
              C.invalid("v", F.col("v").rlike(r"^[0-9]+\z"), sentinels=["未定"], check_id="i2"),
              C.row_count(10)]
    got = values(run_suite(df, checks))
    assert got == {"missing_count:v": (1, "fail"), "m2": (2, "fail"), "invalid_count:v": (2, "fail"),
                   "i2": (1, "fail"), "row_count": (4, "fail")}


def test_empty_table_gives_zero(spark):
    df = spark.createDataFrame([], "v string")
    got = values(run_suite(df, [C.missing("v"), C.duplicates(["v"]), C.row_count(1)]))
    assert got == {"missing_count:v": (0, "pass"), "duplicate_count:v": (0, "pass"), "row_count": (0, "fail")}


def test_suite_equals_checks_one_by_one(spark):
    df = spark.createDataFrame([(i % 7, None if i % 5 == 0 else str(i)) for i in range(40)], "a int, b string")
    checks = [C.missing("b"), C.duplicates(["a"]), C.invalid("b", F.length("b") <= 1),
              C.failed_rows("big", F.col("a") > 4)]
    together = values(run_suite(df, checks))
    alone = {}
    for c in checks:
        alone.update(values(run_suite(df, [c])))
    assert together == alone


def test_quality_gate_stops_when_asked(spark):
    ok = run_suite(spark.createDataFrame([("a",)], "v string"), [C.missing("v")])
    bad = run_suite(spark.createDataFrame([(None,)], "v string"), [C.missing("v")])
    verdict = {r["suite"]: (r["checks"], r["failed"], r["passed"])
               for r in quality_gate(spark, {"ok": ok, "bad": bad}).collect()}
    assert verdict == {"ok": (1, 0, True), "bad": (1, 1, False)}
    try:
        quality_gate(spark, {"ok": ok, "bad": bad}, stop=True)
    except QualityGateError as e:
        assert "bad" in str(e)
    else:
        raise AssertionError("gate did not stop")
