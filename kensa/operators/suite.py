"""Evaluation of check suites and the quality gate.

``run_suite`` turns a list of checks over one table into a result table with
one row per check: every row-level check in one aggregation (one scan), each
key check as its own grouping.  Results are ordinary DataFrames that can be
written, queried, exported or used to stop a run (``quality_gate``).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kensa.operators.checks import FAIL, Check

RESULT_COLUMNS = ("check_id", "metric", "value", "outcome")


class QualityGateError(RuntimeError):
    """Raised when a gated run finds a failed suite."""


def _result_row(check: Check, value) -> F.Column:
    return F.struct(
        F.lit(check.check_id).alias("check_id"),
        F.lit(check.metric).alias("metric"),
        value.cast("bigint").alias("value"),
        F.lit(check.operator).alias("operator"),
        F.lit(check.threshold).cast("bigint").alias("threshold"),
    )


def _key_check(df: DataFrame, check: Check, by: Sequence[str]) -> DataFrame:
    cols = [F.col(c) for c in check.keys]
    if check.surplus:
        # distinct concatenations: group first (partial aggregation before the
        # shuffle), then count groups
        per_key = (df.select(*by, F.concat(*cols).alias("_k")).groupBy(*by, "_k")
                   .agg(F.count(F.lit(1)).alias("_n")))
        value = F.sum("_n") - F.count("_k")
    else:
        # Rows with a missing key part form groups too, so that every group of ``by`` has a result.
        present = reduce(lambda a, b: a & b, [c.isNotNull() for c in cols])
        per_key = (df.groupBy(*by, *[c.alias(f"_k{i}") for i, c in enumerate(cols)], present.alias("_present"))
                   .agg(F.count(F.lit(1)).alias("_n")))
        value = F.sum(F.when(F.col("_present") & (F.col("_n") > 1), 1).otherwise(0))
    one = per_key.groupBy(*by).agg(value.alias("v"))
    return one.select(*by, F.inline(F.array(_result_row(check, F.coalesce(F.col("v"), F.lit(0))))))


def run_suite(df: DataFrame, checks: Sequence[Check], key_df: DataFrame | None = None,
              by: Sequence[str] = ()) -> DataFrame:
    """One result row per check: check_id, metric, value, outcome (plus
    operator and threshold).

    ``key_df`` is the table key checks run on when ``df`` is an enriched copy
    whose joins may repeat rows; it defaults to ``df``.  With ``by``, the suite
    is evaluated for each group of these columns, all in the same pass, and the
    results start with them."""
    key_df = df if key_df is None else key_df
    row_checks = [c for c in checks if c.is_row_level]
    parts = []
    if row_checks:
        agg = df.groupBy(*by).agg(*[c.aggregate.alias(f"_c{i}") for i, c in enumerate(row_checks)])
        parts.append(agg.select(*by, F.inline(F.array(*[
            _result_row(c, F.col(f"_c{i}")) for i, c in enumerate(row_checks)]))))
    for c in checks:
        if not c.is_row_level:
            parts.append(_key_check(key_df, c, by))
    results = reduce(DataFrame.unionByName, parts)
    return results.withColumn("outcome", _outcome_expr())


def _outcome_expr():
    v, op, t = F.col("value"), F.col("operator"), F.col("threshold")
    ok = (F.when(op == "==", v == t).when(op == ">=", v >= t).when(op == "<=", v <= t)
          .when(op == ">", v > t).when(op == "<", v < t))
    return F.when(F.coalesce(ok, F.lit(False)), "pass").otherwise("fail")


def combine(results: dict[str, DataFrame]) -> DataFrame:
    """Results of several suites as one table with a ``suite`` column."""
    parts = [df.select(F.lit(name).alias("suite"), *df.columns) for name, df in results.items()]
    return reduce(DataFrame.unionByName, parts)


def quality_gate(spark: SparkSession, results: dict[str, DataFrame],
                 stop: bool = False) -> DataFrame:
    """One verdict row per suite: suite, checks, failed, passed.

    With ``stop`` the verdicts are computed and then a ``QualityGateError``
    is raised if any suite failed.  The verdict table is tiny (one row per
    suite), so it is brought to the driver to decide.
    """
    verdict = (combine(results)
               .groupBy("suite")
               .agg(F.count(F.lit(1)).alias("checks"),
                    F.sum(F.when(F.col("outcome") == FAIL, 1).otherwise(0)).cast("bigint").alias("failed"))
               .withColumn("passed", F.col("failed") == 0))
    if stop:
        rows = verdict.collect()
        failed = sorted(r["suite"] for r in rows if not r["passed"])
        if failed:
            raise QualityGateError(f"failed suites: {', '.join(failed)}")
    return verdict


__all__ = ["run_suite", "quality_gate", "combine", "QualityGateError", "RESULT_COLUMNS"]
