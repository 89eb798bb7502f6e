"""Declarative data-quality checks.

A check reduces a table to one number and compares it with a threshold.
Row-level checks (missing values, invalid values, failed rows, mismatches,
row counts) are single aggregate expressions; a suite evaluates all of them
in one ``agg`` and therefore one scan of the table.  Key checks (duplicates,
surplus rows) need their own grouping and are evaluated as separate
aggregations that combine partially before their shuffle.

Missing means NULL (or a listed sentinel); a missing value is never invalid.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PASS = "pass"
FAIL = "fail"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


@dataclass(frozen=True)
class Check:
    """A named metric with a threshold.

    ``aggregate`` is an aggregate expression over the checked table (row-level
    checks).  ``keys`` marks a key check instead: duplicates of the key
    columns, or surplus rows over their concatenation when ``surplus``.
    """

    check_id: str
    metric: str
    aggregate: Column | None = None
    keys: tuple[str, ...] = ()
    surplus: bool = False
    operator: str = "=="
    threshold: int = 0

    @property
    def is_row_level(self) -> bool:
        return self.aggregate is not None


def count_rows_where(cond: Column) -> Column:
    """Rows where ``cond`` is TRUE (NULL counts as not TRUE); 0 on no rows."""
    return F.coalesce(F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))), F.lit(0)).cast("bigint")


def is_missing(c: Column | str, sentinels: Sequence[str] = ()) -> Column:
    c = _col(c)
    return c.isNull() | c.isin(*sentinels) if sentinels else c.isNull()


def row_count(minimum: int, check_id: str = "row_count") -> Check:
    return Check(check_id, "row_count", F.count(F.lit(1)), operator=">=", threshold=minimum)


def missing(column: str, sentinels: Sequence[str] = (), where: Column | None = None,
            check_id: str | None = None) -> Check:
    cond = is_missing(column, sentinels)
    if where is not None:
        cond = where & cond
    return Check(check_id or f"missing_count:{column}", "missing_count", count_rows_where(cond))


def invalid(column: str, ok: Column, sentinels: Sequence[str] = (),
            where: Column | None = None, check_id: str | None = None,
            metric: str = "invalid_count") -> Check:
    """Non-missing values for which ``ok`` is not TRUE."""
    cond = ~is_missing(column, sentinels) & ~F.coalesce(ok, F.lit(False))
    if where is not None:
        cond = where & cond
    return Check(check_id or f"{metric}:{column}", metric, count_rows_where(cond))


def max_length(column: str, n: int) -> Column:
    return F.length(F.col(column)) <= n


def exact_length(column: str, n: int) -> Column:
    return F.length(F.col(column)) == n


def allowed(column: str, values: Sequence[str]) -> Column:
    return F.col(column).isin(*values)


def failed_rows(name: str, cond: Column, metric: str = "failed_rows") -> Check:
    """Rows where the predicate is TRUE."""
    return Check(f"{metric}:{name}", metric, count_rows_where(cond))


def flag_mismatch(name: str, flag: Column, expected: bool = True,
                  metric: str = "mismatch_count") -> Check:
    """Rows where a boolean flag is not the expected value (NULL counts)."""
    cond = ~F.coalesce(flag == F.lit(expected), F.lit(False))
    return Check(f"{metric}:{name}", metric, count_rows_where(cond))


def equality_flag(a: Column | str, b: Column | str) -> Column:
    """TRUE when both sides are present and equal; a NULL side is FALSE."""
    return F.coalesce(_col(a) == _col(b), F.lit(False))


def ordering_flag(a: Column | str, b: Column | str) -> Column:
    """TRUE when ``a > b``; a NULL side is FALSE."""
    return F.coalesce(_col(a) > _col(b), F.lit(False))


def duplicates(columns: Sequence[str], check_id: str | None = None) -> Check:
    """Distinct key values without NULL parts that occur more than once."""
    cols = tuple(columns)
    name = check_id or f"duplicate_count:{cols[0] if len(cols) == 1 else 'key'}"
    return Check(name, "duplicate_count", keys=cols)


def surplus_rows(columns: Sequence[str], check_id: str) -> Check:
    """Row count minus the distinct non-NULL concatenations of ``columns``
    (no separator; a row with a NULL part counts as surplus)."""
    return Check(check_id, "surplus_rows", keys=tuple(columns), surplus=True)


def sql_metric(check_id: str, value: Column, operator: str = "==", threshold: int = 0,
               metric: str = "sql_metric") -> Check:
    """Any aggregate expression as a metric (e.g. ``F.expr('sum(x) - 3')``)."""
    return Check(check_id, metric, value.cast("bigint"), operator=operator, threshold=threshold)


def outcome(value: Column, operator: str, threshold: int) -> Column:
    t = F.lit(threshold)
    ops = {"==": value == t, "<=": value <= t, ">=": value >= t, "<": value < t, ">": value > t}
    return F.when(F.coalesce(ops[operator], F.lit(False)), PASS).otherwise(FAIL)
