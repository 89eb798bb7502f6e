"""Checks that a user declares as data: column rules and queries over any tables.

All column checks of a table are one aggregation over it; each query is a scalar of its
own.  A query names its tables in braces, as in ``SELECT count(*) FROM {return_marks}``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from string import Formatter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kensa.functions import parse
from kensa.operators.checks import count_rows_where, outcome

#: Formats that a rule may name; any other rule is a regular expression for the whole text.
FORMATS: dict[str, Callable[[Column], Column]] = {
    "date": parse.is_year_first_date,
    "decimal": lambda c: c.rlike(parse.DECIMAL_TEXT),
    "integer": parse.is_integer_text,
}


@dataclass(frozen=True)
class ColumnCheck:
    """Count the values of a column that are missing (``missing_count``) or not in the
    format of the rule (``invalid_count``), in the rows for which ``where`` is true."""

    table: str
    column: str
    metric: str
    rule: str | None = None
    where: str = "true"
    operator: str = "=="
    threshold: int = 0

    @property
    def check_id(self) -> str:
        return f"{self.metric}:{self.table}.{self.column}"

    def count(self) -> Column:
        value = F.col(self.column)
        if self.metric == "missing_count":
            counted = value.isNull()
        elif self.metric == "invalid_count" and self.rule:
            valid = FORMATS[self.rule](value) if self.rule in FORMATS else value.rlike(rf"^(?:{self.rule})\z")
            counted = value.isNotNull() & ~valid
        else:
            raise ValueError(f"{self.check_id} needs metric missing_count, or invalid_count with a rule")
        return count_rows_where(F.expr(self.where) & counted)


@dataclass(frozen=True)
class QueryCheck:
    """A query that gives one number."""

    name: str
    sql: str
    operator: str = "=="
    threshold: int = 0

    @property
    def check_id(self) -> str:
        return f"query:{self.name}"


def query(spark: SparkSession, sql: str, table: Callable[[str], DataFrame], params: dict | None = None) -> DataFrame:
    """Run SQL whose tables stand in braces; ``table`` gives the DataFrame of a name."""
    names = {name for _, name, _, _ in Formatter().parse(sql) if name}
    return spark.sql(sql, params or {}, **{name: table(name) for name in names})


def run_checks(spark: SparkSession, checks: Sequence[ColumnCheck | QueryCheck],
               table: Callable[[str], DataFrame]) -> DataFrame:
    """check_id, value and outcome (pass or fail; a NULL value fails) of each check."""
    parts = []
    for name in dict.fromkeys(c.table for c in checks if isinstance(c, ColumnCheck)):
        own = [c for c in checks if isinstance(c, ColumnCheck) and c.table == name]
        counts = table(name).agg(*[c.count().alias(f"_c{i}") for i, c in enumerate(own)])
        parts.append(counts.select(F.inline(F.array(*[_result(c, F.col(f"_c{i}")) for i, c in enumerate(own)]))))
    for check in checks:
        if isinstance(check, QueryCheck):
            found = query(spark, check.sql, table)
            parts.append(found.select(F.inline(F.array(_result(check, F.col(found.columns[0]))))))
    return reduce(DataFrame.unionByName, parts)


def _result(check: ColumnCheck | QueryCheck, value: Column) -> Column:
    value = value.cast("double")
    return F.struct(F.lit(check.check_id).alias("check_id"), value.alias("value"),
                    outcome(value, check.operator, check.threshold).alias("outcome"))
