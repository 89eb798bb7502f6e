"""Intermediate tables on shared storage, and row filters by large sets of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kensa.operators.membership import free_name, marked, without
from kensa.session import new_workspace

__all__ = ["among", "free_name", "not_among", "read_table", "stored"]


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows, written once to the session's shared folder and read back.  This cuts
    the lineage: an executor lost later costs no recomputation of what stands before."""
    path = f"{new_workspace(rows.sparkSession, name)}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def among(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """Rows whose column value is one of the distinct ids.  A bitmap of fixed size,
    broadcast, spares the other rows the shuffle; the join then decides exactly."""
    flagged, maybe = marked(rows, [column], ids)
    listed = ids.select(F.col(ids.columns[0]).alias(column))
    return flagged.filter(F.col(maybe)).join(listed, column, "left_semi").select(rows.columns)


def not_among(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """The other rows, those with a null in the column included."""
    return without(rows, [column], ids)
