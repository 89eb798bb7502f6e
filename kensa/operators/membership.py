"""Row filters by large sets of keys.

A bitmap of fixed size, broadcast to every task, tells most rows that are surely not in
the set from the rest.  So only the rest is shuffled, however large the set is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the filter; its table has one row per 64 bits, so at most 262,144 rows (4 MB).
FILTER_BITS = 1 << 24


def free_name(rows: DataFrame, name: str) -> str:
    """The name, with underscores before it until no column of the rows has it."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def _slot(columns: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(FILTER_BITS))


def marked(rows: DataFrame, columns: Sequence[str], keys: DataFrame) -> tuple[DataFrame, str]:
    """Rows with a new column, and its name: false only where the values of ``columns`` are
    surely not in ``keys``, whose columns have the same types and order."""
    word, mask, maybe = (free_name(rows, name) for name in ("_word", "_bits", "_maybe"))
    slot = _slot(keys.columns)
    bits = (keys.select(F.shiftright(slot, 6).alias(word), slot.bitwiseAND(63).cast("int").alias("_bit"))
            .groupBy(word).agg(F.expr("bit_or(shiftleft(1L, _bit))").alias(mask)))
    slot = _slot(columns)
    return (rows.withColumn(word, F.shiftright(slot, 6)).join(F.broadcast(bits), word, "left")
            .withColumn(maybe, F.coalesce(F.getbit(mask, slot.bitwiseAND(63).cast("int")) == 1, F.lit(False)))
            .drop(word, mask)), maybe


def without(rows: DataFrame, columns: Sequence[str], keys: DataFrame) -> DataFrame:
    """Rows whose values of ``columns`` are not in ``keys``, those with a null included."""
    columns = list(columns)
    flagged, maybe = marked(rows, columns, keys)
    rest = flagged.filter(F.col(maybe)).join(keys.toDF(*columns), columns, "left_anti")
    return flagged.filter(~F.col(maybe)).unionByName(rest).select(rows.columns)
