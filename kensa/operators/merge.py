"""Table maintenance: upsert, ordered file batches, replace, append, delete and
window refresh, expressed as DataFrame plans.

Parquet tables cannot be updated in place, so every operation computes the
new content of a table as a DataFrame; ``kensa.operators.tables`` writes it as
a new version.

Ordered batches
---------------
Feeds arrive as files, and each file upserts its rows by key in file order.
Applying a thousand files one by one would rewrite the table a thousand times.
``resolve_versions`` computes the same end state for a whole batch in two
aggregations:

1. per key and file: the smallest and largest row version.  Exact repeats
   collapse here (map-side, before the shuffle); a file that holds two
   different rows for one key is a conflict and contributes nothing.
2. per key: the version of the latest non-conflicting file (``max_by``).

Both aggregations combine partially before their shuffle, so a key or file
holding a large share of all rows is reduced on the map side and never lands
whole on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kensa.operators.membership import without

ORDER = "_order"
VERSION = "_version"


def resolve_versions(batch: DataFrame, key: Sequence[str], order: Column,
                     version: Column) -> tuple[DataFrame, DataFrame]:
    """Latest non-conflicting version per key of an ordered batch.

    ``order`` ranks the files (larger is later); ``version`` is a struct that
    holds the full row as it is compared between rows.  Returns
    ``(resolved, conflicts)``: ``resolved`` has the key columns, ``_order``
    and ``_version`` (one row per key with a usable version); ``conflicts``
    has the key columns and ``_order`` of every key and file with differing
    rows.
    """
    return resolve_per_file(per_file_versions(batch, key, order, version), key)


def per_file_versions(batch: DataFrame, key: Sequence[str], order: Column,
                      version: Column) -> DataFrame:
    """Step 1: per key and file, the smallest and largest version (``_lo``,
    ``_hi``); equal means the file holds one distinct row for the key."""
    return (batch.select(*key, order.alias(ORDER), version.alias(VERSION))
            .groupBy(*key, ORDER)
            .agg(F.min(VERSION).alias("_lo"), F.max(VERSION).alias("_hi")))


def resolve_per_file(per_file: DataFrame, key: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Step 2: ``(resolved, conflicts)`` from the per-file versions."""
    key = list(key)
    agree = F.col("_lo").eqNullSafe(F.col("_hi"))
    conflicts = per_file.filter(~agree).select(*key, ORDER)
    resolved = (
        per_file.filter(agree)
        .groupBy(*key)
        .agg(F.max_by("_lo", ORDER).alias(VERSION), F.max(ORDER).alias(ORDER))
    )
    return resolved, conflicts


def file_versions(batch: DataFrame, key: Sequence[str], order: Column,
                  version: Column) -> DataFrame:
    """Every usable (non-conflicting) version of every key and file: key
    columns, ``_order`` and ``_version``; the history that ``resolve_versions``
    reduces to its last entry."""
    per_file = per_file_versions(batch, list(key), order, version)
    return (per_file.filter(F.col("_lo").eqNullSafe(F.col("_hi")))
            .select(*key, ORDER, F.col("_lo").alias(VERSION)))


class DuplicateKeyError(ValueError):
    """A merge source holds a key more than once."""


def upsert(target: DataFrame, source: DataFrame, key: Sequence[str],
           check_unique: bool = True) -> DataFrame:
    """Merge ``source`` into ``target`` on ``key``.

    Matched target rows are replaced by the source row, every non-key value
    included (NULLs too); new keys are added; other target rows stay.  The
    source must hold each key at most once.  A key with a NULL part never
    matches, so such source rows are added as new rows.

    Pass a stored source: Spark then knows its size, and spares the (large)
    target the shuffle where the source's keys are few enough to be sent to
    every executor.
    """
    key = list(key)
    keys = source.select(*key).filter(
        F.lit(True) if not key else _all_not_null(key))
    if check_unique:
        repeated = keys.groupBy(*key).count().filter(F.col("count") > 1).limit(1).collect()
        if repeated:
            raise DuplicateKeyError(f"merge source repeats key {tuple(repeated[0])[:-1]}")
    kept = target.join(keys, key, "left_anti")
    return kept.unionByName(source.select(*target.columns))


def _all_not_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def replace(source: DataFrame) -> DataFrame:
    """A full replacement is the source itself; kept as a named step so loads
    read the same whether they replace or merge."""
    return source


def append(target: DataFrame, source: DataFrame) -> DataFrame:
    """Target rows followed by all source rows, repeats kept."""
    return target.unionByName(source.select(*target.columns))


def delete_where(target: DataFrame, condition: Column | str | None) -> DataFrame:
    """Rows that remain after deleting those where ``condition`` is TRUE.

    A NULL condition keeps the row; no condition at all deletes every row.
    """
    if condition is None:
        return target.limit(0)
    cond = F.expr(condition) if isinstance(condition, str) else condition
    return target.filter(~F.coalesce(cond, F.lit(False)))


def refresh_window(target: DataFrame, fresh: DataFrame, date_col: str, since) -> DataFrame:
    """Replace every target row dated on or after ``since`` by the fresh rows
    of that range; older rows stay.  ``fresh`` is expected to hold only rows
    dated on or after ``since``; rows dated earlier are dropped from it."""
    since_lit = F.lit(since).cast("date")
    old = target.filter(~F.coalesce(F.col(date_col) >= since_lit, F.lit(False)))
    new = fresh.filter(F.col(date_col) >= since_lit)
    return old.unionByName(new.select(*target.columns))


def shared_keys(target: DataFrame, source: DataFrame, key: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Keys that both sides hold, with the file orders ``_old`` and ``_new`` and the
    target's ``keep`` columns.  Reads no other columns."""
    old = target.select(*key, F.col(ORDER).alias("_old"), *keep)
    return old.join(source.select(*key, F.col(ORDER).alias("_new")), list(key))


def upsert_latest(target: DataFrame, source: DataFrame, key: Sequence[str],
                  shared: DataFrame | None = None) -> DataFrame:
    """Merge ``source`` into ``target`` where both carry their file order in
    ``_order``: per key, the row with the later order wins (the source on a
    tie, so re-applying a file changes nothing).  The result does not depend
    on the order in which batches arrive.

    Only keys that both sides hold need a decision; ``shared`` may pass in their
    stored ``shared_keys``.  Whole rows of other keys pass without a shuffle.
    """
    key = list(key)
    if shared is None:
        shared = shared_keys(target, source, key)
    replaced = shared.filter(F.col("_new") >= F.col("_old")).select(*key)
    outdated = shared.filter(F.col("_new") < F.col("_old")).select(*key)
    return without(target, key, replaced).unionByName(without(source.select(*target.columns), key, outdated))
