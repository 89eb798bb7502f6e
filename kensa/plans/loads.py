"""Loads of the feeds into staging and warehouse tables.

File feeds (transactions, returns, both weather feeds) are upserted file by
file in arrival order: by the date in the file name, then the file's
modification time.  ``feed_batch`` computes what a sequence of such per-file
upserts leaves behind for any number of files at once (see
``kensa.operators.merge``), so a back-fill of years of files costs one pass
and a daily run of one file costs one pass over that file plus one upsert.

Masters are replaced whole; budgets are one batch upserted on their
three-part key.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kensa.functions import parse
from kensa.operators import merge
from kensa.operators.membership import marked
from kensa.operators.tables import TableStore, partition_dir
from kensa.plans import feeds
from kensa.plans.feeds import FILE_MODIFIED_AT, FILE_NAME, Feed

STAGING = "stg"
WAREHOUSE = "dwh"
QUARANTINE = "quarantine"


def file_order(file_name: Column | str = FILE_NAME,
               modified_at: Column | str = FILE_MODIFIED_AT) -> Column:
    """Order of application of landed files: file-name date, then
    modification time, then the name itself to break exact ties."""
    name = F.col(file_name) if isinstance(file_name, str) else file_name
    mod = F.col(modified_at) if isinstance(modified_at, str) else modified_at
    return F.struct(parse.file_date(name).alias("file_date"), mod.alias("modified_at"),
                    name.alias("file_name"))


def key_is_valid(feed: Feed) -> Column:
    """All key parts present after typing."""
    cond = F.lit(True)
    for k in feed.key:
        cond = cond & feeds.typed_value(F.col(k), feed.kind(k)).isNotNull()
    return cond


@dataclass
class BatchResult:
    """Outcome of resolving an ordered batch of feed rows."""

    current: DataFrame      # one typed row per key: the latest usable version, with _order
    bad_key: DataFrame      # raw rows whose key is missing or malformed
    conflicts: DataFrame    # raw rows of keys with differing rows in one file


def _keyed(raw: DataFrame, feed: Feed) -> tuple[DataFrame, list[Column], Column]:
    has_files = FILE_NAME in raw.columns
    order = file_order() if has_files else F.struct(F.lit(0).alias("file_date"))
    typed_key = [feeds.typed_value(F.col(k), feed.kind(k)).alias(k) for k in feed.key]
    return raw.filter(key_is_valid(feed)), typed_key, order


def per_file_versions(raw: DataFrame, feed: Feed) -> DataFrame:
    """Per key and file of a batch: the smallest and largest raw row."""
    good, typed_key, order = _keyed(raw, feed)
    version = F.struct(*[F.col(c) for c in feed.names])
    keyed = good.select(*typed_key, order.alias("_o"), version.alias("_v"))
    return merge.per_file_versions(keyed, feed.key, F.col("_o"), F.col("_v"))


def repeated_keys(raw: DataFrame, feed: Feed) -> DataFrame:
    """Keys that more than one row of a batch holds."""
    good, typed_key, _ = _keyed(raw, feed)
    return good.select(*typed_key).groupBy(*feed.key).count().filter("count > 1").select(*feed.key)


def feed_batch(raw: DataFrame, feed: Feed) -> BatchResult:
    """Resolve raw feed rows (all files of the batch) to the rows the ordered
    per-file upserts would leave: one typed row per key, the version from the
    latest file that holds exactly one distinct row for it.

    Rows compare as raw text over every feed column, so exact repeats within a
    file count once.  Rows without ``file_name`` form a single file.
    """
    good, typed_key, order = _keyed(raw, feed)
    bad = raw.filter(~key_is_valid(feed))
    resolved, conflicts = merge.resolve_per_file(per_file_versions(raw, feed), feed.key)
    current = feed.typed(resolved.select(f"{merge.VERSION}.*", merge.ORDER), keep=(merge.ORDER,))
    conflict_rows = (
        good.select(*typed_key, order.alias(merge.ORDER), *[F.col(c).alias(f"_raw_{c}") for c in raw.columns])
        .join(conflicts, [*feed.key, merge.ORDER], "left_semi")
        .select(*[F.col(f"_raw_{c}").alias(c) for c in raw.columns])
    )
    return BatchResult(current, bad, conflict_rows)


def split_batch(raw: DataFrame, feed: Feed, repeated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw rows to compare, which may share their key with another one or have a bad key,
    and raw rows whose key surely stands alone.  ``repeated`` are the ``repeated_keys``."""
    names = [f"_key_{k}" for k in feed.key]
    keyed = raw.select("*", *[feeds.typed_value(F.col(k), feed.kind(k)).alias(n) for k, n in zip(feed.key, names)])
    flagged, maybe = marked(keyed, names, repeated)
    compared = F.col(maybe) | reduce(or_, [F.col(n).isNull() for n in names])
    return flagged.filter(compared).select(*raw.columns), flagged.filter(~compared).select(*raw.columns)


def _with_single(current: DataFrame, single: DataFrame, feed: Feed) -> DataFrame:
    ordered = single.withColumn(merge.ORDER, _keyed(single, feed)[2])
    return current.unionByName(feed.typed(ordered, keep=(merge.ORDER,)))


def stored_batch(store: TableStore, raw: DataFrame, feed: Feed) -> BatchResult:
    """The same as ``feed_batch``, with most rows passing as they are: only rows to
    compare are stored and shuffled."""
    repeated = store.write_once("scratch", f"{feed.table}_repeated_keys", repeated_keys(raw, feed))
    compared, single = split_batch(raw, feed, repeated)
    batch = feed_batch(store.write_once("scratch", f"{feed.table}_compared", compared), feed)
    return BatchResult(_with_single(batch.current, single, feed), batch.bad_key, batch.conflicts)


def current_rows(raw: DataFrame, feed: Feed) -> DataFrame:
    """The current rows of ``feed_batch`` without storing anything.  Whole rows are shuffled
    only where their key may repeat; of all others, only the columns in use are read."""
    compared, single = split_batch(raw, feed, repeated_keys(raw, feed))
    return _with_single(feed_batch(compared, feed).current, single, feed)


def feed_batch_versions(raw: DataFrame, feed: Feed) -> DataFrame:
    """Every usable version per key and file of a batch (raw text in
    ``_version``, file order in ``_order``), conflicting files left out."""
    has_files = FILE_NAME in raw.columns
    order = file_order() if has_files else F.struct(F.lit(0).alias("file_date"))
    typed_key = [feeds.typed_value(F.col(k), feed.kind(k)).alias(k) for k in feed.key]
    keyed = raw.filter(key_is_valid(feed)).select(
        *typed_key, order.alias("_o"), F.struct(*[F.col(c) for c in feed.names]).alias("_v"))
    return merge.file_versions(keyed, feed.key, F.col("_o"), F.col("_v"))


def typed_feed(raw: DataFrame, feed: Feed, keep_file: bool = True,
               keep_modified: bool = False) -> DataFrame:
    """Every feed row typed, repeats and bad rows included."""
    keep = []
    if keep_file and FILE_NAME in raw.columns:
        keep.append(FILE_NAME)
    if keep_modified and FILE_MODIFIED_AT in raw.columns:
        keep.append(FILE_MODIFIED_AT)
    return feed.typed(raw, keep=tuple(keep))


# --------------------------------------------------------------------------
# Whole-history loads from a landing folder
# --------------------------------------------------------------------------

def last_file(raw: DataFrame) -> DataFrame:
    """Rows of the file applied last; all rows of a feed without files."""
    if FILE_NAME not in raw.columns:
        return raw
    landed = raw.groupBy(FILE_NAME).agg(F.max(FILE_MODIFIED_AT).alias(FILE_MODIFIED_AT))
    last = landed.agg(F.max(file_order()).getField("file_name")).first()[0]
    return raw.filter(F.col(FILE_NAME).eqNullSafe(F.lit(last)))


def apply_batch(store: TableStore, raw: DataFrame, feed: Feed,
                files: list[str] | None = None) -> None:
    """Stage a batch of files and upsert it into the warehouse table.

    Staging receives the typed rows of the batch's last file (repeats kept), as
    each file's load replaces it; the quarantine receives malformed-key rows and conflicting rows; the
    warehouse receives the order-aware upsert of the resolved batch, and the
    new version records every file applied so far.  The warehouse keeps each
    row's file order (``_order``), so batches may arrive in any order.
    """
    current = stage_batch(store, raw, feed)
    if store.exists(WAREHOUSE, feed.table):
        current = store.write_once("scratch", f"{feed.table}_resolved", current)
    merge_batch(store, current, raw, feed, files)


def stage_batch(store: TableStore, raw: DataFrame, feed: Feed) -> DataFrame:
    """Write a batch's staging and quarantine; return its resolved rows, with their partition."""
    store.write(STAGING, feed.table, typed_feed(last_file(raw), feed))
    batch = stored_batch(store, raw, feed)
    store.write(QUARANTINE, f"{feed.table}_bad_key", batch.bad_key)
    store.write(QUARANTINE, f"{feed.table}_conflicts", batch.conflicts)
    part = feed.partition_value()
    return batch.current if part is None else batch.current.withColumn(feed.partition[0], part)


def merge_batch(store: TableStore, resolved: DataFrame, raw: DataFrame, feed: Feed,
                files: list[str] | None = None) -> None:
    """Upsert the resolved rows of a batch into the warehouse table.  They are read
    several times if the table exists, so pass stored ones then.

    A partitioned warehouse table (by month) rewrites only the partitions
    the batch touches: those of its new versions and those holding the
    versions they replace, found with a join that reads only the key, order
    and partition columns of the table.
    """
    applied = None
    if FILE_NAME in raw.columns:
        if files is None:
            files = [r[0] for r in raw.select(FILE_NAME).distinct().collect()]
        applied = store.applied_files(WAREHOUSE, feed.table) | set(files)
    partition_by = () if feed.partition is None else (feed.partition[0],)
    target = store.read(WAREHOUSE, feed.table)
    if target is None:
        store.write(WAREHOUSE, feed.table, resolved, partition_by, applied_files=applied)
        return
    shared = store.write_once("scratch", f"{feed.table}_shared_keys",
                              merge.shared_keys(target, resolved, feed.key, partition_by))
    if not partition_by:
        new = merge.upsert_latest(target, resolved, feed.key, shared)
        store.write(WAREHOUSE, feed.table, new, applied_files=applied)
        return
    column = feed.partition[0]
    touched = {r[0] for r in shared.select(column).union(resolved.select(column)).distinct().collect()}
    in_touched = F.col(column).isin(*[m for m in touched if m is not None])
    if None in touched:
        in_touched = in_touched | F.col(column).isNull()
    new = merge.upsert_latest(target.filter(in_touched), resolved, feed.key, shared)
    store.write_partitions(WAREHOUSE, feed.table, new, column,
                           [partition_dir(column, m) for m in touched], applied_files=applied)


def warehouse_rows(store: TableStore, feed: Feed) -> DataFrame | None:
    """The warehouse table of a feed without its bookkeeping columns."""
    table = store.read(WAREHOUSE, feed.table)
    return None if table is None else table.select(*feed.names)


def load_file_feed(spark: SparkSession, store: TableStore, raw: DataFrame,
                   feed: Feed) -> DataFrame:
    """Stage and upsert a batch of files; return the warehouse table."""
    apply_batch(store, raw, feed)
    return warehouse_rows(store, feed)


def load_budgets(spark: SparkSession, store: TableStore, raw: DataFrame) -> DataFrame:
    """Upsert the budget feed as one batch on (category, area, month label).

    A key whose rows disagree is quarantined whole and left out.
    """
    return load_file_feed(spark, store, raw, feeds.BUDGETS)


def replace_master(store: TableStore, raw: DataFrame, feed: Feed) -> DataFrame:
    """Stage a master feed and replace its warehouse table with it, typed."""
    typed = feed.typed(raw)
    staged = store.write_once(STAGING, feed.table, typed)
    store.write(WAREHOUSE, feed.table, merge.replace(staged))
    return store.read(WAREHOUSE, feed.table)


# --------------------------------------------------------------------------
# Staging reloads, append histories and SQL steps
# --------------------------------------------------------------------------

def reload_staging(store: TableStore, raw: DataFrame, feed: Feed, keyword: str,
                   day) -> DataFrame:
    """Overwrite staging with the typed rows of every file whose name contains
    ``keyword`` and whose name date is ``day``; with no such file, keep the
    staging table as it is (an empty table if it never existed)."""
    name = F.col(FILE_NAME)
    selected = raw.filter(name.contains(keyword) & (parse.file_date(name) == F.lit(day)))
    typed = typed_feed(selected, feed, keep_file=True)
    matched = selected.select(FILE_NAME).limit(1).count() > 0
    if matched:
        store.write(STAGING, feed.table, typed)
    current = store.read(STAGING, feed.table)
    return current if current is not None else typed.limit(0)


class FileHistory:
    """An append-only table of typed feed rows with a log of appended files.

    Each append writes the rows of not-yet-logged files as a new batch folder
    (committed by Spark before it counts), then logs the files with the
    batch.  A batch folder whose files never reached the log is rewritten by
    the next append, so a crash between the two writes neither loses nor
    doubles rows.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = TableStore(spark, root)

    def _log(self) -> DataFrame | None:
        return self.store.read("history", "appended_files")

    def append(self, raw: DataFrame, feed: Feed) -> int:
        log = self._log()
        done = set() if log is None else {r[0] for r in log.select(FILE_NAME).collect()}
        batch = 1 if log is None else (log.agg(F.max("batch")).first()[0] or 0) + 1
        new_files = [r[0] for r in raw.select(FILE_NAME).distinct().collect() if r[0] not in done]
        if not new_files:
            return 0
        rows = raw.filter(F.col(FILE_NAME).isin(*new_files))
        typed = typed_feed(rows, feed, keep_file=True)
        typed.write.mode("overwrite").parquet(f"{self.store.root}/rows/batch={batch:08d}")
        entries = self.spark.createDataFrame([(f, batch) for f in sorted(new_files)],
                                             "file_name string, batch int")
        self.store.write("history", "appended_files",
                         entries if log is None else log.unionByName(entries))
        return len(new_files)

    def read(self) -> DataFrame:
        log = self._log()
        batches = sorted({r[0] for r in log.select("batch").distinct().collect()}) if log else []
        paths = [f"{self.store.root}/rows/batch={b:08d}" for b in batches]
        return self.spark.read.parquet(*paths)


def load_result(store: TableStore, result: DataFrame, target: str, mode: str = "replace") -> DataFrame:
    """Load a query's result into a warehouse table by replacement, or append it to the rows
    that the table holds; return the table."""
    if mode not in ("append", "replace"):
        raise ValueError(f"mode must be 'replace' or 'append', not {mode!r}")
    current = store.read(WAREHOUSE, target) if mode == "append" else None
    store.write(WAREHOUSE, target, result if current is None else merge.append(current, result))
    return store.read(WAREHOUSE, target)
