"""Feeds read as streams of arriving files.

Each landing folder is a Structured Streaming file source; every micro-batch
holds whole files.  Loads apply a micro-batch with the same order-aware
upsert as the batch loads (``kensa.plans.loads.apply_batch``): a row's file
order decides which version wins, so the result does not depend on how
files are grouped into micro-batches, and a micro-batch replayed after a
failure (same batch id, same files) changes nothing.  Progress is kept in
the query's checkpoint, so a stopped stream restarts where it left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kensa.functions import parse
from kensa.operators.tables import TableStore
from kensa.plans import loads
from kensa.plans.feeds import FILE_NAME, Feed

TOTALS_TABLE = "daily_area_totals"
FILE_CHECKS_TABLE = "file_checks"


def file_stream(spark: SparkSession, source: str, schema: str,
                max_files_per_trigger: int = 500) -> DataFrame:
    """Rows of Parquet files arriving under ``source``, oldest first."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .option("latestFirst", "false")
            .parquet(source))


def _run(stream_writer, checkpoint: str) -> StreamingQuery:
    query = (stream_writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def load_feed_stream(spark: SparkSession, source: str, schema: str, feed: Feed,
                     store: TableStore, checkpoint: str,
                     max_files_per_trigger: int = 500) -> DataFrame | None:
    """Consume every file that has arrived and upsert it into the feed's
    warehouse table; return the table."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            loads.apply_batch(store, batch, feed)

    stream = file_stream(spark, source, schema, max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(apply), checkpoint)
    return loads.warehouse_rows(store, feed)


def _null_safe_keys(left: DataFrame, right: DataFrame, cols: list[str]):
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def daily_totals(lines: DataFrame) -> DataFrame:
    """Totals per order day and area of current lines (NULL days left out)."""
    return (lines.filter(F.col("order_day").isNotNull())
            .groupBy("order_day", "area", "order_id")
            .agg(F.sum("sales").alias("s"), F.sum("profit").alias("p"), F.sum("quantity").alias("q"))
            .groupBy("order_day", "area")
            .agg(F.sum("s").cast("decimal(38,0)").alias("total_sales"),
                 F.sum("p").cast("decimal(38,0)").alias("total_profit"),
                 F.count("order_id").alias("total_orders_cnt"),
                 F.sum("q").cast("decimal(38,0)").alias("total_quantity")))


def daily_totals_stream(spark: SparkSession, source: str, schema: str, feed: Feed,
                        store: TableStore, checkpoint: str,
                        max_files_per_trigger: int = 500) -> DataFrame | None:
    """Keep lines current by row id and maintain daily totals per order day
    and area: each micro-batch recomputes only the groups its lines touch —
    the groups of the versions it replaces and of its new versions."""
    group = ["order_day", "area"]

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        before = store.read(loads.WAREHOUSE, feed.table)
        resolved = store.write_once("scratch", f"{feed.table}_batch", loads.stage_batch(store, batch, feed))
        touched = resolved.select(*group)
        if before is not None:
            replaced = before.join(resolved.select(*feed.key), list(feed.key), "left_semi")
            touched = touched.unionByName(replaced.select(*group))
        # A batch that stopped after its upsert runs again, but the table no longer shows
        # which versions it replaced.  So their groups are kept under the batch's number.
        noted = f"touched_groups_{batch_id}"
        if store.exists("scratch", noted):
            touched = touched.unionByName(store.read("scratch", noted))
        touched = store.write_once("scratch", noted, touched.distinct())
        loads.merge_batch(store, resolved, batch, feed)
        months = [r[0] for r in touched.select(F.date_format("order_day", "yyyy-MM")).distinct().collect()]
        lines = (store.read(loads.WAREHOUSE, feed.table).filter(F.col(feed.partition[0]).isin(months))
                 .select(*feed.names))
        in_touched = lines.join(touched, _null_safe_keys(lines, touched, group), "left_semi")
        fresh = daily_totals(in_touched)
        old = store.read(loads.WAREHOUSE, TOTALS_TABLE)
        if old is None:
            new = fresh
        else:
            kept = old.join(touched, _null_safe_keys(old, touched, group), "left_anti")
            new = kept.unionByName(fresh)
        store.write(loads.WAREHOUSE, TOTALS_TABLE, new)

    stream = file_stream(spark, source, schema, max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(apply), checkpoint)
    return store.read(loads.WAREHOUSE, TOTALS_TABLE)


SHIPPING_MODES = ("通常配送", "セカンド クラス", "ファースト クラス", "即日配送")


def file_checks_stream(spark: SparkSession, source: str, schema: str, store: TableStore,
                       checkpoint: str, late_days: int = 30,
                       max_files_per_trigger: int = 500) -> DataFrame | None:
    """Defect counts per arriving transaction file, kept as streaming state
    per file name and written to a results table as files complete."""
    order_day = parse.parse_slash_date("order_day")
    late = F.datediff(parse.file_date(FILE_NAME), order_day) > late_days
    counts = (file_stream(spark, source, schema, max_files_per_trigger)
              .groupBy(FILE_NAME)
              .agg(F.count(F.lit(1)).alias("rows_total"),
                   F.count(F.when(F.col("row_id").isNull(), 1)).alias("missing_row_id"),
                   F.count(F.when(F.col("row_id").isNotNull()
                                  & ~F.col("row_id").rlike(parse.INTEGER_TEXT), 1)).alias("bad_row_id"),
                   F.count(F.when(F.col("order_day").isNotNull() & order_day.isNull(), 1)).alias("bad_order_day"),
                   F.count(F.when(F.col("shipping_mode").isNotNull()
                                  & ~F.col("shipping_mode").isin(*SHIPPING_MODES), 1)).alias("bad_shipping_mode"),
                   F.count(F.when(F.col("sales").isNotNull()
                                  & ~F.col("sales").rlike(parse.INTEGER_TEXT), 1)).alias("bad_sales"),
                   F.count(F.when(order_day.isNotNull() & late, 1)).alias("late_rows")))

    def apply(batch: DataFrame, batch_id: int) -> None:
        old = store.read(loads.WAREHOUSE, FILE_CHECKS_TABLE)
        new = batch if old is None else (
            old.join(batch.select(FILE_NAME), FILE_NAME, "left_anti").unionByName(batch))
        store.write(loads.WAREHOUSE, FILE_CHECKS_TABLE, new)

    _run(counts.writeStream.outputMode("update").foreachBatch(apply), checkpoint)
    return store.read(loads.WAREHOUSE, FILE_CHECKS_TABLE)
