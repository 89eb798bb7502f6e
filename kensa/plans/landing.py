"""Access to a landing folder and the tables the loads derive from it.

``Landing`` reads raw feeds from ``<root>/<table>.parquet`` and builds, as
lazy DataFrame plans, the current warehouse content each load would produce:
masters typed and replaced whole, file feeds resolved by key with the latest
file winning.  Jobs that only read the warehouse can use these plans directly
instead of materialising the loads first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kensa.plans import feeds
from kensa.plans.feeds import Feed
from kensa.plans.loads import current_rows, feed_batch


class Landing:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def raw(self, feed: Feed | str) -> DataFrame:
        """Raw rows of a feed.  A growing feed landed as very few input
        splits (one small file) is spread over the cores, since every check
        parses each value; landings with many splits are read as they are."""
        df = feeds.read_feed(self.spark, self.root, feed)
        if isinstance(feed, Feed) and feed.grows:
            cores = self.spark.sparkContext.defaultParallelism
            if df.rdd.getNumPartitions() < cores // 2:
                df = df.repartition(cores)
        return df

    def table(self, name: str) -> DataFrame:
        """A table by name, for a user's query: ``<feed>`` is the raw feed, and
        ``warehouse_<feed>`` the warehouse table that its load gives."""
        known = {f.table: f for f in feeds.ALL_FEEDS}
        feed = known.get(name.removeprefix("warehouse_"))
        if feed is None:
            raise ValueError(f"unknown table {name}; there are {', '.join(known)}, each also as warehouse_<name>")
        if feed.table == name:
            return self.raw(feed)
        return self.current(feed) if feed.key else self.master(feed)

    def master(self, feed: Feed) -> DataFrame:
        """A master as its replacement load leaves it: every row, typed."""
        return feed.typed(self.raw(feed))

    def current(self, feed: Feed) -> DataFrame:
        """A file feed (or budgets) as its upsert load leaves it."""
        return current_rows(self.raw(feed), feed).select(*feed.names)

    def lines(self) -> DataFrame:
        return self.current(feeds.TRANSACTIONS)

    def lines_since(self, since) -> DataFrame:
        """Current lines whose order day is on or after ``since``.

        Only row ids with at least one version dated in that range can have a
        current version there, so only their versions are resolved: the raw
        rows are semi-joined to those keys first (a broadcast or runtime
        filter when the range is short, else a shuffle on the key that the
        resolution then reuses).  The result equals filtering all current
        lines, at a fraction of the cost for a recent window."""
        feed = feeds.TRANSACTIONS
        raw = self.raw(feed)
        key = feeds.typed_value(F.col("row_id"), feed.kind("row_id"))
        day = feeds.typed_value(F.col("order_day"), feed.kind("order_day"))
        recent = (raw.filter(day >= F.lit(since)).select(key.alias("_recent_key"))
                  .filter(F.col("_recent_key").isNotNull()).distinct())
        pruned = raw.join(recent, key == F.col("_recent_key"), "left_semi")
        lines = feed_batch(pruned, feed).current.select(*feed.names)
        return lines.filter(F.col("order_day") >= F.lit(since))

    def returns(self) -> DataFrame:
        return self.current(feeds.RETURNS)

    def budgets(self) -> DataFrame:
        return self.current(feeds.BUDGETS)
