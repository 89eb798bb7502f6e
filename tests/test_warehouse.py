"""A warehouse kept between runs, and streams that are stopped and started again."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from kensa.operators.tables import TableStore
from kensa.plans import feeds, loads
from kensa.streaming import feeds as streams


def line(row_id, day, sales, file_day):
    given = {"row_id": str(row_id), "order_id": f"O{row_id}", "order_day": day, "area": "関東", "sales": str(sales),
             "quantity": "1", "profit": "0"}
    return tuple(given.get(c) for c in feeds.TRANSACTIONS.names) + (f"TRANSACTION_DATA_{file_day}.csv",)


LINES = [line(1, "2024/01/05", 100, "20240105"), line(2, "2024/01/05", 200, "20240105"),
         line(1, "2024/02/01", 150, "20240201"), line(3, "2024/02/01", 300, "20240201"), line(3, "2024/02/01", 300, "20240201"),
         line(4, "2024/02/02", 400, "20240301")]
SCHEMA = ", ".join(f"{c} string" for c in [*feeds.TRANSACTIONS.names, "file_name"])


def current(spark, root):
    rows = loads.warehouse_rows(TableStore(spark, root), feeds.TRANSACTIONS)
    return sorted((int(r["row_id"]), int(r["sales"])) for r in rows.collect())


def test_totals_after_a_stop_between_the_two_writes(spark, tmp_path):
    """The second file moves line 1 to another day, and the stream stops once after it has
    replaced the line and before it has written the totals."""
    class Stopping(TableStore):
        stop = False

        def write(self, layer, table, *args, **kwargs):
            if self.stop and table == streams.TOTALS_TABLE:
                raise RuntimeError("stopped")
            return super().write(layer, table, *args, **kwargs)

    rows = spark.createDataFrame(LINES, SCHEMA).withColumn("file_modified_at", F.lit("2024-01-01").cast("timestamp"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    store = Stopping(spark, f"{tmp_path}/tables")

    def run():
        return streams.daily_totals_stream(spark, f"{tmp_path}/in", schema, feeds.TRANSACTIONS, store, f"{tmp_path}/progress")

    rows.filter("file_name like '%20240105.csv'").write.parquet(f"{tmp_path}/in")
    run()
    rows.filter("file_name like '%20240201.csv'").write.mode("append").parquet(f"{tmp_path}/in")
    store.stop = True
    with pytest.raises(PySparkException):
        run()
    store.stop = False
    assert {(str(r["order_day"]), int(r["total_sales"])) for r in run().collect()} == {("2024-01-05", 200), ("2024-02-01", 450)}
