import os
import tempfile

from kensa.operators.tables import TableStore


def test_half_written_version_is_invisible(spark):
    root = tempfile.mkdtemp(prefix="kensa-store-")
    store = TableStore(spark, root)
    store.write("dwh", "t", spark.createDataFrame([(1,)], "x int"), applied_files=["A.csv"])
    # a crashed writer leaves a version folder without its commit marker
    broken = os.path.join(root, "dwh", "t", "v=00000002")
    os.makedirs(broken)
    with open(os.path.join(broken, "part-00000.parquet"), "wb") as f:
        f.write(b"partial")
    assert store.versions("dwh", "t") == [1]
    assert [r[0] for r in store.read("dwh", "t").collect()] == [1]
    assert store.applied_files("dwh", "t") == {"A.csv"}
    store.write("dwh", "t", spark.createDataFrame([(2,)], "x int"), applied_files=["A.csv", "B.csv"])
    assert store.versions("dwh", "t") == [1, 3]
    assert store.applied_files("dwh", "t") == {"A.csv", "B.csv"}
