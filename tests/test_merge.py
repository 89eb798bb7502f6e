"""Version resolution and upserts against a brute-force per-file replay."""

import datetime as dt
import random

from pyspark.sql import functions as F

from kensa.operators import merge
from kensa.plans import loads
from kensa.plans.feeds import Feed

# Made-up feed with a two-column value for the tests.
TINY = Feed("tiny", (("k", "decimal0"), ("v", "text"), ("w", "text")), key=("k",))
SCHEMA = "k string, v string, w string, file_name string, file_modified_at timestamp"


def rows_for(seed: int, files: int = 6, keys: int = 5):
    rnd = random.Random(seed)
    out = []
    for f in range(files):
        day = dt.date(2024, 1, 1) + dt.timedelta(days=rnd.randint(0, 3))
        # some names carry no readable date; those files sort first
        name = f"TINY_{day:%Y%m%d}.csv" if rnd.random() > 0.2 else f"TINY_{day:%Y%m%d}b.csv"
        mod = dt.datetime(2024, 1, 1, 2, f)
        for _ in range(rnd.randint(1, 6)):
            k = rnd.choice(["1", "2", "02", "3", None, "x", str(rnd.randint(4, keys + 3))])
            v = rnd.choice(["a", "b", None])
            out.append((k, v, rnd.choice(["p", None]), name, mod))
            if rnd.random() < 0.3:
                out.append(out[-1])  # exact repeat within the file
    return out


def brute_force(rows):
    """Apply files one by one in (file date, modified, name) order."""
    def fdate(name):
        digits = name[len("TINY_"):-len(".csv")]
        return dt.date(int(digits[:4]), int(digits[4:6]), int(digits[6:8])) if digits.isdigit() else None
    files = sorted({(fdate(r[3]), r[4], r[3]) for r in rows}, key=lambda t: (t[0] or dt.date.min, t[1], t[2]))
    table = {}
    for fd, mod, name in files:
        versions = {}
        for k, v, w, n, m in rows:
            if n != name or m != mod or k is None or not (k.lstrip("-").isdigit()):
                continue
            versions.setdefault(int(k), set()).add((k, v, w))
        for key, vs in versions.items():
            if len(vs) == 1:
                table[key] = next(iter(vs))
    return {key: (v, w) for key, (k, v, w) in table.items()}


def test_feed_batch_equals_sequential_upserts(spark):
    for seed in range(6):
        rows = rows_for(seed)
        df = spark.createDataFrame(rows, SCHEMA)
        got = {int(r["k"]): (r["v"], r["w"]) for r in loads.feed_batch(df, TINY).current.collect()}
        assert got == brute_force(rows), seed


def test_conflicting_file_keeps_earlier_version(spark):
    rows = [("1", "a", None, "TINY_20240101.csv", dt.datetime(2024, 1, 1)),
            ("1", "b", None, "TINY_20240102.csv", dt.datetime(2024, 1, 2)),
            ("1", "c", None, "TINY_20240102.csv", dt.datetime(2024, 1, 2)),
            ("2", "z", None, "TINY_20240102.csv", dt.datetime(2024, 1, 2)),
            ("2", "z", None, "TINY_20240102.csv", dt.datetime(2024, 1, 2))]
    batch = loads.feed_batch(spark.createDataFrame(rows, SCHEMA), TINY)
    assert sorted((int(r["k"]), r["v"]) for r in batch.current.collect()) == [(1, "a"), (2, "z")]
    assert sorted(r["v"] for r in batch.conflicts.collect()) == ["b", "c"]


def test_bad_keys_are_quarantined(spark):
    rows = [(None, "a", None, "TINY_20240101.csv", dt.datetime(2024, 1, 1)),
            ("1.5", "a", None, "TINY_20240101.csv", dt.datetime(2024, 1, 1)),
            ("7", "a", None, "TINY_20240101.csv", dt.datetime(2024, 1, 1))]
    batch = loads.feed_batch(spark.createDataFrame(rows, SCHEMA), TINY)
    assert batch.bad_key.count() == 2 and batch.current.count() == 1


def test_upsert_latest_is_order_independent(spark):
    rows = rows_for(11, files=8)
    df = spark.createDataFrame(rows, SCHEMA)
    names = sorted({r[3] for r in rows})
    want = brute_force(rows)
    for seed in range(3):
        order = names[:]
        random.Random(seed).shuffle(order)
        table = None
        for name in order:
            cur = loads.feed_batch(df.filter(F.col("file_name") == name), TINY).current
            table = cur if table is None else merge.upsert_latest(table, cur, ["k"])
            table = spark.createDataFrame(table.collect(), table.schema)
        got = {int(r["k"]): (r["v"], r["w"]) for r in table.collect()}
        assert got == want


def test_plain_upsert_takes_nulls_and_adds_keys(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    source = spark.createDataFrame([(2, None), (3, "c"), (None, "n")], "k int, v string")
    got = {tuple(r) for r in merge.upsert(target, source, ["k"]).collect()}
    assert got == {(1, "a"), (2, None), (3, "c"), (None, "n")}


def test_delete_where_keeps_unknown(spark):
    df = spark.createDataFrame([(1,), (5,), (None,)], "x int")
    assert sorted(r[0] for r in merge.delete_where(df, "x < 3").collect() if r[0]) == [5]
    assert merge.delete_where(df, "x < 3").count() == 2
    assert merge.delete_where(df, None).count() == 0


def test_refresh_window_keeps_older_rows(spark):
    old = spark.createDataFrame([(dt.date(2024, 1, 1), 1), (dt.date(2024, 1, 20), 2), (None, 9)], "d date, v int")
    fresh = spark.createDataFrame([(dt.date(2024, 1, 25), 3)], "d date, v int")
    got = sorted(r["v"] for r in merge.refresh_window(old, fresh, "d", dt.date(2024, 1, 10)).collect())
    assert got == [1, 3, 9]


def test_upsert_rejects_repeated_source_keys(spark):
    import pytest
    target = spark.createDataFrame([(1, "a")], "k int, v string")
    source = spark.createDataFrame([(2, "b"), (2, "c"), (None, "n"), (None, "m")], "k int, v string")
    with pytest.raises(merge.DuplicateKeyError):
        merge.upsert(target, source, ["k"])
    ok = spark.createDataFrame([(2, "b"), (None, "n"), (None, "m")], "k int, v string")
    assert merge.upsert(target, ok, ["k"]).count() == 4
