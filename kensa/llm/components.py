"""Connected groups of linked ids, and links found through shared buckets."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kensa.llm.shared import stored

#: About how many bucket entries are sorted at once.
ENTRIES = 1_000_000


def _shuffled(x: Column) -> Column:
    """A one-to-one scrambling of 64-bit ids, so that an order by it is as good as random."""
    for left, n in ((True, 13), (False, 7), (True, 17)):
        x = x.bitwiseXOR(F.shiftleft(x, n) if left else F.shiftrightunsigned(x, n))
    return x


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component_id) of every id in ``links`` (columns a, b; long, not null):
    component_id is the smallest id that can be reached over links.

    Each pass maps every node to the smallest node beside it, in a random order of
    nodes, and goes on with the links between the nodes that are left.  Their number
    falls by a constant factor a pass, whatever the shape of the groups, and each pass
    only groups and joins, so a node with very many links is no task's burden."""
    nodes = links.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    edges = stored(links.select(_shuffled(F.col("a")).alias("x"), _shuffled(F.col("b")).alias("y"))
                   .filter("x != y").select(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y"))
                   .distinct(), "links")
    labels = nodes.select("id", _shuffled(F.col("id")).alias("label"))
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("y").alias("x"), F.col("x").alias("y")))
        nearest = stored(both.groupBy("x").agg(F.least("x", F.min("y")).alias("to")), "nearest")
        at_x = nearest.select("x", F.col("to").alias("p"))
        at_y = nearest.select(F.col("x").alias("y"), F.col("to").alias("q"))
        edges = stored(edges.join(at_x, "x").join(at_y, "y").filter("p != q")
                       .select(F.least("p", "q").alias("x"), F.greatest("p", "q").alias("y")).distinct(), "links")
        labels = (labels.join(nearest.withColumnRenamed("x", "label"), "label", "left")
                  .select("id", F.coalesce("to", "label").alias("label")))
    labels = stored(labels, "labels")
    return labels.join(labels.groupBy("label").agg(F.min("id").alias("component_id")), "label").drop("label")


def _dealt(parts: int):
    """Bucket entries dealt to parts by their key: per batch and part one row, which holds
    the low half of every key, and the ids, as plain buffers."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["buckets"]
            keys = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            ids = np.repeat(batch["id"].to_numpy(zero_copy_only=False), lists.value_lengths().to_numpy(zero_copy_only=False))
            part = ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            ends = np.append(0, np.cumsum(np.bincount(part, minlength=parts)))
            columns = [pa.Array.from_buffers(pa.binary(), parts, [None, pa.py_buffer((ends * x.itemsize).astype(np.int32)),
                                                                  pa.py_buffer(x)])
                       for x in (keys.astype(np.uint32)[order], ids[order])]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(parts, dtype=np.int32)), *columns], ["part", "keys", "ids"])
    return deal


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(b"".join(chunk.to_pylist()), kind) for chunk in column.chunks])


def _shared_buckets(step: int | None):
    """The entries of one part whose bucket holds several ids, with two of these as hubs."""
    def share(rows: pa.Table) -> pa.Table:
        keys, ids = _joined(rows["keys"], np.uint32), _joined(rows["ids"], np.int64)
        order = np.argsort(keys)
        same = keys[order[1:]] == keys[order[:-1]]
        order = order[np.append(same, False) | np.append(False, same)]
        keys, ids = keys[order], ids[order]
        sizes = ids & 255 if step is not None else np.zeros(len(ids), np.int64)
        order = np.lexsort((sizes, keys))
        keys, ids, sizes = keys[order], ids[order], sizes[order]
        bucket = np.cumsum((np.diff(keys, prepend=keys[:1]) != 0) | (np.diff(sizes, prepend=sizes[:1]) > (step or 0)))
        rank = ids.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)  # odd, so one-to-one: as good as a random order
        order = np.lexsort((rank, bucket))
        bucket, ids = bucket[order], ids[order]
        first = np.flatnonzero(np.diff(bucket, prepend=-1))
        counts = np.diff(np.append(first, len(ids)))
        hub, other = np.repeat(ids[first], counts), np.repeat(ids[first + counts - 1], counts)
        wanted = (hub != other) & ((np.diff(bucket, prepend=-1) != 0) | (np.diff(ids, prepend=0) != 0))
        bucket += rows["part"][0].as_py() << 32
        return pa.table({"id": ids, "bucket": bucket, "hub": hub, "other": other}).filter(pa.array(wanted))
    return share


def _close_by_join(apart: DataFrame, sketches: DataFrame, close: Callable[[str, str], Column]) -> DataFrame:
    """Close pairs of different groups that share a bucket, each from the first such bucket only."""
    lists = apart.groupBy("id").agg(F.collect_list("bucket").alias("buckets"))
    apart = apart.join(lists.join(sketches, "id"), "id")
    columns = ("id", "part", "sketch", "buckets")
    left = apart.filter("part != hub_part").select("bucket", "hub_part", *[F.col(c).alias(f"a_{c}") for c in columns])
    right = apart.select("bucket", *[F.col(c).alias(f"b_{c}") for c in columns])
    return (left.join(right, "bucket").filter("a_part != b_part and (a_id < b_id or b_part = hub_part)")
            .filter(close("a_sketch", "b_sketch"))
            .filter("bucket = array_min(array_intersect(a_buckets, b_buckets))")
            .select(F.col("a_id").alias("a"), F.col("b_id").alias("b")))


def _close_in_parts(apart: DataFrame, close: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray], step: int) -> DataFrame:
    """The same for members whose size their ids tell: in each bucket, every member is
    compared with those up to ``step`` larger only, many pairs at a time."""
    def compare(rows: pa.Table) -> pa.Table:
        bucket, ids, group = (rows[c].to_numpy() for c in ("bucket", "id", "part"))
        sketches = rows["sketch"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        place = (bucket & 0xFFFFFFFF) * 1024 + (ids & 255)
        order = np.argsort(place)
        place, ids, group, sketches = place[order], ids[order], group[order], sketches[order]
        others = np.searchsorted(place, place + step, "right") - np.arange(len(ids)) - 1
        ends, at, found = np.cumsum(others), 0, [np.zeros((0, 2), np.int64)]
        while at < len(ids):
            done = ends[at] - others[at]
            to = max(int(np.searchsorted(ends, done + ENTRIES, "right")), at + 1)
            a = np.repeat(np.arange(at, to), others[at:to])
            b = a + 1 + np.arange(len(a)) - np.repeat(ends[at:to] - others[at:to] - done, others[at:to])
            near = close(sketches, a, b)
            near = near[group[a[near]] != group[b[near]]]
            found.append(np.column_stack([ids[a[near]], ids[b[near]]]))
            at = to
        a, b = np.unique(np.concatenate(found), axis=0).T
        return pa.table({"a": np.ascontiguousarray(a), "b": np.ascontiguousarray(b)})
    return (apart.select(F.shiftright("bucket", 32).alias("range"), "bucket", "id", "part", "sketch")
            .groupBy("range").applyInArrow(compare, "a long, b long"))


def groups_by_buckets(keyed: DataFrame, entries: int, sketches: DataFrame, verify: Callable[[DataFrame], DataFrame],
                      close: Callable, step: int | None = None) -> DataFrame:
    """(id, component_id) of all ids connected by similar pairs that share a bucket.

    ``keyed`` has id (long) and buckets (array of long, evenly spread over all 64 bits),
    about ``entries`` in all; ``sketches`` has id and sketch.  Most buckets hold one id
    only.  To find the others, the entries are shuffled as packed numbers and sorted by
    the million, which takes half the room of rows and a fraction of their time.  With
    ``step``, the lowest byte of an id grows with the member's size, and similar members
    differ there by ``step`` at most; a bucket is then cut wherever sizes leave a wider gap.

    Comparing all pairs of a bucket would grow with its square, so every member is
    compared with two hubs of its bucket only.  ``verify`` keeps the pairs (a, b) that are
    similar.  Most buckets are then one connected group and done.  Where groups remain
    apart, the members outside the hub's group are compared with those of other groups
    too, if their sketches are ``close``, which must hold for all similar pairs; so the
    stars lose no connection.  ``close`` takes the names of two columns or, with ``step``,
    all sketches and the places of both members of each pair, and returns which pairs are.
    What these pairs add connects whole groups, so few links are left then."""
    parts = keyed.select("id", "buckets").mapInArrow(_dealt(entries // ENTRIES + 1), "part int, keys binary, ids binary")
    shared = stored(parts.groupBy("part").applyInArrow(_shared_buckets(step), "id long, bucket long, hub long, other long"), "buckets")
    stars = shared.select("id", F.explode(F.array("hub", "other")).alias("to"))
    if step is not None:
        stars = stars.filter(F.abs(F.col("id").bitwiseAND(255) - F.col("to").bitwiseAND(255)) <= step)
    links = stored(verify(_pairs(stars, "id", "to")), "star-links")
    groups = stored(connected_components(links), "groups")

    placed = shared.join(groups, "id", "left").withColumn("part", F.coalesce("component_id", "id"))
    beside = F.when((F.col("id") != F.col("hub")) & (F.col("id") != F.col("other")), F.col("part"))
    split = (placed.groupBy("bucket").agg(F.min(beside).alias("p"), F.max(beside).alias("q"),
                                          F.max(F.when(F.col("id") == F.col("hub"), F.col("part"))).alias("hub_part"))
             .filter("p != q").select("bucket", "hub_part"))
    apart = stored(placed.filter("id != hub and id != other").select("bucket", "id", "part").join(split, "bucket"), "apart")
    candidates = (_close_in_parts(apart.join(sketches, "id"), close, step) if step is not None
                  else _close_by_join(apart, sketches, close))
    found = verify(_pairs(candidates, "a", "b"))
    return merged(groups, found)


def merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The groups (id, component_id) after further links (a, b), whose ids may be new."""
    at = {end: groups.select(F.col("id").alias(end), F.col("component_id").alias(f"{end}_part")) for end in ("a", "b")}
    between = (links.join(at["a"], "a", "left").join(at["b"], "b", "left")
               .select(F.coalesce("a_part", "a").alias("a"), F.coalesce("b_part", "b").alias("b")))
    joined = stored(connected_components(stored(between, "group-links")), "joined-groups")
    everyone = groups.unionByName(joined.select("id", F.col("id").alias("component_id"))).distinct()
    return (everyone.join(joined.select(F.col("id").alias("component_id"), F.col("component_id").alias("least")),
                          "component_id", "left")
            .select("id", F.coalesce("least", "component_id").alias("component_id")))


def _pairs(rows: DataFrame, a: str, b: str) -> DataFrame:
    return (rows.filter(F.col(a) != F.col(b))
            .select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct())
