"""Near-duplicate embedding vectors by a forest of random-projection trees.

Each tree splits its vectors in two at a threshold on a random direction, again and
again, until the parts are small.  Vectors near a threshold go to both sides, so similar
ones stay together, and a threshold is put where few vectors are.  Vectors are compared
within leaves only.  Two that share several leaves are counted in the one with the
smallest number, so links need not be listed to be counted once.

A part that no threshold divides, such as a crowd of near copies, stays one leaf.
Leaves of any size are compared in blocks, which are tasks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kensa.llm.components import connected_components
from kensa.llm.shared import read_table, stored

TREES, LEVELS, LEAF = 4, 32, 512
_QUANTILES = [q / 20 for q in range(1, 20)]


def _projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Usable vectors once per tree, with their places on each level's direction, scaled
    so that the places of vectors of any length spread alike."""
    for batch in batches:
        ids, labels, trees, sizes, places = [], [], [], [], []
        for vec_id, label, values in zip(*(batch[c] for c in ("vec_id", "label", "embedding"))):
            v = np.array(values.as_py() or [np.nan], dtype=float)
            if not np.isfinite(v).all() or not (size := np.linalg.norm(v)):
                continue
            found = (v / size) @ _directions(len(v))
            for tree in range(TREES):
                ids.append(vec_id.as_py())
                labels.append(label.as_py())
                trees.append(tree)
                sizes.append(len(v))
                places.append(found[tree * LEVELS:(tree + 1) * LEVELS].astype(np.float32))
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(labels, pa.string()), pa.array(trees, pa.int32()),
             pa.array(sizes, pa.int32()), pa.array(places, pa.list_(pa.float32()))],
            ["vec_id", "label", "tree", "size", "places"])


_known: dict[int, np.ndarray] = {}


def _directions(size: int) -> np.ndarray:
    if size not in _known:
        random = np.random.default_rng(size).standard_normal((size, TREES * LEVELS))
        _known[size] = random / np.linalg.norm(random, axis=0) * np.sqrt(size)
    return _known[size]


def _leaves(vectors: DataFrame, margin: float) -> DataFrame:
    """(vec_id, leaf) of every leaf of the forest that a vector is in."""
    rows = stored(vectors.mapInArrow(_projected, "vec_id long, label string, tree int, size int, places array<float>")
                  .select("vec_id", F.xxhash64("label", "size", "tree").alias("node"), "places"), "projected")
    done = []
    for level in range(LEVELS):
        place = F.col("places")[level]
        marks = (rows.groupBy("node").agg(F.count("*").alias("n"), F.percentile_approx(place, _QUANTILES, 400).alias("marks"))
                 .filter(F.col("n") > LEAF))
        near = lambda t: F.size(F.filter("marks", lambda m: F.abs(m - t) <= margin))
        best = F.array_min(F.transform(F.slice("marks", 5, 11), lambda t: F.struct(
            near(t).alias("crowd"), F.abs(t - F.col("marks")[9]).alias("off"), t.alias("at"))))
        cuts = stored(marks.withColumn("cut", best).filter(F.col("cut.crowd") <= len(_QUANTILES) // 2)
                      .select("node", F.col("cut.at").alias("at")), "cuts")
        if cuts.isEmpty():
            break
        split = rows.join(cuts, "node", "left")
        done.append(split.filter("at is null").select("vec_id", F.col("node").alias("leaf")))
        sides = F.array_compact(F.array(F.when(place < F.col("at") + margin, F.xxhash64("node", F.lit(0))),
                                        F.when(place > F.col("at") - margin, F.xxhash64("node", F.lit(1)))))
        rows = stored(split.filter("at is not null").select("vec_id", F.explode(sides).alias("node"), "places"), "split")
    leaves = rows.select("vec_id", F.col("node").alias("leaf"))
    for part in done:
        leaves = leaves.unionByName(part)
    return stored(leaves, "leaves")


def _compare(least: float):
    def compare(key: tuple, block: pa.Table) -> pa.Table:
        leaf, a, b = (k.as_py() for k in key)
        ids, side = block["vec_id"].to_numpy(), block["chunk"].to_numpy()
        units = np.array(block["embedding"].to_pylist(), dtype=float)
        units /= np.linalg.norm(units, axis=1, keepdims=True)
        linked = units @ units.T >= least
        linked &= np.triu(np.ones_like(linked), 1) if a == b else np.outer(side == a, side == b)
        lists = block["leaves"].combine_chunks()
        owner = np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy()))
        others = lists.flatten().to_numpy()
        earlier = others < leaf
        if linked.any() and earlier.any():
            names, place = np.unique(others[earlier], return_inverse=True)
            within = np.zeros((len(ids), len(names)), np.float32)
            within[owner[earlier], place] = 1
            linked &= within @ within.T == 0
        linked |= linked.T
        root = ids.copy()
        while True:
            lower = np.minimum(root, np.where(linked, root, np.iinfo(np.int64).max).min(axis=1))
            if (lower == root).all():
                break
            root = lower
        found = linked.sum(axis=1)
        return pa.table({"vec_id": ids, "n": found, "root": root}).filter(pa.array(found > 0))
    return compare


def linked_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Groups of vectors with equal labels and a cosine of ``least`` or more.

    ``vectors`` has vec_id (long, distinct), embedding (array) and label.  Returns one row
    per vector: vec_id, n_links (others linked directly), component_id (the smallest
    vec_id reachable) and kept (whether it is the vector's own).  Vectors that are null,
    empty or zero or hold a null or non-finite part, and those without a label, link with
    nothing, and vectors of different lengths do not link.  Rows without an id are left out.
    """
    vectors = vectors.select("vec_id", "embedding", F.col("label").cast("string").alias("label")).filter("vec_id is not null")
    usable = vectors.filter("label is not null and embedding is not null and not exists(embedding, x -> x is null)")
    leaves = _leaves(usable, float(np.sqrt(2 * (1 - least))))
    sizes = leaves.groupBy("leaf").agg(F.ceil(F.count("*") / LEAF).cast("int").alias("chunks"))
    homes = leaves.groupBy("vec_id").agg(F.collect_set("leaf").alias("leaves"))
    others = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1), lambda c: F.struct(
        F.least("chunk", c).alias("a"), F.greatest("chunk", c).alias("b")))
    blocks = (leaves.join(sizes, "leaf").withColumn("chunk", F.pmod(F.xxhash64("vec_id"), "chunks").cast("int"))
              .select("vec_id", "leaf", "chunk", F.inline(others))
              .join(usable.select("vec_id", "embedding").join(homes, "vec_id"), "vec_id"))
    found = stored(blocks.groupBy("leaf", "a", "b").applyInArrow(_compare(least), "vec_id long, n long, root long"), "vector-links")
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    return (vectors.select("vec_id").join(counts, "vec_id", "left")
            .join(groups.withColumnRenamed("id", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's links and group at a cosine of 0.93 or more."""
    return linked_vectors(read_table(spark, folder, "embeddings"))
