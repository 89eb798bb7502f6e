"""Benchmark items that occur inside documents.

An item is contained in a document if most of its word shingles occur there.  Items are
partitioned by size, and each gets a MinHash sketch: its shingles with the smallest
hashes.  The sketch length is set by the largest items of the partition, to one more
than an item may lack, so a document that contains an item surely has a shingle of its
sketch; documents of any length need no sketch of their own.  Documents that meet a sketch
are then checked on all shingles of the item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kensa.llm.shared import among, read_table, stored

SHINGLE_WORDS = 5
#: Rows (of 16 bytes) up to which item shingles are sent to all tasks; more are joined by shuffles.
BROADCAST_ROWS = 1_000_000


def _words(text: Column) -> Column:
    """Letters and digits in lower case, cut at everything else."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _shingles(rows: DataFrame, size: int) -> DataFrame:
    """One row per shingle of ``size`` words, its hash in place of the column words."""
    shifted = [F.slice("words", i + 1, F.greatest(F.size("words") - size + 1, F.lit(0))) for i in range(size)]
    names = [f"w{i}" for i in range(size)]
    zipped = rows.withColumn("words", F.arrays_zip(*[s.alias(n) for s, n in zip(shifted, names)]))
    others = [c for c in rows.columns if c != "words"]
    # The outer form, as the plain one would test the whole expression before it as well.
    return (zipped.select(*others, F.inline_outer("words").alias(*names)).filter("w0 is not null")
            .select(*others, F.xxhash64(*names).alias("shingle")))


def _sent(rows: DataFrame) -> DataFrame:
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def contaminated(docs: DataFrame, items: DataFrame, containment: float = 0.8) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    Returns doc_id, item_id, n_shingles (of the item), n_found and containment (their
    ratio, at least the given one).  An item with fewer than five words is one shingle
    of its own length; items without words or id, and documents without text or id,
    match nothing.  Rows that repeat an id count as one document or item.
    """
    texts = docs.select("doc_id", "text").filter("doc_id is not null and text is not null")
    worded = stored(items.select("item_id", _words(F.col("text")).alias("words"))
                    .filter("item_id is not null and size(words) > 0"), "items")
    sizes = [r[0] for r in worded.select(F.least(F.size("words"), F.lit(SHINGLE_WORDS))).distinct().collect()]

    def all_shingles(rows: DataFrame, own_size: bool = False) -> DataFrame:
        parts = [_shingles(rows.filter(F.least(F.size("words"), F.lit(SHINGLE_WORDS)) == n) if own_size else rows, n)
                 for n in sorted(sizes) or [SHINGLE_WORDS]]
        whole = parts[0]
        for part in parts[1:]:
            whole = whole.unionByName(part)
        return whole

    shingles = stored(all_shingles(worded, own_size=True).distinct(), "item-shingles")
    counted = stored(shingles.groupBy("item_id").agg(F.count("*").alias("n_shingles")), "item-sizes")
    partition = F.ceil(F.log2("n_shingles"))
    lengths = (counted.groupBy(partition.alias("partition")).agg(F.max("n_shingles").alias("largest"))
               .withColumn("length", F.floor(F.col("largest") * (1 - containment) + 1e-9) + 1))
    ranked = shingles.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy("shingle")))
    sketches = stored(ranked.join(counted.withColumn("partition", partition).join(lengths, "partition"), "item_id")
                      .filter("rank <= length").select("item_id", "shingle"), "sketches")

    read = texts.select("doc_id", _words(F.col("text")).alias("words"))
    met = stored(all_shingles(read).join(_sent(sketches), "shingle").select("doc_id", "item_id").distinct(), "met")

    suspects = among(texts, "doc_id", met.select("doc_id").distinct())
    found = (all_shingles(suspects.select("doc_id", _words(F.col("text")).alias("words")))
             .join(_sent(shingles), "shingle").distinct().groupBy("doc_id", "item_id").agg(F.count("*").alias("n_found")))
    return (found.join(met, ["doc_id", "item_id"]).join(counted, "item_id")
            .withColumn("containment", F.col("n_found") / F.col("n_shingles"))
            .filter(F.col("n_found") >= F.col("n_shingles") * containment - 1e-9)
            .select("doc_id", "item_id", "n_shingles", "n_found", "containment"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
