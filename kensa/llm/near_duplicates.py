"""Near-duplicate documents by one-permutation MinHash.

One hash per shingle fills all bins of a document's signature: a shingle's high bits
choose the bin, and the smallest hash of a bin is its value.  Empty bins copy a filled
one, each bin trying the others in a fixed random order of its own (optimal
densification), so short documents keep unbiased and independent values.  Rows of the
signature are banded into bucket keys, and links come from verified stars in buckets.

With 60 bands of 7 rows, two documents at similarity 0.8 share no bucket with a
probability below one in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kensa.llm.components import groups_by_buckets, merged
from kensa.llm.shared import among, not_among, read_table, stored
from kensa.llm.words import mix, shingle_sets, word_runs

BANDS, ROWS = 60, 7
BINS = BANDS * ROWS
#: Of 384 sketch bits, a pair at similarity 0.8 shares 346 on average; under 296 is an 8-sigma event.
SKETCH_BITS, LEAST_SHARED = 384, 296

_rng = np.random.default_rng(11)
_TRIES = _rng.integers(0, BINS, (12, BINS))
_RANKS = _rng.permuted(np.tile(np.arange(BINS, dtype=np.uint16), (BINS, 1)), axis=1)
_SALTS = _rng.integers(0, 2**63, BINS, dtype=np.uint64)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of BINS values per non-empty, sorted shingle set."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    hashes = np.concatenate(sets)
    bins = (((hashes >> np.uint64(32)) * np.uint64(BINS)) >> np.uint64(32)).astype(np.int64)
    place = owner * BINS + bins
    first = np.flatnonzero(np.diff(place, prepend=-1))
    values = np.zeros(len(sets) * BINS, np.uint64)
    filled = np.zeros(len(sets) * BINS, bool)
    values[place[first]], filled[place[first]] = hashes[first], True
    values, filled = values.reshape(-1, BINS), filled.reshape(-1, BINS)
    dense, done = values.copy(), filled.copy()
    for source in _TRIES:
        rows = np.flatnonzero(~done.all(axis=1))
        take = filled[rows][:, source] & ~done[rows]
        r, c = np.nonzero(take)
        dense[rows[r], c] = values[rows[r], source[c]]
        done[rows[r], c] = True
    for row in np.flatnonzero(~done.all(axis=1)):
        empty, there = np.flatnonzero(~done[row]), np.flatnonzero(filled[row])
        nearest = _RANKS[np.ix_(empty, there)].argmin(axis=1)
        dense[row, empty] = values[row, there[nearest]]
    return mix(dense + _SALTS)


def _lists(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(np.ascontiguousarray(rows).view(np.int64).ravel()))


def _sign(shingle_words: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in word_runs(batch["text"]):
                sets = list(shingle_sets(run, shingle_words))
                some = [i for i, s in enumerate(sets) if len(s)]
                buckets, sketch = np.zeros((len(sets), BANDS), np.uint64), np.zeros((len(sets), SKETCH_BITS // 64), np.uint64)
                if some:
                    values = signatures([sets[i] for i in some])
                    keys = np.zeros((len(some), BANDS), np.uint64)
                    for row in range(ROWS):
                        keys = mix(keys + values[:, row::ROWS]) + np.arange(BANDS, dtype=np.uint64)
                    buckets[some] = keys
                    bits = (values[:, :SKETCH_BITS] >> np.uint64(40) & np.uint64(1)).astype(np.uint8)
                    sketch[some] = np.packbits(bits, axis=1).view(np.uint64)
                print_of = np.array([int(np.bitwise_xor.reduce(mix(s))) if len(s) else 0 for s in sets], np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(run.first, run.last - run.first),
                     pa.array([len(s) for s in sets], pa.int64()), pa.array(print_of.view(np.int64)),
                     _lists(buckets), _lists(sketch)], ["id", "n_shingles", "fingerprint", "buckets", "sketch"])
    return sign


def _sets(shingle_words: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in word_runs(batch["text"]):
                found = [s.tobytes() for s in shingle_sets(run, shingle_words)]
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(run.first, run.last - run.first), pa.array(found, pa.binary())], ["id", "shingles"])
    return sets


def _similar(percent: int):
    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch["a_set"], batch["b_set"]):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (a, b))
                both = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return similar


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of documents whose word-shingle sets overlap by ``percent`` of their union.

    Returns doc_id, n_shingles, component_id (the smallest id of the group) and kept
    (whether it is the document's own), one row per distinct id.  A text shorter than a
    shingle is one shingle; null, empty and blank texts have none and link with nothing.
    Rows without an id are left out.  Rows that repeat an id with different texts count
    as one document that links by any of them.  Similarity is confirmed on whole sets.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).filter("id is not null")
    signed = stored(texts.mapInArrow(_sign(shingle_words), "id long, n_shingles long, fingerprint long, "
                                     "buckets array<long>, sketch array<long>"), "signatures")
    ids = signed.groupBy("id").agg(F.max("n_shingles").alias("n_shingles"), F.count("*").alias("rows"))

    worded = signed.filter("n_shingles > 0").withColumn("row", F.xxhash64("id", "fingerprint"))
    same = worded.groupBy("fingerprint", "n_shingles").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    copies = stored(worded.select("id", "row", "fingerprint", "n_shingles")
                    .join(same.filter("first != last"), ["fingerprint", "n_shingles"])
                    .filter("id != first").select("id", "row", "first").distinct(), "copies")
    members = not_among(worded, "row", copies.select("row"))

    def verify(pairs: DataFrame) -> DataFrame:
        pairs = stored(pairs, "candidates")
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        sets = stored(among(texts, "id", wanted).mapInArrow(_sets(shingle_words), "id long, shingles binary"), "sets")
        return (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("a_set")), "a")
                .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("b_set")), "b")
                .mapInArrow(_similar(percent), "a long, b long"))

    def close(a: str, b: str):
        apart = sum(F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(SKETCH_BITS // 64))
        return apart <= SKETCH_BITS - LEAST_SHARED

    groups = groups_by_buckets(members, signed.count() * BANDS, members.select("id", "sketch"), verify, close)
    # A copy whose id stands in one row only follows its first; the others may connect groups.
    copies = copies.join(ids.select("id", "rows"), "id")
    groups = stored(merged(groups, copies.filter("rows > 1").select(F.col("id").alias("a"), F.col("first").alias("b"))), "groups")
    firsts = copies.filter("rows = 1").select("id", "first")
    return (ids.join(firsts, "id", "left").withColumn("like", F.coalesce("first", "id"))
            .join(groups.withColumnRenamed("id", "like"), "like", "left")
            .select(F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component_id", "like").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's near-duplicate group by shared word pairs."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=2)
