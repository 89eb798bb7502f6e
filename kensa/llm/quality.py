"""Document quality learned from preferences between pairs of documents.

A Bradley-Terry model gives each document a score, linear in simple measures of its
text, such that the better document of a pair tends to have the higher one: logistic
loss on the difference of the pair's measures.  Documents below a quantile of all scores, the
share of poor documents among all labelled ones, count as poor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kensa.llm.labelled import labelled_sample
from kensa.llm.shared import read_table, stored
from kensa.llm.words import Run, word_runs

#: Labelled documents that the model is fitted on, at most, and pairs drawn from them.
TRAINING_ROWS, PAIRS = 20_000, 100_000
#: The score from which a document counts as good.
GOOD = 0.3

_UPPER = np.isin(np.arange(256), range(65, 91))
_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])
_DIGIT = np.isin(np.arange(256), range(48, 58))
_STOPS = np.isin(np.arange(256), list(b".,;:'\"()-?"))
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_SYMBOL = ~(_LETTER | _DIGIT | _STOPS | _SPACE)


def _shares(count: np.ndarray, of: np.ndarray) -> np.ndarray:
    return count / np.maximum(of, 1)


def measures(run: Run) -> np.ndarray:
    """One row per text: shares of kinds of characters, of repeated words, and sizes."""
    texts, words = len(run.texts) - 1, np.diff(run.bounds)
    sizes = np.diff(run.texts)

    def bytes_of(kind: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(kind[run.data]))
        return np.diff(total[run.texts])

    owner = np.repeat(np.arange(texts), words)
    same = np.zeros(len(run.hashes), bool)
    same[1:] = (run.hashes[1:] == run.hashes[:-1]) & (owner[1:] == owner[:-1])
    again = np.bincount(owner, same, texts)
    order = np.lexsort((run.hashes, owner))
    new = np.ones(len(order), bool)
    new[1:] = (run.hashes[order][1:] != run.hashes[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    distinct = np.bincount(owner[order], new, texts)
    begins = run.data[run.starts] if len(run.starts) else run.data[:0]
    symbols = np.bincount(owner, _SYMBOL[begins], texts)
    letters = bytes_of(_LETTER)
    parts = [_shares(bytes_of(_UPPER), letters), _shares(bytes_of(_SYMBOL), sizes), _shares(bytes_of(_DIGIT), sizes),
             _shares(bytes_of(_STOPS), sizes), _shares(symbols, words), _shares(again, words)]
    return np.column_stack([
        *parts, *[np.log1p(100 * p) for p in parts], _shares(distinct, np.sqrt(words)), _shares(distinct, words),
        np.log1p(words), np.log1p(_shares(letters, words)), words == 0])


def fit_bradley_terry(x: np.ndarray, good: np.ndarray, pairs: int = PAIRS, ridge: float = 1e-3) -> np.ndarray:
    """Weights that rank the good rows above the others, from random pairs of one good
    and one poor row each, by Newton's method."""
    weights = np.zeros(x.shape[1])
    if good.all() or not good.any():
        return weights
    rng = np.random.default_rng(5)
    difference = x[rng.choice(np.flatnonzero(good), pairs)] - x[rng.choice(np.flatnonzero(~good), pairs)]
    for _ in range(25):
        chance = 1 / (1 + np.exp(np.clip(difference @ weights, -30, 30)))
        slope = difference.T @ chance / pairs - ridge * weights
        bend = (difference * (chance * (1 - chance))[:, None]).T @ difference / pairs + ridge * np.eye(len(weights))
        weights += (step := np.linalg.solve(bend, slope))
        if np.abs(step).max() < 1e-6:
            break
    return weights


def value_at(values: DataFrame, column: str, place: int) -> float:
    """The value that stands at this place, from 0, when all are sorted.  Histograms that
    get finer lead to it, so no task sorts or holds all values."""
    values = values.select(F.col(column).alias("x"))
    while True:
        low, high, n = values.agg(F.min("x"), F.max("x"), F.count("*")).first()
        if low == high:
            return low
        if n <= 10_000:
            return sorted(row.x for row in values.collect())[place]
        slot = F.least(F.floor((F.col("x") - low) / (high - low) * 1000), F.lit(999))
        for at, count in values.groupBy(slot.alias("slot")).count().orderBy("slot").collect():
            if place < count:
                break
            place -= count
        values = values.filter(slot == at)


def _least_good(ranked: DataFrame, poor_share: float) -> float:
    """The rank that parts this share of all documents from the better ones: midway
    between the best poor and the worst good document."""
    n = ranked.count()
    if not n:
        return 0.0
    good = value_at(ranked, "rank", min(round(n * poor_share), n - 1))
    poor = ranked.filter(F.col("rank") < good).agg(F.max("rank")).first()[0]
    return good if poor is None else (good + poor) / 2


def score_quality(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """A quality score per document, learned from labels that are not held out.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality (1 good, 0 poor).
    Returns doc_id, held_out, score (0 to 1, higher is better) and predicted (1 from
    0.3), one row per input row.  Only the text makes the score; null reads as empty.
    Label rows with nulls teach nothing; with labels of one kind only, all documents
    score alike.
    """
    held_out = F.coalesce(held_out, F.lit(False))
    sample = labelled_sample(docs, labels, ["quality"], TRAINING_ROWS, ~held_out)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in word_runs(batch["text"]):
                rows = measures(run)
                values = pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), rows.shape[1]).cast(pa.list_(pa.float64()))
                part = batch.slice(run.first, run.last - run.first)
                yield pa.RecordBatch.from_arrays([part["place"], part["quality"], values], ["place", "quality", "x"])

    rows = (sample.select(F.xxhash64("doc_id").alias("place"), F.col("quality").cast("int"), "text")
            .mapInArrow(measure, "place long, quality int, x array<double>").toArrow().sort_by("place"))
    good = rows["quality"].to_numpy() == 1
    x = np.array(rows["x"].to_pylist(), float)
    if len(x):
        centre, spread = x.mean(axis=0), np.maximum(x.std(axis=0), 1e-6)
        weights = fit_bradley_terry((x - centre) / spread, good) / spread
    else:
        centre, weights = 0.0, None

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in word_runs(batch["text"]):
                found = measures(run)
                ranks = (found - centre) @ weights if weights is not None else np.zeros(len(found))
                part = batch.slice(run.first, run.last - run.first)
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["held_out"], pa.array(ranks)],
                                                 ["doc_id", "held_out", "rank"])

    texts = docs.select("doc_id", held_out.alias("held_out"), "text")
    kind = texts.schema["doc_id"].dataType.simpleString()
    ranked = stored(texts.mapInArrow(rank, f"doc_id {kind}, held_out boolean, rank double"), "ranks")
    usable = labels.select("doc_id", "quality").dropna().filter(~held_out)
    usable = usable.join(ranked.select("doc_id"), "doc_id", "left_semi")
    poor_share = usable.agg(F.avg((F.col("quality") != 1).cast("int"))).first()[0] or 0.0
    least = _least_good(ranked, poor_share)
    # A document at the parting rank scores GOOD.
    score = 1 / (1 + F.exp(F.lit(float(np.log((1 - GOOD) / GOOD))) - (F.col("rank") - F.lit(float(least)))))
    return (ranked.select("doc_id", "held_out", score.alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD).cast("int")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality; the fifth whose id's CRC-32 is divisible by 5 is held out."""
    return score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"),
                         F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
