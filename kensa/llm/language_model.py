"""Log-probabilities of texts under a backoff automaton learned from the corpus.

Each word of the training part is a state, reached by reading the word; so is the start
of a text.  An arc leads from a state over every word that ever follows it and carries
the discounted log-probability of the pair.  Any other word takes the state's failure
arc: its backoff weight, then the smoothed probability of the word alone.  A text's score
is the sum along the one path that reads it from left to right.

That sum is taken in three parts: each word alone, each state's backoff weight, and per
known pair its gain over these two.  The most frequent words and pairs, at most
``FREQUENT`` and ``ARCS``, are sent to the tasks; all others are scored by joins with the
full tables.  So these two numbers change the work, not the scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kensa.llm.shared import read_table, stored
from kensa.llm.words import mix, word_runs

FREQUENT, ARCS = 1 << 19, 1 << 20
#: Added to every count, one unseen word included; and taken off each pair's count.
ADDED, DISCOUNT = 0.1, 0.5
#: The tokens before and at the end of every text; no word hash is likely to equal them.
START, END = np.uint64(0x57A27ED00D), np.uint64(0x5EED0FE4D)


def _tokens(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts as (first text, tokens, bounds): the words of each, then END."""
    for run in word_runs(batch["text"]):
        tokens = np.insert(run.hashes, run.bounds[1:], END)
        yield run.first, tokens, run.bounds + np.arange(len(run.bounds))


def _counted(keys: np.ndarray) -> pa.RecordBatch:
    found, counts = np.unique(keys, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["key", "n"])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _counted(np.concatenate([np.zeros(0, np.uint64), *[tokens for _, tokens, _ in _tokens(batch)]]))


def _before(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The token before each, START for the first of a text."""
    before = np.roll(tokens, 1)
    before[bounds[:-1]] = START
    return before


def _pair_keys(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens)


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, tokens, bounds in _tokens(batch):
            before = _before(tokens, bounds)
            _, at, counts = np.unique(_pair_keys(before, tokens), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(before[at].view(np.int64)), pa.array(tokens[at].view(np.int64)),
                                              pa.array(counts)], ["before", "word", "n"])


def _most_frequent(counts: DataFrame, most: int) -> pa.Table:
    """The rows from some count ``n`` upwards, at most ``most`` of them.  Only a histogram
    of the counts' magnitudes is read to find that count."""
    steps = (counts.groupBy(F.floor(F.log2("n") * 16).alias("step")).count().orderBy(F.desc("step")).collect())
    total, least = 0, None
    for step, n in steps:
        total += n
        if total > most:
            break
        least = step
    return counts.filter(F.floor(F.log2("n") * 16) >= least if least is not None else F.lit(False)).toArrow()


def _hashes(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


def _find(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Place of each key in a sorted table, or -1."""
    if not len(table):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, at, -1)


class Automaton:
    """The frequent words with their states' weights, and the frequent arcs, as sorted arrays."""

    def __init__(self, counts: pa.Table, total: float):
        words, n = _hashes(counts["key"]), counts["n"].to_numpy()
        order = np.argsort(words)
        self.words, self.total = words[order], total
        self.log_single = np.append(np.log10((n[order] + ADDED) / total), np.nan)  # the last is for other words

    def learn_states(self, states: pa.Table) -> None:
        """Set what a pair's or a failure arc's weight takes from the state it leaves."""
        keys = _hashes(states["before"])
        order = np.argsort(keys)
        self.states = keys[order]
        self.log_n = np.append(np.log10(states["n"].to_numpy()[order]), np.nan)
        self.log_backoff = np.append(states["log_backoff"].to_numpy()[order], np.nan)

    def learn_arcs(self, pairs: pa.Table) -> None:
        """Set the gains of the pairs of two frequent words."""
        before, word = _hashes(pairs["before"]), _hashes(pairs["word"])
        state = _find(self.states, before)
        gains = (np.log10(pairs["n"].to_numpy() - DISCOUNT) - self.log_n[state] - self.log_backoff[state]
                 - self.log_single[_find(self.words, word)])
        keys, known = _pair_keys(before, word), ~np.isnan(gains)
        order = np.argsort(keys[known])
        self.arcs, self.gains = keys[known][order], np.append(gains[known][order], np.nan)


def _filled(rows: DataFrame, column: str, key: str, values: DataFrame) -> DataFrame:
    """The rows with the column's nulls replaced by the key's value.  Only rows with a null
    are joined; their keys are the rarer ones, so none has many rows."""
    missing = rows.filter(F.col(column).isNull()).drop(column).join(values, key)
    return rows.filter(F.col(column).isNotNull()).unionByName(missing)


def score_texts(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every whole text with a model learned from the rows that are not held out.

    Returns one row per input row: doc_id, held_out, n_tokens (words and one end),
    n_known (tokens seen in training), train_tokens, base_score (log10 probability with
    smoothed single words) and score (log10 probability by the automaton).  A null text
    counts as empty: it has its end only.  A null in ``held_out`` means false.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                        F.col(text_column).alias("text"))
    training = texts.filter("not held_out").select("text")
    counts = stored(training.mapInArrow(_count_words, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")), "words")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    model = Automaton(_most_frequent(counts, FREQUENT), tokens + ADDED * (distinct + 1))
    context = docs.sparkSession.sparkContext
    of_words = context.broadcast(model)

    def add_single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            single = of_words.value.log_single[_find(of_words.value.words, _hashes(batch["word"]))]
            yield batch.append_column("log_single", pa.array(single, from_pandas=True))

    pairs = stored(training.mapInArrow(_count_pairs, "before long, word long, n long")
                   .groupBy("before", "word").agg(F.sum("n").alias("n")), "pairs")
    log_single = F.log10((F.coalesce("n", F.lit(0)) + ADDED) / F.lit(model.total))
    singles = counts.select(F.col("key").alias("word"), log_single.alias("log_single"))
    weighed = _filled(pairs.mapInArrow(add_single, "before long, word long, n long, log_single double"),
                      "log_single", "word", singles)
    # What the discounts leave of a state goes to the words that never follow it.
    left = F.count("*") * DISCOUNT / F.sum("n")
    rest = F.greatest(1 - F.sum(F.pow(F.lit(10.0), "log_single")), F.lit(ADDED / model.total))
    states = stored(weighed.groupBy("before").agg(F.sum("n").alias("n"), F.log10(left / rest).alias("log_backoff")), "states")
    model.learn_states(_most_frequent(states, FREQUENT))
    model.learn_arcs(_most_frequent(pairs, ARCS))
    start = states.filter(F.col("before") == int(START)).select("log_backoff").first()
    start = start[0] if start else 0.0
    trained = context.broadcast(model)

    def add_state(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            state = _find(trained.value.states, _hashes(batch["before"]))
            weight = trained.value.log_n[state] + trained.value.log_backoff[state]
            key = _pair_keys(_hashes(batch["before"]), _hashes(batch["word"]))
            further = _find(trained.value.arcs, key) < 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), batch["before"], batch["n"], batch["log_single"],
                 pa.array(weight, from_pandas=True)], ["key", "before", "n", "log_single", "weight"]).filter(pa.array(further))

    weights = states.select("before", (F.log10("n") + F.col("log_backoff")).alias("weight"))
    gains = (_filled(weighed.mapInArrow(add_state, "key long, before long, n long, log_single double, weight double"),
                     "weight", "before", weights)
             .select("key", (F.log10(F.col("n") - DISCOUNT) - F.col("weight") - F.col("log_single")).alias("gain")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = trained.value
        for batch in batches:
            for first, t, bounds in _tokens(batch):
                word, state = _find(model.words, t), _find(model.states, t)
                key = _pair_keys(_before(t, bounds), t)
                arc = _find(model.arcs, key)
                rare = (word < 0) | (state < 0) & (t != END)
                single, backoff = (np.where(rare, 0, np.nan_to_num(x)) for x in (model.log_single[word], model.log_backoff[state]))
                sums = [np.add.reduceat(x, bounds[:-1]) for x in (single, single + backoff + np.nan_to_num(model.gains[arc]), ~rare)]
                part = batch.slice(first, len(bounds) - 1)
                lists = [pa.ListArray.from_arrays(np.append(0, np.cumsum(some))[bounds].astype(np.int32),
                                                  pa.array(x[some].view(np.int64))) for x, some in ((t, rare), (key, arc < 0))]
                yield pa.RecordBatch.from_arrays(
                    [part["row"], part["doc_id"], part["held_out"], pa.array(np.diff(bounds)),
                     pa.array(sums[2].astype(np.int64)), pa.array(sums[0]), pa.array(sums[1] + start), *lists],
                    ["row", "doc_id", "held_out", "n_tokens", "common", "base", "path", "rare", "pairs"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    scored = stored(texts.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        read, f"row long, doc_id {kind}, held_out boolean, n_tokens long, common long, base double, path double, "
              "rare array<long>, pairs array<long>"), "scored")
    rare = (scored.select("row", F.explode("rare").alias("key")).join(counts, "key", "left")
            .join(states.select(F.col("before").alias("key"), "log_backoff"), "key", "left")
            .groupBy("row").agg(F.sum(log_single).alias("more"), F.count("n").alias("seen"), F.sum("log_backoff").alias("backoff")))
    further = (scored.select("row", F.explode("pairs").alias("key")).join(gains, "key")
               .groupBy("row").agg(F.sum("gain").alias("gain")))
    more, backoff, gain = (F.coalesce(x, F.lit(0.0)) for x in ("more", "backoff", "gain"))
    return (scored.drop("rare", "pairs").join(rare, "row", "left").join(further, "row", "left")
            .select("doc_id", "held_out", "n_tokens", (F.col("common") + F.coalesce("seen", F.lit(0))).alias("n_known"),
                    F.lit(tokens).cast("long").alias("train_tokens"), (F.col("base") + more).alias("base_score"),
                    (F.col("path") + more + backoff + gain).alias("score")))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's score; the tenth whose id's CRC-32 ends in 0 is held out."""
    docs = read_table(spark, folder, "documents")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 10 == 0)
