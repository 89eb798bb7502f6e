"""Toxicity categories predicted by a chain of linear models.

The chain goes from narrow categories to the general one.  Each model sees which words
and word beginnings occur in a text (inflected forms share their beginning), and how
sure the models before it were.  In training these earlier probabilities come from
models that did not see the document (out of fold), so that a later model learns how
far to trust them on new texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kensa.llm.labelled import labelled_sample
from kensa.llm.shared import read_table
from kensa.llm.words import PUNCTUATION, Run, mix, word_runs

#: Labelled documents that the models are fitted on, at most, and features they choose from them.
TRAINING_ROWS, FEATURES, FOLDS = 20_000, 1_000, 3
#: The category that decides, and narrower ones: a toxic document belongs to these if
#: it has one of their words.
GENERAL = "toxic"
CATEGORY_WORDS = {
    "insult": ["idiot", "moron", "loser", "clown", "stupid", "fool", "imbecile", "dumb"],
    "contempt": ["worthless", "pathetic", "disgusting", "trash", "scum", "filth", "garbage", "vermin"],
}
CATEGORIES = (*CATEGORY_WORDS, GENERAL)


def _features(run: Run) -> tuple[np.ndarray, np.ndarray]:
    """The text of each feature in a run, and the feature: every word's hash, and that
    of the first four bytes of each word longer than that."""
    owner = np.repeat(np.arange(len(run.bounds) - 1), np.diff(run.bounds))
    ends = np.append(run.starts[1:], len(run.data))
    padded = np.append(run.data, np.zeros(4, np.uint8))
    first = np.stack([padded[run.starts + i] for i in range(4)], axis=1)
    first[(first >= 65) & (first <= 90)] += 32
    long = (ends - run.starts > 5) & ~PUNCTUATION[first].any(axis=1)
    begins = mix(np.ascontiguousarray(first[long]).view(np.uint32).ravel().astype(np.uint64) + np.uint64(1))
    return np.concatenate([owner, owner[long]]), np.concatenate([run.hashes, begins])


def _present(run: Run, vocabulary: np.ndarray) -> np.ndarray:
    """One row of model inputs per text: which vocabulary features occur, room for the
    chain's earlier probabilities, and a one for the intercept."""
    owner, found = _features(run)
    table = np.zeros((len(run.bounds) - 1, len(vocabulary) + len(CATEGORIES)), np.float32)
    table[:, -1] = 1
    if len(vocabulary) and len(found):
        at = np.minimum(np.searchsorted(vocabulary, found), len(vocabulary) - 1)
        hit = vocabulary[at] == found
        table[owner[hit], at[hit]] = 1
    return table


def _list_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run in word_runs(batch["text"], PUNCTUATION):
            owner, found = _features(run)
            pairs = np.unique(np.stack([owner.astype(np.uint64), found]), axis=1)
            part = batch.slice(run.first, run.last - run.first).select(CATEGORIES)
            rows = part.take(pa.array(pairs[0].astype(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(pairs[1].view(np.int64)), *rows.columns], ["feature", *CATEGORIES])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_sparse_logistic(x: np.ndarray, y: np.ndarray, used: np.ndarray, penalty: float = 2e-4,
                        steps: int = 250) -> np.ndarray:
    """Weights of a logistic model with an L1 penalty, learned from the rows ``used`` by
    accelerated proximal gradient steps.  The last column of x is the intercept's.  Both
    classes weigh the same in total.  No other weight is negative: a text without known
    words is not suspect, and harmless words around a toxic one do not hide it."""
    w = ahead = np.zeros(x.shape[1], np.float32)
    positive = y[used].mean() if used.any() else 0.0
    if positive in (0.0, 1.0):
        w[-1] = 20 * positive - 10
        return w
    weight = (used * np.where(y > 0, 0.5 / positive, 0.5 / (1 - positive)) / used.sum()).astype(np.float32)
    v = np.random.default_rng(3).random(x.shape[1]).astype(np.float32)
    for _ in range(20):
        v = x.T @ (weight * (x @ v))
        size = np.linalg.norm(v)
        v /= size
    rate = 4 / (1.05 * size)
    momentum = 1.0
    for _ in range(steps):
        new = ahead - rate * (x.T @ (weight * (sigmoid(x @ ahead) - y)))
        new[:-1] = np.maximum(new[:-1] - rate * penalty, 0)
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = (new + (momentum - 1) / following * (new - w)).astype(np.float32)
        w, momentum = new.astype(np.float32), following
    return w


class Chain:
    """One linear model per category, each fed with the probabilities before it."""

    def __init__(self, x: np.ndarray, labels: np.ndarray):
        fold = np.arange(len(x)) % FOLDS
        first = x.shape[1] - labels.shape[1]
        self.models = []
        for category in range(labels.shape[1]):
            y = labels[:, category].astype(np.float32)
            self.models.append(fit_sparse_logistic(x, y, np.ones(len(x), bool)))
            if category + 1 < labels.shape[1]:
                unseen = np.zeros(len(x), np.float32)
                for f in range(FOLDS):
                    unseen[fold == f] = sigmoid(x @ fit_sparse_logistic(x, y, fold != f))[fold == f]
                x[:, first + category] = unseen

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probabilities, one column per category; x has the columns it had in training."""
        first = x.shape[1] - len(self.models)
        for category, model in enumerate(self.models[:-1]):
            x[:, first + category] = sigmoid(x @ model)
        return np.column_stack([x[:, first:-1], sigmoid(x @ self.models[-1])])


def with_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents with a probability per category added: p_insult, p_contempt and
    p_toxic.

    ``labels`` has doc_id and toxic (0 or 1); rows with a null teach nothing, and
    without any label all probabilities are low.  Documents need doc_id and text, may
    have any other columns, and are scored whole where they lie.  Null and empty texts
    are scored as texts without words.
    """
    sample = labelled_sample(docs, labels, [GENERAL], TRAINING_ROWS)
    for category, words in CATEGORY_WORDS.items():
        has = F.coalesce(F.col("text"), F.lit("")).rlike(r"(?i)\b(" + "|".join(words) + r")\b")
        sample = sample.withColumn(category, (has & (F.col(GENERAL) == 1)).cast("int"))
    sample = sample.select("doc_id", "text", *[F.col(c).cast("int").alias(c) for c in CATEGORIES])
    size, positive = sample.agg(F.count("*"), F.coalesce(F.sum(GENERAL), F.lit(0))).first()
    share = positive / max(size, 1)
    counts = (sample.mapInArrow(_list_features, "feature long, " + ", ".join(f"{c} int" for c in CATEGORIES))
              .groupBy("feature").agg(F.count("*").alias("n"), F.sum(GENERAL).alias("toxic")).filter("n >= 5"))
    excess = F.abs(F.col("toxic") - F.col("n") * share) / F.sqrt("n")
    chosen = counts.orderBy(excess.desc(), "feature").limit(FEATURES).select("feature").toArrow()["feature"]
    vocabulary = np.sort(chosen.to_numpy().view(np.uint64))

    def to_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in word_runs(batch["text"], PUNCTUATION):
                packed = np.packbits(_present(run, vocabulary)[:, :len(vocabulary)].astype(bool), axis=1)
                part = batch.slice(run.first, run.last - run.first).select(["doc_id", *CATEGORIES])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array([r.tobytes() for r in packed], pa.binary())],
                                                 ["doc_id", *CATEGORIES, "features"])

    rows = (sample.withColumn("doc_id", F.xxhash64("doc_id"))
            .mapInArrow(to_rows, "doc_id long, " + ", ".join(f"{c} int" for c in CATEGORIES) + ", features binary")
            .toArrow().sort_by("doc_id"))
    x = np.zeros((len(rows), len(vocabulary) + len(CATEGORIES)), np.float32)
    x[:, -1] = 1
    for i, packed in enumerate(rows["features"]):
        x[i, :len(vocabulary)] = np.unpackbits(np.frombuffer(packed.as_buffer(), np.uint8), count=len(vocabulary))
    chain = Chain(x, np.stack([rows[c].to_numpy() for c in CATEGORIES], axis=1))
    model = docs.sparkSession.sparkContext.broadcast((vocabulary, chain))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, chain = model.value
        for batch in batches:
            for run in word_runs(batch["text"], PUNCTUATION):
                chances = chain.predict(_present(run, vocabulary)).astype(float)
                part = batch.slice(run.first, run.last - run.first)
                yield pa.RecordBatch.from_arrays([*part.columns, *[pa.array(c) for c in np.ascontiguousarray(chances.T)]],
                                                 [*part.schema.names, *[f"p_{c}" for c in CATEGORIES]])

    added = [f"p_{c}" for c in CATEGORIES]
    kept = docs.drop(*added)
    schema = kept.limit(0).select("*", *[F.lit(0.0).alias(c) for c in added]).schema
    return kept.mapInArrow(score, schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's category probabilities and whether it is rejected as toxic."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = with_toxicity(docs, read_table(spark, folder, "labels")).drop("text")
    return scored.withColumn("rejected", F.col(f"p_{GENERAL}") >= 0.5)
