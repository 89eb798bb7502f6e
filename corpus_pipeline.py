"""A corpus pipeline: toxic documents, repeated lines, near duplicates and benchmark
leaks go, and what is left is encoded for training.

Each stage works on all documents that the stage before it kept, written out and read
again in between, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kensa.llm.bpe import encoding_digests
from kensa.llm.contamination import contaminated
from kensa.llm.lines import without_repeated_lines
from kensa.llm.near_duplicates import near_duplicates
from kensa.llm.shared import free_name, not_among, read_table, stored
from kensa.llm.toxicity import with_toxicity


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity is less likely than not."""
    return with_toxicity(docs, read_table(spark, sf_dir, "labels")).filter("p_toxic < 0.5").select(docs.columns)


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The rows with a number of their own each as ``doc_id``, in the order of the given
    ids, which move to a new last column, whose name is returned too.  So rows that repeat
    an id, or have none, are compared like all others; those without an id come last."""
    given = free_name(docs, "given_id")
    ordered = docs.withColumn(given, F.col("doc_id")).orderBy(F.asc_nulls_last(given), F.xxhash64("text"))
    return stored(ordered.withColumn("doc_id", F.monotonically_increasing_id()), "numbered"), given


def with_given_ids(rows: DataFrame, given: str) -> DataFrame:
    return rows.withColumn("doc_id", F.col(given)).drop(given)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that stand in an earlier one; n_chars follows the text."""
    rows, given = numbered(docs)
    cut = with_given_ids(without_repeated_lines(rows), given)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each group of near duplicates."""
    rows, given = numbered(docs)
    dropped = stored(near_duplicates(rows).filter("not kept").select("doc_id"), "dropped")
    return with_given_ids(not_among(rows, "doc_id", dropped), given).select(docs.columns)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    rows, given = numbered(docs)
    leaks = contaminated(rows, read_table(spark, sf_dir, "benchmark"))
    leaks = stored(leaks.select("doc_id").distinct(), "leaks")
    return with_given_ids(not_among(rows, "doc_id", leaks), given).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token counts and digests of the encoded texts."""
    return encoding_digests(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", remove_toxic),
    ("repeated lines", remove_repeated_lines),
    ("near duplicates", remove_near_duplicates),
    ("benchmark leaks", remove_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
