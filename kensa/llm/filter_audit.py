"""How five text filters interact: what each removes, in every order, per source.

Documents are read as a stream of files.  Each micro-batch adds its documents to counters
of the filters that they fail.  Whether a text repeats an earlier document depends on the
smallest doc_id that has it, which a later file may bring.  So the least id of each text
is kept as state; when a smaller one arrives, the former holder is taken out of its
counter and counted again as a repeat.  All orders are worked out from the counters.

State and counters are tables with one folder per micro-batch.  A batch reads only the
folders of earlier ones and replaces its own, so one that is run again counts once.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kensa.llm.shared import read_table
from kensa.session import new_workspace

FILTERS, REPEATED = "ABCDE", "E"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
SPACES = r"[\x20\x09-\x0D]+"

#: Documents alike in these columns are counted together.
COUNTER = ["part", "fails", "good", "toxic"]
COUNTERS = "part string, fails string, good boolean, toxic boolean, n long"
TEXTS = "digest binary, part string, fails string, good boolean, toxic boolean, doc_id long, ties long"
TEXT_COLUMNS = ["digest", *COUNTER, "doc_id", "ties"]


def failed_filters(text: Column) -> Column:
    """The letters of the filters that a text fails by itself: A, under 50 words; B, under
    65% of them distinct; C, over 5% of its characters in A-Z; D, one of ``#$%&*|``."""
    words = F.array_remove(F.split(text, SPACES), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]", ""))
    failed = {"A": F.size(words) < 50,
              "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 65,
              "C": capitals * 100 > F.length(text) * 5,
              "D": text.rlike(r"[#$%&*|]")}
    return F.concat(*[F.when(condition, letter).otherwise("") for letter, condition in failed.items()])


def _combined(rows: DataFrame) -> DataFrame:
    """One row for documents alike that share a text: the least doc_id, how many rows have
    it (ties), and the number of all rows.  Both steps combine before they shuffle, so many
    copies of one text travel as few rows.  Rows without doc_id stay apart."""
    alike = ["digest", *COUNTER]
    return (rows.groupBy(*alike, "doc_id").agg(F.count("*").alias("ties"))
            .groupBy(*alike, F.col("doc_id").isNull().alias("unknown"))
            .agg(F.min(F.struct("doc_id", "ties")).alias("least"), F.sum("ties").alias("n"))
            .select(*alike, "least.*", "n"))


def _settled(new: DataFrame, state: DataFrame) -> DataFrame:
    """New rows and those of the state, with how many of a row's documents are the first with
    their text (first) and how many were counted as such so far (was_first)."""
    rows = new.withColumn("old", F.lit(False)).unionByName(state.withColumns({"n": F.col("ties"), "old": F.lit(True)}))
    texts = Window.partitionBy("digest")
    former = F.min(F.when(F.col("old"), F.col("doc_id"))).over(texts)
    rows = rows.withColumns({"least": F.min("doc_id").over(texts), "former": former})
    return rows.select(
        *new.columns, "old",
        F.when(F.col("doc_id").isNull(), F.col("n")).when(F.col("doc_id") == F.col("least"), F.col("ties"))
        .otherwise(0).alias("first"),
        F.when(F.col("old") & (F.col("doc_id") == F.col("former")), F.col("ties")).otherwise(0).alias("was_first"))


def _changes(settled: DataFrame) -> DataFrame:
    """What a micro-batch changes in the counters: new documents are added, and former first
    ones are taken out and counted again as repeats."""
    first = F.struct("fails", (F.col("first") - F.col("was_first")).alias("n"))
    repeats = F.when(F.col("old"), F.col("was_first") - F.col("first")).otherwise(F.col("n") - F.col("first"))
    both = F.array(first, F.struct(F.concat("fails", F.lit(REPEATED)).alias("fails"), repeats.alias("n")))
    return _summed(settled.select("part", "good", "toxic", F.inline(both)).filter("n <> 0"))


def _summed(counters: DataFrame) -> DataFrame:
    return counters.groupBy(*COUNTER).agg(F.sum("n").alias("n"))


def failure_counters(docs: DataFrame, labels: DataFrame, folder: str) -> DataFrame:
    """Documents of a stream by part, failed filters, good and toxic label: counters that
    hold after all files that have arrived.  The folder keeps the stream's progress, so a
    later call with the same one goes on with new files only.

    A null text or source counts as empty.  Documents without doc_id repeat nothing and are
    repeated by none; rows that share an id and a text don't repeat each other.  A document
    with several rows of labels is good or toxic if one of them says so.
    """
    text = F.coalesce("text", F.lit(""))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("source", F.lit("")).alias("part"),
                          failed_filters(text).alias("fails"), F.unhex(F.sha2(text, 256)).alias("digest")))
    read = docs.sparkSession.read

    def count(batch: DataFrame, number: int) -> None:
        labelled = batch.join(marks, "doc_id", "left").withColumns(
            {label: F.coalesce(label, F.lit(False)) for label in ("good", "toxic")})
        earlier = [f"{folder}/texts/batch={k}" for k in range(number)]
        state = (read.schema(TEXTS + ", old boolean, first long").parquet(*earlier).filter("not old and first > 0")
                 .filter("doc_id is not null").select(*TEXT_COLUMNS) if earlier
                 else docs.sparkSession.createDataFrame([], TEXTS))
        settled = _settled(_combined(labelled), state).filter("not old or first <> was_first")
        settled.write.mode("overwrite").parquet(f"{folder}/texts/batch={number}")
        _changes(read.schema(settled.schema).parquet(f"{folder}/texts/batch={number}")).write.mode("overwrite").parquet(
            f"{folder}/counters/batch={number}")

    (marked.writeStream.foreachBatch(count).option("checkpointLocation", f"{folder}/progress")
     .trigger(availableNow=True).start().awaitTermination())
    return _summed(read.schema(COUNTERS).parquet(f"{folder}/counters"))


def filter_interactions(counters: DataFrame) -> DataFrame:
    """Per part, order of the five filters and step: documents kept after it, removed by it,
    redundant (failing it, but removed earlier), unique_fails (failing it alone), good_lost
    and toxic_lost (removed by it), and shapley, what its filter removes over all orders."""
    steps = (counters.withColumn("filter_order", F.explode(F.lit(ORDERS)))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
             .withColumn("filter", F.expr("substring(filter_order, step, 1)"))
             .withColumn("fails_it", F.expr("contains(fails, filter)"))
             .withColumn("gone", F.expr("translate(fails, left(filter_order, step - 1), '') <> fails")))
    removed = F.col("fails_it") & ~F.col("gone")
    counts = {"kept": ~F.col("fails_it") & ~F.col("gone"), "removed": removed,
              "redundant": F.col("fails_it") & F.col("gone"), "unique_fails": F.col("fails") == F.col("filter"),
              "good_lost": removed & F.col("good"), "toxic_lost": removed & F.col("toxic")}
    return (steps.groupBy("part", "filter_order", "step", "filter")
            .agg(*[F.sum(F.when(condition, F.col("n")).otherwise(0)).alias(name) for name, condition in counts.items()])
            .withColumn("shapley", F.expr("sum(removed) OVER (PARTITION BY part, filter)")).drop("filter"))


def document_stream(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """The documents table as a stream of its files.  The pattern also matches a table that
    is a single file, which a stream takes only so."""
    return (spark.readStream.schema(read_table(spark, folder, "documents").schema)
            .option("maxFilesPerTrigger", files_per_batch).parquet(f"{folder}/documents.parque[t]"))


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The interactions of the filters over all documents, one file per core at a time."""
    docs = document_stream(spark, folder, spark.sparkContext.defaultParallelism)
    return filter_interactions(failure_counters(docs, read_table(spark, folder, "labels"),
                                                new_workspace(spark, "filter-audit")))
