"""Documents whose texts are equal, found by recipes of content-defined chunks.

A text is cut where its own content says so: after a sentence or line end, once a chunk
has ``LEAST`` characters, and at ``MOST`` at the latest.  So a passage that many documents
share gives the same chunks wherever it stands.  Each different chunk is moved once, to
verify that its identifier stands for no other chunk.  From then on only recipes travel,
the ordered identifiers of each text's chunks: two texts are equal if their recipes are.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kensa.llm.shared import read_table, stored

LEAST, MOST = 256, 4096
CHUNK = rf"(?s).{{{LEAST},{MOST - 1}}}?[.!?。！？\n]|.{{1,{MOST}}}"


def two_hashes(chunk: Column, seed: int) -> Column:
    """128 bits of a chunk, other ones for each seed."""
    return F.struct(F.xxhash64(F.lit(2 * seed), chunk).alias("a"), F.xxhash64(F.lit(2 * seed + 1), chunk).alias("b"))


def chunks(text: Column) -> Column:
    """The chunks of a text in order; together they are the text."""
    return F.regexp_extract_all(text, F.lit(CHUNK), 0)


def verified_seed(texts: DataFrame, identifier: Callable[[Column, int], Column]) -> int:
    """The first seed for which no two different chunks of the column text share an identifier."""
    pieces = texts.select(F.explode(chunks(F.col("text"))).alias("chunk"))
    for seed in count():
        different = pieces.select(identifier(F.col("chunk"), seed).alias("id"), "chunk").distinct()
        if different.groupBy("id").count().filter("count > 1").isEmpty():
            return seed


def exact_copies(docs: DataFrame, identifier: Callable[[Column, int], Column] = two_hashes) -> DataFrame:
    """One row per row of docs: doc_id, keep_id, group_size, kept, text_sha256 and recipe.

    Rows with equal texts form a group; a null text counts as empty.  The row with the
    largest doc_id stays (``kept``) and gives the group its keep_id.  Of rows that repeat
    this id one stays; a null id is less than any other.  Other columns are not read.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    seed = verified_seed(texts, identifier)
    recipes = stored(texts.select(
        "doc_id", F.monotonically_increasing_id().alias("row"), F.sha2("text", 256).alias("text_sha256"),
        F.transform(chunks(F.col("text")), lambda chunk: identifier(chunk, seed)).alias("recipe")), "recipes")
    # Stored before the join, so that adaptive execution can split a group of very many copies.
    groups = stored(recipes.groupBy("recipe")
                    .agg(F.max(F.struct("doc_id", "row")).alias("last"), F.count("*").alias("group_size"))
                    .filter("group_size > 1"), "groups")
    return recipes.join(groups, "recipe", "left").select(
        "doc_id", F.when(F.col("last").isNull(), F.col("doc_id")).otherwise(F.col("last.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.coalesce(F.col("last.row") == F.col("row"), F.lit(True)).alias("kept"), "text_sha256", "recipe")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another one's text, and which of them stays."""
    return exact_copies(read_table(spark, folder, "documents")).drop("recipe")
