"""Exact copies against plain grouping by text.  All texts here are made up for the tests."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from kensa.llm.exact_copies import CHUNK, chunks, exact_copies, two_hashes

DOCS = "doc_id long, text string, recipe int, row string"

LONG = "A sentence of the text. " * 900
ODD = [None, "", " ", "a", "a ", "A", "word " * 3000, "no end" * 2000, LONG, LONG + "x", "x" + LONG, "短い文。" * 700, "\n" * 600,
       "😀" * 5000]


def rows():
    """Every odd text one to three times, a repeated row, and a row without id."""
    texts = [(i * 10 + copy, text) for i, text in enumerate(ODD) for copy in range(1 + i % 3)]
    return [*texts, (31, "a"), (31, "a"), (None, "a"), (None, "alone")]


def expected(given):
    groups = defaultdict(list)
    for doc_id, text in given:
        groups[text or ""].append(doc_id)
    out = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        out += [(i, keep, len(ids), hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    return sorted(out, key=str)


def result(copies):
    return sorted(map(tuple, copies.select("doc_id", "keep_id", "group_size", "text_sha256").collect()), key=str)


def test_groups_equal_those_by_text(spark):
    copies = exact_copies(spark.createDataFrame([(*row, 1, "x") for row in rows()], DOCS))
    assert result(copies) == expected(rows())
    kept = copies.filter("kept").groupBy("text_sha256").count()
    assert {r["count"] for r in kept.collect()} == {1} and kept.count() == len({t or "" for _, t in rows()})


def test_chunks_join_to_the_text_and_are_bounded(spark):
    texts = spark.createDataFrame([(t or "",) for t in ODD], "text string")
    cut = texts.select("text", chunks(F.col("text")).alias("chunks")).collect()
    assert all("".join(r["chunks"]) == r["text"] and all(len(c) <= 4096 for c in r["chunks"]) for r in cut)
    assert "4096" in CHUNK


def test_a_shared_passage_gives_the_same_chunks(spark):
    passage = " ".join(f"Sentence {i} of a passage that stands in both." for i in range(200))
    texts = spark.createDataFrame([("One start. " + passage,), ("Quite another and longer start! " * 9 + passage,)], "text string")
    one, other = (set(r[0]) for r in texts.select(chunks(F.col("text"))).collect())
    assert len(one & other) > len(one) / 2


def test_identifiers_that_clash_are_replaced(spark):
    """The first seed gives all chunks of equal length one identifier."""
    def weak(chunk, seed):
        return two_hashes(chunk, seed) if seed else F.struct(F.length(chunk).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    given = [(1, "abc"), (2, "abd"), (3, "abc")]
    copies = exact_copies(spark.createDataFrame([(*row, 1, "x") for row in given], DOCS), weak)
    assert result(copies) == expected(given)


def test_no_documents(spark):
    assert exact_copies(spark.createDataFrame([], DOCS)).count() == 0
