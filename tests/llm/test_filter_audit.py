"""Filter interactions against applying every order.  All texts here are made up for the tests."""

from __future__ import annotations

import random
from itertools import permutations

import pytest

from kensa.llm.filter_audit import document_stream, failure_counters, filter_interactions

DOCS = "doc_id long, text string, source string, part string, fails int"
WORDS = [f"word{i}" for i in range(90)]


def texts():
    plain = " ".join(WORDS)
    return [plain, plain + " end", " ".join(WORDS[:49]), " ".join(WORDS[:50]), "same " * 80, plain.upper(), plain + " #", None, "", "\t \n",
            " ".join(WORDS[:49]) + " $ A", "B" * 60_000]


def fails(text):
    words = text.split()
    return {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text), "D": any(c in "#$%&*|" for c in text)}


def expected(docs, labels):
    least = {}
    for doc_id, text, _ in docs:
        if doc_id is not None:
            least[text or ""] = min(doc_id, least.get(text or "", doc_id))
    marked = []
    for doc_id, text, source in docs:
        failed = fails(text or "") | {"E": doc_id is not None and doc_id > least[text or ""]}
        good, toxic = (any(label[k] == 1 for label in labels if label[0] == doc_id is not None) for k in (1, 2))
        marked.append((source or "", {f for f, bad in failed.items() if bad}, good, toxic))
    out = []
    for part in {m[0] for m in marked}:
        own, steps, total = [m for m in marked if m[0] == part], [], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                removed = [m for m in left if name in m[1]]
                left = [m for m in left if name not in m[1]]
                failing = sum(name in m[1] for m in own)
                total[name] += len(removed)
                steps.append(((part, "".join(order), step, len(left), len(removed), failing - len(removed),
                               sum(m[1] == {name} for m in own), sum(m[2] for m in removed), sum(m[3] for m in removed)), name))
        out += [(*row, total[name]) for row, name in steps]
    return sorted(out)


def files(spark, folder, docs):
    """One file per tenth document, so that smaller ids also come in later files."""
    for k in range(10):
        rows = [(*d, "x", 1) for d in docs[k::10]]
        spark.createDataFrame(rows, DOCS).coalesce(1).write.mode("append").parquet(f"{folder}/documents.parquet")


@pytest.fixture()
def labels():
    return [(i, int(i % 3 == 0), int(i % 5 == 0)) for i in range(0, 60, 2)] + [(4, 1, 1), (None, 1, 1), (5, None, None)]


def test_all_orders_after_each_arrival(spark, tmp_path, labels):
    rng = random.Random(3)
    docs = [(rng.randint(0, 60), rng.choice(texts()), rng.choice(["a", "b", None])) for _ in range(150)]
    docs += [(None, texts()[0], "a"), docs[0], docs[0]]
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    for arrived in (docs[:60], docs):
        files(spark, tmp_path, arrived if arrived is not docs else docs[60:])
        counters = failure_counters(document_stream(spark, str(tmp_path), 4), marks, str(tmp_path / "state"))
        assert sorted(map(tuple, filter_interactions(counters).collect())) == expected(arrived, labels)


def test_no_documents(spark, tmp_path, labels):
    spark.createDataFrame([], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    counters = failure_counters(document_stream(spark, str(tmp_path), 4), marks, str(tmp_path / "state"))
    assert filter_interactions(counters).count() == 0
