"""Bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kensa.llm.shared import among, stored


def labelled_sample(docs: DataFrame, labels: DataFrame, columns: list[str], rows: int,
                    usable: Column | None = None) -> DataFrame:
    """(doc_id, text, *columns) of at most ``rows`` documents whose labels are all set,
    chosen evenly by a hash of their id; the same documents on every run.  ``usable``
    rules label rows out.  Only these documents' texts are moved."""
    known = labels.select("doc_id", *columns).dropna()
    if usable is not None:
        known = known.filter(usable)
    chosen = stored(known.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows), "sample")
    texts = among(docs.select("doc_id", "text"), "doc_id", chosen.select("doc_id")).dropDuplicates(["doc_id"])
    return stored(texts.join(chosen, "doc_id"), "labelled")
