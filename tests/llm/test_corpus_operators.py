"""Text-corpus operators against brute force, round trips and hand-made odd rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kensa.llm import language_model, quality
from kensa.llm.bpe import encode_documents, encoding_digests
from kensa.llm.components import connected_components
from kensa.llm.contamination import contaminated
from kensa.llm.language_model import score_texts
from kensa.llm.near_duplicates import near_duplicates
from kensa.llm.quality import score_quality
from kensa.llm.revisits import canonical_url, resolve_revisits
from kensa.llm.token_counts import apply_edits, count_tokens
from kensa.llm.toxicity import with_toxicity
from kensa.llm.vectors import linked_vectors

DOCS = "doc_id long, text string, lang string, id int, label string"


def words(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Near copies, exact copies, null, empty and blank texts, a null id, a repeated row,
    a text of one word that is longer than a hashing piece, and columns with clashing names."""
    base = words(200, 1)
    near = [*base[:150], "changed", *base[151:]]
    rows = [(1, " ".join(base)), (2, " ".join(near)), (3, " ".join(base).upper()), (4, None), (5, ""), (6, " \n\t "),
            (None, " ".join(base)), (7, "alone"), (7, "alone"), (8, "x" * 1_200_000), (9, " ".join(words(200, 2)))]
    return spark.createDataFrame([(i, t, "en", 1, "x") for i, t in rows], DOCS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_components_of_a_path_a_star_and_a_loop(spark):
    pairs = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(200, 200)]
    found = connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    want = {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 130)} | {200: 200}
    assert {r.id: r.component_id for r in found} == want


def test_near_duplicates_of_odd_rows(docs, nothing):
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert {i: c for i, (_, c, _) in found.items()} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 9}
    assert found[1] == (196, 1, True) and found[4][0] == found[6][0] == 0 and found[7][0] == 1
    assert near_duplicates(nothing).count() == 0


def test_near_duplicates_equal_brute_force(spark):
    rng, rows, sets = random.Random(3), [], {}
    for group in range(12):
        base = words(60, group)
        for copy in range(6):
            text = list(base)
            for _ in range(copy):
                text[rng.randrange(60)] = rng.choice(base)
            rows.append((10 * group + copy, " ".join(text)))
    for i, text in rows:
        w = text.split()
        sets[i] = set(zip(w, w[1:]))
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=2).collect()
    assert {r.doc_id: r.component_id for r in found} == root
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in sets.items()}


def test_pipeline_compares_rows_with_repeated_or_missing_ids(spark, tmp_path):
    text, other, leak = (" ".join(words(60, seed)) for seed in (18, 19, 20))
    rows = [(7, text), (7, text), (None, text), (None, other), (None, leak), (9, None)]
    table = spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], "doc_id long, text string, n_chars long")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    key = lambda row: (row[0] or 0, row[1] or "")
    cut = [(r.doc_id, r.text) for r in corpus_pipeline.remove_repeated_lines(spark, table, "").collect()]
    assert sorted(cut, key=key) == sorted([(7, text), (7, ""), (None, ""), (None, other), (None, leak), (9, None)], key=key)
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.remove_near_duplicates(spark, table, "").collect()]
    assert sorted(kept, key=key) == sorted([(7, text), (None, other), (None, leak), (9, None)], key=key)
    clean = corpus_pipeline.remove_benchmark_leaks(spark, table, str(tmp_path))
    assert clean.columns == table.columns and clean.count() == 5 and clean.filter(F.col("text") == leak).count() == 0


def test_pipeline_keeps_columns_with_clashing_names(spark, tmp_path):
    names = ["given_id", "_Word", "_bits", "_maybe", "_lines", "_doc", "_id", "id", "line"]
    text, other = " ".join(words(60, 21)), " ".join(words(60, 22))
    rows = [(i, t, 1, *range(len(names))) for i, t in enumerate([text, text, f"{other}\n{text}"])]
    table = spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", "n_chars long", *(f"{n} int" for n in names)]))
    spark.createDataFrame([(1, other)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for stage, texts in ((corpus_pipeline.remove_repeated_lines, ["", text, f"{other}\n"]),
                         (corpus_pipeline.remove_near_duplicates, [text, f"{other}\n{text}"]),
                         (corpus_pipeline.remove_benchmark_leaks, [text, text])):
        result = stage(spark, table, str(tmp_path))
        assert result.columns == table.columns
        found = [tuple(r) for r in result.collect()]
        assert all(r[3:] == tuple(range(len(names))) for r in found)
        assert sorted(r[1].rstrip("\n") for r in found) == sorted(t.rstrip("\n") for t in texts)


def test_contained_items_are_found_whatever_the_document_length(spark, docs, nothing):
    item, long = words(30, 6), words(5000, 7)
    partly = [*item[:28], "x", "y"]
    half = item[:15]
    texts = spark.createDataFrame([(1, " ".join(long[:2500] + item + long[2500:])), (2, ", ".join(partly).upper()),
                                   (3, " ".join(half)), (4, "say hello there now"), (5, None), (None, " ".join(item))],
                                  "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item)), (2, "Hello there"), (3, ""), (4, None), (None, "hello")],
                                  "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.n_shingles, r.n_found) for r in contaminated(texts, items).collect()}
    assert found == {(1, 1): (26, 26), (2, 1): (26, 24), (4, 2): (1, 1)}
    assert contaminated(nothing, items).count() == 0
    assert contaminated(docs, items.limit(0)).count() == 0


def test_encoding_equals_the_tokenizers_library(spark, docs, nothing):
    from tokenizers import Tokenizer

    file = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    odd = ["It's <|endoftext|> HERE", "ΑΣ ß İstanbul é ½ 12", "a\x1cb c\x85d", "౜a \U00018f40", "🙂👍 中文", "é" * 500]
    texts = docs.select("doc_id", "text").unionByName(
        spark.createDataFrame([(100 + i, t) for i, t in enumerate(odd)], "doc_id long, text string"))
    want = {t: library.encode(t or "", add_special_tokens=False).ids for t in {r.text for r in texts.collect()}}
    for row in encode_documents(texts, file).join(texts, "doc_id").collect():
        assert row.ids == want[row.text]
        assert row.decoded == library.decode(row.ids, skip_special_tokens=False)
    assert encoding_digests(docs, file).count() == docs.count()
    assert encoding_digests(nothing, file).count() == 0


def test_base_scores_follow_the_formula_and_the_model_is_better(spark, docs, nothing):
    rng = random.Random(8)
    pairs = [" ".join(words(2, k)) for k in range(15)]
    rows = [(i, " ".join(rng.choices(pairs, k=40))) for i in range(60)]
    table = spark.createDataFrame([*rows, (100, None), (101, "unseen")], "doc_id long, text string")
    found = {r.doc_id: r for r in score_texts(table, F.col("doc_id") % 10 == 0).collect()}
    counts = Counter(t for i, text in [*rows, (101, "unseen")] if i % 10 for t in [*text.split(), None])
    total, distinct = sum(counts.values()), len(counts)
    for i, text in [*rows, (100, "")]:
        tokens = [*text.split(), None]
        want = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in tokens)
        assert found[i].base_score == pytest.approx(want) and found[i].n_tokens == len(tokens)
        assert found[i].train_tokens == total and found[i].held_out == (i % 10 == 0)
    assert sum(found[i].score for i in range(0, 60, 10)) > sum(found[i].base_score for i in range(0, 60, 10)) + 50
    assert score_texts(docs, F.lit(None).cast("boolean")).count() == docs.count()
    assert score_texts(nothing, F.lit(False)).count() == 0


@pytest.mark.parametrize("frequent, arcs", [(1 << 19, 1 << 20), (12, 9), (0, 0)])
def test_scores_use_every_pair_wherever_it_is_kept(spark, monkeypatch, frequent, arcs):
    monkeypatch.setattr(language_model, "FREQUENT", frequent)
    monkeypatch.setattr(language_model, "ARCS", arcs)
    rng = random.Random(15)
    texts = {i: " ".join(rng.choices(words(30, 16), weights=range(1, 31), k=rng.randint(0, 25))) for i in range(40)}
    texts[40] = "unseen " + texts[1]
    tokens = {i: ["<s>", *t.split(), "</s>"] for i, t in texts.items()}
    single = Counter(w for i, t in tokens.items() if i % 10 for w in t[1:])
    pairs = Counter(p for i, t in tokens.items() if i % 10 for p in zip(t, t[1:]))
    total = sum(single.values()) + 0.1 * (len(single) + 1)
    alone = lambda w: (single[w] + 0.1) / total

    def chance(v, w):
        after = {b: n for (a, b), n in pairs.items() if a == v}
        if w in after:
            return (after[w] - 0.5) / sum(after.values())
        return alone(w) * (0.5 * len(after) / sum(after.values()) / (1 - sum(map(alone, after))) if after else 1)

    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.score for r in score_texts(table, F.col("doc_id") % 10 == 0).collect()}
    assert found == pytest.approx({i: sum(math.log10(chance(v, w)) for v, w in zip(t, t[1:])) for i, t in tokens.items()})


def test_toxic_words_are_learned(spark, docs, nothing):
    rng = random.Random(10)
    rows = [(i, " ".join([*rng.choices(words(50, 11), k=40), *(["you moron"] if i % 4 == 0 else [])]), int(i % 4 == 0))
            for i in range(300)]
    table = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(1000, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 200] + [(5000, None), (None, 1)], "doc_id long, toxic int")
    found = {r.doc_id: r.p_toxic >= 0.5 for r in with_toxicity(table, labels).collect()}
    assert found == {i: bool(y) for i, _, y in rows} | {1000: False}
    scored = with_toxicity(docs, labels.limit(0))
    assert scored.columns[:5] == docs.columns and scored.filter("p_toxic < 0.5").count() == docs.count()
    assert with_toxicity(nothing, labels).count() == 0


def test_quality_ranks_held_out_documents(spark, docs, nothing):
    rng = random.Random(12)
    text = lambda good: " ".join(w if good else f"{w}%%%" for w in rng.choices(words(80, 13), k=rng.randint(10, 60)))
    rows = [(i, text(i % 5 != 0), int(i % 5 != 0)) for i in range(300)]
    table = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, quality int")
    found = {r.doc_id: r.predicted for r in score_quality(table, labels, F.col("doc_id") >= 200).collect()}
    assert found == {i: y for i, _, y in rows}
    assert score_quality(docs, labels.limit(0), F.lit(False)).filter("score between 0 and 1").count() == docs.count()
    assert score_quality(nothing, labels, F.lit(False)).count() == 0


def test_share_of_poor_documents_follows_all_labels(spark, monkeypatch):
    monkeypatch.setattr(quality, "TRAINING_ROWS", 20)
    rng = random.Random(17)
    rows = [(i, " ".join(f"{w}%" if rng.random() < i / 400 else w for w in words(60, 1000 + i)), int(i < 300)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scored = score_quality(table, table.select("doc_id", "quality"), F.lit(False))
    assert scored.filter("predicted = 0").count() == 100


def test_value_at_a_place_equals_sorting(spark):
    values = spark.range(30_000).select(F.when(F.col("id") % 3 == 0, 0.5).otherwise(F.rand(3) ** 9).alias("v")).cache()
    ordered = sorted(r.v for r in values.collect())
    for place in (0, 12_345, 25_000, 29_999):
        assert quality.value_at(values, "v", place) == ordered[place]


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(14)
    centre = rng.standard_normal(32)
    rows = [(i, (centre + 0.1 * rng.standard_normal(32)).tolist(), 1) for i in range(700)]
    rows += [(i, rng.standard_normal(32).tolist(), i % 2) for i in range(700, 1500)]
    odd = [(2000, None, 1), (2001, [0.0] * 32, 1), (2002, [math.nan] * 32, 1), (2003, [None] * 32, 1), (2004, [], 1),
           (2005, centre.tolist(), None), (2006, centre.tolist()[:31], 1), (None, centre.tolist(), 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in linked_vectors(table).collect()}
    units = np.array([r[1] for r in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows])
    linked = (units @ units.T >= 0.93) & (labels[:, None] == labels)
    want = linked.sum(axis=1) - 1
    got = np.array([found[i].n_links for i, _, _ in rows])
    assert (got <= want).all() and got.sum() >= 0.9 * want.sum()
    assert all(found[i].component_id == 0 for i in range(700))
    assert all(found[i].n_links == 0 and found[i].kept for i, _, _ in odd if i)
    assert linked_vectors(table.limit(0)).count() == 0


def test_edited_counts_equal_a_new_count(spark, docs, nothing):
    ranks = tokenizer("byte_bpe_50k.tiktoken")
    edits = [(5, 9, "new words"), (400, 420, ""), (415, 430, "'s"), (None, 3, "x"), (10**6, 10**7, " end")]
    kind = "array<struct<start: int, end: int, text: string>>"
    table = docs.select("doc_id", "text").dropDuplicates(["doc_id"])
    edited = apply_edits(count_tokens(table, ranks).withColumn("edits", F.lit(None).cast(kind)), ranks)
    assert {r.doc_id: r.text for r in edited.collect()} == {r.doc_id: r.text for r in table.collect()}
    one = spark.createDataFrame([(1, " ".join(words(300, 15)), edits)], f"doc_id long, text string, edits {kind}")
    row = apply_edits(count_tokens(one, ranks), ranks)
    text, old = row.first().text, one.first().text
    assert text == old[:5] + "new words" + old[9:400] + "'s" + old[430:] + " end"
    assert count_tokens(row, ranks).first().n_tokens == row.first().n_tokens
    assert row.first().encoded_chars < 2 * len(text)
    assert count_tokens(nothing, ranks).count() == 0


def test_revisits_refer_to_the_latest_earlier_response(spark):
    url = "https://www.Example.com:443/a/?b=1&utm_source=x&a=2#top"
    rows = [(1, url, "2024-01-01 10:00:00", "response", {"ETag": '"v1"', "Content-Length": "9", "X": "1"}, "d1"),
            (2, "http://example.com/a?a=2&b=1", "2024-01-01 10:30:00", "revisit",
             {"etag": 'W/"v1"', "content-length": "0", "x": "2"}, None),
            (3, url, "2024-01-03 00:00:00", "response", {"ETag": '"v2"'}, "d2"),
            (4, url, "2024-01-05 00:00:00", "revisit", {"ETag": '"v1"'}, None),
            (5, url, "2024-01-05 00:00:00", "revisit", {}, None),
            (6, "http://other.example/", "2024-01-05 00:00:00", "revisit", None, "d1"),
            (7, None, None, "revisit", {"A": "1", "a": "2"}, None), (8, url, "2024-01-06 00:00:00", "revisit", None, "d2")]
    table = spark.createDataFrame(rows, "record_id long, url string, captured_at string, kind string, "
                                        "headers map<string, string>, payload_digest string")
    table = table.withColumn("captured_at", F.col("captured_at").cast("timestamp"))
    found = {r.record_id: r for r in resolve_revisits(table).collect()}
    assert {i: (r.refers_to, r.outcome) for i, r in found.items()} == {
        2: (1, "resolved"), 4: (3, "changed"), 5: (3, "unproven"), 6: (None, "missing"), 7: (None, "missing"), 8: (3, "resolved")}
    assert found[2].headers == {"etag": 'W/"v1"', "content-length": "9", "x": "2"} and found[2].payload_digest == "d1"
    assert list(found[7].headers) == ["a"]
    assert table.select(canonical_url(F.lit(url))).first()[0] == "example.com/a?a=2&b=1"
    assert resolve_revisits(table.limit(0)).count() == 0
