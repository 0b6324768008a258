"""Operators that compare or count across documents, against brute-force versions."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from ledgerline.llm import embeddings, language_model, near_duplicates, sharding
from ledgerline.llm.labels import fold
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, shard string, component_id string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def components(nodes, links):
    label = {n: n for n in nodes}
    moved = True
    while moved:
        moved = False
        for a, b in links:
            low = min(label[a], label[b])
            moved |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


@pytest.mark.parametrize("block", [2_000, 500_000])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
    rng = np.random.default_rng(3)
    base = rng.choice(10_000, 120).astype(str)
    texts = [None, "", " \n", "Three words only", "three  WORDS only", "one"]
    for i in range(60):
        copy = base.copy()
        copy[rng.choice(120, i % 7, replace=False)] = "new"
        texts.append(" ".join(copy[: 120 - i % 3]))
    texts += [" ".join(rng.choice(10_000, 50).astype(str)) for _ in range(20)] + [" ".join(base)] * 5
    rows = [(i, t, "own", "own") for i, t in enumerate(texts)]
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if (w := words(t)) else set() for i, t, *_ in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    expected = components(sets, links)
    found = near_duplicates.link_documents(spark.createDataFrame([*rows, (None, "lost", None, None)], DOCS)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found if r.doc_id is not None} \
        == {i: (len(sets[i]), expected[i], expected[i] == i) for i in sets}
    assert near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, DOCS)).count() == len(set(expected.values()))


def test_corpus_keeps_one_of_two_documents_that_overlap_by_80_percent(spark):
    names = [f"w{i}" for i in range(1_000)]
    changed = [f"new{i}" if i % 50 == 25 else name for i, name in enumerate(names)]
    sets = [{tuple(t[i:i + 5]) for i in range(len(t) - 4)} for t in (names, changed)]
    assert 0.80 <= len(sets[0] & sets[1]) / len(sets[0] | sets[1]) < 0.85
    docs = spark.createDataFrame([(1, " ".join(names), None, None), (2, " ".join(changed), None, None)], DOCS)
    assert [r.doc_id for r in corpus_pipeline.near_duplicate_stage(spark, docs, "").collect()] == [1]
    assert near_duplicates.drop_near_duplicates(docs).count() == 2


@pytest.mark.parametrize("percent", [80, 85, 95])
def test_pairs_at_the_threshold_meet_in_a_band(percent):
    n = near_duplicates.band_count(percent)
    assert (1 - (percent / 100) ** near_duplicates.BAND_ROWS) ** n <= 1e-6


def test_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_VECTORS", 40)
    monkeypatch.setattr(embeddings, "LEAF_VECTORS", 8)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 8))
    rows = [(centres[i % 12] + rng.normal(size=8) * 0.15 * (i % 4)).tolist() for i in range(150)] + [[1e200] * 8, [2e200] * 8]
    unit = np.array(rows) / np.abs(rows).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    np.fill_diagonal(close, False)
    expected = components(range(len(rows)), np.argwhere(close).tolist())
    odd = [(1000, None), (1001, []), (1002, [0.0] * 8), (1003, [None] + [1.0] * 7), (1004, [float("nan")] * 8), (1005, [1.0])]
    frame = spark.createDataFrame([*enumerate(rows), *odd], "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.link_vectors(frame).collect()}
    assert found == {**{i: (int(close[i].sum()), expected[i]) for i in range(len(rows))}, **{i: (0, i) for i, _ in odd}}
    assert embeddings.link_vectors(frame.limit(0)).count() == 0


def test_vectors_of_every_length_are_linked(spark):
    rows = [(1, [1.0, 0.0, 0.0]), (2, [1.0, 0.1, 0.0]), (3, [0.0, 0.0, 1.0]), (4, [1.0, 0.0]), (5, [1.0, 0.1]), (6, [1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.link_vectors(frame).collect()}
    assert found == {1: (1, 1), 2: (1, 1), 3: (0, 3), 4: (1, 4), 5: (1, 4), 6: (0, 6)}


def test_shards_hold_equal_bytes_in_gapless_slots(spark):
    rng = np.random.default_rng(5)
    texts = ["é" * int(n) for n in rng.integers(0, 400, 3_000)] + ["same text again"] * 1_500 + [None, ""]
    frame = spark.createDataFrame([(i, t, "own", "own") for i, t in enumerate(texts)], DOCS)
    shards = defaultdict(list)
    for r in sharding.shard_documents(frame, 8).collect():
        shards[r.shard].append((r.slot, 16 + len((r.text or "").encode())))
    loads = [sum(size for _, size in rows) for rows in shards.values()]
    assert len(loads) == 8 and max(loads) - min(loads) <= 2 * (16 + 800)
    assert all(sorted(slot for slot, _ in rows) == list(range(len(rows))) for rows in shards.values())
    assert sharding.shard_documents(frame.limit(0)).count() == 0
    plan = sharding.shard_documents(frame, 8)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan


def test_language_model_counts_exactly_and_prefers_known_text(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 5)
    rng = np.random.default_rng(6)
    texts = [" ".join(rng.choice(["a", "b", "c", "Dog", "e1", "f", "g", "h"], 30)) for _ in range(80)]
    texts += ["the quick brown fox jumps over the lazy dog"] * 20 + ["", None, "never seen words"]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS)
    held = {r.doc_id: r.held for r in docs.select("doc_id", (fold(F.col("doc_id")) == 1).alias("held")).collect()}
    tokens = {i: words(t) + [None] for i, t in enumerate(texts)}
    counts = Counter(w for i, t in tokens.items() if not held[i] for w in t)
    total = sum(counts.values())
    model = language_model.train(docs.where(fold(F.col("doc_id")) != 1))
    found = language_model.score_documents(docs, model).collect()
    assert len(found) == len(texts)
    better = []
    for r in found:
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in tokens[r.doc_id])
        assert (r.n_tokens, r.train_tokens) == (len(tokens[r.doc_id]), total)
        assert r.n_known == sum(counts[w] > 0 for w in tokens[r.doc_id])
        assert r.base_score == pytest.approx(base)
        better += [r.score > r.base_score] if 80 <= r.doc_id < 100 else []
    assert all(better)


@pytest.mark.parametrize("bucket", [500, 32 << 20])
def test_language_model_knows_word_pairs_seen_once(spark, monkeypatch, bucket):
    monkeypatch.setattr(language_model, "BUCKET_BYTES", bucket)
    names = [f"w{i}" for i in range(600)]
    model = language_model.train(spark.createDataFrame([(1, " ".join(names), None, None)], DOCS))
    texts = [(2**60 + 1, " ".join(names), None, None), (2, " ".join(names[::-1]), None, None), (None, None, None, None)]
    found = {r.doc_id: r for r in language_model.score_documents(spark.createDataFrame(texts, DOCS), model).collect()}
    assert set(found) == {2**60 + 1, 2, None}
    # In the same order, every pair was seen: each token is about 60 times as likely.
    assert found[2**60 + 1].score - found[2].score > 600


def test_count_filter_never_underestimates():
    grams = np.random.default_rng(7).integers(0, 2**64, 5_000, dtype=np.uint64)
    counts = np.arange(1, 5_001)
    segment = language_model.filter_segment(grams, counts, 500_032)
    known = language_model.CountFilter(segment, 500_032, 1)
    typical = language_model.typical_count(language_model.levels(counts))
    assert (known.counts(grams) >= typical).all() and (known.counts(grams) == typical).mean() > 0.95


def test_vector_blocks_are_not_copied_for_their_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_VECTORS", 8)
    rows = np.random.default_rng(3).normal(size=(40, 4)).tolist()
    vectors = spark.createDataFrame([(i, 1, v) for i, v in enumerate(rows)], "node long, copies long, embedding array<double>")
    plan = embeddings._links(vectors, 4, 0.95)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "Exchange" not in plan
