"""Toxic passages, ranked search and whitening against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import ranked_search, toxic_passages, whitening

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def plain_ranking(documents, items, results=20):
    bags = [(i, Counter(WORD.findall(lower(text)))) for i, text in documents]
    n, total = sum(bool(bag) for _, bag in bags), sum(sum(bag.values()) for _, bag in bags)
    df = Counter(word for _, bag in bags for word in bag)
    for item, text in items:
        found = []
        for i, bag in bags:
            if bag:
                m = 75 + 25 * sum(bag.values()) * n // total
                weight = lambda w: math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1)))
                score = sum(weight(w) * (10**9 * bag[w] // (1000 * bag[w] + 12 * m)) for w in WORD.findall(lower(text)) if w in bag)
                found += [(-score, i is None, i)] if score > 0 else []
        yield from ((item, rank + 1, i, -score) for rank, (score, _, i) in enumerate(sorted(found)[:results]))


def test_search_equals_scoring_every_document(spark, monkeypatch):
    rng = random.Random(4)
    words = ["River", "stone", "é", "Σ", "x1", "中文", "cloud", "the", "a", "of"]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", "-", "\n", "  "]) for _ in range(n))
    documents = [(i, text(rng.choice([1, 2, 30]))) for i in range(300)]
    documents += [(i, "river stone") for i in range(900, 400, -5)]  # one class of copies, found by no more than 20
    documents += [(None, "cloud cloud"), (7, text(5)), (7, "the"), (950, None), (951, ""), (952, "!?"), (953, "stone " * 30_000)]
    items = [(1, "River, river of stone"), (2, "unknown"), (3, None), (4, "the the CLOUD é"), (4, "x1"), (5, "中文 Σ"), (None, "a")]
    df = spark.createDataFrame(documents, "doc_id long, text string").withColumns({c: F.lit("1") for c in ("words", "times", "n", "score", "item_id")})
    asked = spark.createDataFrame(items, "item_id long, text string").withColumn("rank", F.lit(0))
    wanted = Counter(plain_ranking(documents, items))
    assert Counter(map(tuple, ranked_search.ranked_documents(spark, df.repartition(5), asked).collect())) == wanted
    monkeypatch.setattr(ranked_search.item_blocks, "__defaults__", (4,))  # several passes over the classes
    monkeypatch.setattr(ranked_search, "SCORE_CELLS", 16)
    assert Counter(map(tuple, ranked_search.ranked_documents(spark, df, asked).collect())) == wanted


def test_search_in_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a word")], "item_id long, text string")
    assert ranked_search.ranked_documents(spark, none, some).count() == 0
    assert ranked_search.ranked_documents(spark, some.withColumnRenamed("item_id", "doc_id"), none.withColumnRenamed("doc_id", "item_id")).count() == 0


@pytest.mark.parametrize("values", [[3.0], [5, 5, 5], [9, 4, 4, 1, 0], list(np.geomspace(1e-6, 1e3, 40))])
def test_components_rebuild_the_matrix(values):
    rotation = np.linalg.qr(np.random.default_rng(2).normal(size=(len(values), len(values))))[0]
    matrix = rotation * np.array(values) @ rotation.T
    found, vectors = whitening.spectral_components((matrix + matrix.T) / 2)
    assert found == pytest.approx(sorted(values, reverse=True), abs=1e-12 * max(values))
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13
    assert np.abs(vectors * found @ vectors.T - matrix).max() < 1e-12 * max(values)


def test_whitened_vectors_are_uncorrelated(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6))).astype(np.float32)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("-inf")] * 6, [1.0, 2.0]]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)] + rows[:3]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, deviation int")
    model = whitening.fit_whitening(df.repartition(3), components=4)
    out = whitening.whiten(spark, df, model).collect()
    assert sorted(r.vec_id for r in out) == sorted([*range(400), 0, 1, 2])
    steps = np.floor(64 * np.array([vectors[r.vec_id] for r in out], float)).astype(int) + 1_000_000
    centred = len(steps) * steps - steps.sum(0)
    assert [r.deviation for r in out] == (centred**2).sum(1).tolist()
    values, axes = np.linalg.eigh(np.cov(steps.T, bias=True))
    plain = centred / len(steps) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    found = np.array([r.whitened for r in out])
    assert np.abs(np.abs(found) - np.abs(plain)).max() < 1e-9
    assert np.abs(np.cov(found.T, bias=True) - np.eye(4)).max() < 1e-9 and model.identity_error < 1e-9
    assert model.explained == pytest.approx(values[::-1][:4] / values.sum())


def test_whitening_of_few_vectors(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    same = whitening.fit_whitening(df)  # nothing varies
    assert same.count == 2 and [list(r.whitened) for r in whitening.whiten(spark, df, same).collect()] == [[], []]
    assert whitening.whiten(spark, df, whitening.fit_whitening(df.limit(0))).count() == 0


def plain_segments(scores):
    """Cut out the highest segment, then go on with what lies left and right of it."""

    def search(a, b):
        best = max(((sum(scores[i:j]), i - j, -i, j) for i in range(a, b) for j in range(i + 1, b + 1)), default=(0,))
        if best[0] <= 0:
            return []
        i, j = -best[2], best[3]
        return [*search(a, i), (i, j), *search(j, b)]

    return search(0, len(scores))


def test_segments_equal_repeated_search():
    rng = np.random.default_rng(5)
    for _ in range(200):
        scores = np.round(rng.normal(-0.2, 2, rng.integers(0, 15)) + rng.random() * 1e-3, 6)
        found = toxic_passages.maximal_segments(scores)
        assert [(a, b) for a, b, _ in found] == plain_segments(scores.tolist())
        assert all(score == pytest.approx(scores[a:b].sum()) for a, b, score in found)


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(6)
    plain = ["".join(rng.choice("abdeglmnorstu") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    # Insults made up for the test, with endings of which some are never seen in training.
    insult = lambda: rng.choice(["zwirk", "quopf", "vrazz"]) + rng.choice(["", "er", "ish", "ling", "ötz", *plain])

    def text(toxic):
        words = [rng.choice(plain) for _ in range(rng.choice([8, 60, 400]))]
        for _ in range(toxic * rng.randint(2, 4)):
            words.insert(rng.randrange(len(words)), insult())
        return " ".join(words)

    rows = [(i, text(i % 8 == 0), int(i % 8 == 0)) for i in range(1600)]
    rows += [(2000, None, None), (2001, "", 1), (2002, " ".join(["endless"] * 50_000), 0), (2003, "é! zwirker, QUOPFISH vrazz. " + plain[0], None)]
    df = spark.createDataFrame([(*row, 0) for row in rows + rows[:5]], "doc_id long, text string, toxic int, score int")
    train = lambda labels: toxic_passages.train_toxicity_model(spark, df, labels, F.col("doc_id") % 3 != 1)
    judge = lambda model: {r.doc_id: (r.toxic, r.text, r.found) for r in df.withColumn("found", toxic_passages.toxicity(spark, F.col("text"), model)).collect()}
    out = judge(train(df.select("doc_id", "toxic")))
    held = [(toxic, found.score >= 0.7) for i, (toxic, _, found) in out.items() if i % 3 == 1 and i < 2000]
    assert np.mean([a == b for a, b in held]) > 0.97
    assert out[2000][2].score == out[2001][2].score < 0.5 and not out[2000][2].passages and out[2002][2].score < 0.5
    _, content, found = out[2003]
    assert [content[p.start : p.end] for p in found.passages][0].startswith("zwirker, QUOPFISH vrazz")
    without = judge(train(df.select("doc_id", "toxic").where("toxic = 0")))
    assert all(found.score < 0.01 for *_, found in without.values())
