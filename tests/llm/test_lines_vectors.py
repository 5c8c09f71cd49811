"""Repeated lines, whitening and hard negatives against brute force on small rows made for the tests."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm import bit_codes, hard_negatives, line_dedup, whitening

BLANKS = " \t\n\x0b\x0c\r"
LOWER = str.maketrans(line_dedup.UPPER, line_dedup.LOWER)


def cut_lines(docs: list[tuple], least_chars: int = 20, least_docs: int = 3) -> list[tuple]:
    key = lambda line: line.strip(BLANKS).translate(LOWER)
    held = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            if doc_id is not None:
                held[key(line)].add(doc_id)
    out = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [l for l in lines if doc_id is None or len(key(l)) < least_chars or len(held[key(l)]) < least_docs
                or doc_id == max(held[key(l)])]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


def test_repeated_lines(spark):
    notice, accent = "All rights reserved by the authors", "ÉCOLE ouverte à tous les élèves"
    docs = [(i, f"own line number {i} of the text\n\t{notice.upper() if i % 2 else notice}  \nshort\n{notice}") for i in range(40)]
    docs += [(50, accent), (51, accent.lower()), (52, accent + "\r"), (53, f"{accent}\n{accent}"), (None, notice), (60, None), (61, ""), (62, "\n\n")]
    docs += [(70, "twice in one text, but once elsewhere\n" * 3), (71, "twice in one text, but once elsewhere"), (71, "twice in one text, but once elsewhere")]
    # Far apart in one long text, so that its bitmap has gaps.
    docs += [(i, "\n".join(notice if n in (3, 700) else f"line {n} of the long text {i}" for n in range(1000))) for i in (5, 80)]
    df = spark.createDataFrame([(i, 9, t) for i, t in docs], "doc_id int, n_lines int, text string")
    got = line_dedup.drop_repeated_lines(df)
    assert got.columns == ["doc_id", "n_lines", "text", "n_dropped"]
    assert sorted(map(tuple, got.select("doc_id", "text", "n_lines", "n_dropped").collect()), key=repr) == cut_lines(docs)
    assert line_dedup.drop_repeated_lines(df.limit(0)).count() == 0


def test_bitmaps_are_joined_by_shuffle_too(spark, odd_root, monkeypatch):
    docs = spark.read.parquet(odd_root + "/documents.parquet").select("doc_id", "text")
    monkeypatch.setattr(line_dedup, "MOST_BROADCAST_WORDS", 0)
    got = line_dedup.drop_repeated_lines(docs).select("doc_id", "text", "n_lines", "n_dropped")
    assert sorted(map(tuple, got.collect()), key=repr) == cut_lines(list(map(tuple, docs.collect())))


def vectors(spark, seed: int, rows: int, dims: int):
    draw = np.random.default_rng(seed)
    x = draw.normal(size=(rows, dims)) @ draw.normal(size=(dims, dims)) / 4
    x[rows // 2:] = x[:rows - rows // 2]  # half of the vectors repeat
    odd = [(rows, None, 1), (rows + 1, [1.0, None] + [0.0] * (dims - 2), 1), (rows + 2, [float("nan")] * dims, 1),
           (rows + 3, [], 1), (rows + 4, [1.0], 1), (rows + 5, [float("-inf")] * dims, 1)]
    table = [(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(x, draw.integers(0, 4, rows), strict=True))]
    return x, spark.createDataFrame(table + odd, "vec_id long, embedding array<double>, label int")


@pytest.mark.parametrize("dims", [3, 70])
def test_whitening(spark, dims):
    x, df = vectors(spark, 1, 300, dims)
    rows = whitening.whitened_components(df.withColumn("whitened", F.lit("own"))).orderBy("vec_id", "component").collect()
    x = np.floor(1024 * x).astype(int) + 100_000
    centred = x - x.sum(axis=0) / len(x)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    kept = min(8, dims)
    expected = centred @ (axes / np.sqrt(values))[:, ::-1][:, :kept]
    got = np.array([r["whitened"] for r in rows]).reshape(300, kept)
    assert np.allclose(got, expected * np.sign((got * expected).sum(axis=0)), atol=1e-8)
    away = ((300 * x - x.sum(axis=0)).astype(object) ** 2).sum(axis=1)
    assert [int(r["deviation"]) for r in rows] == np.repeat(away, kept).tolist()
    assert np.allclose([r["explained"] for r in rows[:kept]], values[::-1][:kept] / values.sum())
    assert {r["n"] for r in rows} == {300} and rows[0]["identity_error"] < 1e-9


def test_whitening_without_variance(spark):
    same = spark.createDataFrame([(i, [2.0, 3.0]) for i in range(3)], "vec_id long, embedding array<float>")
    assert {(r["whitened"], r["deviation"], r["explained"]) for r in whitening.whitened_components(same).collect()} == {(0.0, 0, 0.0)}
    assert whitening.whitened_components(same.limit(0)).count() == 0
    large = spark.createDataFrame([(i, [v, 1.0]) for i, v in enumerate((1e9, -1e9, 5e8))], "vec_id long, embedding array<double>")
    x = [int(1024 * v) for v in (1e9, -1e9, 5e8)]
    assert {int(r["deviation"]) for r in whitening.whitened_components(large).collect()} == {(3 * v - sum(x)) ** 2 for v in x}


@pytest.mark.parametrize("dims", [3, 64, 100])
def test_bounds_hold(dims):
    draw = np.random.default_rng(dims)
    x = np.floor(draw.normal(size=(500, dims)) * 40).astype(np.int64)
    x[0] = 0
    turns = bit_codes.rotations(dims)
    low, high = bit_codes.bounds(x[:50], bit_codes.encode(x, turns), turns)
    exact = x[:50] @ x.T
    assert (low <= exact).all() and (exact <= high).all()
    assert (high - low).mean() < np.linalg.norm(x, axis=1).mean() ** 2


def test_hard_negatives(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 100)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 20)
    x, df = vectors(spark, 2, 600, 8)
    labels = dict(df.select("vec_id", "label").collect())
    df = df.union(df.where("vec_id < 50")).union(df.where("vec_id = 1").withColumn("label", F.lit(None)))
    x = np.floor(256 * x).astype(int)
    expected = []
    for a in range(0, 600, 10):
        scores = x @ x[a]
        order = sorted(range(600), key=lambda i: (-scores[i], i))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            hard = [i for i in order if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            expected += [(a, p, n + 1, i, scores[p], scores[i]) for n, i in enumerate(hard[:5])]
    got = hard_negatives.hard_negatives(df.withColumn("score", F.lit(1)), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert hard_negatives.hard_negatives(df.limit(0), F.lit(True)).count() == 0
