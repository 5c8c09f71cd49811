"""Toxicity scores from a sparse linear model over hashed word pairs.

The model is logistic regression trained online with FTRL-proximal updates: each
weight has its own learning rate, and an L1 penalty keeps most weights at
exactly zero. What remains is a few thousand numbers that every executor can
hold.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import with_computed

WIDTH = 1 << 20  # hashed features; slot 0 is the bias
WORD = re.compile(r"[^\W_]+")
STEM = 4  # letters that inflected forms of a word share


class _WordHashes(dict):
    """Hashes of each word seen so far (upper half) and of its stem."""

    def __missing__(self, word: str) -> int:
        value = self[word] = crc32(word.encode()) << 32 | crc32(b"stem " + word[:STEM].encode())
        return value


def features(text: str | None, hashes: _WordHashes) -> np.ndarray:
    """Slots of words, stems, neighbouring pairs and pairs with one word between, with repeats."""
    words = WORD.findall((text or "").lower())
    if len(hashes) > 1_000_000:
        hashes.clear()
    both = np.fromiter(map(hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    one, stem = both >> np.uint64(32), both & np.uint64(0xFFFFFFFF)
    with np.errstate(over="ignore"):
        pair = (one[:-1] * np.uint64(0x9E3779B1) + one[1:]) * np.uint64(0x85EBCA77)
        skip = (one[:-2] * np.uint64(0xC2B2AE3D) + one[2:]) * np.uint64(0x27D4EB2F)
    mixed = np.concatenate((one, stem, pair >> np.uint64(20), skip >> np.uint64(21)))
    return (mixed % np.uint64(WIDTH - 1) + np.uint64(1)).astype(np.int32)


def train_ftrl(rows: list[np.ndarray], labels: np.ndarray, epochs: int = 4, alpha: float = 1.0,
               beta: float = 1.0, l1: float = 3.0, l2: float = 0.1) -> tuple[np.ndarray, np.ndarray]:
    """Slots and values of the weights that are not zero."""
    z, n = np.zeros(WIDTH), np.zeros(WIDTH)

    def weights(at):
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(epochs):
        for at, label in zip(rows, labels, strict=True):
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / alpha * w
            n[at] += gradient**2
    values = weights(np.arange(WIDTH))
    kept = np.flatnonzero(values)
    return kept, values[kept]


def train_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000) -> tuple[np.ndarray, np.ndarray]:
    """Fit the model on at most ``max_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows with a NULL are skipped. A
    hash of the id picks the sample, whose size bounds what is broadcast and
    what the one training task reads. With one class alone there is no model.
    """
    sample = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
              .dropna().orderBy(F.xxhash64("doc_id"), "toxic").limit(max_rows))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(sample), "doc_id")

    def prepare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = _WordHashes()
        for batch in batches:
            slots = [np.unique(np.append(features(t, hashes), 0)).astype("<i4").tobytes() for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "toxic": batch["toxic"], "slots": slots})

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.assign(order=[crc32(str(i).encode()) for i in rows["doc_id"]]).sort_values(["order", "slots"])
        if rows["toxic"].nunique() < 2:
            return pd.DataFrame({"slot": [], "weight": []})
        slot, weight = train_ftrl([np.frombuffer(s, "<i4") for s in rows["slots"]], rows["toxic"].to_numpy())
        return pd.DataFrame({"slot": slot, "weight": weight})

    model = (rows.mapInPandas(prepare, "doc_id long, toxic int, slots binary")
             .withColumn("task", F.lit(0)).groupBy("task").applyInPandas(fit, "slot int, weight double").toPandas())
    return model["slot"].to_numpy(np.int64), model["weight"].to_numpy(np.float64)


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], column: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1 in ``column``, higher for likelier toxic texts.

    NULL and empty texts get the score of a text without known words. Without
    a model every score is 0. A column of that name is replaced.
    """
    slots, values = model
    shared = docs.sparkSession.sparkContext.broadcast((slots, values))

    def prepare():
        weights, hashes = np.zeros(WIDTH), _WordHashes()
        weights[shared.value[0]] = shared.value[1]
        known = weights != 0

        def score(text: str | None) -> float:
            at = features(text, hashes)
            total = weights[np.unique(at[known[at]])].sum() + weights[0]
            return 1 / (1 + np.exp(-np.clip(total, -35, 35)))

        return lambda texts: [[score(t) if known.any() else 0.0 for t in texts]]

    return with_computed(docs, ["text"], f"`{column}` double", prepare)
