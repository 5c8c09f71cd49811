"""Packing documents into batches of similar length, with the least padding.

A histogram of all lengths goes to the driver; dynamic programming over it picks
the bucket boundaries for which padding each document to its bucket's longest
length wastes the fewest words. Batches are then filled inside each bucket up
to a budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.ranking import bucketed_rank
from riskloom.llm.common import stored, whole_text, word_count


def length_cell(length: Column) -> Column:
    """The length rounded up to a histogram cell.

    Cells are one word wide up to 256 and at most 1/128 of the length beyond,
    so the histogram stays below 128 cells for each doubling of the longest text.
    """
    step = F.expr("shiftleft(1L, greatest(0, char_length(bin(greatest(n_words, 1L) - 1)) - 8))")
    return F.when(length < 1, F.lit(1)).otherwise(F.ceil(length / step) * step).cast("long")


def best_boundaries(cells: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The upper lengths of at most ``buckets`` buckets with the least padding in all.

    ``cells`` are ascending lengths, each a possible boundary.
    """
    n, filled = len(cells), np.concatenate(([0], np.cumsum(counts, dtype=np.float64)))
    cost = np.concatenate(([0.0], np.full(n, np.inf)))
    cuts = []
    for _ in range(min(buckets, n)):
        cut, least = [0], [0.0]
        for j in range(1, n + 1):
            # The words themselves are the same for any choice, so padded lengths decide.
            padded = cost[:j] + (filled[j] - filled[:j]) * cells[j - 1]
            cut.append(int(np.argmin(padded)))
            least.append(float(padded[cut[-1]]))
        cost = np.array(least)
        cuts.append(cut)
    bounds, at = [], n
    for cut in reversed(cuts):
        if at:
            bounds.append(int(cells[at - 1]))
            at = cut[at]
    return bounds[::-1]


def pack_documents(docs: DataFrame, buckets: int = 16, batch_words: int = 65_536,
                   shard_rows: int = 10_000) -> DataFrame:
    """The batch of every document.

    Returns ``doc_id``, ``n_words``, ``bucket``, ``padded_to`` (the bucket's length),
    ``batch`` (numbered within the bucket) and ``padding``. A batch holds as many
    rows as fit ``batch_words`` after padding, and one row at least: a longer text
    is a batch of its own. NULL and empty texts have no words and take the
    first bucket. Repeated rows are packed one by one; other columns are ignored.
    """
    sized = docs.select(F.col("doc_id").cast("long").alias("doc_id"), word_count(whole_text()).alias("n_words"),
                        F.xxhash64("doc_id", "text").alias("row_key"))
    sized = stored(sized.withColumn("cell", length_cell(F.col("n_words"))), "packing-lengths")
    histogram = sorted((r["cell"], r["count"]) for r in sized.groupBy("cell").count().collect())
    cells, counts = np.array(histogram or [(1, 0)], dtype=np.int64).T
    bounds = best_boundaries(cells, counts, buckets)
    # A literal case list: the buckets are few.
    rules = "CASE " + " ".join(f"WHEN cell <= {b} THEN {i}" for i, b in enumerate(bounds)) + " END"
    upper = F.array(*[F.lit(b).cast("long") for b in bounds])
    placed = sized.withColumn("bucket", F.expr(rules)).withColumn("padded_to", F.get(upper, F.col("bucket")))
    shards = max(1, -(-int(counts.sum()) // shard_rows))
    ranked = bucketed_rank(placed, ["bucket"], F.pmod("row_key", F.lit(shards)), ["row_key", "doc_id"], "place")
    rows = F.greatest(F.lit(1), F.floor(F.lit(batch_words) / F.col("padded_to")))
    return ranked.select("doc_id", "n_words", "bucket", "padded_to",
                         F.floor((F.col("place") - 1) / rows).alias("batch"),
                         (F.col("padded_to") - F.col("n_words")).alias("padding"))
