"""Hard negatives: for an anchor and a positive, the most alike rows of other labels.

Anchors meet all rows in blocks. Bit codes bound every inner product in a
block, and only pairs whose bounds leave them a chance are scored exactly. Each
block returns its few best rows, and the best of these are the answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.llm import bit_codes
from riskloom.llm.common import stored
from riskloom.llm.vectors import as_matrix, usable_vectors

SCALE = 256
# Anchors and rows of a block, and anchors that are compared with them at a time.
BLOCK_ANCHORS, BLOCK_ROWS, STEP = 4096, 4096, 64


def coded_vectors(df: DataFrame) -> DataFrame:
    """``vec_id``, ``label``, the vector ``x`` in whole numbers and its code: ``bits``, ``aligned`` and ``rest``."""
    schema = StructType.fromDDL("vec_id long, label long, x array<long>, bits array<long>, aligned array<double>, rest double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = None
        for batch in batches:
            if not len(batch):
                continue
            x = np.floor(SCALE * as_matrix(batch.column(2)).astype(np.float64)).astype(np.int64)
            turns = bit_codes.rotations(x.shape[1]) if turns is None else turns
            bits, aligned, rest = bit_codes.encode(x, turns)
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(m.ravel()), m.size // len(m)).cast(pa.list_(pa.from_numpy_dtype(m.dtype)))
                     for m in (x, bits.view(np.int64), aligned)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *lists, pa.array(rest)], names=schema.names)

    return df.mapInArrow(run, schema)


def search_block(anchors: pa.Table, rows: pa.Table, same_label: bool, keep: int) -> pa.Table:
    """For each anchor and each of its ``ranges`` of scores, the ``keep`` best rows of the block within it.

    Rows are of the anchor's label or of any other, and never the anchor itself.
    """
    ids, labels, x, aligned = (rows["vec_id"].to_numpy(), rows["label"].to_numpy(), as_matrix(rows["x"]), as_matrix(rows["aligned"]))
    bits = as_matrix(rows["bits"]).view(np.uint64).reshape(*aligned.shape, -1)
    turns = bit_codes.rotations(x.shape[1])
    found = []
    for start in range(0, len(anchors), STEP):
        some = anchors.slice(start, STEP)
        queries, names = as_matrix(some["x"]), some["vec_id"].to_numpy()
        low, high = bit_codes.bounds(queries, (bits, aligned, rows["rest"].to_numpy()), turns)
        fits = ((some["label"].to_numpy()[:, None] == labels) == same_label) & (names[:, None] != ids)
        for i, ranges in enumerate(some["ranges"].to_pylist()):
            for r in ranges:
                chance = np.flatnonzero(fits[i] & (high[i] >= r["least"]) & (low[i] <= r["most"]))
                least, most = low[i, chance], high[i, chance]
                certain = least[(least >= r["least"]) & (most <= r["most"])]
                if len(certain) >= keep:  # what cannot reach the last of the best is out
                    chance = chance[most >= np.partition(certain, -keep)[-keep]]
                scores = x[chance] @ queries[i]
                inside = (scores >= r["least"]) & (scores <= r["most"])
                scores, chance = scores[inside], ids[chance[inside]]
                best = np.lexsort((chance, -scores))[:keep]
                found += [(names[i], r["name"], n, s) for n, s in zip(chance[best], scores[best], strict=True)]
    columns = np.array(found, dtype=np.int64).reshape(-1, 4).T
    return pa.table(dict(zip(("anchor_id", "name", "vec_id", "score"), columns, strict=True)))


def best_matches(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], same_label: bool, keep: int) -> DataFrame:
    """Each anchor's ``keep`` best rows for each of its ``ranges``: ``anchor_id``, range ``name``, ``vec_id``, ``score``, ``rank``.

    Every block of anchors meets every block of rows in a task of its own.
    """
    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        own_block = F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).cast("int")
        return df.select("*", own_block.alias(own), F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other))

    # New names for the anchors' columns, which may come from the same table as the rows.
    anchors = anchors.select(*[F.col(c).alias(c) for c in ("vec_id", "label", "x", "ranges")])
    left = dealt(anchors, "a", blocks[0], "r", blocks[1])
    right = dealt(rows, "r", blocks[1], "a", blocks[0])

    def search(some: pa.Table, block: pa.Table) -> pa.Table:
        return search_block(some, block, same_label, keep)

    found = (left.groupBy("a", "r").cogroup(right.groupBy("a", "r"))
             .applyInArrow(search, "anchor_id long, name long, vec_id long, score long"))
    order = Window.partitionBy("anchor_id", "name").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def hard_negatives(df: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """Each anchor's positives, and for each of them the hardest rows of other labels.

    ``df`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is a condition on
    ``vec_id``. A score is the inner product of two vectors in steps of 1/256. Positives
    are an anchor's best rows of its own label. Negatives score at most as high as
    the positive and at least ``least_percent`` of that. Ties go to the
    smaller ``vec_id``. Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows with a NULL id or label or an unusable vector take no part; rows that
    share a ``vec_id`` count once, with the smallest label and vector. Other columns are ignored.
    """
    whole = usable_vectors(df.select("vec_id", "label", "embedding").where("vec_id IS NOT NULL AND label IS NOT NULL"))
    single = whole.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
    single = single.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("row.label").cast("long").alias("label"), "row.embedding")
    rows = stored(coded_vectors(single), "coded-vectors")
    anchors = rows.where(is_anchor)
    blocks = max(1, -(-anchors.count() // BLOCK_ANCHORS)), max(1, -(-rows.count() // BLOCK_ROWS))

    everything = F.array(F.struct(F.lit(0).cast("long").alias("name"), F.lit(-(2**62)).alias("least"), F.lit(2**62).alias("most")))
    own = stored(best_matches(anchors.withColumn("ranges", everything), rows, blocks, True, positives)
                 .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    least = F.expr(f"({least_percent} * positive_score + 99) div 100")
    ranges = own.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(
        F.struct(F.col("positive_id").alias("name"), least.alias("least"), F.col("positive_score").alias("most"))).alias("ranges"))
    found = best_matches(anchors.join(ranges, "vec_id"), rows, blocks, False, negatives)
    found = found.select("anchor_id", F.col("name").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return found.join(own, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
