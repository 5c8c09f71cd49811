"""Near-duplicate groups by SimHash, found with binary tries of fingerprints.

Each text gets a 64-bit fingerprint: the bitwise majority over the XXH64 values
of its word shingles. Fingerprints within ``max_bits`` link, and linked
documents form one group.

Two fingerprints within four bits agree exactly on at least two of six bit
blocks. Every distinct fingerprint is therefore sent to one trie for each pair
of blocks; members of a trie share both blocks. Inside a trie, pairs of nodes
are walked downwards together, adding up the bits in which they differ, and a
pair is dropped as soon as it has more than ``max_bits``. A trie with very many
members is split, and its parts meet pairwise in separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import join_groups, row_key, stored, with_computed
from riskloom.llm.components import connected_components, local_components

SEED = 42


def simhash(text: str | None, shingle_words: int = 4) -> int:
    """The fingerprint of one text; 0 when it has no words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED)
                       for a, b in zip(starts.tolist(), ends[last:].tolist())], dtype=">u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    majority = np.add.reduce(bits, axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(majority).view(">u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id``, ``row_key`` and ``fp``, the fingerprint as a signed 64-bit number."""
    def marked(texts: list[str | None]) -> list[np.ndarray]:
        return [np.array([simhash(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64)]

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_key().alias("row_key"), "text")
    return with_computed(docs, ["text"], "fp long", lambda: marked).drop("text")


def close_pairs(values: np.ndarray, group: np.ndarray, max_bits: int,
                leaf: int = 64) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs within a group whose values differ in at most ``max_bits`` bits.

    ``values`` (uint64) must be sorted within ``group``, and groups contiguous. A trie
    node is then a range of rows. All groups are walked at the same time, one
    bit a step; node pairs with at most ``leaf`` row pairs are compared directly.
    """
    starts = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
    stops = np.concatenate((starts[1:], [len(group)]))
    wide = stops - starts > 1
    starts, stops = starts[wide], stops[wide]
    nodes = np.stack([starts, stops, starts, stops, np.zeros_like(starts)])
    for bit in range(63, -2, -1):
        work = (nodes[1] - nodes[0]) * (nodes[3] - nodes[2])
        small = (work <= leaf) | (bit < 0)
        yield from _compare(values, nodes[:, small], work[small], max_bits)
        nodes = nodes[:, ~small]
        if not nodes.shape[1]:
            return
        ones = np.concatenate(([0], np.cumsum((values >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)))
        a0, a1, b0, b1, diff = nodes
        am, bm = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        other = a0 != b0  # of a node with itself, one mixed child pair is enough
        nodes = np.concatenate([
            np.stack([a0, am, b0, bm, diff]), np.stack([am, a1, bm, b1, diff]),
            np.stack([a0, am, bm, b1, diff + 1]),
            np.stack([am, a1, b0, bm, diff + 1])[:, other]], axis=1)
        nodes = nodes[:, (nodes[0] < nodes[1]) & (nodes[2] < nodes[3]) & (nodes[4] <= max_bits)]


def _compare(values: np.ndarray, nodes: np.ndarray, work: np.ndarray, max_bits: int,
             at_once: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Compare all rows of each node pair, about ``at_once`` row pairs at a time."""
    chunk = np.cumsum(work) // at_once
    for k in np.unique(chunk):
        part, size = nodes[:, chunk == k], work[chunk == k]
        nth = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        a0, _, b0, b1, _ = (np.repeat(x, size) for x in part)
        left, right = a0 + nth // (b1 - b0), b0 + nth % (b1 - b0)
        near = (left != right) & (np.bitwise_count(values[left] ^ values[right]) <= max_bits)
        yield left[near], right[near]


def _trie_keys(blocks: int, shared: int) -> list:
    """One key for each choice of ``shared`` bit blocks out of ``blocks``."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    keys = []
    for n, chosen in enumerate(combinations(range(blocks), shared)):
        mask = sum(((1 << (edges[i + 1] - edges[i])) - 1) << edges[i] for i in chosen)
        signed = mask - (1 << 64) if mask >= 1 << 63 else mask
        keys.append(F.struct(F.lit(n).alias("trie"),
                             F.col("fp").bitwiseAND(F.lit(signed)).alias("shared")))
    return keys


def linked_fingerprints(distinct: DataFrame, max_bits: int = 4, shared: int = 2,
                        part_rows: int = 4096) -> DataFrame:
    """Links (``u``, ``v``) that connect all fingerprints within ``max_bits`` bits.

    Each task returns a spanning forest of the links it finds, never all pairs.
    ``shared`` is the number of equal blocks that place two fingerprints in one
    trie; raise it for corpora of billions of distinct fingerprints.
    """
    members = distinct.select("fp", F.explode(F.array(*_trie_keys(max_bits + shared, shared))).alias("key"))
    members = members.select("fp", "key.trie", "key.shared")
    sizes = (members.groupBy("trie", "shared").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
             .withColumn("parts", F.ceil(F.col("n") / part_rows)))
    members = members.join(sizes, ["trie", "shared"]).withColumn(
        "part", F.pmod(F.xxhash64("fp"), F.col("parts")))
    # Part p meets every other part once; the rows of p itself meet there, too.
    other = F.expr("filter(sequence(0L, parts - 1), x -> x != part OR parts = 1)")
    members = (members.withColumn("other", F.explode(other))
               .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
               .select("trie", "shared", "low", "high", "fp"))
    place = ["trie", "shared", "low", "high"]

    def forest(rows: pd.DataFrame) -> pd.DataFrame:
        group = rows.groupby(place, sort=False).ngroup().to_numpy()
        values = rows["fp"].to_numpy().view(np.uint64)
        order = np.lexsort((values, group))
        values, group = values[order], group[order]
        root = local_components(len(values), close_pairs(values, group, max_bits))
        child = root != np.arange(len(root))
        signed = values.view(np.int64)
        return pd.DataFrame({"u": signed[child], "v": signed[root[child]]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:  # a trie may go on in the next batch
            if not len(batch):
                continue
            same = (batch[place] == batch[place].iloc[-1]).all(axis=1).to_numpy()
            if same.all() and held and (held[-1][place].iloc[-1] == batch[place].iloc[0]).all():
                held.append(batch)
                continue
            cut = int(np.flatnonzero(~same)[-1]) + 1 if not same.all() else 0
            done = pd.concat([*held, batch.iloc[:cut]])
            if len(done):
                yield forest(done)
            held = [batch.iloc[cut:]]
        if held:
            yield forest(pd.concat(held))

    return (members.repartition(*place).sortWithinPartitions(*place)
            .mapInPandas(run, "u long, v long"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``, ``row_key`` and ``first`` of every row.

    ``component_id`` is the smallest ``doc_id`` that the row reaches over links,
    itself included. ``first`` marks the row that can stand for its group: the one
    with that id, and of several the one with the smallest ``row_key``, a hash of id
    and text. NULL and wordless texts have fingerprint zero and link like any
    other. Repeated rows stay; rows without ``doc_id`` take part, and a
    group of such rows alone has a NULL ``component_id``. Other columns are
    ignored; an empty table gives an empty result.
    """
    marked = stored(fingerprints(docs, shingle_words), "simhash-fingerprints")
    first = F.min(F.struct(F.isnull("doc_id").alias("without"), "doc_id", "row_key")).alias("first")
    distinct = stored(marked.groupBy("fp").agg(first, F.count(F.lit(1)).alias("rows")), "simhash-distinct")
    roots = connected_components(linked_fingerprints(distinct, max_bits))
    placed = stored(distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "root", F.coalesce("root", "fp")), "simhash-placed")
    smallest = placed.groupBy("root").agg(F.min("first").alias("smallest"), F.count(F.lit(1)).alias("n"))
    groups = join_groups(placed, smallest, ["root"], placed.count()).select(
        "fp", F.col("rows").alias("n"), F.col("smallest.doc_id").alias("component_id"), F.col("smallest.row_key").alias("first_key"))
    return join_groups(marked, stored(groups, "simhash-groups"), ["fp"], marked.count()).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id", "row_key",
        (F.col("row_key") == F.col("first_key")).alias("first"))
