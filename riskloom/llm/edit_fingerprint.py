"""Fingerprints that stay alike when a text is edited.

A random walk reads each text: at every step it either moves on or reads the same
character once more, as a shared random table says for that step and
character. After an insertion or deletion two walks soon fall into step again,
so texts at a small edit distance give walks that agree at most steps. The
fingerprint keeps a sample of those steps, four bits each. Texts that agree in
a whole group of samples (a band) are worth comparing; the share of equal samples verifies them.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import stored, whole_text, with_computed

SAMPLES, BAND, GRAM = 128, 8, 4
# Characters that one task compares, and texts with a common band in one part.
RANGE_CHARS, MOST_SHARED = 1 << 28, 10_000
_PERIOD = 1 << 14
_random = np.random.Generator(np.random.PCG64(2024))
# Whether the walk moves on, by step and character; never past the end of a text (0).
_MOVES = _random.integers(0, 2, (_PERIOD, 256), dtype=np.int8)
_MOVES[:, 0] = 0


def _sample_steps() -> np.ndarray:
    """For each sample, ascending steps; the last one below a walk's length is used.

    That step is equally likely to be any step of the walk, and walks of
    nearly equal length mostly use the same one.
    """
    steps = [np.zeros(SAMPLES)]
    for draw in 1 - _random.random((90, SAMPLES)):
        steps.append(np.minimum(np.floor((steps[-1] + 1) / draw), 2.0**52))
    return np.stack(steps, axis=1).astype(np.int64)


_STEPS = _sample_steps()


def _walked(texts: list[str]) -> np.ndarray:
    """Samples of texts in descending order of length; one row of 4-bit numbers each."""
    sizes = np.array([len(t) for t in texts])
    codes = np.frombuffer(("\0" * GRAM).join([*texts, ""]).encode("utf-32-le", "replace"), dtype="<u4")
    at = np.concatenate(([0], np.cumsum(sizes[:-1] + GRAM)))
    small = (codes % 255 + 1).astype(np.uint8)
    small[at + sizes] = 0
    length = 2 * sizes
    steps = np.stack([s[np.maximum(np.searchsorted(s, length) - 1, 0)] for s in _STEPS], axis=1)
    order = np.argsort(steps, axis=None, kind="stable")
    lane, due = order // SAMPLES, steps.ravel()[order]
    # Between two sampled steps nothing is noted, so only those are looked at.
    first = np.searchsorted(due, np.arange(int(length[0]) + 2)).tolist()
    active = np.searchsorted(-length, -np.arange(int(length[0]) + 1), side="left").tolist()
    read = np.zeros(len(order), dtype=np.int64)
    for step in range(int(length[0]) or 1):
        if first[step] < first[step + 1]:
            noted = slice(first[step], first[step + 1])
            read[noted] = at[lane[noted]]
        now = at[:active[step]]
        now += _MOVES[step % _PERIOD].take(small.take(now))
    places = np.empty_like(read)
    places[order] = read
    padded = np.concatenate((codes, np.zeros(GRAM, dtype="<u4"))).astype(np.uint64)
    mixed = np.zeros(len(places), dtype=np.uint64)
    with np.errstate(over="ignore"):
        for i in range(GRAM):
            mixed = (mixed ^ padded[places + i]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
    return (mixed >> np.uint64(40) & np.uint64(15)).astype(np.uint8).reshape(len(texts), SAMPLES)


def fingerprints(texts: list[str], at_once: int = 4_000_000) -> np.ndarray:
    """Fingerprints of many texts; long and short ones walk in separate groups."""
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    order = np.argsort(-sizes, kind="stable")
    group = np.cumsum(sizes[order]) // at_once
    result = np.zeros((len(texts), SAMPLES), dtype=np.uint8)
    for g in np.unique(group):
        members = order[group == g]
        result[members] = _walked([texts[i] for i in members])
    return result


def as_text(prints: np.ndarray) -> list[str]:
    """Fingerprints as hex digits, one a sample."""
    digits = np.frombuffer(b"0123456789abcdef", dtype=np.uint8)[prints]
    return [row.tobytes().decode() for row in digits]


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """From 0 (as alike as chance makes them) to 1 (equal)."""
    return np.clip(((a == b).mean(axis=1) - 1 / 16) / (15 / 16), 0, 1)


def _banded(prints: DataFrame) -> DataFrame:
    """A row for each band of each fingerprint, with its place and samples."""
    bands = F.transform(F.sequence(F.lit(0), F.lit(SAMPLES // BAND - 1)),
                        lambda b: F.struct(b.alias("band"), F.substring("fingerprint", b * BAND + 1, F.lit(BAND)).alias("samples")))
    return prints.withColumn("_b", F.explode(bands)).select("_b.*", *prints.columns)


def alike_texts(docs: DataFrame, is_query: Column, least: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """Texts a small edit away from those of the queries, a condition on ``doc_id``.

    Returns two tables. The first has ``doc_id`` and ``fingerprint`` of every row; rows
    with the same fingerprint form a class. The second has the pairs of different classes with a
    ``likeness`` of ``least`` or more, as ``query`` and ``other``, both fingerprints. Pairs are compared if they share a band, which
    nearly all pairs above 0.8 do. NULL texts count as empty. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    members = stored(with_computed(texts, ["text"], "fingerprint string", lambda: lambda batch: [as_text(fingerprints(batch))]).drop("text"),
                     "edit-fingerprints")
    bands = stored(_banded(members.select("fingerprint").distinct()), "edit-bands")
    # A band that a good part of all texts share is cut into parts, each of which meets every query.
    common = (bands.groupBy("band", "samples").count().where(F.col("count") > bands.count() / (1000 * SAMPLES // BAND))
              .select("band", "samples", F.ceil(F.col("count") / MOST_SHARED).cast("int").alias("parts")))
    common = F.broadcast(stored(common, "edit-common"))  # at most a thousand for each band
    parts = F.coalesce("parts", F.lit(1))
    others = bands.join(common, ["band", "samples"], "left").select(
        "band", "samples", F.pmod(F.xxhash64("fingerprint"), parts).alias("part"), F.col("fingerprint").alias("other"))
    queries = _banded(members.where(is_query).select("fingerprint").distinct()).join(common, ["band", "samples"], "left").select(
        "band", "samples", F.explode(F.sequence(F.lit(0).cast("long"), parts - F.lit(1).cast("long"))).alias("part"), F.col("fingerprint").alias("query"))
    pairs = queries.join(others, ["band", "samples", "part"]).where("query != other")

    def verify(band: list[int], query: list[str], other: list[str]) -> list[list[float | None]]:
        a, b = (np.frombuffer("".join(side).encode(), dtype=np.uint8).reshape(-1, SAMPLES) for side in (query, other))
        first = (a == b).reshape(len(a), -1, BAND).all(axis=2).argmax(axis=1)  # a pair counts in its first common band
        return [np.where(first == np.array(band), likeness(a, b), -1.0).tolist()]

    found = with_computed(pairs.select("band", "query", "other"), ["band", "query", "other"], "likeness double", lambda: verify)
    return members, found.where(F.col("likeness") >= least).drop("band")


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as much of the start of ``following``."""
    n = len(text) // 4
    return text[:len(text) - n] + following[:n]


def _in_order(docs: DataFrame, ranges: int) -> DataFrame:
    """Documents by ascending id in ranges; each range ends with a copy of the next one's first.

    The last range ends with the first document of all.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    shares = [i / ranges for i in range(1, ranges + 1)]
    rough = docs.agg(F.percentile_approx("doc_id", shares, 10 * ranges)).first()[0] or []

    def place(limits: list[int]) -> Column:
        """How many ``limits`` the id has reached, looked up among every so many and then in between."""
        wide = max(1, int(len(limits) ** 0.5))
        reached = lambda known: F.size(F.filter(known, lambda b: b <= F.col("doc_id")))
        whole = F.greatest(reached(F.lit(limits[::wide]).cast("array<bigint>")) - 1, F.lit(0)) * wide
        return whole + reached(F.slice(F.lit(limits).cast("array<bigint>"), whole + 1, F.lit(wide)))

    # Approximate limits may be rounded; the first id found in each range is exact.
    firsts = sorted(r[0] for r in docs.dropna(subset="doc_id").groupBy(place(rough)).agg(F.min("doc_id").alias("first"))
                    .select("first").collect())
    last = max(len(firsts) - 1, 0)
    own = F.when(F.isnull("doc_id"), F.pmod(F.xxhash64("text"), F.lit(last + 1))).otherwise(place(firsts) - 1)
    before = F.when(F.col("doc_id").isin(firsts), F.pmod(own - 1, F.lit(last + 1)))
    places = F.array_compact(F.array(F.struct(own.cast("int").alias("range"), F.lit(False).alias("extra")),
                                     F.when(before.isNotNull(), F.struct(before.cast("int").alias("range"),
                                                                         F.lit(True).alias("extra")))))
    return (docs.withColumn("place", F.explode(places)).select("place.*", "doc_id", "text")
            .repartition("range")
            .sortWithinPartitions("range", "extra", F.col("doc_id").asc_nulls_first(), F.xxhash64("text"))
            .withColumn("doc_id", F.col("doc_id").cast("string")))  # pandas would round large ids beside NULLs


def compare_with_edits(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """Fingerprint every text, its edited text, and compare them and the next document.

    The next document has the next larger ``doc_id``; the last one is followed by
    the first. Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``. A NULL text counts as
    empty. Rows that repeat a ``doc_id`` follow each other in a fixed order; a row
    without ``doc_id`` is its own next document. Other columns are ignored.
    """
    if ranges is None:
        chars = docs.agg(F.sum(F.char_length("text"))).first()[0] or 0
        ranges = max(4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), chars // RANGE_CHARS)

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        """All rows but the last, which is only there to be the next one."""
        texts = rows["text"].tolist()
        alone = rows["doc_id"].isna().to_numpy()[:-1]
        following = [texts[i if alone[i] else i + 1] for i in range(len(texts) - 1)]
        changed = [edited(a, b) for a, b in zip(texts, following, strict=False)]
        prints = fingerprints(texts + changed)
        own, new = prints[:len(texts)], prints[len(texts):]
        after = np.where(alone[:, None], own[:-1], own[1:])
        result = pd.DataFrame({
            "doc_id": rows["doc_id"].iloc[:-1].array, "n_chars": [len(t) for t in texts[:-1]],
            "edited_sha256": [sha256(t.encode()).hexdigest() for t in changed],
            "fingerprint": as_text(own[:-1]), "edited_fingerprint": as_text(new),
            "near_edited": likeness(own[:-1], new), "near_next": likeness(own[:-1], after)})
        return result[~rows["extra"].to_numpy()[:-1]]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            rows = batch if last is None else pd.concat([last, batch], ignore_index=True)
            if len(rows):
                yield answer(rows)
                last = rows.iloc[-1:]
        if last is not None and not last["extra"].iloc[0]:
            yield answer(pd.concat([last, last], ignore_index=True))

    found = _in_order(docs, ranges).mapInPandas(
        run, "doc_id string, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))
