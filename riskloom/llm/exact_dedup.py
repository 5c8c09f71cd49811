"""Exact duplicates: an incoming batch screened against immutable snapshots.

A snapshot is a table of text digests with one static binary fuse filter per
digest bucket. The digests of a new batch are grouped among themselves, then
meet the filters: most are certainly new and go no further. The rest join the
snapshot's exact buckets, and the texts behind each match are compared byte by
byte before the groups are merged.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.sizing import broadcast_if_small
from riskloom.llm import fuse_filter
from riskloom.llm.common import BLANK, join_groups, row_key, stored, whole_text
from riskloom.session import run_dir

GROUP_SCHEMA = "digest binary, doc_id long, raw long, nth long, n long"


def normalised_text() -> Column:
    """The text with each run of white space as one space; NULL is empty."""
    return F.regexp_replace(whole_text(), f"[{BLANK}]++", " ")


def digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``digest`` of the normalised text, ``raw``, a hash of the text as it is, and ``row_key``."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.unhex(F.sha2(normalised_text(), 256)).alias("digest"),
                       F.xxhash64(whole_text()).alias("raw"), row_key().alias("row_key"))


def digest_groups(marked: DataFrame) -> DataFrame:
    """One row per digest: its smallest ``doc_id``, that row's ``raw`` and number ``nth``, and the size."""
    first = F.min(F.struct(F.isnull("doc_id").alias("without"), "doc_id", "raw", "nth"))
    return (marked.groupBy("digest").agg(first.alias("first"), F.count(F.lit(1)).alias("n"))
            .select("digest", "first.doc_id", "first.raw", "first.nth", "n"))


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int")


def _keys(digest: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(d[:8] for d in digest), dtype="<u8")


def snapshot_filters(groups: DataFrame, buckets: int) -> DataFrame:
    """One filter per bucket of a snapshot's digests: ``bucket`` and ``filter``."""
    def build(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"bucket": rows["bucket"].iloc[:1],
                             "filter": [fuse_filter.build(np.unique(_keys(rows["digest"])))]})

    return (groups.select(_bucket(buckets).alias("bucket"), "digest")
            .groupBy("bucket").applyInPandas(build, "bucket int, filter binary"))


@dataclass
class Snapshot:
    """Digest groups that never change, with a filter for each bucket of them."""

    groups: DataFrame
    filters: DataFrame
    buckets: int


def write_snapshot(groups: DataFrame, path: str, keys_per_filter: int = 50_000, least_buckets: int = 256) -> Snapshot:
    """Store ``groups`` and their filters in the new folder ``path``, for this batch and all later ones."""
    groups.hint("rebalance").write.parquet(f"{path}/groups")
    groups = groups.sparkSession.read.schema(groups.schema).parquet(f"{path}/groups")
    buckets = max(least_buckets, -(-groups.count() // keys_per_filter))
    snapshot_filters(groups, buckets).hint("rebalance").write.parquet(f"{path}/filters-{buckets}")
    return open_snapshot(groups.sparkSession, path)


def open_snapshot(spark: SparkSession, path: str) -> Snapshot:
    """The snapshot stored in ``path``; its filters are read, not built again."""
    filters = spark.read.schema("bucket int, filter binary").parquet(f"{path}/filters-*")
    first = filters.select(F.input_file_name()).first()
    buckets = int(re.search(r"/filters-(\d+)/", first[0])[1]) if first else 1
    return Snapshot(spark.read.schema(GROUP_SCHEMA).parquet(f"{path}/groups"), filters, buckets)


def screen(groups: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """The digests of ``groups`` that a snapshot may hold; no member is missed."""
    def test(rows: pd.DataFrame, built: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(built):
            return rows.iloc[:0][["digest"]]
        found = fuse_filter.contains(built["filter"].iloc[0], _keys(rows["digest"]))
        return rows[found][["digest"]]

    return (groups.select(_bucket(buckets).alias("bucket"), "digest").groupBy("bucket")
            .cogroup(filters.groupBy("bucket")).applyInPandas(test, "digest binary"))


def equal_texts(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """The digests of ``matches`` whose two texts are the same bytes.

    ``matches`` has ``digest`` and ``rows``, the two (``doc_id``, ``raw``) to compare.
    """
    wanted = matches.select("digest", F.explode("rows").alias("row")).select("digest", "row.*")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(whole_text()).alias("raw"),
                        normalised_text().alias("text")).alias("t")
    wanted = broadcast_if_small(wanted).alias("w")
    both = texts.join(wanted, F.col("t.doc_id").eqNullSafe(F.col("w.doc_id")) & (F.col("t.raw") == F.col("w.raw")))
    return both.groupBy("digest").agg((F.min("text") == F.max("text")).alias("same")).where("same").select("digest")


def find_copies(docs: DataFrame, batch: DataFrame, snapshot: Snapshot) -> DataFrame:
    """The digests of ``batch`` that ``snapshot`` holds too: ``digest``, ``old`` and ``new``, the two groups.

    The filters screen the batch, and texts behind equal digests are compared byte by byte. ``docs`` holds the texts of both.
    """
    maybe = screen(batch, snapshot.filters, snapshot.buckets)
    group = F.struct("doc_id", "raw", "nth", "n")
    old = snapshot.groups.select("digest", group.alias("old"))
    both = stored(batch.select("digest", group.alias("new")).join(maybe, "digest").join(old, "digest"), "exact-matches")
    rows = F.array(*[F.struct(f"{side}.doc_id", f"{side}.raw") for side in ("new", "old")])
    return both.join(equal_texts(docs, both.select("digest", rows.alias("rows"))), "digest")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Every row with the row that stays in its place.

    Returns ``doc_id``, ``keep_id`` (the smallest ``doc_id`` with an equal text),
    ``group_size``, ``kept``, ``text_sha256`` and ``row_key``, a hash of
    ``doc_id`` and the text as it is. Texts are equal when they are
    identical after each run of white space becomes one space; NULL counts as
    empty. Half of the rows, chosen by a hash of ``doc_id``, form the snapshot and
    the others the incoming batch. Exactly one row of a group is kept: one with the smallest
    ``doc_id``, or one without any if no equal row has one. Other columns are ignored.
    """
    incoming = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 1
    marked = stored(digests(docs).withColumns({"incoming": F.coalesce(incoming, F.lit(False)), "nth": F.monotonically_increasing_id()}),
                    "exact-digests")
    snapshot = write_snapshot(digest_groups(marked.where("NOT incoming")), run_dir(docs.sparkSession, "exact-snapshot"))
    batch = stored(digest_groups(marked.where("incoming")), "exact-batch")
    # A group in both is led by the smaller id; an id always beats none.
    first = F.least(*[F.struct(F.isnull(f"{side}.doc_id").alias("without"), F.col(f"{side}.doc_id").alias("doc_id"), F.col(f"{side}.nth").alias("nth"))
                      for side in ("old", "new")])
    joint = find_copies(docs, batch, snapshot).select("digest", first.alias("first"), (F.col("old.n") + F.col("new.n")).alias("joint_n"))
    groups = (snapshot.groups.withColumn("incoming", F.lit(False)).union(batch.withColumn("incoming", F.lit(True)))
              .join(joint, "digest", "left")
              .select("digest", "incoming", "n", F.when(F.isnull("joint_n"), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
                      F.coalesce("first.nth", "nth").alias("keep_nth"), F.coalesce("joint_n", "n").alias("group_size")))
    return join_groups(marked, stored(groups, "exact-groups"), ["digest", "incoming"], marked.count()).select(
        "doc_id", "keep_id", "group_size", (F.col("nth") == F.col("keep_nth")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"), "row_key")
