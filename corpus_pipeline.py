"""From raw documents to training batches, in five stages.

Each stage takes the documents its predecessor kept and returns those it keeps;
the last one returns the batches. ``run`` applies them in order and stores each
stage's result in the shared folder. A NULL text counts as empty. Repeated rows and rows without an
id are documents like any other, an empty table gives an empty result, and columns
that no stage knows pass through all but the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.sizing import broadcast_if_small
from riskloom.llm import exact_dedup, mixing, packing, simhash, toxicity
from riskloom.llm.common import row_key, stored
from riskloom.llm.jobs import training_labels
from riskloom.sources.tables import read_table


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without rows whose ``row_key`` is in ``dropped``; texts that stay are not shuffled while that is small."""
    keyed = docs.select(F.struct("*").alias("doc"), row_key().alias("row_key"))
    return keyed.join(broadcast_if_small(dropped), "row_key", "left_anti").select("doc.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that the toxicity model accepts."""
    model = toxicity.train_toxicity(docs, training_labels(spark, root))
    return toxicity.score_toxicity(docs, model, "_toxicity").where("_toxicity < 0.5").drop("_toxicity")


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of equal texts, also if its row is repeated or has no id."""
    rows = exact_dedup.exact_duplicates(docs).groupBy("row_key").agg(F.bool_or("kept").alias("kept"), (F.count(F.lit(1)) > 1).alias("repeated"))
    rows = stored(rows.where("repeated OR NOT kept"), "corpus-copies")
    repeated = broadcast_if_small(rows.where("kept").select("row_key"))
    once = docs.withColumn("_key", row_key()).join(repeated, F.col("_key") == repeated["row_key"], "left_semi").dropDuplicates(["_key"]).drop("_key")
    return _without(docs, rows.select("row_key")).union(once)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each near-duplicate group."""
    rest = stored(simhash.near_duplicate_groups(docs).groupBy("row_key").agg(F.bool_or("first").alias("first")).where("NOT first"), "corpus-near-copies")
    return _without(docs, rest.select("row_key"))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    copies = stored(mixing.mix_sources(docs).where("copies != 1").select("row_key", "copies").distinct(), "corpus-mix")
    keyed = docs.select(F.struct("*").alias("doc"), row_key().alias("row_key"))
    times = F.array_repeat(F.lit(0), F.coalesce("copies", F.lit(1)).cast("int"))
    return keyed.join(broadcast_if_small(copies), "row_key", "left").withColumn("copy", F.explode(times)).select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Assign every document to a batch of similar lengths."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), "corpus-" + name.replace(" ", "-"), narrow=False)
    return docs
