"""The corpus operators over whole stored tables, one function a job.

Each takes a session and the folder that holds the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import (
    edit_fingerprint, exact_dedup, html_text, line_dedup, mixing, packing, pii, secrets, simhash, toxicity, url_rules,
    whitening,
)
from riskloom.llm.common import in_few_files
from riskloom.sources.tables import read_table

SITE_RULES = (
    url_rules.site_rule("block", "net/"), url_rules.site_rule("allow", "example.net/en/"),
    url_rules.site_rule("block", "example.com/de/"), url_rules.site_rule("allow", "org/fr/"),
)


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the strict spans and all spans."""
    found = pii.find_personal_data(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone",
                        F.sha2("strict_spans", 256).alias("base_sha256"), "spans")


def leaked_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts, a digest of the openly written ones and all spans."""
    found = secrets.find_secrets(read_table(spark, root, "documents"))
    counts = [F.regexp_count("open_spans", F.lit(f"{k}:")).cast("long").alias(f"n_{k}") for k in secrets.KINDS]
    return in_few_files(found.select("doc_id", *counts, F.sha2("open_spans", 256).alias("base_sha256"), "spans"))


def edit_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint, compared with its edited text and the next document."""
    return edit_fingerprint.compare_with_edits(read_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document enter a mix that weighs the sources 5, 2, 1 in turn."""
    mixed = mixing.mix_sources(read_table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length."""
    return html_text.extract_main_text(read_table(spark, root, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def length_buckets(spark: SparkSession, root: str) -> DataFrame:
    """The batch of every document when documents of similar length are packed together."""
    return packing.pack_documents(read_table(spark, root, "documents"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page may be used, by site rules or else by words in its host name."""
    unwanted = [url_rules.host_word_rule(w) for w in url_rules.UNWANTED_HOST_WORDS]
    return in_few_files(url_rules.judge_urls(read_table(spark, root, "pages"), SITE_RULES, unwanted))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, root, "documents"))
    return groups.select("doc_id", "fingerprint", "component_id")


def training_labels(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity labels to learn from; a fifth of the ids is held out for evaluation."""
    labels = read_table(spark, root, "labels", ["doc_id", "toxic"])
    return labels.where(~held_out())


def held_out() -> F.Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score and verdict for every document."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, training_labels(spark, root)))
    verdict = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return in_few_files(scored.select("doc_id", held_out().alias("held_out"), "score", verdict))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the document that stays in its place."""
    return exact_dedup.exact_duplicates(read_table(spark, root, "documents")).drop("row_key")


def unrepeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without lines that stand in later ones: line counts and a digest of what stays."""
    cut = line_dedup.drop_repeated_lines(read_table(spark, root, "documents"))
    return in_few_files(cut.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first eight whitened components of every embedding."""
    found = whitening.whitened_components(read_table(spark, root, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").cast("long"))
