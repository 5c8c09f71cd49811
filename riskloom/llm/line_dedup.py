"""Lines that many documents share, kept in one document only.

Menus, notices and license lines recur across a corpus. Only hashes of lines
travel: sorted by hash, then by document and position, each shared line
meets its first occurrence, which stays. The answer is a small bitmap per document of the
lines to keep, so that texts are read again only where they are cut. Every step
is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.common import row_key, stored, whole_text

BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Lines held by more than one in so many are spread over parts by document.
COMMON_SHARE = 1000
PARTS = 1024
# One document in so many is looked at to find such lines.
SAMPLED = 16
# Bitmap words that may be broadcast, at 16 bytes each.
MOST_BROADCAST_WORDS = 4_000_000


def split_lines() -> Column:
    """The text's lines; NULL and empty texts have one empty line."""
    return F.split(whole_text(), "\n")


def line_key(line: Column) -> Column:
    """The line without white space at its ends, A to Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, LOWER)


def line_hashes(docs: DataFrame, least_chars: int) -> DataFrame:
    """``row_key``, ``doc_id``, position ``at`` and a 128-bit hash (``high``, ``low``) of each long enough line."""
    lines = docs.select(row_key().alias("row_key"), F.col("doc_id").cast("long").alias("doc_id"),
                        F.posexplode(split_lines()).alias("at", "line"))
    lines = lines.withColumn("line", line_key(F.col("line"))).where(F.char_length("line") >= least_chars)
    return lines.select("row_key", "doc_id", "at", F.xxhash64("line").alias("high"),
                        F.xxhash64(F.lit(1), "line").alias("low"))


def common_lines(lines: DataFrame) -> DataFrame:
    """The most common lines, at most ``COMMON_SHARE``, with their largest ``doc_id`` and number of documents.

    A share of the documents shows which lines these are; their figures come from all.
    """
    seen = lines.where(F.pmod(F.xxhash64("doc_id", "row_key"), F.lit(SAMPLED)) == 0)
    least = seen.count() / COMMON_SHARE
    common = seen.groupBy("high", "low").count().where(F.col("count") > least).select("high", "low")
    return (lines.join(F.broadcast(common), ["high", "low"]).groupBy("high", "low")
            .agg(F.max("doc_id").alias("last_doc"), F.count_distinct("doc_id").alias("docs")))


def repeated_lines(lines: DataFrame, least_docs: int) -> DataFrame:
    """The rows of ``lines`` that also stand in a later document, if ``least_docs`` documents share them.

    Hashes are split into ranges, and each range is sorted by hash, document and
    position. A very common line would fill a range alone; its documents
    are spread over parts, and its last document is known beforehand.
    """
    common = stored(common_lines(lines), "common-lines")
    part = F.when(F.isnotnull("docs"), F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))).otherwise(0)
    placed = lines.join(F.broadcast(common), ["high", "low"], "left").withColumn("part", part)
    same = Window.partitionBy("high", "low", "part")
    in_order = same.orderBy(F.desc("doc_id"), "at")
    return (placed.repartitionByRange("high", "low", "part")
            .withColumn("nth_doc", F.dense_rank().over(same.orderBy(F.desc("doc_id"))))
            .withColumn("last_doc", F.coalesce("last_doc", F.first("doc_id").over(in_order)))
            .withColumn("docs", F.coalesce("docs", F.max("nth_doc").over(same)))
            .where((F.col("docs") >= least_docs) & (F.col("doc_id") < F.col("last_doc"))))


def line_bitmaps(docs: DataFrame, least_chars: int = 20, least_docs: int = 3) -> DataFrame:
    """Which lines to keep, for each document that loses any.

    A line of ``least_chars`` characters or more that stands in ``least_docs``
    documents or more, compared by ``line_key``, stays only in the document with
    the largest ``doc_id``, there as often as it occurs. Returns
    ``row_key``, ``n_dropped`` and ``keep``, a bitmap in words of 64 lines: ``word`` is the number of the
    word, and bit b of ``bits`` says whether its line b stays. Words that keep all
    their lines are left out. Rows that share a ``doc_id`` count as one document; rows
    without one lose no line and count for none. Other columns are ignored.
    """
    lines = stored(line_hashes(docs.where("doc_id IS NOT NULL"), least_chars), "line-hashes")
    bit = F.expr("shiftleft(1L, at % 64)")
    words = (repeated_lines(lines, least_docs).groupBy("row_key", F.expr("at div 64").cast("int").alias("word"))
             .agg(F.bit_or(bit).alias("dropped")))
    return words.groupBy("row_key").agg(
        F.sum(F.bit_count("dropped")).alias("n_dropped"),
        F.sort_array(F.collect_list(F.struct("word", F.bitwise_not("dropped").alias("bits")))).alias("keep"))


def kept_text(lines: Column, keep: Column) -> Column:
    """``lines`` joined again without those that the bitmap ``keep`` drops."""
    def whole_words(word: Column, i: Column) -> Column:
        """The word itself, after the left out ones before it, which keep all."""
        before = F.when(i > 0, F.get(keep, i - 1)["word"]).otherwise(-1)
        return F.concat(F.array_repeat(F.lit(-1).cast("long"), word["word"] - before - 1), F.array(word["bits"]))

    def stays(words: Column, i: Column) -> Column:
        return F.coalesce(F.getbit(F.get(words, F.floor(i / 64).cast("int")), i % 64) == 1, F.lit(True))

    # The outer transform has one element; it makes Spark compute the words once a text, not once a line.
    words = F.array(F.flatten(F.transform(keep, whole_words)))
    return F.transform(words, lambda w: F.array_join(F.filter(lines, lambda _, i: stays(w, i)), "\n"))[0]


def drop_repeated_lines(docs: DataFrame, least_chars: int = 20, least_docs: int = 3) -> DataFrame:
    """``docs`` with ``text`` cut by ``line_bitmaps``, plus ``n_lines`` before the cut and ``n_dropped``.

    NULL texts become empty. Other columns stay, except for earlier ones named
    ``n_lines`` or ``n_dropped``. Texts are shuffled only if the bitmaps are too many to broadcast.
    """
    cuts = stored(line_bitmaps(docs, least_chars, least_docs), "line-bitmaps")
    words = cuts.agg(F.sum(F.size("keep") + 1)).first()[0] or 0
    cuts = cuts.select("row_key", F.struct("n_dropped", "keep").alias("cut"))
    cuts = F.broadcast(cuts) if words <= MOST_BROADCAST_WORDS else cuts
    whole = docs.select(F.struct("*").alias("doc"), row_key().alias("row_key")).join(cuts, "row_key", "left")
    text = whole_text("doc.text")
    cut = kept_text(F.split(text, "\n"), F.col("cut.keep"))
    added = {"n_lines": F.regexp_count(text, F.lit("\n")).cast("long") + 1,
             "n_dropped": F.coalesce("cut.n_dropped", F.lit(0)).cast("long")}
    values = {c: F.col("doc")[c] for c in docs.columns} | {"text": F.when(F.isnull("cut"), text).otherwise(cut)} | added
    return whole.select(*[value.alias(name) for name, value in values.items()])
