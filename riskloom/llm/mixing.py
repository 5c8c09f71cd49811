"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a word budget. It first gives all its documents as often as
the budget holds the whole source. The rest of the budget goes to documents in
the order of an exponential key: a seeded draw, divided by the document's
quality, so that better documents tend to come first. Every step is a
DataFrame expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.common import row_key, stored, whole_text, word_count

# Ranges of keys a source has for each factor e; each is sorted in a task of its own. On this
# scale a draw divided by any quality spreads alike: no range gets over 0.04% of a source.
RANGES = 1024


def text_quality(chars: Column, words: Column) -> Column:
    """A weight from 0.1 to 1: near 1 for words of usual length, less for codes and debris."""
    mean = chars / F.greatest(words, F.lit(1))
    return F.greatest(F.lit(0.1), 1 / (1 + F.abs(F.log(F.greatest(mean, F.lit(1.0)) / 6.0))))


def source_targets(sizes: DataFrame, weights: Sequence[float], most_repeats: float) -> DataFrame:
    """Each source's word budget. ``sizes`` has ``source_key`` and ``source_size``.

    Budgets add up to all words and follow the weights, which repeat in the order
    of ``source_key``. None exceeds ``most_repeats`` times its source; what is cut
    off goes to the others by weight. All budgets below their limit are then one
    common level times their weight, which the running sums below find.
    The table has one row per source.
    """
    nth = F.row_number().over(Window.orderBy("source_key")) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sizes = (sizes.withColumn("weight", F.get(cycle, F.pmod(nth, F.lit(len(weights)))))
             .withColumn("most", F.col("source_size") * F.lit(float(most_repeats)))
             .withColumn("fills_at", F.col("most") / F.col("weight")))
    order = Window.orderBy("fills_at", "source_key")
    full_before = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - full_before) / open_weight
    sizes = sizes.withColumn("level", level).withColumn("full", F.col("fills_at") <= F.col("level"))
    common = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    return sizes.withColumn("target", F.when(F.col("full"), F.col("most")).otherwise(F.col("weight") * common)
                            ).select("source_key", "source_size", "target")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_repeats: float = 3,
                seed: int = 17) -> DataFrame:
    """How often each document enters the mix.

    Returns ``doc_id``, ``row_key`` (a hash of id and text), ``size`` in words,
    ``source_size``, ``target``, ``copies`` and ``taken``, which is ``size`` times
    ``copies``. Documents enter whole: the last one counts if it brings its
    source nearer to the target. A NULL source is one source, ordered last; a NULL
    text has no words. Draws depend on ``doc_id``, text and ``seed`` alone, so reruns
    agree. Repeated rows are drawn one by one, and other columns are ignored.
    """
    text = whole_text()
    sized = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), row_key().alias("row_key"),
        F.when(F.isnull("source"), "1").otherwise(F.concat(F.lit("0"), F.col("source").cast("string"))).alias("source_key"),
        F.char_length(text).alias("n_chars"), word_count(text).alias("size"))
    draw = (F.pmod(F.xxhash64("row_key", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    quality = text_quality(F.col("n_chars"), F.col("size"))
    sized = stored(sized.withColumn("key", -F.log(draw) / quality)
                   .withColumn("range", F.floor(RANGES * F.log("key")).cast("int"))
                   .drop("n_chars"), "mixing-sizes")

    ranges = sized.groupBy("source_key", "range").agg(F.sum("size").alias("range_size"))
    before = Window.partitionBy("source_key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("range_start", F.coalesce(F.sum("range_size").over(before), F.lit(0)))
    targets = source_targets(sized.groupBy("source_key").agg(F.sum("size").alias("source_size")), weights, most_repeats)
    ranges = ranges.join(targets, "source_key").drop("range_size")

    within = (Window.partitionBy("source_key", "range").orderBy("key", "row_key")
              .rowsBetween(Window.unboundedPreceding, -1))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    placed = (sized.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0)))
              .join(ranges, ["source_key", "range"]).withColumn("epochs", epochs))
    rest = F.col("target") - F.col("epochs") * F.col("source_size")
    drawn = (F.col("size") > 0) & (F.col("range_start") + F.col("start") + F.col("size") / 2 <= rest)
    return (placed.withColumn("copies", (F.col("epochs") + drawn.cast("int")).cast("long"))
            .select("doc_id", "row_key", "size", "source_size", "target", "copies",
                    (F.col("size") * F.col("copies")).alias("taken")))
