"""Training rows, labels, the stratified split, class weights and the random forest."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.draws import hash32, uniform_draw
from riskloom.functions.ranking import bucketed_rank

# Stand-in label rule: weights of its three signals and the scale of the probability.
DEVICE_WEIGHT, INTL_WEIGHT, HIGH_AMOUNT_WEIGHT = 0.3, 0.4, 0.3
LABEL_SCALE = 0.4
# The high bits of the split hash that pick a rank range (2^12 ranges).
SPLIT_RANGE_SHIFT = 20
# Rows of a fitting task. Each task sums up every tree by itself, so that more tasks than needed only add sums.
FIT_TASK_ROWS = 100_000


@dataclass
class ForestParams:
    """Random forest settings; sqrt(8) rounded down gives 2 features per split."""

    num_trees: int = 200
    max_depth: int = 8
    seed: int = 42
    feature_subset: str = "2"
    max_bins: int = 32


def heuristic_labels(vectors: DataFrame, seed: int = 42) -> DataFrame:
    """Stand-in labels from device spread and international and high-amount ratios.

    score = 0.3 [devices > 3] + 0.4 [intl ratio > 0.5] + 0.3 [high ratio > 0.3];
    the label is 1 when a hash draw of (seed, user) is below clip(0.4 score, 0, 1).
    """
    f = F.col("features")
    score = (F.when(f[4] > 3, DEVICE_WEIGHT).otherwise(0.0)
             + F.when(f[6] > 0.5, INTL_WEIGHT).otherwise(0.0)
             + F.when(f[7] > 0.3, HIGH_AMOUNT_WEIGHT).otherwise(0.0))
    p = F.least(F.greatest(F.lit(LABEL_SCALE) * score, F.lit(0.0)), F.lit(1.0))
    return vectors.select(
        "user_id", score.alias("score"),
        (uniform_draw(seed, "label", F.col("user_id")) < p).cast("int").alias("label"))


def training_set(vectors: DataFrame, labels: DataFrame) -> DataFrame:
    """Users with both a vector and a label. Raises when there are none."""
    rows = vectors.join(labels.select("user_id", "label"), "user_id").select("user_id", "features", "label")
    if rows.isEmpty():
        raise ValueError("no training rows: the feature mart or the labels are empty")
    return rows


def stratified_split(rows: DataFrame, test: float = 0.2, seed: int = 42) -> DataFrame:
    """Mark the first ceil(test * n) users of each class, ordered by a seeded hash, as test.

    Ranks within a class are exact but computed per hash range, so the two
    classes never funnel into two tasks.
    """
    h = hash32(seed, "split", F.col("user_id"))
    hashed = rows.select("user_id", "label", h.alias("_h"))
    ranked = bucketed_rank(hashed, ["label"], F.shiftright(F.col("_h"), SPLIT_RANGE_SHIFT),
                           ["_h", "user_id"], "_rank")
    sizes = rows.groupBy("label").agg(F.count(F.lit(1)).alias("_n"))
    # One row per class: a proven bound for the broadcast.
    return (ranked.join(F.broadcast(sizes), "label")
            .select("user_id", "label",
                    (F.col("_rank") <= F.ceil(F.lit(test) * F.col("_n"))).alias("is_test")))


def class_weights(split: DataFrame, key: str = "user_id") -> DataFrame:
    """Balanced weight n / (k * n_c) for each train row, named by ``key``."""
    train = split.filter(~F.col("is_test"))
    sizes = train.groupBy("label").agg(F.count(F.lit(1)).alias("_nc"))
    # One row per class: the whole-table window and the broadcast stay tiny.
    everything = Window.partitionBy()
    per_class = sizes.select(
        "label", (F.sum("_nc").over(everything)
                  / (F.count(F.lit(1)).over(everything) * F.col("_nc"))).cast("double").alias("weight"))
    return train.join(F.broadcast(per_class), "label").select(key, "label", "weight")


def fit_forest(train: DataFrame, params: ForestParams | None = None) -> PipelineModel:
    """Fit the weighted random forest on ``features`` (array) and ``label``; best on persisted rows, read twice.

    The label column is declared binary through ML attribute metadata, so the
    model always yields a two-class probability, also when a sample happens
    to hold a single class (its AUC is then undefined and it is not promoted).
    """
    params = params or ForestParams()
    tasks = max(2 * train.sparkSession.sparkContext.defaultParallelism, -(-train.count() // FIT_TASK_ROWS))
    if train.rdd.getNumPartitions() > tasks:  # else coalesce would still change the partitions' order
        train = train.coalesce(tasks)
    binary = {"ml_attr": {"type": "nominal", "num_vals": 2, "name": "label_d"}}
    data = (train.withColumn("features_vec", array_to_vector("features"))
            .withColumn("label_d", F.col("label").cast("double").alias("label_d", metadata=binary)))
    forest = RandomForestClassifier(
        featuresCol="features_vec", labelCol="label_d", weightCol="weight",
        numTrees=params.num_trees, maxDepth=params.max_depth, seed=params.seed,
        featureSubsetStrategy=params.feature_subset, maxBins=params.max_bins,
        cacheNodeIds=True)  # a row's place in each tree is kept from level to level
    return Pipeline(stages=[forest]).fit(data)


def class1_probability(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``probability_1``, the model's probability of class 1."""
    scored = model.transform(rows.withColumn("features_vec", array_to_vector("features")))
    return scored.withColumn("probability_1", vector_to_array("probability")[1]).drop(
        "features_vec", "rawPrediction", "probability", "prediction")
