"""Reading the stored tables: landed payments, dimensions, logs and samples.

Every table is a Parquet dataset named ``<root>/<name>.parquet``. Readers
select only the columns a job needs so the scan prunes the rest, and filters
on stored columns are pushed into the scan by Catalyst.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.sources.schemas import MERCHANT_SCHEMA

PAYMENT_TABLES = [
    "landed_payments",
    "payment_messages",
    "dead_letters",
    "merchants",
    "fraud_labels",
    "predictions",
    "feature_cache",
    "topic_offsets",
    "consumer_commits",
]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               columns: Iterable[str] | None = None) -> DataFrame:
    """Scan one stored table, optionally pruned to ``columns``."""
    df = spark.read.parquet(table_path(root, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def read_folders(spark: SparkSession, root: str, schema: T.StructType, folders: str) -> DataFrame:
    """The partitions of ``root`` that the pattern ``folders`` names, without listing others; no rows if there are none."""
    try:
        return spark.read.schema(schema).option("basePath", root).parquet(folders).select(*schema.names)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_once(df: DataFrame, path: str) -> DataFrame:
    """``df`` stored in the new folder ``path`` and read back, for frames that are read many times."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def load_merchant_dimension(merchants: DataFrame) -> DataFrame:
    """Validate the merchant dimension and return its four columns unchanged.

    Raises ``ValueError`` when ``merchant_id`` is NULL or repeated, since the
    enrichment join would otherwise drop or multiply payments. The check is one
    small aggregate over the dimension.
    """
    dim = merchants.select(*[F.col(f.name).cast(f.dataType) for f in MERCHANT_SCHEMA.fields])
    stats = dim.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("merchant_id").isNull()).alias("null_ids"),
        F.count_distinct("merchant_id").alias("distinct_ids"),
    ).first()
    if stats["null_ids"]:
        raise ValueError(f"merchant dimension has {stats['null_ids']} NULL merchant_id")
    if stats["distinct_ids"] != stats["rows"]:
        raise ValueError(
            f"merchant dimension repeats merchant_id: {stats['rows']} rows, "
            f"{stats['distinct_ids']} distinct ids")
    return dim


def load_merchants_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load the merchant dimension from a CSV file with a header row."""
    raw = spark.read.csv(path, header=True, schema=MERCHANT_SCHEMA)
    return load_merchant_dimension(raw)
