"""Stored tables that merge by key: Parquet in hash buckets of the key.

A merge reads and rewrites only the buckets that its rows fall in, by Spark's
dynamic partition overwrite: new files are complete before they replace the old
ones, so a failed merge leaves the table as it was. An append only adds files.
A table has one writer at a time. The last step of a merge moves finished
files bucket by bucket; should the driver stop just then, refresh the table anew from
its source. Tables that cannot be made again, such as logs, are only appended to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.operators.marts import align_columns, upsert_rows
from riskloom.session import run_dir
from riskloom.sources.tables import write_once

# The partition column ends in the number of buckets, so that any later writer places rows alike.
BUCKET = "bucket_of_"
DEFAULT_BUCKETS = 16


class StoredTable:
    """A table under ``path``, in buckets of its first key column.

    ``buckets`` counts for new tables; give one for about every 250 MB that the table will hold.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str] | str, schema: T.StructType | None = None,
                 buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = [key] if isinstance(key, str) else list(key)
        self.schema = schema
        self.buckets = buckets

    def _stored(self) -> DataFrame | None:
        """The stored rows with their bucket, or None before the first write."""
        try:
            return self.spark.read.parquet(self.path)
        except AnalysisException:
            return None

    def exists(self) -> bool:
        return self._stored() is not None

    def read(self) -> DataFrame:
        """All rows; an empty frame of ``schema`` before the first write."""
        stored = self._stored()
        if stored is not None:
            return stored.drop(_bucket_column(stored))
        if self.schema is None:
            raise FileNotFoundError(f"no table at {self.path}")
        return self.spark.createDataFrame([], self.schema)

    def read_beside(self, rows: DataFrame) -> DataFrame:
        """The stored rows that share a bucket with ``rows``; no other bucket is opened."""
        return self._beside(self._stored(), rows).drop(_bucket_column(self._stored()))

    def _beside(self, stored: DataFrame, rows: DataFrame) -> DataFrame:
        column = _bucket_column(stored)
        touched = [r[0] for r in rows.select(self._bucket(column)).distinct().collect()]
        return stored.where(F.col(column).isin(touched))

    def _bucket(self, column: str) -> Column:
        return F.pmod(F.xxhash64(self.key[0]), F.lit(int(column.removeprefix(BUCKET)))).cast("int").alias(column)

    def _write(self, rows: DataFrame, column: str, mode: str) -> None:
        (rows.select("*", self._bucket(column)).hint("rebalance", column).write.mode(mode)
         .option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(self.path))

    def create(self, rows: DataFrame) -> DataFrame:
        """Store ``rows`` as a new table."""
        column = f"{BUCKET}{self.buckets}"
        self._write_columns(rows.schema, column)
        self._write(rows, column, "append")
        return self.read()

    def _write_columns(self, schema: T.StructType, column: str) -> None:
        """A file without rows, from which readers learn the columns."""
        self.spark.createDataFrame([], schema).coalesce(1).write.mode("overwrite").parquet(f"{self.path}/{column}=-1")

    def upsert(self, delta: DataFrame) -> DataFrame:
        """Replace the rows whose key is in ``delta`` and keep the rest.

        If ``delta`` has other columns than the table, all stored rows follow it: new columns are NULL,
        dropped ones go.
        """
        stored = self._stored()
        if stored is None:
            return self.create(delta)
        delta = write_once(delta, run_dir(self.spark, "merges"))  # a merge reads its rows three times
        column = _bucket_column(stored)
        if _types(stored.drop(column)) == _types(delta):
            kept = self._beside(stored, delta).drop(column)
        else:
            kept = align_columns(stored, delta.schema)
        self._write(upsert_rows(kept, delta, self.key), column, "overwrite")
        self._write_columns(delta.schema, column)
        return self.read()

    def append(self, delta: DataFrame) -> DataFrame:
        """Add ``delta`` to the stored rows, which stay untouched."""
        stored = self._stored()
        if stored is None:
            return self.create(delta)
        self._write(delta, _bucket_column(stored), "append")
        return self.read()


def _bucket_column(stored: DataFrame) -> str:
    return next(c for c in stored.columns if c.startswith(BUCKET))


def _types(df: DataFrame) -> set[tuple[str, str]]:
    return set(df.dtypes)


class MartStore:
    """The stored tables of one deployment, each under ``<root>/<name>``."""

    KEYS = {
        "fraud_features": "user_id", "user_risk_profiles": "user_id", "feature_snapshot": "cache_key",
        "hourly_metrics": "hour_bucket", "hourly_refreshes": "id", "hourly_partials": ("hour_bucket", "user_id", "merchant_id"),
        "prediction_rate": ("window_start", "risk_tier", "feature_source"), "dlq_alerts": "window_start",
        "prediction_log": "transaction_id", "first_predictions": "transaction_id", "latest_labels": "transaction_id",
        "model_performance": ("prediction_date", "model_version"),
    }

    def __init__(self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets

    def table(self, name: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.root}/{name}", self.KEYS[name], buckets=self.buckets)
