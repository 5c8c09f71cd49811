"""A buffer that gives a stream's rows back in the order of a time column."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.time import utc_date
from riskloom.sources.tables import read_folders
from riskloom.streaming.ingest import ERA_BATCHES, write_batch

MICROS = 1_000_000
EARLIEST = -(2**62)


@dataclass
class ReorderBuffer:
    """Rows held below ``path`` until time has passed them by ``delay`` seconds.

    Time is that of ``time_col``, as far as it has come in the stream. The rows of a micro-batch are stored
    by day, in place of an earlier attempt, so a replayed batch changes nothing. Later
    batches open only the days that they need, however long the stream runs.
    """

    spark: SparkSession
    path: str
    schema: T.StructType
    time_col: str
    delay: int

    def horizon(self, batch_id: int) -> int:
        """The time, in microseconds, up to which rows were released by the end of ``batch_id``."""
        folder = f"{self.path}_progress/era={batch_id // ERA_BATCHES}/batch_id={batch_id}"
        seen = read_folders(self.spark, f"{self.path}_progress", T.StructType([T.StructField("seen", T.LongType())]), folder).first()
        return EARLIEST if seen is None else seen[0] - self.delay * MICROS

    def add(self, rows: DataFrame, batch_id: int) -> tuple[int, int, int]:
        """Hold ``rows``; return the horizons before and after this batch and the earliest time in it."""
        (rows.select(*self.schema.names, utc_date(F.col(self.time_col)).alias("day"), F.lit(batch_id).alias("batch_id"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id").parquet(self.path))
        before = self.horizon(batch_id - 1)
        first, last = rows.agg(F.min(F.unix_micros(self.time_col)), F.max(F.unix_micros(self.time_col))).first()
        seen = max(before + self.delay * MICROS, EARLIEST if last is None else last)
        write_batch(self.spark.createDataFrame([(seen,)], "seen long").coalesce(1), batch_id, f"{self.path}_progress")
        return before, seen - self.delay * MICROS, before if first is None else first

    def last_batch(self) -> int:
        """The number of the latest batch, -1 before the first."""
        progress = read_folders(self.spark, f"{self.path}_progress", T.StructType([T.StructField("batch_id", T.LongType())]), f"{self.path}_progress/era=*")
        last = progress.agg(F.max("batch_id")).first()[0]
        return -1 if last is None else last

    def between(self, low: int, high: int, upto_batch: int) -> DataFrame:
        """Held rows with a time from ``low`` to ``high`` that came in a batch up to ``upto_batch``, with their ``batch_id``."""
        schema = T.StructType([*self.schema.fields, T.StructField("day", T.DateType()), T.StructField("batch_id", T.LongType())])
        day = lambda micros: utc_date(F.timestamp_micros(F.lit(micros)))
        open_start = low < 0  # before 1970 there are no broker or load times
        days = None if open_start or high > 2**61 else [str(r[0]) for r in self.spark.range(1).select(F.explode(F.sequence(day(low), day(high)))).collect()]
        folder = f"{self.path}/day=*" if days is None else f"{self.path}/day={{{','.join(days)}}}"
        at = F.unix_micros(self.time_col)
        return (read_folders(self.spark, self.path, schema, folder)
                .where((at >= low) & (at <= high) & (F.col("batch_id") <= upto_batch)).drop("day"))
