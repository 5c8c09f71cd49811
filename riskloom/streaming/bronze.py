"""The bronze table in two tiers: recent micro-batches, and settled days in large files.

The ingest leaves a folder per micro-batch, which makes replays safe but files
small. ``settle_bronze`` writes what has come since its last run once more, by event date
and in large files, and then notes how far it got. From that moment readers take
older batches from the settled tier and later ones from the recent tier, so that they see
every row once, before, during and after. No stored file is changed or removed.
"""

from __future__ import annotations

import sys

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.time import as_date
from riskloom.sources.schemas import CHANNEL_FIELD, LANDED_SCHEMA
from riskloom.sources.tables import read_folders
from riskloom.streaming.ingest import BRONZE_COLUMNS, ERA_BATCHES, StreamPaths

# A stored schema: readers open no file to learn the columns, and older files read new ones as NULL.
_FIELDS = {f.name: f for f in [*LANDED_SCHEMA.fields, T.StructField(*CHANNEL_FIELD), T.StructField("event_date", T.DateType())]}
BRONZE_SCHEMA = T.StructType([_FIELDS[c] for c in BRONZE_COLUMNS] + [T.StructField("batch_id", T.LongType())])
MARK_SCHEMA = "settled long"
REPORT_SCHEMA = "event_date date, rows long, files_before long, files_after long"
FILE_BYTES = 128 * 2**20


def settled_marks(spark: SparkSession, paths: StreamPaths) -> list[int]:
    """The last batch of each finished settling, ascending."""
    try:
        marks = spark.read.schema(MARK_SCHEMA).parquet(paths.sink("bronze_marks"))
    except AnalysisException:
        return []
    return sorted({r[0] for r in marks.collect()})  # one row per settling


def _eras(spark: SparkSession, root: str) -> list[int]:
    """The numbers of the ``era`` folders below ``root``: one for every thousand batches."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/era=*")
    folders = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).globStatus(path)
    return [int(f.getPath().getName().removeprefix("era=")) for f in folders or []]


def _recent(spark: SparkSession, paths: StreamPaths, after: int) -> DataFrame:
    """Batches later than ``after``, and those below zero, which hold recovered dead letters."""
    root = paths.sink("bronze")
    folders = [f"{root}/era={e}" for e in _eras(spark, root) if e < 0 or e >= (after + 1) // ERA_BATCHES]
    rows = spark.read.schema(BRONZE_SCHEMA).option("basePath", root).parquet(*folders) if folders else spark.createDataFrame([], BRONZE_SCHEMA)
    return rows.where((F.col("batch_id") > after) | (F.col("batch_id") < 0))


def last_replay(spark: SparkSession, paths: StreamPaths) -> int:
    """The number of the latest batch of recovered dead letters, 0 if there is none. The stream's batches are not read."""
    if min(_eras(spark, paths.sink("bronze")), default=0) >= 0:
        return 0
    return _recent(spark, paths, sys.maxsize).agg(F.min("batch_id")).first()[0] or 0


def _within(dates: tuple | None) -> Column:
    return F.lit(True) if dates is None else F.col("event_date").between(*[F.lit(as_date(d)) for d in dates])


def read_bronze(spark: SparkSession, paths: StreamPaths, dates: tuple | None = None) -> DataFrame:
    """All bronze rows, or those of the event dates from ``dates[0]`` to ``dates[1]``, with their ``batch_id``.

    Of the settled tier only the folders of these dates are listed.
    """
    marks = settled_marks(spark, paths)
    recent = _recent(spark, paths, marks[-1] if marks else -1).select(*BRONZE_SCHEMA.names)
    if marks:
        root, schema = paths.sink("bronze_settled"), T.StructType([*BRONZE_SCHEMA.fields, T.StructField("settled", T.LongType())])
        days = spark.range(1).select(F.explode(F.sequence(*[F.lit(as_date(d)) for d in dates]))).collect() if dates else []
        folder = f"event_date={{{','.join(str(d[0]) for d in days)}}}" if dates else "event_date=*"
        settled = read_folders(spark, root, schema, f"{root}/{folder}").where(F.col("settled").isin(marks))
        recent = recent.union(settled.select(*BRONZE_SCHEMA.names))
    return recent.where(_within(dates))


def settle_bronze(spark: SparkSession, paths: StreamPaths, file_bytes: int = FILE_BYTES, whole: bool = False) -> DataFrame:
    """Write the batches since the last settling by event date, in files of about ``file_bytes``.

    The latest batch waits for the next run, as the stream may still replay it; with ``whole``, for a
    stream that has stopped after a finished batch, it is included. A run that stops halfway leaves nothing that readers use,
    and can be repeated. Returns ``event_date``, ``rows``, ``files_before`` and ``files_after`` of what was settled.
    """
    before = max(settled_marks(spark, paths), default=-1)
    recent = _recent(spark, paths, before).where("batch_id >= 0")
    newest = recent.agg(F.max("batch_id")).first()[0]
    last = before if newest is None else newest if whole else newest - 1
    if last == before:
        return spark.createDataFrame([], REPORT_SCHEMA)
    recent = recent.where(F.col("batch_id") <= last)
    files = (recent.select("event_date", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes"))
             .groupBy("event_date", "file").agg(F.first("bytes").alias("bytes"), F.count(F.lit(1)).alias("rows"))
             .groupBy("event_date").agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files_before"),
                                        F.least(F.count(F.lit(1)), F.ceil(F.sum("bytes") / file_bytes)).cast("int").alias("parts")))
    # One row per event date.
    days = spark.createDataFrame(files.collect(), files.schema)
    part = F.pmod(F.xxhash64("transaction_id", "kafka_ts"), F.col("parts"))
    dated = recent.join(F.broadcast(days.select(F.col("event_date").alias("_day"), "parts")), F.col("event_date").eqNullSafe(F.col("_day")))
    target = paths.sink("bronze_settled")
    (dated.withColumn("part", part).withColumn("settled", F.lit(last)).repartition("event_date", "part")
     .select(*BRONZE_SCHEMA.names, "settled").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("event_date", "settled").parquet(target))
    spark.createDataFrame([(last,)], MARK_SCHEMA).coalesce(1).write.mode("append").parquet(paths.sink("bronze_marks"))
    written = (spark.read.parquet(target).where(F.col("settled") == last)
               .select("event_date", F.col("_metadata.file_path").alias("file")).distinct()
               .groupBy(F.col("event_date").alias("_day")).agg(F.count(F.lit(1)).alias("files_after")))
    return days.join(written, F.col("event_date").eqNullSafe(F.col("_day"))).select("event_date", "rows", "files_before", "files_after")
