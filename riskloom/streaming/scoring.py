"""Scoring payments as they arrive, logging each transaction's first prediction once."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from riskloom.ml.scoring import payment_users, score_transactions
from riskloom.sources.schemas import LANDED_SCHEMA
from riskloom.sources.store import StoredTable
from riskloom.streaming.ingest import StreamPaths, trigger_options
from riskloom.streaming.reorder import EARLIEST, ReorderBuffer


HELD_SCHEMA = T.StructType([f for f in LANDED_SCHEMA.fields if f.name in ("transaction_id", "user_id", "loaded_at")])


@dataclass
class StreamScorer:
    """Scores payments against the feature snapshot and logs each transaction's first one by load time.

    Arrivals are held until load time has passed them by ``delay`` seconds, so that a
    payment overtaken by a replay of itself still counts as the first.
    """

    cache: DataFrame
    model: PipelineModel
    version: str
    as_of: object
    log: StoredTable
    paths: StreamPaths
    delay: int = 3600

    def _buffer(self) -> ReorderBuffer:
        return ReorderBuffer(self.cache.sparkSession, self.paths.sink("held_payments"), HELD_SCHEMA, "loaded_at", self.delay)

    def _score(self, arrivals: DataFrame, batch_id: int) -> None:
        """Log the first arrival of every id that the log lacks; repeating this changes nothing."""
        first = payment_users(arrivals)
        if self.log.exists():
            first = first.join(self.log.read().select("transaction_id"), "transaction_id", "left_anti")
        scored = score_transactions(first, self.cache, self.model, self.version, self.as_of)
        self.log.append(scored.withColumn("logged_batch", F.lit(batch_id)))

    def start(self, payments: DataFrame, available_now: bool = False) -> StreamingQuery:
        def score_batch(batch: DataFrame, batch_id: int) -> None:
            buffer, batch = self._buffer(), batch.persist()  # one trigger's payments
            before, now, first = buffer.add(batch, batch_id)
            batch.unpersist()
            if now > EARLIEST:
                new = (F.unix_micros("loaded_at") > before) | (F.col("batch_id") == batch_id)
                self._score(buffer.between(min(before, first), now, batch_id).where(new), batch_id)

        return (payments.select(*HELD_SCHEMA.names).writeStream
                .option("checkpointLocation", self.paths.checkpoint("scoring"))
                .foreachBatch(score_batch).trigger(**trigger_options(available_now)).start())

    def finish(self) -> None:
        """Score what is still held, for a stream that has ended."""
        buffer = self._buffer()
        last = buffer.last_batch()
        self._score(buffer.between(buffer.horizon(last), 2**62, last), last)
