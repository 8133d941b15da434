"""Streaming tail: per-pattern deltas of newly stored hits each micro-batch, and running totals from them.

Each batch's deltas (summed occurrence and largest id per pattern) go to their own
batch folder; totals are the deltas added up, so they are exact whatever the
batch sizes, and a replayed batch replaces its own deltas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmotifs.streaming.state import BatchStore


def hit_deltas(hits: DataFrame) -> DataFrame:
    return hits.groupBy("pattern").agg(F.sum("occurrence").cast("bigint").alias("occurrences"),
                                       F.max("id").alias("max_id"))


class StreamingTail:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = BatchStore(spark, root)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.store.write(hit_deltas(batch), "deltas", batch_id)

    def deltas(self) -> DataFrame | None:
        return self.store.read("deltas")

    def totals(self) -> DataFrame:
        d = self.deltas()
        if d is None:
            return self.spark.createDataFrame([], "pattern string, occurrences bigint, max_id bigint")
        return d.groupBy("pattern").agg(F.sum("occurrences").cast("bigint").alias("occurrences"),
                                        F.max("max_id").alias("max_id"))


def start_tail(spark: SparkSession, hits: DataFrame, root: str, available_now: bool = True,
               processing_time: str | None = None):
    tail = StreamingTail(spark, root)
    writer = hits.writeStream.foreachBatch(tail.process).option("checkpointLocation", f"{root}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return tail, writer.start()
