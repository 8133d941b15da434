"""Watch the topic for message types that the log archive does not hold.

Every batch stores, per novel type, how many of its messages came and when the first was made. Types that no batch before
has met are announced in a table of their own, so a job that raises alerts reads only new rows there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmotifs.functions.templates import outline, with_template
from logmotifs.sources.tables import MESSAGE_KEY
from logmotifs.storage import broadcast_if_small, cut_lineage, path_exists
from logmotifs.streaming.state import BatchStore, Progress, decode_batch, free_unused, new_messages, remember_keys

NOVEL = "template string, messages bigint, first_seen timestamp, example string"


class NoveltyWatch:
    """foreachBatch logic of the watch; ``archive`` holds archived lines as ``line``."""

    def __init__(self, spark: SparkSession, root: str, archive: DataFrame):
        self.spark = spark
        self.store = BatchStore(spark, root)
        self.progress = Progress(self.store)
        known = self.store.path("known")
        if not path_exists(spark, f"{known}/_SUCCESS"):  # types are read from the archive once, when the watch is set up
            outlines = archive.select(outline(F.col("line")).alias("line")).distinct()
            with_template(outlines, "line").select("template").distinct().write.mode("overwrite").parquet(known)
        self.known = broadcast_if_small(spark.read.parquet(known))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        state = self.progress.load(batch_id)
        free_unused(self.store, state)
        # Reused within this batch only; a lost block is recomputed from the batch's own input.
        logs = decode_batch(new_messages(batch, self.store, state)).select(
            *MESSAGE_KEY, "event_time", F.when(F.col("ok"), F.col("log")).alias("log"))
        logs = logs.withColumn("outline", outline(F.col("log"))).persist()
        outlines = logs.select("outline", F.col("outline").alias("text")).distinct()
        unknown = with_template(outlines, "text").drop("text").join(self.known, "template", "left_anti")
        novel = logs.join(broadcast_if_small(cut_lineage(unknown)), "outline")
        self.store.write(novel.groupBy("template").agg(
            F.count(F.lit(1)).alias("messages"), F.min("event_time").alias("first_seen"), F.min("log").alias("example")), "novel", batch_id)
        self._announce(self.spark.read.parquet(self.store.path("novel", batch_id)), batch_id)
        remember_keys(logs, self.store, batch_id, state)
        self.progress.save(batch_id, state)
        logs.unpersist()

    def _announce(self, novel: DataFrame, batch_id: int) -> None:
        """Store the types that this batch is the first to bring. Batches without any leave no folder to read later."""
        earlier = self.store.read("announced")
        if earlier is not None:
            novel = novel.join(earlier.where(F.col("batch_id") < batch_id).select("template"), "template", "left_anti")
        if not novel.isEmpty():
            self.store.write(novel, "announced", batch_id)

    def announced(self) -> DataFrame:
        """Each novel type once, as it was in the batch that first brought it, with that ``batch_id``."""
        rows = self.store.read("announced")
        return self.spark.createDataFrame([], f"{NOVEL}, batch_id int") if rows is None else rows

    def totals(self) -> DataFrame:
        """Every novel type with all its messages so far."""
        rows = self.store.read("novel")
        rows = self.spark.createDataFrame([], NOVEL) if rows is None else rows
        return rows.groupBy("template").agg(
            F.sum("messages").alias("messages"), F.min("first_seen").alias("first_seen"), F.min("example").alias("example"))


def start_watch(spark: SparkSession, records: DataFrame, root: str, archive: DataFrame, available_now: bool = True,
                processing_time: str | None = None):
    """Start the watch over a topic stream; progress and outputs are kept under ``root``."""
    watch = NoveltyWatch(spark, root, archive)
    writer = records.writeStream.foreachBatch(watch.process).option("checkpointLocation", f"{root}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return watch, writer.start()
