"""The streaming matcher: hits of each new message against the current dictionary, plus the per-second rollup.

Per micro-batch:

1. keep the first arrival of each new message and decode it; unusable messages go
   to the quarantine table and are not matched;
2. reload the dictionary from the ranked-pattern table (the newest 2 * top_k rows),
   so patterns the miner appends are picked up by the next batch; a table that does
   not exist yet is an empty dictionary;
3. match by literal substring against the broadcast dictionary (at most 2 * top_k
   patterns by construction);
4. give the hits ids that are unique and never decrease in commit order (the ids
   issued so far plus a dense index within the batch) and store them;
5. feed the same hits to the rollup: hits whose one-second window ended at or before
   the greatest earlier record time minus the delay are dropped, the rest are
   counted per pattern and second, and closed seconds are appended to the rollup
   table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logmotifs.functions.time import bucket_start, seconds
from logmotifs.operators import dictionary as dic
from logmotifs.operators.decode import rejects
from logmotifs.operators.matching import match_bounded
from logmotifs.params import DEFAULTS, Params
from logmotifs.sources.database import newest_ranked
from logmotifs.sources.pattern_tables import (HIT_BATCH_SIZE, HIT_TABLE, RANKED_TABLE, ROLLUP_BATCH_SIZE, ROLLUP_TABLE, Database,
                                              read_ranked_if_any)
from logmotifs.storage import cut_lineage
from logmotifs.streaming.state import (BatchStore, Progress, advance_clocks, decode_batch, free_unused, held_rows, hold,
                                       new_messages, release, remember_keys, with_lateness)

ROLLUP_COLUMNS = ["window_start", "time", "pattern", "occurrence"]


def assign_ids(df: DataFrame, base: int) -> DataFrame:
    """Add ``id`` = base + a dense index over the rows, numbered partition by partition.

    ``df`` must be materialised (its partitions fixed) so that recomputing a lost
    task numbers the same rows again.  Only one count per partition is gathered.
    """
    local = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    keyed = df.withColumn("_pid", F.spark_partition_id()).withColumn("_local", local)
    counts = keyed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    return (keyed.join(F.broadcast(offsets), "_pid")
            .withColumn("id", F.lit(base) + F.col("_start") + F.col("_local"))
            .drop("_pid", "_local", "_start"))


class StreamingMatcher:
    """foreachBatch logic of the matcher; ``ranked_path`` is the ranked-pattern table it reloads."""

    def __init__(self, spark: SparkSession, root: str, ranked_path: str, params: Params = DEFAULTS,
                 ranked_reader=None, database: Database | None = None):
        self.spark = spark
        self.params = params
        self.ranked_path = ranked_path
        self.ranked_reader = ranked_reader or (lambda: read_ranked_if_any(spark, ranked_path))
        exports = {"hits": (HIT_TABLE, HIT_BATCH_SIZE), "rollup": (ROLLUP_TABLE, ROLLUP_BATCH_SIZE)}
        self.store = BatchStore(spark, root, database, exports)
        self.progress = Progress(self.store)

    def dictionary(self) -> DataFrame:
        return dic.active_dictionary(self.ranked_reader(), self.params.dictionary_rows)

    @property
    def window_s(self) -> float:
        return self.params.rollup_window_ms / 1000

    def process(self, batch: DataFrame, batch_id: int) -> None:
        p = self.params
        state = self.progress.load(batch_id)
        free_unused(self.store, state)
        closed = state.closed_until(p.match_delay_s, p.idle_s)
        # Reused within this batch only; a lost block is recomputed from the batch's own input.
        msgs = new_messages(batch, self.store, state).persist()
        flagged = with_lateness(decode_batch(msgs), state, self.window_s, p.match_delay_s, p.idle_s).persist()
        self.store.write(rejects(flagged), "rejects", batch_id)

        usable = flagged.where("ok").select("event_time", "time", "log", "late")
        hits = cut_lineage(match_bounded(usable, self.dictionary()).select("event_time", "time", "pattern", "late"))
        stored = assign_ids(hits, state.next_id).select("id", "time", "pattern", F.lit(1).cast("bigint").alias("occurrence"))
        self.store.write(stored, "hits", batch_id)
        state.next_id += hits.count()

        us = seconds(self.window_s)
        partial = (hits.where(~F.col("late"))
                   .withColumn("window_start", bucket_start(F.col("event_time"), us))
                   .groupBy("window_start", "pattern")
                   .agg(F.min("time").alias("time"), F.count(F.lit(1)).alias("occurrence"))
                   .withColumn("w", F.unix_micros("window_start") + us))
        hold(self.store, partial, "rollup_partials", batch_id, state)
        advance_clocks(state, flagged)
        state.closed = upto = state.closed_until(p.match_delay_s, p.idle_s)
        if upto is not None:
            self._store_rollup(held_rows(self.store, "rollup_partials", state, closed, upto), "rollup", batch_id)
        release(state, "rollup_partials", upto)
        remember_keys(msgs, self.store, batch_id, state)
        self.progress.save(batch_id, state)
        flagged.unpersist()
        msgs.unpersist()

    def _store_rollup(self, partials: DataFrame | None, table: str, batch_id: int) -> None:
        if partials is None:
            return
        rolled = partials.groupBy("window_start", "pattern").agg(
            F.min("time").alias("time"), F.sum("occurrence").cast("bigint").alias("occurrence"))
        self.store.write(rolled.select(*ROLLUP_COLUMNS), table, batch_id)

    def finish(self) -> None:
        """End of input: store every second still open, apart from the others, until a later batch exists."""
        last, state = self.progress.latest()
        if last is not None:
            partials = held_rows(self.store, "rollup_partials", state, state.closed_until(self.params.match_delay_s, self.params.idle_s), 2**62)
            self._store_rollup(partials, "rollup_open", last)

    def hits(self) -> DataFrame:
        """The hit table."""
        schema = "id bigint, time timestamp, pattern string, occurrence bigint"
        hits = self.store.read("hits")
        return self.spark.createDataFrame([], schema) if hits is None else hits.drop("batch_id")

    def rollup(self) -> DataFrame:
        """The rollup table, with the seconds left open by ``finish`` if nothing came after it."""
        return self.store.read_with_open("rollup", self.progress, "window_start timestamp, time timestamp, pattern string, occurrence bigint")


def start_matcher(spark: SparkSession, records: DataFrame, root: str, ranked_path: str, params: Params = DEFAULTS,
                  available_now: bool = True, processing_time: str | None = None, ranked_reader=None,
                  database: Database | None = None):
    """Start the matcher over a topic stream; progress and outputs are kept under ``root``.

    With a database, hits and closed seconds also go there, and each batch takes its dictionary from there unless
    ``ranked_reader`` gives one.
    """
    if database and ranked_reader is None:
        ranked_reader = lambda: newest_ranked(spark, database, RANKED_TABLE, params.dictionary_rows)
    matcher = StreamingMatcher(spark, root, ranked_path, params, ranked_reader, database)
    writer = records.writeStream.foreachBatch(matcher.process).option("checkpointLocation", f"{root}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return matcher, writer.start()
