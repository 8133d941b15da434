"""The streaming miner: each 60 s window's best phrases, appended to the ranked-pattern table once the window closes.

Per micro-batch:

1. keep the first arrival of each new message (re-read copies are dropped);
2. decode; unusable messages go to the quarantine table;
3. flag late messages exactly (window end at or before the greatest earlier record
   time minus the delay), independent of batch boundaries;
4. hold the kept messages of the batch, with the range of windows they cover;
5. windows that the new greatest record time has closed are finalised: their
   messages from all batches are mined once with the runs-of-frequent-tokens plan,
   scored and ranked, and the top rows are appended to the ranked table.

Holding messages rather than per-batch phrase counts keeps each batch's work to a
write, bounds what is held to the open windows' messages, and mines every message
exactly once, with rare phrases never built.  Messages of closed windows are deleted.

All outputs live in per-batch folders under the job folder, so a replayed batch
replaces its own rows, and a restart resumes from the checkpointed offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmotifs.operators import mining
from logmotifs.operators.decode import rejects
from logmotifs.params import DEFAULTS, Params
from logmotifs.sources.pattern_tables import RANKED_BATCH_SIZE, RANKED_TABLE, Database
from logmotifs.sources.tables import MESSAGE_KEY
from logmotifs.streaming.state import (BatchStore, Progress, advance_clocks, decode_batch, free_unused, held_rows, hold,
                                       new_messages, release, remember_keys, with_lateness)


RANKED = "time timestamp, pattern string, occurrence bigint, score double, rank int"


class StreamingMiner:
    """foreachBatch logic of the miner; ``root`` is the job folder on shared storage."""

    def __init__(self, spark: SparkSession, root: str, params: Params = DEFAULTS, database: Database | None = None):
        self.spark = spark
        self.params = params
        self.store = BatchStore(spark, root, database, {"ranked": (RANKED_TABLE, RANKED_BATCH_SIZE)})
        self.progress = Progress(self.store)

    @property
    def delay_s(self) -> int:
        return self.params.mine_delay_s

    def process(self, batch: DataFrame, batch_id: int) -> None:
        p = self.params
        state = self.progress.load(batch_id)
        free_unused(self.store, state)
        closed = state.closed_until(self.delay_s, p.idle_s)
        # Reused within this batch only; a lost block is recomputed from the batch's own input.
        msgs = new_messages(batch, self.store, state).persist()
        flagged = with_lateness(decode_batch(msgs), state, p.mine_window_s, self.delay_s, p.idle_s).persist()
        self.store.write(rejects(flagged), "rejects", batch_id)
        kept = (flagged.where(~F.col("late") & F.col("log").isNotNull())
                .select(*MESSAGE_KEY, "window_end", "log", F.unix_micros("window_end").alias("w")))
        hold(self.store, kept, "kept", batch_id, state)
        self.store.write(flagged.where("late").select("topic", "partition", "offset", "event_time",
                                                      "window_end", "watermark"), "late", batch_id)
        advance_clocks(state, flagged)
        state.closed = upto = state.closed_until(self.delay_s, p.idle_s)
        lines = None if upto is None else held_rows(self.store, "kept", state, closed, upto)
        if lines is not None:
            self.store.write_whole(self._rank(lines), "ranked", batch_id)
        release(state, "kept", upto)
        remember_keys(msgs, self.store, batch_id, state)
        self.progress.save(batch_id, state)
        flagged.unpersist()
        msgs.unpersist()

    def _rank(self, lines: DataFrame) -> DataFrame:
        """Top phrases of closed windows from their messages (keys are unique across batches)."""
        p = self.params
        frequent = mining.frequent_patterns_by_runs(lines, MESSAGE_KEY, p.min_occurrence, p.max_tokens)
        return mining.top_patterns(mining.scored_patterns(frequent), p.top_k)

    def finish(self) -> None:
        """End of input: rank every window still open, as if the stream had moved far ahead.

        These rows are kept apart and count only as long as no later batch exists.  If the
        job goes on, the windows are ranked again with all their messages once they close.
        """
        last, state = self.progress.latest()
        if last is not None:
            lines = held_rows(self.store, "kept", state, state.closed_until(self.delay_s, self.params.idle_s), 2**62)
            if lines is not None:
                self.store.write(self._rank(lines), "ranked_open", last)

    def ranked(self) -> DataFrame:
        """The ranked-pattern table, with the windows left open by ``finish`` if nothing came after it."""
        return self.store.read_with_open("ranked", self.progress, RANKED, self.store.read_whole("ranked", RANKED))

    def newest_ranked(self, rows: int) -> DataFrame:
        """At least the newest ``rows`` stored rows, if there are as many; other jobs may ask while the miner runs.

        Windows are stored in the order in which they end, so only the newest batches are read.
        """
        return self.store.read_whole("ranked", RANKED, rows)

    def late_rows(self) -> DataFrame | None:
        return self.store.read("late")


def start_miner(spark: SparkSession, records: DataFrame, root: str, params: Params = DEFAULTS,
                available_now: bool = True, processing_time: str | None = None, database: Database | None = None):
    """Start the miner over a topic stream; progress and outputs are kept under ``root``.

    The rankings of closed windows also go to the database if there is one.
    """
    miner = StreamingMiner(spark, root, params, database)
    writer = records.writeStream.foreachBatch(miner.process).option("checkpointLocation", f"{root}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return miner, writer.queryName(f"miner-{abs(hash(root)) % 10**8}").start()
