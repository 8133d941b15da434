"""Time expressions: epoch-aligned buckets and epoch-second conversion, in exact integer arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bucket_start(ts: Column, micros: int) -> Column:
    """Start of the epoch-aligned, half-open bucket of ``micros`` microseconds holding ``ts``."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(micros).cast("bigint")))


def bucket_end(ts: Column, micros: int) -> Column:
    """End (exclusive) of the epoch-aligned bucket holding ``ts``."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(micros).cast("bigint")) + F.lit(micros).cast("bigint"))


def seconds(n: float) -> int:
    """Seconds as microseconds."""
    return int(round(n * 1_000_000))


# Epoch seconds whose millisecond value still fits a Spark timestamp (about +-290,000 years).
_MAX_EPOCH_SECONDS = 9_000_000_000_000


def epoch_seconds_to_millis_timestamp(epoch: Column) -> Column:
    """Epoch seconds (a DECIMAL or DOUBLE) to a timestamp truncated toward zero to whole milliseconds.

    1704067200.9996 becomes 2024-01-01 00:00:00.999, never rounded up.  Values outside
    the timestamp range give null instead of failing the job.
    """
    in_range = F.abs(epoch) < F.lit(_MAX_EPOCH_SECONDS)
    millis = (epoch * F.lit(1000)).cast("bigint")
    return F.when(in_range, F.timestamp_millis(millis))
