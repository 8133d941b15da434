"""Turn topic records into messages: one row per (topic, partition, offset), decoded and flagged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmotifs.functions.envelope import fields_of, is_object, is_ordinary, ordinary_fields, parse
from logmotifs.sources.tables import ARRIVAL_ORDER, MESSAGE_KEY


MESSAGE_COLUMNS = [*MESSAGE_KEY, "timestamp", "value"]


def distinct_messages(records: DataFrame) -> DataFrame:
    """Drop re-read copies: rows sharing (topic, partition, offset) are the same message.

    Copies are whole-row repeats, so a distinct over the columns the jobs read keeps
    exactly one row per message key.  That runs as a hash aggregate (keys only, no
    buffer) with map-side dedupe, where a keyed first() over the binary value would
    need a sort on both sides of the shuffle.  A retried send under a new offset is
    a different message and stays.
    """
    return records.select(*MESSAGE_COLUMNS).distinct()


def first_arrivals(records: DataFrame) -> DataFrame:
    """Like ``distinct_messages`` but keeps the earliest-arriving copy (needs arrival columns)."""
    others = [c for c in records.columns if c not in MESSAGE_KEY]
    order = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
    first = F.min_by(F.struct(*[F.col(c) for c in others]), order).alias("_first")
    return records.groupBy(*MESSAGE_KEY).agg(first).select(*MESSAGE_KEY, "_first.*")


def with_fields(messages: DataFrame) -> DataFrame:
    """Add ``log``, ``time`` and ``reason``, read from the envelope in ``value``.

    The JSON is parsed once per message into a VARIANT column; only messages in an unusual form are inspected further.
    The fields come out of a one-row generator: filters on them (usable only, log present) stay above it, so Spark never
    pushes a copy of the work below the dedupe or does it twice.
    """
    value, parsed, ordinary = F.col("value"), F.col("_json"), F.col("_ordinary")
    read = messages.select("*", parse(value).alias("_json"))
    read = read.select("*", is_ordinary(value, parsed).alias("_ordinary"))
    read = read.select("*", F.when(~ordinary, is_object(value, parsed)).alias("_is_object"))
    fields = F.when(ordinary, ordinary_fields(value, parsed)).otherwise(fields_of(value, parsed, F.col("_is_object")))
    return read.select(*messages.columns, F.inline(F.array(fields)))


def decode(messages: DataFrame, keep_value: bool = False) -> DataFrame:
    """Decode envelopes into event_time (record time), time (payload time), log, ok and reason.

    ok is true when both log and time are present; an empty log is usable.
    """
    extra = [c for c in messages.columns if c.startswith("_")]
    decoded = with_fields(messages.select(*MESSAGE_COLUMNS, *extra))
    cols = [
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("event_time"),
        "time",
        "log",
        F.col("reason").isNull().alias("ok"),
        "reason",
    ]
    if keep_value:
        cols.append("value")
    return decoded.select(*cols, *extra)


def decoded_messages(records: DataFrame, keep_value: bool = False) -> DataFrame:
    """Distinct messages, decoded."""
    return decode(distinct_messages(records), keep_value=keep_value)


def usable(decoded: DataFrame) -> DataFrame:
    """Messages that can be matched: both log and payload time present."""
    return decoded.where(F.col("ok"))


def rejects(decoded: DataFrame) -> DataFrame:
    """The quarantine: messages that cannot be used, with the first reason that applies and the raw bytes."""
    return decoded.where(~F.col("ok")).select(*MESSAGE_KEY, "reason", "value")
