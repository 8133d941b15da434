"""Batch jobs over the topic's messages: decoding and the quarantine of unusable messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logmotifs.operators import decode as dec
from logmotifs.sources.tables import read_log_records
from logmotifs.storage import cut_lineage, new_folder

# Decoding the envelope in DuckDB, shared by the DuckDB statements of every query over
# the topic: one row per distinct message key; json type names decide the fields.
DECODED_MESSAGES_SQL = """
WITH records AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset",
         "timestamp" AS event_time, value, decode(value) AS s
  FROM log_records
),
parsed AS (
  SELECT *, coalesce(json_valid(s) AND ltrim(s, ' ' || chr(9) || chr(10) || chr(13)) LIKE '{%', false) AS is_object
  FROM records
),
typed AS (
  SELECT *,
    CASE WHEN is_object THEN json_type(s, '$.log') END AS log_type,
    CASE WHEN is_object THEN json_type(s, '$.timestamp') END AS ts_type
  FROM parsed
),
fields AS (
  SELECT topic, "partition", "offset", event_time, value,
    CASE WHEN log_type = 'VARCHAR' THEN json_extract_string(s, '$.log')
         WHEN log_type IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(s, '$.log') AS VARCHAR)
    END AS log,
    CASE WHEN ts_type IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN
      make_timestamp(CAST(trunc(CAST(CAST(json_extract(s, '$.timestamp') AS VARCHAR) AS DECIMAL(38, 18)) * 1000) AS BIGINT) * 1000)
    END AS time,
    is_object
  FROM typed
)
SELECT topic, "partition", "offset", event_time, time, log,
  log IS NOT NULL AND time IS NOT NULL AS ok,
  CASE WHEN NOT is_object THEN 'not_json' WHEN log IS NULL THEN 'no_log' WHEN time IS NULL THEN 'no_timestamp' END AS reason,
  value
FROM fields
"""

DECODE_ENVELOPES_SQL = f"""
SELECT topic, "partition", "offset", event_time, time, log, ok FROM ({DECODED_MESSAGES_SQL})
"""

ENVELOPE_REJECTS_SQL = f"""
SELECT topic, "partition", "offset", reason, value FROM ({DECODED_MESSAGES_SQL}) WHERE NOT ok
"""


def decoded(spark: SparkSession, tables_dir: str, keep_value: bool = False) -> DataFrame:
    return dec.decoded_messages(read_log_records(spark, tables_dir), keep_value=keep_value)


def decode_envelopes(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Every distinct topic message with record time, payload time, log text and whether it is usable.

    Unusable messages are also written to the quarantine table, by default a new one, with the reason and raw value.
    """
    messages = cut_lineage(decoded(spark, tables_dir, keep_value=True))
    dec.rejects(messages).write.mode("append").parquet(quarantine or new_folder(spark, "quarantine"))
    return messages.drop("reason", "value")


def envelope_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine: unusable messages with the first reason that applies and their raw bytes."""
    return dec.rejects(decoded(spark, tables_dir, keep_value=True))
