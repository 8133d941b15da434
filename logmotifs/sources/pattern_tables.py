"""Readers and writers of the pattern tables: ranked patterns, hits, rollups and the seed dictionary.

Tables are Parquet folders on shared storage.  Writers that must be repeatable
overwrite only the partitions they produce (dynamic partition overwrite), so a
rerun replaces its own earlier rows and leaves everything else in place.  The
same DataFrames can be sent to a database with ``df.write.format("jdbc")``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logmotifs.sources.tables import RANKED_SCHEMA
from logmotifs.storage import cut_lineage, path_exists

RANKED_COLUMNS = ["time", "pattern", "occurrence", "score", "rank"]
ROLLUP_TYPES = {"window_start": "timestamp", "time": "timestamp", "pattern": "string", "occurrence": "bigint"}
ROLLUP_COLUMNS = list(ROLLUP_TYPES)
RANKED_TYPES = {field.name: field.dataType.simpleString() for field in RANKED_SCHEMA}
MICROSECOND = dt.timedelta(microseconds=1)
CSV_DICTIONARY_SCHEMA = T.StructType([T.StructField("pattern", T.StringType()), T.StructField("note", T.StringType())])


def append_ranked(ranked: DataFrame, path: str) -> DataFrame:
    """Append ranked rows (``time, pattern, occurrence, score, rank``) to the table and return the appended rows."""
    rows = cut_lineage(ranked.select(*RANKED_COLUMNS))
    rows.write.mode("append").parquet(path)
    return rows


def read_ranked(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_ranked_if_any(spark: SparkSession, path: str) -> DataFrame:
    """The ranked-pattern table, empty as long as the miner has not stored anything there."""
    return spark.read.parquet(path) if path_exists(spark, path) else spark.createDataFrame([], RANKED_SCHEMA)


def _utc_day(column: str | Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(column) / 86_400).cast("int"))


def replace_span(rows: DataFrame, path: str, types: dict[str, str], column: str, first: dt.datetime, last: dt.datetime) -> None:
    """Make the table's rows with first <= ``column`` <= last exactly ``rows``, and leave all others as they are.

    The table is partitioned by UTC day. Rows of the first and last day that lie outside the span are written again with
    the new ones. Days of the span that the table holds get a row without a pattern, so that days without new rows are
    replaced too.
    """
    spark = rows.sparkSession
    inside = F.col(column).between(F.lit(first), F.lit(last))
    written = rows.where(inside).select(*(F.col(name).cast(kind).alias(name) for name, kind in types.items()), _utc_day(column).alias("day"))
    if path_exists(spark, path):
        schema = ", ".join(f"{name} {kind}" for name, kind in types.items())
        stored = spark.read.schema(f"{schema}, day date").parquet(path)
        first_day, last_day = (spark.range(1).select(_utc_day(F.lit(t))).first()[0] for t in (first, last))
        outside = stored.where(F.col("day").isin(first_day, last_day) & F.col("pattern").isNotNull() & ~inside)
        days = stored.where(F.col("day").between(F.lit(first_day), F.lit(last_day))).select("day").distinct()
        marks = days.select(*(F.lit(None).cast(kind).alias(name) for name, kind in types.items()), "day")
        written = written.unionByName(cut_lineage(outside.unionByName(marks)))
    written.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def replace_rollup_span(rollup_rows: DataFrame, path: str, start: dt.datetime, end: dt.datetime) -> None:
    """Make the rollup table's rows with start <= window_start < end exactly ``rollup_rows``."""
    replace_span(rollup_rows, path, ROLLUP_TYPES, "window_start", start, end - MICROSECOND)


def replace_ranked_span(ranked: DataFrame, path: str, start: dt.datetime, end: dt.datetime) -> None:
    """Make the ranked-pattern table's rows with start < time <= end exactly ``ranked``: the windows within the span."""
    replace_span(ranked, path, RANKED_TYPES, "time", start + MICROSECOND, end)


def store_ranked_by_day(ranked: DataFrame, path: str) -> None:
    """Write a new ranked-pattern table of which spans can be replaced."""
    ranked.select(*RANKED_TYPES, _utc_day("time").alias("day")).write.partitionBy("day").parquet(path)


def read_ranked_by_day(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).where(F.col("pattern").isNotNull()).select(*RANKED_TYPES)


def read_rollup(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).where(F.col("pattern").isNotNull()).select(*ROLLUP_COLUMNS)


def write_csv_dictionary(dictionary: DataFrame, path: str) -> None:
    """Write ``pattern, note`` as a headerless CSV: an empty pattern is written ``""``, a null one as nothing."""
    (
        dictionary.select("pattern", "note")
        .write.mode("errorifexists")
        .option("header", False)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """The dictionary as the first column of a headerless CSV file, values exactly as written.

    A quoted empty field is the empty pattern and an unquoted empty field is null:
    the null marker is set to a character no dictionary holds, so ``""`` stays ''.
    """
    return (
        spark.read.schema(CSV_DICTIONARY_SCHEMA)
        .option("header", False)
        .option("nullValue", "\u0000")
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
        .select("pattern")
    )


# The tables' names in a database.
RANKED_TABLE, HIT_TABLE, ROLLUP_TABLE = "rankedpattern", "pattern", "grafanapattern"
# Insert batch sizes of the database sinks: hits are sent 100 rows per round trip, rollup rows 10, ranked rows one by one.
RANKED_BATCH_SIZE = 1
HIT_BATCH_SIZE = 100
ROLLUP_BATCH_SIZE = 10


@dataclass(frozen=True)
class Database:
    """Where Spark's JDBC source finds the pattern tables."""

    url: str
    properties: dict[str, str] | None = None


def append_jdbc(df: DataFrame, url: str, table: str, batch_size: int, properties: dict[str, str] | None = None) -> None:
    """Append rows to a database table in insert batches of ``batch_size`` (one connection per task)."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode("append").save()


def append_rows(rows: DataFrame, table: str, folder: str, database: Database | None, batch_size: int) -> DataFrame:
    """Append rows to ``table`` of the database if there is one, else to the Parquet folder of that name; return the table."""
    if database:
        append_jdbc(rows, database.url, table, batch_size, database.properties)
        return read_jdbc(rows.sparkSession, database.url, table, database.properties)
    rows.write.mode("append").parquet(f"{folder}/{table}")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/{table}")


def read_jdbc(spark: SparkSession, url: str, query_or_table: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int | None = None) -> DataFrame:
    """Read a database table or query; with a numeric ``partition_column`` the read is split over tasks.

    Pass the dictionary query itself (newest rows first, limited) as ``query_or_table``
    so the database sorts and limits instead of shipping the whole ranked table.
    """
    reader = spark.read.format("jdbc").option("url", url)
    if query_or_table.lstrip().lower().startswith("select"):
        reader = reader.option("query", query_or_table)
    else:
        reader = reader.option("dbtable", query_or_table)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def dictionary_from_list(spark: SparkSession, patterns: list[str]) -> DataFrame:
    """A static dictionary given inline, as the ``pattern`` column the matchers read."""
    return spark.createDataFrame([(p,) for p in patterns], "pattern string")
