"""Readers for the stored tables: one Parquet file (or folder) per table under a tables folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
    ]
)

RAW_LINE_SCHEMA = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

HIT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("pattern", T.StringType()),
        T.StructField("occurrence", T.IntegerType()),
    ]
)

RANKED_SCHEMA = T.StructType(
    [
        T.StructField("time", T.TimestampType()),
        T.StructField("pattern", T.StringType()),
        T.StructField("occurrence", T.IntegerType()),
        T.StructField("score", T.DoubleType()),
    ]
)

MESSAGE_KEY = ["topic", "partition", "offset"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def arrival_position() -> list[Column]:
    """Columns that order the rows of a file source the way they arrived: file, then row within it.

    Files are ordered by modification time, then path; rows by their index in the file.
    Together they give the order a topic consumer would have seen.
    """
    return [
        F.col("_metadata.file_modification_time").alias("_file_time"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    ]


ARRIVAL_ORDER = ["_file_time", "_file", "_row"]


def read_log_records(spark: SparkSession, tables_dir: str, with_position: bool = False) -> DataFrame:
    """The topic's messages as stored, optionally with their arrival position."""
    df = spark.read.schema(LOG_RECORD_SCHEMA).parquet(table_path(tables_dir, "log_records"))
    if with_position:
        df = df.select("*", *arrival_position())
    return df


def read_raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(RAW_LINE_SCHEMA).parquet(table_path(tables_dir, "raw_lines"))


def read_pattern_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(HIT_SCHEMA).parquet(table_path(tables_dir, "pattern_hits"))


def read_ranked_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(RANKED_SCHEMA).parquet(table_path(tables_dir, "ranked_patterns"))


def read_seed_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "seed_patterns")
