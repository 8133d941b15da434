"""Where jobs keep tables they write: a folder under the cluster's shared checkpoint directory.

On a cluster ``spark.checkpoint.dir`` must name a shared, durable folder (HDFS, S3,
ABFS, ...); every job writes below it so that lost executors never take results or
progress with them.  Only a local-mode session without the setting gets a fresh
local folder, the way tests run.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Tables up to this size are sent to every executor by the joins that ask for it.
BROADCAST_BYTES = 32 << 20
# What a row and each of its values take besides the characters of strings.
VALUE_BYTES = 16


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint directory of the session; set to a new local folder only in local mode."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for tables and stream progress")
    root = tempfile.mkdtemp(prefix="logmotifs-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever store the path names."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def kept_folder(spark: SparkSession, name: str, source: str) -> str:
    """The folder under the shared root that every run of a job over the same source writes to."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid5(uuid.NAMESPACE_URL, source).hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint directory so later stages restart from it."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """A stored table, marked for a broadcast join if its measured size allows; else the join shuffles."""
    strings = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in stored.schema if f.dataType.simpleString() == "string"]
    row = F.lit(VALUE_BYTES * (1 + len(stored.columns))).cast("bigint")
    for length in strings:
        row = row + length
    return F.broadcast(stored) if (stored.agg(F.sum(row)).first()[0] or 0) <= BROADCAST_BYTES else stored
