"""Sharding by extendible hashing: documents spread over shards that fit a byte limit.

A shard is named by leading bits of a hash of its documents. The directory starts with one bucket for everything,
and only buckets above the limit split on one more bit. The bytes under many prefixes are summed at once, so several
bits are settled by one pass over the documents' sizes.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logmotifs.storage import cut_lineage

#: A usual size for shards that training jobs stream.
MAX_BYTES = 64 << 20
MAX_BITS = 63
#: Bits settled by one pass, beyond those that shards need on average.
EXTRA_BITS = 4


def _directory(sizes: DataFrame, first: int, last: int, max_bytes: int) -> DataFrame:
    """For every prefix of `last` bits, the shortest one of at least `first` bits that fits the limit, or null."""
    cells = sizes.groupBy(F.substring("bits", 1, last).alias("cell")).agg(F.sum("n_bytes").alias("n_bytes"))
    prefixes = F.transform(F.sequence(F.lit(first), F.lit(last)), lambda n: F.col("cell").substr(F.lit(1), n))
    spread = cells.select("cell", "n_bytes", F.explode(prefixes).alias("prefix"))
    fitting = spread.groupBy("prefix").agg(F.sum("n_bytes").alias("total")).where(F.col("total") <= max_bytes)
    found = spread.join(fitting, "prefix", "left").groupBy("cell")
    shortest = F.min(F.when(F.col("total").isNotNull(), F.length("prefix")))
    return found.agg(shortest.alias("depth")).select("cell", F.col("cell").substr(F.lit(1), F.col("depth")).alias("shard"))


def _paged(repeated: DataFrame, max_bytes: int) -> DataFrame:
    """Shards for stored rows that all their bits leave together: they are counted off, as many to a page as fit.

    Rows are numbered within each stored partition, and only the partitions' counts are summed up.
    """
    rows = repeated.withColumn("_part", F.spark_partition_id())
    own = F.row_number().over(Window.partitionBy("bits", "_part").orderBy("doc_id", "n_bytes"))
    counts = rows.groupBy("bits", "_part").agg(F.count("*").alias("n"), F.max("n_bytes").alias("_largest"))
    every = Window.partitionBy("bits")
    before = F.coalesce(F.sum("n").over(every.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    fitting = F.greatest(F.floor(F.lit(max_bytes) / F.max("_largest").over(every)), F.lit(1))
    about = counts.select("bits", "_part", before.alias("_before"), fitting.alias("_fitting"))
    page = F.floor((F.col("_before") + own - 1) / F.col("_fitting"))
    named = rows.join(about, ["bits", "_part"]).withColumn("page", page)
    return named.select("doc_id", "n_bytes", F.concat_ws("-", "bits", F.col("page").cast("string")).alias("shard"))


def shard(documents: DataFrame, max_bytes: int = MAX_BYTES) -> DataFrame:
    """One row per document: doc_id, n_bytes of its text, and shard, the bits that name its shard.

    Null and empty texts have no bytes and go with the rest. A text above the limit has a shard that exceeds it.
    Rows that are repeated so often that no bit tells them apart overflow into numbered pages, each within the limit.
    """
    bits = F.lpad(F.bin(F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1)), MAX_BITS, "0")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    waiting = cut_lineage(documents.select("doc_id", bits.alias("bits"), n_bytes.alias("n_bytes")))
    done, first = [], 0
    while True:
        rows, total = waiting.agg(F.count("*"), F.sum("n_bytes")).first()
        if not rows:
            break
        last = min(MAX_BITS, first + ceil(log2(max(total / max_bytes, 1))) + EXTRA_BITS)
        cells = _directory(waiting, first, last, max_bytes)
        placed = cut_lineage(waiting.join(cells, F.substring("bits", 1, last) == F.col("cell")).drop("cell"))
        done.append(placed.where(F.col("shard").isNotNull()).select("doc_id", "n_bytes", "shard"))
        waiting, first = placed.where(F.col("shard").isNull()).drop("shard"), last + 1
        if first > MAX_BITS:
            done.append(_paged(waiting, max_bytes))
            break
    if not done:
        return waiting.select("doc_id", "n_bytes", F.col("bits").alias("shard"))
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result
