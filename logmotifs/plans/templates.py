"""What the log archive holds, by message type, and which types the topic brings for the first time or before errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logmotifs.functions.templates import outline, with_template
from logmotifs.functions.text import strip_whitespace
from logmotifs.plans.ingest import NORMALIZE_LOG_LINES_SQL
from logmotifs.plans.messages import DECODED_MESSAGES_SQL
from logmotifs.sources.tables import read_raw_lines, table_path
from logmotifs.storage import broadcast_if_small, cut_lineage, new_folder
from logmotifs.streaming.novelty import start_watch
from logmotifs.streaming.source import topic_stream

LINE = ["object_key", "line_no"]
ERROR = "ERROR"
# Lines after a line in which an error counts as near.
REACH = 10
# Line numbers of a file that one task looks at together.
LINE_BLOCK = 1 << 20


def log_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message type of the archived lines: ``template, lines, files, example``, the rare ones included.

    Lines are counted by type and file first, with nothing but numbers in the buffers, so a type that holds a third of
    all lines is summed up in every task. The examples' texts are fetched afterwards.
    """
    lines = with_template(read_raw_lines(spark, tables_dir), "line")
    per_file = lines.groupBy("template", "object_key").agg(F.count(F.lit(1)).alias("lines"), F.min("line_no").alias("line_no"))
    types = cut_lineage(per_file.groupBy("template").agg(
        F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("files"), F.min(F.struct(*LINE)).alias("first")
    ).select("template", "lines", "files", "first.*"))
    texts = read_raw_lines(spark, tables_dir).join(broadcast_if_small(types), LINE)
    return with_template(texts.drop("template"), "line").select("template", "lines", "files", F.col("line").alias("example")).distinct()


def near_errors(lines: DataFrame) -> DataFrame:
    """Add ``near``: whether one of the next ``REACH`` lines of the same file is an error line.

    ``lines`` holds ``object_key, line_no`` and ``error`` for lines that are not blank. A file is cut into blocks of line
    numbers, so no task sees all of a large one. Only the first ``REACH`` lines of each block are handed on to the blocks
    before it, down to the next one that has as many lines itself.
    """
    block = F.floor(F.col("line_no") / F.lit(LINE_BLOCK))
    placed = lines.withColumn("_block", block).withColumn("_own", F.lit(True))
    order = Window.partitionBy("object_key", "_block").orderBy("line_no")
    heads = cut_lineage(placed.select(*LINE, "error", "_block", F.row_number().over(order).alias("_n")).where(F.col("_n") <= REACH))
    # Per block its first lines, then for each block those of the REACH blocks after it: more are never needed.
    blocks = heads.groupBy("object_key", "_block").agg(F.sort_array(F.collect_list(F.struct("line_no", "error"))).alias("_head"))
    after = Window.partitionBy("object_key").orderBy("_block").rowsBetween(1, REACH)
    following = blocks.select("object_key", "_block", F.slice(F.flatten(F.collect_list("_head").over(after)), 1, REACH).alias("_next"))
    lent = following.select("object_key", "_block", F.inline("_next"))
    both = placed.unionByName(lent.withColumn("_own", F.lit(False)), allowMissingColumns=True)
    near = F.coalesce(F.max("error").over(order.rowsBetween(1, REACH)), F.lit(False))
    return both.withColumn("near", near).where("_own").drop("_own", "_block")


def error_precursors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per message type, how often an error follows within ten lines, against what its files would lead one to expect.

    ``template, lines, before_errors, expected, lift``. A lift well above 1 is a lead to what causes the errors.
    """
    line = F.col("line")
    lines = read_raw_lines(spark, tables_dir).where(strip_whitespace(line) != "")
    outlined = lines.select(*LINE, outline(line).alias("outline"), line.contains(ERROR).alias("error"))
    counts = near_errors(outlined).groupBy("outline", "object_key").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("near").alias("before_errors"))
    per_file = cut_lineage(with_template(counts, "outline").groupBy("template", "object_key").agg(
        F.sum("lines").alias("lines"), F.sum("before_errors").alias("before_errors")))
    shares = per_file.groupBy("object_key").agg((F.sum("before_errors") / F.sum("lines")).alias("share"))
    totals = per_file.join(shares, "object_key").groupBy("template").agg(
        F.sum("lines").alias("lines"), F.sum("before_errors").alias("before_errors"), F.sum(F.col("lines") * F.col("share")).alias("expected"))
    return totals.withColumn("lift", F.try_divide("before_errors", "expected"))


def novel_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message types of the topic, read as a stream, that no archived line has: ``template, messages, first_seen, example``."""
    records = topic_stream(spark, table_path(tables_dir, "log_records"))
    watch, query = start_watch(spark, records, new_folder(spark, "novelty"), read_raw_lines(spark, tables_dir))
    query.awaitTermination()
    return watch.totals()


_SPACE = r"\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"

TYPED_LINES_SQL = f"""
SELECT object_key, line_no, log, array_to_string(
  [word FOR word, i IN words IF list_position(pairs, pairs[i]) = i], ' ') AS template
FROM (
  SELECT *, list_transform(words, lambda word, i: coalesce(words[i - 1], '') || ' ' || word) AS pairs
  FROM (
    SELECT *, list_transform(regexp_extract_all(log, '[^{_SPACE}]+'),
                             lambda word: CASE WHEN regexp_matches(word, '[0-9]') THEN '<*>' ELSE word END) AS words
    FROM ({NORMALIZE_LOG_LINES_SQL}) WHERE log <> ''))
"""

# The topic's messages in the place of the archived lines.
_MESSAGE_LINES_SQL = f"(SELECT '' AS object_key, epoch_us(event_time) AS line_no, log AS line FROM ({DECODED_MESSAGES_SQL}) WHERE ok)"

NOVEL_MESSAGES_SQL = f"""
SELECT template, count(*) AS messages, make_timestamp(min(line_no)) AS first_seen
FROM ({TYPED_LINES_SQL.replace("raw_lines", _MESSAGE_LINES_SQL)})
WHERE template NOT IN (SELECT template FROM ({TYPED_LINES_SQL})) GROUP BY template
"""

LOG_TEMPLATES_SQL = f"""
SELECT template, count(*) AS lines, count(DISTINCT object_key) AS files, arg_min(log, (object_key, line_no)) AS example
FROM ({TYPED_LINES_SQL}) GROUP BY template
"""

ERROR_PRECURSORS_SQL = f"""
WITH marked AS (
  SELECT object_key, template, coalesce(bool_or(contains(log, 'ERROR')) OVER (
    PARTITION BY object_key ORDER BY line_no ROWS BETWEEN 1 FOLLOWING AND 10 FOLLOWING), false) AS near
  FROM ({TYPED_LINES_SQL})),
shared AS (SELECT *, avg(CAST(near AS INTEGER)) OVER (PARTITION BY object_key) AS share FROM marked)
SELECT template, count(*) AS lines, count(*) FILTER (near) AS before_errors, sum(share) AS expected,
       count(*) FILTER (near) / nullif(sum(share), 0) AS lift
FROM shared GROUP BY template
"""
