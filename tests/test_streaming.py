import glob
import os
import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F
from logmotifs.params import Params
from logmotifs.plans import streams
from logmotifs.sources.tables import read_log_records
from logmotifs.storage import new_folder
from tests.conftest import tables_dir
from tests.oracle import duck, normalise

# A threshold the small tables reach, so windows really close with rows in them.
SMALL = Params(min_occurrence=20, top_k=20)


def rows(df):
    return normalise([tuple(r) for r in df.collect()])


def split_topic(spark, src_dir, parts):
    """Copy the topic table into ``parts`` files in arrival order, in a new folder, oldest first."""
    stage = new_folder(spark, "stage")
    out = new_folder(spark, "arrivals")
    os.makedirs(out.replace("file:", ""), exist_ok=True)
    n = read_log_records(spark, src_dir).count()
    size = -(-n // parts)
    recs = read_log_records(spark, src_dir, with_position=True)
    for i in range(parts):
        chunk = recs.where((F.col("_row") >= i * size) & (F.col("_row") < (i + 1) * size))
        chunk.drop("_file_time", "_file", "_row").coalesce(1).write.parquet(f"{stage}/{i}")
    files = []
    for i in range(parts):
        f = glob.glob(f"{stage.replace('file:', '')}/{i}/*.parquet")[0]
        files.append((f, i))
    return out.replace("file:", ""), files


def arrive(folder, files, upto):
    for f, i in files[:upto]:
        target = os.path.join(folder, f"{i:05d}.parquet")
        if not os.path.exists(target):
            shutil.copy(f, target)
            os.utime(target, (1_000_000 + i, 1_000_000 + i))


def forget_last_commit(root):
    """Remove the newest commit marker (and its checksum) of a stream this test ran."""
    commits = sorted(glob.glob(f"{root}/checkpoint/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_late_rows_match_duckdb(spark):
    d = tables_dir("odd")
    got = rows(streams.stream_late_rows(spark, d))
    con = duck(d)
    con.execute(f"CREATE VIEW arrivals AS SELECT *, file_row_number AS row_no FROM "
                f"read_parquet('{d}/log_records.parquet', file_row_number = true)")
    want = normalise(con.execute(streams.late_rows_sql("arrivals")).fetchall())
    assert got == want
    assert sum(got.values()) > 0


def test_tail_totals_equal_table_totals(spark):
    d = tables_dir("odd")
    got = rows(streams.stream_tail_totals(spark, d))
    con = duck(d)
    want = normalise(con.execute(streams.STREAM_TAIL_TOTALS_SQL).fetchall())
    assert got == want


def test_ingest_stream_publishes_each_line_once(spark):
    d = tables_dir("sf0.001")
    out = streams.ingest_log_stream(spark, d, ingest_time=1704067200.5)
    assert out.count() == spark.read.parquet(f"{d}/raw_lines.parquet").count()
    keys = Counter((r.object_key, r.line_no) for r in out.select("object_key", "line_no").collect())
    assert max(keys.values()) == 1


def test_matcher_takes_up_what_the_miner_stores(spark):
    """Two queries side by side: later files are matched with the phrases mined from earlier ones."""
    folder, files = split_topic(spark, tables_dir("sf0.001"), 3)
    params = Params(min_occurrence=5, top_k=20)
    jobs = streams.start_feedback(spark, folder, new_folder(spark, "feedback"), params, processing_time="0 seconds")
    counts = []
    for upto in (1, 2, 3):
        arrive(folder, files, upto)
        for _, query in jobs:
            query.processAllAvailable()
        counts.append(jobs[1][0].hits().count())
    for _, query in jobs:
        query.stop()
    (miner, _), (matcher, _) = jobs
    mined = {row.pattern for row in miner.ranked().collect()}
    assert {row.pattern for row in matcher.hits().select("pattern").distinct().collect()} <= mined
    assert counts[1] < counts[2]
