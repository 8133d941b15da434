"""A dictionary with an index gives the same hits as testing every pattern."""

import random
from collections import Counter

from pyspark.sql import functions as F

from logmotifs.operators.matching import match


def test_indexed_patterns_give_the_same_hits(spark):
    rng = random.Random(3)
    words = ["disk", "full", "node", "é𝄞ß", "job", "x", "error:", "  "]
    texts = [" ".join(rng.choices(words, k=rng.randrange(0, 12))) for _ in range(300)] + [None, "", "abc", "disk", "disk disk disk"]
    patterns = {text[i : i + rng.randrange(0, 14)] for text in texts if text for i in (0, rng.randrange(0, len(text) + 1))} | {"", "never there", "DISK"}
    lines = spark.createDataFrame([(i, text, 7) for i, text in enumerate(texts)], "line int, log string, n int")
    dictionary = spark.createDataFrame([(p,) for p in [*patterns, "disk", None]], "pattern string")
    want = Counter((i, p) for i, text in enumerate(texts) if text is not None for p in patterns | {"disk"} if p in text)
    for part_bytes in (4 << 20, 3_000):
        found = match(lines, dictionary, part_bytes, indexed_from=1)
        assert found.columns == ["line", "log", "n", "pattern"]
        assert Counter((row.line, row.pattern) for row in found.collect()) == want


def test_a_hundred_thousand_patterns(spark):
    dictionary = spark.range(100_000).select(F.concat(F.lit("session "), F.col("id").cast("string"), F.lit(" closed")).alias("pattern"))
    lines = spark.range(3_000).select(F.concat(F.lit("gateway: session "), (F.col("id") * 40).cast("string"), F.lit(" closed by peer")).alias("log"))
    found = match(lines, dictionary)
    assert found.count() == 2_500 and found.where(~F.col("log").contains(F.col("pattern"))).isEmpty()
