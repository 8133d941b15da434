"""Randomised checks of mining and rollup against plain Python models of the rules."""

import datetime as dt
import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from logmotifs.operators import mining

T0 = dt.datetime(2026, 3, 2, 8, 0, 0)
WORDS = st.sampled_from(["a", "b", "c", "INFO", "x\ty", "é", "a.b", ""])
SPACING = st.sampled_from([" ", "  ", " ", "   "])


@st.composite
def log_line(draw):
    words = draw(st.lists(WORDS, max_size=14))
    seps = [draw(SPACING) for _ in words]
    lead = draw(st.sampled_from(["", " ", "  "]))
    return lead + "".join(w + s for w, s in zip(words, seps)).rstrip(" ") + draw(st.sampled_from(["", " "]))


LINES = st.lists(st.tuples(st.integers(0, 150), log_line()), min_size=1, max_size=25)


def model_counts(rows, max_tokens=10):
    """Plain Python: every verbatim phrase of 1..max_tokens tokens, counted per 60 s window."""
    out = Counter()
    for sec, line in rows:
        end = T0 + dt.timedelta(seconds=(sec // 60 + 1) * 60)
        pieces = re.findall(" *[^ ]+", line)
        for i in range(len(pieces)):
            for n in range(1, min(max_tokens, len(pieces) - i) + 1):
                out[(end, "".join(pieces[i:i + n]).lstrip(" "), n)] += 1
    return out


def frame(spark, rows):
    df = spark.createDataFrame([(i, T0 + dt.timedelta(seconds=s), line) for i, (s, line) in enumerate(rows)],
                               "line_id long, event_time timestamp, log string")
    return mining.with_window_end(df, 60)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(LINES, st.integers(1, 3))
def test_mining_matches_python_model(spark, rows, threshold):
    df = frame(spark, rows)
    want = {k: v for k, v in model_counts(rows).items() if v >= threshold}
    one = {(r.window_end, r.pattern, r.num_tokens): r.occurrence
           for r in mining.frequent_patterns(df, threshold).collect()}
    assert one == want
    levels = {(r.window_end, r.pattern, r.num_tokens): r.occurrence
              for r in mining.frequent_patterns_levelwise(df, ["line_id"], threshold).collect()}
    assert levels == want
    runs = {(r.window_end, r.pattern, r.num_tokens): r.occurrence
            for r in mining.frequent_patterns_by_runs(df, ["line_id"], threshold).collect()}
    assert runs == want
    for (end, pattern, n), count in one.items():
        if n > 1:
            first = re.findall(" *[^ ]+", pattern)[0].lstrip(" ")
            assert one[(end, first, 1)] >= count
