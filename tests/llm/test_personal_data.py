"""The scan for personal data against a plain-Python reading of the same patterns. All personal data here is made up."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from logmotifs.llm import boosted_trees, personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(x) * (1 + i % 2) for i, x in enumerate(reversed(digits))]
    return sum(x - 9 if x > 9 else x for x in doubled) % 10 == 0


def passes(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {
        "email": True,
        "ip": kind != "ip" or all(int(x) <= 255 for x in value.split(".")),
        "card": 14 <= len(digits) <= 19 and luhn(digits),
        "phone": 10 <= len(digits) <= 15,
    }[kind]


def expected(text):
    found = [
        (m.start(), k, m.end()) for k, (kind, pattern) in enumerate(PATTERNS.items()) for m in re.finditer(pattern, text or "") if passes(kind, m[0])
    ]
    return ",".join(f"{personal_data.KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(found))


def documents(spark, texts):
    return spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(texts)], "doc_id long, text string, spans string, start int")


TEXTS = [
    None, "", "  \n", "plain words", "𝄞 a.b@c.example_d@e.example.org, x@y and @z.org", "a@b.c@d.e f@g.h..i@j.k", "1.2.3.4.5.6.7.8 256.1.1.1 0255.000.1.1",
    "4111 1111-1111 1111 and 4111111111111112 4111-1111-1111-1111-9", "+49 (30) 5550-1234. +1 555 +1234567890123456 ++12 345 678 901 ...", "é+1.555.555.1234 10.0.0.1 4111111111111111",
    "1" * 20_000, "a" * 9_000, "1.1" * 5_000, "+1" + " " * 50_000, "a@b.c " * 700,
]


def test_patterns_agree_with_plain_python(spark):
    rng = np.random.default_rng(4)
    noise = ["".join(rng.choice(list("01259.@+- ()a_%é"), 60)) for _ in range(400)]
    texts = TEXTS + noise
    rows = personal_data.scan(documents(spark, texts)).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        assert row.spans == expected(text), text
        assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
        kinds = [x.partition(":")[0] for x in row.spans.split(",")]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [kinds.count(kind) for kind in PATTERNS]


@pytest.fixture(scope="module")
def corpus(spark):
    """Documents with personal data in strict forms, and numbers of other kinds."""
    rng = np.random.default_rng(2)
    number = lambda n: "".join(map(str, rng.integers(1, 10, n)))
    texts = []
    for i in range(240):
        texts.append(f"{('please call', 'thanks and', 'see you')[i % 3]} +1 ({number(3)}) {number(3)}-{number(4)} or write to user{number(2)}@mail{i}.example.com now")
        texts.append(f"order {number(8)} of 2024-0{1 + i % 9}-12 10:30, version {number(1)}.{number(3)}.{number(3)} and part no. {number(4)}-{number(4)}")
    return documents(spark, texts)


def test_trees_find_other_ways_of_writing(spark, corpus):
    model = personal_data.learn(corpus)
    texts = ["ring 555-123-4567 please", "mail jane.doe at mail dot example", "order 12345678 of 2024-03-12", "version 1.222.333", "she looked at home. Then"]
    rows = personal_data.scan(documents(spark, texts), model).orderBy("doc_id").collect()
    assert [row.spans for row in rows] == ["number:5:17", "written:5:33", "", "", ""]
    hidden = [row.text for row in personal_data.redact(documents(spark, texts), model).orderBy("doc_id").collect()]
    assert hidden == ["ring [PRIVATE] please", "mail [PRIVATE]", *texts[2:]]


def test_strict_spans_stay_with_a_model(spark, corpus):
    strict = personal_data.scan(documents(spark, TEXTS)).orderBy("doc_id").collect()
    more = personal_data.scan(documents(spark, TEXTS), personal_data.learn(corpus)).orderBy("doc_id").collect()
    assert [row[:-1] for row in strict] == [row[:-1] for row in more]
    assert all(set(a.spans.split(",")) - {""} <= set(b.spans.split(",")) for a, b in zip(strict, more, strict=True))


def test_nothing_to_learn_from(spark):
    assert personal_data.learn(documents(spark, ["words only", None])) == personal_data.NO_MODEL
    assert personal_data.learn(documents(spark, [])) == personal_data.NO_MODEL
    assert personal_data.scan(documents(spark, [])).collect() == []


def test_trees_as_an_expression_score_alike(spark):
    rng = np.random.default_rng(3)
    values = rng.integers(0, 6, (600, 3)).astype(float)
    labels = ((values[:, 0] > 2) ^ (values[:, 1] > 3)).astype(float)
    model = boosted_trees.fit(values[:400], labels[:400])
    scores = boosted_trees.score(model, values[400:])
    assert ((scores > 0) == labels[400:]).mean() > 0.97
    rows = spark.createDataFrame([(i, *map(float, x)) for i, x in enumerate(values[400:])], "i int, a double, b double, c double")
    found = rows.select("i", boosted_trees.expression(model, [F.col(name) for name in "abc"]).alias("score")).orderBy("i").collect()
    assert np.allclose([row.score for row in found], scores)
