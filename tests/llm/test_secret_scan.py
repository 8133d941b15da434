"""The secret scan against a plain-Python reading of the same patterns, on made-up credentials."""

import hashlib
import re

from logmotifs.llm import secret_scan

ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
# Every credential below is made up for the test.
HEX = "0123456789abcdef01234567"
KEY = "AKIA" + "Q7" * 8
RANDOM = "Zk3vQ9xLr7TbW2mYp8NcD5fHs4Jg"
TEXTS = [
    None,
    "",
    "   \n",
    "nothing to hide here",
    "password=abc and Token : 'abcdef' then API_KEY=\"x\"",
    "secret=token : abcdefgh",
    f"{HEX}api_key=xyz123 {HEX}",
    f"é𝄞 {KEY} ü token={HEX} {KEY}x",
    f"{HEX[:23]} AKIA123 {HEX}z",
    f"a random {RANDOM} string, and {RANDOM}",
    "123e4567-e89b-12d3-a456-426614174000 src/main/java/Some/Long/Path/Name2 donaudampfschifffahrtsgesellschaft",
    "token=abcdef " * 700,
]


def spans(text):
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def listed(found):
    return ",".join(f"{secret_scan.KINDS[kind]}:{start}:{end}" for start, kind, end in found)


def documents(spark, texts):
    rows = [(i, text, "kept", 1) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, spans string, base int")


def test_patterns_agree_with_plain_python(spark):
    rows = {row.doc_id: row for row in secret_scan.scan(documents(spark, TEXTS)).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        expected = spans(text or "")
        counts = tuple(sum(kind == k for _, kind, _ in expected) for k in range(3))
        assert (rows[i].n_assign, rows[i].n_access, rows[i].n_hex) == counts, text
        assert rows[i].base_sha256 == hashlib.sha256(listed(expected).encode()).hexdigest(), text
        assert [x for x in rows[i].spans.split(",") if x and "entropy" not in x] == [x for x in listed(expected).split(",") if x]


def test_entropy_finds_random_strings_only(spark):
    rows = secret_scan.scan(documents(spark, TEXTS)).orderBy("doc_id").collect()
    assert rows[9].spans == "entropy:9:37,entropy:50:78"
    assert rows[10].spans == rows[3].spans == ""


def test_random_small_letters_and_digits(spark):
    key = "q7zk3m9xw2v8tj5hr4ny6pb1gs0dlfuc"  # made up for the test
    texts = [f"key {key} here", f"KEY {key.upper()}", "internationalization2internationalization zzzzyyyy1111zzzzyyyy1111xyxy"]
    rows = secret_scan.scan(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.spans for row in rows] == ["entropy:4:36", "entropy:4:36", ""]
    assert secret_scan.mask(documents(spark, texts[:1])).first().text == "key [SECRET] here"


def test_keys_with_prefixes_padding_and_dates(spark):
    small = "q7zk3m9xw2v8tj5hr4ny6pb1gs0dlfuc"  # all made up for the test
    letters = "ZkvQXlrTBwmYpNCdfHSjgRVaqbTKeu"
    secrets = [f"key-{small}", f"sk_{small}", f"{small.upper()}==", f"2026-03-02-{RANDOM}", letters, f"build_{letters}"]
    names = [
        "2026-03-02-release-notes-for-Version-12", "AbstractSingletonProxyFactoryBeanConfigurationHelper", "parseHTTPRequestHeaderFieldsFromBuffer",
        "my_project-2024-11-30/src/main/SomeLongClassName2", "test_that_every_long_function_name_is_left_alone_2", "key-0000-0000-0000-0000-0000-0000",
    ]
    rows = secret_scan.scan(documents(spark, secrets + names)).orderBy("doc_id").collect()
    assert [row.spans for row in rows] == [f"entropy:0:{len(x)}" for x in secrets] + [""] * len(names)


def test_masking_leaves_the_rest_of_the_text(spark):
    texts = [row.text for row in secret_scan.mask(documents(spark, TEXTS)).orderBy("doc_id").collect()]
    assert texts[:4] == TEXTS[:4]
    assert texts[6] == "[SECRET] [SECRET]"
    assert texts[9] == "a random [SECRET] string, and [SECRET]"
    assert texts[11] == "[SECRET] " * 700


def test_empty_table(spark):
    assert secret_scan.scan(documents(spark, [])).count() == 0
