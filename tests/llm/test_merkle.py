"""The Merkle manifest against a tree built directly, on small partitions so that proofs need nodes of others."""

from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from logmotifs.llm import jobs, merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, place int, tree int"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(*("-" if row[k] is None else f"{len(str(row[k]).encode())}:{row[k]}" for k in merkle.FIELDS))


def climb(nodes):
    """The root over the nodes, and for each node its siblings on the way there as (before, after)."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, i in zip(ways, at, strict=True):
            start = i // 2 * 2
            way.append(("".join(nodes[start:i]), "".join(nodes[i + 1 : start + 2])))
        nodes, at = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)], [i // 2 for i in at]
    return nodes[0], ways


def expected(rows):
    """(doc_id, leaf, subroot, root, siblings) of every row."""
    langs = sorted({row["lang"] for row in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees, found = [], []
    for lang in langs:
        leaves = sorted(((row["doc_id"] is not None, row["doc_id"] or 0, leaf_of(row)) for row in rows if row["lang"] == lang))
        trees.append((leaves, *climb([x[2] for x in leaves])))
    root, above = climb([subroot for _, subroot, _ in trees])
    for (leaves, subroot, ways), more in zip(trees, above, strict=True):
        found += [(i if known else None, leaf, subroot, root, way + more) for (known, i, leaf), way in zip(leaves, ways, strict=True)]
    return found


def corpus():
    sizes = {"en": 37, "de": 16, None: 5, "": 1, "fr": 2, "zü": 3}
    rows, number = [], 0
    for lang, size in sizes.items():
        for k in range(size):
            number += 1
            rows.append({"doc_id": number * 7 % 101, "text": f"töxt {k}", "lang": lang, "source": None if k % 3 else "s", "n_chars": k or None})
    rows += [rows[0], rows[0], rows[0] | {"doc_id": None}, rows[0] | {"text": None}, rows[0] | {"text": "x" * 3_000_000}]
    return rows


def frame(spark, rows):
    return spark.createDataFrame([(*(row[k] for k in ("doc_id", "text", "lang", "source", "n_chars")), 1, 2) for row in rows], SCHEMA)


@pytest.mark.parametrize("bits", [1, 2, 12])
def test_proofs_equal_those_of_a_direct_tree(spark, bits):
    rows = corpus()
    found = merkle.manifest(frame(spark, rows), bits=bits).withColumn("folded", merkle.folded(F.col("leaf"), F.col("proof"))).collect()
    key = lambda x: (x[0] is not None, x[0] or 0, *x[1:])
    assert all(row.folded == row.root for row in found)
    got = [(row.doc_id, row.leaf, row.subroot, row.root, [tuple(step) for step in row.proof]) for row in found]
    assert sorted(got, key=key) == sorted(expected(rows), key=key)


def test_changed_documents_do_not_verify(spark, tmp_path):
    rows = corpus()
    frame(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    changed = 0
    for row in jobs.prove_documents(spark, str(tmp_path)).collect():
        assert row.verified == (row.folded_root == row.root)
        changed += not row.verified
    assert changed == sum(crc32(str(row["doc_id"]).encode()) % 7 == 0 and row["n_chars"] is not None for row in rows if row["doc_id"] is not None) > 0


def test_one_document_and_none(spark):
    rows = corpus()[:1]
    one = merkle.manifest(frame(spark, rows)).first()
    assert one.leaf == one.subroot == one.root == leaf_of(rows[0]) and one.proof == []
    assert merkle.manifest(frame(spark, [])).collect() == []
