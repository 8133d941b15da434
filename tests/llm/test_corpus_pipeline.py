"""The corpus pipeline on a small corpus in which every stage has something to do. All credentials are made up."""

import numpy as np

import corpus_pipeline

SECRET = "token=0123456789abcdef0123456789abcdef"


def test_every_stage_takes_effect(spark, tmp_path):
    rng = np.random.default_rng(6)
    text = lambda n: " ".join("".join(rng.choice(list("abcdefgh"), 4)) for _ in range(n))
    item = text(30)
    good = [text(80) for _ in range(200)]
    rows = [(i, x) for i, x in enumerate(good)]
    rows += [(1000 + i, " ".join(f"{word}###" for word in text(80).split())) for i in range(200)]
    rows += [(2000, good[3]), (2000, good[3]), (2001, good[4] + " end"), (3000, f"{text(60)} {item}"), (4000, f"{text(60)} {SECRET}")]
    rows += [(5000, None), (5001, ""), (None, text(70))]
    schema = "doc_id long, text string, lang string, source string, n_chars long, kept int"
    documents = spark.createDataFrame([(i, x, "en", None, 1, 2) for i, x in rows], schema)
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 1000), 0) for i, _ in rows if i is not None and i < 2000]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, ids = documents, []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/stage{number}")
        docs = spark.read.parquet(f"{tmp_path}/stage{number}")
        assert docs.columns == documents.columns
        ids.append(sorted(row.doc_id if row.doc_id is not None else -1 for row in docs.collect()))
    clean = [-1, *range(200)]
    assert ids[0] == [*clean, 2000, 2000, 2001, 3000, 4000]
    assert ids[1] == [*clean, 3000, 4000]
    assert ids[2] == ids[3] == [*clean, 4000]
    assert docs.where("doc_id = 4000").first().text.endswith(" [SECRET]")
    assert {row.text for row in docs.where("doc_id < 200").collect()} == set(good)
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(-1 if row.doc_id is None else row.doc_id for row in packed) == ids[3]


def test_copies_with_a_few_changed_words_go(spark):
    text = lambda changed: " ".join(f"{'x' if i in changed else 'w'}{i}" for i in range(100))
    rows = [(1, text([])), (2, text([20, 60])), (3, text([10, 45, 80]))]  # 81 and 73 % of the shingles in common with the first
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {row.doc_id for row in corpus_pipeline.keep_one_near_duplicate(spark, docs, "").collect()} == {1, 3}
