"""Decontamination on questions made up for the test."""

import numpy as np

from logmotifs.llm import decontamination

FILLER = "some of these plain words stand before it and others come after it so that nothing else is alike here"
ITEM = "A farmer named Miller sold 12 apples and 30 pears to Anna for 4 dollars each, then Miller gave 12 more apples away for free"
CHANGED = ITEM.replace("Miller", "Lopez").replace("12", "250").replace("Anna", "Kim").replace("dollars", "euros")
MIXED = ITEM.replace("Miller", "Lopez", 1).replace("12", "7", 1)  # old and new values for one slot: another text
SHORT = "what is the capital of the country"


def leaks(spark, texts, items):
    documents = spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(texts)], "doc_id long, text string, item_id string, place int")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(row.doc_id, row.item_id): row.n_changed for row in decontamination.find_leaks(documents, benchmark).collect()}
    kept = decontamination.drop_leaked(documents, benchmark)
    assert kept.columns == documents.columns
    assert {row.doc_id for row in kept.collect()} == set(range(len(texts))) - {doc for doc, _ in found}
    return found


def test_copies_and_changed_values(spark):
    texts = [f"{FILLER}. {ITEM}. {FILLER}", f"{FILLER} {CHANGED}", MIXED, FILLER, ITEM.upper(), None, "", ITEM[:70], ITEM[:30], SHORT]
    found = leaks(spark, texts, [ITEM, ITEM[10:], None, "", SHORT])
    assert {(0, 0), (1, 0), (7, 0)} <= set(found)
    assert found[0, 0] == 0 and found[1, 0] == 4
    assert {doc for doc, _ in found} == {0, 1, 7, 9}


def test_items_of_slots_and_short_items(spark):
    sums = "Evaluate 12 + 7 - 3 * 4 + 9 / 3 - 2"
    names = "Anna, Bob, Carla, Dmitri, Elena, Farid, Greta, Hugo, Ines, Jonas"
    partly = f"Miller bought fresh bread for his old mother today and paid {sums}"
    items = [sums, names, SHORT, "Who wrote Faust?", partly]
    texts = [f"{FILLER} {item} {FILLER}" for item in items[:4]]
    texts += [sums.replace("7", "8"), names.replace("Elena", "Erik"), "Who wrote Hamlet?", "wrote Faust", names.upper(), FILLER]
    texts += [partly.replace("Miller", "Lopez").replace("12", "15")]
    assert set(leaks(spark, texts, items)) == {(0, 0), (1, 1), (2, 2), (3, 3), (8, 1), (10, 4)}


def test_whole_items_are_found_and_random_texts_kept(spark):
    rng = np.random.default_rng(4)
    text = lambda n: " ".join("".join(rng.choice(list("abcde"), 3)) for _ in range(n))
    items = [text(int(n)) for n in rng.integers(8, 40, 30)]
    texts = [f"{text(50)} {items[i % 30]} {text(9)}" if i % 2 else text(80) for i in range(120)]
    assert set(leaks(spark, texts, items)) == {(i, i % 30) for i in range(1, 120, 2)}


def test_empty_tables_and_missing_ids(spark):
    assert leaks(spark, [], [ITEM]) == leaks(spark, [ITEM], []) == {}
    rows = spark.createDataFrame([(None, ITEM), (None, FILLER), (3, ITEM), (3, ITEM)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    assert [row.text for row in decontamination.drop_leaked(rows, benchmark).collect()] == [FILLER]
