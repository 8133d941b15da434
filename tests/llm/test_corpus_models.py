"""Packing, language identification and quality models on small tables built here."""

import os
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logmotifs import storage
from logmotifs.llm import language_id, packing, quality_classifier, quality_rules
from logmotifs.llm.columns import held_out

ODD_TEXTS = [None, "", "  \n\t ", "one", "a  b c\x0bd <|endoftext|> Été it's 42!", "same text", "same text", "word " * 9000, "x" * 30_000]
WORDS = {"aa": "tor mil sen dak ruv pol", "bb": "eesh oomi iyal aahu uuri oolu"}  # two made-up languages


def table(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def documents(spark, texts):
    return table(spark, [(i, text, i, "x") for i, text in enumerate(texts)], "doc_id long, text string, length int, part string")


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_packed_pieces_hold_every_token(spark, tokenizer_path):
    cut = storage.cut_lineage(packing.pieces(documents(spark, ODD_TEXTS), tokenizer_path))
    rows = packing.pack(cut).collect()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for i, text in enumerate(ODD_TEXTS):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        own = sorted((row for row in rows if row.doc_id == i), key=lambda row: row.piece)
        assert [row.start for row in own] == list(range(0, len(ids), 4096))
        assert [(row.length, row.ids_crc32) for row in own] == [(len(x), crc32(x)) for x in np.split(ids, range(4096, len(ids), 4096))]
    assert_gapless(rows)


def test_large_vocabulary_is_tokenized_once(tokenizer_path):
    vocabulary = packing.Vocabulary(tokenizer_path)
    texts = [" ".join(map(str, range(250_000))).encode(), b"17 249999"]
    for text in texts:
        ids, _ = vocabulary.encode(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
        assert len(vocabulary.hashes) == 250_000
    assert list(ids) == Tokenizer.from_file(tokenizer_path).encode("17 249999", add_special_tokens=False).ids


def assert_gapless(rows):
    sequences = {}
    for row in rows:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for parts in sequences.values():
        ends = np.cumsum([0, *(size for _, size in sorted(parts))])
        assert [at for at, _ in sorted(parts)] == list(ends[:-1]) and ends[-1] <= 4096
    return len(sequences)


def test_partitions_with_a_gap_exchange_pieces(spark, monkeypatch):
    monkeypatch.setattr(packing, "PARTITION_PIECES", 100)
    halves = np.random.default_rng(5).integers(1400, 2048, 200)
    lengths = np.concatenate((halves, 4096 - halves))  # pairs that fill a sequence, dealt to different partitions
    rows = [(i, 0, 0, int(n), i) for i, n in enumerate(lengths)]
    cut = table(spark, rows, packing.PIECES)
    packed = packing.pack(cut).collect()
    assert sorted(row.doc_id for row in packed) == list(range(400))
    assert 200 <= assert_gapless(packed) <= assert_gapless(packing.pack(cut, rounds=1).collect())


def test_bound_never_exceeds_a_packing():
    rng = np.random.default_rng(3)
    for _ in range(200):
        lengths = rng.integers(1, 33, rng.integers(1, 40))
        sequence, _ = packing.best_fit_decreasing(lengths, 32)
        assert packing.least_sequences(lengths, 32) <= sequence.max() + 1
        assert np.bincount(sequence, lengths).max() <= 32


def made_up_corpus(spark, seed=0):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(300):
        lang = "aa" if i % 3 else "bb"
        words = rng.choice(WORDS[lang].split(), 60 + i % 50)
        good = i % 4 > 0
        text = " ".join(f"{a}{b}" for a, b in zip(words[::2], words[1::2], strict=False))
        rows.append((i, text if good else text.replace(" ", "### "), lang, int(good)))
    return table(spark, rows, "doc_id long, text string, lang string, quality int")


def test_language_of_held_out_documents(spark):
    corpus = made_up_corpus(spark)
    known = language_id.learn_dictionaries(corpus)
    rows = language_id.identify(corpus, known).join(corpus.where(held_out(corpus.doc_id)), "doc_id").collect()
    assert len(rows) > 30 and np.mean([row.lang == row.lang_pred for row in rows]) > 0.95
    texts = [*ODD_TEXTS, "12 -- 3", "12 ½", "½²"]
    odd = language_id.identify(documents(spark, texts), known).orderBy("doc_id").collect()
    assert [row.lang_pred == "und" for row in odd] == [text is None or not any(map(str.isalpha, text)) for text in texts]
    assert all(0 <= row.score <= 1 for row in odd)
    assert language_id.identify(corpus, language_id.learn_dictionaries(corpus.limit(0))).where("lang_pred != 'und'").count() == 0


def test_languages_are_learned_behind_a_shared_header(spark):
    corpus = made_up_corpus(spark)
    header = "all of these pages open with the same notice " * 25
    known = language_id.learn_dictionaries(corpus.withColumn("text", F.concat(F.lit(header), F.repeat("text", 10))))
    rows = language_id.identify(corpus, known).join(corpus, "doc_id").collect()
    assert np.mean([row.lang == row.lang_pred for row in rows]) > 0.95


def test_quality_scores_of_held_out_documents(spark):
    corpus = made_up_corpus(spark)
    model = quality_classifier.fit(corpus, corpus.select("doc_id", "quality"))
    rows = quality_classifier.score(corpus, model).join(corpus.where(held_out(corpus.doc_id)), "doc_id").collect()
    assert np.mean([row.predicted == row.quality for row in rows]) > 0.95
    odd = quality_classifier.score(documents(spark, ODD_TEXTS), model).collect()
    assert len(odd) == len(ODD_TEXTS) and all(0 <= row.score <= 1 for row in odd)
    nothing = quality_classifier.fit(corpus.limit(0), corpus.select("doc_id", "quality"))
    assert {row.score for row in quality_classifier.score(corpus, nothing).collect()} == {0.5}


def plain_counts(text):
    import re

    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    grams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    again = {i + k for i, gram in enumerate(grams) if grams.count(gram) > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again)


def test_text_counts_agree_with_plain_python(spark):
    texts = [*ODD_TEXTS[:7], "a b c a b c a\n\nb\nb\n b", "x x x x x", "é #1 |𝄞|\r\né #1 |𝄞|\r\n", "a b c d a b", "w " * 300]
    rows = quality_rules.judge(documents(spark, texts), []).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == plain_counts(text), text
        assert row.base_failed == (row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words) != row.kept


def test_rules_reject_what_labels_mark(spark):
    corpus = made_up_corpus(spark).selectExpr("doc_id", "concat_ws(' ', text, text, reverse(text)) text", "quality")
    longer = corpus.selectExpr("doc_id", "array_join(transform(split(text, ' '), (w, i) -> concat(w, i)), ' ') text", "quality")
    rules = quality_rules.learn_rules(quality_rules.labelled_examples(longer, longer.select("doc_id", "quality")))
    kept = quality_rules.keep_good(longer, rules).collect()
    assert rules and kept and {row.quality for row in kept} == {1}
    assert quality_rules.learn_rules([]) == []
