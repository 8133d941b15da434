"""Corpus jobs over stored tables: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmotifs import storage
from logmotifs.llm import byte_repeats, clustering, decontamination, jaccard_join, language_id, merkle, packing, personal_data, quality_classifier, quality_rules, secret_scan, sharding, word_repeats

from logmotifs.llm.columns import held_out

WORD_TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether the learned quality rules keep it."""
    documents = _table(spark, tables_dir, "documents")
    examples = quality_rules.labelled_examples(documents, _table(spark, tables_dir, "labels"))
    judged = quality_rules.judge(documents, quality_rules.learn_rules(examples))
    first = ["doc_id", *quality_rules.COUNTS[:5], "base_failed", "kept"]
    return judged.select(*first, *(name for name in judged.columns if name not in first))


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of credentials in every document."""
    return secret_scan.scan(_table(spark, tables_dir, "documents"))


def pack_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's tokens placed in training sequences of at most 4096 tokens.

    tokenizer_dir: the folder of tokenizer files, by default the one that TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    return packing.pack(storage.cut_lineage(packing.pieces(_table(spark, tables_dir, "documents"), path)))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document by compression, with held-out documents marked."""
    documents = _table(spark, tables_dir, "documents")
    found = language_id.identify(documents, language_id.learn_dictionaries(documents))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "rejected")


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is of good quality, with held-out documents marked."""
    documents = _table(spark, tables_dir, "documents")
    model = quality_classifier.fit(documents, _table(spark, tables_dir, "labels"))
    scored = quality_classifier.score(documents, model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, none above 64 MiB of text."""
    return sharding.shard(_table(spark, tables_dir, "documents"))


def drop_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document lie in passages of 35 words that occur again, and a digest of the others."""
    kept = word_repeats.remove_repeated_words(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def drop_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes of every document lie in strings of 50 bytes that an earlier document has, and a digest of the others."""
    kept = byte_repeats.remove_repeated_bytes(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, also one with other numbers, names or units."""
    return decontamination.find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of near duplicates that every document belongs to."""
    return jaccard_join.near_duplicates(_table(spark, tables_dir, "documents")).drop("text_key")


def prove_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in the Merkle manifest, checked against a copy in which some documents are changed.

    In that copy every document whose id has a CRC-32 that 7 divides counts one character more; these must not verify.
    """
    fields = {name: F.col(name) for name in merkle.FIELDS}
    changed = merkle.leaf(fields | {"n_chars": F.col("n_chars") + 1})
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    claims = {"claimed": F.when(chosen & F.col("n_chars").isNotNull(), changed)}
    proofs = merkle.manifest(_table(spark, tables_dir, "documents"), claims)
    result = proofs.select(
        "doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("proof")).alias("proof_sha256"),
        merkle.folded(F.coalesce("claimed", "leaf"), F.col("proof")).alias("folded_root"),
    )
    return result.withColumn("verified", F.col("folded_root") == F.col("root"))


def cluster_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every usable embedding, with digests of the centroids that the clusters ended with."""
    found = clustering.cluster(_table(spark, tables_dir, "embeddings"))
    digest = F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256")
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest)


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of personal data in every document."""
    documents = _table(spark, tables_dir, "documents")
    return personal_data.scan(documents, personal_data.learn(documents))
