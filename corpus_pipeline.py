"""From raw documents to training sequences: filter, deduplicate, decontaminate, mask secrets and pack.

Every stage takes (spark, docs, tables_dir) and returns a DataFrame, which is written before the next one reads it. All
but the last return the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from logmotifs.llm import decontamination, jaccard_join, packing, quality_rules, secret_scan
from logmotifs.llm.jobs import WORD_TOKENIZER
from logmotifs.storage import cut_lineage, new_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the learned quality rules reject."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return quality_rules.keep_good(docs, quality_rules.learn_rules(quality_rules.labelled_examples(docs, labels)))


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, which share 80 % of their shingles of five words."""
    return jaccard_join.keep_one_of_each(docs, percent=80, length=5)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold benchmark items."""
    return decontamination.drop_leaked(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials inside the texts."""
    return secret_scan.mask(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the tokens of all documents in training sequences."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    return packing.pack(cut_lineage(packing.pieces(docs, path)))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_near_duplicate),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = new_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
