"""Prepare a corpus of documents for training a language model.

The stages run in order over everything that the one before kept: drop documents that
fail the quality rules, keep one document of each group of near duplicates, take secrets
out of the texts, mix the sources to their target sizes, and encode the texts.  Each stage's
result is written as Parquet to the cluster's shared folder and read again, so a lost
executor or a failed stage never repeats an earlier one.

All stages but the last return the columns of ``documents``; the last returns token ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import quality_ratio, queries, secret_scan, set_join, source_mix, word_codec
from skyledger.plans.storage import shared_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, with the ratio fitted to the ``labels`` of the folder."""
    model = quality_ratio.fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality_ratio.judge(docs, model).filter("quality_facts.kept").select(*docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates, that with the smallest ``doc_id``, also where ids repeat or are null."""
    return set_join.one_of_each_group(docs)


def take_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    return secret_scan.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as many times as the mix of sources takes it: not at all, once or twice."""
    return source_mix.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``source``, ``token_ids`` and ``n_tokens`` of every row."""
    ids = word_codec.encode_column("text", queries.tokenizer_path(queries.WORD_TOKENIZER))
    return docs.select("doc_id", "source", ids.alias("token_ids")).withColumn("n_tokens", F.size("token_ids").cast("bigint"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_distinct),
    ("secrets", take_out_secrets),
    ("source mix", mix_sources),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder and return the encoded corpus."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
