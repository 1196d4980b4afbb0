"""The operators applied to a folder of corpus tables (``documents``, ``pages``, ``labels``).

Each function takes ``(spark, folder)`` and covers its whole table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import context_tree, merkle_tree, quality_ratio, repeats, secret_scan, set_join, source_mix, token_transducer, url_filter, warc_archive, word_codec
from skyledger.plans.storage import shared_dir

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"

#: Which pages a crawl may use: host (with its subdomains), start of the path, verdict.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that the environment variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page as a WARC record with payloads stored once, and list the records read back."""
    archive = f"{shared_dir(spark)}/warc-{uuid.uuid4().hex}"
    warc_archive.write_archive(spark.read.parquet(f"{folder}/pages.parquet"), archive)
    return warc_archive.archive_index(spark, archive)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle fingerprints of every document and of an edited copy, compared with each other and the next document."""
    return merkle_tree.compare_with_next(documents(spark, folder))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document when each repeated 400-byte string is removed."""
    return repeats.remove_repeats(documents(spark, folder))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents: Jaccard similarity of five-word shingles of 0.8 or more."""
    return set_join.near_duplicate_groups(documents(spark, folder))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a context tree and under word counts, trained on six of seven folds."""
    return context_tree.score_documents(documents(spark, folder))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, with their places."""
    return secret_scan.secret_report(documents(spark, folder))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of byte-level BPE tokens of every document."""
    return token_transducer.count_tokens(documents(spark, folder), tokenizer_path(BYTE_TOKENIZER))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document and whether the rules keep it."""
    texts = documents(spark, folder)
    model = quality_ratio.fit_quality(texts, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality_ratio.judge(texts.select("doc_id", "text"), model).select("doc_id", "quality_facts.*")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text decoded from them."""
    return word_codec.round_trip(documents(spark, folder), tokenizer_path(WORD_TOKENIZER))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    plan = source_mix.mix_plan(documents(spark, folder))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path and verdict of every page's URL, with the rule that decides."""
    rows = [F.struct(*[F.lit(v).alias(n) for n, v in zip(("host", "path", "verdict"), rule)]) for rule in URL_RULES]
    rules = spark.range(1).select(F.inline(F.array(*rows)))
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return url_filter.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
