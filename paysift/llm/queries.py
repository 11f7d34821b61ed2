"""The operators applied to the tables under a root folder.

Every function takes (spark, root), reads whole tables and returns one row per
document or page unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysift.llm import (clustering, decontamination, exactdedup, hmm, importance, language, mixing, neardedup, pagetext,
                         samplepages, secrets, sharding, tokencounts, urlfilter)

#: Longest text, in tokens, that fits a model's context.
CONTEXT_TOKENS = 2048


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def fold(key: str, folds: int):
    """Split of documents by a checksum of their id, to hold some out."""
    return F.coalesce(F.crc32(F.col(key).cast("string")), F.lit(0)) % folds


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of equal texts; the largest doc_id of a group stays."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    docs = docs.withColumn("text_sha256", F.sha2(exactdedup.folded(F.col("text")), 256))
    found = exactdedup.exact_duplicates(docs, keep=("text_sha256",))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_shards(spark: SparkSession, root: str, n_shards: int = 16) -> DataFrame:
    """Shards of equal row counts with the corpus's mixture of sources."""
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, root, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    return sharding.interleaved_shards(rows, n_shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words taken from each document so that sources meet their weights."""
    rows = table(spark, root, "documents").select("doc_id", "source", mixing.word_count("text").alias("size"))
    return mixing.mix(rows).select("doc_id", "size", "source_size", "target", "taken", "copies", "source")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every text, learned from two folds of three."""
    docs = table(spark, root, "documents").select("doc_id", "text", "lang")
    model = language.train(docs.where(fold("doc_id", 3) != 1))
    found = language.identify(docs, model)
    return found.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score", "rejected")


def document_tokens(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Tokens of every text, and whether it overflows a context window."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = tokencounts.token_counts(table(spark, root, "documents"), tokenizer)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_secrets(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Where texts hold credentials or strings that look like keys."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    found = secrets.find_secrets(table(spark, root, "documents"), vocabulary)
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("known", 256).alias("base_sha256"),
                        "spans", "n_random")


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of texts that share at least 80 % of their word pairs."""
    return neardedup.near_duplicates(table(spark, root, "documents"), size=2)


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely every text is, for a model that learns from four folds of five."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    scores = hmm.score_texts(docs, docs.where(fold("doc_id", 5) != 1))
    return scores.select("doc_id", (fold("doc_id", 5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other names or numbers."""
    return decontamination.decontaminate(table(spark, root, "documents"), table(spark, root, "benchmark"))


#: Hosts and paths whose verdict is known.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page may be used, judged by its url."""
    return urlfilter.judge_urls(table(spark, root, "pages"), URL_RULES)


def vector_clusters(spark: SparkSession, root: str, k: int = 8, dims: int = 64) -> DataFrame:
    """The cluster of every whole vector, with how far apart clusters are spread."""
    members, clusters = clustering.centroid_clusters(table(spark, root, "embeddings"), k, dims)
    inertia = F.sum(F.col("inertia")).over(Window.partitionBy(F.lit(0)))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    clusters = clusters.select("cluster", F.col("inertia").alias("cluster_inertia"), inertia.alias("inertia"),
                               digest.alias("centroid_sha256"))
    return members.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia",
                                                                 "inertia", "centroid_sha256")


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """The twentieth of the documents that is most like the benchmark, by weighted chance."""
    return importance.importance_sample(table(spark, root, "documents"), table(spark, root, "benchmark"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, root, "pages")
    model = pagetext.train(samplepages.labelled_pages(spark))
    found = pagetext.extract_text(pages.select(F.struct("page_id", "url").alias("page"), "html"), model, key="page")
    return found.select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))
