"""Queries that run each operator over its whole table: ``query(spark, data_folder) -> DataFrame``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm import benchmark_leaks, bpe, code_clusters, decision_rules, importance, mixing, sharding, simhash
from meterline.llm import tag_paths, token_files, url_rules, vector_codes
from meterline.sources.storage import run_folder

LISTED_URLS = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
SHARDS = 40
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.17, "fr": 0.16, "es": 0.12}


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def tokenizer_spec(name: str) -> str:
    """The content of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def embedding_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of embedding vectors at cosine 0.9 or above."""
    return vector_codes.link_near_vectors(_table(spark, root, "embeddings"))


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from these."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    coded = bpe.encode_and_decode(docs, tokenizer_spec("word_bpe_49k.json"))
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of all documents and the verdict of the rules learned from the labels."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    rules = decision_rules.rules_from_labels(docs, _table(spark, root, "labels"))
    return decision_rules.judge_quality(docs, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def labelled_domains(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, text, domain) of labelled documents; the language is the domain."""
    sample = decision_rules.labelled_sample(docs.select("doc_id", "text", "lang"), labels, mixing.MOST_LABELLED)
    return sample.select("doc_id", "text", F.col("lang").alias("domain"))


def language_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How often to use each document so that the languages' token totals have their target weights."""
    docs = _table(spark, root, "documents")
    mixed = mixing.mix(docs.select("doc_id", "source", "text"), labelled_domains(docs, _table(spark, root, "labels")),
                       LANGUAGE_WEIGHTS)
    return mixed.select("doc_id", "source", "n_tokens", "membership", "rate", "copies")


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page URL."""
    judged = url_rules.judge_urls(_table(spark, root, "pages").select("page_id", "url"), LISTED_URLS)
    return judged.select("page_id", "host", "path", "rule", "verdict", "mined")


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Place, length and checksum of each document's ids, read back from the files they were written to."""
    folder = run_folder(spark, "token-files")
    files = token_files.write_token_files(_table(spark, root, "documents"), tokenizer_spec("byte_bpe_50k.json"), folder)
    return token_files.read_documents(files, folder).select(
        F.col("key").alias("doc_id"), "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and group of near copies of every document."""
    groups = simhash.group_near_copies(_table(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_importance(spark: SparkSession, root: str) -> DataFrame:
    """Importance weight of every document and whether resampling towards good text draws it."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return importance.resample(docs, _table(spark, root, "labels")).select("doc_id", "log_weight", "kept")


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every page."""
    pages = tag_paths.extract_text(_table(spark, root, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", "n_chars")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document, with the same mixture of sources in each shard."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, root, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.interleave(rows, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every embedding vector, with its distance, the clusters' inertia and a digest of their centroids."""
    members, clusters = code_clusters.cluster_vectors(_table(spark, root, "embeddings"))
    total = clusters.agg(F.sum("inertia")).first()[0]
    digests = clusters.select(
        "cluster", F.col("inertia").alias("cluster_inertia"), F.lit(total).cast("long").alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))
    return members.join(F.broadcast(digests), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def document_test_leaks(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document stand in passages of the benchmark, and whose passages they are."""
    docs, tests = _table(spark, root, "documents").select("doc_id", "text"), _table(spark, root, "benchmark")
    return benchmark_leaks.find_leaks(docs, tests).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
