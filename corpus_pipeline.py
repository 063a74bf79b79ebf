"""From raw documents to token ids: quality, near copies, language mixture and encoding, stage by stage.

Each stage takes (spark, docs, data folder) and returns the documents it keeps,
with the columns of the documents table; the last one returns their ids. The
folder also holds the documents and labels tables that the learned stages need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm import bpe, decision_rules, importance, mixing, queries, simhash
from meterline.sources.storage import cut_lineage


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def _labels(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/labels.parquet")


def keep_important(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents drawn by importance resampling towards text labelled good."""
    return importance.resample(docs, _labels(spark, root)).filter("kept").select(docs.columns)


def keep_by_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the base limits and the quality rules learned from all labelled documents.

    An earlier stage may have left few bad ones in ``docs`` to learn from.
    """
    rules = decision_rules.rules_from_labels(_documents(spark, root), _labels(spark, root))
    return decision_rules.judge_quality(docs, rules).filter("kept").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_copies(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document at least once, those of languages short of their target weight more often."""
    labelled = queries.labelled_domains(docs, _labels(spark, root))
    mixed = mixing.mix(docs, labelled, queries.LANGUAGE_WEIGHTS)
    return mixing.repeat_rows(mixed).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """(doc_id, source, lang, n_tokens, ids): packed token ids of every document."""
    coded = bpe.encode_and_decode(docs, queries.tokenizer_spec("word_bpe_49k.json"))
    return coded.select("doc_id", "source", "lang", "n_tokens", "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality classifier", keep_important),
    ("quality rules", keep_by_rules),
    ("near copies", drop_near_copies),
    ("language mixture", mix_languages),
    ("token ids", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table, each written and read again before the next."""
    docs = _documents(spark, root)
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, root))
    return docs
