"""Document text jobs: word counts, token n-grams, TF-IDF, near-duplicate search."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.text import bigrams, space_split_words, whitespace_tokens
from meterline.operators.joins import bounded_broadcast
from meterline.sources.storage import cut_lineage


def word_count(lines: DataFrame, text_column: str = "text") -> DataFrame:
    """(word, count) over all texts, words split on single spaces (case-sensitive, empty word counted)."""
    words = lines.filter(F.col(text_column).isNotNull()).select(
        F.explode(space_split_words(F.col(text_column))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def document_bigrams(docs: DataFrame) -> DataFrame:
    """Per document row: token count and consecutive token pairs."""
    tokens = whitespace_tokens(F.col("text"))
    return docs.select("doc_id", F.size(tokens).cast("int").alias("n_tokens"), bigrams(tokens).alias("bigrams"))


def tfidf(docs: DataFrame) -> DataFrame:
    """(doc_id, term, tf, idf, tfidf) with idf = ln((N + 1) / (df + 1)).

    N counts document rows; df counts the rows whose tokens contain the term;
    rows sharing a doc_id add their term counts. Term and document
    frequencies are two aggregates over the exploded tokens; N is one scalar.
    """
    n_docs = docs.count()
    tokens = whitespace_tokens(F.col("text"))
    doc_freq = (docs.select(F.explode(F.array_distinct(tokens)).alias("term"))
                .groupBy("term").agg(F.count(F.lit(1)).alias("df")))
    tf = (docs.select("doc_id", F.explode(tokens).alias("term"))
          .groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("tf")))
    idf = F.log(F.lit(float(n_docs + 1)) / (F.col("df") + 1).cast("double"))
    return (tf.join(doc_freq, "term").select("doc_id", "term", "tf", idf.alias("idf"))
            .withColumn("tfidf", F.col("tf") * F.col("idf")))


def word_sets(df: DataFrame, id_column: str) -> DataFrame:
    """(id, words): distinct lower-cased white-space tokens; empty sets dropped."""
    words = F.array_distinct(whitespace_tokens(F.col("text")))
    return df.select(F.col(id_column).alias("id"), words.alias("words")).filter(F.size("words") > 0)


# Common English, German, French and Spanish words that say little about a text.
STOP_WORDS = """
a an and are as at be by for from in is it of on that the this to was with
das den der des die ein mit und von zu
avec dans de du en et la le les pas pour que qui un une
del el las los por se y
""".split()


def keywords(docs: DataFrame, k: int = 10, stop_words: list[str] = STOP_WORDS) -> DataFrame:
    """(doc_id, rank, word, tf, weight): the ``k`` words of each document with the highest TF-IDF weight.

    Words are runs of letters, marks and digits in the lower-cased text,
    without ``stop_words``. Ties go by word. Texts are brought together by
    document once; their words are counted and the best ones picked where they lie.
    """
    n_docs = docs.count()
    found = F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}\p{M}\p{Nd}]+)"), 1)
    words = (docs.select("doc_id", "text").repartition("doc_id").select("doc_id", F.explode(found).alias("word"))
             .filter(~F.col("word").isin(stop_words)))
    tf = cut_lineage(words.groupBy("doc_id", "word").agg(F.count(F.lit(1)).alias("tf")))
    df = cut_lineage(tf.groupBy("word").agg(F.count(F.lit(1)).alias("df")))
    idf = F.log(F.lit(float(n_docs + 1)) / (F.col("df") + 1))
    weighted = tf.join(bounded_broadcast(df), "word").withColumn("weight", F.col("tf") * idf)
    rank = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.desc("weight"), "word"))
    return weighted.withColumn("rank", rank).filter(F.col("rank") <= k).select("doc_id", "rank", "word", "tf", "weight")
