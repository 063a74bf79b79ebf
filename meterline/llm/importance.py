"""Quality filtering by importance resampling with hashed n-gram models.

Words and word pairs fall into a fixed number of buckets. One distribution
over the buckets comes from documents labelled good, one from all documents;
a text's log weight is the log ratio of its probabilities under the two. With
Gumbel noise added to the log weights, taking the k largest draws k documents
without replacement in proportion to their weights.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.batches import add_columns, utf8
from meterline.llm.decision_rules import labelled_sample
from meterline.llm.ranking import with_positions
from meterline.llm.words import sequences, word_numbers
from meterline.sources.storage import cut_lineage

BUCKETS = 1 << 14
MOST_LABELLED = 20_000
SEED = 23


def _buckets(text: bytes) -> np.ndarray:
    numbers = word_numbers(text)
    return (np.concatenate([numbers, sequences(numbers, 2)]) % np.uint64(BUCKETS)).astype(np.int64)


def _bucket_counts(df: DataFrame, text: str) -> np.ndarray:
    """Occurrences of each bucket in all texts of ``df``; each task sends one row per bucket."""
    def count(batches):
        found = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for raw in utf8(batch.column(0)):
                found += np.bincount(_buckets(raw), minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(range(BUCKETS), pa.int32()), pa.array(found)], names=["bucket", "n"])

    total = np.zeros(BUCKETS)
    rows = df.select(text).mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for bucket, n in rows.collect():  # a fixed number of rows
        total[bucket] = n
    return total


def _strict(labels: DataFrame) -> DataFrame:
    """``labels`` in which toxic documents are not good, whatever their quality."""
    return labels.withColumn("quality", F.when(F.col("toxic") == 1, 0).otherwise(F.col("quality")))


def learn_ratios(df: DataFrame, labels: DataFrame, text: str = "text") -> np.ndarray:
    """Log ratio of each bucket's probability: documents labelled good and not toxic against all of ``df``.

    The good ones are at most ``MOST_LABELLED``; the raw counts cover every text.
    """
    good = labelled_sample(df.select("doc_id", text), _strict(labels), MOST_LABELLED).filter("quality = 1")
    target = _bucket_counts(good, text) + 1
    raw = _bucket_counts(df, text) + 1
    return np.log(target / target.sum()) - np.log(raw / raw.sum())


def add_weights(df: DataFrame, ratios: np.ndarray, text: str = "text") -> DataFrame:
    """``df`` with the double ``log_weight`` of each whole text; texts without words weigh 0."""
    def start():
        return lambda texts: [pa.array([float(ratios[_buckets(raw)].sum()) for raw in utf8(texts)], pa.float64())]

    return add_columns(df, [text], "log_weight double", start)


def _noisy(key: str) -> F.Column:
    """The log weight plus Gumbel noise that depends on the key alone."""
    even = (F.shiftrightunsigned(F.xxhash64(F.lit(SEED), F.col(key)), 11) + 0.5) / float(1 << 53)
    return F.col("log_weight") - F.log(-F.log(even))


def _good_count(weights: DataFrame, labels: DataFrame) -> int:
    """How many documents weigh at least as much as the cut that best tells labelled good from bad or toxic ones."""
    rows = labelled_sample(weights, _strict(labels), MOST_LABELLED).select("log_weight", "quality").orderBy("log_weight").toArrow()
    good = np.asarray(rows.column("quality")) == 1
    values = np.asarray(rows.column("log_weight"))
    if not len(good):
        return weights.count()
    wrong = np.concatenate([[0], np.cumsum(good)]) + np.concatenate([np.cumsum(~good[::-1])[::-1], [0]])
    at = int(np.argmin(wrong))
    cut = -np.inf if at == 0 else (values[at - 1] + values[at]) / 2 if at < len(values) else np.inf
    return weights.filter(F.col("log_weight") >= float(cut)).count()


def resample(df: DataFrame, labels: DataFrame, keep: int | None = None, text: str = "text") -> DataFrame:
    """``df`` with ``log_weight`` and ``kept``, true for the ``keep`` documents drawn by Gumbel top-k.

    Without ``keep``, as many are drawn as weigh enough to be good, going by
    the labels. Ties go to the smaller doc_id; rows that share a doc_id and a
    text are drawn together. A null text has no words. The texts are read once more
    for the verdict instead of being shuffled. An empty table gives an empty
    result; columns of the added names are replaced.
    """
    ratios = learn_ratios(df, labels, text)
    weights = cut_lineage(add_weights(df.select("doc_id", text), ratios, text).select("doc_id", "log_weight"))
    keep = _good_count(weights, labels) if keep is None else keep
    order = with_positions(weights.select((-_noisy("doc_id")).alias("_late"), "doc_id"), ["_late", "doc_id"], "_place")
    last = order.filter(F.col("_place") == min(keep, weights.count()) - 1).first()
    weighed = add_weights(df, ratios, text)
    if last is None:
        return weighed.withColumn("kept", F.lit(False))
    late = -_noisy("doc_id")
    return weighed.withColumn("kept", (late < last["_late"]) | (
        (late == last["_late"]) & F.coalesce(F.col("doc_id") <= last["doc_id"], F.col("doc_id").isNull())))
