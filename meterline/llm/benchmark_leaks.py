"""Finding and removing passages of test sets in training documents.

A window is a run of test words that must not occur in training text. Every
window of ``n`` words in a document covers a whole block of about n/2 words
that starts at a multiple of the block's length. So only these blocks of a
document are looked up, in a broadcast hash table of all runs of that length
in the tests; each hit is then verified word by word for all windows around it.
The texts are only scanned and never shuffled; hits are narrow rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.llm.batches import quoted, without
from meterline.operators.joins import bounded_broadcast
from meterline.sources.storage import cut_lineage

WINDOW = 10
MOST_RUNS = 1_000_000  # runs of test words that are broadcast at once; more take further scans of the documents
BETWEEN = "".join(chr(c) for c in range(128) if not chr(c).isalnum())  # ASCII characters that end a word
BETWEEN_PATTERN = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"  # the same, for character classes
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDED = ["n_words", "n_hit", "items", "spans"]


def words_of(text: F.Column) -> F.Column:
    """The words of a text: runs of ASCII letters, digits and all other characters beyond ASCII, with A to Z in lower case."""
    plain = F.translate(F.coalesce(text, F.lit("")), UPPER + BETWEEN, LOWER + " " * len(BETWEEN))
    return F.array_remove(F.split(plain, " "), "")


def _runs(words: str, length: int, step: int) -> str:
    """SQL for the runs of ``length`` words that start at every ``step``-th word, as (at, run): place and hash."""
    run = ", ".join(f"get({words}, {step} * i + {k})" for k in range(length))
    count = f"(size({words}) - {length}) div {step}"
    return (f"if(size({words}) < {length}, array(), transform(sequence(0, {count}), "
            f"i -> struct({step} * i as at, xxhash64({length}, {run}) as run)))")


def _tests(tests: DataFrame, item: str, text: str, window: int) -> DataFrame:
    """(item, test_words, width, block) per distinct test with words; short ones are one window."""
    found = tests.select(F.col(item).cast("string").alias("item"), words_of(F.col(text)).alias("test_words")).distinct()
    return (found.filter(F.size("test_words") > 0).withColumn("width", F.least(F.size("test_words"), F.lit(window)))
            .withColumn("block", F.expr("(width + 1) div 2")))


def _windows(docs: DataFrame, tests: DataFrame) -> DataFrame:
    """(id, first, last, item) for every window of ``tests`` in ``docs`` (id, text); last is one beyond it."""
    tests = cut_lineage(tests.withColumn("test", F.xxhash64("item", "test_words")))
    blocks = sorted(r["block"] for r in tests.select("block").distinct().collect())  # at most half a window's length
    if not blocks:
        return docs.select("id", F.lit(0).alias("first"), F.lit(0).alias("last"), F.lit("").alias("item")).limit(0)
    runs = cut_lineage(_union([
        tests.filter(F.col("block") == b).selectExpr("test", f"explode({_runs('test_words', b, 1)}) as r")
        .select("test", F.col("r.run").alias("run"), F.col("r.at").alias("place")) for b in blocks]))
    parts = -(-runs.count() // MOST_RUNS)
    texts = docs.select("id", words_of(F.col("text")).alias("words"))
    # A step of its own, so that exploding and joining are compiled together and pass texts on by reference.
    looked_up = (texts.selectExpr("id", "words", f"concat({', '.join(_runs('words', b, b) for b in blocks)}) as runs")
                 .selectExpr("id", "words", "explode_outer(runs) as r"))
    hits = _union([
        looked_up.join(F.broadcast(runs.filter(F.pmod("run", F.lit(parts)) == part)), F.col("r.run") == F.col("run"))
        .join(F.broadcast(tests), "test")
        .selectExpr("id", "r.at as at", "item", "width", """explode(filter(sequence(block - width, 0), d -> forall(
            sequence(d, d + width - 1), k -> coalesce(get(words, r.at + k) = get(test_words, place + k), false)))) as d""")
        for part in range(parts)])
    return hits.selectExpr("id", "at + d as first", "at + d + width as last", "item")


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def find_leaks(docs: DataFrame, tests: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
               test_text: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` with n_words, n_hit, items and spans of what they share with ``tests``.

    A window is ``window`` consecutive words of a test, or a shorter test as a
    whole. ``n_hit`` counts the document's words inside any window that occurs
    there, ``items`` are the keys of its tests as sorted texts, and ``spans``
    the places of these words as (first, last), from 0, last being one beyond.
    Null texts have no words; tests without words are never found; tests that
    share a key are one item; those without a key count in ``n_hit`` only.
    Repeated documents are each judged. Columns of ``docs`` that share a name with an added one are
    replaced. No tests or no hits give 0 and empty arrays.
    """
    same = F.struct(F.col(key), F.xxhash64(text))
    found = cut_lineage(_windows(docs.select(same.alias("id"), F.col(text).alias("text")),
                                 _tests(tests, item, test_text, window)).distinct())
    before = Window.partitionBy("id").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (found.select("id", "first", "last").distinct()
              .withColumn("first", F.greatest("first", F.max("last").over(before))).filter("first < last")
              .groupBy("id").agg(F.sum(F.col("last") - F.col("first")).alias("n_hit"),
                                 F.array_sort(F.collect_list(F.struct("first", "last"))).alias("spans")))
    items = found.groupBy("id").agg(F.array_sort(F.collect_set("item")).alias("items"))
    leaks = cut_lineage(pieces.join(items, "id").withColumnRenamed("id", "_leaked"))
    kept = [quoted(c) for c in without(docs, ADDED)]
    judged = docs.select(*kept, same.alias("_document"), F.size(words_of(F.col(text))).cast("long").alias("n_words"))
    return judged.join(bounded_broadcast(leaks), F.col("_document") == F.col("_leaked"), "left").select(
        *kept, "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("spans", F.array().cast("array<struct<first:int,last:int>>")).alias("spans"))


def remove_leaks(found: DataFrame, text: str = "text", whole_documents: bool = False) -> DataFrame:
    """The result of ``find_leaks`` without the leaked words, or without the documents that hold any.

    A leaked word goes together with what stands between it and the next word;
    all other characters stay as they are.
    """
    if whole_documents:
        return found.filter("n_hit = 0")
    lead = F.regexp_extract(text, f"^[{BETWEEN_PATTERN}]*", 0)
    pieces = F.regexp_extract_all(text, F.lit(f"[^{BETWEEN_PATTERN}]+[{BETWEEN_PATTERN}]*"), F.lit(0))
    clean = F.filter(pieces, lambda piece, at: ~F.exists("spans", lambda s: (s["first"] <= at) & (at < s["last"])))
    return found.withColumn(text, F.when(F.col("n_hit") > 0, F.concat(lead, F.array_join(clean, ""))).otherwise(F.col(text)))
