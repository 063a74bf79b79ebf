"""Test passages in documents against a plain search in Python, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from meterline.llm import benchmark_leaks, queries

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
A_TO_Z = {u: u + 32 for u in range(65, 91)}


def _words(text):
    return WORD.findall((text or "").translate(A_TO_Z))


def _leaks(docs, tests, window=10):
    windows = {}
    for item, text in tests:
        words = _words(text)
        width = min(window, len(words))
        for i in range(len(words) - width + 1 if width else 0):
            windows.setdefault(tuple(words[i:i + width]), set()).add(str(item))
    found = {}
    for key, text in docs:
        words, hit, items = _words(text), set(), set()
        for width in {len(w) for w in windows}:
            for i in range(len(words) - width + 1):
                if owners := windows.get(tuple(words[i:i + width])):
                    hit |= set(range(i, i + width))
                    items |= owners
        found[key] = (len(words), len(hit), sorted(items))
    return found


def _made_up(seed):
    """Documents of few different words with passages of the tests, whole, cut short or changed."""
    draw = random.Random(seed)
    text = lambda n: "".join(draw.choice(["Alpha", "beta", "x1", "é", "Ωm", "Zz"]) + draw.choice([" ", ", ", "\n", "--"]) for _ in range(n))
    tests = [(i, text(n)) for i, n in enumerate([10, 11, 14, 25, 9, 8, 7, 6, 30])]
    docs = [(i, text(draw.randrange(60))) for i in range(60)]
    for i, (_, passage) in enumerate(tests * 4):
        words = passage.split(" ")
        docs.append((100 + i, text(draw.randrange(12)) + " ".join(words[i % 5:]).upper() + " " + text(draw.randrange(12))))
    odd = [(900, None), (901, ""), (902, "..."), (903, tests[0][1]), (904, tests[0][1]), (905, "x " * 50_000 + tests[3][1])]
    return docs + odd, tests + [(50, None), (51, "!"), (52, tests[1][1])]


def test_leaks_equal_a_plain_search(spark):
    docs, tests = _made_up(7)
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("Items", F.lit(1)).withColumn("id", F.lit(2))
    leaks = benchmark_leaks.find_leaks(table, spark.createDataFrame(tests, "item_id long, text string"))
    assert leaks.columns == ["doc_id", "text", "id", "n_words", "n_hit", "items", "spans"]
    rows = leaks.collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in rows} == _leaks(docs, tests)
    assert all(sum(s["last"] - s["first"] for s in r["spans"]) == r["n_hit"] for r in rows)


def test_many_runs_take_several_scans(spark, monkeypatch):
    monkeypatch.setattr(benchmark_leaks, "MOST_RUNS", 20)
    docs, tests = _made_up(8)
    leaks = benchmark_leaks.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                       spark.createDataFrame(tests, "item_id long, text string"))
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in leaks.collect()} == _leaks(docs, tests)


def test_removing_leaks(spark):
    test = "one two three four five six seven eight nine ten"
    docs = [(1, f"(Keep this: {test.title()}! And  this.)"), (2, "clean"), (3, test), (3, test), (None, test), (5, None)]
    found = benchmark_leaks.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                       spark.createDataFrame([("a", test)], "item_id string, text string"))
    cut = sorted(((r["doc_id"] or 0, r["text"]) for r in benchmark_leaks.remove_leaks(found).collect()), key=str)
    assert cut == [(0, ""), (1, "(Keep this: And  this.)"), (2, "clean"), (3, ""), (3, ""), (5, None)]
    whole = benchmark_leaks.remove_leaks(found, whole_documents=True)
    assert sorted(r["doc_id"] for r in whole.collect()) == [2, 5]


def test_no_documents_or_no_tests(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    tests = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r)[2:] for r in benchmark_leaks.find_leaks(docs, tests).collect()] == [(2, 0, [], [])]
    assert benchmark_leaks.find_leaks(docs.limit(0), spark.createDataFrame([(1, "a")], tests.schema)).count() == 0


def test_leak_query_equals_a_plain_search(spark, small):
    table = lambda name: [tuple(r) for r in spark.read.parquet(f"{small}/{name}.parquet").select(*columns[name]).collect()]
    columns = {"documents": ("doc_id", "text"), "benchmark": ("item_id", "text")}
    want = _leaks(table("documents"), table("benchmark"))
    rows = queries.document_test_leaks(spark, small).collect()
    assert len(rows) == len(want)
    for r in rows:
        n_words, n_hit, items = want[r["doc_id"]]
        assert tuple(r)[1:] == (n_words, n_hit, len(items), hashlib.sha256(",".join(items).encode()).hexdigest(), n_hit > 0)
