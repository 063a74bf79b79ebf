"""Keywords bring the texts together by document once, on texts made up for the test."""

from __future__ import annotations

from meterline.operators import text


def test_words_are_counted_where_their_document_lies(spark, monkeypatch):
    plans, keep = [], text.cut_lineage
    monkeypatch.setattr(text, "cut_lineage", lambda df: plans.append(df._jdf.queryExecution().toString()) or keep(df))
    docs = spark.createDataFrame([(1, "red fox red"), (1, "fox den"), (2, "blue fox")], "doc_id long, text string")
    found = {(r.doc_id, r.word): r.tf for r in text.keywords(docs).collect()}
    assert found == {(1, "red"): 2, (1, "fox"): 2, (2, "blue"): 1, (2, "fox"): 1}
    assert "hashpartitioning(doc_id" in plans[0] and ", word#" not in plans[0].split("hashpartitioning(")[1].split(")")[0]
