"""Operators on texts against brute force, exact round trips and held-out labels, on rows made up for the tests."""

from __future__ import annotations

import os
import re
import zlib
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

import corpus_pipeline
from meterline.llm import bpe, decision_rules, importance, mixing, simhash, token_files

ODD_TEXTS = [None, "", " \n\t ", "one", "Two  words", "\u00c9t\u00e9, \u4e2d\u6587 \U0001f600 it's 12.5%\u00a0\x1cend",
             "x<|endoftext|>y", "same same same " * 40, "same same same " * 40, "word " * 30_000]


def _tokenizer(name: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def odd_rows(spark):
    rows = [(i, t, "en", 1) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, N_TOKENS int").repartition(3).cache()


def test_encoding_equals_the_library_and_decodes(odd_rows):
    spec = _tokenizer("word_bpe_49k.json")
    known = Tokenizer.from_str(spec)
    for row in bpe.encode_and_decode(odd_rows, spec).collect():
        ids = known.encode(row["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids and row["n_tokens"] == len(ids)
        assert row["decoded"] == known.decode(ids, skip_special_tokens=False)


def test_token_files_give_back_every_document(spark, odd_rows, scratch):
    spec, folder = _tokenizer("byte_bpe_50k.json"), f"{scratch}/token-files"
    known = Tokenizer.from_str(spec)
    files = token_files.write_token_files(odd_rows, spec, folder, length=4)  # many batches in one file
    rows = {r["key"]: r for r in token_files.read_documents(files, folder).collect()}
    start = 0
    for i, text in enumerate(ODD_TEXTS):
        ids = [*known.encode(text or "", add_special_tokens=False).ids, token_files.END]
        assert rows[i]["start"] == start and np.frombuffer(rows[i]["ids"], "<u4").tolist() == ids
        start += len(ids)
    empty = token_files.write_token_files(odd_rows.limit(0), spec, f"{folder}-none")
    assert token_files.read_documents(empty, f"{folder}-none").count() == 0


def _statistics(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    places: dict[tuple, list[int]] = {}
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i:i + 8]), []).append(i)
    repeated = {j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def test_text_statistics_equal_a_plain_count(odd_rows):
    for row in decision_rules.text_statistics(odd_rows).collect():
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"],
                row["n_repeat_words"]) == _statistics(row["text"])


def test_rules_find_a_planted_conjunction_and_hold_out():
    rng = np.random.default_rng(1)
    table = {"symbols_per_word": rng.random(4000), "capital_share": rng.random(4000)}
    bad = (table["symbols_per_word"] > 0.7) & (table["capital_share"] <= 0.4)
    half = {k: v[:2000] for k, v in table.items()}
    rules = decision_rules.learn_rules(half, bad[:2000])
    told = np.zeros(4000, bool)
    for rule in rules:
        told |= np.logical_and.reduce([t.holds(table) for t in rule])
    assert (told == bad)[2000:].mean() > 0.97
    assert decision_rules.learn_rules(half, np.zeros(2000, bool)) == []


def _noisy_corpus(spark):
    """Made-up texts: even ids are plain words, every sixth is full of symbols."""
    rng = np.random.default_rng(2)
    words = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join(w + ("$$$" if i % 6 == 5 else "") for w in rng.choice(words, 60))) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 6 != 5), 0) for i in range(0, 300)], "doc_id long, quality int, toxic int")
    return docs, labels


def test_quality_operators_judge_unlabelled_documents(spark):
    docs, labels = _noisy_corpus(spark)
    ruled = decision_rules.judge_quality(docs, decision_rules.rules_from_labels(docs, labels))
    drawn = importance.resample(docs, labels)
    for judged in (ruled, drawn):
        held_out = [r["kept"] == (r["doc_id"] % 6 != 5) for r in judged.filter("doc_id >= 300").collect()]
        assert sum(held_out) >= 0.97 * len(held_out)
    assert importance.resample(docs, labels, keep=50).filter("kept").count() == 50
    assert importance.resample(docs.limit(0), labels).count() == 0


def test_resampling_makes_no_room_for_toxic_documents(spark):
    docs, labels = _noisy_corpus(spark)
    toxic = labels.selectExpr("doc_id", "1 as quality", "1 - quality as toxic")
    held_out = [r["kept"] == (r["doc_id"] % 6 != 5) for r in importance.resample(docs, toxic).filter("doc_id >= 300").collect()]
    assert sum(held_out) >= 0.97 * len(held_out)


def test_quality_rules_are_learned_from_documents_that_an_earlier_stage_dropped(spark, scratch):
    rng = np.random.default_rng(8)
    words = [f"{a}{b}word" for a in "abcdefghij" for b in "abcdefghij"]
    texts = [" ".join(["the", "and", "of", "to", *rng.choice(words, 80)]) for _ in range(600)]
    rows = [(i, " ".join(w if w in ("the", "and", "of", "to") or i % 3 else w.upper() for w in t.split()))
            for i, t in enumerate(texts)]  # made up: every third is in capitals
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs.write.parquet(f"{scratch}/rules/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(
        f"{scratch}/rules/labels.parquet")
    left = docs.filter("doc_id % 3 > 0 or doc_id >= 400")
    kept = {r["doc_id"] for r in corpus_pipeline.keep_by_rules(spark, left, f"{scratch}/rules").collect()}
    assert kept == {i for i in range(600) if i % 3}


def _fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = [rng.choice([f"w{i}" for i in range(500)], 300).tolist() for _ in range(12)]
    texts = [*ODD_TEXTS[:6]]
    for words in base:
        for _ in range(8):
            changed = list(words)
            changed[rng.integers(300)] = "Changed"
            texts.append(" ".join(changed))
    prints = list(map(_fingerprint, texts))
    group = list(range(len(texts)))
    for _ in texts:
        for i, j in combinations(range(len(texts)), 2):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                group[i] = group[j] = min(group[i], group[j])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in simhash.group_near_copies(docs).collect()}
    assert [rows[i]["fingerprint"] % (1 << 64) for i in range(len(texts))] == prints
    assert [rows[i]["component_id"] for i in range(len(texts))] == group
    assert {r["doc_id"] for r in simhash.drop_near_copies(docs).collect()} == set(group)


def test_thresholds_keep_the_pigeonhole_law():
    _, limits = simhash.thresholds([21, 21, 22], [5.0, 900.0, 5.0], [20.0] * 3, 1000, 3)
    assert sum(limit + 1 for limit in limits) == 4


def test_totals_that_no_rates_can_meet_are_reported(spark, caplog):
    members = spark.createDataFrame([(10, [0.5, 0.5]), (30, [0.5, 0.5])], "n_tokens long, membership array<double>")
    with caplog.at_level("WARNING"):
        _, report = mixing.fit_rates(members, [0.9, 0.1], least=1.0)
    assert "are reached" in caplog.text and report["targets"] == pytest.approx([180.0, 20.0]) and min(report["reached"]) >= 20
    caplog.clear()
    mixing.fit_rates(members, [0.5, 0.5])
    assert not caplog.text


def test_mixture_meets_its_targets(spark):
    rng = np.random.default_rng(4)
    rows = []
    for i in range(400):
        domain = "en" if i % 4 else "de"
        rows.append((i, " ".join(f"{domain}{k}" for k in rng.integers(0, 50, 40)), domain))
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    mixed = mixing.mix(docs, docs.filter("doc_id < 200"), {"en": 0.5, "de": 0.5}).toPandas()
    tokens = (mixed.n_tokens * mixed.rate).groupby(mixed.domain).sum()
    assert tokens["de"] / tokens.sum() == pytest.approx(0.5, abs=0.03) and mixed.copies.min() >= 1
    assert zlib.crc32(b"") == 0 and mixing.mix(docs.limit(0), docs.limit(0), {"en": 1.0}).count() == 0
    third = mixing.mix(docs, docs.filter("doc_id < 200"), {"en": 0.4, "de": 0.4, "fr": 0.2}).toPandas()  # none is labelled fr
    assert all(len(m) == 3 and m[2] == 0 and sum(m) == pytest.approx(1) for m in third.membership)
