"""Quality rules learned as an ordered decision list over text statistics.

Statistics of each whole text (word, symbol and line counts) turn into a few
ratios. Sequential covering learns rules from labelled documents: it grows a
conjunction of thresholds that picks out rejected documents, prunes it on
documents held back from growing, removes what the rule covers and goes on
until no rule is precise enough. The list becomes one Spark conditional
expression, which people can read and which runs without Python.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.batches import add_columns, utf8
from meterline.llm.words import repeated_words, word_numbers

MOST_LABELLED = 20_000
REPEAT_WIDTH = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
MOST_RULES = 12
MOST_TERMS = 3
LEAST_PRECISION = 0.98
LEAST_COVERED = 5
CUTS = 64

_BLANKS = b" \t\n\r\x0b\x0c"
_SYMBOLS = b"#*$%&|<>"
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"

STATISTICS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
              "n_lines long, n_capitals long")


def text_statistics(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with the columns of ``STATISTICS`` for each whole text; a null text has none of anything.

    ``word_chars``: code points in words. ``n_lines``: lines with a word;
    ``n_dup_lines``: those equal to an earlier one. ``n_repeat_words``: words
    in runs of eight words that the text holds twice or more, the first run
    included. ``n_capitals``: letters A to Z. Existing columns of these names
    are replaced.
    """
    def start():
        def compute(texts):
            rows, points = [], pc.fill_null(pc.utf8_length(texts), 0).to_pylist()
            for raw, length in zip(utf8(texts), points):
                numbers = word_numbers(raw)
                lines = [line for line in raw.split(b"\n") if line.strip()]
                rows.append((len(numbers), length - len(raw) + len(raw.translate(None, _BLANKS)),
                             len(raw) - len(raw.translate(None, _SYMBOLS)), len(lines) - len(set(lines)),
                             repeated_words(numbers, REPEAT_WIDTH), len(lines),
                             len(raw) - len(raw.translate(None, _CAPITALS))))
            return [pa.array(column, pa.int64()) for column in zip(*rows)]

        return compute

    return add_columns(df, [text], STATISTICS, start)


def ratios() -> dict[str, F.Column]:
    """What rules compare with thresholds, as expressions over the statistics."""
    def share(part: str, whole: str) -> F.Column:
        return F.col(part) / F.greatest(F.col(whole), F.lit(1))

    return {
        "symbols_per_word": share("n_symbols", "n_words"),
        "repeated_word_share": share("n_repeat_words", "n_words"),
        "duplicate_line_share": share("n_dup_lines", "n_lines"),
        "capital_share": share("n_capitals", "word_chars"),
        "chars_per_word": share("word_chars", "n_words"),
    }


def base_failed() -> F.Column:
    """Whether a text is too short or repeats itself too much to need any learned rule."""
    return (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))


@dataclass(frozen=True)
class Term:
    """One threshold: ``ratio`` above ``cut``, or at most ``cut``."""

    ratio: str
    above: bool
    cut: float

    def __str__(self) -> str:
        return f"{self.ratio} {'>' if self.above else '<='} {self.cut:.6g}"

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        return (table[self.ratio] > self.cut) == self.above

    def column(self) -> F.Column:
        value = ratios()[self.ratio]
        return value > self.cut if self.above else value <= self.cut


Rule = tuple[Term, ...]


def _covered(rule: Rule, table: dict[str, np.ndarray], rows: np.ndarray) -> np.ndarray:
    for term in rule:
        rows = rows & term.holds(table)
    return rows


def _grown(table: dict[str, np.ndarray], bad: np.ndarray, rows: np.ndarray) -> Rule:
    """Adds the threshold with the largest information gain until only rejected rows are covered."""
    rule: Rule = ()
    while len(rule) < MOST_TERMS and (rows & ~bad).any() and (rows & bad).any():
        before = np.log2((rows & bad).sum() / rows.sum())
        best, gain = None, 1e-9
        for name, values in table.items():
            for cut in np.unique(np.quantile(values[rows], np.linspace(0, 1, CUTS), method="lower")):
                for above in (True, False):
                    term = Term(name, above, float(cut))
                    held = rows & term.holds(table)
                    hits = (held & bad).sum()
                    if hits and (now := hits * (np.log2(hits / held.sum()) - before)) > gain:
                        best, gain = term, now
        if best is None:
            break
        rule, rows = (*rule, best), rows & best.holds(table)
    return rule


def _pruned(rule: Rule, table: dict[str, np.ndarray], bad: np.ndarray, rows: np.ndarray) -> Rule:
    """The start of the rule that does best on rows it was not grown on; the shortest of equals."""
    def worth(size: int) -> float:
        held = _covered(rule[:size], table, rows)
        return ((held & bad).sum() - (held & ~bad).sum()) / held.sum() if held.any() else -1.0

    return rule[:max(range(1, len(rule) + 1), key=lambda size: (worth(size), -size))]


def learn_rules(table: dict[str, np.ndarray], bad: np.ndarray, seed: int = 11) -> list[Rule]:
    """Ordered rules that pick out the rows marked ``bad``, by sequential covering.

    ``table`` has one array per ratio. No rows, or none or only ``bad`` ones,
    give an empty list. A rule stays only if at least ``LEAST_PRECISION`` of
    all labelled rows that it covers are bad.
    """
    rules: list[Rule] = []
    left, grow = np.ones(len(bad), bool), np.random.default_rng(seed).random(len(bad)) < 2 / 3
    while len(rules) < MOST_RULES:
        rule = _grown(table, bad, left & grow)
        if not rule:
            break
        rule = _pruned(rule, table, bad, left & ~grow)
        held = _covered(rule, table, left)
        if held.sum() < LEAST_COVERED or (held & bad).sum() < LEAST_PRECISION * held.sum():
            break
        rules.append(rule)
        left &= ~held
    return rules


def labelled_sample(df: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> DataFrame:
    """Rows of ``df`` with a 0/1 ``quality`` from ``labels``: at most ``most`` ids, picked by hash.

    The ids are few by construction, so they go to the tasks that read ``df``
    instead of shuffling its texts. Null labels and ids are left out.
    """
    known = (labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
             .groupBy("doc_id").agg(F.min("quality").alias("_quality"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return df.join(F.broadcast(known), "doc_id").withColumn("quality", F.col("_quality")).drop("_quality")


def rules_from_labels(df: DataFrame, labels: DataFrame, text: str = "text") -> list[Rule]:
    """Learns the rules from the labelled documents of ``df`` that the base limits let through."""
    sample = text_statistics(labelled_sample(df.select("doc_id", text), labels), text).filter(~base_failed())
    names = list(ratios())
    rows = sample.select(*[c.alias(n) for n, c in ratios().items()], "quality").toArrow()
    table = {n: np.asarray(rows.column(n)) for n in names}
    return learn_rules(table, np.asarray(rows.column("quality")) == 0)


def first_rule(rules: list[Rule]) -> F.Column:
    """The first rule of the list that holds, in words; null if none does."""
    found = F.lit(None).cast("string")
    for rule in reversed(rules):
        holds = rule[0].column()
        for term in rule[1:]:
            holds = holds & term.column()
        found = F.when(holds, F.lit(" and ".join(map(str, rule)))).otherwise(found)
    return found


def judge_quality(df: DataFrame, rules: list[Rule], text: str = "text") -> DataFrame:
    """``df`` with its text statistics, ``base_failed``, ``rule`` (the one that rejects it) and ``kept``.

    Null and empty texts fail the base limits. Every row stays, repeats
    included; columns of the added names are replaced.
    """
    return (text_statistics(df, text).withColumn("base_failed", base_failed())
            .withColumn("rule", F.when(~F.col("base_failed"), first_rule(rules)))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))
