"""URL filtering by listed rules and by association rules mined from labelled URLs.

Frequent-pattern mining over the words of labelled URLs finds combinations
that nearly always go with one label. Rules that a more general one covers are
pruned. An index from each rule's rarest word to the rule brings up the few
rules that can match a URL.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.batches import quoted
from meterline.operators.joins import bounded_broadcast
from meterline.sources.storage import cut_lineage

LEAST_SUPPORT = 0.002
LEAST_EXAMPLES = 5
LEAST_CONFIDENCE = 0.9
MOST_RULES = 10_000
DEFAULT = "allow"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LABEL = "label "


def with_host_and_path(df: DataFrame, url: str = "url") -> DataFrame:
    """``df`` with ``host`` (A to Z in lower case) and ``path``; both empty without ``://`` or for a null."""
    def part(group: int) -> F.Column:
        return F.coalesce(F.regexp_extract(quoted(url), r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))

    return df.withColumns({"host": F.translate(part(1), _UPPER, _LOWER), "path": part(2)})


def listed_rule(rules: dict[str, str], value: str) -> F.Column:
    """Of the longest listed rule that fits, its text (``value`` "rule") or its verdict ("verdict"); else null.

    A rule is a host and the start of a path, as in ``example.org/news/``. It
    fits its host and all subdomains. The list is meant to be short.
    """
    found = F.lit(None).cast("string")
    for rule, verdict in sorted(rules.items(), key=lambda r: (len(r[0]), r[0])):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(slash + path)
        found = F.when(fits, F.lit(rule if value == "rule" else verdict)).otherwise(found)
    return found


def url_words() -> F.Column:
    """Distinct words of host and path, marked by where they stand."""
    host = F.transform(F.split("host", r"[.\-]"), lambda w: F.concat(F.lit("host "), w))
    path = F.transform(F.split("path", r"[/.\-_]"), lambda w: F.concat(F.lit("path "), w))
    return F.filter(F.array_distinct(F.concat(host, path)), lambda w: F.length(w) > 5)


def mine_rules(labelled: DataFrame) -> list[tuple[list[str], str, float]]:
    """(words, label, confidence) of the rules behind ``labelled`` (words, label), the surest first.

    A rule is left out if fewer of its words already lead to the same label with
    at least its confidence. More than ``MOST_RULES`` after that are an error, not cut.
    """
    baskets = labelled.filter("label is not null").select(
        F.array_append("words", F.concat(F.lit(_LABEL), "label")).alias("items"))
    support = min(1.0, max(LEAST_SUPPORT, LEAST_EXAMPLES / max(baskets.count(), 1)))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=LEAST_CONFIDENCE).fit(baskets)
    mined = cut_lineage(model.associationRules.filter(F.col("consequent")[0].startswith(_LABEL)).select(
        F.array_sort("antecedent").alias("needed"), F.col("consequent")[0].alias("label"), "confidence"))
    kept = without_covered(mined).limit(MOST_RULES + 1).collect()
    if len(kept) > MOST_RULES:
        raise RuntimeError(f"more than {MOST_RULES} rules are left; mine with more support or confidence")
    found = [(r["needed"], r["label"].removeprefix(_LABEL), r["confidence"]) for r in kept]
    return sorted(found, key=lambda r: (-r[2], -len(r[0]), r[0]))


def without_covered(rules: DataFrame) -> DataFrame:
    """``rules`` (needed, label, confidence) without those that one with fewer of their words and no less confidence makes needless."""
    wider = rules.select(F.col("needed")[0].alias("word"), F.col("needed").alias("fewer"), "label", F.col("confidence").alias("sure"))
    covered = (rules.withColumn("word", F.explode("needed")).join(wider, ["word", "label"])
               .filter((F.size("fewer") < F.size("needed")) & (F.col("sure") >= F.col("confidence"))
                       & (F.size(F.array_except("fewer", "needed")) == 0)).select("needed", "label").distinct())
    return rules.join(covered, ["needed", "label"], "left_anti")


def match_rules(df: DataFrame, rules: list[tuple[list[str], str, float]]) -> DataFrame:
    """``df`` (with ``_url_words``) with ``mined`` (the words of the surest rule that it holds) and ``mined_verdict``.

    Words in no rule do not matter, so URLs with equal remaining words are
    matched once.
    """
    spark = df.sparkSession
    if not rules:
        return df.withColumns({"mined": F.lit(None).cast("string"), "mined_verdict": F.lit(None).cast("string")})
    common: dict[str, int] = {}
    for words, _, _ in rules:
        for word in words:
            common[word] = common.get(word, 0) + 1
    index = spark.createDataFrame(
        [(min(words, key=lambda w: (common[w], w)), words, label, rank) for rank, (words, label, _) in enumerate(rules)],
        "word string, needed array<string>, verdict string, rank int")
    known = F.array(*[F.lit(w) for w in sorted(common)])
    marked = df.withColumn("_known", F.array_join(F.array_sort(F.array_intersect("_url_words", known)), "\n"))
    sets = marked.select("_known").distinct()
    best = (sets.withColumn("held", F.split("_known", "\n")).select("_known", "held", F.explode("held").alias("word"))
            .join(F.broadcast(index), "word").filter(F.size(F.array_except("needed", "held")) == 0)
            .groupBy("_known").agg(F.min(F.struct("rank", "needed", "verdict")).alias("r"))
            .select("_known", F.array_join("r.needed", " + ").alias("mined"), F.col("r.verdict").alias("mined_verdict")))
    return marked.join(bounded_broadcast(cut_lineage(best)), "_known", "left").drop("_known")


def judge_urls(df: DataFrame, listed: dict[str, str], url: str = "url") -> DataFrame:
    """``df`` with ``host``, ``path``, ``rule``, ``mined`` and ``verdict`` (allow or block).

    The longest listed rule that fits decides. URLs that a listed rule decides
    are the labelled examples from which rules for all others are mined; where
    none of those match either, the verdict is ``DEFAULT``. Null URLs and those
    without a host are judged like any other, by their empty host and path.
    Every row stays; columns of the added names are replaced.
    """
    parts = with_host_and_path(df, url).withColumns(
        {"rule": listed_rule(listed, "rule"), "_listed": listed_rule(listed, "verdict"), "_url_words": url_words()})
    rules = mine_rules(parts.select(F.col("_url_words").alias("words"), F.col("_listed").alias("label")))
    return (match_rules(parts, rules)
            .withColumn("verdict", F.coalesce("_listed", "mined_verdict", F.lit(DEFAULT)))
            .drop("_listed", "mined_verdict", "_url_words"))
