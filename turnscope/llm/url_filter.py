"""Allow or block web addresses: by a list of rules, and by what the listed addresses have in common where the list is silent.

Addresses that a listed rule decides serve as labels. FP-growth finds the combinations of host and path words that
are frequent among them, and those that nearly always go with one verdict become rules themselves. The mined rules are filed
under one of their words, so an address is compared only with rules that share a word with it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Stands before a basket's verdict. Words have no such character.
VERDICT = "="
#: A mined rule covers at least this share of the listed addresses, and so much of what it covers has its verdict.
SUPPORT, CONFIDENCE = 0.01, 0.8


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path. Both are empty for a null and for a text without ``://``."""
    url = F.coalesce(url, F.lit(""))
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return F.translate(F.regexp_extract(url, parts, 1), UPPER, LOWER), F.regexp_extract(url, parts, 2)


def listed_rule(host: Column, path: Column, verdicts: Mapping[str, str]) -> Column:
    """The longest rule (``rule``, ``verdict``) that fits, or null.

    A rule is a host and the start of a path, as in ``example.org/news/``. It also fits the host's subdomains.
    """
    rules = []
    for rule in sorted(verdicts, key=lambda text: (-len(text), text)):
        domain, slash, start = rule.partition("/")
        names = {"rule": rule, "verdict": verdicts[rule], "domain": domain, "parent": f".{domain}", "start": slash + start}
        rules.append(F.struct(*(F.lit(value).alias(name) for name, value in names.items())))
    if not rules:
        return F.lit(None).cast("struct<rule:string,verdict:string>")
    return F.get(
        F.filter(F.array(*rules), lambda rule: ((host == rule["domain"]) | host.endswith(rule["parent"])) & path.startswith(rule["start"])), F.lit(0)
    )


def words(host: Column, path: Column) -> Column:
    """Distinct words of an address. Those of the host and of the path are told apart."""

    def marked(text: Column, mark: str) -> Column:
        found = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
        return F.transform(found, lambda word: F.concat(F.lit(mark), word))

    return F.array_distinct(F.concat(marked(host, "host "), marked(path, "path ")))


def mine_rules(urls: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """Word combinations that go with a verdict, from ``urls`` (``words``, ``verdict``): ``confidence``, ``support``, ``verdict``, ``words``."""
    baskets = urls.select(F.array_append("words", F.concat(F.lit(VERDICT), "verdict")).alias("items"))
    rules = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets).associationRules
    verdict = F.col("consequent")[0]
    return (
        rules.where(verdict.startswith(VERDICT))
        .select("confidence", "support", F.substring(verdict, len(VERDICT) + 1, 99).alias("verdict"), F.col("antecedent").alias("words"))
    )


def mined_verdict(own: Column, rules: DataFrame) -> Column:
    """Verdict of the surest rule whose words are all in the array ``own``, or null.

    The rules come to the driver, as they are a small model: their words are at most as many as the support lets be frequent.
    """
    index: dict[str, list[Column]] = {}
    for rule in rules.collect():
        fields = [F.lit(rule[name]).alias(name) for name in ("confidence", "support", "verdict")]
        # Words of the path come last, and fewer addresses share them than words of the host.
        index.setdefault(max(rule["words"]), []).append(F.struct(*fields, F.array(*map(F.lit, rule["words"])).alias("words")))
    if not index:
        return F.lit(None).cast("string")
    filed = F.create_map(*(part for word, group in index.items() for part in (F.lit(word), F.array(*group))))
    near = F.flatten(F.filter(F.transform(own, lambda word: F.try_element_at(filed, word)), lambda group: group.isNotNull()))
    fitting = F.filter(near, lambda rule: F.forall(rule["words"], lambda word: F.array_contains(own, word)))
    return F.array_max(fitting)["verdict"]


def judge_urls(
    pages: DataFrame, verdicts: Mapping[str, str], key: str = "page_id", url: str = "url", support: float = SUPPORT, confidence: float = CONFIDENCE
) -> DataFrame:
    """``key``, ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) of every row of ``pages``.

    ``verdicts`` is the list: a rule's text and its verdict. ``rule`` is null where the list is silent. There the surest
    mined rule decides (ties: the one that covers more), and an address that none fits is allowed. That also holds for nulls, empty texts
    and an empty list. Every distinct listed address counts once in mining, however many rows have it. Repeated rows each
    get a row, keys may be null, and an empty table gives no rows.
    """
    host, path = split_url(F.col(url))
    split = pages.select(F.col(key).alias("key"), host.alias("host"), path.alias("path"))
    known = split.withColumns({"listed": listed_rule(F.col("host"), F.col("path"), verdicts), "words": words(F.col("host"), F.col("path"))})
    labelled = known.where("listed is not null").select("host", "path", "words", "listed.verdict").distinct()
    mined = mined_verdict(F.col("words"), mine_rules(labelled, support, confidence))
    return known.select(
        F.col("key").alias(key), "host", "path", "listed.rule", F.coalesce("listed.verdict", mined, F.lit(ALLOW)).alias("verdict")
    )
