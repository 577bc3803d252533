"""URL filter: rules by host and path, and a character language model for all other URLs.

The URLs that rules allow and those that they block train one variable-order Markov model
each: how often a character follows the one to four before it, every order smoothed with the
one below.  A URL that no rule fits is judged by the difference of its log-likelihoods under
both models, per character, against a threshold set on rule-judged URLs held back from
training.  All of it is joins and sums over counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carecadence.llm.ranges import free_name
from carecadence.session import materialize

#: Characters of a gram: the longest context and the character that follows it.
ORDER = 5
#: Weight of the next lower order, in observations.
SMOOTHING = 2.0
ALPHABET = 96
#: One in so many rule-judged URLs sets the threshold instead of training the models.
HELD_BACK = 5

_PAD, _END = "\x02", "\x03"


@dataclass(frozen=True)
class Rule:
    """``pattern`` is a host and the beginning of a path, such as ``example.com/news/``."""

    pattern: str
    allow: bool

    def fits(self, host: Column, path: Column) -> Column:
        """The host is the rule's or a subdomain of it, and the path starts with the rule's."""
        name, slash, rest = self.pattern.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A-Z) and path; both empty for null or without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(part(1), upper, upper.lower()), part(2)


def _address(url: Column, host: Column) -> Column:
    """Everything behind ``://``, the host in lower case; a URL without it as it is, null as empty."""
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)$", 1)
    return F.coalesce(F.when(url.contains("://"), F.concat(host, rest)).otherwise(url), F.lit(""))


def _longest_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """Pattern and verdict of the longest rule that fits; nulls if none does."""
    pattern, allow = F.lit(None).cast("string"), F.lit(None).cast("boolean")
    for rule in sorted(rules, key=lambda r: len(r.pattern)):
        fits = rule.fits(host, path)
        pattern = F.when(fits, F.lit(rule.pattern)).otherwise(pattern)
        allow = F.when(fits, F.lit(rule.allow)).otherwise(allow)
    return pattern, allow


def _grams(text: Column, sizes: range) -> Column:
    """All runs of characters of these sizes that end in the text or just before it."""
    padded = F.concat(F.lit(_PAD * ORDER), text, F.lit(_END))
    ends = F.sequence(F.lit(ORDER), F.length(text) + (ORDER + 1))
    return F.flatten(F.transform(ends, lambda e: F.array(*(F.substr(padded, e - (n - 1), F.lit(n)) for n in sizes))))


def gram_ratios(grams: DataFrame, counts: DataFrame, totals: tuple[int, int]) -> DataFrame:
    """How much likelier the last character of each gram is under the accepted URLs.

    ``grams`` has one column of distinct grams, ``counts`` has gram, allowed and blocked.
    Returns gram and ratio, a difference of logarithms.
    """
    suffixes = [F.right("gram", F.lit(n)) for n in range(1, ORDER + 1)]
    contexts = [F.substring("gram", ORDER - n + 1, n - 1) for n in range(2, ORDER + 1)]
    wanted = grams.select("gram", F.posexplode(F.array(*suffixes, *contexts)).alias("part", "key"))
    found = wanted.join(counts.withColumnRenamed("gram", "key"), "key", "left")
    sides = ("allowed", "blocked")
    number = lambda side, part: F.coalesce(F.max(F.when(F.col("part") == part, F.col(side))), F.lit(0))
    table = found.groupBy("gram").agg(*(number(side, p).alias(f"{side}_{p}") for side in sides for p in range(2 * ORDER - 1)))

    def log_chance(side: str, total: int) -> Column:
        chance = F.lit(1 / ALPHABET)
        for n in range(1, ORDER + 1):
            seen = F.lit(total) if n == 1 else F.col(f"{side}_{ORDER + n - 2}")
            chance = (F.col(f"{side}_{n - 1}") + chance * SMOOTHING) / (seen + SMOOTHING)
        return F.log(chance)

    return table.select("gram", (log_chance("allowed", totals[0]) - log_chance("blocked", totals[1])).alias("ratio"))


def _threshold(scored: DataFrame) -> float:
    """The score that best parts held-back accepted URLs from rejected ones."""
    step = F.round(F.greatest(F.least("score", F.lit(10.0)), F.lit(-10.0)), 2)
    rows = scored.filter("allow is not null").groupBy(step.alias("at")).agg(
        F.count_if("allow").alias("allowed"), F.count_if(~F.col("allow")).alias("blocked")
    )
    steps = sorted(map(tuple, rows.collect()))  # at most 2,001 steps
    allowed, blocked = (sum(s[i] for s in steps) for i in (1, 2))
    if not allowed or not blocked:
        return 0.0
    passed, refused, cuts = 0, 0, [(1.0, -10.0, steps[0][0])]
    for (at, a, b), following in zip(steps, [*(s[0] for s in steps[1:]), 10.0]):
        passed, refused = passed + a, refused + b
        cuts.append((passed / allowed + 1 - refused / blocked, at, following))
    least = min(c[0] for c in cuts)
    return min(((low + high) / 2 for error, low, high in cuts if error == least), key=abs)


def judge_urls(spark: SparkSession, pages: DataFrame, rules: list[Rule], url: str = "url") -> DataFrame:
    """``pages`` with host, path, rule and verdict (``allow`` or ``block``).

    rule is the pattern of the longest rule that fits, else null.  Where none fits, the
    language models decide by the whole URL behind its scheme, parameters included; if rules allow
    or block no URL at all, such URLs are allowed.  Null and empty URLs are judged as empty text.
    Input columns of the added names are replaced.
    """
    host, path = host_and_path(F.col(url))
    pages = pages.withColumns({"host": host, "path": path})
    pattern, allow = _longest_rule(F.col("host"), F.col("path"), rules)
    allowed = free_name(pages, "allow")
    pages = pages.withColumn("rule", pattern).withColumn(allowed, allow)

    # Equal URLs are judged once, by all of their text but the scheme.
    address = _address(F.col(url), F.col("host"))
    urls = pages.select(address.alias("address"), F.col(allowed).alias("allow")).distinct()
    held = F.pmod(F.xxhash64("address"), F.lit(HELD_BACK)) == 0
    counts = (
        urls.filter(F.col("allow").isNotNull() & ~held)
        .select("allow", F.explode(_grams(F.col("address"), range(1, ORDER + 1))).alias("gram"))
        .groupBy("gram")
        .agg(F.count_if("allow").alias("allowed"), F.count_if(~F.col("allow")).alias("blocked"))
    )
    counts = materialize(spark, counts, "url-grams")
    totals = counts.filter(F.length("gram") == 1).agg(F.sum("allowed"), F.sum("blocked")).first()
    grams = (
        urls.filter(F.col("allow").isNull() | held)
        .select("address", "allow", F.explode(_grams(F.col("address"), range(ORDER, ORDER + 1))).alias("gram"))
    )
    ratios = gram_ratios(grams.select("gram").distinct(), counts, (totals[0] or 0, totals[1] or 0))
    scored = grams.join(ratios, "gram").groupBy("address", "allow").agg(F.avg("ratio").alias("score"))
    scored = materialize(spark, scored, "url-scores")
    accepted = scored.filter("allow is null").select("address", (F.col("score") >= _threshold(scored)).alias("accepted"))
    name = free_name(pages, "address")
    judged = pages.withColumn(name, address).join(accepted.withColumnRenamed("address", name), name, "left")
    verdict = F.when(F.coalesce(allowed, "accepted"), "allow").otherwise("block")
    return judged.withColumn("verdict", verdict).drop(name, allowed, "accepted")
