"""Judge URLs by pattern rules that are indexed by their rarest literal token.

A rule is a regular expression over the URL's host and path.  Every URL that
fits it must contain the rule's literal tokens, so each rule is filed under
the one that occurs in the fewest URLs.  The tokens of a URL then fetch the
few rules that could fit, and only those run their expression.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NOT_TOKEN = "[^a-z0-9]+"
#: Rules come from the driver's memory; up to so many are sent to every executor.
MAX_BROADCAST_RULES = 200_000


@dataclass(frozen=True)
class UrlRule:
    """``name`` is shown for rules of the list and NULL for general patterns.

    ``tokens`` are lower-case runs of a-z and 0-9 that stand whole in every
    URL the pattern fits.  The rule of the highest ``rank`` decides; ties go
    to "allow", then to the smaller pattern.
    """

    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    name: str | None = None
    rank: int = 0


def domain_rule(verdict: str, target: str) -> UrlRule:
    """A rule for a host with its subdomains and the paths below a prefix.

    ``target`` is the host, "/" and the rest of the prefix, as in
    ``example.org/blog/``.  The longest target that fits decides.
    """
    host, _, path = target.partition("/")
    whole = re.findall("[a-z0-9]+", host) + re.findall("[a-z0-9]+(?=[^a-z0-9])", path.lower())
    return UrlRule(verdict, rf"^(?:[^/]*\.)?{re.escape(host)}/{re.escape(path)}", tuple(whole), target, len(target))


def word_rule(word: str) -> UrlRule:
    """Block hosts that carry ``word`` between dots, hyphens or other marks."""
    return UrlRule("block", rf"^(?:[^/]*[^/a-z0-9])?{re.escape(word)}(?:[^a-z0-9]|$)", (word,))


#: Host words that mark advertising, adult and fraudulent sites.
BLOCKED_WORDS = ("adult", "casino", "gambling", "payday", "pills", "porn", "spam", "viagra", "warez", "xxx")

SITE_RULES = (
    domain_rule("block", "net/"),
    domain_rule("allow", "example.net/en/"),
    domain_rule("block", "example.com/de/"),
    domain_rule("allow", "org/fr/"),
)
DEFAULT_RULES = (*SITE_RULES, *map(word_rule, BLOCKED_WORDS))


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _side(table: DataFrame, rules: tuple[UrlRule, ...]) -> DataFrame:
    """The small side of a join: broadcast unless there are very many rules."""
    return F.broadcast(table) if len(rules) <= MAX_BROADCAST_RULES else table


def rule_index(spark: SparkSession, rules: tuple[UrlRule, ...], url_tokens: DataFrame) -> DataFrame:
    """The rules, each under its literal token that the fewest of the URLs hold.

    ``url_tokens`` has a row (``token``) for each URL and distinct token.
    """
    number = range(len(rules))
    table = spark.createDataFrame(
        [(i, r.verdict, r.pattern, list(r.tokens), r.name, r.rank) for i, r in zip(number, rules)],
        "rule_id int, verdict string, pattern string, tokens array<string>, name string, rank int",
    )
    literal = table.select("rule_id", F.explode("tokens").alias("token"))
    counts = url_tokens.join(_side(literal, rules), "token", "left_semi").groupBy("token").count()
    rarest = (
        literal.join(counts, "token", "left")
        .groupBy("rule_id")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)), "token")).alias("rarest"))
        .select("rule_id", F.col("rarest.token").alias("token"))
    )
    return table.drop("tokens").join(rarest, "rule_id")


def judge_urls(
    spark: SparkSession,
    pages: DataFrame,
    rules: tuple[UrlRule, ...] = DEFAULT_RULES,
    id_column: str = "page_id",
    url_column: str = "url",
    otherwise: str = "allow",
) -> DataFrame:
    """Per page its id, host, path, the listed rule that decided and the verdict.

    Every distinct host and path is judged once.  A NULL URL or one without
    ``://`` has an empty host and path and gets ``otherwise``, as do URLs that
    no rule fits.  A rule without literal tokens is refused.
    """
    if any(not rule.tokens for rule in rules):
        raise ValueError("every rule needs a literal token")
    parts = pages.select(
        F.col(id_column), url_host(F.col(url_column)).alias("host"), url_path(F.col(url_column)).alias("path")
    )
    places = parts.select("host", "path").distinct().withColumn("place", F.concat("host", "path"))
    tokens = places.select("host", "path", "place", F.explode(F.array_distinct(F.split(F.lower("place"), NOT_TOKEN))).alias("token"))
    index = rule_index(spark, rules, tokens.select("token"))
    verdicts = (
        tokens.join(_side(index, rules), "token")
        .where(F.expr("place rlike pattern"))
        .groupBy("host", "path")
        .agg(F.min(F.struct((-F.col("rank")).alias("order"), "verdict", "pattern", "name")).alias("best"))
        .select("host", "path", F.col("best.name").alias("rule"), F.col("best.verdict").alias("verdict"))
    )
    return parts.join(verdicts, ["host", "path"], "left").select(
        id_column, "host", "path", "rule", F.coalesce("verdict", F.lit(otherwise)).alias("verdict")
    )
