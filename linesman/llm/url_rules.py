"""URL rules looked up by their rarest literal token.

A rule is a regular expression plus the literal tokens that every address it
matches must contain.  Each rule is filed under the one token that is rarest in
the addresses at hand, so an address fetches few candidate rules and only those
run their expression.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linesman.llm.corpus import lower_ascii

ALLOW, BLOCK = "allow", "block"
_CUT = "[^A-Za-z0-9]+"


@dataclass(frozen=True)
class Rule:
    """``pattern`` (Java syntax) is searched in host + path; the host is in lower case.

    ``tokens`` are runs of letters and digits that every match has whole.  A site
    rule outranks every pattern rule; among site rules the longest name wins.
    """

    name: str
    pattern: str
    tokens: tuple[str, ...]
    action: str
    site: bool = False


def site_rule(host: str, path: str, action: str) -> Rule:
    """Fits the host and its subdomains where the address's path starts with ``path``."""
    where = host + path
    # The last run may go on in the address unless the path ends with a separator.
    tokens = [t for t in re.split(_CUT, where)[:-1] if t]
    if not tokens:
        raise ValueError(f"no whole token in {where!r}")
    literal = where.replace("\\E", "\\E\\\\E\\Q")
    return Rule(where, rf"^(?:[^/]*\.)?\Q{literal}\E", tuple(tokens), action, site=True)


def word_rule(words: str, action: str) -> Rule:
    """Fits a host that has the words, joined by hyphens, between dots or hyphens."""
    return Rule(words, rf"^(?:[^/]*[.-])?{words}[.-][^/]*", tuple(words.split("-")), action)


#: Kinds of hosts that a training corpus leaves out.
UNWANTED_HOSTS = tuple(word_rule(w, BLOCK) for w in (
    "adult", "porn", "xxx", "casino", "bets", "poker", "pills", "viagra", "spam", "ads", "warez"))


def host_of(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``."""
    return lower_ascii(F.regexp_extract(_rest(url), "^[^/?#]*", 0))


def path_of(url: Column) -> Column:
    return F.regexp_extract(_rest(url), "^[^/?#]*([^?#]*)", 1)


def _rest(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Allow or block every page by its ``url``.

    Returns one row per input row: ``page_id``, ``host``, ``path``, ``rule`` (the
    deciding site rule, else null), ``verdict`` and ``pattern_rule`` (a pattern rule
    that fits, else null).  Without any fitting rule a page is allowed.  A null url or
    one without ``://`` has an empty host and path and fits no rule.  Other columns are
    ignored.
    """
    spark = pages.sparkSession
    own = pages.select("page_id", host_of(F.col("url")).alias("host"),
                       path_of(F.col("url")).alias("path"))
    address = F.concat("host", "path")
    parts = own.select(address.alias("address"),
                       F.explode(F.array_distinct(F.split(address, _CUT))).alias("token"))
    # As many rows as the rules have tokens, so their number is known and small.
    literals = sorted({t for r in rules for t in r.tokens})
    known = spark.createDataFrame([(t,) for t in literals], "token string")
    seen = {r.token: r["count"] for r in
            parts.join(F.broadcast(known), "token").groupBy("token").count().collect()}
    filed = [(min(r.tokens, key=lambda t: (seen.get(t, 0), t)), r.name, r.pattern, r.action, r.site)
             for r in rules]
    index = spark.createDataFrame(
        filed, "token string, name string, pattern string, action string, site boolean")
    fitting = (parts.join(F.broadcast(index), "token")
               .filter(F.expr("address rlike pattern"))
               .withColumn("rank", F.struct(F.length("name").alias("length"), "name", "action")))
    best = fitting.groupBy("address").agg(
        F.max(F.when(F.col("site"), F.col("rank"))).alias("site"),
        F.max(F.when(~F.col("site"), F.col("rank"))).alias("pattern"))
    return (own.withColumn("address", address).join(best, "address", "left")
            .select("page_id", "host", "path", F.col("site.name").alias("rule"),
                    F.coalesce("site.action", "pattern.action", F.lit(ALLOW)).alias("verdict"),
                    F.col("pattern.name").alias("pattern_rule")))
