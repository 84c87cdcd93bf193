"""Judge URLs by pattern rules that are indexed by their rarest literal token.

Every rule is stored under one word that a matching URL must contain: the one
that the fewest of the given URLs have.  A URL's words fetch its candidate
rules in an equi-join, and only those run their regular expressions.
Where a pattern leaves one end of a word open, as in ``/login*``, the letters at
its other end are the token.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Host rules stand above patterns, and allowing patterns above blocking ones.
HOST, ALLOW_PATTERN, BLOCK_PATTERN = 3, 2, 1

#: URL patterns for sites and pages that make poor training text.  ``*`` stands for anything.
DEFAULT_PATTERNS = (
    ("block", "*/ads/*"), ("block", "*/advert/*"), ("block", "*/banner/*"), ("block", "*/cart/*"),
    ("block", "*/checkout/*"), ("block", "*/login*"), ("block", "*/signup*"), ("block", "*/captcha*"),
    ("block", "*.casino.*"), ("block", "*.porn.*"), ("block", "*-casino.*"), ("block", "*spam-*"),
    ("block", "*/wp-login.php*"), ("block", "*/cgi-bin/*"), ("block", "*.exe"), ("block", "*.zip"),
    ("allow", "*/docs/login*"), ("allow", "*/help/captcha*"),
)


#: Letters that stand for a word of which a pattern gives only the start or the end.
EDGE = 4


@dataclass(frozen=True)
class Rule:
    """One rule: its text, verdict, the expression to run and the words a match must contain."""

    text: str
    verdict: str
    level: int
    expression: str
    tokens: tuple[str, ...]


def host_rule(verdict: str, host: str, path: str = "/") -> Rule:
    """A rule for a host, all its subdomains, and paths that start with ``path`` (case counts there)."""
    host = host.lower()
    whole = re.findall(r"[a-z0-9]+", host) + [m.lower() for m in re.findall(r"[A-Za-z0-9]+(?=[^A-Za-z0-9])", path)]
    return Rule(host + path, verdict, HOST, rf"^(?:[^/?#]*\.)?{_quoted(host + path)}", tuple(dict.fromkeys(whole)))


def pattern_rule(verdict: str, pattern: str) -> Rule:
    """A rule for URLs (without scheme) that match ``pattern`` from end to end, ignoring letter case."""
    edged = f"/{pattern}/".lower()
    whole = re.findall(r"(?<![a-z0-9*])[a-z0-9]+(?![a-z0-9*])", edged)
    whole += [f"{x}*" for x in re.findall(rf"(?<![a-z0-9*])([a-z0-9]{{{EDGE}}})[a-z0-9]*\*", edged)]
    whole += [f"*{x}" for x in re.findall(rf"\*[a-z0-9]*([a-z0-9]{{{EDGE}}})(?![a-z0-9*])", edged)]
    expression = "(?is)^" + ".*".join(_quoted(x) for x in pattern.split("*")) + "$"
    return Rule(pattern, verdict, ALLOW_PATTERN if verdict == "allow" else BLOCK_PATTERN, expression,
                tuple(dict.fromkeys(whole)))


def _quoted(text: str) -> str:
    return re.sub(r"([^A-Za-z0-9/_-])", r"\\\1", text)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def _index(spark: SparkSession, rules: list[Rule], url_tokens: DataFrame) -> DataFrame:
    """Each rule under the one of its tokens that the fewest URLs have; under '' if it has none."""
    rows = [(i, r.text, r.verdict, r.level, r.expression, t) for i, r in enumerate(rules) for t in r.tokens or ("",)]
    listed = spark.createDataFrame(rows, "id int, rule string, verdict string, level int, expression string, token string")
    held = url_tokens.join(listed.select("token").distinct(), "token").groupBy("token").agg(F.count("*").alias("urls"))
    frequency = F.struct(F.coalesce("urls", F.lit(0)).alias("urls"), F.length("token") * -1, "token")
    return (listed.join(held, "token", "left").groupBy("id", "rule", "verdict", "level", "expression")
            .agg(F.min(frequency).getField("token").alias("token")).drop("id"))


def with_verdict(pages: DataFrame, rules: list[Rule], url_column: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``, which must be new names.

    Of several matching rules a host rule wins over patterns, an allowing
    pattern over a blocking one, then the longest.  Without a match ``rule`` is
    null and the verdict is ``default``; so it is for null URLs and those
    without ``://``, whose host and path are empty.

    Each distinct URL is judged once, so a URL that many pages share costs one
    lookup; rules and matches meet in ordinary joins that Spark may broadcast
    or split by their measured size.
    """
    if not rules:
        raise ValueError("no rules given")
    url = F.col(url_column)
    urls = pages.where(F.instr(url, "://") > 0).select(url.alias("judged")).distinct()
    words = F.split(F.lower(_after_scheme(F.col("judged"))), "[^a-z0-9]+")
    long = F.filter(words, lambda x: F.length(x) >= EDGE)
    tokens = F.concat(words, F.transform(long, lambda x: F.concat(F.substring(x, 1, EDGE), F.lit("*"))),
                      F.transform(long, lambda x: F.concat(F.lit("*"), F.right(x, F.lit(EDGE)))), F.array(F.lit("")))
    url_tokens = urls.select("judged", F.explode(F.array_distinct(tokens)).alias("token"))
    subject = F.concat(host_of(F.col("judged")), F.regexp_extract(_after_scheme(F.col("judged")), r"^[^/?#]*((?s).*)", 1))
    matched = (url_tokens.join(_index(pages.sparkSession, rules, url_tokens), "token")
               .where(F.regexp_like(subject, F.col("expression")))
               .groupBy("judged")
               .agg(F.max(F.struct("level", F.length("rule").alias("size"), "rule", "verdict")).alias("best")))
    url, best = pages[url_column], matched["best"]
    return (pages.join(matched, url.eqNullSafe(matched["judged"]), "left")
            .select(*[pages[c] for c in pages.columns], host_of(F.coalesce(url, F.lit(""))).alias("host"),
                    path_of(F.coalesce(url, F.lit(""))).alias("path"), best["rule"].alias("rule"),
                    F.coalesce(best["verdict"], F.lit(default)).alias("verdict")))
