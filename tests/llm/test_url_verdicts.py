"""Verdicts on the URLs of pages against plain Python rules."""

import re

from veritab.llm import jobs, url_filter


def plain_verdict(url):
    """Host, path and the longest host rule that fits, else null."""
    _, scheme, rest = (url or "").partition("://")
    host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups() if scheme else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), h + p, verdict) for verdict, h, p in jobs.HOST_RULES if f".{host}".endswith(f".{h}") and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_host_rules_equal_plain_rules(spark, sf):
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{sf}/pages.parquet").collect()}
    patterns = {p for _, p in url_filter.DEFAULT_PATTERNS}
    rows = jobs.url_verdicts(spark, sf).collect()
    assert {r.page_id for r in rows} == set(urls)
    for r in rows:
        host, path, rule, verdict = plain_verdict(urls[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if rule else r.verdict in ("allow", "block")
        assert r.pattern is None or rule is None and r.pattern in patterns
