"""URL parsing and rules against plain Python; the classifier on held-out URLs."""

from __future__ import annotations

import random
import re

from partpulse.llm import url_filter

URLS = [None, "", "no scheme", "http://", "HTTP://A.Example.ORG", "http://example.org/es/1?x=/de/", "http://notexample.org/es/", "https://example.org/en/12#top", "https://example.org/en/2", "x://y://z/q", "http://É.com/fr/\n2", "http://com/de/1", "http://a.com?/de/", "http://a.com/DE/", "http://net/", "\nhttp://b.org/\n/x"]


def plain(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    return "".join(c.lower() if c.isascii() else c for c in host), re.match(r"[^?#]*", rest[len(host) :])[0]


def plain_rule(host, path):
    fits = [r for r in url_filter.RULES if (h := r.split("/")[0]) and (host == h or host.endswith("." + h)) and path.startswith(r[len(h) :])]
    return max(fits, key=len, default=None)


def test_rules(spark):
    df = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)], "page_id long, url string, verdict string")
    for r in url_filter.judge_urls(df, "url", url_filter.RULES).collect():
        host, path = plain(r.url)
        assert (r.host, r.path) == (host, path)
        assert r.rule == plain_rule(host, path)
        assert r.verdict in ("allow", "block") and (not r.rule or r.verdict == url_filter.RULES[r.rule])
    assert url_filter.judge_urls(df.limit(0), "url", url_filter.RULES).count() == 0
    assert {r.verdict for r in url_filter.judge_urls(df, "url", {}).collect()} == {"allow"}


def test_held_out_urls(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    # Made-up hosts: gambling words on one side, school words on the other.
    made = [(f"http://{word()}{rng.choice(['casino', 'poker', 'slots'])}.net/{word()}", True) for _ in range(300)]
    made += [(f"http://{word()}{rng.choice(['school', 'museum', 'library'])}.net/{word()}", False) for _ in range(300)]
    rng.shuffle(made)
    labelled = spark.createDataFrame(made[:300], "url string, blocked boolean")
    held_out = spark.createDataFrame(made[300:], "url string, truth boolean")
    judged = url_filter.judge_urls(held_out, "url", {}, labelled).collect()
    assert sum((r.verdict == "block") == r.truth for r in judged) > 0.95 * len(judged)
