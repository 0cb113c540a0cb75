"""Verdicts on urls against a plain search of the whole list."""

import random
import re

from reelrank.llm import url_rules

LISTED = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/e", "block"), ("a.net", "/", "allow"), ("", "", "block")]
URLS = [None, "", "no scheme", "http://example.com", "HTTP://EXAMPLE.com/en/x?y", "a://b://net/es/", "http://x.net\n/es/", "x://.com/", "x://notexample.com/en/",
        "x://wwW.example.com/en/#/", "x://a.net/es", "x://a.net/es", "x:///en/", "x://net/e?/", "x://" + "a." * 5000 + "com/" + "en/" * 5000]


def verdict(url, listed):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest, maxsplit=1)[0]
        path = re.split("[?#]", rest[len(host):], maxsplit=1)[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in listed if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def compare(spark, urls, listed):
    pages = spark.createDataFrame([(i // 2, url, "clash") for i, url in enumerate(urls)], "page_id long, url string, verdict string")
    entries = spark.createDataFrame(listed, "host string, path string, verdict string")
    got = sorted(map(repr, map(tuple, url_rules.judge_urls(pages, entries).collect())))
    assert got == sorted(repr((i // 2, *verdict(url, listed))) for i, url in enumerate(urls))


def test_verdicts(spark):
    compare(spark, URLS, LISTED[:5])
    compare(spark, URLS, [])
    compare(spark, [], LISTED[:5])


def test_long_list(spark):
    """More entries than one block of the filter holds; most urls fit none."""
    rng = random.Random(2)
    site = lambda: f"{rng.choice('abc')}{rng.randrange(300)}.{rng.choice(['com', 'co.uk'])}"
    listed = sorted({(site(), "/" + "x" * rng.randrange(4)): None for _ in range(900)})
    compare(spark, [f"http://{rng.choice(['', 'www.'])}{site()}/{'x' * rng.randrange(5)}" for _ in range(1500)], [(h, p, rng.choice(["allow", "block"])) for h, p in listed])


def test_filter_passes_every_entry(spark):
    keys = spark.range(20_000).selectExpr("xxhash64(id) AS key")
    bits, blocks = url_rules.blocked_filter(keys, 20_000)
    passes = lambda keys: url_rules.passing(keys, bits, blocks).count()
    assert passes(keys) == 20_000
    assert passes(spark.range(20_000, 40_000).selectExpr("xxhash64(id) AS key")) < 400
