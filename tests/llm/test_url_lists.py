"""Url verdicts against a row-by-row reading of the rules, and exact membership of the cascade."""

import random
import re

from pyspark.sql import functions as F

from loanlens.llm.url_lists import FilterCascade, judge_urls

RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"),
         ("a.b.org/", "block"), ("Both.org/", "block"), ("both.org/", "allow")]


def plain_verdict(url):
    host = path = ""
    if url is not None and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = "".join(c.lower() if c.isascii() else c for c in host)
    fitting = []
    for rule, verdict in RULES:
        name, _, start = rule.partition("/")
        name = name.lower()
        if (host == name or host.endswith("." + name)) and path.startswith("/" + start):
            fitting.append((len(rule), rule.lower(), verdict == "allow", verdict))
    best = max(fitting, default=(0, None, None, "allow"))
    return host, path, best[1], best[3]


def test_verdicts_equal_plain_reading(spark):
    rng = random.Random(5)
    parts = ["net", "org", "com", "example", "a", "b", "both", "Ex", "É", ""]
    urls = [None, "", "no scheme.net/", "http://", "http://net", "http://net/", "http://net?x=/", "x://a.net/#://b.org/",
            "://x.net/", "http://xnet/", "http://a.b.org\n/x", "http://" + "a." * 3000 + "net/"]
    urls += [f"http{rng.choice(['', 's'])}://{'.'.join(rng.choices(parts, k=rng.randint(1, 4)))}"
             f"{rng.choice(['', '/', '/en/', '/de/x', '/fr/', '/en', '?q', '#/en/'])}" for _ in range(600)]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    found = judge_urls(pages, spark.createDataFrame(RULES, "rule string, verdict string")).orderBy("page_id").collect()
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in found] == [plain_verdict(u) for u in urls]


def test_without_rules_or_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    none = spark.createDataFrame([], "rule string, verdict string")
    assert judge_urls(pages, none, "block").first()["verdict"] == "block"
    assert judge_urls(pages.limit(0), spark.createDataFrame(RULES, "rule string, verdict string")).count() == 0


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(30_000).select(F.concat(F.lit("host"), "id").alias("key"))
    listed = spark.range(0, 60_000, 7).select(F.concat(F.lit("host"), "id").alias("key"))
    cascade = FilterCascade(listed, universe)
    assert len(cascade.levels) > 2
    found = {r["key"] for r in universe.where(cascade.holds(F.col("key"))).collect()}
    assert found == {f"host{i}" for i in range(0, 30_000, 7)}
