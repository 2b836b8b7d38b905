"""URL rules against brute force; all addresses are made up for the test."""

import itertools

from carestar.llm import url_filter

RULES = [("com", "/", "allow"), ("shop.example.com", "/en/", "block"), ("example.com", "/en/a", "allow"),
         ("org", "/x", "block"), ("org", "/x", "allow"), (None, "/", "block")]
HOSTS = ["com", "example.com", "Shop.Example.com", "a.b.c.d.e.f.shop.example.com", "notexample.com", "x.org", "net", ""]
PATHS = ["", "/", "/en/", "/en/abc?/x", "/x#y", "/EN/"]


def plain(url):
    rest = url.partition("://")[2] if url and "://" in url else ""
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = rest[:cut].lower(), rest[cut:].partition("#")[0].partition("?")[0]
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in RULES
            if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "none")))


def test_verdicts_match_brute_force_beside_clashing_columns(spark):
    urls = [None, "", "no scheme", *("http://" + h + p for h, p in itertools.product(HOSTS, PATHS))]
    rows = spark.createDataFrame([(i, url, 1, 2, 3) for i, url in enumerate(urls + urls[:9])],
                                 "id int, url string, rule int, verdict int, host int")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = {r.id: tuple(r)[1:] for r in url_filter.judge_urls(rows, rules, "none").collect()}
    assert found == {i: plain(url) for i, url in enumerate(urls + urls[:9])}


def test_no_rules_or_pages(spark):
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    page = spark.createDataFrame([(1, "http://a.com/")], "id int, url string")
    assert url_filter.judge_urls(page, rules, "none").collect()[0].verdict == "none"
    assert url_filter.judge_urls(page.limit(0), rules).count() == 0
