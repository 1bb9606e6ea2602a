"""Url rules against regular expressions."""

import random
import re

import pyarrow as pa
from playlens.llm.url_rules import GlobSet, domain_glob, judged_urls, symbols

WILD = {"**": "(?s:.*)", "*": "[^/]*", "?": "[^/]"}


def as_regex(glob: str) -> str:
    found, k = "", 0
    while k < len(glob):
        token = "**" if glob.startswith("**", k) else glob[k]
        if token == "\\" and k + 1 < len(glob):
            found, k = found + re.escape(glob[k + 1]), k + 2
            continue
        found, k = found + WILD.get(token, re.escape(token)), k + len(token)
    return found


def test_globs_match_as_regular_expressions_do():
    pick = random.Random(4)
    some = lambda letters, most: "".join(pick.choices(letters, k=pick.randint(0, most)))
    globs = [some(["a", "b", "é", "/", "?", "*", "**", "\\*", "."], 9) for _ in range(150)] + ["a" * 200, "*" + "ab" * 80, ""]
    texts = [some("ab/é.*日", 12) for _ in range(3000)] + ["a" * 200, "b" + "ab" * 80, "", None, "x" * 5000]
    want = [next((k for k, g in enumerate(globs) if t is not None and re.fullmatch(as_regex(g), t)), -1) for t in texts]
    assert GlobSet(globs).match(pa.array(texts)).tolist() == want
    for k in range(0, 150, 10):  # alone, no glob hides behind an earlier one
        want = [0 if t is not None and re.fullmatch(as_regex(globs[k]), t) else -1 for t in texts]
        assert GlobSet([globs[k]]).match(pa.array(texts)).tolist() == want
    assert GlobSet([]).match(pa.array(["a", None])).tolist() == [-1, -1]
    assert GlobSet(["a"]).match(pa.array([], pa.string())).tolist() == []
    assert GlobSet(["b"]).match(pa.array(["a", "b", "c"])[1:]).tolist() == [0, -1]
    assert symbols("a\\*é") == [97, 42, 0xC3, 0xA9]


def test_the_longest_rule_decides(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "a.b/x*": "block", "b/": "allow"}
    urls = [
        ("http://Sub.EXAMPLE.net/en/a?b#c", "sub.example.net", "/en/a", "example.net/en/", "allow"),
        ("http://example.net/en", "example.net", "/en", "net/", "block"),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://net?x/", "net", "", None, "allow"),
        ("http://internet/", "internet", "/", None, "allow"),
        ("http://a.com/x.net/", "a.com", "/x.net/", None, "allow"),
        ("http://a.b/x*y", "a.b", "/x*y", "a.b/x*", "block"),
        ("http://a.b/xy", "a.b", "/xy", "b/", "allow"),
        ("http://casino.com/net", "casino.com", "/net", None, "block"),
        ("x\ny://h.net/p\nq://r", "h.net", "/p\nq://r", "net/", "block"),
        ("://", "", "", None, "allow"), ("no scheme.net/", "", "", None, "allow"), ("", "", "", None, "allow"), (None, "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(k % 14, u[0], "mine") for k, u in enumerate(urls * 2)], "page_id int, url string, rule string")
    got = judged_urls(pages, rules, {"*casino*/**": "block"}).collect()
    assert [(r.url, r.host, r.path, r.rule, r.verdict) for r in got] == urls * 2
    assert {r["glob"] for r in got if r.host == "casino.com"} == {"*casino*/**"} and sum(r["glob"] is not None for r in got) == 2
    assert judged_urls(pages.limit(0), rules).collect() == []
    assert {r.verdict for r in judged_urls(pages, {}, otherwise="block").collect()} == {"block"}
    assert domain_glob("a?/") == "*.a\\?/**"
