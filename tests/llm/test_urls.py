"""Rules and learned verdicts on made-up URLs."""

from __future__ import annotations

import random

from tixflow.llm import urls

RULES = [("bad.example", "/", "block"), ("good.bad.example", "/docs/", "allow"), ("example.com", "/x", "block"), ("example.org", "/", "allow")]


def test_longest_fitting_rule_decides(spark):
    cases = {"http://BAD.example/": ("bad.example", "/", "bad.example/", "block"),
             "https://a.good.bad.example/docs/1?q#f": ("a.good.bad.example", "/docs/1", "good.bad.example/docs/", "allow"),
             "https://good.bad.example/doc": ("good.bad.example", "/doc", "bad.example/", "block"),
             "x://y.example.com/xy": ("y.example.com", "/xy", "example.com/x", "block"),
             "http://notbad.example/": ("notbad.example", "/", None, None),
             "http://bad.example?a=://b/": ("bad.example", "", None, None),
             "http://É.com/É\n": ("É.com", "/É\n", None, None),
             "bad.example/": ("", "", None, None), "": ("", "", None, None), None: ("", "", None, None)}
    pages = spark.createDataFrame([(i, url, "clash") for i, url in enumerate(cases)], "page_id bigint, url string, host string")
    found = {r.page_id: r for r in urls.judge(pages, RULES).collect()}
    for i, (url, (host, path, rule, verdict)) in enumerate(cases.items()):
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule), url
        assert found[i].verdict == verdict or verdict is None and found[i].verdict in ("allow", "block")


def test_unseen_hosts_are_judged_by_form(spark):
    rng = random.Random(6)

    def plain(host: str) -> str:
        return f"https://{host}/{rng.choice(['news', 'docs', 'blog'])}/{rng.choice(['rivers', 'towns', 'hills'])}"

    def spam(host: str) -> str:
        return f"https://{host}/{rng.randrange(10**9)}/{rng.randrange(10**9)}?id={rng.randrange(10**9)}&s={rng.randrange(10**9)}&r=1"

    known = [plain(f"w{i % 9}.example.org") for i in range(200)] + [spam(f"w{i % 9}.bad.example") for i in range(200)]
    new = [plain(f"w{i}.example.net") for i in range(50)] + [spam(f"w{i}.example.net") for i in range(50)] + ["https://example.net/" + "a" * 300_000]
    pages = spark.createDataFrame(list(enumerate([*known, *new, new[0]])), "page_id bigint, url string")
    found = {r.page_id: r for r in urls.judge(pages, RULES).collect()}
    right = sum(found[400 + i].verdict == ("allow" if i < 50 else "block") for i in range(100))
    assert len(found) == 502 and right >= 95 and found[501].score == found[400].score


def test_without_examples_everything_is_allowed(spark):
    pages = spark.createDataFrame([(1, "http://a.example/")], "page_id bigint, url string")
    assert urls.judge(pages, []).first().verdict == "allow"
    assert urls.judge(pages.filter("page_id = 2"), RULES).count() == 0
