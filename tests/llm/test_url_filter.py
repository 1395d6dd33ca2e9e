"""Address verdicts against a search through all rules, on made-up addresses."""

from __future__ import annotations

import random
import re

import pytest

from registrar.llm import url_filter


def by_hand(url, rules, default):
    rest = (url or "").partition("://")[2]
    host = re.match("[^/?#]*", rest)[0]
    path = re.match("[^?#]*", rest[len(host) :])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fitting = []
    for verdict, rule in rules:
        of, slash, begin = rule.partition("/")
        if (host == of or host.endswith(f".{of}")) and path.startswith(slash + begin):
            fitting.append((len(rule), len(of), verdict == "block", rule, verdict))
    *_, rule, verdict = max(fitting, default=(None, default))
    return host, path, rule, verdict


def made_up_urls():
    rng = random.Random(1)
    hosts = ["org", "example.org", "a.Example.ORG", "badexample.org", "x.com", "com", "fr", "", "org.", "a.b.c.example.org:80"]
    paths = ["", "/", "/es", "/es/", "/es/a", "/en/1", "/en/12/b", "/en/2", "/fr/", "/de/x", "/ES/", "//es/", "/en//1"]
    urls = [f"{rng.choice(['http', 'https', ''])}://{h}{p}{t}" for h in hosts for p in paths for t in ("", "?q=://x/", "#top")]
    return urls + urls[:9] + [None, "", "example.org/es/", "http:/org/", "a\nb://org/\n", "http://org/" + "es/" * 3000, "http://" + "a." * 3000 + "org/" + "x" * 9000]


OTHER_RULES = (("block", "org"), ("allow", "b.org/"), ("block", "org/es"), ("block", "org/en/12/b"), ("allow", "example.org/en//"), ("allow", "x.com/"), ("block", "x.com/"))


@pytest.mark.parametrize(("rules", "default"), [(url_filter.RULES, "allow"), (OTHER_RULES, "block"), ((), "allow")])
def test_the_longest_rule_decides(spark, rules, default):
    urls = dict(enumerate(made_up_urls()))
    frame = spark.createDataFrame([(i, url, "x", "y") for i, url in urls.items()], "page_id long, url string, host string, rule string")
    found = url_filter.filter_urls(frame, rules, default).collect()
    assert {row[0]: tuple(row[1:]) for row in found} == {i: by_hand(url, rules, default) for i, url in urls.items()}


def test_no_pages_give_no_verdicts(spark):
    assert url_filter.filter_urls(spark.createDataFrame([], "page_id long, url string")).collect() == []
