"""Verdicts on addresses. All addresses are made up."""

import re

import pytest

from viewlytics.llm import url_filter
from viewlytics.llm.url_filter import ALLOW, BLOCK, RULES


@pytest.fixture(scope="module")
def model(spark):
    return url_filter.fit(url_filter.labelled_urls(spark))


def judged(spark, model, urls):
    frame = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return [tuple(r)[1:5] for r in url_filter.judge(frame, model).orderBy("page_id").collect()]


def test_parts_and_rules_equal_plain_code(spark, model):
    hosts = ["NET", "a.net", "x.example.NET", "example.net", "notexample.net", "example.com", "m.example.com", "org",
             "éa.org", "internet", "a.net:80", ""]
    ends = ["", "/", "/en/", "/en", "/de/x/?/fr/", "/fr/#/en/", "?/de/", "/EN/", "/en/\n/de/", "/a://b/"]
    urls = [f"{start}{h}{e}" for start in ("http://", "://", "x") for h in hosts for e in ends] + [None, "", "http:/a.net/"]
    for url, (host, path, rule, verdict) in zip(urls, judged(spark, model, urls)):
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        plain = re.sub("[A-Z]", lambda m: m[0].lower(), found[1]) if found else ""
        assert (host, path) == (plain, found[2] if found else "")
        fitting = [r for r in RULES if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
        best = max(fitting, key=lambda r: len(r.name), default=None)
        assert rule == (best.name if best else None)
        if best:
            assert verdict == best.verdict


def test_held_out_addresses(spark):
    """Learned from four fifths of the labelled table, the model is right on most of the rest and spares ordinary sites."""
    rows = url_filter.labelled_urls(spark).collect()
    model = url_filter.fit(spark.createDataFrame([r for i, r in enumerate(rows) if i % 5]))
    held_out = rows[::5]
    frame = spark.createDataFrame([(i, r.url) for i, r in enumerate(held_out)], "page_id long, url string")
    blocked = [r.verdict == BLOCK for r in url_filter.judge(frame, model, rules=()).orderBy("page_id").collect()]
    right = [b == (r.label == 1) for b, r in zip(blocked, held_out)]
    assert sum(right) >= 0.8 * len(right)
    assert sum(b for b, r in zip(blocked, held_out) if r.label == 0) <= 1


def test_odd_tables(spark, model):
    long = "http://" + "ab" * 200_000 + ".example.com/" + "x/" * 100_000
    frame = spark.createDataFrame([(None, long, "h", 1.0), (1, None, "h", 2.0), (1, None, "h", 2.0)],
                                  "page_id long, url string, host string, features double")
    rows = url_filter.judge(frame, model).collect()
    assert len(rows) == 3 and [r.verdict for r in rows if not r.host] == [ALLOW, ALLOW]
    assert url_filter.judge(frame.limit(0), model).collect() == []
