from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from meterline.llm import host_reputation as H

URLS = [
    ("http://a.COM/x?q#f", "a.com", "/x", "com/", "allow"),
    ("http://example.com/en/1", "example.com", "/en/1", "example.com/en/", "block"),
    ("https://b.example.com/en/", "b.example.com", "/en/", "example.com/en/", "block"),
    ("https://www.example.com/en/1?x=/", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
    ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://a.net/es/1", "a.net", "/es/1", "net/es/", "block"),
    ("http://a.com", "a.com", "", None, "allow"),
    ("http://a.org?u=http://b.com/", "a.org", "", None, "allow"),
    ("no scheme.com/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


@pytest.fixture(scope="module")
def outcomes(spark):
    """Many pages of a bad host, few of others, and rows that count for nothing."""
    rows = [("http://bad.x.org/1", 1)] * 40 + [("http://good.y.org/1", 0)] * 60 + [("http://new.x.org/1", 1)]
    rows += [("http://some.z.net/", k % 5 == 0 and 1 or 0) for k in range(50)]
    return spark.createDataFrame(rows + [(None, 1), ("nowhere", 1), ("http://bad.x.org/2", None)], "url string, bad int")


def test_rules_hosts_and_paths(spark, outcomes):
    pages = spark.createDataFrame([(k, u[0], None, "x") for k, u in enumerate(URLS)], "page_id long, url string, html string, host string")
    rows = H.judge_urls(pages, H.host_reputation(outcomes)).orderBy("page_id").collect()
    assert [(URLS[r.page_id][0], r.host, r.path, r.rule, r.verdict) for r in rows] == URLS


def test_estimates_lie_between_host_and_domain(spark, outcomes):
    found = {r.host: r for r in H.host_reputation(outcomes).collect()}
    assert set(found) == {"bad.x.org", "good.y.org", "new.x.org", "some.z.net"}
    assert found["bad.x.org"].n == 40
    assert found["good.y.org"].bad_share < 0.1 < 0.9 < found["bad.x.org"].bad_share < 1
    assert found["new.x.org"].bad_share < 1 and found["new.x.org"].bad_share_least < found["bad.x.org"].bad_share_least
    pages = spark.createDataFrame([(1, "http://bad.x.org/9"), (1, "http://bad.x.org/9"), (2, "http://good.y.org/9")], "page_id long, url string")
    assert sorted((r.page_id, r.verdict) for r in H.judge_urls(pages, H.host_reputation(outcomes)).collect()) == [(1, "block"), (1, "block"), (2, "allow")]


def test_empty_tables(spark, outcomes):
    none = H.host_reputation(outcomes.limit(0))
    assert none.count() == 0
    pages = spark.createDataFrame([(1, "http://bad.x.org/9")], "page_id long, url string")
    assert H.judge_urls(pages, none).first().verdict == "allow"
    assert H.judge_urls(pages.limit(0), H.host_reputation(outcomes)).count() == 0


def test_outcomes_come_from_the_documents_that_pages_show(spark):
    texts = [(1, "Fish & chips are here.\nMore"), (2, "Rain"), (3, None), (4, "")]
    page = lambda host, title: (f"http://{host}/{title}", f"<html><title>{title}</title>")
    pages = spark.createDataFrame([page("f", "Fish &amp; chips are here. More"), page("r", "Rain"), page("r", "Rain"), page("s", "Snow"), page("e", ""), (None, None)], "url string, html string")
    labels = spark.createDataFrame([(1, 0), (2, 1), (3, 0), (4, 0), (None, 1), (2, None)], "doc_id long, quality int")
    found = H.page_outcomes(pages, spark.createDataFrame(texts, "doc_id long, text string"), labels)
    assert {r.url: (r.n, r.bad) for r in found.collect()} == {"://f": (1, 1), "://r": (2, 0)}


def test_titles_are_first_lines_cut_as_html(spark):
    ends_in_entity = "R&D " * 7 + "& more"
    texts = [(1, "Short line.\nThe text goes on for much longer than any title does."), (2, ends_in_entity + "\nx"), (3, "w" * 55 + "one"), (4, "w" * 55 + "two")]
    titles = ["Short line.", ends_in_entity.replace("&", "&amp;")[:60], "w" * 55 + "one", "w" * 55 + "two"]
    pages = spark.createDataFrame([(f"http://h{k}/", f"<title>{t}</title>") for k, t in enumerate(titles, 1)], "url string, html string")
    labels = spark.createDataFrame([(1, 0), (2, 0), (3, 0), (4, 1)], "doc_id long, quality int")
    found = H.page_outcomes(pages, spark.createDataFrame(texts, "doc_id long, text string"), labels)
    assert {r.url: r.bad for r in found.collect()} == {"://h1": 1, "://h2": 1, "://h3": 1, "://h4": 0}


def test_hosts_without_outcomes_are_judged_by_their_domain(spark):
    rows = [(f"http://h{k}.bad.org/", 1) for k in range(30)] + [(f"http://h{k}.good{k}.org/", 0) for k in range(90)]
    outcomes = spark.createDataFrame(rows, "url string, bad int")
    pages = spark.createDataFrame([(1, "http://new.bad.org/"), (2, "http://new.good1.org/"), (3, "http://new.other.org/"), (4, "http://new.else.net/"), (5, None)], "page_id long, url string")
    reputation = H.host_reputation(outcomes, pages)
    assert {r.page_id: r.verdict for r in H.judge_urls(pages, reputation).collect()} == {1: "block", 2: "allow", 3: "allow", 4: "allow", 5: "allow"}
    share = {r.host: r.bad_share for r in reputation.filter("n = 0").collect()}
    assert share["new.bad.org"] > 0.9 and share["new.good1.org"] < share["new.other.org"] < share["new.bad.org"]
    assert share["new.else.net"] == pytest.approx(31 / 122)
    assert H.host_reputation(outcomes.limit(0), pages).count() == 0


def plain_estimates(outcomes, domain_of, suffix_of):
    """The same estimates in plain Python, from (host, bad) pairs."""

    def totals(name):
        found = {}
        for host, bad in outcomes:
            n, b = found.get(name(host), (0, 0))
            found[name(host)] = (n + 1, b + bad)
        return found

    def strength(groups):
        n, bad = (sum(x) for x in zip(*groups.values()))
        if not 0 < bad < n or len(groups) < 2:
            return 10.0
        p = bad / n
        spread = sum(m * (b / m - p) ** 2 for m, b in groups.values()) / (p * (1 - p)) - (len(groups) - 1)
        alike = spread / (n - sum(m * m for m, _ in groups.values()) / n - (len(groups) - 1))
        return min(1000.0, max(1.0, 1 / alike - 1)) if alike > 0 else 1000.0

    levels = [totals(suffix_of), totals(domain_of), totals(lambda h: h)]
    overall = (sum(b for _, b in outcomes) + 1) / (len(outcomes) + 2)
    found = {}
    for host in levels[2]:
        share = overall
        for groups, name in zip(levels, (suffix_of(host), domain_of(host), host)):
            n, bad = groups[name]
            share = (bad + strength(groups) * share) / (n + strength(groups))
        found[host] = share
    return found


def test_estimates_equal_a_plain_calculation(spark):
    rng = random.Random(5)
    hosts = [f"{sub}.{name}.{end}" for end in ("co.uk", "org", "de") for name in ("a", "b", "c") for sub in ("x", "www")]
    rows = [(host, int(rng.random() < rng.choice([0.1, 0.8]))) for host in hosts for _ in range(rng.randint(1, 20))]
    outcomes = spark.createDataFrame([(f"http://{h}/", b) for h, b in rows], "url string, bad int")
    found = {r.host: r.bad_share for r in H.host_reputation(outcomes).collect()}
    expected = plain_estimates(rows, lambda h: h.split(".", 1)[1], lambda h: h.split(".", 2)[2])
    assert found == pytest.approx(expected)


def test_domains_end_before_their_suffix(spark):
    # Made-up outcomes: every other page under .co.uk is bad, and so is one address.
    rows = [(f"http://shop{k}.co.uk:8080/", 1) for k in range(60)] + [("http://192.0.2.7:80/", 1)] * 30
    rows += [(f"http://www.fine.co.uk:{port}/", 0) for port in (80, 81) for _ in range(30)] + [("http://a.org/", 0)] * 60
    reputation = H.host_reputation(spark.createDataFrame(rows, "url string, bad int"))
    assert {r.host: r.n for r in reputation.collect()}["www.fine.co.uk"] == 60
    urls = ["http://www.fine.co.uk/", "http://me@www.fine.co.uk:99/x", "http://shop1.co.uk/", "http://192.0.2.7/", "http://198.51.2.7/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    reputation = H.host_reputation(spark.createDataFrame(rows, "url string, bad int"), pages)
    verdicts = [r.verdict for r in H.judge_urls(pages, reputation).orderBy("page_id").collect()]
    assert verdicts == ["allow", "allow", "block", "block", "allow"]
    names = spark.createDataFrame([("a.b.github.io",), ("b.github.io",), ("x.y.com.au",), ("y.com.au",), ("com.au",), ("localhost",), ("[2001:db8::1]",)], "host string")
    ends = names.select(H._suffix(F.col("host"), ["github.io"]).alias("s")).collect()
    assert [r.s for r in ends] == ["github.io", "github.io", "com.au", "com.au", "com.au", "localhost", "[2001:db8::1]"]
