"""Address rules and host reputation on small tables. All addresses are made up for the tests."""

import math

import numpy as np
import pytest

from tablewright.llm import url_filter
from tablewright.llm.url_filter import Rule

RULES = (Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"), Rule("example.com", "/de/", "block"), Rule("org", "/fr/", "allow"))


@pytest.fixture(scope="module")
def outcomes(spark):
    rows = [(f"http://bad{k}.farm.com/{i}", True) for k in range(4) for i in range(12)]
    rows += [(f"http://good{k}.news.com/{i}", i == 0) for k in range(4) for i in range(12)]
    rows += [("http://good0.news.com/x", None), (None, True)]
    return spark.createDataFrame(rows, "url string, bad boolean")


def judged(spark, outcomes, urls, rules=()):
    pages = spark.createDataFrame([(k, u, "mine", "mine") for k, u in enumerate(urls)], "page_id int, url string, verdict string, extra string")
    return {r.page_id: r for r in url_filter.filter_urls(pages, outcomes, rules).collect()}


def test_longest_rule_wins(spark, outcomes):
    cases = {
        "https://a.example.net/en/1?x=/de/": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://EXAMPLE.net/de/1#en": ("example.net", "/de/1", "net/", "block"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "http://www.example.com/de/": ("www.example.com", "/de/", "example.com/de/", "block"),
        "http://É.org/fr/a://b": ("É.org", "/fr/a://b", "org/fr/", "allow"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.net?q": ("example.net", "", None, "allow"),
        "no scheme.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = judged(spark, outcomes, list(cases), RULES)
    assert [(r.host, r.path, r.rule, r.verdict) for _, r in sorted(rows.items())] == list(cases.values())
    assert rows[0].extra == "mine"


def test_hosts_are_judged_by_their_labels_and_neighbours(spark, outcomes):
    urls = ["http://bad0.farm.com/new", "http://unseen.farm.com/", "http://good0.news.com/new", "http://unseen.news.com/", "http://other.org/"]
    rows = judged(spark, outcomes, urls)
    assert [rows[k].verdict for k in range(5)] == ["block", "block", "allow", "allow", "allow"]
    assert (rows[0].n_labelled, rows[1].n_labelled, rows[2].n_labelled) == (12, 0, 12)
    assert rows[0].bad_rate > rows[1].bad_rate > rows[4].bad_rate > rows[3].bad_rate


def test_without_labels_nothing_is_blocked(spark, outcomes):
    rows = judged(spark, outcomes.limit(0), ["http://a.com/", "http://a.com/", "http://b.net/"])
    assert [r.verdict for r in rows.values()] == ["allow"] * 3
    pages = spark.createDataFrame([], "page_id int, url string")
    assert url_filter.filter_urls(pages, outcomes, RULES).count() == 0


def test_registered_domains(spark):
    hosts = {"a.b.example.com": ("example.com", "com"), "a.example.co.uk:80": ("example.co.uk", "co.uk"), "me@example.org": ("example.org", "org"),
             "10.0.0.1": ("10.0.0.1", ""), "localhost": ("localhost", "localhost"), "t.co": ("t.co", "co"), "": ("", "")}
    found = url_filter.with_domain(spark.createDataFrame([(h,) for h in hosts], "host string")).collect()
    assert {r.host: (r.domain, r.suffix) for r in found} == hosts


@pytest.mark.parametrize("alpha, beta", [(2, 7), (1, 1), (40, 3), (3, 90), (600, 580)])
def test_beta_probability_matches_the_binomial_sum(alpha, beta):
    # For whole parameters: the chance of fewer than alpha heads in alpha + beta - 1 throws.
    n = alpha + beta - 1
    want = sum(math.comb(n, k) * 3**k * 7 ** (n - k) / 10**n if n < 300 else math.exp(
        math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(0.3) + (n - k) * math.log(0.7)) for k in range(alpha))
    assert math.isclose(url_filter.probability_above(0.3, np.array([float(alpha)]), np.array([float(beta)]))[0], want, rel_tol=1e-8, abs_tol=1e-12)
