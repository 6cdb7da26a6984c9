"""Which web pages to take, by their address alone.

Rules name hosts and paths outright. Where none fits, the host's reputation
decides: the share of bad pages among its labelled ones, shrunk towards the hosts
of the same registered domain, that towards the domains of the same suffix, and
that towards all others. Each level has a beta prior whose weight is estimated
from how much the rates on that level differ (empirical Bayes), so a host with
few labels is judged by its neighbours and one with many by itself. A host is
blocked when its rate of bad pages is above a limit with high probability.

Only a Python function over the hosts' counts, the incomplete beta function,
runs outside the JVM; pages themselves are never sent there.

Defined results: a NULL address, or one without ``://``, has an empty host and
path, fits no rule, and is judged as a host without labels. Repeated pages are
judged each. An empty table gives an empty result; without labelled pages nothing
is blocked but by rule. Other columns are passed on unless they have the name of
a result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from tablewright.llm.storage import saved
from tablewright.llm.text import lower_ascii
from tablewright.operators.relational import hot_keys, left_join_splitting_hot_keys

RESULTS = ("host", "path", "rule", "verdict", "n_labelled", "bad_rate", "bad_probability")
# Second-level labels under which countries let domains be registered.
SHARED_SECOND_LEVEL = ("ac", "co", "com", "edu", "gob", "gov", "gouv", "mil", "ne", "net", "nom", "or", "org", "sch")


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with all its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lowered; empty without one."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(rules: Sequence[Rule]) -> Column:
    """The longest rule that fits the columns ``host`` and ``path``, as a struct; NULL if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.name), len(r.host))):
        fits = (F.col("host") == rule.host) | F.endswith("host", F.lit("." + rule.host))
        named = F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits & F.startswith("path", F.lit(rule.path)), named).otherwise(found)
    return found


def with_domain(hosts: DataFrame) -> DataFrame:
    """Add ``domain``, the registered part of ``host``, and its ``suffix``. A number address is its own domain."""
    bare = F.regexp_replace(F.regexp_replace("host", r"^.*@", ""), r":\d*$", "")
    labels = F.split(bare, r"\.")
    shared = (F.length(F.element_at(labels, -1)) == 2) & F.get(labels, F.size(labels) - 2).isin(*SHARED_SECOND_LEVEL)
    depth = F.when(shared, F.lit(2)).otherwise(F.lit(1))

    def last(n: Column) -> Column:
        return F.array_join(F.slice("labels", F.greatest(F.size("labels") - n + 1, F.lit(1)), n), ".")

    named = hosts.withColumns({"labels": labels, "depth": depth, "numeric": bare.rlike(r"^[\d.]+$|^\[")})
    return named.withColumns({
        "domain": F.when(F.col("numeric"), F.col("host")).otherwise(last(F.col("depth") + 1)),
        "suffix": F.when(F.col("numeric"), F.lit("")).otherwise(last(F.col("depth"))),
    }).drop("labels", "depth", "numeric")


def _correlation(groups: DataFrame, n: str, bad: str, rate: str) -> float:
    """How much alike the pages of one group are, from the spread of the groups' rates around their priors."""
    expected = F.col(rate) * (1 - F.col(rate))
    found = groups.agg(
        F.sum(F.pow(F.col(bad) - F.col(n) * F.col(rate), F.lit(2)) - F.col(n) * expected).alias("excess"),
        F.sum(F.col(n) * (F.col(n) - 1) * expected).alias("possible"),
    ).first()
    return min(max(found["excess"] / found["possible"] if found["possible"] else 0.5, 1e-4), 0.5)


def _weight(correlation: float, size: str) -> Column:
    """How many labelled pages a prior counts for.

    Fewer, the more the groups of its level differ and the fewer pages (``size``) its own rate rests on.
    """
    return 1 / F.least(correlation + 1 / (F.col(size) + 1), F.lit(0.5)) - 1


def _joined(rows: DataFrame, totals: DataFrame, key: str) -> DataFrame:
    return left_join_splitting_hot_keys(rows, totals, key, key, hot_keys(rows, key))


def _with_prior(rows: DataFrame, above: DataFrame, level: str, correlation: float, n: str, bad: str) -> DataFrame:
    """Add ``rate`` and ``size``, what the level above says of each row without the row's own labels."""
    joined = _joined(rows, above, level).withColumn("weight", _weight(correlation, f"{level}_size"))
    joined = joined.withColumn("size", F.col(f"{level}_n") - F.col(n) + F.col("weight"))
    rate = (F.col(f"{level}_bad") - F.col(bad) + F.col("weight") * F.col(f"{level}_rate")) / F.col("size")
    return joined.withColumn("rate", rate).select(*rows.columns, "rate", "size")


def host_reputation(outcomes: DataFrame, hosts: DataFrame) -> DataFrame:
    """For each host in either table: its labelled pages and the beta distribution of its rate of bad ones.

    ``outcomes`` has one row (``host``, ``bad``) for each labelled page. Each
    prior leaves out what the host, or its domain, adds to the level above, so
    that no label counts twice.
    """
    labelled = outcomes.where("bad IS NOT NULL").groupBy("host").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("bad").cast("bigint")).alias("bad"))
    known = with_domain(hosts.select("host").distinct().join(labelled, "host", "full").fillna(0, ["n", "bad"]))
    known = saved(known, "hosts")
    domains = known.groupBy("domain", "suffix").agg(F.sum("n").alias("domain_n"), F.sum("bad").alias("domain_bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("domain_n").alias("suffix_n"), F.sum("domain_bad").alias("suffix_bad"))
    total = suffixes.agg(F.coalesce(F.sum("suffix_n"), F.lit(0)).alias("n"), F.coalesce(F.sum("suffix_bad"), F.lit(0)).alias("bad")).first()
    suffixes = suffixes.withColumn("suffix_size", total["n"] - F.col("suffix_n") + 1.0).withColumn(
        "suffix_rate", (total["bad"] - F.col("suffix_bad") + 0.5) / F.col("suffix_size"))
    alike = _correlation(suffixes, "suffix_n", "suffix_bad", "suffix_rate")

    domains = _with_prior(domains, suffixes, "suffix", alike, "domain_n", "domain_bad").drop("suffix")
    domains = saved(domains.withColumnsRenamed({"rate": "domain_rate", "size": "domain_size"}), "domains")
    alike = _correlation(domains, "domain_n", "domain_bad", "domain_rate")

    known = saved(_with_prior(known, domains, "domain", alike, "n", "bad"), "host-priors")
    weight = _weight(_correlation(known, "n", "bad", "rate"), "size")
    return known.select(
        "host", F.col("n").alias("n_labelled"), (F.col("bad") + weight * F.col("rate")).alias("alpha"),
        (F.col("n") - F.col("bad") + weight * (1 - F.col("rate"))).alias("beta"),
    )


def probability_above(limit: float, alpha: np.ndarray, beta: np.ndarray) -> np.ndarray:
    """The chance that a rate with these beta distributions is above ``limit``.

    One minus the incomplete beta function, by its continued fraction on the
    side of the mean where that converges fast.
    """
    above = limit > (alpha + 1) / (alpha + beta + 2)
    a, b, x = np.where(above, beta, alpha), np.where(above, alpha, beta), np.where(above, 1 - limit, limit)
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    front = np.exp(log_gamma(a + b) - log_gamma(a) - log_gamma(b) + a * np.log(x) + b * np.log1p(-x)) / a
    tiny = 1e-300
    d = 1 / (1 - (a + b) * x / (a + 1))
    c, value = np.ones_like(x), d
    steps = 100 + int(10 * math.sqrt(max((a + b).max(initial=0), 1)))
    for m in range(1, steps):
        for term in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)), -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
            d, c = 1 + term * d, 1 + term / c
            d, c = 1 / np.where(d == 0, tiny, d), np.where(c == 0, tiny, c)
            value = value * d * c
        if np.allclose(d * c, 1, rtol=0, atol=1e-14):
            break
    return np.where(above, front * value, 1 - front * value)


def filter_urls(
    pages: DataFrame, outcomes: DataFrame, rules: Sequence[Rule] = (), limit: float = 0.5, certainty: float = 0.9, url_col: str = "url"
) -> DataFrame:
    """``pages`` with ``host``, ``path``, the ``rule`` that fits and the ``verdict``, ``allow`` or ``block``.

    ``outcomes`` has the address (``url_col``) of each labelled page and whether it was ``bad``.
    Without a fitting rule a page is blocked if its host's rate of bad pages is
    above ``limit`` with a probability of ``certainty`` or more. Also returned:
    ``n_labelled``, ``bad_rate`` (the expected rate) and ``bad_probability``.
    """
    url = F.col(f"`{url_col}`")
    others = [c for c in pages.columns if c.lower() not in RESULTS]
    placed = pages.select(*[F.col(f"`{c}`") for c in others], host_of(url).alias("host"), path_of(url).alias("path"))
    reputation = host_reputation(outcomes.select(host_of(url).alias("host"), F.col("bad").cast("boolean").alias("bad")), placed)

    def judge(batches):
        for batch in batches:
            alpha, beta = batch["alpha"].to_numpy(), batch["beta"].to_numpy()
            yield pd.DataFrame({
                "host": batch["host"], "n_labelled": batch["n_labelled"], "bad_rate": alpha / (alpha + beta),
                "bad_probability": probability_above(limit, alpha, beta),
            })

    judged = saved(reputation.mapInPandas(judge, "host string, n_labelled bigint, bad_rate double, bad_probability double"), "reputation")
    ruled = _joined(placed, judged, "host").withColumn("fitting", fitting_rule(rules))
    own = F.when(F.col("bad_probability") >= certainty, F.lit("block")).otherwise(F.lit("allow"))
    return ruled.select(
        *[F.col(f"`{c}`") for c in others], "host", "path", "fitting.rule", F.coalesce("fitting.verdict", own).alias("verdict"),
        "n_labelled", "bad_rate", "bad_probability",
    )
