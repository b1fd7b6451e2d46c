"""Judge page addresses by listed rules and by the reputation of their hosts.

A host's share of good pages is estimated from labelled pages by a chain of
beta-binomial priors: a suffix leans on the whole web, a registered domain on its
suffix and a host on its domain, each by as much as the labels show that the
members of a level resemble each other.  A host without labelled pages has the
estimate of its domain, or else of its suffix or the whole web.  A host is blocked
only when even the upper bound of its estimate is poor; the bound counts what is
uncertain at every level, so where few labels tell of a host or its domain, it passes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolog.llm.storage import stored


@dataclass(frozen=True)
class Rule:
    """Allow or block the pages of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


#: Suffixes of two labels under which domains are registered.
TWO_LABEL_SUFFIXES = ("ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.ar", "com.au", "com.br", "com.cn", "com.mx", "com.tr", "gov.uk", "ne.jp", "or.jp", "org.au", "org.uk")

#: A host is blocked when its share of good pages is below this with the certainty of the bound.
LEAST_GOOD_SHARE = 0.5
#: Standard deviations from the estimate to its upper bound.
BOUND_WIDTH = 1.645
#: Labelled pages that a level's prior counts as, at least and at most.
LEAST_WEIGHT, MOST_WEIGHT = 1.0, 1000.0


def _after_scheme(url: Column) -> Column:
    """What follows the first ``://``; empty without one."""
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def host_of(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, with A to Z lower-cased."""
    host = F.regexp_extract(_after_scheme(url), r"\A([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """From the host's end to the next ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"\A[^/?#]*([^?#]*)", 1), F.lit(""))


def _last_labels(host: Column, n: int, two_label_suffixes: Sequence[str]) -> Column:
    """The suffix with ``n`` labels before it, without the port; an IP address stays whole."""
    name = F.regexp_replace(host, r":[0-9]*\z", "")
    long = F.substring_index(name, ".", -2).isin(*two_label_suffixes)
    labels = F.when(long, F.substring_index(name, ".", -2 - n)).otherwise(F.substring_index(name, ".", -1 - n))
    return F.when(name.rlike(r"\A([0-9]+(\.[0-9]+){3}|\[.*\])\z"), name).otherwise(labels)


def suffix_of(host: Column, two_label_suffixes: Sequence[str] = TWO_LABEL_SUFFIXES) -> Column:
    """The suffix that domains are registered under; an IP address is its own."""
    return _last_labels(host, 0, two_label_suffixes)


def domain_of(host: Column, two_label_suffixes: Sequence[str] = TWO_LABEL_SUFFIXES) -> Column:
    """The registered domain: the suffix and the label before it, or the IP address."""
    return _last_labels(host, 1, two_label_suffixes)


def _weight(counts: DataFrame, prior: str) -> float:
    """How many labelled pages the prior of a level is worth.

    By moments: the less the members of a level differ beyond what chance gives
    for their page counts, the more the prior counts.  The sums leave out what
    a single page says, since it shows no difference between members.
    """
    expected = F.col(prior) * (1 - F.col(prior))
    found = counts.where("n > 1").agg(
        F.sum((F.col("good") - F.col("n") * F.col(prior)) ** 2 - F.col("n") * expected).alias("excess"),
        F.sum(F.col("n") * (F.col("n") - 1) * expected).alias("room"),
    ).first()
    if not found["room"] or found["excess"] is None:
        return LEAST_WEIGHT
    likeness = found["excess"] / found["room"]
    return MOST_WEIGHT if likeness <= 1 / (MOST_WEIGHT + 1) else max(LEAST_WEIGHT, 1 / likeness - 1)


def host_reputation(outcomes: DataFrame, hosts: DataFrame) -> DataFrame:
    """Per host of either table: ``n`` labelled pages, ``good`` ones, ``share`` and its ``upper`` bound.

    ``outcomes`` has ``host`` and ``good`` (boolean), ``hosts`` has ``host``;
    a null host is left out and a null outcome is no label.  Everything after
    the first aggregate works on one row per host.
    """
    seen = outcomes.select("host", "good").unionByName(hosts.select("host", F.lit(None).cast("boolean").alias("good")))
    hosts = stored(
        seen.where("host is not null").groupBy("host")
        .agg(F.count("good").alias("n"), F.count_if("good").alias("good"))
        .withColumns({"domain": domain_of(F.col("host")), "suffix": suffix_of(F.col("host"))}),
        "hosts",
    )
    total = hosts.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    n, good = total["n"] or 0, total["good"] or 0
    everywhere = (good + 1) / (n + 2)

    def level(members: DataFrame) -> DataFrame:
        weight = _weight(members, "prior")
        share = (F.col("good") + weight * F.col("prior")) / (F.col("n") + weight)
        own = share * (1 - share) / (F.col("n") + weight + 1)
        passed_down = (weight / (F.col("n") + weight)) ** 2 * F.col("prior_variance")
        return members.withColumns({"share": share, "variance": own + passed_down})

    sums = [F.sum("n").alias("n"), F.sum("good").alias("good")]
    prior = [F.col("share").alias("prior"), F.col("variance").alias("prior_variance")]
    web = {"prior": F.lit(everywhere), "prior_variance": F.lit(everywhere * (1 - everywhere) / (n + 3))}
    suffixes = level(hosts.groupBy("suffix").agg(*sums).withColumns(web))
    domains = level(hosts.groupBy("domain", "suffix").agg(*sums).join(suffixes.select("suffix", *prior), "suffix"))
    judged = level(hosts.join(domains.select("domain", *prior), "domain"))
    return judged.select("host", "n", "good", "share", F.least(F.lit(1.0), F.col("share") + BOUND_WIDTH * F.sqrt("variance")).alias("upper"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[Rule], url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    The longest fitting rule decides; without one the host's reputation does,
    with or without labelled pages of its own.  A null address or one
    without ``://`` has an empty host and path and is allowed.  Columns of
    ``pages`` with one of the four names are replaced.
    """
    added = ("host", "path", "rule", "verdict")
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in added]
    address = F.col(f"`{url}`")
    parsed = pages.select(*kept, host_of(address).alias("host"), path_of(address).alias("path"))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.name)):
        fits = ((F.col("host") == r.host) | F.endswith(F.col("host"), F.lit("." + r.host))) & F.startswith(F.col("path"), F.lit(r.path))
        rule, verdict = F.when(fits, r.name).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    reputation = host_reputation(outcomes, parsed).where((F.col("upper") < LEAST_GOOD_SHARE) & (F.col("host") != ""))
    poor = stored(reputation.select("host", F.lit(True).alias("poor_host")), "poor-hosts")
    return parsed.join(poor, "host", "left").select(
        *kept, "host", "path", rule.alias("rule"),
        F.coalesce(verdict, F.when(F.col("poor_host"), "block").otherwise("allow")).alias("verdict"),
    )
