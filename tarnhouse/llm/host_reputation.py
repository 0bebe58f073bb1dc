"""A URL filter that learns the reputation of hosts from labelled pages, using only built-in functions.

The share of good pages has a beta prior at each level of the name: a suffix is drawn around the whole
corpus, a registered domain around its suffix and a host around its domain. How strong each prior is
follows from how much the siblings at that level differ (empirical Bayes, by the method of moments). A
host with few labels thus inherits its domain's reputation, and one with many speaks for itself.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    translate,
    try_divide,
    when,
)

from tarnhouse.operators.skew import join_skewed
from tarnhouse.runtime.scratch import materialize_with_metrics

# Common public suffixes of two labels. Any other name's suffix is its last label.
TWO_LABEL_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "gov.uk",
    "net.au",
    "org.au",
    "org.uk",
)

LEVELS = ("suffix", "domain", "site")

# The strength of a prior is the number of labelled pages that it is worth.
WEAKEST_PRIOR = 2.0
DEFAULT_PRIOR = 10.0
STRONGEST_PRIOR = 200.0

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """A fixed verdict for a host and its subdomains, on the paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased. Empty without ``://``."""
    host = regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    return translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``. Empty without ``://``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    min_good_share: float = 0.5,
    confidence: float = 0.95,
) -> DataFrame:
    """Give each page its ``host``, ``path``, ``reputation``, ``upper_bound``, ``rule`` and ``verdict``.

    ``pages`` has a ``url``, and ``outcomes`` a ``url`` and whether that page was ``good``. The longest rule
    that fits decides. Without one, a page is blocked if, with the given posterior confidence, less than
    ``min_good_share`` of its host's pages are good.

    Every row is judged, repeated ones alike. Null and malformed URLs share the empty host. Outcomes that
    are null are ignored, and without any outcomes only rules block. Columns of the same names are replaced.
    """
    host, path = col("host"), col("path")
    located = pages.withColumns(
        {"host": url_host(col("url")), "path": url_path(col("url"))}
    )
    located = located.drop("reputation", "upper_bound").select(
        "host", struct("*").alias("page")
    )
    reputations = compute_host_reputations(located, outcomes, confidence).select(
        "host", "reputation", "upper_bound"
    )
    rated = join_skewed(located, reputations, ["host"]).select(
        "page.*", "reputation", "upper_bound"
    )

    name = lit(None).cast("string")
    verdict = when(col("upper_bound") < min_good_share, "block").otherwise("allow")
    for rule in sorted(
        rules, key=lambda rule: (len(rule.name), len(rule.host), rule.verdict)
    ):
        name = when(rule.fits(host, path), rule.name).otherwise(name)
        verdict = when(rule.fits(host, path), rule.verdict).otherwise(verdict)
    return rated.withColumns({"rule": name, "verdict": verdict})


def compute_host_reputations(
    hosts: DataFrame,
    outcomes: DataFrame,
    confidence: float = 0.95,
    suffixes: Sequence[str] = TWO_LABEL_SUFFIXES,
) -> DataFrame:
    """One row for each ``host`` in ``hosts`` or ``outcomes``, with the posterior of its share of good pages.

    ``reputation`` is the posterior mean, and ``upper_bound`` its :func:`beta_upper_bound` at ``confidence``.
    Hosts that differ only in user name, port or a final dot are one ``site``.
    """
    bound = beta_upper_bound(col("reputation"), col("evidence"), confidence)
    seen = outcomes.select(url_host(col("url")).alias("host"), "good")
    seen = seen.unionByName(hosts.select("host"), allowMissingColumns=True)
    counts = seen.groupBy("host").agg(
        F.count("good").alias("labelled"), count_if("good").alias("good")
    )
    counts, corpus = materialize_with_metrics(
        _with_domain_levels(counts, suffixes),
        "hosts",
        labelled=F.sum("labelled"),
        good=F.sum("good"),
    )
    labelled = corpus["labelled"] or 0
    good = corpus["good"] or 0

    posterior = None
    for depth in range(1, len(LEVELS) + 1):
        groups = counts.groupBy(*LEVELS[:depth]).agg(
            F.sum("labelled").alias("labelled"), F.sum("good").alias("good")
        )
        if posterior is None:
            groups = groups.withColumns(
                {"prior": lit((good + 1) / (labelled + 2)), "family": lit(labelled)}
            )
        else:
            keys = LEVELS[: depth - 1]
            parents = posterior.select(
                *keys, col("reputation").alias("prior"), col("labelled").alias("family")
            )
            groups = join_skewed(groups, parents, keys)
        posterior = _apply_shrinkage(groups)

    sites = posterior.select(
        *LEVELS, "labelled", "good", "reputation", bound.alias("upper_bound")
    )
    return counts.select("host", "site").join(sites, "site")


def beta_upper_bound(mean: Column, strength: Column, confidence: float) -> Column:
    """About the quantile at ``confidence`` of the beta distribution whose two parameters add up to ``strength``.

    A poor host with few labels has a long upper tail, which a normal bound would miss and so block it too soon.
    The first Cornish-Fisher term corrects for that skew.
    """
    if not 0.5 <= confidence < 1:
        raise ValueError("The confidence must be at least 0.5 and below 1.")
    z = NormalDist().inv_cdf(confidence)
    deviation = sqrt(mean * (1 - mean) / (strength + 1))
    skew = (z**2 - 1) * (1 - 2 * mean) / (3 * (strength + 2))
    return least(lit(1.0), mean + greatest(lit(0.0), z * deviation + skew))


def _with_domain_levels(hosts: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add the ``site``, its registered ``domain`` and its ``suffix``. An IP address is a domain without a suffix."""
    site = col("site")

    def last_labels(count: int) -> Column:
        return substring_index(site, ".", -count)

    is_address = site.rlike(r"^([0-9.]+|\[.*\])$")
    is_long = last_labels(2).isin(*suffixes)
    return hosts.withColumn(
        "site", regexp_replace("host", r"^.*@|\.?(:[0-9]*)?$", "")
    ).withColumns(
        {
            "domain": when(is_address, site)
            .when(is_long, last_labels(3))
            .otherwise(last_labels(2)),
            "suffix": when(is_address, "")
            .when(is_long, last_labels(2))
            .otherwise(last_labels(1)),
        }
    )


def _apply_shrinkage(groups: DataFrame) -> DataFrame:
    """Estimate one level's prior strength, and update each group's ``prior`` mean by its own outcomes.

    Under a beta prior of strength s, a group's squared standard score is 1 + (n - 1) / (s + 1) on average.
    The group's own share of its ``family`` draws the prior mean towards it, which the score is corrected for;
    one that holds all the family's labels says nothing about how siblings differ.
    """
    labelled = col("labelled")
    good = col("good")
    prior = col("prior")
    informative = (labelled > 1) & (labelled < col("family"))
    variance = (
        labelled * prior * (1 - prior) * (1 - try_divide(labelled, col("family")))
    )
    squared_score = try_divide((good - labelled * prior) ** 2, variance)
    groups, moments = materialize_with_metrics(
        groups,
        "reputations",
        excess=F.sum(when(informative, squared_score - 1)),
        weight=F.sum(when(informative, labelled - 1)),
    )
    if not moments["weight"]:
        strength = DEFAULT_PRIOR
    elif (moments["excess"] or 0) <= 0:
        strength = STRONGEST_PRIOR
    else:
        strength = min(
            max(moments["weight"] / moments["excess"] - 1, WEAKEST_PRIOR),
            STRONGEST_PRIOR,
        )
    evidence = labelled + strength
    return groups.withColumns(
        {"reputation": (good + strength * prior) / evidence, "evidence": evidence}
    )
