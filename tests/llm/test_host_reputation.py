"""Tests for URL parsing, rule matching and reputation inherited from suffixes and domains. All URLs are synthetic."""

import random
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql.functions import col

from tarnhouse.llm import queries
from tarnhouse.llm.host_reputation import (
    beta_upper_bound,
    compute_host_reputations,
    classify_urls,
)
from tarnhouse.runtime.literals import create_literal_dataframe
from tests.support import assert_matches_sql, assert_same_rows, get_physical_plan


def _create_outcomes_df(spark, counts: dict[str, tuple[int, int]]):
    rows = [
        (f"http://{host}/", page < n_good)
        for host, (n_good, n_total) in counts.items()
        for page in range(n_total)
    ]
    return create_literal_dataframe(
        spark,
        [*rows, (None, None), ("http://x.com/", None)],
        "url STRING, good BOOLEAN",
    )


def test_parses_urls_and_applies_longest_matching_rule(spark):
    expected = [
        (
            "HTTP://WWW.Example.NET/en/A?q=/de/#x",
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net?to=/en/", "example.net", "", None, "allow"),
        (
            "http://example.com/de/http://org/fr/",
            "example.com",
            "/de/http://org/fr/",
            "example.com/de/",
            "block",
        ),
        ("://org/fr/\nx", "org", "/fr/\nx", "org/fr/", "allow"),
        ("http://ÉCOLE.cabinet/", "École.cabinet", "/", None, "allow"),
        ("example.net/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = create_literal_dataframe(
        spark,
        [(row[0], 1, 2, 3) for row in expected],
        "url STRING, rule INT, salt INT, page INT",
    )
    classified_df = classify_urls(
        pages_df, _create_outcomes_df(spark, {}), queries.URL_RULES
    )
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"), expected
    )
    assert classified_df.select("salt", "page").distinct().collect() == [(2, 3)]
    assert "Python" not in get_physical_plan(classified_df)


def test_host_inherits_domain_reputation_until_it_has_enough_labels(spark):
    counts = {
        f"{subdomain}.fine{n}.com": (19, 20) for n in range(8) for subdomain in "ab"
    }
    counts |= {f"{subdomain}.spam.co.uk": (1, 40) for subdomain in ascii_lowercase} | {
        "www.shop.co.uk": (40, 40)
    }
    counts |= {
        "unlucky.fine1.com": (0, 1),
        "hacked.fine2.com": (2, 100),
        "honest.spam.co.uk": (60, 60),
    }
    expected = {
        "new.spam.co.uk": "block",
        "me@a.spam.co.uk.:8080": "block",
        "honest.spam.co.uk": "allow",
        "new.shop.co.uk": "allow",
        "unlucky.fine1.com": "allow",
        "hacked.fine2.com": "block",
        "unheard.of": "allow",
    }
    pages_df = create_literal_dataframe(
        spark, [(f"https://{host}/x",) for host in expected], "url STRING"
    )
    assert (
        dict(
            classify_urls(pages_df, _create_outcomes_df(spark, counts))
            .select("host", "verdict")
            .collect()
        )
        == expected
    )


def test_shrinkage_estimates_have_lower_error_than_raw_rates(spark):
    rng = random.Random(0)
    domain_rates = [rng.betavariate(3, 2) for _ in range(40)]
    true_rates = {
        f"h{n}.d{d}.com": rng.betavariate(20 * p, 20 * (1 - p))
        for d, p in enumerate(domain_rates)
        for n in range(12)
    }
    counts = {
        host: (rng.binomialvariate(6, rate), 6) for host, rate in true_rates.items()
    }
    reputations_df = compute_host_reputations(
        create_literal_dataframe(spark, [], "host STRING"),
        _create_outcomes_df(spark, counts),
    ).filter("labelled > 0")
    rows = reputations_df.collect()
    shrinkage_error = sum((row.reputation - true_rates[row.host]) ** 2 for row in rows)
    assert shrinkage_error < 0.5 * sum(
        (row.good / row.labelled - true_rates[row.host]) ** 2 for row in rows
    )
    assert sum(true_rates[row.host] <= row.upper_bound for row in rows) / len(
        rows
    ) == pytest.approx(0.95, abs=0.07)


def test_upper_bound_approximates_beta_quantile_with_few_labels(spark):
    rng = np.random.default_rng(0)
    posteriors = [
        (0.2, 3.0),
        (0.2, 6.0),
        (0.3, 8.0),
        (0.1, 12.0),
        (0.5, 5.0),
        (0.8, 6.0),
        (0.999, 2.0),
        (0.4, 100.0),
    ]
    posteriors_df = create_literal_dataframe(
        spark, posteriors, "mean DOUBLE, strength DOUBLE"
    )
    for mean, strength, bound in posteriors_df.select(
        "*", beta_upper_bound(col("mean"), col("strength"), 0.95)
    ).collect():
        samples = rng.beta(mean * strength, (1 - mean) * strength, 200_000)
        assert bound == pytest.approx(np.quantile(samples, 0.95), abs=0.03)
    with pytest.raises(ValueError, match="confidence"):
        beta_upper_bound(col("mean"), col("strength"), 1.0)


def test_sample_rule_verdicts_match_reference_sql(spark, sample_dir):
    matched_df = queries.url_verdicts(spark, sample_dir).filter("rule IS NOT NULL")
    assert_matches_sql(
        matched_df.drop("reputation", "upper_bound"),
        queries.URL_RULE_MATCHES_SQL,
        sample_dir,
    )


def test_handles_empty_input(spark):
    assert (
        classify_urls(
            create_literal_dataframe(spark, [], "url STRING"),
            _create_outcomes_df(spark, {}).limit(0),
        ).count()
        == 0
    )
