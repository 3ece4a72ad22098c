"""All hosts and outcomes in this file are synthetic test data."""

import math
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import queries, urls
from shelfcast.llm.beta import beta_quantile
from shelfcast.llm.page_labels import label_pages
from shelfcast.llm.reputation import DEFAULT_PRIOR_STRENGTH, HostReputation
from shelfcast.llm.rule_tables import match_rules
from shelfcast.llm.tables import SCHEMAS
from shelfcast.llm.url_filter import UrlRule, drop_blocked, classify_urls
from tests.llm.support import add_conflicting_columns
from tests.support import assert_rows, collect_column

OUTCOME_SCHEMA = "url string, is_bad boolean"
RULE_SCHEMA = "verdict string, host string, path string"


def make_outcomes(counts):
    return [
        (f"https://{host}/{page}", page < n_bad)
        for host, (n_bad, n_good) in counts.items()
        for page in range(n_bad + n_good)
    ]


@pytest.mark.parametrize("probability", [0.05, 0.5, 0.99])
def test_beta_quantile_inverts_binomial_tail(probability):
    a, b = np.random.default_rng(0).integers(1, 200, (2, 50))
    for x, k, n in zip(
        beta_quantile(probability, a * 1.0, b * 1.0), a, a + b - 1, strict=True
    ):
        tail = sum(math.comb(n, j) * x**j * (1 - x) ** (n - j) for j in range(k, n + 1))
        assert tail == pytest.approx(probability, abs=1e-8)
    extreme_quantiles = beta_quantile(
        probability, np.array([0.5, 0.01, 1e8]), np.array([0.5, 1, 3e8])
    )
    expected = [math.sin(math.pi * probability / 2) ** 2, probability**100, 0.25]
    np.testing.assert_allclose(extreme_quantiles, expected, atol=1e-4)


def test_parse_host_extracts_host_domain_and_suffix(table):
    expected = {
        "https://user:pw@WWW.Shop.CO.UK.:8080/a": (
            "www.shop.co.uk",
            "shop.co.uk",
            "co.uk",
        ),
        "http://a.b.Ä.org?x=://y": ("a.b.Ä.org", "Ä.org", "org"),
        "http://co.uk": ("co.uk", "co.uk", "co.uk"),
        "ftp://localhost#/": ("localhost", "localhost", "localhost"),
        "http://10.0.0.1:80/": ("10.0.0.1", "10.0.0.1", ""),
        "http://[::1]/": ("[::1]", "[::1]", ""),
        "http://" + "a." * 200: ("", "", ""),
    }
    parsed_host = urls.parse_host(urls.extract_host(F.col("url"))).alias("site")
    result = table([(url,) for url in expected], "url string").select(
        "url", parsed_host
    )
    assert_rows(
        result.select("url", "site.*"),
        [(url, *parts, "") for url, parts in expected.items()],
    )


def reference_host_posterior(counts, strengths, host):
    """Recursively compute a host's (bad, good) Beta posterior, assuming single-label suffixes."""
    strength_by_depth = dict(enumerate(reversed(strengths.values()), 1))
    children = defaultdict(set)
    for labels in (tuple(name.split(".")) for name in counts):
        for start in range(3):
            children[labels[start + 1 :]].add(labels[start:])

    def compute_evidence(node, excluded_child=None):
        if len(node) == 3:
            return np.array(counts.get(".".join(node), (0, 0)), float)
        child_counts = [
            compute_evidence(child) for child in children[node] - {excluded_child}
        ]
        correlation = 1 / (strength_by_depth[len(node) + 1] + 1)
        return sum(
            count / (1 + (count.sum() - 1) * correlation) for count in child_counts
        )

    def compute_posterior(node, excluded_child=None):
        if not node:
            return np.ones(2) + compute_evidence(node, excluded_child)
        parent_posterior = compute_posterior(node[1:], node)
        mean = parent_posterior / parent_posterior.sum()
        variance = mean.prod() / (parent_posterior.sum() + 1)
        variance += (mean.prod() - variance) / (strength_by_depth[len(node)] + 1)
        return mean * (mean.prod() / variance - 1) + compute_evidence(
            node, excluded_child
        )

    return compute_posterior(tuple(host.split(".")))


def test_fit_recovers_true_priors_and_posteriors_match_reference(table, either_join):
    rng = np.random.default_rng(1)
    counts = {}
    true_rates = {}

    def sample_rates(mean, strength, n):
        return enumerate(rng.beta(strength * mean, strength * (1 - mean), n))

    for suffix, suffix_rate in sample_rates(0.4, 30, 10):
        for domain, domain_rate in sample_rates(suffix_rate, 12, 20):
            for host, rate in sample_rates(domain_rate, 5, 5):
                name = f"h{host}.d{domain}.s{suffix}"
                n_pages = int(rng.integers(1, 12))
                n_bad = int(rng.binomial(n_pages, rate))
                counts[name], true_rates[name] = (n_bad, n_pages - n_bad), rate
    reputation = HostReputation.fit(table(make_outcomes(counts), OUTCOME_SCHEMA))
    assert (
        3.5 < reputation.strengths["host"] < 7
        and 7 < reputation.strengths["domain"] < 20
    )

    unseen_hosts = ["new.d0.s0", "new.new.s0", "new.new.new"]
    query_urls = table(
        [(f"x://{host}",) for host in [*counts, *unseen_hosts]], "url string"
    )
    ratings = {row.host: row for row in reputation.rate(query_urls).collect()}
    for host in [*list(counts)[::50], *unseen_hosts]:
        posterior = reference_host_posterior(counts, reputation.strengths, host)
        assert ratings[host].bad_rate == pytest.approx(posterior[0] / posterior.sum())
        assert ratings[host].bad_rate_bound == pytest.approx(
            beta_quantile(0.05, *posterior[:, None])[0]
        )
    shrinkage_mse = np.mean(
        [(ratings[host].bad_rate - rate) ** 2 for host, rate in true_rates.items()]
    )
    raw_mse = np.mean(
        [
            (counts[host][0] / sum(counts[host]) - r) ** 2
            for host, r in true_rates.items()
        ]
    )
    assert shrinkage_mse < 0.6 * raw_mse
    assert (
        0.92
        < np.mean([ratings[host].bad_rate_bound <= r for host, r in true_rates.items()])
        < 0.98
    )


@pytest.mark.parametrize(
    ("exceptions", "blocked", "allowed"),
    [
        (
            {"unlucky.fine1.org": (1, 0)},
            ["a.farm.org", "new.farm.org"],
            ["unlucky.fine1.org", "new.org", "b.farm.org"],
        ),
        (
            {"hacked.fine0.org": (900, 9), "ok.farm.org": (0, 200)},
            ["hacked.fine0.org", "HACKED.fine0.org:8080", "a.farm.org"],
            ["a.fine0.org", "new.fine0.org", "ok.farm.org"],
        ),
    ],
)
def test_drop_blocked_uses_host_and_domain_reputation(
    table, exceptions, blocked, allowed
):
    counts = {f"{name}.fine{n}.org": (n % 3, 19) for n in range(20) for name in "abcd"}
    counts |= {f"{name}.farm.org": (19, 1) for name in "abcdefgh"}
    reputation = HostReputation.fit(
        table(make_outcomes(counts | exceptions), OUTCOME_SCHEMA)
    )
    pages = table(
        [(f"x://{host}/", host) for host in blocked + allowed], "at string, url string"
    )
    filtered = drop_blocked(
        pages, reputation, rules=[UrlRule("allow", "b.farm.org")], url_col="at"
    )
    assert filtered.columns == pages.columns and collect_column(
        filtered, "url"
    ) == sorted(allowed)


def reference_match_rule(url):
    host, path = (re.findall("://([^/?#]*)([^?#]*)", url or "") or [("", "")])[0]
    host = host.encode().lower().decode()
    matching_rules = [
        (rule.host + rule.path, rule.verdict)
        for rule in queries.URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


def test_classify_urls_handles_edge_cases_and_conflicting_columns(table, either_join):
    edge_cases = [
        None,
        None,
        "",
        "example.com/en/",
        "://",
        "a://com",
        "a://com?/",
        "a://.NET/es/\n#/",
    ]
    edge_cases += [
        "a://notexample.com/en/",
        "a://example.com:80/en/",
        "a://x.www.example.com/en/?a://b",
    ]
    edge_cases += [
        "a://example.com/EN/",
        "a://example.com/en",
        "a://example.com/en/" + "x" * 1_000_000,
    ]
    pages = table([(url,) for url in edge_cases], "url string")
    pages = add_conflicting_columns(
        pages, "host", "bare_host", "rating", "hot_key", "judgement"
    )
    reputation = HostReputation.fit(table([], OUTCOME_SCHEMA))
    (bound,) = beta_quantile(
        0.05, *reference_host_posterior({}, reputation.strengths, "a.b.c")[:, None]
    )
    classified = classify_urls(pages, reputation, queries.URL_RULES)
    assert classified.columns == pages.columns and set(
        collect_column(classified, "rating")
    ) == {"rating"}
    assert_rows(
        classified.select("judgement.*"),
        [(*reference_match_rule(url), 0.5, bound) for url in edge_cases],
    )


def test_classify_urls_handles_ties_empty_input_and_invalid_rules(table):
    reputation = HostReputation.fit(
        table([(None, True), ("a://b", None)], OUTCOME_SCHEMA)
    )
    assert set(reputation.strengths.values()) == {DEFAULT_PRIOR_STRENGTH}
    pages = table([("x://a.org/b",), ("x://c.org/b",)], "url string")
    rules = [
        UrlRule("allow", "org", "/b"),
        UrlRule("allow", "a.org"),
        UrlRule("block", "org", "/b"),
    ]
    classified = classify_urls(pages, reputation, rules).select(
        "judgement.rule", "judgement.verdict"
    )
    assert_rows(classified, [("a.org", "allow"), ("org/b", "block")])
    assert_rows(classify_urls(pages.limit(0), reputation), [])
    with pytest.raises(ValueError, match="verdicts"):
        classify_urls(pages, reputation, [UrlRule("deny", "org")])


def test_rule_table_lookup_matches_brute_force(table, either_join):
    rng = np.random.default_rng(2)

    def make_random_address():
        labels = rng.choice(["a", "ab", "b"], rng.integers(1, 4))
        path = "".join(rng.choice(["/", "/é", "/x"], rng.integers(0, 5)))
        return "a.b" if rng.random() < 0.33 else ".".join(labels), path

    def match_brute_force(host, path):
        matching_rules = [
            (
                len(rule.host + rule.path),
                len(rule.host),
                rule.verdict,
                rule.host + rule.path,
            )
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        return host, path, *max(matching_rules, default=(0, 0, "allow", None))[2:]

    rules = [
        UrlRule(str(rng.choice(["allow", "block"])), *make_random_address())
        for _ in range(60)
    ]
    rules_df = table([*rules, *rules[:9], ("block", "NET", None)], RULE_SCHEMA)
    rules.append(UrlRule("block", "net"))
    addresses = [make_random_address() for _ in range(400)] + [
        ("a." * 9999 + "net", "/x" * 99_999),
        ("org", ""),
    ]
    pages = table(
        [(f"x://{host}{path}",) for host, path in addresses] + [(None,)], "url string"
    )
    pages = add_conflicting_columns(pages, "address", "rule", "host", "place")
    reputation = HostReputation.fit(table([], OUTCOME_SCHEMA))
    classified = classify_urls(
        pages, reputation, add_conflicting_columns(rules_df, "place")
    )
    assert classified.columns == [*pages.columns, "judgement"]
    result = classified.select("judgement.*").select("host", "path", "verdict", "rule")
    assert_rows(
        result, [match_brute_force(*address) for address in [*addresses, ("", "")]]
    )


def test_match_rules_handles_empty_input_and_rejects_invalid_rules(table):
    addresses = table([(("org", "/"),)], "address struct<host: string, path: string>")
    assert_rows(match_rules(addresses, table([], RULE_SCHEMA)), [])
    assert_rows(
        match_rules(addresses.limit(0), table([("block", "org", "")], RULE_SCHEMA)), []
    )
    for rule in [
        ("deny", "org", ""),
        (None, "org", ""),
        ("block", None, ""),
        ("block", "", ""),
    ]:
        with pytest.raises(ValueError, match="verdicts"):
            match_rules(addresses, table([rule], RULE_SCHEMA))


def test_label_pages_joins_labels_on_article_text(table):
    texts = ["Fish & chips", "Buy now!", "", "x"]
    articles = [
        "<h1>Menu</h1><p><b>Fish</b> &amp;\nchips</p>",
        "Buy now",
        "",
        "x",
        "other",
    ]
    html_pages = [
        f'<a>Ad</a><article id="a">{article}</article>End' for article in articles
    ]
    tables = {
        "pages": [
            (n, f"u{n}", html) for n, html in enumerate([*html_pages, None, "Buy now"])
        ],
        "documents": [(n, text, "en", "web", 0) for n, text in enumerate(texts)],
        "labels": [(0, 1, None), (1, 1, 0), (1, 0, 0), (2, 0, 1), (3, None, None)],
    }
    result = label_pages(*(table(rows, SCHEMAS[name]) for name, rows in tables.items()))
    assert_rows(result, [("u0", False), ("u1", True)])


def test_url_verdicts_classifies_every_sample_page(spark, sample_dir):
    pages = (
        spark.read.parquet(f"{sample_dir}/pages.parquet")
        .select("page_id", "url")
        .collect()
    )
    verdicts = queries.url_verdicts(spark, sample_dir)
    assert verdicts.filter(
        "NOT (bad_rate_bound < bad_rate AND bad_rate < 0.5)"
    ).isEmpty()
    expected = [(page_id, *reference_match_rule(url)) for page_id, url in pages]
    assert_rows(verdicts.drop("bad_rate", "bad_rate_bound"), expected)
