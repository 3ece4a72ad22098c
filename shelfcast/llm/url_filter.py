"""Allow or block pages by URL, using rules first and falling back to host reputation."""

from __future__ import annotations

import json
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.values import named
from shelfcast.llm import rows, urls
from shelfcast.llm.reputation import HostReputation
from shelfcast.llm.rule_tables import VERDICTS, match_rules
from shelfcast.sources.storage import materialize


class UrlRule(NamedTuple):
    """A rule matching URLs on the lowercase `host` or its subdomains, with path prefix `path`."""

    verdict: str
    host: str
    path: str = ""


def classify_urls(
    pages: DataFrame,
    reputation: HostReputation,
    rules: Iterable[UrlRule] | DataFrame = (),
    url_col: str = "url",
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
) -> DataFrame:
    """Add a `judgement` struct: `host`, `path`, `rule`, `verdict`, `bad_rate` and `bad_rate_bound`.

    The longest matching rule wins; ties go to the longer host, then to the blocking rule. If no
    rule matches, a page is blocked when its host's bad-page rate exceeds `max_bad_rate` with
    probability `confidence`, so a single bad page does not block a host.

    Pass up to a few hundred rules as a list, or a blocklist of any size as a DataFrame with the
    same fields; see `rule_tables`.

    URLs that are null or lack `://` get an empty host and path, and are allowed. URLs are never
    truncated. All rows and columns are preserved, including duplicates, except that an existing
    `judgement` is replaced. Empty input returns an empty result. Pages are shuffled only if their
    hosts, or the URLs matched by a rule table, are too many to broadcast, and even then pages with
    the most frequent join keys are not shuffled.
    """
    join_key, rating_col = (
        rows.unique_column_name(pages, name) for name in ("bare_host", "rating")
    )
    rates = F.struct("bad_rate", "bad_rate_bound").alias(rating_col)
    ratings_df = reputation.rate(pages, url_col, confidence).select(
        F.col("host").alias(join_key), rates
    )
    host = urls.extract_host(named(url_col))
    path = urls.extract_path(named(url_col))
    rating = F.col(rating_col)
    is_bad_host = (F.col(join_key) != "") & (rating["bad_rate_bound"] > max_bad_rate)
    rule_col = rows.unique_column_name(pages, "rule")
    with_rule_df = _join_matching_rule(pages, rule_col, host, path, rules)
    rule = F.col(rule_col)
    judgement = F.struct(
        host.alias("host"),
        path.alias("path"),
        F.concat(rule["host"], rule["path"]).alias("rule"),
        F.coalesce(rule["verdict"], F.when(is_bad_host, "block"), F.lit("allow")).alias(
            "verdict"
        ),
        *(rating[field].alias(field) for field in ("bad_rate", "bad_rate_bound")),
    )
    joined_df = rows.lookup_join(
        with_rule_df.withColumn(join_key, urls.bare_host(host)),
        materialize(ratings_df),
        join_key,
    )
    return joined_df.withColumn("judgement", judgement).drop(
        join_key, rating_col, rule_col
    )


def drop_blocked(pages: DataFrame, reputation: HostReputation, **options) -> DataFrame:
    """Return the pages that `classify_urls` allows with `options`, with their original columns."""
    url_col = options.pop("url_col", "url")
    nested_df = pages.select(named(url_col).alias("url"), F.struct("*").alias("page"))
    classified_df = classify_urls(nested_df, reputation, **options)
    return classified_df.filter(F.col("judgement.verdict") == "allow").select("page.*")


def _join_matching_rule(
    pages: DataFrame,
    rule_col: str,
    host: Column,
    path: Column,
    rules: Iterable[UrlRule] | DataFrame,
) -> DataFrame:
    if not isinstance(rules, DataFrame):
        return pages.withColumn(rule_col, _first_matching_rule(host, path, list(rules)))
    join_key = rows.unique_column_name(pages, "address")
    address = F.struct(host.alias("host"), path.alias("path"))
    matches_df = match_rules(pages.select(address.alias("address")), rules).toDF(
        join_key, rule_col
    )
    # Count every 100 characters as an extra entry, so that long addresses are not broadcast.
    entry_size = 1 + F.length(F.concat(f"{join_key}.host", f"{join_key}.path")) / 100
    return rows.lookup_join(
        pages.withColumn(join_key, address),
        materialize(matches_df),
        join_key,
        entry_size,
    ).drop(join_key)


def _first_matching_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """Return the highest-precedence matching rule, or null. Checks each URL against every rule."""
    if invalid_rules := [
        rule for rule in rules if rule.verdict not in VERDICTS or not rule.host
    ]:
        raise ValueError(
            f"A rule needs a host and one of the verdicts {VERDICTS}: {invalid_rules}"
        )

    def precedence_key(rule: UrlRule) -> tuple[int, int, int]:
        return (
            -len(rule.host + rule.path),
            -len(rule.host),
            VERDICTS.index(rule.verdict),
        )

    def find_first_match(url: Column) -> Column:
        def matches_url(rule: Column) -> Column:
            host_matches = url["host"].endswith(F.concat(F.lit("."), rule["host"]))
            return host_matches & url["path"].startswith(rule["path"])

        return F.get(F.filter(rules_array, matches_url), 0)

    rules_json = json.dumps(
        [rule._asdict() for rule in sorted(rules, key=precedence_key)]
    )
    rules_array = F.from_json(
        F.lit(rules_json), "array<struct<verdict: string, host: string, path: string>>"
    )
    dotted_host = F.concat(F.lit("."), host)
    return rows.bind_once(
        F.struct(dotted_host.alias("host"), path.alias("path")), find_first_match
    )
