"""Join-based longest-match lookup of URL rules, for blocklists of any size.

Instead of testing every rule, each URL generates candidate join keys: for each host suffix that
has rules, the URL's path is truncated to every path length among those rules. A URL therefore needs
at most a few hundred lookups even if its host has millions of rules, and none if it has no rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import rows
from shelfcast.sources.storage import materialize

# Ordered from highest to lowest precedence.
VERDICTS = ("block", "allow")


def match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each distinct `address` that matches a rule, with its longest matching `rule`.

    An address is a struct of `host` and `path`. Rules have a `verdict`, a `host` (ASCII letters are
    lowercased) and a `path` (null is treated as empty). Duplicate rules are allowed, and other
    columns are ignored.
    """
    unique_rules = materialize(_deduplicate_rules(rules))
    max_labels = (
        unique_rules.agg(F.max(F.size(F.split("place.host", r"\.")))).first()[0] or 1
    )
    by_suffix = unique_rules.groupBy(F.col("place.host").alias("ending"))
    path_lengths = materialize(
        by_suffix.agg(F.collect_set(F.length("place.path")).alias("lengths"))
    )

    address_hosts = addresses.select("address", "address.host")
    suffixes = F.array(
        *(F.substring_index("host", ".", -n) for n in range(1, max_labels + 1))
    )
    hosts = address_hosts.select("host").distinct()
    hosts = materialize(
        hosts.withColumn("ending", F.explode(F.array_distinct(suffixes)))
    )
    host_lengths = rows.lookup_join(hosts, path_lengths, "ending", F.size("lengths"))
    prefix_specs = host_lengths.withColumn("length", F.explode("lengths")).groupBy(
        "host"
    )
    prefix_specs = materialize(
        prefix_specs.agg(F.collect_list(F.struct("ending", "length")).alias("cuts"))
    )

    exploded = rows.lookup_join(
        address_hosts, prefix_specs, "host", F.size("cuts")
    ).select("address", F.inline("cuts"))
    rule_key = _rule_key(F.col("ending"), F.left("address.path", "length"))
    candidates = materialize(
        exploded.filter("length <= length(address.path)").select("address", rule_key)
    )
    matches = rows.lookup_join(candidates, unique_rules, "place").filter(
        "verdict IS NOT NULL"
    )
    host_length = F.length("place.host")
    path_length = F.length("place.path")
    precedence = F.struct(
        host_length + path_length, host_length, F.col("verdict") == VERDICTS[0]
    )
    best_rule = F.max_by(F.struct("verdict", "place.host", "place.path"), precedence)
    return matches.groupBy("address").agg(best_rule.alias("rule"))


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    is_valid = F.col("verdict").isin(*VERDICTS) & (F.col("host") != "")
    if invalid_rules := rules.filter(~is_valid.eqNullSafe(True)).take(3):
        raise ValueError(
            f"A rule needs a host and one of the verdicts {VERDICTS}: {invalid_rules}"
        )
    rule_key = _rule_key(rows.lower_ascii(F.col("host")), F.coalesce("path", F.lit("")))
    verdict = F.max_by("verdict", F.col("verdict") == VERDICTS[0])
    return rules.groupBy(rule_key).agg(verdict.alias("verdict"))


def _rule_key(host: Column, path: Column) -> Column:
    return F.struct(host.alias("host"), path.alias("path")).alias("place")
