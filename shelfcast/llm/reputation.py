"""Hierarchical empirical Bayes estimation of each host's bad-page rate from labelled pages.

A host's rate follows a beta distribution centred on the rate of its registered domain, a domain's
on that of its suffix, and a suffix's on the global rate. The prior strength at each level is
estimated from the labels. Counts are aggregated bottom-up, with each child's contribution limited
by the variance between children, and posteriors are propagated top-down. Hosts with few labels
therefore shrink towards their parent's rate, while hosts with many stay close to their observed
rate.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.values import named
from shelfcast.llm import rows, urls
from shelfcast.llm.beta import beta_quantile
from shelfcast.sources.storage import materialize

# Maps each level of the hierarchy to its parent level.
PARENT_LEVELS = {"host": "domain", "domain": "suffix", "suffix": "web"}

# Prior strength as a pseudo-count of pages. The default applies when there are too few labels to
# estimate it. The cap lets a host with enough labels deviate even from homogeneous siblings.
MIN_PRIOR_STRENGTH = 0.5
DEFAULT_PRIOR_STRENGTH = 10.0
MAX_PRIOR_STRENGTH = 1000.0

# When estimating between-sibling variance, each child is weighted by its page count up to this cap
# so that a few very large hosts do not dominate. Its rate is still computed from all its pages.
MAX_WEIGHT = 30.0


@dataclass(frozen=True)
class HostReputation:
    """Fitted model with the prior `strengths` and materialized posteriors (`beliefs`) per level.

    Posteriors are stored only for entries with labels. Each is a beta distribution parameterized
    by `bad` and `good` page counts.
    """

    strengths: dict[str, float]
    beliefs: dict[str, DataFrame]
    public_suffixes: Collection[str]

    @classmethod
    def fit(
        cls,
        outcomes: DataFrame,
        url_col: str = "url",
        bad_col: str = "is_bad",
        public_suffixes: Collection[str] = urls.PUBLIC_SUFFIXES,
    ) -> HostReputation:
        """Fit the model on rows with a host and a non-null label. Each row counts as one page.

        If there are no such rows, every host gets a weak prior with mean 0.5.
        """
        site = urls.parse_host(urls.extract_host(named(url_col)), public_suffixes)
        pages = outcomes.select(
            site.alias("site"), named(bad_col).cast("boolean").alias("is_bad")
        )
        pages = pages.select("site.*", "is_bad").filter(
            "host != '' AND is_bad IS NOT NULL"
        )
        counts = pages.selectExpr(
            "*", "double(is_bad) AS bad", "double(NOT is_bad) AS good"
        )

        levels = [*PARENT_LEVELS, "web"]
        level_counts = {}
        strengths = {}
        for level_idx, level in enumerate(PARENT_LEVELS):
            level_counts[level] = materialize(_sum_votes(counts, levels[level_idx:]))
            strengths[level] = _estimate_prior_strength(
                level_counts[level], PARENT_LEVELS[level]
            )
            counts = level_counts[level].withColumns(
                _effective_counts(strengths[level])
            )

        smoothed = F.struct(
            (F.col("bad") + 1).alias("bad"), (F.col("good") + 1).alias("good")
        )
        global_posterior = _sum_votes(counts, []).select(
            F.lit("").alias("web"), smoothed.alias("belief")
        )
        posteriors = {"web": materialize(global_posterior)}
        for level, parent in reversed(PARENT_LEVELS.items()):
            children = rows.lookup_join(level_counts[level], posteriors[parent], parent)
            posteriors[level] = materialize(
                children.select(level, _posterior(strengths[level]))
            )
        return cls(strengths, posteriors, public_suffixes)

    def rate(
        self, pages: DataFrame, url_col: str = "url", confidence: float = 0.95
    ) -> DataFrame:
        """Return each distinct `host` with its `domain`, `suffix` and estimated `bad_rate`.

        `bad_rate_bound` is the one-sided lower credible bound at the given `confidence`. A host
        without labels falls back to its nearest labelled ancestor, with more uncertainty per level.
        """
        if not 0 < confidence < 1:
            raise ValueError("The confidence lies between 0 and 1")
        site = urls.parse_host(urls.extract_host(named(url_col)), self.public_suffixes)
        hosts = materialize(
            pages.select(site.alias("site")).select("site.*").distinct()
        )
        hosts = rows.lookup_join(hosts, self.beliefs["web"], "web")
        for level in reversed(PARENT_LEVELS):
            prior = _prior(
                F.col("belief.bad"), F.col("belief.good"), self.strengths[level]
            )
            hosts = hosts.withColumn("prior", prior).drop("belief")
            hosts = rows.lookup_join(hosts, self.beliefs[level], level)
            hosts = materialize(
                hosts.selectExpr(*PARENT_LEVELS, "coalesce(belief, prior) AS belief")
            )

        def lower_bound(bad: pa.Array, good: pa.Array) -> pa.Array:
            return pa.array(
                beta_quantile(1 - confidence, bad.to_numpy(), good.to_numpy())
            )

        bad = F.col("belief.bad")
        good = F.col("belief.good")
        return hosts.select(
            *PARENT_LEVELS,
            (bad / (bad + good)).alias("bad_rate"),
            F.arrow_udf(lower_bound, "double")(bad, good).alias("bad_rate_bound"),
        )


def _sum_votes(counts: DataFrame, keys: list[str]) -> DataFrame:
    sums = (F.zeroifnull(F.sum(label)).alias(label) for label in ("bad", "good"))
    return counts.groupBy(*keys).agg(*sums)


def _estimate_prior_strength(children: DataFrame, parent: str) -> float:
    """Estimate the ratio of within-child to between-sibling variance by the method of moments."""
    n = F.col("bad") + F.col("good")
    rate = F.col("bad") / n
    weight = F.least(n, F.lit(MAX_WEIGHT))
    parent_stats = children.groupBy(parent).agg(
        F.sum(weight * rate * (1 - rate)).alias("within"),
        F.sum(weight * (n - 1) / n).alias("within_freedom"),
        (F.sum(weight * rate**2) - F.sum(weight * rate) ** 2 / F.sum(weight)).alias(
            "between"
        ),
        (F.sum(weight / n) - F.sum(weight**2 / n) / F.sum(weight)).alias(
            "between_freedom"
        ),
        (F.sum(weight) - F.sum(weight**2) / F.sum(weight)).alias("exposure"),
        (F.count("*") - 1).alias("n_siblings"),
    )
    totals = parent_stats.agg(
        *(F.sum(name).alias(name) for name in parent_stats.columns[1:])
    ).first()
    if not totals.n_siblings or totals.within_freedom < 1:
        return DEFAULT_PRIOR_STRENGTH
    within_var = totals.within / totals.within_freedom
    between_var = (
        totals.between - totals.between_freedom * within_var
    ) / totals.exposure
    return (
        max(within_var / between_var, MIN_PRIOR_STRENGTH)
        if within_var < between_var * MAX_PRIOR_STRENGTH
        else MAX_PRIOR_STRENGTH
    )


def _effective_counts(strength: float) -> dict[str, Column]:
    """Scale a child's counts to its effective sample size for estimating the parent's rate."""
    weight = (strength + 1) / (strength + F.col("bad") + F.col("good"))
    return {"bad": F.col("bad") * weight, "good": F.col("good") * weight}


def _prior(bad: Column, good: Column, strength: float) -> Column:
    """Return the prior for an unseen child: the parent's mean, with the variance of both levels."""
    weight = strength / (strength + bad + good + 1)
    return F.struct((bad * weight).alias("bad"), (good * weight).alias("good"))


def _posterior(strength: float) -> Column:
    """Add a child's counts to the prior from its parent's `belief`, less its own contribution."""
    leave_one_out = (
        F.col("belief")[label] - count
        for label, count in _effective_counts(strength).items()
    )
    prior = _prior(*leave_one_out, strength)
    counts = ((prior[label] + F.col(label)).alias(label) for label in ("bad", "good"))
    return F.struct(*counts).alias("belief")
