"""Column expressions for parsing URLs."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.llm import rows

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
USERINFO_OR_PORT_PATTERN = r"(?s)^.*@|\.?(:\d*)?\z"
IP_ADDRESS_PATTERN = r"^(\d+(\.\d+){3}|\[.*\])\z"

# Maximum length of a DNS name.
MAX_HOST_LENGTH = 253

# Common multi-label public suffixes. Every top-level domain also counts as a public suffix.
PUBLIC_SUFFIXES = (
    "ac.uk",
    "blogspot.com",
    "co.in",
    "co.jp",
    "co.nz",
    "co.uk",
    "co.za",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "github.io",
    "gov.uk",
    "org.uk",
)


def extract_host(url: Column) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, and lowercase A-Z.

    Returns an empty string if the URL has no `://`.
    """
    return rows.lower_ascii(
        F.regexp_extract(F.coalesce(url, F.lit("")), HOST_AND_PATH_PATTERN, 1)
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`.

    Returns an empty string if the URL has no `://`.
    """
    return F.regexp_extract(F.coalesce(url, F.lit("")), HOST_AND_PATH_PATTERN, 2)


def bare_host(host: Column) -> Column:
    """Strip the userinfo, port and trailing dot. Names over the DNS length limit become empty."""
    hostname = F.regexp_replace(host, USERINFO_OR_PORT_PATTERN, "")
    return rows.bind_once(
        hostname,
        lambda name: F.when(F.length(name) <= MAX_HOST_LENGTH, name).otherwise(""),
    )


def parse_host(
    host: Column, public_suffixes: Collection[str] = PUBLIC_SUFFIXES
) -> Column:
    """Parse a host into its normalized `host`, registered `domain` and longest public `suffix`.

    The struct also has a root level, `web`, which is always ''. An IP address is its own domain and
    has an empty suffix.
    """

    def build_levels(hostname: Column, domain: Column, suffix: Column) -> Column:
        parts = {"host": hostname, "domain": domain, "suffix": suffix, "web": F.lit("")}
        return F.struct(*(part.alias(level) for level, part in parts.items()))

    def parse_hostname(hostname: Column) -> Column:
        parsed = build_levels(
            hostname,
            F.substring_index(hostname, ".", -2),
            F.substring_index(hostname, ".", -1),
        )
        for n_labels in sorted({suffix.count(".") + 1 for suffix in public_suffixes}):
            domain, suffix = (
                F.substring_index(hostname, ".", -n) for n in (n_labels + 1, n_labels)
            )
            is_public = suffix.isin(*public_suffixes)
            parsed = F.when(
                is_public, build_levels(hostname, domain, suffix)
            ).otherwise(parsed)
        return F.when(
            hostname.rlike(IP_ADDRESS_PATTERN),
            build_levels(hostname, hostname, F.lit("")),
        ).otherwise(parsed)

    return rows.bind_once(bare_host(host), parse_hostname)
