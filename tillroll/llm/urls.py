"""URL filtering with a few host and path rules and a block list of any size, using only DataFrame functions.

Most URLs are not listed, and a blocked Bloom filter of the list rules them out map-side. Only possible
matches are shuffled, for an exact hash join with the list that removes the false positives.
"""

import string
from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    struct,
    translate,
    when,
)

from tillroll.llm.bloom import BlockedBloomFilter
from tillroll.sources.scratch import materialize

# Captures the host, path and query after the first "://".
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = r"^(utm_[a-z]+|fbclid|gclid|ref)(=|$)"


class UrlRule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def _extract_url_part(url: Column | str, group: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PARTS_PATTERN, group), lit(""))


def extract_host(url: Column | str) -> Column:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``), lowercasing A-Z. Empty if missing."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column | str) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``)."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column | str) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, default port, ``www.`` or ``m.`` prefix, trailing slash, tracking
    parameters and fragment, and sorts the remaining query parameters.
    """
    host = regexp_replace(extract_host(url), r"^(.*@)?(www\.|m\.)?|\.?(:80|:443)?$", "")
    path = rtrim(extract_path(url), lit("/"))
    parameters = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda pair: (pair != "") & ~pair.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return when(
        _extract_url_part(url, 1) != "", concat_ws("?", concat(host, path), query)
    )


def _longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    """Return the longest matching rule as a struct of ``rule`` and ``verdict``, or null. Block wins ties."""
    matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
        )
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def filter_urls(
    pages: DataFrame,
    block_list: DataFrame,
    rules: Sequence[UrlRule] = (),
    bits_per_url: int = 16,
) -> DataFrame:
    """Allow or block each page's ``url`` by the longest matching rule, falling back to ``block_list.url``.

    Returns one row per input row with ``page_id``, ``host``, ``path``, ``rule`` (the matched rule's host
    and path, or null), ``verdict`` (allow or block), ``canonical_url`` and ``listed``.

    A URL that is null or has no ``://`` gets an empty host and path, is not listed and is allowed. Such
    URLs in the block list are ignored, as are duplicate entries. Duplicate pages and null ids are
    preserved, other columns are ignored, an empty list blocks nothing, and empty input returns no rows.
    """
    entries = (
        block_list.select(canonical_url("url").alias("canonical_url"))
        .distinct()
        .dropna()
    )
    blocked_urls = materialize(entries, "block-list")
    parsed = pages.select(
        "page_id",
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
        canonical_url("url").alias("canonical_url"),
    )
    bloom = BlockedBloomFilter.of(blocked_urls, "canonical_url", bits_per_url)
    probed = materialize(bloom.probe(parsed, "canonical_url"), "probed-urls")
    block_lookup = blocked_urls.withColumn("listed", lit(True)).hint("shuffle_hash")
    checked_candidates = probed.filter("possible").join(
        block_lookup, "canonical_url", "left"
    )
    all_pages = checked_candidates.unionByName(
        probed.filter("NOT possible"), allowMissingColumns=True
    ).fillna({"listed": False})
    with_rule = all_pages.withColumn(
        "fit", _longest_matching_rule(col("host"), col("path"), rules)
    )
    verdict = coalesce("fit.verdict", when(col("listed"), "block"), lit("allow"))
    return with_rule.select(
        "page_id",
        "host",
        "path",
        "fit.rule",
        verdict.alias("verdict"),
        "canonical_url",
        "listed",
    )
