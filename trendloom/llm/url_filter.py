"""Allow or block pages by URL, using a Bloom filter cascade instead of joins.

Each URL expands to a few candidate keys that could match a rule or blocked host. The candidate keys
of the whole corpus form the cascade's universe, so lookups are exact. Pages are never shuffled,
regardless of host skew.
"""

import math
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.llm.bloom_cascade import (
    build_cascade,
    estimate_cascade_bytes,
    filter_listed_keys,
)
from trendloom.llm.columns import bind, null_to_empty
from trendloom.llm.frames import stored, unique_column_name

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_VERDICTS = ("allow", "block")


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocked_hosts: DataFrame | None = None,
    *,
    broadcast_bytes: int = 64 << 20,
) -> DataFrame:
    """Add the `host` and `path` of each page's `url`, the matching `rule`, and its `verdict`.

    A rule (`host`, `path`, `verdict`) matches URLs on its host or any subdomain by path prefix.
    Precedence goes to the longest rule, then the longer host, then `block` over `allow`. `rule`
    holds that rule's host and path. If no rule matches, `rule` is null and the page is allowed
    unless its host or a parent domain is in `blocked_hosts` (`host`).

    Hosts have A-Z lowercased and keep any port. A null URL, or one without `://`, has an empty
    host and path and is allowed. Entries without a host or a valid verdict are ignored, and a null
    rule path is treated as empty. Rows are evaluated independently. If the cascade would exceed
    `broadcast_bytes`, the rules are split across multiple passes, with the same result.
    """
    spark = pages.sparkSession
    rule_keys = stored(_build_rule_keys(rules, blocked_hosts))
    num_keys, depth, path_lengths = rule_keys.agg(
        F.count("*"),
        F.max(F.size(F.split("key.host", r"\."))),
        F.collect_set(F.length("key.path")),
    ).first()
    keys_col = unique_column_name(pages, "keys")
    matches_col = unique_column_name(pages, "fitting")
    keyed_pages = with_host_and_path(pages).withColumn(
        keys_col, _candidate_keys(depth or 1, path_lengths)
    )
    keyed_pages = keyed_pages.withColumn(matches_col, F.slice(keys_col, 1, 0))
    universe = keyed_pages.select(F.explode(keys_col).alias("key"))

    num_passes = math.ceil(estimate_cascade_bytes(num_keys) / broadcast_bytes)
    for pass_idx in range(num_passes):
        cascade = build_cascade(
            rule_keys.filter(F.pmod(F.xxhash64("key"), num_passes) == pass_idx),
            universe,
        )
        keyed_pages = (stored(keyed_pages) if pass_idx else keyed_pages).withColumn(
            matches_col,
            F.concat(matches_col, filter_listed_keys(spark, cascade, F.col(keys_col))),
        )

    best_match = F.array_max(matches_col)
    result_cols = {
        "rule": F.when(
            best_match["length"] > 0, F.concat(best_match["host"], best_match["path"])
        ),
        "verdict": F.coalesce(best_match["verdict"], F.lit("allow")),
    }
    return keyed_pages.withColumns(result_cols).drop(keys_col, matches_col)


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add the `host` that follows the first `://` of `url`, and the `path` up to `?` or `#`."""
    host, path = (
        F.regexp_extract(null_to_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return pages.withColumns({"host": _ascii_lower(host), "path": path})


def hosts_with_words(pages: DataFrame, words: Sequence[str]) -> DataFrame:
    """Build a blocklist of each `host` with a dot- or hyphen-delimited token in `words`."""
    hosts = with_host_and_path(pages.select("url")).select("host").distinct()
    keywords = F.lit(list(words)).cast("array<string>")
    return hosts.filter(F.arrays_overlap(F.split("host", "[.-]"), keywords))


def _ascii_lower(host: Column | str) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def _rule_key(
    host: Column, path: Column | None = None, verdict: Column | None = None
) -> Column:
    """Build a rule key, or a blocked-host key if `path` is None. Greater keys take precedence."""
    return F.struct(
        (F.lit(0) if path is None else F.length(host) + F.length(path)).alias("length"),
        F.length(host).alias("host_length"),
        (F.lit("block") if path is None else verdict).alias("verdict"),
        host.alias("host"),
        (F.lit("") if path is None else path).alias("path"),
    )


def _build_rule_keys(rules: DataFrame, blocked_hosts: DataFrame | None) -> DataFrame:
    valid_rules = rules.filter(F.col("verdict").isin(*_VERDICTS))
    keys = valid_rules.select(
        _rule_key(_ascii_lower("host"), null_to_empty("path"), F.col("verdict")).alias(
            "key"
        )
    )
    if blocked_hosts is not None:
        keys = keys.union(blocked_hosts.select(_rule_key(_ascii_lower("host"))))
    return keys.filter("key.host_length > 0")


def _candidate_keys(depth: int, path_lengths: Sequence[int]) -> Column:
    """Build a URL's candidate keys, given the rules' maximum host label count and path lengths."""
    lengths = F.lit(sorted(path_lengths)).cast("array<int>")
    path_prefixes = F.array_distinct(
        F.transform(lengths, lambda length: F.left("path", length))
    )

    def build_domain_keys(domain: Column) -> Column:
        def build_path_keys(path: Column) -> Column:
            return F.array(
                *(_rule_key(domain, path, F.lit(verdict)) for verdict in _VERDICTS)
            )

        return F.array_append(
            F.flatten(F.transform(path_prefixes, build_path_keys)), _rule_key(domain)
        )

    def get_domain_suffixes(labels: Column) -> Column:
        counts = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(depth)))
        return F.transform(
            counts, lambda count: F.array_join(F.slice(labels, -count, count), ".")
        )

    return F.flatten(
        F.transform(
            bind(F.split("host", r"\."), get_domain_suffixes), build_domain_keys
        )
    )
