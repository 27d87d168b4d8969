"""URL allow/block filtering that uses only built-in functions and no joins.

Each URL is expanded into a few lookup keys, one per rule or blocklist entry that could match it.
A Bloom filter cascade built over all of the corpus's lookup keys gives an exact membership test.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode,
    flatten,
    least,
    left,
    length,
    lit,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from tallyhouse.llm import bloom_cascade
from tallyhouse.llm.corpus import let, expand_struct

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, blocklist: DataFrame
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` columns based on each row's ``url``.

    A rule (``host``, ``path``, ``verdict``) matches its host and all subdomains by path prefix.
    The longest rule takes precedence, then the longer host, then ``block``. If no rule matches,
    ``rule`` is null and the page is blocked if the single-column ``blocklist`` contains its host,
    a parent domain or an alphanumeric token of its host. Hosts are compared in ASCII lowercase.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Rules without a
    host or verdict and empty blocklist entries are ignored. A null rule path is treated as empty.
    """
    rules = rules.select(
        _ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    ).where("host != '' AND (path = '' OR path LIKE '/%')")
    entries = (
        blocklist.toDF("host")
        .where("host != ''")
        .select(_ascii_lower(col("host")).alias("host"))
    )
    patterns = rules.unionByName(entries, allowMissingColumns=True)
    max_labels, path_lengths = patterns.agg(
        F.max(size(split("host", r"\."))), collect_set(length("path"))
    ).first()

    url = coalesce(col("url").cast("string"), lit(""))
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    pages = pages.withColumns({"host": _ascii_lower(host), "path": path})
    domains = _domain_suffixes(col("host"), max_labels or 1)
    candidate_rules = _candidate_rules(domains, col("path"), sorted(path_lengths))
    candidate_names = concat(domains, split("host", "[^a-z0-9]+"))

    rule_keys = rules.select(_rule_key(struct("host", "path", "verdict")))
    lookup_keys = concat(
        transform(candidate_rules, _rule_key),
        transform(candidate_names, _blocklist_key),
    )
    cascade = bloom_cascade.build_cascade(
        rule_keys.union(entries.select(_blocklist_key(col("host")))),
        pages.select(explode(lookup_keys)),
    )

    matching_rules = F.filter(
        candidate_rules, lambda rule: cascade.holds(_rule_key(rule))
    )
    is_blocklisted = exists(
        candidate_names, lambda name: cascade.holds(_blocklist_key(name))
    )

    def resolve_verdict(best_match: Column) -> Column:
        verdict = coalesce(
            best_match["verdict"], when(is_blocklisted, BLOCK).otherwise(ALLOW)
        )
        rule = concat(best_match["host"], best_match["path"])
        return struct(rule.alias("rule"), verdict.alias("verdict"))

    return expand_struct(pages, let(array_max(matching_rules), resolve_verdict))


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _rule_key(rule: Column) -> Column:
    return concat(rule["verdict"], lit(" "), rule["host"], lit("?"), rule["path"])


def _blocklist_key(name: Column) -> Column:
    return concat(lit("listed "), name)


def _domain_suffixes(host: Column, max_labels: int) -> Column:
    """Return the host and its parent domains, limited to those with at most ``max_labels`` labels."""

    def build_suffixes(labels: Column) -> Column:
        depths = sequence(lit(1), least(size(labels), lit(max_labels)))
        return transform(
            depths, lambda depth: array_join(F.slice(labels, -depth, depth), ".")
        )

    return let(split(host, r"\."), build_suffixes)


def _candidate_rules(domains: Column, path: Column, path_lengths: list[int]) -> Column:
    """Generate a URL's candidate rules for the given path lengths, as structs that sort by precedence."""
    prefix_lengths = F.filter(
        lit(path_lengths).cast("array<int>"), lambda n: n <= length(path)
    )

    def build_rule(host: Column, prefix_length: Column, verdict: str) -> Column:
        return struct(
            (length(host) + prefix_length).alias("length"),
            length(host).alias("host_length"),
            lit(verdict).alias("verdict"),
            host.alias("host"),
            left(path, prefix_length).alias("path"),
        )

    def build_host_rules(host: Column) -> Column:
        rule_pairs = transform(
            prefix_lengths,
            lambda n: array(build_rule(host, n, ALLOW), build_rule(host, n, BLOCK)),
        )
        return flatten(rule_pairs)

    return flatten(transform(domains, build_host_rules))
