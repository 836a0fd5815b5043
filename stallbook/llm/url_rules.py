"""Allow and block rules for hosts and paths, given as an in-memory list or a table of any size.

A rule matches its host and all subdomains when the URL path starts with the rule's path. The
longest matching rule wins; ties go to block rules first, then to the longer host.
"""

from collections import defaultdict
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    least,
    left,
    lit,
    max_by,
    regexp_count,
    regexp_extract,
    sequence,
    sha2,
    struct,
    transform,
    translate,
    unhex,
)

from stallbook.llm.documents import settle, materialize_with_metrics

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_INVALID_RULE_MESSAGE = "A rule needs a host, and must allow or block"


class UrlRule(NamedTuple):
    """A ``verdict`` for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path


class UrlRuleIndex:
    """In-memory index of rules by host. Matching a URL takes one lookup per parent domain."""

    def __init__(self, rules: Iterable[UrlRule]):
        self._by_host = defaultdict(list)
        for rule in rules:
            if rule.verdict not in (ALLOW, BLOCK) or not rule.host:
                raise ValueError(f"{_INVALID_RULE_MESSAGE}: {rule}")
            host = rule.host.encode().lower().decode()
            self._by_host[host].append(rule._replace(host=host))
        self._most_labels = max(
            (host.count(".") + 1 for host in self._by_host), default=0
        )

    def longest_fit(self, host: str, path: str) -> UrlRule | None:
        labels = host.rsplit(".", self._most_labels)
        matches = [
            rule
            for start in range(len(labels))
            for rule in self._by_host.get(".".join(labels[start:]), ())
            if path.startswith(rule.path)
        ]
        return max(
            matches,
            key=lambda rule: (len(rule.name), rule.verdict == BLOCK),
            default=None,
        )


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return the ASCII-lowercased host and the path. Both are empty if the URL has no "://"."""
    host, path = (regexp_extract(url, _HOST_PATH_PATTERN, group) for group in (1, 2))
    return _ascii_lower(host), path


def url_join_key(host: Column, path: Column) -> Column:
    """Hash a host and path into a fixed-size join key."""
    return unhex(sha2(concat(host, path), 256))


def resolve_rules(urls: DataFrame, rule_table: DataFrame) -> DataFrame:
    """Return each matched URL's join key (``place``) and winning rule and verdict (``fit``).

    ``urls`` has ``host`` and ``path`` columns, and ``rule_table`` has the columns of
    :class:`UrlRule`. Null rule paths are treated as empty, and rules are deduplicated.
    """
    name = concat("domain", "start")
    verdict = col("verdict")
    precedence = struct(F.length(name), verdict == BLOCK, F.length("domain"))
    best_match = max_by(struct(name.alias("rule"), verdict), precedence).alias("fit")
    return settle(
        find_matching_rules(urls, rule_table).groupBy("place").agg(best_match)
    )


def find_matching_rules(urls: DataFrame, rule_table: DataFrame) -> DataFrame:
    """Return each URL's ``place`` key with the ``domain``, ``start`` and ``verdict`` of each match.

    Joining on host alone would pair every page of a large site with all of its rules. Instead,
    each path is truncated to every prefix length in the domain's rules and joined on the prefix.
    The rule side of each join is materialized first, so Spark can broadcast it if it is small and
    otherwise split skewed domains.
    """
    rules, max_labels = _validate_rules(rule_table)
    lengths = settle(
        rules.groupBy("domain").agg(collect_set(F.length("start")).alias("lengths"))
    )
    host = col("host")
    path = col("path")
    dot = lit(".")
    depths = sequence(lit(1), least(_count_host_labels(host), lit(max_labels)))
    domains = transform(
        depths, lambda n: call_function("substring_index", host, dot, -n)
    )
    valid_lengths = F.filter("lengths", lambda length: length <= F.length(path))
    prefixes = transform(valid_lengths, lambda length: left(path, length))
    return (
        urls.withColumn("place", url_join_key(host, path))
        .select("place", path, explode(domains).alias("domain"))
        .join(lengths, "domain")
        .select("place", "domain", explode(prefixes).alias("start"))
        .join(rules, ["domain", "start"])
    )


def _validate_rules(rule_table: DataFrame) -> tuple[DataFrame, int]:
    """Validate and deduplicate the rules, and return them with the maximum host label count."""
    domain = _ascii_lower(col("host"))
    prefix = coalesce("path", lit(""))
    is_valid = col("verdict").isin(ALLOW, BLOCK) & (col("domain") != "")
    rules, metrics = materialize_with_metrics(
        rule_table.select(
            domain.alias("domain"), prefix.alias("start"), "verdict"
        ).distinct(),
        senseless=count_if(~is_valid.eqNullSafe(True)),
        labels=F.max(_count_host_labels(col("domain"))),
    )
    if metrics["senseless"]:
        raise ValueError(
            f"{_INVALID_RULE_MESSAGE}, but {metrics['senseless']} in the table don't."
        )
    return rules, metrics["labels"] or 1


def _count_host_labels(host: Column) -> Column:
    return regexp_count(host, lit(r"\.")) + 1


def _ascii_lower(host: Column) -> Column:
    return translate(host, ascii_uppercase, ascii_lowercase)
