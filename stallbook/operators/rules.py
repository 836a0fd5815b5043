"""Label trades with a profession and a category using prioritized keyword rules.

A rule matches a trade of the same kind if the vendor contains its vendor keyword and the item
contains one of its item keywords. Keywords are case-insensitive literal substrings. The matching
rule with the lowest priority value is applied, even if its labels are null.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property, reduce
from hashlib import sha256
from itertools import batched, groupby
from operator import or_
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    contains,
    explode,
    from_json,
    get,
    left,
    lit,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)

from stallbook.functions.numbers import decimal_sum
from stallbook.functions.text import caseless, caseless_literal, grams
from stallbook.operators.frames import union_all, with_computed
from stallbook.sources.scratch import materialize

# Rule tables within these limits are inlined as one expression; larger ones are joined.
MAX_LISTED_RULES = 200
MAX_LISTED_KEYWORDS = 16

_RULES_PER_STEP = 32
_PREFIX_LENGTH = 4
_EMPTY_KEYWORD_SALTS = 64
_OUTCOME_SCHEMA = "struct<priority int, profession string, category string>"
_MATCH_KEY = ["kind", "vendor_text", "item_text"]


class Rule(NamedTuple):
    """A labeling rule. An omitted vendor keyword or item keyword list acts as a wildcard."""

    priority: int
    kind: str
    vendor_keyword: str | None
    item_keywords: Sequence[str | None] | None
    profession: str | None
    category: str | None


class Rules(Protocol):
    """A rule set, applied to rows with ``kind``, ``vendor`` and ``item`` columns."""

    @property
    def fingerprint(self) -> str:
        """A hash that changes whenever a rule changes."""

    def with_first_match(self, trades: DataFrame) -> DataFrame:
        """Add ``rule``: the first match's priority, profession and category, or null if none."""

    def with_each_match(self, trades: DataFrame) -> DataFrame:
        """Return one row per trade and matching rule, with that rule's ``priority``."""


def rules_from_table(table: DataFrame) -> Rules:
    """Build a rule set from a table with the columns of :class:`Rule`."""
    rules = [
        Rule(*row) for row in table.select(*Rule._fields).take(MAX_LISTED_RULES + 1)
    ]
    max_keywords = max((len(rule.item_keywords or ()) for rule in rules), default=0)
    if len(rules) > MAX_LISTED_RULES or max_keywords > MAX_LISTED_KEYWORDS:
        return RuleTable(table)
    return RuleList(rules)


class RuleList:
    """A small rule set, applied as a column expression without a shuffle."""

    def __init__(self, rules: Iterable[Rule]):
        self.rules = sorted(rules, key=lambda rule: rule.priority)

    @property
    def fingerprint(self) -> str:
        return sha256(json.dumps(self.rules).encode()).hexdigest()

    def with_first_match(self, trades: DataFrame) -> DataFrame:
        df = _with_normalized_text(trades)
        index = lit(None).cast("int")
        for groups in self._steps():
            first_matches = (
                when(condition, coalesce(*indices)) for condition, indices in groups
            )
            df = with_computed(df, place=coalesce(index, *first_matches))
            index = col("place")
        return df.select(*trades.columns, self._rule_at(index).alias("rule"))

    def with_each_match(self, trades: DataFrame) -> DataFrame:
        df = _with_normalized_text(trades)
        all_matches = array().cast("array<int>")
        for groups in self._steps():
            matches = (
                when(condition, array(*indices)).otherwise(array())
                for condition, indices in groups
            )
            df = with_computed(df, places=concat(all_matches, *matches))
            all_matches = col("places")
        df = df.withColumn("place", explode(all_matches)).dropna(subset="place")
        priority = self._rule_at(col("place"))["priority"]
        return df.select(*trades.columns, priority.alias("priority"))

    def _steps(self) -> Iterator[list[tuple[Column, list[Column]]]]:
        """Yield batches of rules, grouping consecutive ones with the same kind and vendor keyword.

        Each group holds its shared vendor condition and each rule's index, which is null unless
        the item matches. Batching keeps each generated method small enough for the JVM to compile.
        """
        for batch in batched(enumerate(self.rules), _RULES_PER_STEP):
            groups = groupby(batch, lambda pair: (pair[1].kind, pair[1].vendor_keyword))
            yield [
                (
                    _vendor_matches(*vendor_key),
                    [when(_item_matches(rule), index) for index, rule in group],
                )
                for vendor_key, group in groups
            ]

    def _rule_at(self, index: Column) -> Column:
        rules_json = json.dumps([rule._asdict() for rule in self.rules])
        return get(from_json(lit(rules_json), f"array<{_OUTCOME_SCHEMA}>"), index)


class RuleTable:
    """A rule set of any size, applied with a join.

    Keyword prefixes serve as blocking keys and are joined to the short n-grams of each distinct
    name, so a name is only compared with rules that could match it.
    """

    def __init__(self, table: DataFrame):
        wildcard = array(lit(""))
        keywords = when(F.size("item_keywords") > 0, col("item_keywords")).otherwise(
            wildcard
        )
        self._patterns = table.withColumn("item_keyword", explode(keywords)).select(
            "kind",
            caseless(coalesce("vendor_keyword", lit(""))).alias("vendor_keyword"),
            caseless("item_keyword").alias("item_keyword"),
            struct("priority", "profession", "category").alias("rule"),
        )

    @cached_property
    def fingerprint(self) -> str:
        return str(
            self._patterns.agg(decimal_sum(xxhash64(to_json(struct("*"))))).first()[0]
        )

    def with_first_match(self, trades: DataFrame) -> DataFrame:
        normalized = _with_normalized_text(trades)
        first_matches = (
            self._matches(normalized)
            .groupBy(*_MATCH_KEY)
            .agg(F.min("rule").alias("rule"))
        )
        return normalized.join(materialize(first_matches), _MATCH_KEY, "left").select(
            *trades.columns, "rule"
        )

    def with_each_match(self, trades: DataFrame) -> DataFrame:
        normalized = _with_normalized_text(trades)
        matches = (
            self._matches(normalized).select(*_MATCH_KEY, "rule.priority").distinct()
        )
        return normalized.join(materialize(matches), _MATCH_KEY).select(
            *trades.columns, "priority"
        )

    def _matches(self, normalized: DataFrame) -> DataFrame:
        """Join names to matching patterns by item keyword, or vendor keyword for item wildcards."""
        names = materialize(normalized.select(*_MATCH_KEY).distinct())
        is_item_wildcard = col("item_keyword") == ""
        candidates = [
            names.join(
                materialize(_keyword_matches(names, patterns, field)),
                ["kind", f"{field}_text"],
            )
            for field, patterns in (
                ("item", self._patterns.filter(~is_item_wildcard)),
                ("vendor", self._patterns.filter(is_item_wildcard)),
            )
        ]
        return union_all(candidates).filter(contains("vendor_text", "vendor_keyword"))


def _keyword_matches(names: DataFrame, patterns: DataFrame, field: str) -> DataFrame:
    """Join each distinct "item" or "vendor" text to the patterns whose keyword it contains."""
    text_col = f"{field}_text"
    keyword_col = f"{field}_keyword"
    ngrams = (grams(text_col, size + 1) for size in range(_PREFIX_LENGTH))
    # The empty keyword matches every text, so salt its join key to avoid skew: replicate the
    # pattern across all salts and assign each text one of them.
    all_salts = lit(
        [f"{salt:0{_PREFIX_LENGTH + 1}d}" for salt in range(_EMPTY_KEYWORD_SALTS)]
    )
    text_salt = F.slice(
        all_salts, pmod(F.hash(text_col), lit(_EMPTY_KEYWORD_SALTS)) + 1, 1
    )
    texts = names.select(text_col).distinct()
    texts = texts.withColumn("anchor", explode(concat(text_salt, *ngrams)))
    prefix = array(left(keyword_col, lit(_PREFIX_LENGTH)))
    join_keys = when(col(keyword_col) == "", all_salts).otherwise(prefix)
    keyed_patterns = patterns.withColumn("anchor", explode(join_keys))
    return texts.join(keyed_patterns, "anchor").filter(contains(text_col, keyword_col))


def _with_normalized_text(trades: DataFrame) -> DataFrame:
    return with_computed(
        trades,
        vendor_text=caseless(coalesce("vendor", lit(""))),
        item_text=caseless(coalesce("item", lit(""))),
    )


def _vendor_matches(kind: str, keyword: str | None) -> Column:
    return (col("kind") == kind) & contains(
        "vendor_text", caseless_literal(keyword or "")
    )


def _item_matches(rule: Rule) -> Column:
    keywords = [keyword for keyword in rule.item_keywords or () if keyword is not None]
    conditions = [
        contains("item_text", caseless_literal(keyword)) for keyword in keywords
    ]
    return reduce(or_, conditions) if conditions else lit(not rule.item_keywords)
