"""Clean and label new trades, and audit rule coverage of stored trades."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    regexp_replace,
    when,
)

from stallbook.functions.numbers import sum_or_zero
from stallbook.functions.text import escape_regex
from stallbook.operators.default_rules import DEFAULT_RULES
from stallbook.operators.frames import union_all
from stallbook.operators.rules import Rules, rules_from_table
from stallbook.schemas import PURCHASE, SALE


@dataclass(frozen=True)
class Labeller:
    """Prepares trades for loading by stripping the merchant's seller tag, then applying rules."""

    rules: Rules = DEFAULT_RULES
    tag: str | None = None

    def apply(self, trades: DataFrame) -> DataFrame:
        """Clean ``item`` and add ``profession`` and ``category``."""
        if self.tag is not None:
            trades = strip_seller_tag(trades, self.tag).drop("changed")
        return classify_trades(trades, self.rules).drop("priority")


def strip_seller_tag(trades: DataFrame, tag: str) -> DataFrame:
    """Strip one trailing "| tag" from sold items, ignoring case; ``changed`` flags those rows."""
    suffix_regex = rf"(?iU)(?<!\s)\s*\|\s*{escape_regex(tag)}\s*\z"
    item = col("item")
    cleaned = when(
        col("kind") == SALE, regexp_replace(item, suffix_regex, "")
    ).otherwise(item)
    return trades.withColumns({"item": cleaned, "changed": ~cleaned.eqNullSafe(item)})


def classify_trades(trades: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the first matching rule's ``priority``, ``profession`` (sales only) and ``category``."""
    return rules.with_first_match(trades).select(
        *trades.columns,
        "rule.priority",
        when(col("kind") == SALE, col("rule.profession")).alias("profession"),
        "rule.category",
    )


def union_facts(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Union stored sales and purchases, adding ``kind`` as a discriminator column."""
    facts_by_kind = {SALE: sales, PURCHASE: purchases}
    return union_all(
        facts.withColumn("kind", lit(kind)) for kind, facts in facts_by_kind.items()
    )


def fill_missing_labels(facts: DataFrame, rules: Rules) -> DataFrame:
    """Backfill missing labels from the rules and return only the updated facts."""
    missing_profession = (col("kind") == SALE) & isnull("profession")
    missing_category = isnull("category")
    new_labels = {
        "profession": when(missing_profession, col("rule.profession")),
        "category": when(missing_category, col("rule.category")),
    }
    return (
        rules.with_first_match(facts.filter(missing_profession | missing_category))
        .filter(coalesce(*new_labels.values()).isNotNull())
        .withColumns(
            {label: coalesce(label, value) for label, value in new_labels.items()}
        )
        .drop("rule")
    )


def unlabelled_items(facts: DataFrame, rules: Rules) -> DataFrame:
    """Return items with neither a stored nor a rule-assigned category, with their totals."""
    item_totals = _vendor_item_totals(facts.filter(isnull("category")))
    return (
        rules.with_first_match(item_totals)
        .filter(isnull("rule.category"))
        .groupBy("kind", "item")
        .agg(
            F.sum("facts").alias("facts"),
            F.sum("credits").alias("credits"),
            count("vendor").alias("vendors"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def label_conflicts(facts: DataFrame, rules: Rules) -> DataFrame:
    """Report the stored categories that conflict with each rule. Backfills never overwrite them."""
    item_totals = rules.with_first_match(
        _vendor_item_totals(facts.dropna(subset="category"), "category")
    )
    return (
        item_totals.filter(col("category") != col("rule.category"))
        .groupBy(
            "kind",
            col("rule.priority").alias("priority"),
            col("rule.category").alias("rule_category"),
            col("category").alias("stored_category"),
        )
        .agg(
            F.sum("facts").alias("facts"),
            F.sum("credits").alias("credits"),
            F.min("item").alias("example"),
        )
    )


def rule_coverage(facts: DataFrame, rule_table: DataFrame) -> DataFrame:
    """Count the facts each rule matches and matches first, and flag unused or shadowed rules."""
    rules = rules_from_table(rule_table)
    matches = rules.with_each_match(rules.with_first_match(_vendor_item_totals(facts)))
    is_first_match = col("priority") == col("rule.priority")
    status = when(col("matched") == 0, "unused").when(col("won") == 0, "shadowed")
    return (
        union_all([rule_table.select("priority", "kind"), matches])
        .groupBy("priority", "kind")
        .agg(
            sum_or_zero("facts").alias("matched"),
            sum_or_zero(when(is_first_match, col("facts"))).alias("won"),
            sum_or_zero(when(is_first_match, col("credits"))).alias("won_credits"),
        )
        .withColumn("status", status.otherwise("active"))
    )


def _vendor_item_totals(facts: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate by vendor and item, so that rules run once per group rather than once per fact."""
    return facts.groupBy("kind", "vendor", "item", *extra_keys).agg(
        count("*").alias("facts"),
        F.sum("amount").alias("credits"),
        F.max("sale_date").alias("last_seen"),
    )
