"""Mine readable keyword rules from hand-labelled sales that the current rules don't categorise."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    coalesce,
    col,
    equal_null,
    explode,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    mode,
    size,
    struct,
    try_divide,
    when,
)

from stallbook.functions.labels import PLACEHOLDERS
from stallbook.functions.numbers import sum_or_zero
from stallbook.functions.text import phrases
from stallbook.operators.frames import (
    first_per_key,
    skew_safe_join,
    union_all,
    with_new_ids,
)
from stallbook.operators.ordering import with_positions
from stallbook.operators.rules import Rule, rules_from_table
from stallbook.schemas import SALE
from stallbook.sources.scratch import materialize

PRIORITY_STEP = 10

_CONDITION_COLUMNS = ["before_priority", "vendor_keyword", "item_keyword"]


def suggest_rules(
    sales: DataFrame,
    rule_table: DataFrame,
    min_support: int = 5,
    min_precision: float = 0.9,
) -> DataFrame:
    """Suggest new rules in insertion order, with their evaluation metrics.

    Each rule goes directly before ``before_priority``, the rule without a category that currently
    matches its products, or last if that is null. Among the sales it would newly categorise,
    ``support`` is the number of hand labels it agrees with, ``precision`` is their share of all
    hand labels, and ``gained`` is a lower bound on the number of unlabelled sales. Suggestions
    never relabel a sale that the current rules categorise.
    """
    products = _aggregate_sales_with_rules(sales, rule_table)
    uncategorised = products.filter(isnull("rule.category"))
    candidates = materialize(
        _candidate_rules(uncategorised, rule_table, min_support, min_precision)
    )
    matches = materialize(_match_candidates(uncategorised, candidates))

    is_correct = col("label") == col("category")
    precision = try_divide(
        _count_sales_where(is_correct), _count_sales_where(isnotnull("label"))
    )
    valid_candidates = (
        matches.groupBy("priority")
        .agg(
            _count_sales_where(is_correct).alias("support"),
            precision.alias("precision"),
        )
        .filter(col("precision") >= min_precision)
        .join(_conflicting_candidates(products, candidates), "priority", "anti")
    )

    # Drop redundant rules whose matches are already covered by earlier suggestions.
    order = _rule_order()
    rule_cols = [name for name in Rule._fields if name != "priority"]
    selected = (
        first_per_key(
            skew_safe_join(matches, valid_candidates, ["priority"]), "offer", order
        )
        .groupBy("before_priority", "item_keyword", *rule_cols, "support", "precision")
        .agg(
            _count_sales_where(is_correct).alias("won"),
            _count_sales_where(isnull("label")).alias("gained"),
        )
        .filter(col("won") >= min_support)
    )
    metric_cols = ["support", "precision", "gained"]
    return with_positions(selected, order).select(
        "position", "before_priority", *rule_cols, *metric_cols
    )


def apply_suggestions(rule_table: DataFrame, suggestions: DataFrame) -> DataFrame:
    """Insert the given suggestions into the rule table and renumber the priorities."""
    priority_order = coalesce("priority", "before_priority").asc_nulls_last()
    rules = union_all([rule_table, suggestions])
    merged = with_positions(rules, [priority_order, asc_nulls_last("position")])
    return merged.withColumn("priority", col("position") * PRIORITY_STEP).select(
        *Rule._fields
    )


def _match_candidates(products: DataFrame, candidates: DataFrame) -> DataFrame:
    """Pair each product with every matching candidate that would precede its current rule, if any.

    Keywords also match substrings and other vendors, so candidates are evaluated as real rules.
    """
    takes_precedence = isnull("rule") | (col("before_priority") <= col("rule.priority"))
    matches = rules_from_table(candidates).with_each_match(products).drop("kind")
    return matches.join(candidates, "priority").filter(takes_precedence)


def _conflicting_candidates(products: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the ``priority`` of each candidate that would relabel a sale categorised by a rule."""
    matches = _match_candidates(
        products.filter(isnotnull("rule.category")),
        candidates.filter("reaches_further"),
    )
    unchanged = [
        equal_null(f"rule.{label}", label) for label in ("profession", "category")
    ]
    return matches.filter(~(unchanged[0] & unchanged[1])).select("priority").distinct()


def _rule_order() -> list[Column | str]:
    """Order by insertion point, support, then readability (long phrases without filler words)."""
    keyword = coalesce("item_keyword", "vendor_keyword")
    readability = [keyword.rlike(r"(?U)\b\w{1,3}\b"), -length(keyword)]
    insertion_point = [isnull("before_priority"), "before_priority"]
    return [*insertion_point, -col("support"), *readability, *_CONDITION_COLUMNS]


def _count_sales_where(condition: Column) -> Column:
    return sum_or_zero(when(condition, col("count")))


def _aggregate_sales_with_rules(sales: DataFrame, rule_table: DataFrame) -> DataFrame:
    """Count sales by vendor, item, stored category (``label``) and stored profession (``craft``).

    Each row also gets the first existing ``rule`` that matches it.
    """

    def null_if_placeholder(column):
        return when(~col(column).isin(*PLACEHOLDERS, ""), col(column))

    labels = [
        null_if_placeholder("category").alias("label"),
        null_if_placeholder("profession").alias("craft"),
    ]
    products = sales.groupBy(lit(SALE).alias("kind"), "vendor", "item", *labels).count()
    products = materialize(rules_from_table(rule_table).with_first_match(products))
    return products.withColumn("offer", struct("vendor", "item", "label", "craft"))


def _candidate_rules(
    products: DataFrame, rule_table: DataFrame, min_support: int, min_precision: float
) -> DataFrame:
    """Build a rule table from item and vendor phrases that mostly co-occur with one hand label.

    An item phrase inherits the vendor keyword of the rule it would precede. If that rule matches
    any item, or there is no such rule, the candidate cannot override other rules; otherwise it is
    flagged as ``reaches_further``.
    """
    existing_rules = rule_table.select(
        col("priority").alias("before_priority"),
        "vendor_keyword",
        (size("item_keywords") > 0).alias("selective"),
    )
    examples = (
        products.dropna(subset="label")
        .withColumn("before_priority", col("rule.priority"))
        .withColumn("craft", coalesce("craft", "rule.profession"))
        .join(existing_rules, "before_priority", "left")
    )
    by_item = examples.withColumn("item_keyword", explode(phrases("item")))
    by_vendor = examples.withColumn("vendor_keyword", explode(phrases("vendor")))
    may_conflict = col("selective") | (
        isnull("item_keyword") & isnotnull("before_priority")
    )
    label_counts = (
        union_all([by_item, by_vendor])
        .groupBy(*_CONDITION_COLUMNS, may_conflict.alias("reaches_further"), "label")
        .agg(F.sum("count").alias("votes"), mode("craft", True).alias("craft"))
    )
    conditions = label_counts.groupBy(*_CONDITION_COLUMNS, "reaches_further").agg(
        F.max(struct("votes", "label", "craft")).alias("best"),
        F.sum("votes").alias("votes"),
    )
    threshold = greatest(col("votes") * min_precision, lit(min_support))
    candidates = conditions.filter(col("best.votes") >= threshold)
    return with_new_ids(candidates, "priority", _CONDITION_COLUMNS, above=0).select(
        col("priority").cast("int"),
        *_CONDITION_COLUMNS,
        "reaches_further",
        lit(SALE).alias("kind"),
        array_compact(array("item_keyword")).alias("item_keywords"),
        col("best.craft").alias("profession"),
        col("best.label").alias("category"),
    )
