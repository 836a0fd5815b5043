"""Data quality checks for the stored tables, since Parquet doesn't enforce constraints."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    arrays_zip,
    col,
    count,
    explode,
    get,
    inline,
    isnull,
    lit,
    when,
)

from stallbook.operators.bloom import bloom_filter_join
from stallbook.operators.frames import skew_safe_join, union_all
from stallbook.schemas import CUSTOMERS, LEDGER, PURCHASE, PURCHASES, SALE, SALES


def invalid_sales(sales: DataFrame) -> DataFrame:
    """Return sales with a null or negative amount, an empty vendor or item, or a null date."""
    has_invalid_amount = isnull("amount") | (col("amount") < 0)
    has_empty_name = (col("vendor") == "") | (col("item") == "")
    return sales.filter(has_invalid_amount | has_empty_name | isnull("sale_date"))


def duplicate_sales(sales: DataFrame) -> DataFrame:
    """Find groups of duplicate sales, ignoring id and labels, and the revenue they may overstate."""
    dedup_keys = ["sale_date", "vendor", "item", "customer_id", "amount"]
    surplus = col("amount") * (col("copies") - 1)
    return (
        sales.groupBy(*dedup_keys)
        .agg(F.min("id").alias("first_id"), count("*").alias("copies"))
        .filter(col("copies") > 1)
        .select("first_id", *dedup_keys, "copies", surplus.alias("surplus_credits"))
    )


def constraint_violations(
    sales: DataFrame, purchases: DataFrame, customers: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return ``table_name``, ``rule`` and ``row_id`` for every schema constraint violation.

    If ``customers`` has total columns, as it does in a store, they must be non-null and non-negative.
    """
    total_cols = [
        name for name in ("total_spent", "total_purchases") if name in customers.columns
    ]
    total_checks = {f"negative_{name}": col(name) < 0 for name in total_cols}
    amount_checks = {"negative_amount": col("amount") < 0}
    link_checks = {"link_count": isnull("sale_id") == isnull("purchase_id")}
    trade_cols = ["id", "sale_date", "vendor", "item", "amount"]
    violations_by_table = {
        SALES.name: [
            _row_violations(sales, [*trade_cols, "customer_id"], amount_checks),
            _duplicate_ids(sales),
            _foreign_key_violations(sales, "customer", customers),
        ],
        PURCHASES.name: [
            _row_violations(purchases, trade_cols, amount_checks),
            _duplicate_ids(purchases),
        ],
        CUSTOMERS.name: [
            _row_violations(customers, ["id", "name", *total_cols], total_checks),
            _duplicate_ids(customers),
            _uniqueness_violations(customers, "name"),
        ],
        LEDGER.name: [
            _row_violations(
                ledger, ["id", "file_path", "file_mtime", "inserted_at"], link_checks
            ),
            _duplicate_ids(ledger),
            _uniqueness_violations(ledger, "file_path"),
            _uniqueness_violations(ledger, "mail_id"),
            _foreign_key_violations(ledger, "sale", sales),
            _foreign_key_violations(ledger, "purchase", purchases),
        ],
    }
    return union_all(
        union_all(violations).select(
            lit(name).alias("table_name"), "rule", col("id").alias("row_id")
        )
        for name, violations in violations_by_table.items()
    ).distinct()


def fact_drift(
    mails: DataFrame,
    sales: DataFrame,
    purchases: DataFrame,
    customers: DataFrame,
    ledger: DataFrame,
) -> DataFrame:
    """Return each ``field`` where a stored fact differs from its parsed and cleaned source mail.

    A load never rereads a mail whose fact is fully labelled, so edits go undetected. If the kinds
    differ, only ``kind`` is reported. Invalid mails and dangling links are skipped.
    """
    fields = ["kind", "sale_date", "vendor", "item", "amount", "customer"]
    string_values = array(*(col(name).cast("string") for name in fields))

    def join_ledger(kind: str, facts: DataFrame) -> DataFrame:
        links = ledger.select("file_path", col(f"{kind}_id").alias("id"))
        return bloom_filter_join(facts, links, ["id"]).withColumn("kind", lit(kind))

    linked_sales = join_ledger(SALE, sales)
    linked_purchases = join_ledger(PURCHASE, purchases)
    names = customers.select(
        col("id").alias("customer_id"), col("name").alias("customer")
    )
    stored = union_all(
        [linked_sales.join(names, "customer_id", "left"), linked_purchases]
    )
    stored = stored.select(
        "file_path", "kind", "id", string_values.alias("stored_value")
    )
    parsed = mails.filter(isnull("reason")).select(
        "file_path", string_values.alias("mail_value")
    )

    same_kind = (col("kind") == get("mail_value", 0)).alias("same_kind")
    values = arrays_zip(lit(fields).alias("field"), "stored_value", "mail_value")
    return (
        stored.join(parsed, "file_path")
        .filter(col("stored_value") != col("mail_value"))
        .select(
            "file_path", "kind", col("id").alias("fact_id"), same_kind, inline(values)
        )
        .filter(~col("stored_value").eqNullSafe(col("mail_value")))
        .filter(col("same_kind") | (col("field") == "kind"))
        .select("file_path", "kind", "field", "fact_id", "stored_value", "mail_value")
    )


def _row_violations(
    df: DataFrame, required_cols: Sequence[str], checks: dict[str, Column]
) -> DataFrame:
    """Evaluate all row-level constraints in a single scan."""
    checks = {f"missing_{name}": isnull(name) for name in required_cols} | checks
    failed_rules = array(
        *(when(is_violated, rule) for rule, is_violated in checks.items())
    )
    invalid_rows = df.filter(array_contains(array(*checks.values()), True))
    return invalid_rows.select("id", explode(array_compact(failed_rules)).alias("rule"))


def _duplicate_values(df: DataFrame, key: str) -> DataFrame:
    counts = df.dropna(subset=key).groupBy(key).count()
    return counts.filter(col("count") > 1).select(
        key, lit(f"repeated_{key}").alias("rule")
    )


def _duplicate_ids(df: DataFrame) -> DataFrame:
    return _duplicate_values(df, "id")


def _uniqueness_violations(df: DataFrame, key: str) -> DataFrame:
    return skew_safe_join(df, _duplicate_values(df, key), [key]).select("id", "rule")


def _foreign_key_violations(
    df: DataFrame, parent_name: str, parent_df: DataFrame
) -> DataFrame:
    """Find rows whose non-null foreign key has no match in ``parent_df``."""
    foreign_key = f"{parent_name}_id"
    parent_keys = parent_df.select(col("id").alias(foreign_key))
    orphans = df.dropna(subset=foreign_key).join(parent_keys, foreign_key, "anti")
    return orphans.select("id", lit(f"unknown_{parent_name}").alias("rule"))
