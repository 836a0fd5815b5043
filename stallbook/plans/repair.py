"""Jobs that delete rows from a store: repairing constraint violations and purging customers."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from stallbook.operators.customers import customer_totals
from stallbook.operators.filters import filter_by_date_range
from stallbook.operators.frames import skew_safe_join, union_all
from stallbook.plans.maintenance import audit
from stallbook.schemas import (
    CORE_TABLES,
    CUSTOMERS,
    EVENT_LEDGER,
    LEDGER,
    MONTH_PARTITION,
    PURCHASES,
    SALES,
    Table,
)
from stallbook.sources.scratch import materialize
from stallbook.sources.store import Store, append, delete, upsert

QUARANTINE = Table(
    "repair_quarantine",
    "table_name string, row_id bigint, reason string, action string, original string",
)


@dataclass(frozen=True)
class RepairResult:
    """The rows quarantined by a repair and the violations found by the post-repair audit."""

    quarantined: DataFrame
    violations: DataFrame


def repair(store: Store) -> RepairResult:
    """Fix the store's constraint violations in a single commit.

    Deletes facts with a negative amount or an unknown customer, and orphaned ledger rows. A ledger
    row with two links keeps one, and a duplicate mail id is kept only on its oldest row. Customer
    totals are recomputed. Each original row is saved to the quarantine table as JSON.
    """
    before = store.snapshot()
    sales, purchases, customers, ledger = map(before.read, CORE_TABLES)
    amount_check = {"negative_amount": col("amount") < 0}
    customer_check = {"unknown_customer": ~col("has_customer")}
    invalid_sales = _invalid_rows(
        _with_exists_flag(sales, "customer", customers), amount_check | customer_check
    )
    invalid_purchases = _invalid_rows(purchases, amount_check)
    valid_sales = sales.join(invalid_sales, "id", "anti")
    invalid_entries = _invalid_ledger_entries(
        ledger, valid_sales, purchases.join(invalid_purchases, "id", "anti")
    )
    updated_customers = materialize(
        before.unless_stored(CUSTOMERS, customer_totals(customers, valid_sales))
    )

    affected_customer_sales = sales.join(
        invalid_sales.select("customer_id").distinct(), "customer_id", "semi"
    )
    total_flags = affected_customer_sales.groupBy(col("customer_id").alias("id")).agg(
        (F.sum(col("amount").cast("decimal(19,0)")) < 0).alias("below_zero")
    )
    total_checks = {
        "negative_total": col("below_zero"),
        "totals_changed": ~col("below_zero"),
    }
    has_fact = col("has_sale") | col("has_purchase")
    records = [
        _to_quarantine_records(SALES, invalid_sales, sales, "removed"),
        _to_quarantine_records(PURCHASES, invalid_purchases, purchases, "removed"),
        _to_quarantine_records(
            LEDGER, invalid_entries.filter(~has_fact), ledger, "removed"
        ),
        _to_quarantine_records(
            LEDGER, invalid_entries.filter(has_fact), ledger, "corrected"
        ),
        _to_quarantine_records(
            CUSTOMERS,
            _invalid_rows(customers.join(total_flags, "id"), total_checks),
            customers,
            "corrected",
        ),
    ]
    quarantined = materialize(union_all(records))

    corrections = {
        "mail_id": when(~array_contains("reasons", "repeated_mail_id"), col("mail_id")),
        "sale_id": when(col("has_sale"), col("sale_id")),
        "purchase_id": when(~col("has_sale"), col("purchase_id")),
    }
    after = before.commit(
        delete(SALES, invalid_sales),
        delete(PURCHASES, invalid_purchases),
        delete(LEDGER, invalid_entries),
        append(LEDGER, invalid_entries.filter(has_fact).withColumns(corrections)),
        upsert(CUSTOMERS, updated_customers),
        append(QUARANTINE, quarantined),
    )
    return RepairResult(quarantined, audit(*map(after.read, CORE_TABLES), store))


def purge_customers(store: Store, cutoff_date: date) -> DataFrame:
    """Delete customers with no sale on or after ``cutoff_date``, and their sales and ledger rows.

    Runs as a single commit. Returns the ``table_name``, ``row_id`` and ``customer_id`` of each
    deleted row. The event ledger retains the unlinked mail ids, so that a redelivered event can't
    recreate a sale.
    """
    before = store.snapshot()
    sales = before.read(SALES)
    active_ids = (
        filter_by_date_range(sales, cutoff_date).select("customer_id").distinct()
    )
    customers = before.read(CUSTOMERS).select(
        "id", "name", col("id").alias("customer_id")
    )
    inactive_customers = materialize(customers.join(active_ids, "customer_id", "anti"))
    sales_to_delete = sales.join(inactive_customers, "customer_id", "semi").select(
        "id", "customer_id", "sale_date"
    )
    sales_to_delete = materialize(sales_to_delete)
    sale_keys = sales_to_delete.select(col("id").alias("sale_id"), "customer_id")
    entries = (
        before.read(LEDGER)
        .join(sale_keys, "sale_id")
        .select("id", "file_path", "customer_id")
    )
    events_to_unlink = before.read(EVENT_LEDGER).join(sale_keys, "sale_id", "semi")

    deletions = {
        CUSTOMERS: inactive_customers,
        SALES: sales_to_delete,
        LEDGER: materialize(entries),
    }
    after = before.commit(
        *(delete(table, df) for table, df in deletions.items()),
        upsert(
            EVENT_LEDGER,
            events_to_unlink.withColumn("sale_id", lit(None).cast("bigint")),
        ),
    )
    return union_all(
        before.read(table)
        .select("id")
        .join(after.read(table), "id", "anti")
        .join(df, "id", "left")
        .select(
            lit(table.name).alias("table_name"),
            col("id").alias("row_id"),
            "customer_id",
        )
        for table, df in deletions.items()
    )


def _with_exists_flag(df: DataFrame, target: str, target_df: DataFrame) -> DataFrame:
    """Add a ``has_<target>`` flag that is true when ``<target>_id`` exists in ``target_df``."""
    foreign_key = f"{target}_id"
    flag_column = f"has_{target}"
    target_keys = target_df.select(
        col("id").alias(foreign_key), lit(True).alias(flag_column)
    )
    # Null keys bypass the join to avoid skew: they would all shuffle to the same partition.
    joined = df.dropna(subset=foreign_key).join(target_keys, foreign_key, "left")
    return union_all([joined, df.filter(isnull(foreign_key))]).fillna(
        False, flag_column
    )


def _invalid_rows(df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """Return the rows that fail any check, listing all failed checks in ``reasons``."""
    reasons = array_compact(
        array(*(when(is_invalid, name) for name, is_invalid in checks.items()))
    )
    invalid_df = df.filter(array_contains(array(*checks.values()), True))
    return materialize(invalid_df.withColumn("reasons", reasons))


def _invalid_ledger_entries(
    ledger: DataFrame, sales: DataFrame, purchases: DataFrame
) -> DataFrame:
    entries = _with_exists_flag(
        _with_exists_flag(ledger, "sale", sales), "purchase", purchases
    )
    entries = materialize(entries)
    has_fact = col("has_sale") | col("has_purchase")
    has_fact_and_mail_id = has_fact & isnotnull("mail_id")
    oldest_ids = (
        entries.filter(has_fact_and_mail_id)
        .groupBy("mail_id")
        .agg(F.min("id").alias("oldest"))
    )
    with_oldest_id = skew_safe_join(
        entries.filter(has_fact_and_mail_id), oldest_ids, ["mail_id"]
    )
    checks = {
        "no_fact": ~has_fact,
        "both_links": has_fact & isnotnull("sale_id") & isnotnull("purchase_id"),
        "repeated_mail_id": col("id") != col("oldest"),
    }
    return _invalid_rows(
        union_all([with_oldest_id, entries.filter(~has_fact_and_mail_id)]), checks
    )


def _to_quarantine_records(
    table: Table, invalid_df: DataFrame, source_df: DataFrame, action: str
) -> DataFrame:
    original = struct(*(name for name in source_df.columns if name != MONTH_PARTITION))
    return invalid_df.select(
        lit(table.name).alias("table_name"),
        col("id").alias("row_id"),
        explode("reasons").alias("reason"),
        lit(action).alias("action"),
        to_json(original).alias("original"),
    )
