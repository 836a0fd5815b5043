"""Schemas and keys for the raw inputs and the store's tables."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Table:
    """Definition of a table in a store.

    ``columns`` is a DDL string; published results omit it and use their DataFrame's schema.
    ``key`` identifies a row for upserts and deletes. ``dated_by`` partitions the files by that
    column's month, exposed to readers as ``sale_month``. ``bucketed_by`` partitions them by that
    column's hash instead, which is hidden from readers. A derived table is dropped by any commit
    that changes its ``derived_from`` tables without also including the derived table.
    """

    name: str
    columns: str | None = None
    key: tuple[str, ...] = ()
    dated_by: str | None = None
    bucketed_by: str | None = None
    derived_from: tuple[str, ...] = ()


SALE, PURCHASE = "sale", "purchase"
MAIL_SUFFIX = ".mail"
MONTH_PARTITION = "sale_month"

# Surrogate key and foreign key columns. New ids start above the maximum across all of them, so
# that a dangling foreign key never resolves to an unrelated new row.
ID_COLUMNS = ("id", "customer_id", "sale_id", "purchase_id")

# Data type for stored running totals. The sum of just two valid amounts can overflow 64 bits.
TOTAL_TYPE = "decimal(38,0)"

RAW_FILES_SCHEMA = "file_path string, file_mtime bigint, content binary"
SHEET_FILES_SCHEMA = "file_path string, content string"
TRADE_EVENTS_SCHEMA = (
    "event_id bigint, mail_id string, received_at timestamp_ntz, kind string, "
    "sale_date timestamp_ntz, vendor string, item string, customer string, amount bigint"
)
LABEL_RULES_SCHEMA = (
    "priority int, kind string, vendor_keyword string, item_keywords array<string>, "
    "profession string, category string"
)
LEDGER_UPDATES_SCHEMA = (
    "update_id bigint, submitted_at timestamp_ntz, file_path string, mail_id string, "
    "file_mtime bigint, sale_id bigint, purchase_id bigint"
)
CUSTOMER_NAMES_SCHEMA = "id bigint, name string"

SALES = Table(
    "shop_sales",
    "id bigint, sale_date timestamp_ntz, vendor string, item string, customer_id bigint, "
    "amount bigint, profession string, category string",
    key=("id",),
    dated_by="sale_date",
)
PURCHASES = Table(
    "shop_purchases",
    "id bigint, sale_date timestamp_ntz, item string, vendor string, amount bigint, "
    "category string",
    key=("id",),
    dated_by="sale_date",
)
CUSTOMERS = Table(
    "shop_customers",
    f"{CUSTOMER_NAMES_SCHEMA}, total_spent {TOTAL_TYPE}, total_purchases bigint",
    key=("id",),
    bucketed_by="name",
)
LEDGER = Table(
    "mail_ingests",
    "id bigint, mail_id string, file_path string, file_mtime bigint, inserted_at timestamp_ntz, "
    "sale_id bigint, purchase_id bigint",
    key=("id",),
    bucketed_by="file_path",
)
CORE_TABLES = (SALES, PURCHASES, CUSTOMERS, LEDGER)
FACT_TABLES = {SALE: SALES, PURCHASE: PURCHASES}

# Ledger links to facts with a missing label; see ``operators.links``.
OPEN_LINKS = Table(
    "open_links",
    "file_path string, kind string, fact_id bigint, month date, shared boolean, digest bigint",
    key=("file_path", "kind"),
    bucketed_by="file_path",
    derived_from=(SALES.name, PURCHASES.name, LEDGER.name),
)

EVENT_LEDGER = Table(
    "event_ingests",
    "mail_id string, event_id bigint, sale_id bigint, purchase_id bigint",
    key=("mail_id",),
    bucketed_by="mail_id",
)
LOAD_LOG = Table(
    "load_log",
    "source string, loaded_at timestamp_ntz, found bigint, inserted bigint, skipped bigint, "
    "failed bigint",
)
RUN_LOG = Table(
    "run_log",
    "run_date date, found bigint, inserted bigint, reparsed bigint, skipped bigint, failed bigint, "
    "sales bigint, purchases bigint, customers bigint, ledger_rows bigint, "
    f"customer_spend {TOTAL_TYPE}, report_revenue bigint",
    key=("run_date",),
)

MAIL_REJECTS = Table(
    "mail_rejects", f"{RAW_FILES_SCHEMA}, reason string", key=("file_path",)
)
SHEET_REJECTS = Table(
    "sheet_rejects",
    "import_id string, file_path string, record_number bigint, reason string, raw_date string, "
    "raw_vendor string, raw_customer string, raw_item string, raw_price string",
    key=("import_id", "file_path", "record_number"),
)
EVENT_REJECTS = Table(
    "event_rejects", f"{TRADE_EVENTS_SCHEMA}, reason string", key=("event_id",)
)
UPDATE_REJECTS = Table(
    "update_rejects", f"{LEDGER_UPDATES_SCHEMA}, reason string", key=("update_id",)
)
