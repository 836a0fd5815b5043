"""Parse vendor notification mails with built-in Spark string functions.

A mail's non-empty lines are, in order: id, sender, event, timestamp, body and free text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    isnull,
    length,
    lit,
    min_by,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    sha2,
    size,
    split,
    when,
)

from stallbook.functions.dates import from_epoch
from stallbook.functions.text import decoded, path_sort_key, trim_whitespace
from stallbook.operators.frames import with_computed
from stallbook.schemas import MAIL_SUFFIX, PURCHASE, SALE

MIN_LINES = 6
UNREADABLE = "unreadable"

# The game's mail format: two event phrases, the timestamp line and two body templates.
SALE_EVENT = "Vendor Sale Complete"
PURCHASE_EVENT = "Vendor Item Purchased"
TIMESTAMP_PATTERN = r"TIMESTAMP:\s*([0-9]+)"
SALE_BODY_PATTERN = (
    r"Vendor:\s*(.+?)\s+has sold\s+(.+?)\s+to\s+(.+?)\s+for\s+([0-9]+)\s+credits"
)
PURCHASE_BODY_PATTERN = (
    r'You have won the auction of "(.+?)" from "(.+?)" for ([0-9]+) credits'
)

# These guards match exactly when the body patterns do, but never backtrack into an earlier field.
# Without them, catastrophic backtracking on a long near-match could stall a task for hours.
_SALE_GUARD_PATTERN = (
    r"(?>.*?Vendor:)(?>.+?\shas sold\s)(?>.+?\sto\s).+?\sfor\s++[0-9]++\s++credits"
)
_PURCHASE_GUARD_PATTERN = (
    r'(?>.*?You have won the auction of ")(?>.+?" from ").+?" for [0-9]++ credits'
)

_TRIMMED_LINE_PATTERN = r"(?U)\S(?:[^\r\n]*\S)?"


def filter_mail_files(files: DataFrame) -> DataFrame:
    """Keep files whose path ends in ".mail" (case-sensitive)."""
    return files.filter(col("file_path").endswith(MAIL_SUFFIX))


def fingerprints(files: DataFrame) -> DataFrame:
    """Compute each file's size and SHA-256, for verifying a packed table against its source."""
    return files.select(
        "file_path",
        "file_mtime",
        length("content").cast("bigint").alias("n_bytes"),
        sha2("content", 256).alias("sha256"),
    )


def with_mail_id(files: DataFrame) -> DataFrame:
    """Add only ``mail_id``, for jobs that don't need the rest of the mail."""
    return with_computed(
        files, mail_id=regexp_substr(decoded("content"), lit(_TRIMMED_LINE_PATTERN))
    )


def with_envelope(files: DataFrame, zone: str = "UTC") -> DataFrame:
    """Add ``mail_id``, ``n_lines``, ``event``, ``epoch``, ``sale_date`` and ``body``.

    A field is null if its line is missing. ``sale_date`` is the wall-clock time in ``zone``.
    """
    lines = regexp_extract_all(decoded("content"), lit(_TRIMMED_LINE_PATTERN), 0)
    epochs = regexp_extract_all(get("lines", 3), lit(f"(?iU){TIMESTAMP_PATTERN}"), 1)
    envelopes = with_computed(
        with_computed(files, lines=lines),
        mail_id=get("lines", 0),
        n_lines=size("lines"),
        event=get("lines", 2),
        epoch=get(epochs, 0),
        body=get("lines", 4),
    )
    sale_date = from_epoch(col("epoch").try_cast("bigint"), zone)
    return envelopes.drop("lines").withColumn("sale_date", sale_date)


def parse_mails(files: DataFrame, zone: str = "UTC") -> DataFrame:
    """Add ``mail_id``, the parsed trade columns, and a rejection ``reason`` for invalid mails.

    The trade columns are ``kind``, ``sale_date``, ``vendor``, ``item``, ``customer`` and
    ``amount``; they are only meaningful where ``reason`` is null. Malformed content never raises,
    and null content indicates an unreadable file.
    """
    event = col("event")
    is_sale = col("kind") == SALE
    kind = when(event.contains(SALE_EVENT), SALE).when(
        event.contains(PURCHASE_EVENT), PURCHASE
    )
    envelopes = with_computed(with_envelope(files, zone), kind=kind)

    fields = when(
        is_sale, _extract_groups(_SALE_GUARD_PATTERN, SALE_BODY_PATTERN, 1, 2, 4, 3)
    ).otherwise(
        _extract_groups(_PURCHASE_GUARD_PATTERN, PURCHASE_BODY_PATTERN, 2, 1, 3)
    )
    trades = with_computed(envelopes, fields=fields).withColumns(
        {
            "vendor": trim_whitespace(get("fields", 0)),
            "item": trim_whitespace(get("fields", 1)),
            "amount": get("fields", 2).try_cast("bigint"),
            "customer": trim_whitespace(get("fields", 3)),
        }
    )
    reason = (
        when(isnull("content"), UNREADABLE)
        .when(col("n_lines") < MIN_LINES, "too_few_lines")
        .when(isnull("epoch"), "missing_timestamp")
        .when(isnull("sale_date"), "invalid_timestamp")
        .when(isnull("kind"), "unknown_event")
        .when(isnull("amount") & is_sale, "bad_sale_body")
        .when(isnull("amount"), "bad_purchase_body")
    )
    trade_cols = ["kind", "sale_date", "vendor", "item", "customer", "amount"]
    return trades.select(*files.columns, "mail_id", *trade_cols, reason.alias("reason"))


def mail_sales(mails: DataFrame) -> DataFrame:
    """Return one sale per valid sale mail, keeping duplicates and seller tags."""
    return _select_valid_trades(mails, SALE, "vendor", "item", "customer")


def mail_purchases(mails: DataFrame) -> DataFrame:
    """Return one purchase per valid won-auction mail, keeping duplicates."""
    return _select_valid_trades(mails, PURCHASE, "vendor", "item")


def mail_id_conflicts(mails: DataFrame) -> DataFrame:
    """Find mail ids whose valid copies describe different trades, and the copy a load would keep."""
    versions = (
        mails.filter(isnull("reason"))
        .groupBy("mail_id", "kind", "sale_date", "vendor", "item", "customer", "amount")
        .agg(
            count("*").alias("copies"),
            min_by("file_path", path_sort_key("file_path")).alias("file_path"),
        )
    )
    return (
        versions.groupBy("mail_id")
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("versions"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            min_by("file_path", path_sort_key("file_path")).alias("kept_path"),
        )
        .filter(col("versions") > 1)
    )


def _extract_groups(guard_pattern: str, pattern: str, *groups: int) -> Column:
    """Extract capture groups from the body's leftmost match as an array, in one regex pass.

    A body never contains a line feed, so it is a safe delimiter. If nothing matches, the array
    has a single element.
    """
    full_pattern = f"(?isU)^(?={guard_pattern}).*?{pattern}.*"
    return split(
        regexp_replace("body", full_pattern, "\n".join(f"${n}" for n in groups)), "\n"
    )


def _select_valid_trades(mails: DataFrame, kind: str, *cols: str) -> DataFrame:
    valid_mails = mails.filter(isnull("reason") & (col("kind") == kind))
    return valid_mails.select("file_path", "mail_id", "sale_date", *cols, "amount")
