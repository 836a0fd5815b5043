"""Import manually maintained sheets of historical sales into a store."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, isnull, lit

from stallbook.functions.dates import utc_now
from stallbook.operators.frames import union_all
from stallbook.operators.sheets import (
    SALE_MATCH_KEY,
    comparable_sales,
    missing_records,
    parse_sheets,
    sheet_rejects,
    sheet_sales,
    count_missing_sales,
)
from stallbook.plans.booking import book, load_log_change, quarantine
from stallbook.schemas import CUSTOMERS, SALE, SALES, SHEET_REJECTS
from stallbook.sources.raw_files import read_sheets
from stallbook.sources.scratch import materialize
from stallbook.sources.store import Change, Snapshot, Store

_CATCH_UP = "catch-up"


@dataclass(frozen=True)
class SheetImportResult:
    """The result of an import: the resulting snapshot and all parsed records, valid or invalid."""

    snapshot: Snapshot
    records: DataFrame
    already_done: bool

    @property
    def sales(self) -> DataFrame:
        """The imported sales, each with its source file and record."""
        return sheet_sales(self.records)

    def counts(self) -> dict[str, int]:
        """Return the number of records imported and the number skipped as invalid."""
        metrics = _counts(self.records, _valid_records(self.records)).first()
        return {"imported": metrics.inserted, "skipped": metrics.failed}


@dataclass(frozen=True)
class SheetCatchUpResult:
    """The result of a catch-up: the new snapshot, counts per distinct sale and the log entry."""

    snapshot: Snapshot
    sales: DataFrame
    logged: DataFrame

    def counts(self) -> dict[str, int]:
        """Return the number of records added, already present and rejected as invalid."""
        metrics = self.logged.first()
        return {
            "added": metrics.inserted,
            "present": metrics.skipped,
            "rejected": metrics.failed,
        }


def import_sheets(
    sheets: str | Sequence[str] | DataFrame, store: Store, import_id: str
) -> SheetImportResult:
    """Append valid records from CSV files, folders or a packed table, and quarantine the rest.

    Sheets have no ids, so importing the same sheet twice creates duplicates. ``import_id`` is the
    idempotency key: once an import has been committed, retrying with the same id is a no-op.
    """
    before = store.snapshot()
    records = parse_sheets(_read_input_sheets(sheets, store), before.last_id)
    if was_imported(before, import_id):
        return SheetImportResult(before, records, already_done=True)

    records = materialize(records)
    after = before.commit(
        *book(before, _valid_records(records)),
        _plan_quarantine(before, records, import_id),
        load_log_change(
            _import_marker(import_id),
            utc_now(),
            _counts(records, _valid_records(records)),
        ),
        marks={_import_marker(import_id): before.version + 1},
    )
    return SheetImportResult(after, records, already_done=False)


def catch_up_from_sheets(
    sheets: str | Sequence[str] | DataFrame, store: Store
) -> SheetCatchUpResult:
    """Insert only the missing sales from sheets that overlap the store or each other.

    Runs as a single commit and deduplicates against the stored sales, so it is idempotent.
    """
    before = store.snapshot()
    records = materialize(
        parse_sheets(_read_input_sheets(sheets, store), before.last_id)
    )
    missing_counts = materialize(
        count_missing_sales(_valid_records(records), _read_comparable_sales(before))
    )
    new_records = materialize(missing_records(_valid_records(records), missing_counts))
    counts = _counts(records, new_records)
    after = before.commit(
        *book(before, new_records),
        _plan_quarantine(before, records, _CATCH_UP),
        load_log_change(_import_marker(_CATCH_UP), utc_now(), counts),
    )
    stored_counts = (
        _read_comparable_sales(after)
        .groupBy(*SALE_MATCH_KEY)
        .agg(count("*").alias("stored_after"))
    )
    return SheetCatchUpResult(
        after, missing_counts.join(stored_counts, SALE_MATCH_KEY, "left"), counts
    )


def quarantine_bad_records(
    sheets: DataFrame, store: Store, import_id: str
) -> DataFrame:
    """Quarantine invalid records without importing any, and return the quarantine table."""
    snapshot = store.snapshot()
    return snapshot.commit(
        _plan_quarantine(snapshot, parse_sheets(sheets), import_id)
    ).read(SHEET_REJECTS)


def was_imported(snapshot: Snapshot, import_id: str) -> bool:
    """Return whether an import with this id has been committed."""
    return _import_marker(import_id) in snapshot.marks


def _import_marker(import_id: str) -> str:
    return f"sheets:{import_id}"


def _read_input_sheets(
    sheets: str | Sequence[str] | DataFrame, store: Store
) -> DataFrame:
    if isinstance(sheets, DataFrame):
        return sheets
    return read_sheets(store.spark, *([sheets] if isinstance(sheets, str) else sheets))


def _valid_records(records: DataFrame) -> DataFrame:
    return records.filter(isnull("reason")).withColumn("kind", lit(SALE))


def _read_comparable_sales(snapshot: Snapshot) -> DataFrame:
    return comparable_sales(snapshot.read(SALES), snapshot.read(CUSTOMERS))


def _plan_quarantine(snapshot: Snapshot, records: DataFrame, import_id: str) -> Change:
    rejects = sheet_rejects(records).withColumn("import_id", lit(import_id))
    return quarantine(snapshot, SHEET_REJECTS, rejects)


def _counts(records: DataFrame, new_records: DataFrame) -> DataFrame:
    found = count("record_number")
    inserted = count("fact_id")
    failed = count("reason")
    return union_all(
        [records.select("record_number", "reason"), new_records.select("fact_id")]
    ).agg(
        found.alias("found"),
        inserted.alias("inserted"),
        (found - inserted - failed).alias("skipped"),
        failed.alias("failed"),
    )
