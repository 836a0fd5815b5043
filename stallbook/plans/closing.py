"""Period close job: update the store, publish the report and compute restatements."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from stallbook.functions.dates import truncate_to_month, format_month
from stallbook.functions.labels import category_or_placeholder
from stallbook.functions.numbers import sum_or_zero
from stallbook.operators.filters import Period
from stallbook.operators.frames import union_all
from stallbook.operators.labelling import union_facts
from stallbook.operators.layout import Report
from stallbook.plans.mail_load import MailLoadResult, MailLoader
from stallbook.plans.maintenance import backfill_labels
from stallbook.plans.report import report_on_store
from stallbook.schemas import PURCHASES, SALES, Table
from stallbook.sources.store import Snapshot, replace

RESTATEMENTS = "restatements"

_OPENED_AT = "closing:opened_at"


@dataclass(frozen=True)
class ClosingResult:
    """The load result, published report and restatements table of a period close."""

    load: MailLoadResult
    report: Report
    restatements: DataFrame


def close_books(
    inbox: str | DataFrame, loader: MailLoader, period: Period, folder: str
) -> ClosingResult:
    """Load the inbox, backfill missing labels and publish the period's report to ``folder``.

    The starting version is checkpointed in the store. The load and backfill are idempotent, so an
    interrupted close can be rerun and will still compare against that version.
    """
    store = loader.store
    snapshot = store.snapshot()
    if snapshot.marks.get(_OPENED_AT) is None:
        snapshot = snapshot.commit(marks={_OPENED_AT: snapshot.version})
    before = store.snapshot(snapshot.marks[_OPENED_AT])

    load_result = loader.load(inbox)
    backfill_labels(store, loader.labeller.rules)
    report = report_on_store(store, folder, period)
    after = store.snapshot()
    restatements_change = replace(Table(RESTATEMENTS), restatements(before, after))
    committed = after.commit(restatements_change, marks={_OPENED_AT: None})
    return ClosingResult(load_result, report, committed.read(RESTATEMENTS))


def restatements(before: Snapshot, after: Snapshot) -> DataFrame:
    """Compare fact counts and credits between two snapshots by kind, month and category."""
    snapshot_dfs = [
        union_facts(snapshot.read(SALES), snapshot.read(PURCHASES)).select(
            "kind",
            truncate_to_month("sale_date").alias("month"),
            category_or_placeholder(),
            lit(1).alias(f"facts_{suffix}"),
            col("amount").alias(f"credits_{suffix}"),
        )
        for suffix, snapshot in (("before", before), ("after", after))
    ]
    metric_cols = ["facts_before", "facts_after", "credits_before", "credits_after"]
    is_restated = expr("facts_before != facts_after OR credits_before != credits_after")
    return (
        union_all(snapshot_dfs)
        .groupBy("kind", "month", "category")
        .agg(*(sum_or_zero(name).alias(name) for name in metric_cols))
        .withColumns({"month": format_month("month"), "restated": is_restated})
    )
