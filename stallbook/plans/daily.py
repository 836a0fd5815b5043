"""Daily job: update the store, then generate a report or crafting recommendations."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, to_date

from stallbook.functions.numbers import sum_or_zero
from stallbook.operators.filters import Period
from stallbook.operators.frames import union_all
from stallbook.operators.recommend import RecommendationScope, recommendations
from stallbook.plans.mail_load import MailLoadResult, MailLoader
from stallbook.plans.maintenance import MAX_FOLDERS, compact
from stallbook.plans.report import write_report_file
from stallbook.schemas import CUSTOMERS, LEDGER, PURCHASES, RUN_LOG, SALES
from stallbook.sources.scratch import scratch_scope
from stallbook.sources.store import Store, append

# Checkpoint key for the date and counts of a run that has loaded its inbox but is not yet logged.
_UNFINISHED_MARKER = "daily:unfinished"
_ROW_COUNT_TABLES = {
    "sales": SALES,
    "purchases": PURCHASES,
    "customers": CUSTOMERS,
    "ledger_rows": LEDGER,
}


@dataclass(frozen=True)
class DailyRunResult:
    """The results of a daily run. A field is None if its step was not requested."""

    load: MailLoadResult | None
    advice: dict[str, DataFrame] | None


def recommend(
    source: Store | DataFrame, focus: RecommendationScope, output: Store
) -> dict[str, DataFrame]:
    """Publish the restock, hot and trending tables from a store or a sales DataFrame."""
    sales = source.read(SALES) if isinstance(source, Store) else source
    sections = recommendations(sales, focus)
    published = output.publish(sections)
    return {name: published.read(name) for name in sections}


def run_daily(
    loader: MailLoader,
    inbox: str | DataFrame | None = None,
    focus: RecommendationScope | None = None,
    output: Store | None = None,
) -> DailyRunResult:
    """Load ``inbox``, generate recommendations for ``focus``, or do both in that order.

    Recommendations read only committed data. They are written to ``output``, which defaults to the
    loader's store.
    """
    if inbox is None and focus is None:
        raise ValueError(
            "Nothing to do: give an inbox to load or a focus to recommend for."
        )
    load_result = None if inbox is None else loader.load(inbox)
    recommendation_tables = (
        None
        if focus is None
        else recommend(loader.store, focus, output or loader.store)
    )
    return DailyRunResult(load_result, recommendation_tables)


def run_day(
    inbox: str | DataFrame, loader: MailLoader, run_date: date, report_path: str
) -> DataFrame:
    """Load the inbox, overwrite the rolling twelve-month report and log the run.

    Returns the run's ``run_log`` row. Runs are idempotent per date: a retry resumes an interrupted
    run and changes nothing once the run is logged. Load counts are committed atomically with the
    data, so they survive an interruption even if they are not logged until the next day's run.
    """
    store = loader.store
    is_run_date = col("run_date") == run_date
    with scratch_scope(store.spark):
        _finish_run(store, report_path)
        if store.read(RUN_LOG).filter(is_run_date).isEmpty():
            planned_load = loader.plan(inbox)
            counts = planned_load.triaged.tally().first().asDict()
            planned_load.commit(
                marks={_UNFINISHED_MARKER: {"run_date": run_date.isoformat(), **counts}}
            )
            _finish_run(store, report_path)
        return compact(store, MAX_FOLDERS).read(RUN_LOG).filter(is_run_date)


def _finish_run(store: Store, report_path: str) -> None:
    """Write the report and run log entry for the pending run, if any."""
    snapshot = store.snapshot()
    if not (pending_run := snapshot.marks.get(_UNFINISHED_MARKER)):
        return
    period = Period.rolling(date.fromisoformat(pending_run["run_date"]))
    summary = write_report_file(store, period, report_path)["summary_kpis"]
    metrics = union_all(
        [
            *(
                snapshot.read(table).select(lit(1).alias(name))
                for name, table in _ROW_COUNT_TABLES.items()
            ),
            snapshot.read(CUSTOMERS).select(col("total_spent").alias("customer_spend")),
            summary.select(col("total_revenue").alias("report_revenue")),
        ]
    )
    totals = metrics.agg(*(sum_or_zero(name).alias(name) for name in metrics.columns))
    log_entry = totals.withColumns(
        {name: lit(value) for name, value in pending_run.items()}
    )
    log_entry = log_entry.withColumn("run_date", to_date("run_date"))
    snapshot.commit(append(RUN_LOG, log_entry), marks={_UNFINISHED_MARKER: None})
