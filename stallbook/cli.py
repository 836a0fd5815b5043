"""Command-line interface: ``python -m stallbook COMMAND``. Each command runs one job."""

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stallbook import schemas
from stallbook.operators import backtest, bridge, customers, quality, revenue, stock
from stallbook.operators.default_rules import DEFAULT_RULES
from stallbook.operators.filters import Period
from stallbook.operators.labelling import Labeller
from stallbook.operators.recommend import RecommendationScope
from stallbook.operators.rules import rules_from_table
from stallbook.plans import maintenance
from stallbook.plans.closing import RESTATEMENTS, close_books
from stallbook.plans.daily import run_daily, run_day
from stallbook.plans.event_load import load_events
from stallbook.plans.mail_load import MailLoader
from stallbook.plans.rebuild import rebuild
from stallbook.plans.repair import purge_customers, repair
from stallbook.plans.report import current_edition, report_on_store
from stallbook.plans.sheet_import import catch_up_from_sheets, import_sheets
from stallbook.plans.store_merge import merge_stores
from stallbook.queries.catalog import discover_queries
from stallbook.session import build_session
from stallbook.sources.arrivals import read_event_stream, read_mail_stream, is_packed
from stallbook.sources.raw_files import pack, read_inbox
from stallbook.sources.scratch import scratch_scope
from stallbook.sources.store import Store
from stallbook.streaming import views
from stallbook.streaming.feed import start_event_stream
from stallbook.streaming.inbox import catch_up, start_mail_stream, watch

_INBOX_PATH_HELP = "a .mail file, a folder tree or a packed .parquet table"
_CSV_PATHS_HELP = "CSV files, folders of them or packed .parquet tables"
_MAX_DISPLAY_ROWS = 50

# Maps each overview name to its operator and input tables.
_OVERVIEWS = {
    "customer-kpis": (customers.customer_kpis, schemas.CUSTOMERS, schemas.SALES),
    "category-revenue": (
        partial(revenue.revenue_by_label, label="category"),
        schemas.SALES,
    ),
    "profession-revenue": (
        partial(revenue.revenue_by_label, label="profession"),
        schemas.SALES,
    ),
    "yearly-totals": (revenue.yearly_totals, schemas.SALES),
    "yearly-credits": (revenue.yearly_credits, schemas.SALES, schemas.PURCHASES),
    "invalid-sales": (quality.invalid_sales, schemas.SALES),
    "revenue-bridge": (bridge.revenue_bridge, schemas.SALES),
    "stock-valuation": (stock.stock_valuation, schemas.SALES, schemas.PURCHASES),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the command in ``argv``, creating a Spark session if none is given."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    spark = spark or build_session()
    try:
        with scratch_scope(spark):
            args.run(spark, args)
    except (FileNotFoundError, ValueError) as exc:
        parser.exit(1, f"{parser.prog}: {exc}\n")


def _run_daily(spark: SparkSession, args: Namespace) -> None:
    """Load an inbox, generate restock recommendations, or both."""
    scope = RecommendationScope(
        args.as_of, args.days, args.min_sales, args.top, args.profession, args.category
    )
    result = run_daily(
        _build_mail_loader(spark, args), args.inbox, scope if args.recommend else None
    )
    if result.load:
        _print_counts(result.load.counts())
    for name, df in (result.advice or {}).items():
        print(name)
        _print_rows(
            df.orderBy("position"), f"the store's table {name} has them all", args.top
        )


def _run_daily_report(spark: SparkSession, args: Namespace) -> None:
    """Load an inbox, overwrite the report file and log the run, once per date."""
    _print_counts(
        run_day(args.inbox, _build_mail_loader(spark, args), args.as_of, args.out)
        .first()
        .asDict()
    )


def _run_backtest(spark: SparkSession, args: Namespace) -> None:
    """Backtest restock recommendations over the full history, ranked by recency and by frequency."""
    sales_df = _open_existing_store(spark, args).read(schemas.SALES)
    backtest_df = backtest.restock_backtest(
        sales_df, args.days, args.min_sales, args.top, args.days_ahead
    )
    if args.out:
        backtest_df.write.parquet(args.out)
    backtest.ranking_scores(backtest_df).orderBy("ranking").show()


def _import_csv(spark: SparkSession, args: Namespace) -> None:
    """Import historical sales from CSV files."""
    result = import_sheets(args.sheets, Store(spark, args.store), args.import_id)
    if result.already_done:
        print(f"Import {args.import_id} is already in the store; nothing was added.")
    else:
        _print_counts(result.counts())


def _import_csv_incremental(spark: SparkSession, args: Namespace) -> None:
    """Incrementally import overlapping CSV files, skipping sales already in the store."""
    _print_counts(
        catch_up_from_sheets(args.sheets, _open_existing_store(spark, args)).counts()
    )


def _rebuild_store(spark: SparkSession, args: Namespace) -> None:
    """Populate an empty store from CSV and mail files."""
    rebuild(args.sheets, args.inbox, _build_mail_loader(spark, args)).read(
        schemas.LOAD_LOG
    ).show()


def _load_events(spark: SparkSession, args: Namespace) -> None:
    """Load a Parquet table of parsed trades."""
    events_df = spark.read.schema(schemas.TRADE_EVENTS_SCHEMA).parquet(args.events)
    load_events(events_df, Store(spark, args.store), _build_labeller(spark, args))


def _run_report(spark: SparkSession, args: Namespace) -> None:
    """Write the period report as tables and Markdown."""
    report_on_store(
        _open_existing_store(spark, args),
        args.out,
        _resolve_period(args),
        extracts=args.csv,
    )
    print(
        f"{_resolve_period(args).label} report written to {current_edition(spark, args.out)}"
    )


def _run_period_close(spark: SparkSession, args: Namespace) -> None:
    """Load an inbox, backfill missing labels, write the report and show restatements."""
    result = close_books(
        args.inbox, _build_mail_loader(spark, args), _resolve_period(args), args.out
    )
    _print_counts(result.load.counts())
    print(
        f"{_resolve_period(args).label} report written to {current_edition(spark, args.out)}"
    )
    restated_df = result.restatements.filter("restated").orderBy(
        "kind", "month", "category"
    )
    _print_rows(restated_df, f"the store's table {RESTATEMENTS} has them all")


def _stream_mail(spark: SparkSession, args: Namespace) -> None:
    """Stream new mail from an inbox into the store."""
    loader = _build_mail_loader(spark, args)
    files_per_batch = args.files_per_batch
    if is_packed(args.inbox):
        mail_stream = read_mail_stream(spark, args.inbox)
        start_mail_stream(
            mail_stream, loader, args.every, files_per_batch
        ).awaitTermination()
    elif args.every:
        watch(args.inbox, loader, args.every, files_per_batch).awaitTermination()
    else:
        catch_up(args.inbox, loader, files_per_batch)


def _stream_events(spark: SparkSession, args: Namespace) -> None:
    """Stream trades into the store and maintain live views of margins, restock signals and visits."""
    store = Store(spark, args.store)
    live_views = [
        views.StoredTrades(_build_labeller(spark, args)),
        views.CategoryMargin(_build_labeller(spark, args)),
        views.RestockSignals(args.tag),
        views.ShoppingVisits(),
    ]
    event_stream = read_event_stream(spark, args.events, args.files_per_batch)
    start_event_stream(event_stream, store, live_views, args.every).awaitTermination()


def _pack_inbox(spark: SparkSession, args: Namespace) -> None:
    """Pack an inbox's small files into a single table."""
    files_df = pack(read_inbox(spark, args.inbox), args.table)
    print(f"packed: {files_df.dropna(subset='content').count()}")
    if unreadable_count := files_df.filter("content IS NULL").count():
        print(f"unreadable: {unreadable_count}")


def _bootstrap_store(spark: SparkSession, args: Namespace) -> None:
    """Bootstrap a store from a folder containing the four core tables as <name>.parquet."""
    paths = {
        table: f"{args.folder}/{table.name}.parquet" for table in schemas.CORE_TABLES
    }
    maintenance.adopt(Store(spark, args.store), paths)


def _merge_store(spark: SparkSession, args: Namespace) -> None:
    """Merge another store into this one without duplicating trades present in both."""
    result = merge_stores(
        _open_existing_store(spark, args),
        _open_existing_store(spark, Namespace(store=args.other)),
    )
    for table, added_count, existing_count in result.counts().collect():
        print(f"{table}: {added_count} added, {existing_count} present")


def _backfill_labels(spark: SparkSession, args: Namespace) -> None:
    """Backfill missing labels in the fact tables using the labelling rules."""
    updated_df = maintenance.backfill_labels(
        _open_existing_store(spark, args), _build_labeller(spark, args).rules
    )
    print(f"labelled: {updated_df.count()}")


def _merge_ledger(spark: SparkSession, args: Namespace) -> None:
    """Merge a Parquet table of updates into the ledger."""
    updates_df = spark.read.schema(schemas.LEDGER_UPDATES_SCHEMA).parquet(args.updates)
    print(
        f"changed: {maintenance.merge_ledger_updates(Store(spark, args.store), updates_df).count()}"
    )


def _recompute_totals(spark: SparkSession, args: Namespace) -> None:
    """Recompute every customer's totals from the stored sales."""
    maintenance.recompute_totals(_open_existing_store(spark, args))


def _audit_store(spark: SparkSession, args: Namespace) -> None:
    """Validate the store against its schema constraints."""
    store = _open_existing_store(spark, args)
    violations_df = maintenance.audit(
        *map(store.snapshot().read, schemas.CORE_TABLES), store
    )
    _print_grouped_counts(violations_df, "table_name", "rule")


def _repair_store(spark: SparkSession, args: Namespace) -> None:
    """Quarantine or correct rows that violate the schema, and recompute customer totals."""
    result = repair(_open_existing_store(spark, args))
    _print_grouped_counts(result.quarantined, "table_name", "reason", "action")
    print(f"violations left: {result.violations.count()}")


def _purge_inactive_customers(spark: SparkSession, args: Namespace) -> None:
    """Delete customers with no sales since a given date, along with their sales and ledger rows."""
    _print_grouped_counts(
        purge_customers(_open_existing_store(spark, args), args.inactive_since),
        "table_name",
    )


def _compact_store(spark: SparkSession, args: Namespace) -> None:
    """Compact the folders of each month and bucket, and split oversized buckets."""
    maintenance.compact(_open_existing_store(spark, args), args.max_folders)


def _show_overview(spark: SparkSession, args: Namespace) -> None:
    """Show one of the all-time overviews of the store."""
    operator, *tables = _OVERVIEWS[args.name]
    _write_or_print(
        operator(*map(_open_existing_store(spark, args).snapshot().read, tables)),
        args.out,
    )


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL statement on the store's tables."""
    snapshot = _open_existing_store(spark, args).snapshot()
    for table in (*schemas.CORE_TABLES, *snapshot.tables.values()):
        snapshot.read(table).createOrReplaceTempView(table.name)
    _write_or_print(spark.sql(args.statement), args.out)


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a folder of input tables."""
    _write_or_print(discover_queries()[args.name](spark, args.folder), args.out)


def _open_existing_store(spark: SparkSession, args: Namespace) -> Store:
    """Open the store, raising if it is missing so a mistyped path isn't treated as an empty store."""
    store = Store(spark, args.store)
    if not store.snapshot().version:
        raise FileNotFoundError(f"There is no store at {store.root}.")
    return store


def _build_labeller(spark: SparkSession, args: Namespace) -> Labeller:
    if not args.rules:
        return Labeller(DEFAULT_RULES, args.tag)
    file_format = "json" if args.rules.endswith((".json", ".jsonl")) else "parquet"
    rules_df = spark.read.load(
        args.rules, file_format, schemas.LABEL_RULES_SCHEMA, mode="FAILFAST"
    )
    return Labeller(rules_from_table(rules_df), args.tag)


def _build_mail_loader(spark: SparkSession, args: Namespace) -> MailLoader:
    return MailLoader(Store(spark, args.store), _build_labeller(spark, args), args.zone)


def _print_counts(counts: dict[str, int]) -> None:
    print(", ".join(f"{name}: {count}" for name, count in counts.items()))


def _write_or_print(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        _print_rows(df, "--out writes them all")


def _print_rows(df: DataFrame, truncation_hint: str, min_limit: int = 0) -> None:
    limit = max(min_limit, _MAX_DISPLAY_ROWS)
    preview = df.limit(limit + 1).toArrow()
    df.sparkSession.createDataFrame(preview[:limit], df.schema).show(
        limit, truncate=False
    )
    if len(preview) > limit:
        print(f"These are the first {limit} rows; {truncation_hint}.")


def _print_grouped_counts(df: DataFrame, *group_cols: str) -> None:
    for *group_values, count in (
        df.groupBy(*group_cols).count().orderBy(*group_cols).collect()
    ):
        print(f"{', '.join(group_values)}: {count}")


def _resolve_period(args: Namespace) -> Period:
    return Period.choose(args.as_of, args.months, args.ytd, args.all)


def _build_parser() -> ArgumentParser:
    parent_parsers = (ArgumentParser(add_help=False) for _ in range(8))
    (
        store_opts,
        label_opts,
        zone_opts,
        as_of_opts,
        stream_opts,
        output_opts,
        period_opts,
        restock_opts,
    ) = parent_parsers
    store_opts.add_argument("--store", required=True, help="the store's folder")
    label_opts.add_argument(
        "--rules", help="a Parquet or JSON Lines table of labelling rules"
    )
    label_opts.add_argument("--tag", help="the seller tag to strip from sold items")
    zone_opts.add_argument(
        "--zone", default="UTC", help="the time zone of stored trade times"
    )
    as_of_opts.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=RecommendationScope().as_of,
        help="default: today in UTC",
    )
    stream_opts.add_argument(
        "--every", help='keep running, such as "1 minute"; default: catch up once'
    )
    stream_opts.add_argument("--files-per-batch", type=int)
    output_opts.add_argument("--out", help="write all rows to this new Parquet folder")
    period_opts.add_argument("--out", required=True, help="the report's folder")
    period_opts.add_argument("--months", type=int, default=12)
    period_opts.add_argument("--ytd", action="store_true", help="the year to date")
    period_opts.add_argument("--all", action="store_true", help="all history")
    restock_opts.add_argument("--days", type=int, default=RecommendationScope.days)
    restock_opts.add_argument(
        "--min-sales", type=int, default=RecommendationScope.min_sales
    )
    restock_opts.add_argument("--top", type=int, default=RecommendationScope.top)

    parser = ArgumentParser(
        prog="stallbook", description="Load and analyse a merchant's trades."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name, handler, *parents):
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    daily_parser = add_command(
        "daily", _run_daily, store_opts, label_opts, zone_opts, as_of_opts, restock_opts
    )
    daily_parser.add_argument("inbox", nargs="?", help=_INBOX_PATH_HELP)
    daily_parser.add_argument("--recommend", action="store_true")
    daily_parser.add_argument("--profession", nargs="*")
    daily_parser.add_argument("--category", nargs="*")

    run_day_parser = add_command(
        "run-day", _run_daily_report, store_opts, label_opts, zone_opts, as_of_opts
    )
    run_day_parser.add_argument("inbox", help=_INBOX_PATH_HELP)
    run_day_parser.add_argument(
        "--out", required=True, help="the Markdown file of the report"
    )

    backtest_parser = add_command(
        "backtest", _run_backtest, store_opts, restock_opts, output_opts
    )
    backtest_parser.add_argument("--days-ahead", type=int, default=7)

    import_parser = add_command("import-sheets", _import_csv, store_opts)
    import_parser.add_argument("sheets", nargs="+", help=_CSV_PATHS_HELP)
    import_parser.add_argument(
        "--import-id", required=True, help="reuse it to retry a stopped import"
    )

    rebuild_parser = add_command(
        "rebuild", _rebuild_store, store_opts, label_opts, zone_opts
    )
    rebuild_parser.add_argument(
        "--sheets", nargs="+", required=True, help=_CSV_PATHS_HELP
    )
    rebuild_parser.add_argument("--inbox", required=True, help=_INBOX_PATH_HELP)

    incremental_parser = add_command(
        "catch-up-sheets", _import_csv_incremental, store_opts
    )
    incremental_parser.add_argument("sheets", nargs="+", help=_CSV_PATHS_HELP)

    close_parser = add_command(
        "close-books",
        _run_period_close,
        store_opts,
        label_opts,
        zone_opts,
        as_of_opts,
        period_opts,
    )
    close_parser.add_argument("inbox", help=_INBOX_PATH_HELP)

    purge_parser = add_command("purge", _purge_inactive_customers, store_opts)
    purge_parser.add_argument(
        "--inactive-since", type=date.fromisoformat, required=True
    )

    report_parser = add_command(
        "report", _run_report, store_opts, as_of_opts, period_opts
    )
    report_parser.add_argument(
        "--csv", action="store_true", help="also write the three CSV extracts"
    )

    pack_parser = add_command("pack", _pack_inbox)
    pack_parser.add_argument("inbox", help=_INBOX_PATH_HELP)
    pack_parser.add_argument("table", help="a new path that ends in .parquet")

    query_parser = add_command("query", _run_query, output_opts)
    query_parser.add_argument(
        "name", choices=sorted(discover_queries()), metavar="NAME"
    )
    query_parser.add_argument("folder")

    add_command("show", _show_overview, store_opts, output_opts).add_argument(
        "name", choices=_OVERVIEWS
    )
    add_command("sql", _sql, store_opts, output_opts).add_argument("statement")
    add_command("load-events", _load_events, store_opts, label_opts).add_argument(
        "events"
    )
    add_command(
        "stream-mail", _stream_mail, store_opts, label_opts, zone_opts, stream_opts
    ).add_argument("inbox")
    add_command(
        "stream-events", _stream_events, store_opts, label_opts, stream_opts
    ).add_argument("events")
    add_command("adopt", _bootstrap_store, store_opts).add_argument("folder")
    add_command("merge-store", _merge_store, store_opts).add_argument(
        "other", help="it stays unchanged"
    )
    add_command("merge-ledger", _merge_ledger, store_opts).add_argument("updates")
    add_command("backfill", _backfill_labels, store_opts, label_opts)
    add_command("recount", _recompute_totals, store_opts)
    add_command("audit", _audit_store, store_opts)
    add_command("repair", _repair_store, store_opts)
    add_command("compact", _compact_store, store_opts).add_argument(
        "--max-folders", type=int, default=1
    )
    return parser
