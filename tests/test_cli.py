"""End-to-end CLI tests on synthetic mails and CSV sheets."""

import json
import shlex

import pytest

from stallbook.cli import main
from stallbook.schemas import EVENT_LEDGER, LEDGER, SALES
from stallbook.sources.store import Store
from stallbook.streaming.views import VISITS
from tests.samples import EPOCH, HEADER, sale_mail


@pytest.fixture
def run(spark, capsys):
    def run_command(command):
        main(shlex.split(command), spark)
        return capsys.readouterr().out

    return run_command


def test_pipeline_from_raw_files_to_recommendations_and_report(run, tmp_path):
    (tmp_path / "inbox").mkdir()
    for mail_id in (1, 2):
        (tmp_path / "inbox" / f"{mail_id}.mail").write_bytes(
            sale_mail(mail_id, item="Club | Me")
        )
    (tmp_path / "old.csv").write_text(
        f'{HEADER}\n1/2/23,Kits,Ann,Kit,"1,000",,\nTotal\n'
    )
    rule = {"priority": 1, "kind": "sale", "profession": "Smith", "category": "Blunt"}
    (tmp_path / "rules.json").write_text(json.dumps(rule))
    store_arg = f"--store {tmp_path}/store"
    label_args = f"--rules {tmp_path}/rules.json --tag me"

    import_command = f"import-sheets {tmp_path}/old.csv {store_arg} --import-id old"
    assert run(import_command) == "imported: 1, skipped: 1\n"
    assert "nothing was added" in run(import_command)
    assert run(f"pack {tmp_path}/inbox {tmp_path}/inbox.parquet") == "packed: 2\n"

    recommend_args = "--recommend --as-of 2024-03-05 --profession Smith"
    output = run(
        f"daily {tmp_path}/inbox.parquet {store_arg} {label_args} {recommend_args}"
    )
    assert "found: 2, inserted: 2, skipped: 0, failed: 0" in output
    assert "|Club|2   |3000" in output and "|Blunt" in output

    run(f"report {store_arg} --out {tmp_path}/report --ytd --all")
    (report_path,) = tmp_path.glob("report/edition-*/all-history.md")
    assert "| total revenue | 4,000 |" in report_path.read_text()
    assert (tmp_path / "report" / "report.md").read_text() == report_path.read_text()
    assert "|Ann |4000" in run(
        f"sql {store_arg} 'SELECT name, total_spent FROM shop_customers'"
    )
    assert "|1333.33" in run(f"show customer-kpis {store_arg}")


def test_loads_merges_and_backtests_two_stores(run, tmp_path):
    for shop, mail_ids in {"north": (1, 2), "south": (2, 3)}.items():
        (tmp_path / shop).mkdir()
        for mail_id in mail_ids:
            time = f"TIMESTAMP: {EPOCH + mail_id * 86400}"
            (tmp_path / shop / f"{mail_id}.mail").write_bytes(
                sale_mail(mail_id, time=time)
            )
        run_day_args = f"--store {tmp_path}/{shop}-store --as-of 2024-03-05 --out {tmp_path}/{shop}.md"
        assert "found: 2, inserted: 2" in run(
            f"run-day {tmp_path}/{shop} {run_day_args}"
        )

    store_arg = f"--store {tmp_path}/north-store"
    assert "shop_sales: 1 added, 1 present" in run(
        f"merge-store {tmp_path}/south-store {store_arg}"
    )
    assert "|  recent|    1|  1.0|" in run(f"backtest {store_arg}")


def test_maintenance_commands_on_adopted_store(run, odd_tables, store):
    store_arg = f"--store '{store.root}'"
    run(f"adopt {odd_tables} {store_arg}")
    assert "link_count" in run(f"audit {store_arg}")
    assert (
        run(f"backfill {store_arg} --rules {odd_tables}/label_rules.parquet")
        != "labelled: 0\n"
    )
    assert (
        run(f"merge-ledger {odd_tables}/ledger_updates.parquet {store_arg}")
        != "changed: 0\n"
    )
    run(f"stream-events {odd_tables}/trade_events.parquet {store_arg}")
    run(f"load-events {odd_tables}/trade_events.parquet {store_arg}")
    run(f"recount {store_arg}")
    run(f"compact {store_arg}")
    snapshot = store.snapshot()
    months = [partition.part for partition in snapshot.partitions(SALES)]
    assert len(months) == len(set(months))
    visit_sale_count = sum(visit.sales for visit in snapshot.read(VISITS).collect())
    assert (
        visit_sale_count == snapshot.read(EVENT_LEDGER).dropna(subset="sale_id").count()
    )
    assert "first 50 rows; --out writes them all" in run(
        f"sql {store_arg} 'TABLE shop_sales'"
    )
    assert "violations left: 0" in run(f"repair {store_arg}")
    assert "shop_sales: " in run(f"purge {store_arg} --inactive-since 2999-01-01")


def test_streaming_after_rebuild_ingests_no_new_mail(run, odd_tables, store):
    inbox = f"{odd_tables}/mail_files.parquet"
    run(
        f"rebuild --store '{store.root}' --sheets {odd_tables}/csv_files.parquet --inbox {inbox}"
    )
    initial_count = store.read(LEDGER).count()
    run(f"stream-mail {inbox} --store '{store.root}'")
    assert store.read(LEDGER).count() == initial_count > 0


def test_builtin_query_writes_parquet_output(spark, run, odd_tables, tmp_path):
    run(f"query customer_totals {odd_tables} --out {tmp_path}/totals")
    assert spark.read.parquet(f"{tmp_path}/totals").count() == 10


def test_missing_sheet_exits_with_error_and_leaves_store_unchanged(
    spark, run, capsys, tmp_path
):
    with pytest.raises(SystemExit) as exc_info:
        run(f"import-sheets {tmp_path}/gone.csv --store {tmp_path}/store --import-id a")
    assert exc_info.value.code == 1 and "gone.csv" in capsys.readouterr().err
    assert Store(spark, f"{tmp_path}/store").snapshot().version == 0


def test_report_fails_on_nonexistent_store(run, capsys, tmp_path):
    with pytest.raises(SystemExit):
        run(f"report --store {tmp_path}/stroe --out {tmp_path}/report")
    assert "no store" in capsys.readouterr().err
