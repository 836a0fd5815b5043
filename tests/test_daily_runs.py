"""Compare daily runs with a plain Python reference that processes files sequentially."""

from collections import Counter
from datetime import date, datetime, timezone

from pyspark.sql.functions import lit

from stallbook.plans import daily
from stallbook.plans.mail_load import MailLoader
from stallbook.queries import mail_sql, reports
from stallbook.queries.settings import default_labeller, create_store
from stallbook.queries.shared_sql import labelled
from stallbook.schemas import CORE_TABLES, RAW_FILES_SCHEMA, RUN_LOG
from stallbook.sources.raw_files import open_mails
from stallbook.sources.tables import TableFolder
from tests.samples import sale, sale_mail, write_tables
from tests.support import (
    to_multiset,
    make_df,
    collect_tuples,
    run_sql,
    count_shuffled_values,
    stop_before_commit,
    read_table_rows,
)

MARCH = datetime(2024, 3, 1)


class Shop:
    """In-memory reference model of the four core tables."""

    def __init__(self, folder):
        names_by_id = dict(read_table_rows(folder, "shop_customers"))
        self.customers = set(names_by_id.values())
        self.facts = {
            (kind, row.id): row._asdict()
            | {"customer": names_by_id.get(getattr(row, "customer_id", ""))}
            for kind in ("sale", "purchase")
            for row in read_table_rows(folder, f"shop_{kind}s")
        }
        self.ledger = {
            row.file_path: (
                row.mail_id,
                [("sale", row.sale_id), ("purchase", row.purchase_id)],
            )
            for row in read_table_rows(folder, "mail_ingests")
        }

    def load(self, mails):
        id_counts = Counter(id_ for id_, _ in self.ledger.values())
        outcomes = Counter()
        reparsed_ids = set()
        known_mails = [mail for mail in mails if mail["file_path"] in self.ledger]
        new_mails = [mail for mail in mails if mail["file_path"] not in self.ledger]
        for mail in [
            m
            for m in known_mails
            if any(map(self.is_open, self.ledger[m["file_path"]][1]))
        ]:
            new_id, (old_id, fact_keys) = (
                mail["mail_id"],
                self.ledger[mail["file_path"]],
            )
            if (
                mail["reason"]
                or id_counts[new_id] > (new_id == old_id)
                or new_id in reparsed_ids
            ):
                outcomes["failed"] += 1
                continue
            for fact_key in fact_keys:
                self.facts.pop(fact_key, None)
            reparsed_ids.add(new_id)
            outcomes["reparsed"] += self.book(mail)
        ingested_ids = {mail_id for mail_id, _ in self.ledger.values()} - {None}
        for mail in new_mails:
            if mail["mail_id"] not in ingested_ids and mail["reason"]:
                outcomes["failed"] += 1
            elif mail["mail_id"] not in ingested_ids:
                ingested_ids.add(mail["mail_id"])
                outcomes["inserted"] += self.book(mail)
        outcomes["skipped"] = len(mails) - outcomes.total()
        return len(mails), *(
            outcomes[n] for n in ("inserted", "reparsed", "skipped", "failed")
        )

    def is_open(self, fact_key):
        labels = ["category", "profession"] if fact_key[0] == "sale" else ["category"]
        return fact_key in self.facts and any(
            self.facts[fact_key][label] is None for label in labels
        )

    def book(self, mail):
        fact_key = (mail["kind"], object())
        self.facts[fact_key], self.ledger[mail["file_path"]] = mail, (
            mail["mail_id"],
            [fact_key],
        )
        self.customers |= {mail["customer"]} - {None}
        return 1

    def figures(self, since):
        sales = [fact for (kind, _), fact in self.facts.items() if kind == "sale"]
        row_counts = (
            len(sales),
            len(self.facts) - len(sales),
            len(self.customers),
            len(self.ledger),
        )
        customer_spend = sum(
            fact["amount"] for fact in sales if fact["customer"] is not None
        )
        return (
            *row_counts,
            customer_spend,
            sum(fact["amount"] for fact in sales if fact["sale_date"] >= since),
        )


def load_parsed_mails(folder):
    query = f"""WITH {mail_sql.PARSED_MAIL_CTES} FROM ({labelled("usable")})
        UNION ALL BY NAME FROM mails WHERE reason IS NOT NULL"""
    columns, rows = run_sql(folder, query)
    mails = (dict(zip(columns, row)) for row in rows)
    return sorted(mails, key=lambda mail: mail["file_path"].split("/"))


def reference_daily_runs(folder):
    mtimes = {
        file.file_path: file.file_mtime
        for file in read_table_rows(folder, "mail_files")
    }
    shop = Shop(folder)
    mails = load_parsed_mails(folder)
    for day in (15, 16, 17):
        cutoff = datetime(2025, 10, day + 1, tzinfo=timezone.utc).timestamp()
        counts = shop.load(
            [mail for mail in mails if mtimes[mail["file_path"]] < cutoff or day == 17]
        )
        yield date(2025, 10, day), *counts, *shop.figures(datetime(2024, 10, day))


def test_three_daily_runs_match_reference(spark, medium_tables):
    assert to_multiset(reports.daily_runs(spark, medium_tables)) == to_multiset(
        reference_daily_runs(medium_tables)
    )


def test_malformed_mail_loads_match_reference(spark, odd_tables, as_on_a_cluster):
    tables = TableFolder(spark, odd_tables)
    shop = Shop(odd_tables)
    loader = MailLoader(create_store(tables, *CORE_TABLES), default_labeller(tables))
    for _ in range(2):
        assert collect_tuples(loader.load(tables.inbox).triaged.tally()) == [
            shop.load(load_parsed_mails(odd_tables))
        ]


def test_mail_is_skipped_after_another_mail_replaces_its_linked_fact(spark, tmp_path):
    rows = {
        "shop_customers": [(1, "Ann")],
        "shop_sales": [sale(1, MARCH)],
        "mail_ingests": [(n, str(n), f"{n}.mail", 1, MARCH, 1, None) for n in (1, 2)],
        "mail_files": [("1.mail", 1, sale_mail(1, item="Club")), ("2.mail", 1, b"2")],
    }
    tables = TableFolder(spark, write_tables(tmp_path, rows))
    loader = MailLoader(create_store(tables, *CORE_TABLES))
    for expected_outcome in ("failed", "skipped"):
        outcomes = loader.load(tables.inbox).outcomes.orderBy("file_path")
        assert collect_tuples(outcomes, "outcome") == [
            ("reparsed",),
            (expected_outcome,),
        ]


def test_interrupted_runs_recover_idempotently_and_overwrite_report_in_place(
    store, tmp_path
):
    def run_day(day):
        mails = [(f"{n}.mail", 1, sale_mail(n)) for n in range(day)]
        inbox = make_df(store.spark, RAW_FILES_SCHEMA, mails)
        return daily.run_day(
            inbox, MailLoader(store), date(2024, 3, day), str(report_path)
        )

    report_path = tmp_path / "my reports" / "shop.md"
    with stop_before_commit(2):
        run_day(1)
    assert "| total revenue | 1,500 |" in report_path.read_text()
    second_day_row = (date(2024, 3, 2), 2, 1, 0, 1, 0, 2, 0, 1, 2, 3000, 3000)
    assert collect_tuples(run_day(2)) == [second_day_row]
    assert report_path.read_text().count("| total revenue |") == 1
    assert "| total revenue | 3,000 |" in report_path.read_text()

    version = store.snapshot().version
    assert collect_tuples(run_day(1)) == [
        (date(2024, 3, 1), 1, 1, 0, 0, 0, 1, 0, 1, 1, 1500, 1500)
    ]
    assert collect_tuples(run_day(2)) == [second_day_row]
    assert (store.snapshot().version, store.read(RUN_LOG).count()) == (version, 2)


def test_rescan_shuffles_content_of_selected_mails_only(spark, as_on_a_cluster):
    mails = [(f"{n}.mail", 1, sale_mail(n)) for n in range(400)]
    selected_paths = make_df(spark, "file_path string", [("7.mail",)])
    opened_mails = open_mails(
        make_df(spark, RAW_FILES_SCHEMA, mails), selected_paths, lit(True)
    )
    assert collect_tuples(opened_mails) == [("7.mail", sale_mail(7))]
    assert count_shuffled_values(opened_mails)["content"] == 1
