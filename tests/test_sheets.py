"""Test CSV sheet imports on synthetic data, including deliberately malformed files."""

from collections import Counter, defaultdict
from datetime import datetime
from random import Random

import pytest

from stallbook.operators.sheets import parse_sheets, sheet_rejects, sheet_sales
from stallbook.plans.mail_load import MailLoader
from stallbook.plans.rebuild import rebuild
from stallbook.plans.sheet_import import catch_up_from_sheets, import_sheets
from stallbook.queries import mail_sql, sheets
from stallbook.schemas import (
    CORE_TABLES,
    CUSTOMERS,
    SALES,
    SHEET_FILES_SCHEMA,
    SHEET_REJECTS,
)
from stallbook.sources.raw_files import read_sheets
from stallbook.sources.sheet_ranges import read_in_ranges
from stallbook.sources.store import Store
from stallbook.sources.tables import TableFolder
from tests import brute_force
from tests.samples import HEADER
from tests.support import (
    to_multiset,
    make_df,
    collect_tuples,
    run_sql,
    stop_before_commit,
    read_table_rows,
)

SHEET = f"""{HEADER}
03/14/23,Kits,ann,"Kit, large","120,000",Artisan,Kit
3/4/69, Kits ,Ann,Kit,12.99,,
03/04/68,,Bo,Kit,-0.9,,
03/04/2023,Kits,Bo,Kit,5,,
02/30/23,Kits,Bo,Kit,5,,
03/04/23,Kits,Bo,Kit,12d,,
03/04/23,Kits,Cy,Kit,-5,,
03/04/23,Kits,Bo,Kit,5
03/04/23,Kits,Bo,Kit,1e3,Artisan,,extra
"""


@pytest.fixture(params=["medium_tables", "odd_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_each_record_is_parsed_as_sale_or_rejected_with_reason(spark):
    records = parse_sheets(
        make_df(spark, SHEET_FILES_SCHEMA, [("a.csv", SHEET)])
    ).orderBy("record_number")
    assert collect_tuples(sheet_sales(records).drop("file_path")) == [
        (
            1,
            datetime(2023, 3, 14),
            "Kits",
            "Kit, large",
            "ann",
            120000,
            "Artisan",
            "Kit",
        ),
        (2, datetime(1969, 3, 4), "Kits", "Kit", "Ann", 12, None, None),
        (3, datetime(2068, 3, 4), "", "Kit", "Bo", 0, None, None),
        (9, datetime(2023, 3, 4), "Kits", "Kit", "Bo", 1000, "Artisan", None),
    ]
    reasons = [reason for (reason,) in collect_tuples(sheet_rejects(records), "reason")]
    assert reasons == [
        "bad_date",
        "bad_date",
        "bad_price",
        "negative_amount",
        "missing_field",
    ]


def test_parser_matches_python_csv_module_on_random_input(spark):
    rng = Random(4)
    tokens = [
        '"',
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\r\n",
        "\r",
        " ",
        "a",
        "5",
        "1/1/22",
        "🎂",
    ]
    files = [
        (str(n), HEADER + "\n" + "".join(rng.choices(tokens, k=40)))
        for n in range(1500)
    ]
    files += [("empty", ""), ("long", f'{HEADER}\n1/1/22,"' + 'a""\n' * 30_000)]
    records = parse_sheets(make_df(spark, SHEET_FILES_SCHEMA, files))
    sales, rejects = brute_force.read_sheets(files)
    assert to_multiset(sheet_sales(records).drop("record_number")) == to_multiset(sales)
    assert to_multiset(sheet_rejects(records).drop("record_number")) == to_multiset(
        rejects
    )


def test_imported_and_rejected_records_match_reference_parser(spark, folder):
    sales, rejects = brute_force.read_sheets(read_table_rows(folder, "csv_files"))
    assert to_multiset(sheets.csv_import(spark, folder)) == to_multiset(sales)
    assert to_multiset(sheets.csv_rejects(spark, folder)) == to_multiset(rejects)


def test_overlap_counts_each_record_once(spark, folder):
    files = read_table_rows(folder, "csv_files")
    customer_names = dict(read_table_rows(folder, "shop_customers"))
    stored_keys = {
        (s.sale_date, s.vendor, s.item, customer_names.get(s.customer_id), s.amount)
        for s in read_table_rows(folder, "shop_sales")
    }
    trades_by_file = {path: [] for path, _ in files}
    for path, *trade in brute_force.read_sheets(files)[0]:
        trades_by_file[path].append(tuple(trade[:5]))
    file_counts = Counter(
        trade for trades in trades_by_file.values() for trade in set(trades)
    )
    expected = []
    for path, trades in trades_by_file.items():
        matched_amounts = [trade[4] for trade in trades if trade in stored_keys]
        cross_file_count = sum(file_counts[trade] > 1 for trade in trades)
        expected.append(
            (
                path,
                len(trades),
                len(matched_amounts),
                sum(matched_amounts),
                cross_file_count,
            )
        )
    assert any(row[2] for row in expected) and any(row[4] for row in expected)
    assert to_multiset(sheets.csv_overlap(spark, folder)) == to_multiset(expected)


def test_retry_is_idempotent_but_new_import_appends_duplicates(store, tmp_path):
    sheet = tmp_path / "sales.csv"
    sheet.write_text(SHEET)
    with stop_before_commit():
        import_sheets(str(sheet), store, "first")
    assert import_sheets(str(sheet), store, "first").counts() == {
        "imported": 4,
        "skipped": 5,
    }
    assert import_sheets(str(sheet), store, "first").already_done
    assert (store.read(SALES).count(), store.read(SHEET_REJECTS).count()) == (4, 5)

    import_sheets([str(sheet)], store, "second")
    assert len(to_multiset(store.read(SALES), "id")) == 8
    assert to_multiset(store.read(CUSTOMERS).drop("id")) == to_multiset(
        [("ann", 240000, 2), ("Ann", 24, 2), ("Bo", 2000, 4)]
    )


def test_rebuild_merges_customers_from_sheets_and_mail(spark, folder):
    trades_by_customer = defaultdict(list)
    imported, _ = brute_force.read_sheets(read_table_rows(folder, "csv_files"))
    for _, sale_date, _, _, name, amount, *_ in imported:
        trades_by_customer[name].append((sale_date, amount, "sheet"))
    mail_sales_sql = f"SELECT customer, sale_date, amount FROM ({mail_sql.MAIL_INGEST}) WHERE kind = 'sale'"
    for name, sale_date, amount in run_sql(folder, mail_sales_sql)[1]:
        trades_by_customer[name].append((sale_date, amount, "mail"))
    expected = []
    for name, trades in trades_by_customer.items():
        sale_dates, amounts, sources = zip(*trades)
        source_counts = sources.count("sheet"), sources.count("mail")
        expected.append(
            (
                name,
                sum(amounts),
                len(trades),
                *source_counts,
                min(sale_dates),
                max(sale_dates),
            )
        )
    assert to_multiset(sheets.rebuild_from_sources(spark, folder)) == to_multiset(
        expected
    )


def test_restarted_rebuild_matches_uninterrupted_rebuild(spark, odd_tables, tmp_path):
    tables = TableFolder(spark, odd_tables)

    def run_rebuild(store_name):
        loader = MailLoader(
            Store(spark, str(tmp_path / store_name)), clock=lambda: datetime(2025, 1, 1)
        )
        return rebuild(tables.sheets, tables.inbox, loader)

    baseline = run_rebuild("unbroken")
    with stop_before_commit(baseline.version):
        run_rebuild("broken")
    restarted = run_rebuild("broken")
    assert all(
        to_multiset(restarted.read(table)) == to_multiset(baseline.read(table))
        for table in CORE_TABLES
    )
    assert max(to_multiset(baseline.read(SALES), "id").values()) == 1
    assert run_rebuild("broken").version == restarted.version


def test_rebuild_rejects_store_with_unrelated_commits(spark, odd_tables, store):
    tables = TableFolder(spark, odd_tables)
    store.snapshot().commit()
    with pytest.raises(ValueError):
        rebuild(tables.sheets, tables.inbox, MailLoader(store))


@pytest.mark.parametrize(
    ("piece_size", "range_bytes"), [(1, 9999), (50, 9999), (9, 1), (40, 97)]
)
def test_chunked_read_matches_whole_file_parse(
    spark, tmp_path, piece_size, range_bytes
):
    rng = Random(piece_size)
    tokens = [
        '"',
        '""',
        ",",
        "\n",
        "\r\n",
        "\r",
        "é",
        "\ufeff",
        "\n1/2/23,Kits,Ann,Kit,5,,\n",
    ]
    headers = [HEADER, f"\ufeff{HEADER}", f"\n\n{HEADER}", f"\ufeff\ufeff{HEADER}", ""]
    texts = [
        "",
        *(f"{header}\n" + "".join(rng.choices(tokens, k=60)) for header in headers * 4),
    ]
    for i, text in enumerate(texts):
        (tmp_path / f"{i}.csv").write_bytes(text.encode())
    chunks = read_sheets(
        spark, str(tmp_path), piece_size=piece_size, range_bytes=range_bytes
    )
    whole_files = [(f"file:{tmp_path}/{i}.csv", text) for i, text in enumerate(texts)]
    assert chunks.count() > 2 * len(texts)
    assert to_multiset(parse_sheets(chunks)) == to_multiset(
        parse_sheets(make_df(spark, SHEET_FILES_SCHEMA, whole_files))
    )


def test_parallel_read_handles_quoted_field_spanning_byte_ranges(spark, tmp_path):
    lines = ['1/2/23,Kits,Ann,9" Kit,5,,'] * 300
    escaped_field = "\n".join(lines).replace('"', '""')
    text = "\r\n".join(
        [HEADER, *lines, f'1/3/23,Kits,Bo,"{escaped_field}",7,,', *lines]
    )
    (tmp_path / "all.csv").write_bytes(text.encode())
    path = f"file:{tmp_path}/all.csv"
    files = make_df(spark, "file_path string, size bigint", [(path, len(text))])
    chunks = read_in_ranges(files, range_bytes=1000, piece_size=1 << 20)
    assert len(to_multiset(chunks.selectExpr("spark_partition_id()"))) > 1
    assert to_multiset(parse_sheets(chunks)) == to_multiset(
        parse_sheets(make_df(spark, SHEET_FILES_SCHEMA, [(path, text)]))
    )


def test_catch_up_inserts_only_missing_rows_up_to_max_count_per_sheet(spark, store):
    def make_sheets_df(**files):
        rows = [
            (name, "\n".join([HEADER, *records])) for name, records in files.items()
        ]
        return make_df(spark, SHEET_FILES_SCHEMA, rows)

    kit = "1/2/23,Kits,Ann,Kit,5,,"
    cake = "1/3/23,Food,Bo,Cake,70,Chef,"
    import_sheets(make_sheets_df(old=[kit]), store, "old")
    overlapping = make_sheets_df(
        b=[kit, kit + "Tools", kit, cake, "Total"], a=[kit, kit, cake]
    )
    first_run = catch_up_from_sheets(overlapping, store)
    columns = [
        "item",
        "file_path",
        "in_sheets",
        "stored_before",
        "added",
        "stored_after",
    ]
    assert to_multiset(first_run.sales, *columns) == to_multiset(
        [("Kit", "b", 3, 1, 2, 3), ("Cake", "a", 1, 0, 1, 1)]
    )
    assert first_run.counts() == {"added": 3, "present": 4, "rejected": 1}
    assert catch_up_from_sheets(overlapping, store).counts()["added"] == 0
    assert to_multiset(store.read(CUSTOMERS).drop("id")) == to_multiset(
        [("Ann", 15, 3), ("Bo", 70, 1)]
    )
    assert store.read(SHEET_REJECTS).count() == 1
