"""Test mail parsing with synthetic mails, most of them deliberately malformed."""

from datetime import datetime

from stallbook.operators.mail import parse_mails, with_envelope
from stallbook.schemas import RAW_FILES_SCHEMA
from tests.samples import NO_BREAK_SPACE, mail, purchase_mail, sale_mail
from tests.support import make_df, collect_tuples

MARCH = datetime(2024, 3, 1)
TRADE_COLUMNS = (
    "mail_id",
    "kind",
    "sale_date",
    "vendor",
    "item",
    "customer",
    "amount",
    "reason",
)


def files(spark, *contents):
    return make_df(
        spark,
        RAW_FILES_SCHEMA,
        [(f"{n}.mail", 0, data) for n, data in enumerate(contents)],
    )


def test_parsing_ignores_line_endings_padding_and_invalid_bytes(spark):
    clean_mail = sale_mail(1001)
    variants = [
        clean_mail.replace(b"\n", line_ending)
        for line_ending in (b"\r", b"\r\n", b" \t\n\n\xc2\xa0")
    ]
    variants += [clean_mail, clean_mail.replace(b"Rifle", b"Ri\xfffle")]
    expected = (
        "1001",
        "sale",
        MARCH,
        "North Weapons",
        "Laser Rifle",
        "Ann",
        1500,
        None,
    )
    assert (
        collect_tuples(parse_mails(files(spark, *variants)), *TRADE_COLUMNS)
        == [expected] * 5
    )


def test_field_matching_is_non_greedy_and_preserves_case(spark):
    cases = {
        sale_mail(1, item="Guide to Maps"): (
            "North Weapons",
            "Guide",
            "Maps to Ann",
            1500,
        ),
        sale_mail(1, item="Table for 2"): ("North Weapons", "Table for 2", "Ann", 1500),
        sale_mail(1, item=" ", amount=2**63 - 1): (
            "North Weapons",
            "",
            "Ann",
            2**63 - 1,
        ),
        sale_mail(1, item="a\x85$1\\"): ("North Weapons", "a\x85$1\\", "Ann", 1500),
        mail(1, f"Re: VENDOR:A\tHAS SOLD B{NO_BREAK_SPACE}TO C FOR 07 CREDITS!"): (
            "A",
            "B",
            "C",
            7,
        ),
        purchase_mail(1, item=' 9" Dirk | Tag '): (
            "South Supply",
            '9" Dirk | Tag',
            None,
            400,
        ),
    }
    parsed = parse_mails(files(spark, *cases))
    assert collect_tuples(parsed, "vendor", "item", "customer", "amount") == list(
        cases.values()
    )


def test_invalid_mail_gets_first_applicable_reject_reason(spark):
    cases = {
        b"": "too_few_lines",
        sale_mail(1, time="soon").replace(b"Thank you.", b" "): "too_few_lines",
        sale_mail(1, time="TIMESTAMP: soon", event="Other"): "missing_timestamp",
        sale_mail(1, time="TIMESTAMP: ١٢٣"): "missing_timestamp",
        sale_mail(
            1, time="TIMESTAMP: 253402300800", event="Other"
        ): "invalid_timestamp",
        sale_mail(1, time="TIMESTAMP: " + "9" * 40): "invalid_timestamp",
        sale_mail(1, event="vendor sale complete"): "unknown_event",
        sale_mail(1, amount="1,500"): "bad_sale_body",
        sale_mail(1, amount=2**63): "bad_sale_body",
        purchase_mail(
            1, event="Vendor Item Purchased Vendor Sale Complete"
        ): "bad_sale_body",
        purchase_mail(1).replace(b'"', b""): "bad_purchase_body",
        purchase_mail(1).replace(b" from", b"  from"): "bad_purchase_body",
    }
    assert [
        r for (r,) in collect_tuples(parse_mails(files(spark, *cases)), "reason")
    ] == [*cases.values()]


def test_long_near_match_body_is_rejected_without_catastrophic_backtracking(spark):
    near_matches = [
        mail(1, "Vendor: a has sold b to c for " * 20_000),
        purchase_mail(
            1, item='You have won the auction of "a" from "b' * 20_000, amount="x"
        ),
    ]
    reasons = collect_tuples(parse_mails(files(spark, *near_matches)), "reason")
    assert reasons == [("bad_sale_body",), ("bad_purchase_body",)]


def test_time_zone_is_configurable(spark):
    envelopes = with_envelope(files(spark, sale_mail(1)), "America/New_York")
    assert collect_tuples(envelopes, "sale_date") == [(datetime(2024, 2, 29, 19),)]
