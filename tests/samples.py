"""Synthetic mails, CSV sheets and trades for tests. Many are intentionally malformed."""

from datetime import datetime, timedelta
from random import Random

import pyarrow.parquet as pq

from tests.support import TABLE_SCHEMAS, arrow_table

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
HEADER = "Date,Vendor,Customer,Item,Price,Profession,Category"

# 2024-03-01 00:00:00 UTC
EPOCH = 1709251200

RULES = [
    (10, "sale", "Weapons", ["rifle", None], "Smith", "Rifle"),
    (20, "sale", "weapons", ["laser rifle"], "Smith", "Laser"),
    (30, "sale", "weapons", [None], "Smith", "Never"),
    (40, "sale", "weapons", [], "Smith", None),
    (50, "sale", "STRASSE", None, None, "Street"),
    (60, "sale", None, ["[x].", "ключ"], "Finder", "Key"),
    (70, "purchase", None, ["ore"], "Ignored", "Ore"),
    (80, "purchase", "weapons", [], None, None),
    (90, "Sale", None, [], "Wrong", "Kind"),
]

_VENDORS = ["North Weapons", "Große Straße", "Stall", "", " ", "WEAPONS, Straße"]
_ITEMS = [
    *[
        "Laser Rifle",
        "laser rifle",
        "Laser  Rifle",
        "Laser Rifl",
        "Club",
        "Store Ore",
        "",
        " ",
    ],
    *[
        "Ключ 🎂",
        "Ключ 🎁",
        "Tape [x].",
        "Tape xy",
        '9" Dirk',
        "Guide to Maps",
        "Table for Two",
    ],
]
_TAGS = ["", "", " | Orvex", f"|orvex{NO_BREAK_SPACE}", " | Orvex | ORVEX", " | Other"]
_NAMES = [
    "Ann",
    "ann",
    " Ann",
    "Bo",
    "Zoë",
    "ZOË",
    "Cy\tDoe",
    f"cy{NO_BREAK_SPACE} doe",
    "",
    "O'Day, Jr",
]
_NEW_NAMES = ["Dee", "Eli"]
_JUNK_BYTES = [b"\xff", b"\xe2\x82", b"\xed\xa0\x80", b"  "]
_EDGE_CASE_DATES = ["3/4/69", "03/04/68", "2/30/23", " 1/1/25", "1/1/2025", ""]
_EDGE_CASE_PRICES = [
    "1,000",
    ' "7" ',
    "1e3",
    "-0.9",
    "+.5",
    "5.",
    "-1",
    "12d",
    "NaN",
    "1e19",
    "",
]
_PROFESSIONS = [
    None,
    "Healer",
    "Healer",
    "Breeder",
    "Forger",
    "(unknown)",
    "Uncategorized",
    "",
]
_CATEGORIES = [
    None,
    "Boost",
    "Boost",
    "boost",
    "(uncategorized)",
    "",
    ' a,"b"\r\n|c ',
    "\\N",
]


def mail(mail_id, body, event="Vendor Sale Complete", time=f"TIMESTAMP: {EPOCH}"):
    return "\n".join(
        [str(mail_id), "auctioneer", event, time, body, "Thank you.", ""]
    ).encode()


def sale_mail(
    mail_id,
    item="Laser Rifle",
    customer="Ann",
    amount=1500,
    vendor="North Weapons",
    **lines,
):
    body = f"Vendor: {vendor} has sold {item} to {customer} for {amount} credits."
    return mail(mail_id, body, **lines)


def purchase_mail(
    mail_id, item="Blood Sample", vendor="South Supply", amount=400, **lines
):
    body = f'You have won the auction of "{item}" from "{vendor}" for {amount} credits.'
    return mail(mail_id, body, **{"event": "Vendor Item Purchased", **lines})


def sale(
    sale_id,
    when,
    item="Rifle",
    customer=1,
    amount=100,
    vendor="Shop",
    profession=None,
    category=None,
):
    """Build a sales table row; ``when`` is a datetime or an ISO 8601 string."""
    when = datetime.fromisoformat(when) if isinstance(when, str) else when
    return (sale_id, when, vendor, item, customer, amount, profession, category)


def write_tables(output_dir, rows_by_table):
    """Write every input table as Parquet and return the directory. Omitted tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, rows_by_table.get(name, [])),
            f"{output_dir}/{name}.parquet",
        )
    return str(output_dir)


def random_tables(seed):
    """Generate small, low-cardinality tables with many duplicates, ties and conflicts."""
    rng = Random(seed)
    folders = ["box", "box-old", "box/deep", "Box é 100%", "box.d"]
    paths = [f"{folder}/{number}.mail" for folder in folders for number in range(60)]
    inbox = rng.sample(paths, 220) + ["box/1.MAIL", "box/1.mail.bak", "box/2.email"]
    files = [
        (path, rng.randrange(4), random_mail(rng, rng.randrange(110))) for path in inbox
    ]
    ids_by_path = {
        path: content.split(b"\n")[0].decode(errors="ignore")
        for path, _, content in files
    }

    def random_mail_id(path):
        return rng.choice(
            [ids_by_path.get(path), ids_by_path.get(path), str(rng.randrange(130))]
        )

    def random_foreign_keys():
        sale_id = rng.randrange(620)
        purchase_id = rng.randrange(110)
        valid = [(sale_id, None)] * 5 + [(None, purchase_id)] * 3
        invalid = [(sale_id, purchase_id), (None, None)]
        return rng.choice(valid + invalid)

    return {
        "mail_files": files,
        "csv_files": [
            (f"sheets/{n}.csv", random_sheet(Random(seed + n % 37))) for n in range(40)
        ],
        "trade_events": random_events(rng, 500),
        "label_rules": RULES,
        "shop_sales": _random_sales(rng),
        "shop_purchases": [
            (
                n,
                _random_time(rng),
                rng.choice(_ITEMS),
                rng.choice(_VENDORS),
                _random_amount(rng),
                rng.choice(_CATEGORIES),
            )
            for n in range(100)
        ],
        "shop_customers": list(enumerate(_NAMES)),
        "mail_ingests": [
            (
                n,
                random_mail_id(path),
                path,
                rng.randrange(3),
                _random_time(rng),
                *random_foreign_keys(),
            )
            for n, path in enumerate(rng.sample(paths, 130))
        ],
        "ledger_updates": [
            (
                n - 20,
                _random_time(rng),
                path,
                random_mail_id(path),
                rng.randrange(9),
                *random_foreign_keys(),
            )
            for n, path in enumerate(rng.choices(paths[::4], k=200))
        ],
    }


def random_mail(rng, mail_id):
    epoch = 1760000000 - rng.randrange(90) * 86400
    timestamp_lines = [f"TIMESTAMP: {epoch}"] * 20 + [
        f"at timestamp: soon, TimeStamp:{NO_BREAK_SPACE}00{epoch} sharp",
        "TIMESTAMP: soon",
        f"TIMESTAMP: {epoch}000",
        f"TIMESTAMP: {'9' * 30}",
    ]
    trade = {
        "item": rng.choice(_ITEMS) + rng.choice(_TAGS),
        "vendor": rng.choice(_VENDORS),
        "amount": rng.choice([5, 5, 0, 70, "007", 2**40] * 3 + ["1,500", 2**63, -5]),
        "time": rng.choice(timestamp_lines),
    }
    if rng.random() < 0.1:
        ambiguous_event = "Vendor Item Purchased, Vendor Sale Complete"
        trade["event"] = rng.choice(
            ["vendor sale complete", ambiguous_event, "Auction Outbid"]
        )
    if rng.random() < 0.7:
        content = sale_mail(mail_id, customer=rng.choice(_NAMES + _NEW_NAMES), **trade)
    else:
        content = purchase_mail(mail_id, **trade)
    offset = rng.randrange(len(content))
    malformed = [
        content.replace(b"\n", rng.choice([b"\r", b"\r\n", b"\t\n\n \xc2\xa0"])),
        content[:offset] + rng.choice(_JUNK_BYTES) + content[offset:],
        content[:offset],
        b"",
    ]
    return rng.choices([content, *malformed], [12, 3, 3, 1, 0.3])[0]


def random_sheet(rng):
    columns = rng.choice(
        [HEADER.split(",")] * 3
        + [
            HEADER.split(",")[:5],
            HEADER.split(",")[::-1],
            ["Notes", *HEADER.split(","), "Item"],
        ]
        + [HEADER.replace("Customer", "customer").split(",")]
    )
    values = {
        "Date": ["10/15/24", "1/1/25"] * 9 + _EDGE_CASE_DATES,
        "Vendor": _VENDORS[:3],
        "Customer": _NAMES[:4] + _NEW_NAMES,
        "Item": _ITEMS[:2] * 4 + ['9" Dirk', "Kit,\r\nlarge", ""],
        "Price": ["5"] * 14 + _EDGE_CASE_PRICES,
    }

    def random_record():
        fields = [
            rng.choice(values.get(column, ["", " Kit ", "a,b"])) for column in columns
        ]
        fields = rng.choice(
            [fields] * 10 + [fields[:-1], fields[:2], [*fields, "more"], []]
        )
        quoted = ['"' + field.replace('"', '""') + '"' for field in fields]
        pairs = zip(fields, quoted)
        return ",".join(
            q if "," in raw or rng.random() < 0.1 else raw for raw, q in pairs
        )

    prefix = rng.choice(["", "", BYTE_ORDER_MARK, "\n"])
    suffix = rng.choice(["", "\n", "\n", '\n1/1/25,"unclosed\n1/1/25,a'])
    lines = [",".join(columns), *(random_record() for _ in range(rng.randrange(25)))]
    return prefix + rng.choice(["\n", "\r\n"]).join(lines) + suffix


def random_events(rng, count):
    def maybe_null(value):
        return None if rng.random() < 0.03 else value

    events = [
        (
            number,
            str(rng.randrange(count * 2 // 3)),
            datetime(2025, 10, 1) + timedelta(hours=rng.randrange(60)),
            maybe_null(
                rng.choice(["sale"] * 12 + ["purchase"] * 3 + ["Sale", "refund"])
            ),
            maybe_null(
                datetime(2025, 9, 30, 22)
                + timedelta(days=rng.choice([0, 0, 0, 6, 7, -400]))
                + timedelta(minutes=10 * rng.randrange(24))
            ),
            maybe_null(rng.choice(_VENDORS[:2] * 4 + _VENDORS)),
            maybe_null(rng.choice(_ITEMS) + rng.choice(_TAGS)),
            maybe_null(rng.choice(["Ann"] * 6 + _NAMES + _NEW_NAMES)),
            maybe_null(_random_amount(rng)),
        )
        for number in range(count)
    ]
    return events + rng.choices(events, k=count // 10)


def _random_sales(rng):
    sales = [
        (
            _random_time(rng),
            rng.choice(_VENDORS[:1] * 6 + _VENDORS),
            rng.choice(_ITEMS[:2] * 4 + _ITEMS),
            rng.choice([0] * 8 + [1, 2, 3, 4, 5, 6, 8, 10, 11, rng.randrange(20, 999)]),
            _random_amount(rng),
            rng.choice(_PROFESSIONS),
            rng.choice(_CATEGORIES),
        )
        for _ in range(570)
    ]
    return [
        (sale_id, *row) for sale_id, row in enumerate(sales + rng.choices(sales, k=30))
    ]


def _random_time(rng):
    """Return a timestamp, usually at or near a report window boundary or DST transition."""
    boundaries = [
        "2024-10-15",
        "2025-01-01",
        "2025-09-15",
        "2025-09-01",
        "2025-10-01",
        "2025-10-16",
    ]
    boundaries += [
        "2025-03-09 07:00",
        "2025-09-28 02:30",
        "2025-07-17",
        "2025-04-15",
        "1969-03-04",
    ]
    offsets = [0, 0, 0, -1, 3600, 86400 * rng.randrange(-400, 5)]
    return datetime.fromisoformat(rng.choice(boundaries)) + timedelta(
        seconds=rng.choice(offsets)
    )


def _random_amount(rng):
    return rng.choice([5, 5, 5, 5, 6, 1, 0, -3, 25, 26, 3_000_000_000])
