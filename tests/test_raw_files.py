import os

import pytest

from stallbook.sources.raw_files import pack, read_inbox, read_sheets
from tests.support import to_multiset, collect_tuples

MAILS = {
    "1.mail": b"one",
    "empty.mail": b"",
    "_first.mail": b"\xff\x00",
    "a/b/c/deep.mail": b"deep",
    ".hidden/2.mail": b"two",
    "caf e 100% [x]/3 (1).mail": b"three",
    "folder.mail/4.mail": b"four",
}
NON_MAIL_FILES = {"5.MAIL": b"five", "a/6.email": b"six", "7.mail.bak": b"seven"}


@pytest.fixture
def inbox(tmp_path):
    for name, content in (MAILS | NON_MAIL_FILES).items():
        file = tmp_path / "inbox" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(content)
        os.utime(file, (0, 1000 + len(name)))
    (tmp_path / "inbox" / "bare").mkdir()
    return tmp_path / "inbox"


def test_inbox_is_read_recursively_and_round_trips_through_parquet(
    spark, inbox, tmp_path
):
    expected = to_multiset(
        (f"file:{inbox}/{name}", 1000 + len(name), data) for name, data in MAILS.items()
    )
    parquet_path = str(tmp_path / "inbox.parquet")
    assert to_multiset(pack(read_inbox(spark, str(inbox)), parquet_path)) == expected
    assert to_multiset(read_inbox(spark, parquet_path)) == expected


def test_extension_is_case_insensitive_for_explicit_file_path(spark, inbox):
    assert collect_tuples(read_inbox(spark, f"{inbox}/5.MAIL"), "content") == [
        (b"five",)
    ]


@pytest.mark.parametrize("name", ["missing", "missing.parquet", "7.mail.bak", "bare"])
def test_missing_or_non_mail_path_returns_no_rows(spark, inbox, name):
    assert read_inbox(spark, f"{inbox}/{name}").collect() == []


def test_reads_sheets_from_files_and_directories(spark, tmp_path):
    (tmp_path / "old").mkdir()
    (tmp_path / "old" / "a.csv").write_bytes("é\r\n".encode())
    (tmp_path / "old" / "notes.txt").write_text("no sheet")
    (tmp_path / "b.txt").write_text("named")
    sheets = read_sheets(spark, f"{tmp_path}/old", f"{tmp_path}/b.txt")
    assert to_multiset(sheets, "content") == to_multiset([("\né",), ("\nnamed",)])


def test_overlapping_sheet_paths_are_deduplicated(spark, tmp_path):
    (tmp_path / "a.csv").write_text("once")
    assert read_sheets(spark, str(tmp_path), f"{tmp_path}/a.csv").count() == 1


def test_missing_sheet_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="gone.csv"):
        read_sheets(spark, f"{tmp_path}/gone.csv")
