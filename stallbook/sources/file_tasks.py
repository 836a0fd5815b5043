"""Executor-side file I/O: list directories, read mail files and split CSV files into chunks."""

import codecs
import io
import os
import re
import sys
from collections.abc import Iterable, Iterator
from contextlib import suppress
from itertools import batched, islice

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LOCAL_SCHEME = "file:"
_ENTRIES_PER_BATCH = 2000
_BLOCK_BYTES = 4096
_LINE_BREAK = re.compile(rb"[\r\n]")
_RANGE_SCAN_TYPE = pa.struct({"records": pa.int64(), "ends_quoted": pa.bool_()})
_CONTENT_TYPE = pa.struct({"content": pa.binary(), "cut_short": pa.bool_()})


class _FileOpener:
    """Opens Spark-style URIs, caching one connection per file system."""

    def __init__(self):
        self._systems = {_LOCAL_SCHEME: (fs.LocalFileSystem(), "")}

    def open(self, path: str) -> pa.NativeFile:
        filesystem, fs_path = self._resolve(path)
        return filesystem.open_input_file(fs_path)

    def below(self, path: str) -> Iterator[tuple[str, int, int, bool]]:
        """Yield ``(path, mtime, size, is_folder)`` for a file, or for each entry of a directory.

        Yields nothing if the directory no longer exists.
        """
        filesystem, fs_path = self._resolve(path)
        if (info := filesystem.get_file_info(fs_path)).is_file:
            yield path, info.mtime_ns // 10**9, info.size, False
        elif path.startswith(_LOCAL_SCHEME):
            # Unlike PyArrow's listing, os.scandir fetches entries incrementally.
            with suppress(FileNotFoundError), os.scandir(fs_path) as listing:
                for entry in listing:
                    yield from _stat_local_entry(path, entry)
        else:
            for info in filesystem.get_file_info(
                fs.FileSelector(fs_path, allow_not_found=True)
            ):
                mtime = (info.mtime_ns or 0) // 10**9
                yield f"{path}/{info.base_name}", mtime, info.size or 0, not info.is_file

    def _resolve(self, path: str) -> tuple[fs.FileSystem, str]:
        root = (
            _LOCAL_SCHEME
            if path.startswith(_LOCAL_SCHEME)
            else "/".join(path.split("/")[:3])
        )
        if root not in self._systems:
            self._systems[root] = fs.FileSystem.from_uri(
                root.replace("s3a://", "s3://") + "/"
            )
        filesystem, prefix = self._systems[root]
        return filesystem, prefix.rstrip("/") + path.removeprefix(root)


def entries(batches: Iterable[pa.RecordBatch], suffix: str) -> Iterator[pa.RecordBatch]:
    """List the subdirectories and the files ending in ``suffix`` in each input directory.

    An input path that is itself a file is included regardless of its suffix.
    """
    opener = _FileOpener()
    matching_entries = (
        {"file_path": path, "file_mtime": mtime, "size": size, "is_folder": is_folder}
        for row in _rows(batches)
        for path, mtime, size, is_folder in opener.below(row["file_path"])
        if is_folder or path == row["file_path"] or path.endswith(suffix)
    )
    for batch in batched(matching_entries, _ENTRIES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(batch))


def contents(paths: pa.Array, glances: pa.Array) -> pa.Array:
    """Return each file's ``content`` (null if unreadable) and a ``cut_short`` truncation flag.

    Where ``glances`` is true, reading stops after the block that ends the first non-blank line.
    """
    opener = _FileOpener()

    def read_file(path: str | None, first_line_only: bool) -> tuple[bytes | None, bool]:
        if path is not None:
            with suppress(OSError), opener.open(path) as file:
                content = (
                    _read_through_first_line(file) if first_line_only else file.read()
                )
                return content, first_line_only and len(content) < file.size()
        return None, False

    return pa.array(
        map(read_file, paths.to_pylist(), glances.to_pylist()), _CONTENT_TYPE
    )


def survey_ranges(
    batches: Iterable[pa.RecordBatch], record: str
) -> Iterator[pa.RecordBatch]:
    """Scan the lines that start in each byte range under both possible initial quote states.

    Each scan reports the number of ``records`` that start in the range and whether its last line
    ends inside a quoted field (``ends_quoted``).
    """
    opener = _FileOpener()
    pattern = re.compile(record.encode())

    def scan_lines(lines: bytes, in_quotes: bool) -> pa.Array:
        text = b'"' * in_quotes + lines
        record_count = 0
        end = -1
        for match in pattern.finditer(text):
            record_count, end = record_count + 1, match.end()
        # A match only consumes the trailing line break if a quote is still open.
        return pa.array(
            [(record_count - in_quotes, end == len(text))], _RANGE_SCAN_TYPE
        )

    for row in _rows(batches):
        with opener.open(row["file_path"]) as file:
            start = _find_line_start(file, row["start"], row["stop"])
            stop = (
                _find_line_start(file, row["stop"], file.size())
                if start < row["stop"]
                else start
            )
            lines = file.read_at(stop - start, start)
        lines = lines if start else lines.removeprefix(codecs.BOM_UTF8)
        scans = {
            "if_outside": scan_lines(lines, False),
            "if_inside": scan_lines(lines, True),
        }
        yield pa.record_batch({name: [value] for name, value in row.items()} | scans)


def sheet_pieces(
    batches: Iterable[pa.RecordBatch], record: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Split each byte range into CSV chunks, each with the file's header and its record offset.

    Each input row gives the range's initial quote state (``quoted``) and the number of records
    that start before it (``earlier``) and within it (``records``; null reads to the end of file).
    """
    opener = _FileOpener()
    pattern = re.compile(record)
    for row in _rows(batches):
        path = row["file_path"]
        record_offset = max(row["earlier"] - 1, 0)
        records = _iter_records(
            opener.open(path), row["start"], row["quoted"], pattern, size
        )
        records = islice(records, row["records"])
        header_source = (
            _iter_records(opener.open(path), 0, False, pattern, 1)
            if row["earlier"]
            else records
        )
        header = list(islice(header_source, 1))
        for chunk in _batch_records(records, size):
            columns = [[path], ["\n".join(["", *header, *chunk])], [record_offset]]
            yield pa.record_batch(
                columns, names=["file_path", "content", "records_before"]
            )
            record_offset += len(chunk)


def _stat_local_entry(
    directory: str, entry: os.DirEntry
) -> Iterator[tuple[str, int, int, bool]]:
    """Yield ``(path, mtime, size, is_folder)`` for a local file or directory.

    Broken symlinks and undecodable names are included so that they are reported on read.
    """
    path = f"{directory}/{os.fsencode(entry.name).decode(errors='replace')}"
    try:
        status = entry.stat()
    except OSError:
        yield path, 0, 0, False
    else:
        if entry.is_file() or entry.is_dir():
            yield path, status.st_mtime_ns // 10**9, status.st_size, entry.is_dir()


def _read_through_first_line(file: pa.NativeFile) -> bytes:
    buffer = b""
    while block := file.read(max(_BLOCK_BYTES, len(buffer))):
        buffer += block
        text = (
            buffer.decode(errors="ignore")
            .replace("\N{REPLACEMENT CHARACTER}", "")
            .lstrip()
        )
        if "\n" in text or "\r" in text:
            break
    return buffer


def _find_line_start(file: pa.NativeFile, offset: int, limit: int) -> int:
    """Return the position of the first line start at or after ``offset``, capped at ``limit``."""
    if not offset:
        return 0
    for position in range(offset - 1, limit, _BLOCK_BYTES):
        if match := _LINE_BREAK.search(
            file.read_at(min(_BLOCK_BYTES, limit - position), position)
        ):
            return position + match.end()
    return limit


def _iter_records(
    file: pa.NativeFile, offset: int, in_quotes: bool, record: re.Pattern, size: int
) -> Iterator[str]:
    """Iterate over records starting at or after ``offset``, in reads of ``size`` or more chars."""

    def parse_records() -> Iterator[str]:
        file.seek(_find_line_start(file, offset, file.size()))
        encoding = "utf-8" if offset else "utf-8-sig"
        remainder = '"' * in_quotes
        with io.TextIOWrapper(file, encoding, "replace", newline="") as reader:
            while block := reader.read(max(size, len(remainder))):
                matches = list(record.finditer(buffer := remainder + block))
                remainder = (
                    matches.pop()[0]
                    if matches and matches[-1].end() == len(buffer)
                    else ""
                )
                yield from (match[0] for match in matches)
        if remainder:
            yield remainder

    # When starting inside quotes, skip the first match: it is the tail of the previous record.
    return islice(parse_records(), int(in_quotes), None)


def _batch_records(records: Iterable[str], size: int) -> Iterator[list[str]]:
    """Yield records in batches of about ``size`` characters, or one empty batch for empty input."""
    batch, batch_chars = [], 0
    for record in records:
        if batch_chars >= size:
            yield batch
            batch, batch_chars = [], 0
        batch.append(record)
        batch_chars += len(record)
    yield batch


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()
