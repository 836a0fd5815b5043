"""Readers for raw mail and CSV input: single files, directory trees, or packed Parquet tables.

Spark's ``binaryFile`` source lists a whole tree on one machine, and skips empty files and names
that start with "." or "_". An inbox can be too large for that listing, and every file must be
accounted for, so both listing and reading run on the executors.

Listing and reading are separate steps. An inbox without a ``content`` column holds only file
metadata, which a job filters before it opens any file.
"""

from functools import partial
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count_if, lit, startswith, when

from stallbook.operators.bloom import bloom_filter_join
from stallbook.operators.frames import (
    constant_frame,
    empty_frame,
    ensure_parallelism,
    union_all,
)
from stallbook.operators.mail import filter_mail_files
from stallbook.operators.sheets import RECORDS_BEFORE
from stallbook.schemas import MAIL_SUFFIX, RAW_FILES_SCHEMA, SHEET_FILES_SCHEMA
from stallbook.sources import file_tasks
from stallbook.sources.filesystem import Location
from stallbook.sources.scratch import materialize_measured
from stallbook.sources.sheet_ranges import read_in_ranges

PACKED_SUFFIX = ".parquet"
SHEET_SUFFIX = ".csv"

_ENTRIES_SCHEMA = "file_path string, file_mtime bigint, size bigint, is_folder boolean"
_FILES_PER_TASK = 2000

# Maps each DataFrame returned by ``read_inbox`` to its underlying file listing.
_listings: WeakKeyDictionary[DataFrame, DataFrame] = WeakKeyDictionary()


def list_inbox(spark: SparkSession, inbox: str | DataFrame) -> DataFrame:
    """List each mail's ``file_path`` and ``file_mtime``, plus ``content`` if already in a table.

    ``inbox`` is a DataFrame of files, a packed table (ending in ".parquet"), a directory tree, or
    a single ".mail" file (case-insensitive). Any other or missing path returns no rows.
    """
    if isinstance(inbox, DataFrame):
        return _listings[inbox] if inbox in _listings else filter_mail_files(inbox)
    location = Location(spark, inbox)
    if not location.exists():
        return empty_frame(spark, RAW_FILES_SCHEMA)
    if str(location).endswith(PACKED_SUFFIX):
        return ensure_parallelism(
            filter_mail_files(
                spark.read.schema(RAW_FILES_SCHEMA).parquet(str(location))
            ),
            "file_path",
        )
    if not (location.is_folder() or str(location).lower().endswith(MAIL_SUFFIX)):
        return empty_frame(spark, RAW_FILES_SCHEMA)
    return _list_files(spark, [str(location)], MAIL_SUFFIX).drop("size")


def read_inbox(spark: SparkSession, path: str) -> DataFrame:
    """Return :func:`list_inbox` with ``content``. A load still opens only the files it needs."""
    listing_df = list_inbox(spark, path)
    mails_df = with_content(listing_df)
    if mails_df is not listing_df:
        _listings[mails_df] = listing_df
    return mails_df


def with_content(inbox: DataFrame, glance: bool = False) -> DataFrame:
    """Add a ``content`` column if absent. It is null for missing or unreadable files.

    If ``glance`` is true, content may be truncated after the first line.
    """
    if "content" in inbox.columns:
        return inbox
    return inbox.withColumn(
        "content", _read_content(col("file_path"), lit(glance))["content"]
    )


def open_mails(inbox: DataFrame, chosen: DataFrame, glance: Column) -> DataFrame:
    """Add ``content`` to the inbox paths in ``chosen``, without opening any other file.

    Where ``glance`` is true, a long file is read only through its first line. Call
    :func:`read_to_end` to get the full content.
    """
    chosen, metrics = materialize_measured(chosen, files=F.count("*"))
    if "content" in inbox.columns:
        return bloom_filter_join(
            inbox.select("file_path", "content"), chosen, ["file_path"]
        )
    read_result = _read_content(col("file_path"), glance)
    content_cols = {name: read_result[name] for name in ("content", "cut_short")}
    return repartition_files(chosen, metrics["files"]).withColumns(content_cols)


def read_to_end(opened: DataFrame) -> DataFrame:
    """Read the full content of files that :func:`open_mails` only partially read.

    Content is null if a file no longer starts with the bytes that were read earlier.
    """
    if "cut_short" not in opened.columns:
        return opened
    prefix = col("content")
    truncated = col("cut_short")
    full_content = _read_content(when(truncated, col("file_path")), lit(False))[
        "content"
    ]
    content = when(~truncated, prefix).when(
        startswith(full_content, prefix), full_content
    )
    return opened.withColumn("content", content).drop("cut_short")


def repartition_files(df: DataFrame, count: int) -> DataFrame:
    """Repartition a listing of ``count`` files to at most a few thousand files per task.

    Partitions are sized by file count because opening a file costs far more than handling its row.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(min(count, cores), count // _FILES_PER_TASK, 1), "file_path"
    )


def read_sheets(
    spark: SparkSession,
    *paths: str,
    piece_size: int = 1 << 20,
    range_bytes: int = 16 << 20,
) -> DataFrame:
    """Read the CSV files at ``paths`` as ``file_path``, ``content`` and ``records_before``.

    Each path is a packed table (ending in ".parquet"), a directory tree of ".csv" files, or a file.
    Files are deduplicated across paths and may be of any size: they are read in parallel byte
    ranges of ``range_bytes`` and returned in chunks of about ``piece_size`` characters. Each chunk
    starts with the file's header and contains only complete records.
    """
    locations = {
        str(location): location for location in (Location(spark, p) for p in paths)
    }
    if missing := [uri for uri, location in locations.items() if not location.exists()]:
        raise FileNotFoundError(f"No such sheet: {', '.join(missing)}")
    sheet_dfs = []
    if packed_paths := [uri for uri in locations if uri.endswith(PACKED_SUFFIX)]:
        packed_df = spark.read.schema(SHEET_FILES_SCHEMA).parquet(*packed_paths)
        packed_df = (
            packed_df.dropDuplicates(["file_path"])
            if len(packed_paths) > 1
            else packed_df
        )
        sheet_dfs.append(packed_df.withColumn(RECORDS_BEFORE, lit(0).cast("bigint")))
    if csv_paths := [uri for uri in locations if uri not in packed_paths]:
        files_df = _list_files(spark, csv_paths, SHEET_SUFFIX)
        files_df = (
            files_df.join(sheet_dfs[0], "file_path", "anti")
            if packed_paths
            else files_df
        )
        chunks_df = read_in_ranges(files_df, range_bytes, piece_size)
        sheet_dfs.append(chunks_df.repartition("file_path", RECORDS_BEFORE))
    return union_all(sheet_dfs)


def pack(files_df: DataFrame, destination: str) -> DataFrame:
    """Compact many small files into a new Parquet table so later loads don't reopen them.

    An unreadable file keeps its row with null content and is quarantined at load time.
    """
    if not destination.endswith(PACKED_SUFFIX):
        raise ValueError(
            f"A packed table's name must end in {PACKED_SUFFIX}: {destination}"
        )
    files_df = with_content(files_df)
    files_df.hint("rebalance").write.parquet(destination)
    return files_df.sparkSession.read.schema(files_df.schema).parquet(destination)


def _read_content(path: Column, glance: Column) -> Column:
    return arrow_udf(file_tasks.contents, "content binary, cut_short boolean")(
        path, glance
    )


def _list_files(spark: SparkSession, roots: list[str], suffix: str) -> DataFrame:
    """List files with ``suffix`` under ``roots`` breadth-first, plus any roots that are files."""
    cores = spark.sparkContext.defaultParallelism
    dirs_df = constant_frame(spark, "file_path string", [(root,) for root in roots])
    dir_count, levels, file_count = len(roots), [], 0
    while dir_count:
        parents_df = dirs_df.repartition(min(dir_count, cores), "file_path")
        entries_df, metrics = materialize_measured(
            parents_df.mapInArrow(
                partial(file_tasks.entries, suffix=suffix), _ENTRIES_SCHEMA
            ),
            folders=count_if("is_folder"),
            files=count_if(~col("is_folder")),
        )
        levels.append(entries_df.filter(~col("is_folder")).drop("is_folder"))
        dirs_df = entries_df.filter("is_folder")
        dir_count = metrics["folders"]
        file_count += metrics["files"]
    files_df = (
        union_all(levels).dropDuplicates(["file_path"])
        if roots[1:]
        else union_all(levels)
    )
    return repartition_files(files_df, file_count)
