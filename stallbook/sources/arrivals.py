"""Streaming readers for incoming Parquet files, with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from stallbook.operators.mail import filter_mail_files
from stallbook.schemas import RAW_FILES_SCHEMA, TRADE_EVENTS_SCHEMA
from stallbook.sources.filesystem import Location
from stallbook.sources.raw_files import PACKED_SUFFIX

# By default Spark ignores files that are a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


def read_event_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream trade events from a Parquet file or folder.

    Files are read in modification time order. Without ``files_per_batch``, a micro-batch reads
    all pending files. Set it only when the file order matches the arrival order of their rows.
    """
    return _read_parquet_stream(spark, path, TRADE_EVENTS_SCHEMA, files_per_batch)


def read_mail_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream mails from a packed table. For a folder of mail files, see ``streaming.inbox.watch``.

    Parquet file order does not reflect mail arrival order, so each trigger reads all pending
    files, and ``streaming.inbox.start_mail_stream`` splits their mails into batches.
    """
    if not is_packed(path):
        raise ValueError(f"A packed table's name must end in {PACKED_SUFFIX}: {path}")
    return filter_mail_files(_read_parquet_stream(spark, path, RAW_FILES_SCHEMA, None))


def is_packed(path: str) -> bool:
    return path.rstrip("/").endswith(PACKED_SUFFIX)


def _read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None
) -> DataFrame:
    location = Location(spark, path)
    if location.exists() and not location.is_folder():
        # The streaming file source rejects a single file path, so use a glob that matches only it.
        parent, _, name = str(location).rpartition("/")
        path = f"{parent}/{{{name}}}"
    reader = spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)
    reader = (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
    return reader.parquet(path)
