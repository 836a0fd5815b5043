"""Incrementally load mail from an inbox into a store.

Pending mails are ordered by modification time and then path, and loaded in batches in that order,
so the result depends on neither the layout of a packed table nor the batch size. A stream sees each
file only once, so it also validates duplicates of known mail and quarantines every invalid one.

A large batch scans the whole ledger and rewrites every customer bucket. With a fixed batch size,
that cost is quadratic in the backlog. So unless ``files_per_batch`` is set, the batch size starts
at ``FILES_PER_BATCH`` mails and doubles with each batch.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, length, lit, max_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from stallbook.operators.frames import first_per_key, ensure_parallelism
from stallbook.operators.mail import UNREADABLE
from stallbook.operators.ordering import with_running_totals
from stallbook.operators.triage import by_arrival
from stallbook.plans.mail_load import MailLoader
from stallbook.plans.maintenance import compact
from stallbook.schemas import Table
from stallbook.sources.raw_files import repartition_files, list_inbox
from stallbook.sources.scratch import materialize, materialize_measured, scratch_scope
from stallbook.sources.store import append
from stallbook.streaming import runner

SEEN_FILES = Table("seen_mail_files", "file_path string, file_mtime bigint")
FILES_PER_BATCH = 1_000_000

# High-water mark for a partially loaded trigger: the mtime and path of the last mail loaded.
_PROGRESS_KEY = "stream:inbox:reached"


def start_mail_stream(
    mails: DataFrame,
    loader: MailLoader,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Load each mail id in a stream once, from the first valid copy to arrive, regardless of age.

    The ledger is the deduplication state, so there is no watermark, and mail stored by a batch
    load is recognized too. Each batch commits its progress, so an interruption loses only the
    current batch. If several versions of a path are pending, only the latest is used, as in a
    directory listing.
    """
    store, loader = loader.store, replace(loader, order=by_arrival, vet_copies=True)

    def load_batch(batch: DataFrame, marks: dict) -> None:
        pending = first_per_key(batch, "file_path", [-col("file_mtime"), "content"])
        if high_water_mark := store.snapshot().marks.get(_PROGRESS_KEY):
            pending = pending.filter(
                by_arrival() > by_arrival(*map(lit, high_water_mark))
            )
        for files, upper_bound in _split_into_batches(pending, files_per_batch):
            with scratch_scope(store.spark):
                loader.add_new(
                    files, {_PROGRESS_KEY: upper_bound} | ({} if upper_bound else marks)
                )
                compact(store, runner.MAX_FOLDERS)

    return runner.start_stream("inbox", mails, store, load_batch, every=every)


def catch_up(
    inbox: str, loader: MailLoader, files_per_batch: int | None = None
) -> None:
    """Load the new files in a directory tree with the same semantics as :func:`start_mail_stream`.

    Spark's streaming file source skips empty and hidden files, so this uses the batch load's
    listing instead. Each batch records the files it has processed; unreadable files are left out
    and retried on the next run.
    """
    store = loader.store
    loader = replace(loader, order=by_arrival, vet_copies=True)
    with scratch_scope(store.spark):
        inbox_files = list_inbox(store.spark, inbox)
        new_files = inbox_files.join(
            store.read(SEEN_FILES), ["file_path", "file_mtime"], "anti"
        )
        if new_files.isEmpty():
            return
        for files, _ in _split_into_batches(new_files, files_per_batch):
            with scratch_scope(store.spark):
                plan = loader.plan(files, reparsing=False)
                unreadable_files = plan.triaged.examined.filter(
                    col("reason") == UNREADABLE
                )
                plan.commit(
                    append(
                        SEEN_FILES, files.join(unreadable_files, "file_path", "anti")
                    )
                )
                compact(store, runner.MAX_FOLDERS)


def watch(
    folder: str, loader: MailLoader, every: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Run :func:`catch_up` at a fixed interval, such as "1 minute", until the query is stopped."""
    ticks = loader.store.spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1
    )
    writer = ticks.writeStream.foreachBatch(
        lambda *_: catch_up(folder, loader, files_per_batch)
    )
    writer = writer.option(
        "checkpointLocation", runner.checkpoint_folder(loader.store, "watch")
    )
    return writer.trigger(processingTime=every).start()


def _split_into_batches(
    pending: DataFrame, files_per_batch: int | None
) -> list[tuple[DataFrame, Row | None]]:
    """Return batches in arrival order, each with its last mtime and path (None for the final one)."""
    batch_size = files_per_batch or FILES_PER_BATCH
    pending, metrics = materialize_measured(pending, files=count("*"))
    if metrics["files"] <= batch_size:
        return [(_repartition_if_unread(pending, metrics["files"]), None)]
    arrivals = pending.select("file_mtime", "file_path", lit(1).alias("files"))
    ranked = with_running_totals(arrivals, ["files"], [by_arrival()])
    chunk_index = floor((col("running_files") - 1) / batch_size)
    batch_index = chunk_index if files_per_batch else length(F.bin(chunk_index + 1)) - 1
    last_file = max_by(struct("file_mtime", "file_path"), by_arrival())
    batch_stats = (
        ranked.groupBy(batch_index.alias("batch"))
        .agg(count("*"), last_file)
        .orderBy("batch")
    )
    _, sizes, (*upper_bounds, _) = zip(*batch_stats.collect())
    batched = materialize(
        pending.withColumn("batch", _batch_number(upper_bounds)), "batch"
    )
    return [
        (
            _repartition_if_unread(
                batched.filter(col("batch") == index).drop("batch"), sizes[index]
            ),
            bound,
        )
        for index, bound in enumerate([*upper_bounds, None])
    ]


def _batch_number(upper_bounds: list[Row], offset: int = 0) -> Column:
    """Find a mail's batch by binary search over the upper bounds, to avoid sorting mail content."""
    if not upper_bounds:
        return lit(offset)
    mid = len(upper_bounds) // 2
    left = _batch_number(upper_bounds[:mid], offset)
    right = _batch_number(upper_bounds[mid + 1 :], offset + mid + 1)
    return when(
        by_arrival() <= by_arrival(*map(lit, upper_bounds[mid])), left
    ).otherwise(right)


def _repartition_if_unread(files: DataFrame, file_count: int) -> DataFrame:
    """Repartition into many small tasks only if the file contents have not been read yet."""
    return (
        ensure_parallelism(files, "file_path")
        if "content" in files.columns
        else repartition_files(files, file_count)
    )
