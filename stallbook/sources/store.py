"""A directory of Parquet tables with atomic multi-table commits.

Plain Parquet can't update several tables atomically, so a job writes new directories and then
publishes a small manifest that lists every active directory. Readers use the latest manifest and
see either all of a job's changes or none. Updates are copy-on-write: the affected partitions are
rewritten, so a read is always a plain scan. Nothing is overwritten or deleted; directories left by
an aborted job are never referenced by a manifest.

Fact tables are partitioned by month. Tables with row-level updates are hash-bucketed, and the
bucket count doubles as they grow, so an update costs about the same at any table size.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    pmod,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from stallbook.functions.dates import truncate_to_month
from stallbook.operators.bloom import (
    bloom_filtered,
    is_auto_broadcast,
    bloom_filter_join,
    split_anti_join,
)
from stallbook.operators.frames import empty_frame, union_all
from stallbook.schemas import ID_COLUMNS, MONTH_PARTITION, Table
from stallbook.session import run_concurrently
from stallbook.sources.filesystem import Location

INITIAL_BUCKETS = 16
BUCKET_BYTES = 128 << 20

_BUCKET_PARTITION = "bucket"
_FILE_BYTES = "_file_bytes"
# A partition rewrite compacts files below this size. Larger files aren't worth the shuffle.
_LARGE_FILE_BYTES = 1 << 20
# Spark's name for the partition of null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Lookups of up to this many values use an IN filter, so predicate pushdown can skip row groups.
_MAX_FILTER_VALUES = 100
# Mail ids are spread over all ledger buckets, so lookups rely on Bloom filters for data skipping.
_PARQUET_OPTIONS = {
    "parquet.bloom.filter.enabled#mail_id": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.candidates.number#mail_id": "10",
}


class ConcurrentCommit(RuntimeError):
    """Another job committed after this job read its snapshot. The job is safe to retry."""


class Partition(NamedTuple):
    """One table directory: a month or bucket of a ``write``, or a ``linked`` external path."""

    write: str
    part: str = ""
    linked: bool = False


@dataclass(frozen=True)
class Change:
    """One table operation in a commit. Deletes only affect rows from earlier commits.

    ``removed`` is evaluated more than once, so materialize it first if it is expensive to compute.
    Setting ``stored`` asserts that its keys exist, so a month or bucket with a single directory is
    rewritten without a key lookup. A wrong hint costs an extra write but doesn't affect results.
    """

    table: Table
    added: DataFrame | None = None
    removed: DataFrame | None = None
    stored: bool = False
    replaces_all: bool = False
    linked: str | None = None
    merged: tuple[Partition, ...] = ()
    buckets: int = 0

    @property
    def alters_rows(self) -> bool:
        return any(
            source is not None for source in (self.added, self.removed, self.linked)
        )


def append(table: Table, rows: DataFrame) -> Change:
    """Append rows to the table."""
    return Change(table, added=rows)


def upsert(table: Table, rows: DataFrame) -> Change:
    """Insert rows, replacing existing rows with the same key in the same month or bucket."""
    return Change(table, added=rows, removed=rows)


def update(table: Table, rows: DataFrame) -> Change:
    """Update rows whose keys are known to exist. Cheaper than :func:`upsert`."""
    return Change(table, added=rows, removed=rows, stored=True)


def delete(table: Table, rows: DataFrame, stored: bool = False) -> Change:
    """Delete rows by key. ``rows`` must also include the column that partitions the table."""
    return Change(table, removed=rows, stored=stored)


def replace(table: Table, rows: DataFrame) -> Change:
    """Replace the table's entire contents with ``rows``."""
    return Change(table, added=rows, replaces_all=True)


def keep(table: Table) -> Change:
    """Leave a table unchanged, marking a derived table as still valid after this commit."""
    return Change(table)


def link(table: Table, path: str) -> Change:
    """Add the rows of an external Parquet table, which is read in place and must not change."""
    return Change(table, linked=path)


class Store:
    """The tables under one root directory. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(Location(spark, root))

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version`` (default: latest); empty if there are no commits."""
        version = self._newest_version() if version is None else version
        if not version:
            return Snapshot(
                self, {"version": 0, "last_id": 0, "marks": {}, "tables": {}}
            )
        return Snapshot(self, json.loads(self._manifest_file(version).read_text()))

    def read(self, table: Table | str) -> DataFrame:
        """Read a table's latest version. Use :meth:`snapshot` for consistent multi-table reads."""
        return self.snapshot().read(table)

    def publish(self, results: dict[str, DataFrame]) -> Snapshot:
        """Atomically replace the named result tables."""
        return self.snapshot().commit(
            *(replace(Table(name), df) for name, df in results.items())
        )

    def _manifest_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.root}/_commits/{version:010d}.json")

    def _newest_version(self) -> int:
        """Find the latest version. Versions are contiguous, so binary search avoids a listing."""
        low, high = 0, 1
        while self._manifest_file(high).exists():
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self._manifest_file(mid).exists():
                low = mid
            else:
                high = mid
        return low

    def _save(self, manifest: dict) -> Snapshot:
        temp_file = Location(self.spark, f"{self.root}/_commits/{uuid4().hex}.draft")
        temp_file.write_text(json.dumps(manifest))
        if not temp_file.rename_if_free(self._manifest_file(manifest["version"])):
            raise ConcurrentCommit(
                f"Version {manifest['version']} of {self.root} already exists."
            )
        return Snapshot(self, manifest)


class Snapshot:
    """One committed version of a store, isolated from later commits."""

    def __init__(self, store: Store, manifest: dict):
        self._store = store
        self._manifest = manifest
        self._frames: dict[str, DataFrame] = {}

    @property
    def version(self) -> int:
        return self._manifest["version"]

    @property
    def last_id(self) -> int:
        """The id high-water mark: the highest id that any row has ever had or referenced."""
        return self._manifest["last_id"]

    @property
    def marks(self) -> dict:
        """Progress markers committed with each job's changes, so retries can skip finished work."""
        return self._manifest["marks"]

    @property
    def tables(self) -> dict[str, Table]:
        return {
            name: _table_from_manifest(name, entry)
            for name, entry in self._manifest["tables"].items()
        }

    def has(self, table: Table) -> bool:
        """Return whether a table exists and, if it is derived, has not been invalidated."""
        return table.name in self._manifest["tables"]

    def partitions(self, table: Table) -> list[Partition]:
        """Return a table's partitions, or an empty list if it has no rows."""
        return [
            Partition(*fields) for fields in self._entry(table).get("partitions", [])
        ]

    def buckets(self, table: Table) -> int:
        """Return the number of hash buckets in a bucketed table."""
        return self._entry(table).get("buckets", INITIAL_BUCKETS)

    def read(self, table: Table | str) -> DataFrame:
        """Read a table, returning an empty DataFrame if it was never written."""
        table = self.tables[table] if isinstance(table, str) else table
        if table.name not in self._frames:
            self._frames[table.name] = self._scan(table, self.partitions(table)).drop(
                "write"
            )
        return self._frames[table.name]

    def find(self, table: Table, wanted: DataFrame) -> DataFrame:
        """Look up rows by the values of the single-column ``wanted``; may return false positives.

        The table isn't shuffled. A lookup on the bucketing column prunes to the matching buckets,
        unless most buckets match. ``wanted`` is evaluated more than once.
        """
        (column,), wanted, partitions = (
            wanted.columns,
            wanted.dropna(),
            self.partitions(table),
        )
        if not partitions:
            return self.read(table)
        by_bucket = column == table.bucketed_by
        bucket = _partition_value(table, self.buckets(table)) if by_bucket else lit("")
        sample = wanted.select(column, bucket).take(_MAX_FILTER_VALUES + 1)
        fits_filter = len(sample) <= _MAX_FILTER_VALUES
        part_values = {part for _, part in sample}
        should_prune = by_bucket and (
            fits_filter or 2 * len(part_values) < self.buckets(table)
        )
        if should_prune and not fits_filter:
            part_values = {
                part for (part,) in wanted.select(bucket).distinct().collect()
            }
        to_scan = (
            _prune_partitions(partitions, part_values)
            if should_prune or not sample
            else partitions
        )
        df = (
            self.read(table)
            if to_scan == partitions
            else self._scan(table, to_scan).drop("write")
        )
        if fits_filter:
            return df.filter(col(column).isin([value for value, _ in sample]))
        return bloom_filtered(df, wanted)

    def unless_stored(self, table: Table, rows: DataFrame) -> DataFrame:
        """Return the new or changed ``rows``: those without an exact match in the table.

        ``rows`` is evaluated twice, so that only stored rows whose keys may match are shuffled.
        """
        rows, key_hash = _conform_to_schema(table, rows), xxhash64(*table.key).alias(
            "key_hash"
        )
        if not self.partitions(table):
            return rows
        candidates_df = bloom_filtered(
            self.read(table).select("*", key_hash), rows.select(key_hash)
        )
        incoming_df, existing_df = (
            _conform_to_schema(table, df).select(struct("*"))
            for df in (rows, candidates_df)
        )
        return (
            incoming_df.toDF("row")
            .join(existing_df.toDF("row"), "row", "anti")
            .select("row.*")
        )

    def merging(
        self, table: Table, max_dirs: int, bucket_bytes: int = BUCKET_BYTES
    ) -> Change:
        """Return a change that compacts each month or bucket with over ``max_dirs`` directories.

        If the buckets have outgrown ``bucket_bytes``, it rehashes all rows into more buckets.
        """
        managed = [
            partition for partition in self.partitions(table) if not partition.linked
        ]
        if table.bucketed_by and managed:
            # Hashing distributes rows evenly, so one bucket is a representative sample.
            sample_dirs = (
                self._folder(table, p) for p in managed if p.part == managed[0].part
            )
            size = sum(Location(self._store.spark, path).size() for path in sample_dirs)
            if doublings := (size // bucket_bytes).bit_length():
                return Change(
                    table,
                    merged=tuple(managed),
                    buckets=self.buckets(table) << doublings,
                )
        dir_counts = Counter(partition.part for partition in managed)
        return Change(
            table, merged=tuple(p for p in managed if dir_counts[p.part] > max_dirs)
        )

    def commit(self, *changes: Change, marks: dict | None = None) -> Snapshot:
        """Write the tables concurrently, then publish all changes atomically.

        Only :func:`replace` creates a derived table; until then, other changes to it are ignored.
        """
        by_table = defaultdict(list)
        for change in changes:
            if (
                change.replaces_all
                or self.has(change.table)
                or not change.table.derived_from
            ):
                by_table[change.table].append(change)
        writes = [
            partial(self._apply, table, group) for table, group in by_table.items()
        ]
        entries = run_concurrently(self._store.spark, writes)
        modified_tables = {
            change.table.name for change in changes if change.alters_rows
        }
        valid_entries = {
            name: self._entry(table)
            for name, table in self.tables.items()
            if modified_tables.isdisjoint(table.derived_from)
        }
        return self._store._save(
            {
                "version": self.version + 1,
                "last_id": max(
                    [self.last_id, *(entry.pop("last_id") for entry in entries)]
                ),
                "marks": self.marks | (marks or {}),
                "tables": valid_entries
                | {t.name: entry for t, entry in zip(by_table, entries)},
            }
        )

    def _entry(self, table: Table) -> dict:
        return self._manifest["tables"].get(table.name, {})

    def _apply(self, table: Table, changes: list[Change]) -> dict:
        """Write one table's changes and return its manifest entry."""
        spark, last_ids = self._store.spark, [0]
        active = (
            []
            if any(change.replaces_all for change in changes)
            else self.partitions(table)
        )
        dfs = [
            _conform_to_schema(table, c.added) for c in changes if c.added is not None
        ]
        deletes = [change for change in changes if change.removed is not None]
        num_buckets = max(self.buckets(table), *(change.buckets for change in changes))

        stale, keys_df = {
            partition for change in changes for partition in change.merged
        }, None
        is_compaction, passthrough_df = bool(stale), None
        if active and deletes:
            keys_df, affected = self._locate(table, active, deletes)
            stale |= affected
        if stale:
            rewrite_df = self._scan(
                table, sorted(stale), col("_metadata.file_size").alias(_FILE_BYTES)
            )
            if is_compaction or is_auto_broadcast(rewrite_df):
                rewrite_df = (
                    rewrite_df
                    if keys_df is None
                    else rewrite_df.join(keys_df, list(table.key), "anti")
                )
            else:
                passthrough_df, rewrite_df = _split_remaining_rows(
                    table, rewrite_df, keys_df
                )
            dfs.append(_conform_to_schema(table, rewrite_df))
            active = [partition for partition in active if partition not in stale]

        if dfs:
            written, last_id = self._write(
                table, union_all(dfs), num_buckets, bool(stale), passthrough_df
            )
            active, last_ids = active + written, [*last_ids, last_id]
        for path in (change.linked for change in changes if change.linked):
            external_df = spark.read.schema(table.columns).parquet(path)
            metrics = external_df.agg(
                count("*").alias("rows"), _max_id(external_df)
            ).first()
            active += [Partition(str(Location(spark, path)), linked=True)] * bool(
                metrics.rows
            )
            last_ids.append(metrics.last_id)
        return {
            "columns": table.columns or dfs[0].schema.toNullable().toDDL(),
            "key": table.key,
            "dated_by": table.dated_by,
            "bucketed_by": table.bucketed_by,
            "derived_from": table.derived_from,
            "buckets": num_buckets,
            "partitions": active,
            "last_id": max(last_ids),
        }

    def _locate(
        self, table: Table, partitions: list[Partition], deletes: list[Change]
    ) -> tuple[DataFrame, set[Partition]]:
        """Return the keys to delete and the affected partitions, pruning by month or bucket."""
        part_col = _partition_value(table, self.buckets(table)).alias("part")
        keys_df = union_all(
            change.removed.select(*table.key, part_col) for change in deletes
        )
        keys_exist = all(change.stored for change in deletes)
        if keys_exist or any(partition.part for partition in partitions):
            part_values = {
                part for (part,) in keys_df.select("part").distinct().collect()
            }
            partitions = _prune_partitions(partitions, part_values)
        affected = _non_overlapping_partitions(partitions) if keys_exist else set()
        if to_scan := [
            partition for partition in partitions if partition not in affected
        ]:
            candidates_df = self._scan(table, to_scan)
            matched_df = (
                bloom_filter_join(candidates_df, keys_df, table.key, "semi")
                .select("write", part_col)
                .distinct()
            )
            matches = {
                (row.write, part)
                for row in matched_df.collect()
                for part in (row.part, "")
            }
            affected |= {p for p in to_scan if (p.write, p.part) in matches}
        return keys_df, affected

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        num_buckets: int,
        rebalance: bool,
        passthrough_df: DataFrame | None,
    ) -> tuple[list[Partition], int]:
        """Write rows to a new directory and return its partitions and the highest id written.

        ``passthrough_df`` is written to the same directory without a shuffle.
        """
        part_col = _partition_value(table, num_buckets)
        partition_by = _partition_columns(table)
        partition_exprs = dict.fromkeys(
            partition_by,
            truncate_to_month(table.dated_by) if table.dated_by else part_col,
        )
        rows = rows.withColumns(partition_exprs)
        if partition_by or rebalance:
            # Rebalancing produces few files per partition while still splitting skewed ones.
            rows = rows.hint("rebalance", *partition_by)
        if passthrough_df is not None:
            rows = rows.unionByName(passthrough_df.withColumns(partition_exprs))
        write_id, observation = uuid4().hex, Observation()
        part_values = to_json(collect_set(part_col)).alias("parts")
        writer = rows.observe(
            observation, part_values, _max_id(rows)
        ).write.partitionBy(*partition_by)
        writer.options(**_PARQUET_OPTIONS).parquet(
            self._folder(table, Partition(write_id))
        )
        metrics = observation.get
        return [
            Partition(write_id, part) for part in json.loads(metrics["parts"])
        ], metrics["last_id"]

    def _scan(
        self, table: Table, partitions: list[Partition], *extra_cols: Column
    ) -> DataFrame:
        """Read the given partitions, adding the ``write`` column and any ``extra_cols``."""
        spark, dfs = self._store.spark, []
        schema = table.columns + f", {MONTH_PARTITION} date" * bool(table.dated_by)
        for path in (partition.write for partition in partitions if partition.linked):
            external_df = (
                spark.read.schema(table.columns).parquet(path).select("*", *extra_cols)
            )
            if table.dated_by:
                external_df = external_df.withColumn(
                    MONTH_PARTITION, truncate_to_month(table.dated_by)
                )
            dfs.append(external_df.withColumn("write", lit(path)))
        # Data written before the table was partitioned is one level up and needs a separate scan.
        for is_partitioned in (True, False):
            managed = (
                p for p in partitions if not p.linked and bool(p.part) == is_partitioned
            )
            if paths := [self._folder(table, partition) for partition in managed]:
                reader = spark.read.option(
                    "basePath", f"{self._store.root}/{table.name}"
                )
                df = reader.schema(f"{schema}, write string").parquet(*paths)
                df = df.select("*", *extra_cols)
                dfs.append(df.drop(_BUCKET_PARTITION) if table.bucketed_by else df)
        return union_all(dfs) if dfs else empty_frame(spark, f"{schema}, write string")

    def _folder(self, table: Table, partition: Partition) -> str:
        segments = (f"/{name}={partition.part}" for name in _partition_columns(table))
        write_dir = f"{self._store.root}/{table.name}/write={partition.write}"
        return write_dir + "".join(segments) if partition.part else write_dir


def _table_from_manifest(name: str, entry: dict) -> Table:
    layout = (
        entry["dated_by"],
        entry.get("bucketed_by"),
        tuple(entry.get("derived_from", ())),
    )
    return Table(name, entry["columns"], tuple(entry["key"]), *layout)


def _prune_partitions(
    partitions: list[Partition], part_values: set[str]
) -> list[Partition]:
    """Return the partitions that may contain rows for the given months or buckets."""
    return [
        p for p in partitions if p.part in part_values or (part_values and not p.part)
    ]


def _non_overlapping_partitions(partitions: list[Partition]) -> set[Partition]:
    """Return the partitions that don't share a month or bucket with any other."""
    dir_counts = Counter(partition.part for partition in partitions)
    if dir_counts[""] and len(partitions) > 1:
        return set()
    return {partition for partition in partitions if dir_counts[partition.part] == 1}


def _split_remaining_rows(
    table: Table, rows: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split the rows left after a delete into those to copy unshuffled and those to compact."""
    unshuffled_df, shuffled_df = split_anti_join(rows, keys_df.select(*table.key))
    is_large = col(_FILE_BYTES) >= _LARGE_FILE_BYTES
    return _conform_to_schema(table, unshuffled_df.filter(is_large)), union_all(
        [unshuffled_df.filter(~is_large), shuffled_df]
    )


def _conform_to_schema(table: Table, rows: DataFrame) -> DataFrame:
    return rows.to(StructType.fromDDL(table.columns)) if table.columns else rows


def _partition_columns(table: Table) -> list[str]:
    return (
        [MONTH_PARTITION]
        if table.dated_by
        else [_BUCKET_PARTITION] * bool(table.bucketed_by)
    )


def _partition_value(table: Table, num_buckets: int) -> Column:
    """Return a row's month or bucket as it appears in the path; empty if unpartitioned."""
    if table.dated_by:
        return coalesce(
            truncate_to_month(table.dated_by).cast("string"), lit(_NULL_PARTITION)
        )
    if table.bucketed_by:
        return pmod(xxhash64(table.bucketed_by), lit(num_buckets)).cast("string")
    return lit("")


def _max_id(rows: DataFrame) -> Column:
    max_ids = [F.max(name) for name in ID_COLUMNS if name in rows.columns]
    return array_max(array(lit(0), *max_ids)).alias("last_id")
