"""Parallel reads of a single CSV file whose quoted fields may contain line breaks.

Whether a line starts inside quotes can't be determined locally. Counting quotes doesn't work
either, because a quote in the middle of a field is literal text. Each byte range is therefore
scanned under both initial quote states. Chaining the results gives each range its actual state and
record offset, and then all ranges are read in parallel. A single-range file needs no scan.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    last,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)

from stallbook.operators.frames import union_all
from stallbook.operators.sheets import RECORD_PATTERN, RECORDS_BEFORE
from stallbook.schemas import SHEET_FILES_SCHEMA
from stallbook.sources import file_tasks
from stallbook.sources.scratch import materialize, materialize_measured

_MIN_TASK_BYTES = 1 << 20
_RANGE_SCAN_TYPE = "struct<records bigint, ends_quoted boolean>"
_RANGE_SCANS_SCHEMA = f"file_path string, start bigint, stop bigint, if_outside {_RANGE_SCAN_TYPE}, if_inside {_RANGE_SCAN_TYPE}"


def read_in_ranges(files_df: DataFrame, range_bytes: int, piece_size: int) -> DataFrame:
    """Read the CSV files listed in ``files_df`` (``file_path``, ``size``) as chunks of records."""
    starts = sequence(lit(0), greatest(col("size") - 1, lit(0)), lit(range_bytes))
    stop = col("start") + range_bytes
    ranges_df, metrics = materialize_measured(
        files_df.withColumn("start", explode(starts)).withColumn(
            "stop", least(stop, "size")
        ),
        followed=count_if(stop < col("size")),
        bytes=zeroifnull(F.sum(col("stop") - col("start"))),
    )
    cores = files_df.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(metrics["bytes"] // max(range_bytes, _MIN_TASK_BYTES), cores)

    is_last = col("stop") == col("size")
    non_final_df = (
        ranges_df.filter(~is_last)
        .select("file_path", "start", "stop")
        .repartition(num_tasks)
    )
    scans_df = non_final_df.mapInArrow(
        partial(file_tasks.survey_ranges, record=RECORD_PATTERN), _RANGE_SCANS_SCHEMA
    )
    scans_df = materialize(scans_df) if metrics["followed"] else scans_df.limit(0)
    resolved_df = _resolve_range_states(
        union_all([scans_df, ranges_df.filter(is_last)])
    )

    read_chunks = partial(
        file_tasks.sheet_pieces, record=RECORD_PATTERN, size=piece_size
    )
    to_read_df = resolved_df.filter(~col("records").eqNullSafe(0)).repartition(
        num_tasks
    )
    return to_read_df.mapInArrow(
        read_chunks, f"{SHEET_FILES_SCHEMA}, {RECORDS_BEFORE} bigint"
    )


def _resolve_range_states(scans_df: DataFrame) -> DataFrame:
    """Resolve each range's initial ``quoted`` state, ``records`` count and offset (``earlier``).

    A range preserves the quote state, flips it, or resets it to a fixed value. Its initial state
    is therefore the value of the most recent reset, flipped once for each flipping range since.
    """
    file_window = Window.partitionBy("file_path").orderBy("start")
    preceding = file_window.rowsBetween(Window.unboundedPreceding, -1)
    if_outside = col("if_outside.ends_quoted")
    if_inside = col("if_inside.ends_quoted")
    flipped = col("flips") % 2 == 1
    base_state = last(
        when(if_outside == if_inside, if_outside != flipped), ignorenulls=True
    ).over(preceding)
    selected_scan = when(col("quoted"), col("if_inside")).otherwise(col("if_outside"))
    return (
        scans_df.withColumn("flips", count_if(if_outside & ~if_inside).over(preceding))
        .withColumn("quoted", coalesce(base_state, lit(False)) != flipped)
        .withColumn("records", selected_scan["records"])
        .withColumn("earlier", zeroifnull(F.sum("records").over(preceding)))
        .select("file_path", "start", "quoted", "records", "earlier")
    )
