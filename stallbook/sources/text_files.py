"""Write reports and extracts as single, named, human-readable text files."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

from stallbook.sources.filesystem import Location
from stallbook.sources.scratch import create_scratch_folder, scratch_scope


def write_text_files(lines: DataFrame, folder: str, names: Iterable[str]) -> None:
    """Write each ``text`` to its ``file`` in ``line`` order as UTF-8, overwriting existing files.

    Executors sort and write the lines; the part files are then concatenated byte for byte.
    """
    spark, names = lines.sparkSession, list(names)
    lines = lines.withColumn("file", array_position(lit(names), col("file")))
    sorted_lines = lines.orderBy("file", "line").select("file", "text")
    with scratch_scope(spark):
        staging = Location(spark, create_scratch_folder(spark, "text"))
        sorted_lines.write.partitionBy("file").text(str(staging))
        for file_index, name in enumerate(names, start=1):
            partition_dir = staging / f"file={file_index}"
            (Location(spark, folder) / name).write_joined(
                partition_dir / part
                for part in partition_dir.names()
                if part.startswith("part-")
            )
