"""Five-stage pipeline that turns raw documents into a sharded training dataset.

Each stage consumes the full output of the previous one. Results are checkpointed as Parquet in the
shared scratch directory, so losing an executor recomputes at most part of one stage. Rows pass
through unchanged, including any extra columns; only the last stage adds columns. Texts are never
truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from stallbook.llm.decontamination import drop_contaminated
from stallbook.llm.documents import read_table, settle
from stallbook.llm.language_id import identify_languages, train_language_models
from stallbook.llm.mixing import resample_documents, assign_cyclic_weights
from stallbook.llm.settings import (
    MIN_LANGUAGE_SCORE,
    MIX_OPTIONS,
    NEAR_DEDUP_OPTIONS,
    NUM_SHARDS,
    SOURCE_WEIGHTS,
)
from stallbook.llm.sharding import assign_shards, write_shards
from stallbook.llm.simhash import drop_near_duplicates
from stallbook.sources.scratch import create_scratch_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language models on the labelled rows and drop documents with a low language score.

    Null texts and texts without letters are dropped, as are all rows if none has a label. Unlabelled
    rows are scored like any other, and are dropped if no language model can compress them.
    """
    wrapped_df = docs.select("text", struct("*").alias("row"))
    scored_df = identify_languages(wrapped_df, train_language_models(docs))
    return scored_df.filter(col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest ID per SimHash cluster.

    Null and empty texts share a fingerprint, so only one of them is kept.
    """
    return drop_near_duplicates(docs, **NEAR_DEDUP_OPTIONS)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table anywhere in their text.

    Null and empty texts are kept, as are all rows if the benchmark is empty. A score equal to the
    threshold counts as contamination. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target share of the word count.

    Documents are sampled whole, and null or empty texts count as zero words. Sampling uses a row
    hash, so ties are broken deterministically and duplicate rows are treated identically.
    """
    return resample_documents(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), **MIX_OPTIONS
    )


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the rows as shards and return them with ``slot`` and ``shard`` columns.

    Existing columns with those names are overwritten. Every row is assigned by a hash of its ID and
    full text, which may be null or empty, so duplicate rows end up adjacent in the same shard.
    """
    return write_shards(
        assign_shards(docs, NUM_SHARDS), create_scratch_folder(spark, "shards")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs
