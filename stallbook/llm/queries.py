"""Queries running each operator with production settings on a folder's ``documents`` or ``pages``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    format_string,
    get,
    length,
    lit,
    nullif,
    sha2,
    size,
)

from stallbook.llm.chunk_dedup import remove_repeated_chunks
from stallbook.llm.class_ngrams import score_documents, train_class_model
from stallbook.llm.decontamination import detect_contamination
from stallbook.llm.divergence import judge_quality
from stallbook.llm.documents import read_table, text_bytes
from stallbook.llm.language_id import identify_languages, train_language_models
from stallbook.llm.licences import scan_licences
from stallbook.llm.mixing import plan_mix, assign_cyclic_weights
from stallbook.llm.search import search
from stallbook.llm.settings import (
    MIX_OPTIONS,
    NEAR_DEDUP_OPTIONS,
    MIN_REPEAT_BYTES,
    SEARCH_TOP_K,
    NUM_SHARDS,
    SOURCE_WEIGHTS,
    SPELLING_OPTIONS,
    URL_RULES,
)
from stallbook.llm.sharding import assign_shards, write_shards
from stallbook.llm.simhash import near_duplicate_groups
from stallbook.llm.spelling import group_spellings, extract_word_occurrences
from stallbook.llm.suffix_dedup import remove_repeats
from stallbook.llm.url_filter import classify_urls
from stallbook.sources.scratch import create_scratch_folder


def class_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a class n-gram model trained on six of seven folds."""
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", _is_held_out(folds=7)
    )
    model = train_class_model(docs.filter(~col("held_out")))
    return score_documents(docs, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the lowest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_table(spark, folder, "documents"), **NEAR_DEDUP_OPTIONS
    )
    hex_fingerprint = format_string("%016x", "fingerprint").alias("fingerprint")
    return groups.select("doc_id", hex_fingerprint, "component_id")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with models trained on three of four folds."""
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", _is_held_out(folds=4)
    )
    predictions = identify_languages(
        docs, train_language_models(docs.filter(~col("held_out")))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality counts, distances from its language, and filter result."""
    return judge_quality(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "char_distance",
        "word_distance",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    docs = read_table(spark, folder, "documents")
    mix_plan = plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), **MIX_OPTIONS
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "rate", "copies"
    )


def exact_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all long repeated substrings; return removal stats and a hash of the remaining text."""
    return remove_repeats(
        read_table(spark, folder, "documents"), MIN_REPEAT_BYTES
    ).select(*_removal_stats_columns(), sha2("kept", 256).alias("kept_sha256"))


def shard_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to shards and return each document's shard and slot."""
    sharded_docs = assign_shards(read_table(spark, folder, "documents"), NUM_SHARDS)
    written_docs = write_shards(sharded_docs, create_scratch_folder(spark, "shards"))
    return written_docs.select("doc_id", "shard", "slot", _size_in_bytes())


def licence_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licences detected in each document and their strictest terms."""
    return scan_licences(read_table(spark, folder, "documents")).select(
        "doc_id",
        size("licences").cast("bigint").alias("n_licences"),
        nullif(array_join("licences", " AND "), lit("")).alias("licences"),
        "terms",
        "is_licence_text",
    )


def repeated_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text after removing chunks that appear in an earlier document."""
    deduplicated = remove_repeated_chunks(read_table(spark, folder, "documents"))
    return deduplicated.select(*_removal_stats_columns(), col("kept").alias("text"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the most similar item."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    best_match = get(
        F.filter("leaks", lambda leak: leak.similarity == col("similarity")), 0
    )
    return detect_contamination(docs, benchmark).select(
        "doc_id",
        "contaminated",
        size("leaks").cast("bigint").alias("n_items"),
        best_match.item_id.alias("item_id"),
        "similarity",
    )


def best_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top-k documents for each benchmark item, ranked by BM25."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return search(docs, benchmark, SEARCH_TOP_K)


def spelling_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each word that meets the minimum length to its more frequent canonical spelling."""
    words = extract_word_occurrences(
        read_table(spark, folder, "documents"), SPELLING_OPTIONS["min_length"]
    )
    return group_spellings(words, **SPELLING_OPTIONS)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked, using ``URL_RULES`` and the terms in its URL."""
    classified = classify_urls(read_table(spark, folder, "pages"), URL_RULES)
    kinds = ("strict", "soft")
    hit_counts = [
        size(f"{kind}_terms").cast("bigint").alias(f"n_{kind}") for kind in kinds
    ]
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", *hit_counts, "soft_weight"
    )


def _is_held_out(folds: int) -> Column:
    """Return whether a document is in the held-out fold. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(2)


def _size_in_bytes() -> Column:
    return length(text_bytes()).cast("bigint").alias("n_bytes")


def _removal_stats_columns() -> list[Column | str]:
    span_count = size("spans").cast("bigint").alias("n_spans")
    return ["doc_id", _size_in_bytes(), "n_removed", span_count]
