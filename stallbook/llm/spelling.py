"""Group spelling variants by composing the vocabulary with a single-edit transducer.

The acceptor for a large corpus's vocabulary does not fit on one machine, so it is built in
partitions, keyed by ``part``. Two words one edit apart share the prefix and suffix around any range
that contains the edit. A partition is defined by such a range, the pair's length, and that prefix
and suffix. The prefix and suffix select an initial state, from which only the substring in the
range has to be accepted. The initial ranges are the two halves of a word, and oversized partitions
are bisected again. Each pair belongs to exactly one partition.
"""

from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    greatest,
    left,
    lit,
    octet_length,
    regexp_extract_all,
    right,
    shiftright,
    stack,
    struct,
    substring,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from stallbook.llm.automata import build_minimal_acceptor, find_single_edit_pairs
from stallbook.llm.batches import split_batches_by_key
from stallbook.llm.documents import settle, materialize_with_metrics
from stallbook.operators.frames import force_repartition, union_all

LATIN_LETTER = r"[A-Za-z\u00C0-\u00FF]"

_PAIR_SCHEMA = "word string, n bigint, other string, other_n bigint"
_BLOCK_BYTES = 1 << 18


def extract_word_occurrences(
    docs: DataFrame, min_length: int = 1, letter_pattern: str = LATIN_LETTER
) -> DataFrame:
    """Return a ``doc_id`` and ``word`` row per maximal run of letters, lowercasing ASCII only.

    Texts are not truncated, null or empty texts yield no words, and duplicate rows all count.
    """
    tokens = regexp_extract_all(
        "text", lit(f"{letter_pattern}{{{max(min_length, 1)},}}+"), 0
    )
    is_ascii = F.length("word") == octet_length("word")
    # translate() is correct for every word, but several times slower than lower().
    translated = translate("word", ascii_uppercase, ascii_lowercase)
    words = docs.select("doc_id", explode(tokens).alias("word"))
    return words.withColumn(
        "word", when(is_ascii, F.lower("word")).otherwise(translated)
    )


def group_spellings(
    occurrences: DataFrame, min_length: int = 7, min_count: int = 2, dominance: int = 10
) -> DataFrame:
    """Return each ``word`` with its count ``n`` and the more frequent spelling it is a variant of.

    Each row of ``occurrences`` counts once toward its ``word``. Null words and other columns are
    ignored, and empty input returns no rows. Words need at least ``min_length`` code points and
    ``min_count`` occurrences to be included; there is no maximum length.

    ``n_near`` is the number of words at edit distance 1. The most frequent of them, with ties
    broken by code point order, becomes the word's ``form`` if its count ``form_n`` is at least
    ``dominance`` times ``n``; otherwise both are null. ``root`` is the end of the chain of forms,
    which may be the word itself.
    """
    if dominance < 2:
        raise ValueError(
            "A form must be at least twice as common, or forms could go in circles."
        )
    word_counts = (
        occurrences.filter(F.length("word") >= min_length).groupBy("word").count()
    )
    vocabulary = settle(word_counts.filter(col("count") >= min_count).toDF("word", "n"))

    pairs = find_spelling_pairs(vocabulary)
    symmetric_pairs = stack(lit(2), *pairs.columns, "other", "other_n", "word", "n")
    top_neighbor = F.min(struct((-col("other_n")).alias("rarity"), "other"))
    dominant = when(-top_neighbor["rarity"] >= dominance * col("n"), top_neighbor)
    neighbor_stats = settle(
        pairs.select(symmetric_pairs.alias(*pairs.columns))
        .groupBy("word", "n")
        .agg(
            dominant["other"].alias("form"),
            (-dominant["rarity"]).alias("form_n"),
            count("*").alias("n_near"),
        )
        .drop("n")
    )
    roots = _resolve_roots(
        neighbor_stats.select("word", col("form").alias("root")).dropna()
    )
    return (
        vocabulary.join(neighbor_stats, "word", "left")
        .join(roots, "word", "left")
        .withColumns({"root": coalesce("root", "word"), "n_near": zeroifnull("n_near")})
        .select("word", "form", "root", "n", "n_near", "form_n")
    )


def find_spelling_pairs(vocabulary: DataFrame, crowd: int = 1 << 15) -> DataFrame:
    """Return unique ``word``/``other`` pairs that differ by one inserted or substituted code point.

    ``vocabulary`` must contain distinct words; their counts ``n`` are carried through. ``crowd`` is
    the skew threshold: the maximum number of characters to accept from one initial state. It does
    not affect the result.
    """
    length = F.length("word")
    partitions = vocabulary.select(
        "word", "n", explode(array(length, length - 1)).alias("size")
    )
    partitions = partitions.withColumns({"start": lit(0), "stop": col("size") + 1})
    width = col("stop") - col("start")
    finalized = []
    while True:
        partitions = _bisect_partitions(partitions)
        sizes = (
            partitions.filter(width > 1).groupBy("part").agg(F.sum(width), count("*"))
        )
        skewed = sizes.toDF("part", "letters", "words").filter(
            f"letters > {crowd} AND words > 1"
        )
        skewed, metrics = materialize_with_metrics(
            skewed.select("part"), count=count("*")
        )
        if not metrics["count"]:
            break
        finalized.append(partitions.join(skewed, "part", "anti"))
        partitions = settle(partitions.join(skewed, "part", "semi"))

    sorted_words = force_repartition(
        union_all([*finalized, partitions]), "part"
    ).sortWithinPartitions("part")
    prefix, infix, suffix = _split_word_at_range()
    context_key = concat_ws(":", "size", "start", "stop", concat(prefix, suffix))
    sorted_words = sorted_words.withColumns({"around": context_key, "text": infix})
    return sorted_words.mapInArrow(_enumerate_edit_pairs, _PAIR_SCHEMA)


def _bisect_partitions(partitions: DataFrame) -> DataFrame:
    """Split each word's range in two, emitting a row per non-empty half with a new ``part`` hash.

    ``size`` is the length of a pair's shorter word. The pair's first mismatch is in
    ``[start, stop)`` and may be just past the end of the shorter word.
    """
    midpoint = shiftright(col("start") + col("stop"), 1)
    halves = stack(lit(2), "start", midpoint, midpoint, "stop").alias("start", "stop")
    bisected = partitions.select("word", "n", "size", halves).filter(
        col("start") < col("stop")
    )
    prefix, _, suffix = _split_word_at_range()
    return bisected.withColumn(
        "part", xxhash64("size", "start", "stop", prefix, suffix)
    )


def _split_word_at_range() -> tuple[Column, Column, Column]:
    """Split a word into the substrings before, within and after its range."""
    start = col("start")
    suffix_length = greatest(col("size") - col("stop"), lit(0))
    infix = substring("word", start + 1, F.length("word") - start - suffix_length)
    return left("word", start), infix, right("word", suffix_length)


def _enumerate_edit_pairs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Build one acceptor per block of complete partitions and yield the pairs belonging to them."""
    for block in split_batches_by_key(batches, "part", _BLOCK_BYTES):
        partition_ids = block["around"].dictionary_encode().indices.to_numpy()
        block = block.filter(np.bincount(partition_ids)[partition_ids] > 1)
        if not len(block):
            continue
        block = block.append_column(
            "initial", block["around"].dictionary_encode().indices
        )
        block = block.sort_by([("initial", "ascending"), ("text", "ascending")])
        infixes = block["text"].to_numpy(zero_copy_only=False).tolist()
        acceptor = build_minimal_acceptor(infixes, block["initial"].to_numpy())

        is_shorter = (
            pc.utf8_length(block["word"]).to_numpy() == block["size"].to_numpy()
        )
        widths = np.where(
            is_shorter, block["stop"].to_numpy() - block["start"].to_numpy(), 0
        )
        word_counts = block.select(["word", "n"])
        for upper, lower, position in find_single_edit_pairs(acceptor):
            in_range = position < widths[lower]
            columns = (
                word_counts.take(upper[in_range]).columns
                + word_counts.take(lower[in_range]).columns
            )
            yield pa.record_batch(columns, names=["word", "n", "other", "other_n"])


def _resolve_roots(steps: DataFrame) -> DataFrame:
    """Resolve each ``word`` to its final ``root`` by pointer jumping, doubling the hops per pass.

    Counts grow geometrically along a chain, so 64-bit counts need at most seven passes.
    """
    while True:
        joined = steps.join(steps.toDF("root", "next"), "root", "left")
        joined, metrics = materialize_with_metrics(joined, moved=count("next"))
        steps = joined.select("word", coalesce("next", "root").alias("root"))
        if not metrics["moved"]:
            return steps
