"""Seed generation and matching to find passages that may contain a benchmark item.

A seed is a rare pair of words separated by at most one other word in both the item and the passage.
Two consecutive edits cancel out the score of the next matching word, so an alignment's entire score
comes from such pairs. A leak therefore shares many of them with its item, wherever the edits occur.

A pair is rare if its words are unlikely to co-occur by chance. The pair's own corpus frequency is
not used, because an item that has leaked into many documents would then go undetected.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    concat,
    count_distinct,
    explode,
    greatest,
    inline,
    lit,
    log2,
    make_valid_utf8,
    percent_rank,
    posexplode,
    sequence,
    shiftleft,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from stallbook.llm.batches import build_keyed_batch, split_batches
from stallbook.llm.documents import (
    DOC_KEY_SCHEMA,
    settle,
    materialize_with_metrics,
    text_or_empty,
)
from stallbook.llm.hash_filter import build_hash_filter, might_contain
from stallbook.llm.word_hashes import hash_words
from stallbook.operators.frames import skew_safe_join

# Length of the word n-grams used to detect boilerplate shared across items.
PHRASE_WORDS = 5

_PAIR_DISTANCES = (1, 2)
_SLICE_BYTES = 4 << 20
_POLYNOMIAL_HASH_BASE = 0x2545F4914F6CDD1D


def distinct_items(benchmark_df: DataFrame, max_item_freq: int) -> DataFrame:
    """Deduplicate to one ``item`` per ``words`` sequence, keeping the lowest ``item_id``.

    ``whole`` is the hash of the full sequence. ``own`` flags the words that are not boilerplate,
    meaning not part of a phrase found in more than ``max_item_freq`` items, such as an instruction
    or a list of standard answers.
    """

    @arrow_udf("words array<bigint>, whole bigint")
    def hash_texts(texts: pa.Array) -> pa.Array:
        words = hash_words(texts)
        text_hashes = [
            _hash_ngrams(text_words, len(text_words))[0] for text_words in words
        ]
        columns = {
            "words": pa.array(words, pa.list_(pa.int64())),
            "whole": np.array(text_hashes),
        }
        return pa.record_batch(columns).to_struct_array()

    hashes = hash_texts(make_valid_utf8(text_or_empty())).alias("hashes")
    items_df = settle(
        benchmark_df.select(col("item_id").cast("bigint"), hashes)
        .groupBy("hashes")
        .agg(F.min("item_id").alias("item_id"))
        .select(xxhash64("hashes.words").alias("item"), "item_id", "hashes.*")
    ).filter(size("words") > 0)

    ngrams = transform(
        "words", lambda _, i: xxhash64(F.slice("words", i + 1, PHRASE_WORDS))
    )
    full_ngrams = F.slice(ngrams, 1, greatest(size("words") - PHRASE_WORDS + 1, lit(0)))
    phrases_df = items_df.select(
        "item", posexplode(full_ngrams).alias("start", "phrase")
    )
    boilerplate_df = skew_safe_join(
        phrases_df,
        _find_widely_shared(phrases_df, "phrase", max_item_freq),
        ["phrase"],
        "semi",
    )
    covered_positions = explode(sequence("start", col("start") + PHRASE_WORDS - 1))
    all_positions_df = items_df.select(
        "item", explode(sequence(lit(0), size("words") - 1))
    )
    positions_df = all_positions_df.union(
        boilerplate_df.select("item", covered_positions)
    ).toDF("item", "place")
    flagged_df = positions_df.groupBy("item", "place").agg(
        (F.count("*") == 1).alias("own")
    )
    content_mask = sort_array(collect_list(struct("place", "own")))["own"].alias("own")
    return settle(items_df.join(flagged_df.groupBy("item").agg(content_mask), "item"))


def extract_item_word_pairs(items_df: DataFrame) -> DataFrame:
    """Return each ``item``'s non-boilerplate ``(first, second)`` word pairs, hashed as ``seed``."""
    content_words = zip_with(
        "words", "own", lambda word, is_content: when(is_content, word)
    )
    words_df = items_df.select("item", content_words.alias("words"))
    shifted_words = (
        F.slice("words", distance + 1, size("words")) for distance in _PAIR_DISTANCES
    )
    zipped = concat(
        *(arrays_zip("words", shifted.alias("later")) for shifted in shifted_words)
    )
    pairs_df = words_df.select("item", inline(zipped)).toDF("item", "first", "second")
    seed = col("first").bitwiseXOR(shiftleft("second", 1))
    return pairs_df.dropna().distinct().withColumn("seed", seed)


def select_rare_pairs(
    pairs_df: DataFrame, texts_df: DataFrame, min_surprisal: float, max_item_freq: int
) -> DataFrame:
    """Keep pairs with at least ``min_surprisal`` bits in ``texts_df``, plus each item's rarer half.

    Pairs found in more than ``max_item_freq`` items are dropped, which caps each seed's fan-out.
    """
    pairs_df = settle(
        skew_safe_join(
            pairs_df,
            _find_widely_shared(pairs_df, "seed", max_item_freq),
            ["seed"],
            "anti",
        )
    )
    words_df = pairs_df.select(explode(array("first", "second")).alias("word"))
    count_words = partial(_count_words, wanted=build_hash_filter(words_df, col("word")))
    counts_df, metrics = materialize_with_metrics(
        texts_df.select("text")
        .mapInArrow(count_words, "word bigint, count bigint")
        .groupBy("word")
        .agg(F.sum("count").alias("count")),
        size=zeroifnull(F.sum("count")),
    )
    surprisal = lit(0)
    for side in ("first", "second"):
        pairs_df = pairs_df.join(counts_df.toDF(side, f"{side}_count"), side, "left")
        surprisal += log2((metrics["size"] + 1) / (zeroifnull(f"{side}_count") + 1))
    rank = percent_rank().over(Window.partitionBy("item").orderBy(surprisal.desc()))
    return pairs_df.withColumn("rank", rank).filter(
        (surprisal >= min_surprisal) | (col("rank") <= 0.5)
    )


def sightings(
    texts_df: DataFrame, seeds_df: DataFrame, lengths: list[int]
) -> DataFrame:
    """Join ``seeds_df`` to the document key and ``position`` of each occurrence in ``texts_df``.

    A ``seed`` is the hash of a word pair, or of a word n-gram whose length is in ``lengths``.
    """
    match_seeds = partial(
        _match_seeds, wanted=build_hash_filter(seeds_df, col("seed")), lengths=lengths
    )
    candidates_df = texts_df.mapInArrow(
        match_seeds, f"{DOC_KEY_SCHEMA}, seed bigint, position bigint"
    )
    return candidates_df.join(seeds_df, "seed")


def _find_widely_shared(df: DataFrame, key_col: str, max_item_freq: int) -> DataFrame:
    item_counts_df = df.groupBy(key_col).agg(count_distinct("item").alias("sharers"))
    return item_counts_df.filter(col("sharers") > max_item_freq).select(key_col)


def _hash_ngrams(words: np.ndarray, length: int) -> np.ndarray:
    """Compute the polynomial rolling hash of each n-gram of ``length`` words using prefix sums."""

    def compute_powers(base: int, count: int) -> np.ndarray:
        return np.cumprod(np.full(max(count, 0), base, np.uint64)).view(np.int64)

    prefix_sums = np.r_[
        0, np.cumsum(words * compute_powers(_POLYNOMIAL_HASH_BASE, len(words)))
    ]
    inverse_powers = compute_powers(
        pow(_POLYNOMIAL_HASH_BASE, -1, 1 << 64), len(prefix_sums) - length
    )
    return (prefix_sums[length:] - prefix_sums[: len(inverse_powers)]) * inverse_powers


def _count_words(
    batches: Iterable[pa.RecordBatch], wanted: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Count the words that pass the ``wanted`` hash filter, grouping all others under word 0."""
    for batch in split_batches(batches, _SLICE_BYTES):
        words = np.concatenate(hash_words(batch["text"]))
        word_counts = np.unique(
            np.where(might_contain(wanted, words), words, 0), return_counts=True
        )
        yield pa.record_batch(list(word_counts), names=["word", "count"])


def _iter_candidate_seeds(
    words: np.ndarray, lengths: list[int]
) -> Iterator[tuple[np.ndarray, int]]:
    """For each seed type, yield the hashes at every position and the number of words they span."""
    for distance in _PAIR_DISTANCES:
        yield words[:-distance] ^ (words[distance:] << 1), distance + 1
    for length in lengths:
        yield _hash_ngrams(words, length), length


def _match_seeds(
    batches: Iterable[pa.RecordBatch], wanted: np.ndarray, lengths: list[int]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _SLICE_BYTES):
        words_per_text = hash_words(batch["text"])
        offsets = np.cumsum([0, *map(len, words_per_text)])
        for hashes, span in _iter_candidate_seeds(
            np.concatenate(words_per_text), lengths
        ):
            hits = np.flatnonzero(might_contain(wanted, hashes))
            row_idx = np.searchsorted(offsets, hits, side="right") - 1
            within_text = hits + span <= offsets[row_idx + 1]
            hits = hits[within_text]
            row_idx = row_idx[within_text]
            yield build_keyed_batch(
                batch, row_idx, seed=hashes[hits], position=hits - offsets[row_idx]
            )
