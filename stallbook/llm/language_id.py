"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts. A byte is encoded in the longest context in which it was
observed, plus an escape cost for each longer context (method C with exclusions; Moffat,
"Implementing the PPM data compression scheme", 1990). Counts are frozen after training, and a
text is assigned to the language that encodes it in the fewest bits.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_if,
    floor,
    length,
    lit,
    log2,
    shiftrightunsigned,
    when,
    xxhash64,
    zeroifnull,
)

from stallbook.llm.batches import flatten_bytes, iter_slices, split_batches
from stallbook.llm.documents import (
    materialize_with_metrics,
    text_bytes,
    text_or_empty,
    with_struct_fields,
)
from stallbook.operators.frames import force_repartition

UNDETERMINED = "und"

# Pads the context before a text's first byte. This value never occurs in UTF-8.
_PADDING_BYTE = 0xFF
_SLICE_BYTES = 1 << 20


class _ContextTreeLevel(NamedTuple):
    """One level of a context tree. Each n-gram packs a context and its next byte in an integer."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


@dataclass(frozen=True)
class LanguageModels:
    """A context tree for each language, with contexts of up to ``order`` bytes."""

    order: int
    trees: dict[str, list[_ContextTreeLevel]]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the exact code length in bits of each text (rows) in each language (columns)."""
        bits = np.zeros((len(texts), len(self.trees)))
        for row_slice in iter_slices(texts, _SLICE_BYTES):
            data, offsets = flatten_bytes(texts[row_slice])
            non_empty_idx = np.flatnonzero(np.diff(offsets))
            encoded = pa.array(_grams(data, offsets, self.order)).dictionary_encode()
            unique_ngrams = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy().astype(np.intp)
            for lang_idx, tree in enumerate(self.trees.values()):
                bits_per_byte = _compute_code_lengths(tree, unique_ngrams)[indices]
                bits[row_slice.start + non_empty_idx, lang_idx] = np.add.reduceat(
                    bits_per_byte, offsets[non_empty_idx]
                )
        return bits


def train_language_models(
    labelled_df: DataFrame, order: int = 3, sample_bytes: int = 16 << 20
) -> LanguageModels:
    """Train one model per language on the rows that have both ``text`` and ``lang``.

    The ``sample_bytes`` budget is split equally across languages. Texts are deduplicated and
    sampled whole, in hash order, until their language's quota is reached. This bounds the trees,
    which every task holds in memory: they have at most one leaf per sampled byte.
    """
    if not 0 <= order <= 6:
        raise ValueError(f"Contexts can be 0 to 6 bytes long: {order}")
    counts = (
        force_repartition(_sample_training_texts(labelled_df, sample_bytes), "text")
        .mapInArrow(
            partial(_count_ngrams, order=order),
            "lang string, gram bigint, count bigint",
        )
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    trees = {}
    for lang in sorted(counts["lang"].unique().to_pylist()):
        lang_counts = counts.filter(pc.field("lang") == lang)
        trees[lang] = _build_context_tree(
            lang_counts["gram"].to_numpy(), lang_counts["count"].to_numpy(), order
        )
    return LanguageModels(order, trees)


def identify_languages(docs_df: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, its probability ``score`` among the languages, and ``bits_per_byte``.

    Prediction uses only the text. Null texts and texts without letters are labelled ``und``, with a
    score of 0 and null ``bits_per_byte``, as are all texts if no language was trained. Ties resolve
    to the first language name.

    If every model encodes a text in more bits than its raw size, for example because its script was
    not seen in training, it matches no language and gets the closest one with a score of 0.
    """
    labels = pa.array([*models.trees, UNDETERMINED])

    @arrow_udf("lang_pred string, score double, bits_per_byte double")
    def predict(texts: pa.Array) -> pa.Array:
        byte_lengths = pc.binary_length(texts).to_numpy()
        is_undetermined = (byte_lengths == 0) | (not models.trees)
        bits = models.code_lengths(texts) if models.trees else np.zeros((len(texts), 1))
        min_bits = bits.min(axis=1)
        probability = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
        fields = {
            "lang_pred": labels.take(
                np.where(is_undetermined, len(models.trees), bits.argmin(axis=1))
            ),
            "score": np.where(
                is_undetermined | (min_bits > 8.0 * byte_lengths), 0.0, probability
            ),
            "bits_per_byte": pa.array(
                min_bits / np.maximum(byte_lengths, 1), mask=is_undetermined
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    input_bytes = when(text_or_empty().rlike(r"\p{L}"), text_bytes()).otherwise(
        lit(b"")
    )
    return with_struct_fields(
        docs_df, predict(input_bytes), ["lang_pred", "score", "bits_per_byte"]
    )


def _sample_training_texts(labelled_df: DataFrame, sample_bytes: int) -> DataFrame:
    """Sample distinct texts in hash order, stopping after the one that fills its language's quota.

    Sizes are first aggregated by hash range, so only the ranges needed for the quota are sorted.
    """
    texts_df = labelled_df.select(
        col("lang").cast("string"), text_bytes().alias("text")
    )
    texts_df = texts_df.filter(col("lang").isNotNull() & (length("text") > 0))
    texts_df = texts_df.withColumn("draw", shiftrightunsigned(xxhash64("text"), 1))
    # Range boundaries grow geometrically, by about 20% each, to suit a corpus of any size.
    texts_df = texts_df.withColumn("range", floor(log2(col("draw") + 1.0) * 4))

    def sum_preceding(size, order):
        window = Window.partitionBy("lang").orderBy(order)
        return zeroifnull(
            F.sum(size).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    range_sizes_df, metrics = materialize_with_metrics(
        texts_df.select("lang", "range", "draw", length("text").alias("size"))
        .distinct()
        .groupBy("lang", "range")
        .agg(F.sum("size").alias("size"))
        .withColumn("before", sum_preceding("size", "range")),
        languages=count_if(col("before") == 0),
    )
    under_quota = col("before") < sample_bytes / max(metrics["languages"], 1)
    sampled_df = texts_df.join(
        range_sizes_df.filter(under_quota), ["lang", "range"], "left_semi"
    ).distinct()
    sampled_df = sampled_df.withColumn("before", sum_preceding(length("text"), "draw"))
    return sampled_df.filter(under_quota).select("lang", "text")


def _grams(data: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """Pack each byte into an integer, with the preceding ``order`` bytes in the higher bits."""
    ngrams, shifted = data.astype(np.int64), data
    for depth in range(1, order + 1):
        shifted = np.roll(shifted, 1)
        shifted[offsets[offsets < len(data)]] = _PADDING_BYTE
        ngrams |= shifted.astype(np.int64) << 8 * depth
    return ngrams


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _SLICE_BYTES):
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            ngrams, counts = np.unique(
                _grams(*flatten_bytes(texts), order), return_counts=True
            )
            langs = pa.repeat(lang, len(ngrams))
            yield pa.record_batch({"lang": langs, "gram": ngrams, "count": counts})


def _truncate_contexts(ngrams: np.ndarray, depth: int) -> np.ndarray:
    """Truncate each n-gram's context to ``depth`` bytes."""
    return ngrams & ((1 << 8 * (depth + 1)) - 1)


def _build_context_tree(
    max_order_ngrams: np.ndarray, max_order_counts: np.ndarray, order: int
) -> list[_ContextTreeLevel]:
    """Build the tree levels from the highest-order n-gram counts, starting at the empty context.

    After an escape, bytes observed in the context are excluded from the next shorter one. With
    frozen counts this only rescales the shorter context, so the factor is part of the escape cost.
    """
    levels = []
    parent_counts = parent_totals = None
    for depth in range(order + 1):
        ngrams, ngram_idx = np.unique(
            _truncate_contexts(max_order_ngrams, depth), return_inverse=True
        )
        counts = np.bincount(ngram_idx, max_order_counts)
        contexts, first_idx, context_idx, num_symbols = np.unique(
            ngrams >> 8, return_index=True, return_inverse=True, return_counts=True
        )
        totals = np.bincount(context_idx, counts) + num_symbols
        if levels:
            parent_idx = np.searchsorted(
                levels[-1].grams, _truncate_contexts(ngrams, depth - 1)
            )
            backoff_totals = parent_totals[parent_idx[first_idx]]
            scale = backoff_totals / (
                backoff_totals - np.bincount(context_idx, parent_counts[parent_idx])
            )
        else:
            # The empty context backs off to a uniform distribution over unseen bytes.
            scale = 1 / np.maximum(256 - num_symbols, 1)
        gram_bits = np.log2(totals[context_idx] / counts)
        escape_bits = np.log2(totals / num_symbols / scale)
        levels.append(_ContextTreeLevel(ngrams, gram_bits, contexts, escape_bits))
        parent_counts = counts
        parent_totals = totals[context_idx]
    return levels


def _compute_code_lengths(
    tree: list[_ContextTreeLevel], ngrams: np.ndarray
) -> np.ndarray:
    """Return the code length of each n-gram's last byte, including escape costs."""
    bits = np.zeros(len(ngrams))
    pending_idx = np.arange(len(ngrams))
    for depth, level in reversed(list(enumerate(tree))):
        lookup_keys = _truncate_contexts(ngrams[pending_idx], depth)
        indices, ngram_found = _search_sorted(level.grams, lookup_keys)
        bits[pending_idx[ngram_found]] += level.gram_bits[indices[ngram_found]]
        pending_idx = pending_idx[~ngram_found]
        indices, context_found = _search_sorted(
            level.contexts, lookup_keys[~ngram_found] >> 8
        )
        bits[pending_idx[context_found]] += level.escape_bits[indices[context_found]]
    return bits


def _search_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return indices, sorted_keys[indices] == values
