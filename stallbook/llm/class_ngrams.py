"""Perplexity scoring with a class-based bigram model.

Based on Brown et al., "Class-based n-gram models of natural language" (1992):
``P(word | previous) = P(class | previous class) * P(word | class)``. Text is split on ASCII
whitespace, A to Z are lowercased, and an end token (the empty string) is appended.

Exchange clustering assigns *units* to classes. Each frequent word is its own unit. Rare words have
too little context to be clustered individually, so they are bucketed by suffix, which also assigns
a class to out-of-vocabulary words. Exact counts are still tracked for every word.
Tasks hold a shortlist of the most frequent words and get other words' units and classes via joins.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, length, lit, struct, zeroifnull

from stallbook.llm.batches import flatten_bytes, build_keyed_batch, split_batches
from stallbook.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    join_results,
    join_by_key,
    select_keyed_texts,
    settle,
    materialize_with_metrics,
    text_bytes,
)
from stallbook.llm.exchange import (
    PAIR_SCHEMA,
    Grid,
    run_exchange_clustering,
    collect_cell_counts,
)
from stallbook.operators.ordering import descending, with_positions

_SUFFIX_BUCKETS = 4093
_MAX_SHORTLIST_WORD_LENGTH = 48
_SLICE_BYTES = 8 << 20
# Word lookup tables above this size use a shuffle join.
_MAX_BROADCAST_BYTES = 32 << 20

# Pseudo-counts per class added to each transition row, distributed by overall class frequency.
_PRIOR_TOKENS = 64


@dataclass(frozen=True)
class Shortlist:
    """The most frequent words and their counts, sent to every task. Single-word units are first."""

    words: pa.Array
    counts: np.ndarray
    single_units: int

    def places(self, words: pa.Array) -> np.ndarray:
        """Return each word's index in the shortlist, or the shortlist length if it is absent."""
        return pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()

    def units(self, words: pa.Array, shortlist_indices: np.ndarray) -> np.ndarray:
        """Return each word's unit id: its index, or ``single_units`` plus its suffix bucket."""
        rare_indices = np.flatnonzero(shortlist_indices >= self.single_units)
        unit_ids = shortlist_indices.astype(np.int64)
        unit_ids[rare_indices] = self.single_units + _hash_suffixes(words, rare_indices)
        return unit_ids


@dataclass(frozen=True)
class ClassModel:
    """A trained class-based bigram model. State that grows with the corpus is kept in DataFrames.

    ``vocabulary`` holds each ``word`` and its ``count``. ``unlisted_classes`` maps each frequent
    ``word`` outside the shortlist to its ``class``. ``unit_classes`` covers the shortlist's units.
    """

    vocabulary: DataFrame
    unlisted_classes: DataFrame
    train_tokens: int
    train_words: int
    shortlist: Shortlist
    unit_classes: np.ndarray
    transitions: np.ndarray
    emission_totals: np.ndarray

    def classes_of(self, words: Iterable[str]) -> list[int]:
        """Return the class of each lowercase word, including out-of-vocabulary words."""
        query_words = pa.array([word.encode() for word in words], pa.binary())
        default_classes = self.unit_classes[
            self.shortlist.units(query_words, self.shortlist.places(query_words))
        ]
        query_df = self.vocabulary.sparkSession.createDataFrame(
            pa.table({"word": query_words.unique()})
        )
        matched_rows = self.unlisted_classes.join(query_df, "word").collect()
        class_by_word = {bytes(word): class_id for word, class_id in matched_rows}
        return list(
            map(class_by_word.get, query_words.to_pylist(), default_classes.tolist())
        )


def train_class_model(
    docs: DataFrame,
    classes: int = 32,
    rounds: int = 8,
    min_count: int = 20,
    shortlist: int = 1 << 18,
) -> ClassModel:
    """Count words and bigrams in all rows of ``docs``, then run ``rounds`` of exchange clustering.

    Each word with at least ``min_count`` occurrences is its own unit. Tasks hold the counts and
    classes of up to ``shortlist`` words and join in the rest; this size doesn't affect scores.
    """
    if classes < 1:
        raise ValueError("There must be a class.")
    texts = docs.select(text_bytes().alias("text"))
    vocabulary, metrics = materialize_with_metrics(
        texts.mapInArrow(_count_words, "word binary, count bigint")
        .groupBy("word")
        .agg(F.sum("count").alias("count")),
        tokens=zeroifnull(F.sum("count")),
        words=F.count("*"),
    )
    listed = _build_shortlist(vocabulary, metrics["tokens"], min_count, shortlist)
    word_units, n_word_units = _assign_unit_ids(
        vocabulary.filter(col("count") >= min_count)
    )
    unit = col("unit")
    unlisted_units = word_units.filter(unit >= listed.single_units)

    grid = Grid.fitting(n_word_units + _SUFFIX_BUCKETS, metrics["tokens"])
    keyed_texts = select_keyed_texts(
        docs if "doc_id" in docs.columns else docs.withColumn("doc_id", lit(0))
    )
    bigram_counts = _join_unlisted_values(
        keyed_texts, listed, _materialize_word_lookup(unlisted_units), "unit"
    ).mapInArrow(partial(_count_bigrams, listed=listed, grid=grid), PAIR_SCHEMA)
    assignments, transition_counts = run_exchange_clustering(
        bigram_counts, grid, classes, rounds
    )
    shortlist_assignments = assignments.filter(
        (unit < listed.single_units) | (unit >= n_word_units)
    )
    unit_classes = shortlist_assignments.toArrow().sort_by("unit")["class"].to_numpy()
    suffix_classes = unit_classes[listed.single_units :]

    def count_words_per_class(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.bincount(
                suffix_classes[_hash_suffixes(batch["word"], np.arange(len(batch)))]
            )
            yield pa.record_batch({"cell": np.arange(len(counts)), "count": counts})

    rare_words = vocabulary.filter(col("count") < min_count)
    frequent_counts = assignments.filter(unit < n_word_units).select("class", lit(1))
    rare_counts = rare_words.mapInArrow(count_words_per_class, "cell long, count long")
    class_sizes = collect_cell_counts(rare_counts.union(frequent_counts), classes)
    tokens_per_class = transition_counts.sum(axis=1)
    prior = (
        _PRIOR_TOKENS * classes * (tokens_per_class + 1) / (tokens_per_class + 1).sum()
    )
    return ClassModel(
        vocabulary,
        unlisted_classes=_materialize_word_lookup(
            unlisted_units.join(assignments, "unit").select("word", "class")
        ),
        train_tokens=metrics["tokens"],
        train_words=metrics["words"],
        shortlist=listed,
        unit_classes=unit_classes,
        transitions=(transition_counts + prior)
        / (tokens_per_class[:, None] + prior.sum()),
        # Emissions use add-one smoothing over each class's words plus one unknown word.
        emission_totals=tokens_per_class + class_sizes + 1,
    )


def score_documents(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``score``, ``perplexity`` and ``base_score``.

    ``score`` is the text's log10 probability, and ``base_score`` is the same under a unigram model
    with add-one smoothing. A null or empty text is scored as a single end token. Unknown words have
    nonzero probability, so scores are finite even if the training corpus was empty.
    """
    texts = select_keyed_texts(docs)
    listed = model.shortlist
    log_weights = np.log10(model.transitions / model.emission_totals)
    partial_scores = _join_unlisted_values(
        texts, listed, model.unlisted_classes, "class"
    ).mapInArrow(
        partial(
            _score_listed, listed=listed, assigned=model.unit_classes, steps=log_weights
        ),
        f"{DOC_KEY_SCHEMA}, copies bigint, tokens bigint, known bigint, counts double, steps double",
    )
    unlisted_scores = (
        _find_unlisted_words(texts, listed)
        .join(model.vocabulary, "word")
        .select(
            *DOC_KEY, lit(1).alias("known"), F.log10(col("count") + 1).alias("counts")
        )
    )
    n_tokens, n_known, log_count_sum, log_weight_sum = (
        F.sum(name) / F.sum("copies") for name in ("tokens", "known", "counts", "steps")
    )
    log_unigram_total = log10(model.train_tokens + model.train_words + 1)
    scores = (
        partial_scores.unionByName(unlisted_scores, allowMissingColumns=True)
        .groupBy(*DOC_KEY)
        .agg(
            n_tokens.cast("bigint").alias("n_tokens"),
            n_known.cast("bigint").alias("n_known"),
            (log_count_sum + log_weight_sum).alias("score"),
            F.pow(10.0, -(log_count_sum + log_weight_sum) / n_tokens).alias(
                "perplexity"
            ),
            (log_count_sum - n_tokens * log_unigram_total).alias("base_score"),
        )
    )
    return join_results(docs, settle(scores))


def _build_shortlist(
    vocabulary: DataFrame, n_tokens: int, min_count: int, size: int
) -> Shortlist:
    """Return up to ``size`` of the most frequent words within the length limit."""
    short_words = vocabulary.filter(length("word") <= _MAX_SHORTLIST_WORD_LENGTH)
    count = col("count")
    # The count threshold leaves at most 16 * size candidates to sort.
    candidates = short_words.filter(count >= n_tokens / (16 * max(size, 1)))
    top_words = candidates.orderBy(count.desc(), "word").limit(size)
    table = top_words.toArrow().sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    counts = table["count"].to_numpy()
    return Shortlist(
        table["word"].combine_chunks(), counts, int((counts >= min_count).sum())
    )


def _assign_unit_ids(frequent_words: DataFrame) -> tuple[DataFrame, int]:
    """Return each ``word`` with its ``unit`` id (its shortlist index, if any) and the row count."""
    order = [
        length("word") > _MAX_SHORTLIST_WORD_LENGTH,
        *descending("count", then="word"),
    ]
    word_units = with_positions(frequent_words, order).select(
        "word", (col("position") - 1).alias("unit")
    )
    word_units, metrics = materialize_with_metrics(word_units, words=F.count("*"))
    return word_units, metrics["words"]


def _materialize_word_lookup(df: DataFrame) -> DataFrame:
    """Materialize a lookup table keyed by ``word``, with a broadcast hint if it is small enough."""
    lookup, metrics = materialize_with_metrics(
        df, bytes=zeroifnull(F.sum(length("word") + 64))
    )
    return (
        lookup.hint("broadcast") if metrics["bytes"] <= _MAX_BROADCAST_BYTES else lookup
    )


def _find_unlisted_words(texts: DataFrame, listed: Shortlist) -> DataFrame:
    """Return each ``word`` outside the shortlist with its token position (``spot``) in the text."""
    schema = f"{DOC_KEY_SCHEMA}, word binary, spot int"
    return texts.mapInArrow(partial(_extract_unlisted_words, listed=listed), schema)


def _join_unlisted_values(
    texts: DataFrame, listed: Shortlist, lookup: DataFrame, value_col: str
) -> DataFrame:
    """Add the positions (``spots``) and ``values`` of each text's unlisted words in ``lookup``."""
    matches = (
        _find_unlisted_words(texts, listed)
        .join(lookup, "word")
        .groupBy(*DOC_KEY)
        .agg(collect_set(struct("spot", col(value_col).alias("value"))).alias("found"))
        .selectExpr(*DOC_KEY, "found.spot AS spots", "found.value AS `values`")
    )
    return join_by_key(texts, matches.hint("shuffle_hash"), "left")


def _fill_unlisted_values(
    values: np.ndarray, starts: np.ndarray, batch: pa.RecordBatch
) -> None:
    """Update the per-token ``values`` in place with the output of :func:`_join_unlisted_values`."""
    match_counts = pc.list_value_length(batch["spots"]).fill_null(0).to_numpy()
    token_indices = (
        np.repeat(starts, match_counts) + batch["spots"].flatten().to_numpy()
    )
    values[token_indices] = batch["values"].flatten().to_numpy()


def _hash_suffixes(words: pa.Array, indices: np.ndarray) -> np.ndarray:
    """Hash the last two bytes of each word at ``indices`` into ``_SUFFIX_BUCKETS`` buckets."""
    data, offsets = flatten_bytes(words)
    starts = offsets[indices]
    ends = offsets[indices + 1]
    suffixes = np.zeros(len(indices), np.int64)
    for offset_from_end in (2, 1):
        in_bounds = ends - offset_from_end >= starts
        suffixes[in_bounds] = (
            suffixes[in_bounds] * 256 + data[ends[in_bounds] - offset_from_end]
        )
    return suffixes % _SUFFIX_BUCKETS


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all tokens and each text's start offset in that array."""
    lowercased = pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))
    # Splitting yields one empty token (the end token) after a trailing space or for an empty text.
    terminated = pc.ascii_ltrim_whitespace(
        pc.binary_join_element_wise(lowercased, "", " ")
    )
    tokens = pc.ascii_split_whitespace(terminated)
    return tokens.values.view(pa.binary()), tokens.offsets.to_numpy()[:-1]


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _SLICE_BYTES):
        words, _ = _tokenize(batch["text"])
        yield pa.record_batch(words.value_counts().flatten(), names=["word", "count"])


def _count_bigrams(
    batches: Iterable[pa.RecordBatch], listed: Shortlist, grid: Grid
) -> Iterator[pa.RecordBatch]:
    """Count unit bigrams. Each text's end token also serves as the next text's start token."""
    for batch in split_batches(batches, _SLICE_BYTES):
        words, starts = _tokenize(batch["text"])
        unit_ids = listed.units(words, listed.places(words))
        # Convert to global unit ids, where suffix buckets come after the unlisted words.
        unit_ids[unit_ids >= listed.single_units] += (
            grid.units - _SUFFIX_BUCKETS - listed.single_units
        )
        _fill_unlisted_values(unit_ids, starts, batch)
        yield grid.tiles(np.roll(unit_ids, 1), unit_ids)


def _score_listed(
    batches: Iterable[pa.RecordBatch],
    listed: Shortlist,
    assigned: np.ndarray,
    steps: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Sum each text's log-probability terms, excluding only the log counts of unlisted words."""
    log_counts = np.log10(np.append(listed.counts, 0) + 1)
    for batch in split_batches(batches, _SLICE_BYTES):
        words, starts = _tokenize(batch["text"])
        shortlist_indices = listed.places(words)
        class_ids = assigned[listed.units(words, shortlist_indices)]
        _fill_unlisted_values(class_ids, starts, batch)
        yield build_keyed_batch(
            batch,
            np.arange(len(batch)),
            copies=np.ones(len(batch), np.int64),
            tokens=np.diff(starts, append=len(words)).astype(np.int64),
            known=np.add.reduceat(
                shortlist_indices < len(listed.words), starts, dtype=np.int64
            ),
            counts=np.add.reduceat(log_counts[shortlist_indices], starts),
            steps=np.add.reduceat(steps[np.roll(class_ids, 1), class_ids], starts),
        )


def _extract_unlisted_words(
    batches: Iterable[pa.RecordBatch], listed: Shortlist
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _SLICE_BYTES):
        words, starts = _tokenize(batch["text"])
        unlisted_indices = np.flatnonzero(listed.places(words) == len(listed.words))
        row_indices = np.searchsorted(starts, unlisted_indices, side="right") - 1
        positions = (unlisted_indices - starts[row_indices]).astype(np.int32)
        yield build_keyed_batch(
            batch, row_indices, word=words.take(unlisted_indices), spot=positions
        )
