"""Detection of benchmark contamination in training text, including edited or reworded items.

Uses seed-and-extend: each item's rare word n-grams are joined to their occurrences in documents,
and Smith-Waterman alignment then scores the passage around each match. Boilerplate shared by many
items, such as instructions, doesn't identify any one item and is excluded from seeding and scoring.

Words are case-insensitive runs of letters and digits; each Chinese or Japanese character is a word.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_remove,
    array_repeat,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    isnull,
    least,
    lit,
    make_valid_utf8,
    size,
    sort_array,
    struct,
    to_json,
    when,
    zeroifnull,
)

from stallbook.llm.alignment import MATCH, Alignment, align
from stallbook.llm.batches import build_keyed_batch, split_batches
from stallbook.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    join_results,
    join_by_key,
    key_columns,
    settle,
    materialize_with_metrics,
    text_or_empty,
)
from stallbook.llm.leak_seeds import (
    PHRASE_WORDS,
    distinct_items,
    extract_item_word_pairs,
    select_rare_pairs,
    sightings,
)
from stallbook.llm.word_hashes import hash_words

_ALIGNMENTS = f"{DOC_KEY_SCHEMA}, item bigint, score bigint, start bigint, end bigint"
_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds for seed selection and leak detection. Scores are measured in words: a match
    scores 1, and a substitution, insertion or deletion costs 0.5.

    An item's *own* words are those outside phrases shared by more than ``most_sharers`` items. A
    passage is a leak if it scores at least ``min_similarity`` times the own word count. That
    threshold is clamped between ``least_words`` and ``enough_words``, and never exceeds the count.
    Items with at most ``least_words`` words, or too few own words, require a verbatim match.

    Seeds have at least ``rare_bits`` of surprisal or are in the rarer half of their item's pairs.
    With ``exact``, every pair of own words is a seed. This is slower, but for items without shared
    text it gives the same results as aligning every document.
    """

    rare_bits: float = 28.0
    min_similarity: float = 0.5
    least_words: int = 8
    enough_words: int = 13
    most_sharers: int = 8
    exact: bool = False


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Add ``contaminated``, the highest ``similarity`` (0 if clean) and the list of ``leaks``.

    ``benchmark`` has an integer ``item_id`` and a ``text``, and may be of any size. Each leak has
    the ``item_id``, its ``similarity`` from 0 to 1, and the document's best-aligned word range
    ``[start, end)``, the earliest on a tie. Null and empty documents are clean, as are all documents
    if the benchmark is empty. Items with no words never match, but single-word items can.
    Items with identical words are deduplicated and reported under their lowest id.
    """
    texts = docs.select(*key_columns(), make_valid_utf8(text_or_empty()).alias("text"))
    items, seeds, verbatim_lengths = _build_seeds(
        distinct_items(benchmark, rules.most_sharers), texts, rules
    )

    # Ignore a single word-pair match as noise, since a real leak produces several.
    positions = collect_set("position")
    is_candidate = (
        (size(positions) > 1) | (F.min("seed") != F.max("seed")) | bool_or("verbatim")
    )
    seed_matches = sightings(texts, seeds, verbatim_lengths).groupBy(*DOC_KEY, "item")
    candidates = seed_matches.agg(
        positions.alias("positions"), is_candidate.alias("telling")
    ).filter("telling")
    candidates = settle(candidates)

    # Collect each document's candidate items into one row so its text is tokenized only once.
    candidate_items = collect_list(struct("item", "words", "own", "positions")).alias(
        "suspects"
    )
    candidates_by_doc = settle(
        candidates.join(items, "item").groupBy(*DOC_KEY).agg(candidate_items)
    )
    candidate_texts = join_by_key(texts, candidates.select(*DOC_KEY), "left_semi")
    alignments = join_by_key(candidate_texts, candidates_by_doc).mapInArrow(
        _align_candidates, _ALIGNMENTS
    )
    score = col("score") / MATCH
    leak = struct("item_id", (score / col("size")).alias("similarity"), "start", "end")
    leaks = (
        alignments.join(items.select("item", "item_id", "size", "needed"), "item")
        .filter(score >= col("needed"))
        .groupBy(*DOC_KEY)
        .agg(sort_array(collect_set(leak)).alias("leaks"))
    )
    return join_results(docs, settle(leaks)).withColumns(
        {
            "contaminated": col("leaks").isNotNull(),
            "similarity": zeroifnull(array_max(col("leaks")["similarity"])),
            "leaks": coalesce("leaks", array()),
        }
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the rows of ``docs`` not flagged by :func:`detect_contamination`, unchanged."""
    scored_docs = detect_contamination(
        docs.select("doc_id", "text", struct("*").alias("row")), benchmark, rules
    )
    return scored_docs.filter(~col("contaminated")).select("row.*")


def _build_seeds(
    items: DataFrame, texts: DataFrame, rules: ContaminationConfig
) -> tuple[DataFrame, DataFrame, list[int]]:
    """Return the items with their ``size`` and minimum score (``needed``), their seeds, and the
    distinct lengths of ``verbatim`` items. A verbatim item's only seed is its full text.
    """
    n_words = size("words")
    n_own_words = size(array_remove("own", False))
    pairs = extract_item_word_pairs(
        items.filter((n_words > rules.least_words) & (n_own_words >= PHRASE_WORDS))
    )
    if not rules.exact:
        pairs = select_rare_pairs(pairs, texts, rules.rare_bits, rules.most_sharers)
    seeds_by_item = pairs.groupBy("item").agg(collect_set("seed").alias("seeds"))
    items = items.join(seeds_by_item.filter(size("seeds") > 1), "item", "left")

    is_verbatim = isnull("seeds")
    min_score = greatest(n_own_words * rules.min_similarity, lit(rules.least_words))
    column_variants = {
        "own": (array_repeat(lit(True), n_words), col("own")),
        "size": (n_words, n_own_words),
        "needed": (n_words, least(min_score, n_own_words, lit(rules.enough_words))),
        "seeds": (array("whole"), col("seeds")),
    }
    columns = {
        name: when(is_verbatim, verbatim).otherwise(fuzzy)
        for name, (verbatim, fuzzy) in column_variants.items()
    }
    items, metrics = materialize_with_metrics(
        items.withColumns(columns | {"verbatim": is_verbatim}),
        lengths=to_json(collect_set(when(col("verbatim"), n_words))),
    )
    seeds = settle(items.select("item", "verbatim", explode("seeds").alias("seed")))
    return items, seeds, json.loads(metrics["lengths"])


def _align_candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _SLICE_BYTES):
        doc_candidates = zip(
            hash_words(batch["text"]), batch["suspects"].to_pylist(), strict=True
        )
        alignments = [
            (row_index, candidate["item"], *_find_best_alignment(words, candidate))
            for row_index, (words, candidates) in enumerate(doc_candidates)
            for candidate in candidates
        ]
        row_indices, *results = (
            pa.array(column, pa.int64()) for column in zip(*alignments)
        )
        names = ("item", *Alignment._fields)
        yield build_keyed_batch(
            batch, row_indices, **dict(zip(names, results, strict=True))
        )


def _find_best_alignment(words: np.ndarray, candidate: dict) -> Alignment:
    """Align the item around each of its seed matches and return the highest-scoring alignment.

    An insertion costs half a match, so an alignment is at most three times the item's length.
    """
    item_words = np.array(candidate["words"])
    own_mask = np.array(candidate["own"])
    radius = 3 * len(item_words)
    best = Alignment(0, 0, 0)
    positions = np.sort(candidate["positions"])
    for cluster in np.split(
        positions, np.flatnonzero(np.diff(positions) > 2 * radius) + 1
    ):
        window_start = max(cluster[0] - radius, 0)
        score, start, end = align(
            item_words, words[window_start : cluster[-1] + radius], own_mask
        )
        if score > best.score:
            best = Alignment(score, window_start + start, window_start + end)
    return best
