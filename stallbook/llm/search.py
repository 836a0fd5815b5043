"""Ranked lexical search: exact BM25 results from an impact-sorted index.

The index is a table of posting lists, partitioned into shards with a bounded number of documents,
so even a term that occurs in every document doesn't produce a large row. Queries are grouped into
blocks and joined to the index by term. Each shard computes its local top-k using sequential reads,
and the results are merged into a global top-k.

Terms are runs of letters, digits and non-ASCII characters; only A to Z are lowercased.
Scores are integers, so they don't depend on summation order.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    isnotnull,
    lit,
    ln,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from stallbook.llm.batches import flatten_bytes, find_run_bounds, split_batches
from stallbook.llm.documents import settle, materialize_with_metrics, text_bytes
from stallbook.llm.hash_filter import build_hash_filter, might_contain
from stallbook.llm.no_random_access import Postings, find_top_k_documents
from stallbook.operators import ordering
from stallbook.operators.frames import force_repartition, union_all

_POSTINGS_SCHEMA = "shard bigint, term binary, places array<int>, impacts array<int>, doc_ids array<bigint>"
_HITS_SCHEMA = "item_id bigint, doc_id bigint, score bigint"
_IS_TERM_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
# Must match the seed of Spark's xxhash64.
_SEED = 42


@dataclass(frozen=True)
class Bm25Params:
    """BM25 parameters for term frequency saturation (k1) and document length normalization (b).

    In a corpus of N documents and L total terms, a document of length n has
    m = 100 - b + b * n * N div L. A term with term frequency tf and document frequency df has
    impact 10**9 * tf div (1000 * tf + k1 * m) and weight floor(1000 * ln((2 * N + 2) / (2 * df + 1))).
    """

    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 can't be negative, and b must lie between 0 and 100 percent."
            )

    def damping(self, lengths: np.ndarray, documents: int, terms: int) -> np.ndarray:
        """Return k1 * m for each length. Uses Python ints to avoid overflow on a large corpus."""
        relative_lengths = (
            lengths.astype(object) * (self.b_percent * documents) // terms
        )
        return self.k1_tenths * (
            100 - self.b_percent + relative_lengths.astype(np.int64)
        )


@dataclass(frozen=True)
class InvertedIndex:
    """Posting ``lists`` keyed by ``shard`` and ``term``, with each shard's ``doc_ids`` in ``shards``.

    Each posting list holds ``impacts`` in descending order and ``places``, the matching indices
    into ``doc_ids``. ``documents`` is the number of documents with at least one term.
    """

    lists: DataFrame
    shards: DataFrame
    documents: int


def search(
    docs: DataFrame, queries: DataFrame, k: int = 10, scoring: Bm25Params = Bm25Params()
) -> DataFrame:
    """Return the top ``k`` documents per query: ``item_id``, 1-based ``rank``, ``doc_id``, ``score``.

    ``queries`` has an integer ``item_id`` and a ``text``, and may be of any size. A score is the sum
    of weight times impact over the query's distinct terms, and only positive scores are returned.
    Ties are broken by ascending ``doc_id``, nulls first. Texts are not truncated. Null or empty
    queries and documents have no terms and never match, and an empty input returns no rows. Rows of
    ``docs`` are not deduplicated. Query rows with the same id, including null, form a single query.
    Other columns are ignored.
    """
    return search_index(build_index(docs, scoring, only_for=queries), queries, k)


def build_index(
    docs: DataFrame,
    scoring: Bm25Params = Bm25Params(),
    only_for: DataFrame | None = None,
    shard_bytes: int = 16 << 20,
) -> InvertedIndex:
    """Index all documents without a shuffle, optionally only for the query terms in ``only_for``.

    ``shard_bytes`` sets the text size per shard. It bounds task memory and doesn't affect results.
    """
    texts = docs.select(col("doc_id").cast("bigint"), text_bytes().alias("text"))
    lengths = texts.select("text").mapInArrow(_compute_length_stats, "terms bigint")
    num_docs, total_terms = lengths.agg(
        count_if(col("terms") > 0), F.sum("terms")
    ).first()
    term_filter = (
        None
        if only_for is None
        else build_hash_filter(_extract_query_terms(only_for), xxhash64("term"))
    )
    damping = partial(scoring.damping, documents=num_docs, terms=total_terms)
    build_postings = partial(
        _build_posting_lists,
        damping=damping,
        wanted=term_filter,
        shard_bytes=shard_bytes,
    )
    numbered_texts = texts.withColumn("row", monotonically_increasing_id())
    index_rows = settle(numbered_texts.mapInArrow(build_postings, _POSTINGS_SCHEMA))
    is_posting_list = isnotnull("term")
    shards = index_rows.filter(~is_posting_list).select("shard", "doc_ids")
    return InvertedIndex(
        index_rows.filter(is_posting_list).drop("doc_ids"), shards, num_docs
    )


def search_index(
    index: InvertedIndex, queries: DataFrame, k: int = 10, block_terms: int = 1 << 16
) -> DataFrame:
    """Run :func:`search` on a prebuilt index, in query blocks of about ``block_terms`` terms."""
    if k < 1:
        raise ValueError(f"At least one document must be asked for: {k}")
    terms, metrics = materialize_with_metrics(
        _extract_query_terms(queries).distinct(), count=count("*")
    )
    num_blocks = metrics["count"] // block_terms + 1
    block = pmod(xxhash64("item_id"), lit(num_blocks)).cast("int").alias("block")
    # Wrap ids in structs, since collect_list would otherwise drop null ids.
    queries_by_term = terms.groupBy("term", block).agg(
        collect_list(struct("item_id")).alias("askers")
    )
    idf_ratio = float(2 * index.documents + 2) / (2 * F.sum(size("places")) + 1)
    postings_by_term = index.lists.join(terms, "term", "semi").groupBy("term")
    weighted_terms = settle(
        queries_by_term.join(
            postings_by_term.agg(floor(1000 * ln(idf_ratio)).alias("weight")), "term"
        )
    )

    shards = index.shards.withColumn(
        "block", explode(sequence(lit(0), lit(num_blocks - 1)))
    )
    shard_blocks = force_repartition(
        union_all([index.lists.join(weighted_terms, "term"), shards]), "shard", "block"
    )
    hits = shard_blocks.groupBy("shard", "block").applyInArrow(
        lambda group: _search_shard(group, k), _HITS_SCHEMA
    )
    ranked = ordering.top(
        hits, k, ordering.descending("score", then="doc_id"), per=["item_id"]
    )
    return ranked.withColumnRenamed("position", "rank")


def _extract_query_terms(queries: DataFrame) -> DataFrame:
    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            terms, lengths = _terms(batch["text"])
            row_indices = np.repeat(np.arange(len(batch)), lengths)
            yield pa.record_batch(
                {"item_id": batch["item_id"].take(row_indices), "term": terms}
            )

    texts = queries.select(col("item_id").cast("bigint"), text_bytes().alias("text"))
    return texts.mapInArrow(tokenize, "item_id bigint, term binary")


def _terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize the texts, returning a flat array of terms and the term count of each text."""
    data, offsets = flatten_bytes(texts)
    term_mask = _IS_TERM_BYTE[data]
    starts, ends = find_run_bounds(term_mask, offsets)
    term_offsets = np.r_[0, np.cumsum(ends - starts)].astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(term_offsets),
        pa.py_buffer(_LOWERCASE_TABLE[data[term_mask]]),
    ]
    terms = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    return terms, np.diff(np.searchsorted(starts, offsets))


def _compute_length_stats(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        data, offsets = flatten_bytes(batch["text"])
        starts, _ = find_run_bounds(_IS_TERM_BYTE.take(data), offsets)
        yield pa.record_batch({"terms": np.diff(np.searchsorted(starts, offsets))})


def _build_posting_lists(
    batches: Iterable[pa.RecordBatch],
    damping: Callable[[np.ndarray], np.ndarray],
    wanted: np.ndarray | None,
    shard_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's posting lists, followed by a null-term row with its sorted document ids."""
    for batch in split_batches(batches, shard_bytes):
        shard_id = batch["row"][0]
        batch = batch.take(
            pc.array_sort_indices(batch["doc_id"], null_placement="at_start")
        )
        terms, lengths = _terms(batch["text"])
        if not len(terms):
            continue
        encoded = terms.dictionary_encode()
        term_ids = encoded.indices.to_numpy()
        keys = term_ids * np.int64(len(batch)) + np.repeat(
            np.arange(len(batch)), lengths
        )
        if wanted is not None:
            keys = keys[
                might_contain(wanted, _hash_terms(encoded.dictionary))[term_ids]
            ]
        keys, term_freqs = np.unique(keys, return_counts=True)
        term_ids, doc_indices = np.divmod(keys, len(batch))
        impacts = (
            10**9 * term_freqs // (1000 * term_freqs + damping(lengths)[doc_indices])
        )

        order = np.lexsort((-impacts, term_ids))
        starts = np.flatnonzero(np.diff(term_ids, prepend=-1))
        vocabulary = encoded.dictionary.take(term_ids[starts])
        offsets = np.r_[starts, len(term_ids), len(term_ids)]
        doc_id_offsets = np.r_[np.zeros_like(starts), 0, len(batch)]
        yield pa.record_batch(
            {
                "shard": pa.repeat(shard_id, len(starts) + 1),
                "term": pa.concat_arrays([vocabulary, pa.nulls(1, vocabulary.type)]),
                "places": pa.ListArray.from_arrays(
                    offsets, doc_indices[order].astype(np.int32)
                ),
                "impacts": pa.ListArray.from_arrays(
                    offsets, impacts[order].astype(np.int32)
                ),
                "doc_ids": pa.ListArray.from_arrays(doc_id_offsets, batch["doc_id"]),
            }
        )


def _hash_terms(terms: pa.Array) -> np.ndarray:
    hashes = (
        xxh64_intdigest(term, _SEED) for term in terms.to_numpy(zero_copy_only=False)
    )
    return np.fromiter(hashes, np.uint64, len(terms)).view(np.int64)


def _search_shard(group: pa.Table, k: int) -> pa.Table:
    """Return one shard's top ``k`` documents for each query in a block."""
    has_term = group["term"].is_valid()
    doc_ids = group.filter(pc.invert(has_term))["doc_ids"][0].values
    posting_lists = {
        name: group[name].filter(has_term).combine_chunks()
        for name in group.column_names
    }
    list_lengths = posting_lists["places"].value_lengths().to_numpy()
    weights = np.repeat(posting_lists["weight"].to_numpy(), list_lengths)
    postings = Postings(
        documents=len(doc_ids),
        offsets=np.r_[0, np.cumsum(list_lengths)],
        places=posting_lists["places"].flatten().to_numpy(),
        impacts=posting_lists["impacts"].flatten().to_numpy() * weights,
    )
    query_ids = posting_lists["askers"].flatten().field("item_id")
    query_terms = pa.table(
        {"item": query_ids, "term": posting_lists["askers"].value_parent_indices()}
    )
    queries = query_terms.group_by("item", use_threads=False).aggregate(
        [("term", "list")]
    )
    results = [
        find_top_k_documents(postings, list_ids.values.to_numpy(), k)
        for list_ids in queries["term_list"]
    ]
    doc_indices = pa.array([result.places for result in results], pa.list_(pa.int64()))
    scores = pa.array([result.scores for result in results], pa.list_(pa.int64()))
    return pa.table(
        {
            "item_id": queries["item"].take(doc_indices.value_parent_indices()),
            "doc_id": doc_ids.take(doc_indices.flatten()),
            "score": scores.flatten(),
        }
    )
