"""Arrow and NumPy helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Intermediate arrays use tens of bytes per byte of text; at this size they fit in the CPU cache.
SLICE_BYTES = 1 << 17


def iter_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices with at most ``size`` bytes of text. An oversized text gets its own slice."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        start_offset = end_offsets[start - 1] if start else 0
        stop = max(
            start + 1,
            int(np.searchsorted(end_offsets, start_offset + size, side="right")),
        )
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their ``text`` column, using :func:`iter_slices`."""
    for batch in batches:
        for row_slice in iter_slices(batch["text"], size):
            yield batch[row_slice]


def split_batches_by_key(
    batches: Iterable[pa.RecordBatch], key_col: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Apply :func:`split_batches` to rows sorted ascending by a numeric key, keeping each key in one batch."""
    pending = []
    for batch in split_batches(batches, size):
        keys = batch[key_col].to_numpy()
        last_key_start = int(np.searchsorted(keys, keys[-1]))
        if last_key_start or (pending and pending[-1][key_col][0].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch[:last_key_start]])
            pending = []
        pending.append(batch[last_key_start:])
    if pending:
        yield pa.concat_batches(pending)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and their start offsets plus the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def find_run_bounds(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of true values, splitting runs at ``offsets``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def digests(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ``data[start:end]``."""
    chunks = map(data.tobytes().__getitem__, map(slice, starts.tolist(), ends.tolist()))
    return np.fromiter(map(xxh3_64_intdigest, chunks), np.uint64, len(starts)).view(
        np.int64
    )


def sliding_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def build_keyed_batch(
    owners: pa.RecordBatch, row_indices: np.ndarray, **columns
) -> pa.RecordBatch:
    """Build a batch with the document keys of ``owners`` at ``row_indices``, followed by ``columns``."""
    keys = {name: owners[name].take(row_indices) for name in ("doc_id", "text_key")}
    return pa.record_batch(keys | columns)


def build_byte_hash_table(dtype: type) -> np.ndarray:
    """Build a rolling-hash lookup table with a fixed pseudo-random number for each byte value."""
    byte_values = np.arange(256)
    return digests(byte_values.astype(np.uint8), byte_values, byte_values + 1).astype(
        dtype
    )
