"""Convert texts to sequences of 64-bit word hashes without creating a Python object per word.

Words are case-insensitive runs of letters and digits; each Chinese or Japanese character is a word.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stallbook.llm.batches import (
    flatten_bytes,
    concat_ranges,
    find_run_bounds,
    iter_slices,
)

_CJK_OR_SEPARATOR_PATTERN = r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\x00-\x7F\pL\pM\pN]"
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_BLOCK_BYTES = 8
_PREFIX_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(_BLOCK_BYTES + 1)], np.uint64
)


def hash_words(texts: pa.Array) -> list[np.ndarray]:
    """Return each text's word hashes, in order. Texts must be non-null, valid UTF-8."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _CJK_OR_SEPARATOR_PATTERN, r" \1 "
    )
    hashes = []
    for rows in iter_slices(normalized):
        data, offsets = flatten_bytes(normalized[rows])
        starts, ends = find_run_bounds(_IS_WORD_BYTE.take(data), offsets)
        hashes += np.split(
            _hash_byte_ranges(data, starts, ends),
            np.searchsorted(starts, offsets[1:-1]),
        )
    return hashes


def _hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash each byte range by mixing its 8-byte blocks with their offsets and summing them."""
    padded = np.append(data, np.zeros(_BLOCK_BYTES, np.uint8))
    block_view = np.ndarray(len(data), "<u8", padded, strides=1)
    counts = (ends - starts + _BLOCK_BYTES - 1) // _BLOCK_BYTES
    block_offsets = _BLOCK_BYTES * concat_ranges(np.zeros_like(counts), counts)
    indices = np.repeat(starts, counts) + block_offsets
    blocks = block_view[indices] & _PREFIX_MASKS.take(
        np.repeat(ends, counts) - indices, mode="clip"
    )
    block_hashes = _splitmix(blocks, block_offsets.view(np.uint64))
    return np.add.reduceat(block_hashes, np.cumsum(counts) - counts).view(np.int64)


def _splitmix(seeds: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Return the SplitMix64 output after ``steps`` steps, using its standard constants."""
    state = seeds + steps * np.uint64(0x9E3779B97F4A7C15)
    state = (state ^ (state >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> 27)) * np.uint64(0x94D049BB133111EB)
    return state ^ (state >> 31)
