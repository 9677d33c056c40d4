"""Vectorized 64-bit hashing of byte ranges and sliding windows. Hashes are deterministic across tasks."""

import numpy as np

# Odd constants with well-distributed bits. Each defines an independent window hash function.
MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LOW_32_BITS_MASK = _LOW_BYTE_MASKS[4]


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    offsets = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - offsets, lengths)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer in which every output bit depends on every input bit."""
    mixed = values ^ (values >> 32)
    for multiplier in MULTIPLIERS:
        mixed *= multiplier
        mixed ^= mixed >> 29
    return mixed


def _sliding_uint64(data: bytes) -> np.ndarray:
    """Read a little-endian uint64 at each byte offset, zero-padding past the end."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def range_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte range `data[start:end]`."""
    blocks = _sliding_uint64(data)
    lengths = ends - starts
    hashes = mix64(
        (blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * MULTIPLIERS[0]
    )
    long_ranges = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_ranges] - 1) // 8
    range_ids = np.repeat(long_ranges, tail_counts)
    offsets = 8 * concat_ranges(1, tail_counts)
    tail_blocks = (
        blocks[starts[range_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[range_ids] - offsets, 8)]
    )
    np.add.at(
        hashes, range_ids, mix64(tail_blocks + offsets.view(np.uint64) * MULTIPLIERS[1])
    )
    return hashes


def window_hashes(
    hashes: np.ndarray, length: int, variant: int = 0, hashed_length: int = 1
) -> np.ndarray:
    """Hash each sliding window of `length` items, given the hashes of all windows of `hashed_length` items."""
    while hashed_length < length:
        step = min(hashed_length, length - hashed_length)
        combined = hashes[:-step] * MULTIPLIERS[variant]
        combined ^= combined >> 29
        combined += hashes[step:]
        hashes = combined
        hashed_length = hashed_length + step
    return hashes


def byte_window_hashes(data: bytes, length: int, variant: int = 0) -> np.ndarray:
    """Hash each sliding window of `length` bytes."""
    prefix_length = min(length, 8)
    prefixes = (
        _sliding_uint64(data)[: max(0, len(data) - prefix_length + 1)]
        & _LOW_BYTE_MASKS[prefix_length]
    )
    return window_hashes(mix64(prefixes), length, variant, prefix_length)


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each window of `width` hashes, by upper 32 bits and then lowest index."""
    keys = hashes & ~_LOW_32_BITS_MASK | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        keys = np.minimum(keys[:-step], keys[step:])
        current_width = current_width + step
    return (keys & _LOW_32_BITS_MASK).view(np.int64)
