"""Burrows-Wheeler transform (BWT) of sharded byte strings, with BWT merging by interleave refinement.

A shard's BWT has one row per suffix of its strings, in sorted order, and stores the symbol preceding that suffix.
Symbols are byte values plus 1. Each string ends with the terminator 0, and terminators sort in string order.

The merge follows Holt and McMillan (2014) and Egidi and Manzini (2017): an interleave of the shards' rows, sorted by
prefixes of a given length, is refined for longer prefixes. The iteration at which adjacent rows first differ gives
their longest common prefix (LCP). This implementation uses prefix doubling instead of adding one symbol per iteration.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from benchlake.llm.texts import Texts, iter_chunk_ranges

_SYMBOL_BITS = 9
_MAX_SYMBOL = (1 << _SYMBOL_BITS) - 1
_SYMBOLS_PER_KEY = 64 // _SYMBOL_BITS

# Small shards are sorted together in chunks that fit in the CPU cache.
_CHUNK_SYMBOLS = 1 << 16


def _pack_prefixes(
    symbols: np.ndarray, successor: np.ndarray, length: int
) -> np.ndarray:
    """Pack the first `length` symbols of each suffix into a uint64 sort key."""
    keys = symbols.astype(np.uint64)
    for _ in range(length - 1):
        symbols = symbols[successor]
        keys <<= _SYMBOL_BITS
        keys |= symbols
    return keys


def _refine_suffix_order(
    order: np.ndarray,
    prefixes: np.ndarray,
    lengths: list[int],
    advance: Callable[[np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Refine a suffix order in place from a prefix length of `lengths[0]` to `lengths[-1]`.

    `prefixes` holds the packed initial prefixes, aligned with `order`. `advance(suffixes, n)` skips the first n
    symbols of each suffix. Only intervals of tied suffixes are re-sorted. Returns, for each position, the length of
    the prefix shared with the previous suffix, rounded down to a value in `lengths` or to 0.
    """
    positions = np.arange(len(order))
    rank = np.empty(len(order), np.int32)
    lcp = np.zeros(len(order), np.int32)
    suffixes = order
    is_head = np.ones(len(order) + 1, bool)
    is_head[1:-1] = (prefixes[1:] != prefixes[:-1]) | (prefixes[1:] & _MAX_SYMBOL == 0)
    for length, next_length in pairwise([*lengths, None]):
        lcp[positions[~is_head[:-1]]] = length
        tied = np.flatnonzero(~(is_head[:-1] & is_head[1:]))
        if next_length is None or not len(tied):
            break
        interval_starts = np.maximum.accumulate(positions * is_head[:-1])
        rank[suffixes] = interval_starts
        positions = positions[tied]
        suffixes = suffixes[tied]
        keys = (
            interval_starts[tied] << 32 | rank[advance(suffixes, next_length - length)]
        )
        sort_indices = np.argsort(keys, kind="stable")
        suffixes = suffixes[sort_indices]
        keys = keys[sort_indices]
        order[positions] = suffixes
        is_head = np.ones(len(positions) + 1, bool)
        is_head[1:-1] = keys[1:] != keys[:-1]
    return lcp


def _transform_batch(strings: Texts, shard_sizes: np.ndarray) -> np.ndarray:
    symbols = np.insert(
        np.frombuffer(strings.data, np.uint8).astype(np.uint16) + 1,
        strings.offsets[1:],
        0,
    )
    positions = np.arange(len(symbols))
    position_bits = len(symbols).bit_length()
    lengths = [(64 - position_bits - len(shard_sizes).bit_length()) // _SYMBOL_BITS]
    while lengths[-1] <= np.diff(strings.offsets).max():
        lengths.append(2 * lengths[-1])
    shard_keys = np.repeat(
        np.arange(len(shard_sizes), dtype=np.uint64) << _SYMBOL_BITS * lengths[0],
        shard_sizes,
    )
    keys = shard_keys | _pack_prefixes(symbols, positions + (symbols != 0), lengths[0])
    keys = np.sort(keys << position_bits | positions.view(np.uint64))
    suffix_array = (keys & (1 << position_bits) - 1).view(np.int64)
    _refine_suffix_order(suffix_array, keys >> position_bits, lengths, np.add)
    return symbols[suffix_array - 1]


def transform(
    strings: Texts, shard_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated BWTs of the shards delimited by `shard_offsets`, and each shard's row offsets."""
    row_offsets = strings.offsets[shard_offsets] + shard_offsets
    symbols = np.empty(row_offsets[-1], np.uint16)
    for start, end in iter_chunk_ranges(row_offsets, _CHUNK_SYMBOLS):
        chunk = strings.part(shard_offsets[start], shard_offsets[end])
        chunk_offsets = row_offsets[start : end + 1]
        symbols[chunk_offsets[0] : chunk_offsets[-1]] = _transform_batch(
            chunk, np.diff(chunk_offsets)
        )
    return symbols, row_offsets


@dataclass(frozen=True)
class MergedShards:
    """The result of merging shard BWTs, with rows numbered consecutively across shards.

    `interleave` lists the rows in merged order, so `symbols[interleave]` is the merged BWT. `common_prefix` is the
    LCP array in that order, with each value rounded down to a prefix length used during refinement.
    """

    interleave: np.ndarray
    common_prefix: np.ndarray
    predecessor: np.ndarray
    end_rows: np.ndarray

    def repeated_windows(self, length: int, count: int) -> np.ndarray:
        """Return a mask of duplicated `length`-byte windows, with one row per string and its last window first.

        Duplicated windows are the BWT rows in intervals with an LCP of at least `length`. The mask has `count`
        columns; values beyond a string's first window are undefined.
        """
        matches_previous = np.append(self.common_prefix >= length, False)
        is_duplicate = np.empty(len(self.interleave), bool)
        is_duplicate[self.interleave] = matches_previous[:-1] | matches_previous[1:]
        rows, mask_columns = self.end_rows, []
        for suffix_length in range(1, length + count):
            rows = self.predecessor[rows]
            if suffix_length >= length:
                mask_columns.append(is_duplicate[rows])
        return np.column_stack(mask_columns)


def _permutation_power(
    permutation: np.ndarray, exponent: int, cache: dict[int, np.ndarray]
) -> np.ndarray:
    """Apply the mapping `exponent` times using exponentiation by squaring, reusing powers from `cache` if possible."""
    if exponent == 1:
        return permutation
    half = (
        cache[exponent // 2]
        if exponent // 2 in cache
        else _permutation_power(permutation, exponent // 2, cache)
    )
    return half[half][permutation] if exponent % 2 else half[half]


def merge(symbols: np.ndarray, row_offsets: np.ndarray, depth: int) -> MergedShards:
    """Merge shard BWTs by the first `depth` symbols of each suffix, without needing the original strings.

    Row order within each shard is preserved: each interval holds one sorted run per shard, and NumPy's stable sort
    detects and merges these runs.
    """
    num_shards = len(row_offsets) - 1
    shard_ids = np.repeat(
        np.arange(num_shards, dtype=np.min_scalar_type(num_shards)),
        np.diff(row_offsets),
    )
    symbol_order = np.argsort(symbols, kind="stable")
    successor = symbol_order[np.argsort(shard_ids[symbol_order], kind="stable")]
    first_symbols = symbols[successor]
    predecessor = np.empty(len(symbols), np.int32)
    predecessor[successor] = np.arange(len(symbols), dtype=np.int32)
    end_rows = np.flatnonzero(first_symbols == 0)
    successor[end_rows] = end_rows

    lengths, power_cache = [depth], {}
    while lengths[0] > _SYMBOLS_PER_KEY:
        lengths.insert(0, (lengths[0] + 1) // 2)

    def advance(rows: np.ndarray, steps: int) -> np.ndarray:
        nonlocal power_cache
        power_cache = {steps: _permutation_power(successor, steps, power_cache)}
        return power_cache[steps][rows]

    prefixes = _pack_prefixes(first_symbols, successor, lengths[0])
    interleave = np.argsort(prefixes, kind="stable")
    return MergedShards(
        interleave,
        _refine_suffix_order(interleave, prefixes[interleave], lengths, advance),
        predecessor,
        end_rows,
    )
