"""Flat-array representation of the texts in an Arrow batch, for vectorized tokenization and hashing."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from benchlake.llm.hashing import range_hashes, concat_ranges

# Byte-to-class lookup tables. A word is a maximal run of one class; class 0 marks delimiters.
NON_WHITESPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256))
ALPHANUMERIC_OR_PUNCTUATION = bytes(
    map(sum, zip(NON_WHITESPACE, ALPHANUMERIC, strict=True))
)

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


@dataclass(frozen=True)
class Texts:
    """Byte strings in one contiguous buffer: string i is `data[offsets[i]:offsets[i + 1]]`."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build from an Arrow string or binary column, treating nulls as empty."""
        values = column.cast(pa.large_binary()).fill_null(b"")
        values = (
            values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
        )
        if not len(values):
            return cls(b"", np.zeros(1, np.int64))
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        return cls(data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (self.data[start:end] for start, end in pairwise(self.offsets.tolist()))

    def part(self, start: int, stop: int) -> "Texts":
        """Return the texts in the index range [start, stop)."""
        offsets = self.offsets[start : stop + 1]
        return Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def lower(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        return Texts(self.data.lower(), self.offsets)


@dataclass(frozen=True)
class Words:
    """Byte ranges and hashes of words. Text i contains the words in the range [offsets[i], offsets[i + 1])."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts, class_table: bytes) -> "Words":
        """Tokenize `texts` using a byte-to-class lookup table."""
        byte_classes = np.frombuffer(texts.data.translate(class_table), np.uint8)
        is_boundary = np.ones(len(byte_classes) + 1, bool)
        np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(byte_classes[boundaries[:-1]] != 0)
        starts = boundaries[word_runs]
        ends = boundaries[word_runs + 1]
        return cls(
            starts,
            ends,
            range_hashes(texts.data, starts, ends),
            np.searchsorted(starts, texts.offsets),
        )


def iter_chunk_ranges(
    offsets: np.ndarray, chunk_size: int
) -> Iterator[tuple[int, int]]:
    """Split the texts delimited by `offsets` into (start, stop) ranges of at most `chunk_size` items plus one text."""
    chunk_starts = np.flatnonzero(np.diff(offsets[:-1] // chunk_size, prepend=-1))
    return pairwise([*chunk_starts.tolist(), len(offsets) - 1])


def owners(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the text containing each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def valid_window_mask(offsets: np.ndarray, length: int) -> np.ndarray:
    """Return a boolean mask of the start positions where a window of `length` items fits within its text."""
    is_valid = np.ones(offsets[-1], bool)
    tail_lengths = np.minimum(np.diff(offsets), length - 1)
    is_valid[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = False
    return is_valid


def covered_spans(
    offsets: np.ndarray, starts: np.ndarray, length: int
) -> list[list[tuple[int, int]]]:
    """Merge the windows at ascending positions `starts` into maximal spans per text, with text-relative offsets."""
    text_ids = owners(offsets, starts)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (np.diff(starts) > length) | (np.diff(text_ids) != 0)
    local_starts = starts - offsets[text_ids]
    is_first = is_boundary[:-1]
    is_last = is_boundary[1:]
    spans = [[] for _ in range(len(offsets) - 1)]
    for text_id, first, last in np.column_stack(
        [text_ids[is_first], local_starts[is_first], local_starts[is_last]]
    ).tolist():
        spans[text_id].append((first, last + length))
    return spans


def gaps_between(spans: list[tuple[int, int]]) -> list[slice]:
    """Return the slices of a sequence not covered by `spans`, which must be in ascending order."""
    return [
        slice(before[1], after[0])
        for before, after in pairwise([(0, 0), *spans, (None, None)])
    ]
