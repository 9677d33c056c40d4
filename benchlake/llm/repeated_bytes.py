"""Byte-level suffix-array deduplication by merging the Burrows-Wheeler transforms (BWTs) of shards.

A single task cannot merge the BWTs of an entire corpus, so suffixes are first partitioned by content. A window's
*anchor* (minimizer) is its short substring with the smallest hash, and consecutive windows with the same anchor
form a *segment*. Identical windows have identical anchors, so bucketing segments by anchor co-locates them.

1. Identical documents are indexed only once, since all of their windows are duplicates.
2. Anchors are counted. A segment with a unique anchor cannot contain a repeated window.
3. Each block of documents builds one shard per bucket from its remaining segments and emits that shard's BWT.
   Each bucket merges its BWTs and finds repeated windows from the longest-common-prefix (LCP) intervals.

A hot anchor, one with at least `SATURATED_COUNT` occurrences (e.g. in boilerplate), would skew its bucket. Its
windows are instead partitioned by their own fingerprints and counted, which gives the same result.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from benchlake.llm import burrows_wheeler
from benchlake.llm.blocks import (
    BLOCK_BYTES,
    SATURATED_COUNT,
    Block,
    BlockedCorpus,
    HashCountRequest,
    sum_counts_by_key,
    first_occurrence_mask,
    pack_binary_column,
    find_bucket_runs,
    total_counts,
)
from benchlake.llm.corpus import Columns
from benchlake.llm.hashing import (
    byte_window_hashes,
    mix64,
    concat_ranges,
    sliding_argmin,
)
from benchlake.llm.texts import (
    SPANS_TYPE,
    Texts,
    covered_spans,
    gaps_between,
    valid_window_mask,
)

WINDOW_BYTES = 200

# Segments overlap and can total four times the text size. This bucket count keeps each merge smaller than a block.
_BUCKETS_PER_BLOCK = 4
_WINDOWS_PER_BATCH = 1 << 15

_ONLY_ONE, _FIRST_COPY, _LATER_COPY = range(3)
_SEGMENT_DTYPE = np.dtype([("start", "<i8"), ("windows", "<i8"), ("anchor", "<u8")])


def _document_count_request(block: Block) -> HashCountRequest:
    digest_halves = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, block.texts)), np.uint64
    )
    return HashCountRequest(
        block, "documents", digest_halves[0::2], digest_halves[1::2]
    )


def _select_first_copies(keys: Texts, counts: Texts) -> tuple[np.ndarray, np.ndarray]:
    codes, totals = sum_counts_by_key(keys, counts)
    roles = np.select(
        [totals == 1, first_occurrence_mask(codes)],
        [_ONLY_ONE, _FIRST_COPY],
        _LATER_COPY,
    )
    return roles.astype(np.uint8), counts.offsets


class _DistinctSegments:
    """A subset of a block's segments, sorted by bucket and deduplicated by content into `strings`."""

    def __init__(self, block: Block, pieces: np.ndarray, length: int):
        buckets = pieces["anchor"] % np.uint64(_BUCKETS_PER_BLOCK * block.blocks)
        order = np.argsort(buckets, kind="stable")
        self.starts = pieces["start"][order]
        self.sizes = pieces["windows"][order]
        bounds = zip(self.starts, self.starts + self.sizes + length - 1, strict=True)
        data, code_map = block.texts.data, {}
        self.codes = np.fromiter(
            (
                code_map.setdefault(data[start:end], len(code_map))
                for start, end in bounds
            ),
            np.int64,
        )
        self.strings = Texts.of(pa.array(list(code_map), pa.large_binary()))
        is_first = first_occurrence_mask(self.codes)
        self.buckets, self.windows = buckets[order][is_first], self.sizes[is_first]

    def positions(self, is_repeated: np.ndarray) -> np.ndarray:
        """Return the block offsets of repeated windows, given a boolean mask over the windows of `strings`."""
        is_repeated = is_repeated | np.repeat(np.bincount(self.codes) > 1, self.windows)
        window_offsets = np.cumsum(self.windows) - self.windows
        return concat_ranges(self.starts, self.sizes)[
            is_repeated[concat_ranges(window_offsets[self.codes], self.sizes)]
        ]


@dataclass(frozen=True)
class _RepeatSearch:
    """Pipeline steps for finding repeated windows of `length` bytes, in execution order."""

    length: int

    @property
    def anchor_length(self) -> int:
        return (self.length + 3) // 4

    @property
    def anchors_per_window(self) -> int:
        return self.length - self.anchor_length + 1

    def pieces(self, texts: Texts, roles: np.ndarray) -> np.ndarray:
        is_indexed = valid_window_mask(texts.offsets, self.length) & np.repeat(
            roles != _LATER_COPY, np.diff(texts.offsets)
        )
        segment_batches = [np.empty(0, _SEGMENT_DTYPE)]
        for batch_start in range(
            0, len(texts.data) - self.length + 1, _WINDOWS_PER_BATCH
        ):
            data = texts.data[
                batch_start : batch_start + _WINDOWS_PER_BATCH + self.length - 1
            ]
            hashes = byte_window_hashes(data, self.anchor_length)
            anchor_positions = sliding_argmin(hashes, self.anchors_per_window)
            anchor_positions[
                ~is_indexed[batch_start : batch_start + len(anchor_positions)]
            ] = len(hashes)
            anchors, offsets = find_bucket_runs(anchor_positions)
            is_valid = anchors < len(hashes)
            columns = [
                batch_start + offsets[:-1][is_valid],
                np.diff(offsets)[is_valid],
                mix64(hashes[anchors[is_valid]]),
            ]
            segment_batches.append(np.rec.fromarrays(columns, dtype=_SEGMENT_DTYPE))
        return np.concatenate(segment_batches)

    def window_tally(self, block: Block, strings: Texts) -> HashCountRequest:
        starts = np.flatnonzero(valid_window_mask(strings.offsets, self.length))
        hashes, routing_hashes = (
            byte_window_hashes(strings.data, self.length, variant)[starts]
            for variant in (0, 1)
        )
        return HashCountRequest(block, "windows", hashes, routing_hashes)

    def count_anchors(self, block: Block) -> list[Columns]:
        doc_request = _document_count_request(block)
        roles = np.where(
            first_occurrence_mask(doc_request.codes),
            doc_request.answers(),
            np.uint8(_LATER_COPY),
        )
        anchor_request = HashCountRequest(
            block, "anchors", self.pieces(block.texts, roles)["anchor"]
        )
        return [anchor_request.requests(), block.note("roles", roles)]

    def send_shards(self, block: Block) -> list[Columns]:
        roles = block.answer("roles")
        segments = self.pieces(block.texts, roles)
        totals = HashCountRequest(block, "anchors", segments["anchor"]).answers()
        shared = segments[(totals > 1) & (totals < SATURATED_COUNT)]
        hot = segments[totals == SATURATED_COUNT]
        distinct = _DistinctSegments(block, shared, self.length)
        buckets, string_offsets = find_bucket_runs(distinct.buckets)
        symbols, row_offsets = burrows_wheeler.transform(
            distinct.strings, string_offsets
        )
        sentinels = np.flatnonzero(symbols == 0) - np.repeat(
            row_offsets[:-1], np.diff(string_offsets)
        )
        packed_bwts = pack_binary_column((symbols - 1).astype(np.uint8), row_offsets)
        return [
            block.requests(
                "shards",
                buckets,
                packed_bwts,
                pack_binary_column(sentinels.astype(np.int32), string_offsets),
            ),
            self.window_tally(
                block, _DistinctSegments(block, hot, self.length).strings
            ).requests(),
            block.note("roles", roles),
            block.note("shared", shared),
            block.note("crowded", hot),
        ]

    def merge_shards(
        self, transforms: Texts, sentinels: Texts
    ) -> tuple[np.ndarray, np.ndarray]:
        sentinel_positions = np.frombuffer(sentinels.data, np.int32)
        string_offsets = sentinels.offsets // sentinel_positions.itemsize
        symbols = np.frombuffer(transforms.data, np.uint8).astype(np.uint16) + 1
        symbols[
            sentinel_positions
            + np.repeat(transforms.offsets[:-1], np.diff(string_offsets))
        ] = 0
        merged = burrows_wheeler.merge(symbols, transforms.offsets, self.length)
        return (
            np.packbits(
                merged.repeated_windows(self.length, self.anchors_per_window), axis=1
            ),
            string_offsets,
        )

    def repeated_starts(self, block: Block) -> np.ndarray:
        offsets = block.texts.offsets
        is_repeated = valid_window_mask(offsets, self.length) & np.repeat(
            block.answer("roles") != _ONLY_ONE, np.diff(offsets)
        )
        shared = _DistinctSegments(
            block, block.answer("shared", _SEGMENT_DTYPE), self.length
        )
        bits_per_segment = (self.anchors_per_window + 7) // 8 * 8
        first_window_bits = (
            bits_per_segment * np.arange(len(shared.windows)) + shared.windows - 1
        )
        bit_indices = np.repeat(first_window_bits, shared.windows) - concat_ranges(
            0, shared.windows
        )
        is_repeated[
            shared.positions(
                np.unpackbits(block.answer("shards")).view(bool)[bit_indices]
            )
        ] = True
        hot = _DistinctSegments(
            block, block.answer("crowded", _SEGMENT_DTYPE), self.length
        )
        is_repeated[
            hot.positions(self.window_tally(block, hot.strings).answers() > 1)
        ] = True
        return np.flatnonzero(is_repeated)

    def cut(self, block: Block) -> list[Columns]:
        spans = covered_spans(
            block.texts.offsets, self.repeated_starts(block), self.length
        )
        texts_with_spans = zip(block.texts, spans, strict=True)
        return [
            {
                "doc_id": block.doc_ids,
                "n_bytes": np.diff(block.texts.offsets),
                "n_removed": [
                    sum(end - start for start, end in removed) for removed in spans
                ],
                "removed": spans,
                "kept": [
                    b"".join(text[gap] for gap in gaps_between(removed))
                    for text, removed in texts_with_spans
                ],
            }
        ]


def remove_repeated_bytes(
    docs: DataFrame, length: int = WINDOW_BYTES, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every window of `length` bytes that occurs more than once in `docs` (doc_id, text).

    All occurrences are removed, including overlapping ones within a document. Windows never cross document
    boundaries. Returns, per input row: doc_id, n_bytes (UTF-8 length), n_removed, the maximal `removed` spans
    (zero-based, end exclusive) and the `kept` bytes, which are binary because a span may split a character.

    Null text is treated as empty. Each row is a separate document regardless of doc_id, so repeated rows count as
    duplicates. Other columns are ignored, and empty input produces empty output.
    """
    if length < 1:
        raise ValueError("a window needs at least one byte")
    search = _RepeatSearch(length)
    return (
        BlockedCorpus.of(docs, block_bytes)
        .ask(
            lambda block: [_document_count_request(block).requests()],
            {"documents": _select_first_copies},
        )
        .ask(search.count_anchors, {"anchors": total_counts})
        .ask(
            search.send_shards, {"shards": search.merge_shards, "windows": total_counts}
        )
        .map(
            search.cut,
            f"doc_id bigint, n_bytes bigint, n_removed bigint, removed {SPANS_TYPE}, kept binary",
        )
    )
