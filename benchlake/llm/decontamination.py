"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each word window is fingerprinted by its minimum-hash k-gram. Identical windows get the same fingerprint, so joining
document and benchmark fingerprints finds every shared window. Each fingerprint includes a few context words, used to
extend and verify matches. Hashes only generate candidates, and the full texts are never shuffled.

A size-capped Bloom filter drops most document fingerprints before the join. A benchmark that exceeds its capacity
only raises the false positive rate, so more rows reach the join.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, inline, size, struct, xxhash64

from benchlake.llm.corpus import Columns, map_texts
from benchlake.llm.hashing import mix64, window_hashes, sliding_argmin
from benchlake.llm.texts import ALPHANUMERIC, Texts, Words, owners, valid_window_mask
from benchlake.operators.joins import hot_key_join, null_safe_join
from benchlake.session import stage, stage_and_observe

FILTER_WORDS_PER_FINGERPRINT = 8
MAX_FILTER_WORDS = 1 << 22

_FINGERPRINT_SCHEMA = """n_words bigint, prints array<struct<
    fingerprint: bigint, needed: int, gram: array<binary>, position: bigint, before: array<binary>, after: array<binary>
>>"""


@dataclass(frozen=True)
class _Grams:
    """A batch of k-grams of `length` words. A match must be part of a shared run of at least `needed` words."""

    length: int
    needed: int
    positions: np.ndarray
    hashes: np.ndarray

    def where(self, mask: np.ndarray) -> "_Grams":
        return _Grams(self.length, self.needed, self.positions[mask], self.hashes[mask])


def _hash_full_windows(words: Words, length: int, positions: np.ndarray) -> _Grams:
    return _Grams(
        length, length, positions, mix64(window_hashes(words.hashes, length)[positions])
    )


def _build_fingerprint_columns(
    texts: Texts, words: Words, gram_batches: Iterable[_Grams]
) -> Columns:
    fingerprints = [[] for _ in range(len(texts))]
    for grams in gram_batches:
        margin = grams.needed - grams.length
        text_indices = owners(words.offsets, grams.positions)
        for row, pos, fingerprint in np.column_stack(
            [text_indices, grams.positions, grams.hashes.view(np.int64)]
        ).tolist():
            text_start, text_end = words.offsets[row : row + 2].tolist()
            span = slice(
                max(text_start, pos - margin),
                min(text_end, pos + grams.length + margin),
            )
            tokens = [
                texts.data[start:end]
                for start, end in zip(words.starts[span], words.ends[span], strict=True)
            ]
            before = tokens[: pos - span.start]
            rest = tokens[pos - span.start :]
            fingerprints[row].append(
                (
                    fingerprint,
                    grams.needed,
                    rest[: grams.length],
                    pos - text_start,
                    before[::-1],
                    rest[grams.length :],
                )
            )
    return {"n_words": np.diff(words.offsets), "prints": fingerprints}


def _build_bloom_filter(prints: DataFrame, count: int) -> np.ndarray:
    """Build a blocked Bloom filter that sets two bits in a single 64-bit word per fingerprint."""
    bloom = np.zeros(
        min(1 << (count * FILTER_WORDS_PER_FINGERPRINT).bit_length(), MAX_FILTER_WORDS),
        np.int64,
    )
    bits = expr(
        "bit_or(shiftleft(1L, int(fingerprint & 63)) | shiftleft(1L, int(fingerprint >> 6 & 63))) AS bits"
    )
    blocks = (
        prints.groupBy(expr(f"fingerprint >> 12 & {len(bloom) - 1} AS word"))
        .agg(bits)
        .toArrow()
    )
    bloom[blocks["word"].to_numpy()] = blocks["bits"].to_numpy()
    return bloom


def _may_contain(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    hashes = hashes.view(np.int64)
    blocks = bloom[hashes >> 12 & len(bloom) - 1]
    return blocks >> (hashes & 63) & blocks >> (hashes >> 6 & 63) & 1 == 1


@dataclass(frozen=True)
class Winnowing:
    """Selects fingerprints of `gram` words that detect every shared run of `window` words."""

    window: int = 10
    gram: int = 7

    def __post_init__(self) -> None:
        if not 1 <= self.gram <= self.window:
            raise ValueError("a k-gram needs a word and must fit into a window")

    def _winnow(self, words: Words) -> _Grams:
        hashes = mix64(window_hashes(words.hashes, self.gram))
        min_positions = sliding_argmin(hashes, self.window - self.gram + 1)
        min_positions = min_positions[
            valid_window_mask(words.offsets, self.window)[: len(min_positions)]
        ]
        positions = min_positions[np.diff(min_positions, prepend=-1) > 0]
        return _Grams(self.gram, self.window, positions, hashes[positions])

    def item_prints(self, texts: Texts) -> Columns:
        """Compute benchmark item fingerprints. Items shorter than a window are fingerprinted in full."""
        texts = texts.lower()
        words = Words.of(texts, ALPHANUMERIC)
        starts = words.offsets[:-1]
        sizes = np.diff(words.offsets)
        short_grams = (
            _hash_full_windows(words, length, starts[sizes == length])
            for length in range(1, self.window)
        )
        return _build_fingerprint_columns(
            texts, words, [self._winnow(words), *short_grams]
        )

    def document_prints(
        self, texts: Texts, short_lengths: list[int], bloom: np.ndarray
    ) -> Columns:
        """Compute document fingerprints and k-grams of the short item lengths, then apply the Bloom filter."""
        texts = texts.lower()
        words = Words.of(texts, ALPHANUMERIC)
        short_grams = (
            _hash_full_windows(
                words, length, np.flatnonzero(valid_window_mask(words.offsets, length))
            )
            for length in short_lengths
        )
        candidates = (
            grams.where(_may_contain(bloom, grams.hashes))
            for grams in [self._winnow(words), *short_grams]
        )
        return _build_fingerprint_columns(texts, words, candidates)


def _match_extension_length(side: str) -> Column:
    """Count the consecutive matching context words on one side of a matched k-gram."""
    return expr(
        f"array_position(array_append(zip_with({side}, item_{side}, (a, b) -> a <=> b), false), false) - 1"
    )


def find_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, winnowing: Winnowing = Winnowing()
) -> DataFrame:
    """Find word windows in `docs` (doc_id, text) that also occur in `benchmark` (item_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item shorter than a
    window is treated as one window. Returns, for each input row: doc_id, n_words, n_hit, `contaminated`, the sorted
    matching `item_ids`, and the sorted, possibly overlapping `spans` of matched words (zero-based, end exclusive).

    Null texts have no words, and items without words never match. Duplicate items count once; items with a null
    item_id still match but are omitted from `item_ids`. Each row of `docs` is evaluated on its own text, regardless
    of doc_id. Other columns are ignored. Empty `docs` returns no rows, and an empty benchmark flags no documents.
    """
    item_fingerprints, metrics = stage_and_observe(
        map_texts(
            benchmark, winnowing.item_prints, _FINGERPRINT_SCHEMA, ["item_id"]
        ).select("item_id", inline("prints")),
        prints=F.count("*"),
        lengths=collect_set("needed"),
    )
    short_lengths = sorted(set(metrics["lengths"]) - {winnowing.window})
    bloom = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_fingerprints, metrics["prints"])
    )

    def fingerprint_docs(texts: Texts) -> Columns:
        return winnowing.document_prints(texts, short_lengths, bloom.value)

    keys = ["doc_id", "version"]
    scanned = stage(
        map_texts(
            docs.withColumn("version", xxhash64("text")),
            fingerprint_docs,
            _FINGERPRINT_SCHEMA,
            keys,
        )
    )
    items = item_fingerprints.drop("position").withColumnsRenamed(
        {"before": "item_before", "after": "item_after"}
    )
    candidates = hot_key_join(
        scanned.select(*keys, inline("prints")),
        items,
        ["fingerprint", "needed", "gram"],
        keys,
    )
    extended = candidates.withColumns(
        {
            "start": col("position") - _match_extension_length("before"),
            "end": col("position") + size("gram") + _match_extension_length("after"),
        }
    )
    overlaps = (
        extended.where("end - start >= needed")
        .groupBy(*keys)
        .agg(
            collect_set("item_id").alias("items"),
            collect_set(struct("start", "end")).alias("runs"),
        )
    )
    return null_safe_join(scanned.drop("prints"), overlaps, keys, "left").selectExpr(
        "doc_id",
        "n_words",
        "sort_array(nvl(items, array())) AS item_ids",
        "sort_array(nvl(runs, array())) AS spans",
        """aggregate(spans, struct(0L AS hit, 0L AS reached), (so_far, span) -> struct(
            so_far.hit + greatest(0, span.end - greatest(span.start, so_far.reached)) AS hit,
            greatest(span.end, so_far.reached) AS reached)).hit AS n_hit""",
        "n_hit > 0 AS contaminated",
    )
