"""Executor-side logic for near-duplicate detection: MinHash sketching, candidate pruning and exact verification."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from benchlake.llm.corpus import Columns
from benchlake.llm.hashing import mix64, window_hashes
from benchlake.llm.texts import NON_WHITESPACE, Texts, Words

HASH_TYPE = np.dtype("<u2")


def posterior_above(threshold: float, num_hashes: int) -> list[float]:
    """Return the posterior probability that similarity >= `threshold` for each match count from 0 to `num_hashes`.

    Under a uniform prior the posterior is a Beta distribution, whose tail is a binomial sum.
    """
    trials = num_hashes + 1
    terms = (
        math.comb(trials, k) * threshold**k * (1 - threshold) ** (trials - k)
        for k in range(trials)
    )
    return list(accumulate(terms))


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for finding documents whose shingle sets have a Jaccard similarity of at least `percent`.

    With the defaults, a pair exactly at the threshold shares no band with probability 5e-6, and far less above it.
    A candidate is pruned when its posterior probability of meeting the threshold falls below `miss_probability`
    divided by the number of hash batches (Satuluri and Parthasarathy, 2012).
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    band_hashes: int = 4
    batch_hashes: int = 32
    miss_probability: float = 1e-6

    @property
    def hashes(self) -> int:
        """The number of hashes in a signature."""
        return self.bands * self.band_hashes

    def sketch(self, texts: Texts) -> Columns:
        """Compute the size, 128-bit digest and MinHash signature of each text's shingle set."""
        words = Words.of(texts.lower(), NON_WHITESPACE)
        shingles = window_hashes(words.hashes, self.shingle_words)
        shingle_sets = []
        for start, end in pairwise(words.offsets.tolist()):
            if end - start < self.shingle_words:
                shingle_sets.append(window_hashes(words.hashes[start:end], end - start))
            else:
                hashes = np.sort(shingles[start : end - self.shingle_words + 1])
                shingle_sets.append(
                    np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])
                )
        sizes = np.array([len(hashes) for hashes in shingle_sets])
        values = mix64(np.concatenate(shingle_sets)).astype(np.uint32)
        offsets = (np.cumsum(sizes) - sizes)[sizes > 0]
        multipliers = (
            mix64(np.arange(1, self.hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        signatures = np.zeros((len(shingle_sets), self.hashes), HASH_TYPE)
        signatures[sizes > 0] = np.column_stack(
            [np.minimum.reduceat(values * m, offsets) for m in multipliers]
        )
        return {
            "n_shingles": sizes,
            "digest": [xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets],
            "signature": [signature.tobytes() for signature in signatures],
        }

    def signatures(self, column: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Decode a binary signature column into a matrix with one row per signature."""
        return np.frombuffer(Texts.of(column).data, HASH_TYPE).reshape(-1, self.hashes)

    def least_matches(self) -> dict[int, int]:
        """Map each hash batch's end offset to the minimum cumulative matches a candidate needs to avoid pruning."""
        ends = [*range(self.batch_hashes, self.hashes, self.batch_hashes), self.hashes]
        bound = self.miss_probability / len(ends)
        return {
            end: sum(
                posterior < bound
                for posterior in posterior_above(self.percent / 100, end)
            )
            for end in ends
        }

    def shingle_set(self, text: bytes) -> set[bytes]:
        """Return the distinct, unhashed shingles. A text with fewer than `shingle_words` words is a single shingle."""
        words = text.lower().split()
        shifted = (
            words[shift:] for shift in range(min(self.shingle_words, len(words)))
        )
        return set(map(b" ".join, zip(*shifted, strict=False)))

    def linked(self, left: set, right: set) -> bool:
        """Return whether the exact Jaccard similarity of two sets meets the threshold."""
        overlap = len(left & right)
        return 100 * overlap >= self.percent * (len(left) + len(right) - overlap)


class CandidateVerifier:
    """Verifies near-duplicate candidates, given as pairs or as tiles.

    A tile is a subset of one LSH bucket in which probe rows (`seeks`) are compared with target rows (`sought`).
    """

    def __init__(self, minhash: MinHash):
        self.minhash = minhash
        self.least_matches = minhash.least_matches()

    def survivors(
        self, left: np.ndarray, right: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Return the indices in `rows` at which two signature matrices have enough matches after every hash batch."""
        matches, start = np.zeros(len(rows), np.int64), 0
        for end, min_matches in self.least_matches.items():
            matches += (left[rows, start:end] == right[rows, start:end]).sum(axis=1)
            rows = rows[matches >= min_matches]
            matches = matches[matches >= min_matches]
            start = end
        return rows

    def likely_pairs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the (high, low) pairs that pass the signature filter."""
        for pairs in batches:
            left, right = (
                self.minhash.signatures(pairs[side])
                for side in ("high_signature", "low_signature")
            )
            yield pairs.select(["high", "low"]).take(
                self.survivors(left, right, np.arange(len(pairs)))
            )

    def linked_pairs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the (high, low) pairs whose texts pass the exact Jaccard check."""
        for pairs in batches:
            left, right = (
                map(self.minhash.shingle_set, Texts.of(pairs[side]))
                for side in ("high_text", "low_text")
            )
            yield pairs.select(["high", "low"]).filter(
                pa.array(map(self.minhash.linked, left, right), pa.bool_())
            )

    def _likely_partners(self, tile: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each probe row with the targets in other components that pass the signature filter.

        A pair is only reported in the first band it shares.
        """
        signatures = self.minhash.signatures(tile["signature"])
        component_ids, is_probe, is_target = (
            tile[name].to_numpy() for name in ("component_id", "seeks", "sought")
        )
        in_largest = component_ids == tile["largest"].to_numpy()
        earlier_bands = signatures.reshape(len(tile), self.minhash.bands, -1)[
            :, : tile["band"][0].as_py()
        ]
        for probe in np.flatnonzero(is_probe):
            targets = np.flatnonzero(
                is_target & (in_largest | (component_ids < component_ids[probe]))
            )
            targets = self.survivors(
                np.broadcast_to(signatures[probe], signatures.shape),
                signatures,
                targets,
            )
            yield probe, targets[
                ~(earlier_bands[targets] == earlier_bands[probe])
                .all(axis=2)
                .any(axis=1)
            ]

    def likely_members(self, tile: pa.Table) -> pa.Table:
        """Return the tile's documents that are in at least one pair that passes the signature filter."""
        is_candidate = np.zeros(len(tile), bool)
        for probe, targets in self._likely_partners(tile):
            is_candidate[targets] = True
            is_candidate[probe] |= len(targets) > 0
        return tile.select(
            ["band", "bucket", "doc_id", "component_id", "n_shingles"]
        ).filter(is_candidate)

    def bridges(self, tile: pa.Table) -> pa.Table:
        """Return a spanning forest of the verified (high, low) edges between the tile's components."""
        texts = list(Texts.of(tile["text"]))
        component_ids = tile["component_id"].to_numpy().copy()
        get_shingles = cache(self.minhash.shingle_set)
        high_ids = []
        low_ids = []
        for probe, targets in self._likely_partners(tile):
            for target in targets[component_ids[targets] != component_ids[probe]]:
                low, high = sorted((component_ids[probe], component_ids[target]))
                if low != high and self.minhash.linked(
                    get_shingles(texts[probe]), get_shingles(texts[target])
                ):
                    component_ids[component_ids == high] = low
                    high_ids.append(high)
                    low_ids.append(low)
        return pa.table(
            {
                "high": pa.array(high_ids, pa.int64()),
                "low": pa.array(low_ids, pa.int64()),
            }
        )
