"""Word-level substring deduplication by doubling the window length at each level.

A window can only repeat if both of its halves do. All windows are therefore counted at one short length only, and
each later level doubles the length and counts just the windows whose halves both repeat. Early levels can tolerate
false positives, so they need only four bytes per window. The final level compares fingerprints wide enough to make
collisions negligible (see `HashCountRequest`).

Words are split on ASCII whitespace and compared without normalization. Null text has no words. Each row is a
separate document regardless of doc_id, so repeated rows count as duplicates. Other columns are ignored.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from benchlake.llm.blocks import (
    BLOCK_BYTES,
    Block,
    BlockedCorpus,
    HashCountRequest,
    total_counts,
)
from benchlake.llm.corpus import Columns
from benchlake.llm.hashing import window_hashes
from benchlake.llm.texts import (
    NON_WHITESPACE,
    SPANS_TYPE,
    Words,
    covered_spans,
    gaps_between,
    valid_window_mask,
)
from benchlake.operators.frames import union_all
from benchlake.session import stage_with_cleanup, stage_and_count

WINDOW_WORDS = 35

# Shorter windows repeat so often in prose that counting them would prune few candidates.
MIN_LEVEL_WORDS = 8


@dataclass(frozen=True)
class _Level:
    length: int
    decides: bool

    def tally(
        self, block: Block, words: Words, candidates: np.ndarray
    ) -> HashCountRequest:
        starts = np.flatnonzero(candidates)
        routing_hashes = (
            window_hashes(words.hashes, self.length, variant=1)[starts]
            if self.decides
            else None
        )
        return HashCountRequest(
            block,
            "windows",
            window_hashes(words.hashes, self.length)[starts],
            routing_hashes,
        )

    def survivors(self, block: Block, words: Words) -> np.ndarray:
        """Return a boolean mask of the words that start a repeated window at this level."""
        candidates = np.unpackbits(
            block.answer("candidates"), count=len(words.hashes)
        ).view(bool)
        is_repeated = np.zeros_like(candidates)
        is_repeated[candidates] = self.tally(block, words, candidates).answers() > 1
        return is_repeated

    def spans(self, block: Block) -> list[list[tuple[int, int]]]:
        """Return, per document, the word spans covered by repeated windows at this level."""
        words = Words.of(block.texts, NON_WHITESPACE)
        return covered_spans(
            words.offsets, np.flatnonzero(self.survivors(block, words)), self.length
        )


def level_lengths(window: int) -> list[int]:
    """Return each level's length, doubling up to `window`. Halves of an odd length overlap by a word: 9, 18, 35."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    return (
        [*level_lengths((window + 1) // 2), window]
        if window >= 2 * MIN_LEVEL_WORDS
        else [window]
    )


def _request_next_level(
    halves: _Level | None, level: _Level, block: Block
) -> list[Columns]:
    """Request counts for the windows whose halves both repeated at the previous level, if there is one."""
    words = Words.of(block.texts, NON_WHITESPACE)
    candidates = valid_window_mask(words.offsets, level.length)
    if halves:
        is_repeated = halves.survivors(block, words)
        shift = level.length - halves.length
        candidates[:-shift] &= is_repeated[:-shift] & is_repeated[shift:]
    return [
        level.tally(block, words, candidates).requests(),
        block.note("candidates", np.packbits(candidates)),
    ]


def _run_levels(
    docs: DataFrame, lengths: list[int], block_bytes: int
) -> tuple[BlockedCorpus, _Level]:
    levels = [_Level(length, decides=length == lengths[-1]) for length in lengths]
    corpus = BlockedCorpus.of(docs, block_bytes)
    for previous_level, level in pairwise([None, *levels]):
        corpus = corpus.ask(
            partial(_request_next_level, previous_level, level),
            {"windows": total_counts},
        )
    return corpus, levels[-1]


def _remove_repeats(level: _Level, block: Block) -> list[Columns]:
    spans = level.spans(block)
    n_words = []
    cleaned = []
    for text, removed in zip(block.texts, spans, strict=True):
        words = text.split()
        n_words.append(len(words))
        cleaned.append(
            b" ".join(
                chain.from_iterable(words[gap] for gap in gaps_between(removed))
                if removed
                else words
            )
        )
    n_removed = [sum(end - start for start, end in removed) for removed in spans]
    return [
        {
            "doc_id": block.doc_ids,
            "n_words": n_words,
            "n_removed": n_removed,
            "removed": spans,
            "text": cleaned,
        }
    ]


def _extract_repeats(level: _Level, block: Block) -> list[Columns]:
    doc_ids, passages = [], []
    for doc_id, text, spans in zip(
        block.doc_ids.to_pylist(), block.texts, level.spans(block), strict=True
    ):
        words = text.split() if spans else []
        doc_ids += [doc_id] * len(spans)
        passages += [b" ".join(words[start:end]) for start, end in spans]
    return [{"doc_id": doc_ids, "text": passages}]


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that occurs more than once in `docs` (doc_id, text).

    All occurrences are removed, including overlapping ones within a document. Doubling stops at `window` because
    longer repeats cover no additional words. Returns, per input row: doc_id, n_words, n_removed, the `removed` word
    spans (zero-based, end exclusive) and `text`, the remaining words joined by single spaces. Empty input produces
    empty output.
    """
    corpus, level = _run_levels(docs, level_lengths(window), block_bytes)
    schema = f"doc_id bigint, n_words bigint, n_removed bigint, removed {SPANS_TYPE}, text string"
    return corpus.map(partial(_remove_repeats, level), schema)


def _iter_surviving_doc_ids(
    passages: DataFrame, window: int, block_bytes: int
) -> Iterator[DataFrame]:
    """Yield one DataFrame per level with the doc_id of each repeated passage and the level's window length."""
    lengths = level_lengths(window)
    passage_count = True
    while passage_count:
        corpus, level = _run_levels(passages, lengths, block_bytes)
        repeats = corpus.map(
            partial(_extract_repeats, level), "doc_id bigint, text string"
        )
        passages, passage_count = stage_and_count(repeats, "true")
        yield passages.select(
            "doc_id", lit(level.length).cast("bigint").alias("repeat_words")
        )
        lengths = [2 * level.length]


def find_longest_repeats(
    docs: DataFrame, window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Keep doubling past `window` until no repeats remain, to distinguish boilerplate from copied articles.

    Each level reads only the repeated passages from the previous level. Returns `repeat_words` for each doc_id
    with a repeated window: the largest of `window`, 2 * `window`, 4 * `window`, ... at which it still has one.
    """
    longest = F.max("repeat_words").alias("repeat_words")
    return stage_with_cleanup(
        lambda: union_all(_iter_surviving_doc_ids(docs, window, block_bytes))
        .groupBy("doc_id")
        .agg(longest)
    )
