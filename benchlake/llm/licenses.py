"""Detect short license notices with fuzzy matching.

A notice that allows k edits is split into k + 1 seeds, so every match contains at least one exact seed. A single
Aho-Corasick pass finds the seeds, and fuzzy matching runs only on a small window around each one.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import ahocorasick
import regex
from pyspark.sql import DataFrame

from benchlake.llm.corpus import Columns, map_texts
from benchlake.llm.texts import ALPHANUMERIC, Texts

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_SEPARATORS_AS_SPACES = bytes(
    byte if ALPHANUMERIC[byte] else ord(" ") for byte in range(256)
)
_HIT_SCHEMA = "hits array<struct<word: bigint, start: bigint, end: bigint, label: string, phrase: string, edits: int>>"


@dataclass(frozen=True)
class LicenseNotice:
    """A lowercase, single-spaced phrase that identifies a license.

    A match may have up to `max_edits` character insertions, deletions or substitutions, but must contain the
    substring `essential`, which distinguishes the notice from those of other licenses.
    """

    phrase: str
    label: str
    max_edits: int = 0
    essential: str = ""


COMMON_NOTICES = (
    LicenseNotice("under the mit license", "mit", 2, "mit"),
    LicenseNotice("apache license version 2", "apache-2", 2, "2"),
    LicenseNotice("cc by nc", "cc-by-nc"),
)
NOTICES = (
    *COMMON_NOTICES,
    LicenseNotice("cc by sa", "cc-by-sa"),
    LicenseNotice("creative commons attribution noncommercial", "cc-by-nc", 3, "non"),
    LicenseNotice("creative commons attribution sharealike", "cc-by-sa", 3),
    LicenseNotice("gnu general public license", "gpl", 2, "gnu"),
    LicenseNotice("gnu lesser general public license", "lgpl", 3),
    LicenseNotice("gnu affero general public license", "agpl", 3),
    LicenseNotice("mozilla public license", "mpl", 2),
    LicenseNotice("redistribution and use in source and binary forms", "bsd", 4),
    LicenseNotice("released into the public domain", "public-domain", 3),
    LicenseNotice("all rights reserved", "all-rights-reserved", 1),
)


class _NoticeScanner:
    """Scans normalized text in which every word is surrounded by spaces. Matches start and end at these spaces."""

    def __init__(self, notices: Sequence[LicenseNotice]):
        seeds, self.patterns = defaultdict(list), {}
        for notice in notices:
            padded, num_seeds = f" {notice.phrase} ", notice.max_edits + 1
            for start, end in pairwise(
                len(padded) * i // num_seeds for i in range(num_seeds + 1)
            ):
                seeds[padded[start:end]].append((notice, end - 1))
            phrase = regex.escape(notice.phrase)
            self.patterns[notice] = [
                regex.compile(f" (?:{phrase}){{e<={edits}}} ")
                for edits in range(num_seeds)
            ]
        self.seeds = ahocorasick.Automaton()
        for seed, refs in seeds.items():
            self.seeds.add_word(seed, refs)
        self.seeds.make_automaton()

    def _best_matches(
        self, notice: LicenseNotice, normalized: str, start: int
    ) -> list[tuple[int, int, int]]:
        """Return (edits, leading space index, trailing space index) for the minimum-edit matches near `start`."""
        bounds = (
            max(0, start - notice.max_edits),
            start + len(notice.phrase) + 2 + notice.max_edits,
        )
        for edits, pattern in enumerate(self.patterns[notice]):
            matches = pattern.finditer(normalized, *bounds, overlapped=True)
            if hits := [
                (edits, match.start(), match.end() - 1)
                for match in matches
                if notice.essential in match[0]
            ]:
                return hits
        return []

    def _hits(self, text: bytes, normalized: str) -> Iterator[tuple]:
        candidates = {
            (notice, pos - offset)
            for pos, refs in self.seeds.iter(normalized)
            for notice, offset in refs
        }
        matches = {
            (hit, notice)
            for notice, pos in candidates
            for hit in self._best_matches(notice, normalized, pos)
        }
        if not matches:
            return
        spans = [word.span() for word in _WORD.finditer(text.decode(errors="replace"))]
        offsets = list(accumulate((end - start + 1 for start, end in spans), initial=0))
        matched_words = defaultdict(set)
        for (edits, match_start, match_end), notice in sorted(
            matches, key=lambda match: match[0]
        ):
            indices = range(
                bisect_left(offsets, match_start), bisect_left(offsets, match_end)
            )
            if edits == 0 or matched_words[notice].isdisjoint(indices):
                matched_words[notice].update(indices)
                yield indices[0], spans[indices[0]][0], spans[indices[-1]][
                    1
                ], notice.label, notice.phrase, edits

    def scan(self, texts: Texts) -> Columns:
        word_counts, hits = [], []
        for text in texts.lower():
            words = text.translate(_SEPARATORS_AS_SPACES).split()
            word_counts.append(len(words))
            hits.append(
                sorted(
                    self._hits(text, f" {b' '.join(words).decode(errors='replace')} ")
                )
            )
        return {"n_words": word_counts, "hits": hits}


def find_notices(
    docs: DataFrame, notices: Sequence[LicenseNotice] = NOTICES
) -> DataFrame:
    """Search each text in `docs` (doc_id, text) for license notices, without a shuffle.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased; all separators are treated
    alike. Returns doc_id, n_words and `hits` in text order for each input row. Each hit has the zero-based index of
    its first `word`, its `start` and `end` offsets (code points, end exclusive), the notice's label and phrase, and
    the number of `edits`. Exact matches are always reported; fuzzy matches are dropped if they overlap a better hit
    for the same notice.

    Null texts have no words. Each row is evaluated on its own text, regardless of doc_id. Other columns are ignored.
    """
    if not notices or any(
        not 0 <= 2 * notice.max_edits < len(notice.phrase) for notice in notices
    ):
        raise ValueError(
            "give at least one notice, and allow edits to less than half of each"
        )
    return map_texts(
        docs, _NoticeScanner(notices).scan, f"n_words bigint, {_HIT_SCHEMA}"
    )
