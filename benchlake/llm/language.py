"""Word-based language identification with backoff to character n-grams (Jauhiainen et al., 2016).

A word seen in any training language is scored by its log frequency in each language. An out-of-vocabulary word gets
the mean score of its known n-grams, using the largest n with a match. Features unseen in a language score
`UNSEEN_LOG10`. Words are lowercased runs of letters and combining marks.

The posterior only compares the training languages, so it is also near 1 for long texts in an unsupported language
with the same script. Such texts can be detected by their low fraction of familiar words, meaning words seen more than
once in a single training language.
"""

import math
import unicodedata
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length

from benchlake.llm.blocks import first_occurrence_mask
from benchlake.llm.corpus import Columns, arrow_schema, map_texts
from benchlake.llm.hashing import range_hashes, concat_ranges
from benchlake.llm.texts import Texts
from benchlake.operators.frames import create_literal_df

UNDETERMINED = "und"
TRAINING_BYTES = 32 * 1024**2
MAX_LANGUAGES = 1000
UNSEEN_LOG10 = -7.0

# Familiar-word pseudocount, so that a few rare words don't make a short text look like an unsupported language.
CREDITED_WORDS = 5

# Feature kinds in backoff order: the whole word, then n-grams from longest to shortest.
WHOLE_WORD = 0
BACKOFF_ORDER = (WHOLE_WORD, 5, 4, 3, 2, 1)

_TRAINING_TASK_BYTES = 1024**2
_CODE_POINT_LIMIT = 0x40000
_LETTER_FLAG = 1 << 31
_COUNT_SCHEMA = "language int, kind int, feature bigint, count bigint"
_PREDICTION_SCHEMA = "lang_pred string, score double, familiarity double"


def _build_code_point_table() -> np.ndarray:
    """Map letters to lowercase with `_LETTER_FLAG` set, combining marks to themselves, and other code points to 0."""
    char_table = np.zeros(_CODE_POINT_LIMIT + 1, np.uint32)
    for code_point, character in enumerate(map(chr, range(_CODE_POINT_LIMIT))):
        if character.isalpha():
            char_table[code_point] = ord(character.lower()[0]) | _LETTER_FLAG
        elif unicodedata.category(character).startswith("M"):
            char_table[code_point] = code_point
    return char_table


class _Vocabulary:
    """The distinct words in a batch of texts. Token i has word ID `codes[i]` and text index `owners[i]`."""

    def __init__(self, texts: Texts, char_table: np.ndarray):
        strings = [text.decode(errors="replace") for text in texts]
        encoded = " ".join(["", *strings, ""]).encode("utf-32-le")
        chars = char_table.take(np.frombuffer(encoded, np.uint32), mode="clip")
        offsets = np.cumsum([0, *(len(string) + 1 for string in strings)])
        boundaries = np.flatnonzero(np.diff(chars != 0)) + 1
        self.data = chars.tobytes()
        self.has_letter = np.maximum.reduceat(chars, offsets[:-1]) >= _LETTER_FLAG
        self.owners = np.repeat(
            np.arange(len(strings)), np.diff(np.searchsorted(boundaries[::2], offsets))
        )
        self.codes, self.hashes = pd.factorize(
            range_hashes(self.data, 4 * boundaries[::2], 4 * boundaries[1::2])
        )
        self.starts, self.ends = boundaries.reshape(-1, 2)[
            first_occurrence_mask(self.codes)
        ].T

    def features(
        self, kind: int, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return feature hashes and the word ID of each. For n > 1, n-grams include the spaces around the word."""
        if kind == WHOLE_WORD:
            return self.hashes[word_ids].view(np.int64), word_ids
        padding = int(kind > 1)
        counts = np.maximum(
            self.ends[word_ids] - self.starts[word_ids] + 2 * padding - kind + 1, 0
        )
        starts = concat_ranges(self.starts[word_ids] - padding, counts)
        return range_hashes(self.data, 4 * starts, 4 * (starts + kind)).view(
            np.int64
        ), np.repeat(word_ids, counts)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language identification model.

    `tables` maps each feature kind to parallel arrays of sorted feature hashes, language IDs and score gains over an
    unseen feature. `familiar_words` holds sorted word hashes, and `familiar_shares` holds the expected fraction of
    familiar words in a new text for each language.
    """

    languages: list[str]
    tables: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]
    familiar_words: np.ndarray
    familiar_shares: np.ndarray

    def _word_scores(self, vocab: _Vocabulary) -> np.ndarray:
        scores = np.zeros((len(self.languages), len(vocab.hashes)))
        unscored_ids = np.arange(len(vocab.hashes))
        for kind in BACKOFF_ORDER:
            known_features, lang_ids, gains = self.tables[kind]
            features, word_ids = vocab.features(kind, unscored_ids)
            starts = np.searchsorted(known_features, features)
            match_counts = (
                np.searchsorted(known_features, features, side="right") - starts
            )
            known_counts = np.bincount(
                word_ids[match_counts > 0], minlength=len(vocab.hashes)
            )
            matches = concat_ranges(starts, match_counts)
            scored_ids = np.repeat(word_ids, match_counts)
            np.add.at(
                scores,
                (lang_ids[matches], scored_ids),
                gains[matches] / known_counts[scored_ids],
            )
            unscored_ids = unscored_ids[known_counts[unscored_ids] == 0]
        return scores

    def _familiarity(self, vocab: _Vocabulary, predicted: np.ndarray) -> np.ndarray:
        hashes = vocab.hashes.view(np.int64)
        is_familiar = self.familiar_words.searchsorted(
            hashes, "right"
        ) - self.familiar_words.searchsorted(hashes)
        observed = np.bincount(vocab.owners, is_familiar[vocab.codes], len(predicted))
        expected = (
            np.bincount(vocab.owners, minlength=len(predicted))
            * self.familiar_shares[predicted]
        )
        return np.minimum((observed + CREDITED_WORDS) / (expected + CREDITED_WORDS), 1)

    def predict(self, texts: Texts, char_table: np.ndarray) -> Columns:
        """Return the most likely language, its posterior probability and the familiarity score for each text."""
        if not self.languages:
            zeros = np.zeros(len(texts))
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": zeros,
                "familiarity": zeros,
            }
        vocab = _Vocabulary(texts, char_table)
        totals = np.stack(
            [
                np.bincount(vocab.owners, row[vocab.codes], len(texts))
                for row in self._word_scores(vocab)
            ]
        )
        best = totals.max(axis=0)
        predicted = totals.argmax(axis=0)
        return {
            "lang_pred": np.where(
                vocab.has_letter,
                np.array(self.languages, object)[predicted],
                UNDETERMINED,
            ),
            "score": np.where(
                vocab.has_letter & (best > 0),
                1 / (10.0 ** (totals - best)).sum(axis=0),
                0.0,
            ),
            "familiarity": np.where(
                vocab.has_letter, self._familiarity(vocab, predicted), 0.0
            ),
        }


def _sample_training_texts(
    labelled_df: DataFrame, training_bytes: int
) -> tuple[list[str], DataFrame]:
    """Return the languages and a stratified text sample with a language ID and a `part` salt for task-sized groups."""
    texts = labelled_df.selectExpr(
        "lang", "text", "pmod(xxhash64(text), 1L << 52) / (1L << 52) AS draw"
    )
    texts = texts.where("lang IS NOT NULL AND text != ''")
    stats_df = texts.groupBy("lang").agg(F.sum(octet_length("text")), F.min("draw"))
    stats = stats_df.orderBy("lang").take(MAX_LANGUAGES + 1)
    if len(stats) > MAX_LANGUAGES:
        raise ValueError(f"the column lang holds more than {MAX_LANGUAGES} values")
    byte_budget = training_bytes / max(len(stats), 1)
    rates = [
        (
            lang,
            lang_id,
            max(byte_budget / size, min_draw),
            math.ceil(min(size, byte_budget) / _TRAINING_TASK_BYTES),
        )
        for lang_id, (lang, size, min_draw) in enumerate(stats)
    ]
    rates_df = create_literal_df(
        labelled_df.sparkSession,
        rates,
        "lang string, language int, rate double, parts int",
    )
    sample = texts.join(broadcast(rates_df), "lang").where("draw <= rate")
    return [row.lang for row in stats], sample.selectExpr(
        "language", "pmod(hash(draw), parts) AS part", "text"
    )


def _compute_familiar_words(
    word_counts: pd.DataFrame, n_langs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the familiar word hashes and a leave-one-out estimate of their token coverage per language."""
    lang_ids = word_counts["language"].to_numpy()
    counts = word_counts["count"].to_numpy()
    coverage = np.bincount(lang_ids, counts * (counts > 2), n_langs) / np.bincount(
        lang_ids, counts, n_langs
    ).clip(1)
    return np.unique(word_counts["feature"].to_numpy()[counts > 1]), coverage


def train_language_model(
    labelled_df: DataFrame, training_bytes: int = TRAINING_BYTES
) -> LanguageModel:
    """Train a model from per-language word and n-gram counts in a sample of `labelled_df` (text, lang).

    Whole texts are sampled by hash, with a total budget of about `training_bytes` split equally across languages.
    Each language gets at least one text. The model retains every sampled feature, so the sample size bounds the
    model size. Rows without a text or a language are ignored.
    """
    languages, sample = _sample_training_texts(labelled_df, training_bytes)
    char_table = labelled_df.sparkSession.sparkContext.broadcast(
        _build_code_point_table()
    )
    schema = arrow_schema(_COUNT_SCHEMA)

    def count_features(group: pa.Table) -> pa.Table:
        vocab = _Vocabulary(Texts.of(group["text"]), char_table.value)
        word_counts, tables = np.bincount(vocab.codes), []
        for kind in BACKOFF_ORDER:
            features, word_ids = vocab.features(kind, np.arange(len(word_counts)))
            codes, uniques = pd.factorize(features)
            labels = [
                np.full(len(uniques), value)
                for value in (group["language"][0].as_py(), kind)
            ]
            tables.append(
                pa.table(
                    [*labels, uniques, np.bincount(codes, word_counts[word_ids])],
                    schema=schema,
                )
            )
        return pa.concat_tables(tables)

    partial_df = sample.groupBy("language", "part").applyInArrow(
        count_features, _COUNT_SCHEMA
    )
    counts = (
        partial_df.groupBy("language", "kind", "feature")
        .agg(F.sum("count").alias("count"))
        .toArrow()
        .to_pandas()
    )
    totals = counts.groupby(["language", "kind"])["count"].transform("sum")
    counts["gain"] = (
        (np.log10(counts["count"] / totals) - UNSEEN_LOG10)
        .clip(lower=0)
        .astype(np.float32)
    )
    by_kind = {
        kind: counts[counts["kind"] == kind].sort_values(["feature", "language"])
        for kind in BACKOFF_ORDER
    }
    columns = ("feature", "language", "gain")
    tables = {
        kind: tuple(rows[name].to_numpy() for name in columns)
        for kind, rows in by_kind.items()
    }
    return LanguageModel(
        languages, tables, *_compute_familiar_words(by_kind[WHOLE_WORD], len(languages))
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep_cols: list[str] | None = None
) -> DataFrame:
    """Return `keep_cols` from `docs` (all columns by default) with `lang_pred`, `score` and `familiarity` added.

    `score` is the posterior probability of the predicted language. `familiarity` is the ratio of observed to
    expected familiar words for that language, capped at 1.

    Prediction uses only `text`, reads it in full and needs no shuffle. Null texts and texts without letters get `und`
    with 0 for both metrics, as do all texts if the model has no languages. Ties go to the language that sorts first,
    with score 0 if the text has no known features. Returns one row per input row, replacing existing prediction columns.
    """
    output_cols = arrow_schema(_PREDICTION_SCHEMA).names
    keep_cols = [
        name
        for name in (docs.columns if keep_cols is None else keep_cols)
        if name.lower() not in output_cols
    ]
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        (vars(model), _build_code_point_table())
    )

    def predict(texts: Texts) -> Columns:
        fields, char_table = model_broadcast.value
        return LanguageModel(**fields).predict(texts, char_table)

    return map_texts(docs, predict, _PREDICTION_SCHEMA, keep_cols)
