"""Test language identification for held-out accuracy and against a pure Python reference scorer."""

import math
from collections import Counter
from zlib import crc32

import pytest

from benchlake.llm import queries
from benchlake.llm.language import (
    BACKOFF_ORDER,
    UNSEEN_LOG10,
    WHOLE_WORD,
    identify_languages,
    train_language_model,
)
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    read_table_rows,
    with_conflicting_columns,
)

TRAINING_TEXTS = {
    "de": "der hund und die größe der zeitung",
    "en": "the dog and the die thinking",
    "ru": "это собака и дом",
}


def features(word, order):
    padded = f" {word} " if order > 1 else word
    return (
        [word]
        if order == WHOLE_WORD
        else [padded[i : i + order] for i in range(len(padded) - order + 1)]
    )


def plain_scores(text):
    scores = Counter()
    for word in text.lower().split():
        for order in BACKOFF_ORDER:
            counts_by_lang = {
                lang: Counter(
                    feature
                    for token in training_text.split()
                    for feature in features(token, order)
                )
                for lang, training_text in TRAINING_TEXTS.items()
            }
            if known_features := [
                feature
                for feature in features(word, order)
                if any(feature in counts for counts in counts_by_lang.values())
            ]:
                for lang, counts in counts_by_lang.items():
                    log_probs = [
                        (
                            math.log10(counts[feature] / counts.total())
                            if counts[feature]
                            else UNSEEN_LOG10
                        )
                        for feature in known_features
                    ]
                    scores[lang] += sum(log_probs) / len(known_features)
                break
    return scores


@pytest.fixture(scope="module")
def model(spark):
    texts = [*TRAINING_TEXTS.values(), "ignored", None, ""]
    langs = [*TRAINING_TEXTS, None, "fr", "fr"]
    return train_language_model(
        with_conflicting_columns(documents(spark, texts, langs=langs))
    )


def test_scores_match_reference_backoff(spark, model):
    texts = [
        "die",
        "the Hund",
        "GRÖßEN",
        "Leitung",
        "sinking",
        "СОБАКИ",
        "qg",
        "und the der",
    ]
    results = collect_by_doc_id(identify_languages(documents(spark, texts), model))
    for doc_id, scores in enumerate(map(plain_scores, texts)):
        (lang, best_score), *_ = scores.most_common()
        posterior = 1 / sum(10 ** (score - best_score) for score in scores.values())
        assert (results[doc_id].lang_pred, results[doc_id].score) == (
            lang,
            pytest.approx(posterior, rel=1e-5),
        )


def test_familiarity_matches_hand_computed_values(spark):
    # "the" and "dog" count as familiar; six of the ten tokens remain familiar under leave-one-out counting.
    english_model = train_language_model(
        documents(spark, ["the " * 6 + "dog dog cat hat"])
    )
    texts = ["the dog " * 5, "the cat " * 10, "tahto " * 100, "tahto", "12"]
    results = collect_by_doc_id(
        identify_languages(documents(spark, texts), english_model)
    )
    assert [results[doc_id].familiarity for doc_id in range(5)] == pytest.approx(
        [1, 15 / 17, 5 / 65, 5 / 5.6, 0]
    )
    assert results[2].score == 1


def test_language_without_spaces_has_full_familiarity(spark):
    chinese_model = train_language_model(
        documents(spark, ["我有一只狗。他有一只猫。"], langs=["zh"])
    )
    assert identify_languages(
        documents(spark, ["他有狗。" * 100]), chinese_model, []
    ).collect() == [("zh", 1.0, 1.0)]


def test_handles_edge_cases_and_preserves_columns(spark, model):
    texts = [
        None,
        "",
        "12 + 3² 😀 ́",
        "漢字",
        "the " * 100 + "der " * 50_000,
        "dog",
        "dog",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, ids=[0, 1, 2, 3, None, 5, 5])
    )
    result_df = identify_languages(docs_df, model)
    assert sorted(result_df.columns) == sorted(docs_df.columns)
    assert Counter(
        (row.doc_id, row.lang_pred, round(row.score)) for row in result_df.collect()
    ) == Counter(
        [
            (0, "und", 0),
            (1, "und", 0),
            (2, "und", 0),
            (3, "de", 0),
            (None, "de", 1),
            (5, "en", 1),
            (5, "en", 1),
        ]
    )


def test_handles_empty_input(spark, model):
    assert identify_languages(documents(spark, []), model).collect() == []
    empty_model = train_language_model(documents(spark, []))
    assert identify_languages(documents(spark, ["dog"]), empty_model, []).collect() == [
        ("und", 0.0, 0.0)
    ]


def test_training_sample_is_bounded_and_covers_all_languages(spark):
    words = [first + second for first in "abcdefghij" for second in "abcdefghij"]
    small_model = train_language_model(
        documents(spark, [*words, "7"], langs=["en"] * 99 + ["de", "xx"]),
        training_bytes=30,
    )
    assert small_model.languages == ["de", "en", "xx"]
    assert 2 <= len(small_model.tables[WHOLE_WORD][0]) <= 15


def test_held_out_accuracy(spark, sample_dir):
    results = collect_by_doc_id(queries.document_languages(spark, sample_dir))
    rows = read_table_rows(sample_dir)
    assert all(
        results[row["doc_id"]].held_out == (crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row in rows
    )
    correct = [
        results[row["doc_id"]].lang_pred == row["lang"]
        for row in rows
        if results[row["doc_id"]].held_out
    ]
    assert sum(correct) >= 0.98 * len(correct) > 0
