"""Tests text statistics against a brute-force reference, and robust estimates against known distributions."""

import random
from collections import Counter

import numpy as np
import pytest

from benchlake.llm import queries
from benchlake.llm.quality_rules import apply_quality_rules, compute_text_statistics
from benchlake.llm.robust_covariance import RobustCovariance, chi_square_quantile
from benchlake.operators.frames import create_literal_df
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    random_text,
    make_repetitive_texts,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force_quality_metrics(text):
    data = (text or "").encode()
    words = tuple(data.split())
    lines = [line for line in data.split(b"\n") if line.split()]
    trigrams = [words[pos : pos + 3] for pos in range(len(words) - 2)]
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            pos + offset
            for pos, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    word_chars, n_symbols = len(b"".join(words).decode()), sum(
        byte in b"#*$%&|<>" for byte in data
    )
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_statistics_match_brute_force(spark):
    rng = random.Random(1)
    passage = " ".join(f"a{i}" for i in range(25))
    boundary_cases = [
        random_text(rng, 49),
        random_text(rng, 50),
        f"{passage} {random_text(rng, 50)} {passage}",
        f"{passage} {random_text(rng, 49)} {passage}",
    ]
    texts = [
        *make_repetitive_texts(1),
        *boundary_cases,
        random_text(rng, 300, 5),
        "a a a",
        "a a a a",
        "<a>\n\n \n \n<a>\n<a>\r\n#*$%&|",
    ]
    actual = compute_text_statistics(
        with_conflicting_columns(documents(spark, texts))
    ).select("doc_id", *METRIC_COLUMNS)
    assert_same_rows(
        actual,
        [
            (doc_id, *brute_force_quality_metrics(text))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.975, 6) == pytest.approx(14.449, abs=1e-3)
    assert chi_square_quantile(0.5, 1) == pytest.approx(0.455, abs=1e-3)


def test_estimates_are_robust_to_one_third_outliers(spark):
    rng = np.random.default_rng(2)
    true_params = {1: ([0, 0], [[1, 0.9], [0.9, 1]]), 2: ([50, -5], [[4, -1], [-1, 1]])}
    rows = [
        (cohort, *point)
        for cohort, (mean, covariance) in true_params.items()
        for samples in (
            rng.multivariate_normal(mean, covariance, 2000),
            mean + rng.normal([9, -9], 1, (1000, 2)),
        )
        for point in samples
    ]
    points_df = create_literal_df(spark, rows, "cohort bigint, x0 double, x1 double")
    model = RobustCovariance([0.01, 0.01])
    for row in model.with_distances(points_df, model.fit(points_df)).collect()[::500]:
        mean, covariance = true_params[row.cohort]
        cholesky = np.array([[row.c0_0, 0], [row.c1_0, row.c1_1]])
        centered = np.array([row.x0 - row.m0, row.x1 - row.m1])
        assert [row.m0, row.m1] == pytest.approx(mean, abs=0.15)
        assert cholesky @ cholesky.T == pytest.approx(np.array(covariance), rel=0.2)
        assert row.squared_distance == pytest.approx(
            centered @ np.linalg.inv(cholesky @ cholesky.T) @ centered
        )


def test_outliers_are_detected_per_language_and_source(spark):
    rng = random.Random(3)
    lowercase, uppercase = (
        [convert_case(random_text(rng, 80)) for _ in range(60)]
        for convert_case in (str.lower, str.upper)
    )
    texts = [
        *lowercase,
        uppercase[0],
        *uppercase,
        lowercase[0],
        lowercase[0],
        None,
        lowercase[1],
    ]
    ids = [*range(123), None, 124]
    sources = [None] * 61 + ["loud"] * 63 + ["alone"]
    docs = with_conflicting_columns(
        documents(spark, texts, ids, [None] * len(texts), sources)
    )
    rows_by_id = collect_by_doc_id(apply_quality_rules(docs))
    assert {doc_id for doc_id, row in rows_by_id.items() if not row.kept} == {
        60,
        121,
        122,
        None,
    }
    assert rows_by_id[None].base_failed and rows_by_id[124].distance is None


def test_rejects_text_with_half_menu_lines_and_keeps_short_text_with_one_duplicate_line(
    spark,
):
    rng = random.Random(5)
    clean_texts = [
        "\n".join(random_text(rng, 30) for _ in range(10)) for _ in range(61)
    ]
    # The menu and the duplicate line are synthetic test data.
    menu_text = "\n".join([clean_texts.pop(), *["home", "next"] * 5])
    line = random_text(rng, 10)
    short_text = "\n".join([line, random_text(rng, 45), line])
    rows_by_id = collect_by_doc_id(
        apply_quality_rules(documents(spark, [*clean_texts, menu_text, short_text]))
    )
    assert not any(row.base_failed for row in rows_by_id.values())
    assert {doc_id for doc_id, row in rows_by_id.items() if not row.kept} == {60}


def test_handles_identical_rows_and_empty_input(spark):
    rows = apply_quality_rules(
        documents(spark, [random_text(random.Random(4), 60)] * 70, ids=[1] * 70)
    ).collect()
    assert [(row.kept, round(row.distance, 6)) for row in rows] == [(True, 0)] * 70
    assert apply_quality_rules(documents(spark, [])).collect() == []


def test_sample_keeps_high_quality_and_rejects_low_quality_documents(spark, sample_dir):
    rows_by_id = collect_by_doc_id(queries.quality_outliers(spark, sample_dir))
    for row in read_table_rows(sample_dir):
        assert tuple(
            rows_by_id[row["doc_id"]][name] for name in METRIC_COLUMNS
        ) == brute_force_quality_metrics(row["text"])
    labelled = [
        (label["quality"], rows_by_id[label["doc_id"]])
        for label in read_table_rows(sample_dir, "labels")
    ]
    assert (
        np.mean(
            [row.kept for quality, row in labelled if quality and not row.base_failed]
        )
        >= 0.95
    )
    assert np.mean([row.kept for quality, row in labelled if not quality]) <= 0.3
