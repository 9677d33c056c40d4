"""Test importance weights against unhashed n-gram counts, and sampling against the expected probabilities."""

import math
from collections import Counter

import numpy as np
import pytest

from benchlake.llm import queries
from benchlake.llm.corpus import read_corpus_table
from benchlake.llm.importance import (
    BUCKET_BITS,
    sample_positive_examples,
    gumbel_top_k,
    importance_resample,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    read_table_rows,
    with_conflicting_columns,
)


def ngrams(text):
    tokens = (text or "").lower().replace("!!", " !! ").split()
    return [*tokens, *zip(tokens, tokens[1:])]


def test_weights_equal_log_likelihood_ratio(spark):
    raw = ["The cat sat", "buy!! buy!!", "the dog", None, ""]
    target = ["the cat " * 40_000]
    num_buckets = 2**BUCKET_BITS
    raw_counts, target_counts = (
        Counter(ngram for text in texts for ngram in ngrams(text))
        for texts in (raw, target)
    )

    def log_ratio(ngram):
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + num_buckets)
        return math.log(
            (target_counts[ngram] + num_buckets * raw_prob)
            / (target_counts.total() + num_buckets)
            / raw_prob
        )

    results = collect_by_doc_id(
        importance_resample(
            with_conflicting_columns(documents(spark, raw)),
            documents(spark, target),
            0.4,
        )
    )
    assert [results[doc_id].log_weight for doc_id in range(5)] == pytest.approx(
        [sum(map(log_ratio, ngrams(text))) for text in raw]
    )
    assert {doc_id for doc_id, row in results.items() if row.kept} == {0, 2}


def test_long_text_is_scored_in_full_and_length_normalized(spark):
    texts = [
        "the cat " * 1000,
        "the cat " * 50_000,
        "the cat " * 1000 + "buy now " * 50_000,
    ]
    results = collect_by_doc_id(
        importance_resample(documents(spark, texts), documents(spark, texts[1:2]), 1)
    )
    assert results[1].log_weight == pytest.approx(results[0].log_weight, rel=0.01)
    assert results[2].log_weight < 0 < results[0].log_weight


def test_sampling_follows_weights_and_is_independent_of_partitioning(spark):
    weighted_df = spark.range(100_000).selectExpr(
        "id AS doc_id", "ln(1 + id % 2 * 3) AS log_weight"
    )
    sampled_ids, repartitioned_ids, reseeded_ids = (
        set(
            collect_by_doc_id(
                gumbel_top_k(weighted_df.repartition(num_partitions), 2000, seed).where(
                    "kept"
                )
            )
        )
        for num_partitions, seed in ((2, 0), (7, 0), (2, 1))
    )
    assert len(sampled_ids) == 2000 and sampled_ids == repartitioned_ids != reseeded_ids
    assert np.mean([doc_id % 2 for doc_id in sampled_ids]) == pytest.approx(
        0.8, abs=0.03
    )


def test_handles_edge_cases_duplicates_and_empty_input(spark):
    docs_df = documents(
        spark, EDGE_CASE_TEXTS * 2, ids=[None, 1] * len(EDGE_CASE_TEXTS)
    )
    empty_df = documents(spark, [])
    rows = importance_resample(docs_df, empty_df, 0.25).collect()
    assert sorted((row.rank, row.kept, row.log_weight) for row in rows) == [
        (n, n <= 4, 0) for n in range(1, 17)
    ]
    assert importance_resample(empty_df, docs_df, 0.5).collect() == []


def test_predicts_held_out_labels(spark, sample_dir):
    docs_df, labels_df = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    assert sample_positive_examples(docs_df, labels_df, max_documents=7).count() == 7
    results = collect_by_doc_id(
        importance_resample(
            docs_df,
            sample_positive_examples(docs_df, labels_df.where("doc_id % 2 = 0")),
            0.87,
        )
    )
    held_out = [
        row for row in read_table_rows(sample_dir, "labels") if row["doc_id"] % 2
    ]
    assert (
        np.mean([results[row["doc_id"]].kept == row["quality"] for row in held_out])
        >= 0.92
    )


def test_quality_sample_fraction_matches_positive_label_rate(spark, sample_dir):
    keep_mask = [
        row.kept for row in queries.quality_sample(spark, sample_dir).collect()
    ]
    assert len(keep_mask) == len(read_table_rows(sample_dir))
    assert sum(keep_mask) == round(
        len(keep_mask)
        * np.mean([row["quality"] for row in read_table_rows(sample_dir, "labels")])
    )
