"""Test winnowing against a brute-force sliding-window search."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from benchlake.llm import decontamination, queries
from benchlake.llm.corpus import SCHEMAS
from benchlake.llm.decontamination import Winnowing, find_benchmark_overlap
from benchlake.operators.frames import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def words_of(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(texts, items):
    """Yield the word count, matched word count and matching benchmark item IDs for each text."""
    window_index = defaultdict(set)
    for item_id, words in ((item_id, words_of(text)) for item_id, text in items):
        for start in range(max(len(words) - 9, bool(words))):
            window_index[words[start : start + 10]].add(item_id)
    window_sizes = set(map(len, window_index))
    for words in map(words_of, texts):
        spans = [
            (start, start + size)
            for size in window_sizes
            for start in range(len(words) - size + 1)
        ]
        spans = [
            (start, end) for start, end in spans if words[start:end] in window_index
        ]
        item_ids = {
            item_id
            for start, end in spans
            for item_id in window_index[words[start:end]]
        } - {None}
        yield len(words), len({pos for span in spans for pos in range(*span)}), sorted(
            item_ids
        )


@pytest.mark.parametrize(
    ("gram", "filter_words"), [(1, 1 << 22), (7, 1 << 22), (7, 1), (10, 1 << 22)]
)
def test_hits_match_brute_force_regardless_of_filter_saturation(
    spark, monkeypatch, gram, filter_words
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_WORDS", filter_words)
    rng = random.Random(gram)
    passages = [
        random_text(rng, num_words) for num_words in (1, 3, 7, 9, 10, 11, 40, 40)
    ] + [random_text(rng, 60, 2), "la " * 12]
    items = [
        *enumerate([*passages, *EDGE_CASE_TEXTS]),
        (6, passages[6]),
        (99, passages[7]),
        (None, "no id here"),
    ]
    slices = [
        (passage.split(), rng.randrange(3), size)
        for passage in passages
        for size in (6, 9, 10, 11, 25)
    ]
    texts = [
        f"{random_text(rng, 9)} {', '.join(words[start : start + size]).upper()}_{random_text(rng, 9)}"
        for words, start, size in slices
    ]
    texts += [
        *passages,
        *EDGE_CASE_TEXTS,
        random_text(rng, 500, 2),
        "LA! " * 30,
        "No id, here",
        random_text(rng, 20_000) + passages[6],
    ]
    benchmark_df = with_conflicting_columns(
        create_literal_df(spark, items, SCHEMAS["benchmark"])
    )
    result_df = find_benchmark_overlap(
        with_conflicting_columns(documents(spark, texts)),
        benchmark_df,
        Winnowing(gram=gram),
    )
    expected = [
        (doc_id, *row, row[1] > 0)
        for doc_id, row in enumerate(brute_force_contamination(texts, items))
    ]
    assert_same_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated"),
        expected,
    )


def test_handles_duplicate_ids_null_ids_and_empty_input(spark):
    docs_df = documents(
        spark, ["a b c", "a b c", "a c", "a b", "b"], ids=[1, 1, 1, None, None]
    )
    benchmark_df = create_literal_df(spark, [(5, "a b")], SCHEMAS["benchmark"])
    result_df = find_benchmark_overlap(docs_df, benchmark_df).select("doc_id", "n_hit")
    assert_same_rows(result_df, [(1, 2), (1, 2), (1, 0), (None, 2), (None, 0)])
    assert [
        row.contaminated
        for row in find_benchmark_overlap(docs_df, benchmark_df.limit(0)).collect()
    ] == [False] * 5
    assert find_benchmark_overlap(documents(spark, []), benchmark_df).collect() == []


def test_sample_matches_brute_force(spark, sample_dir):
    rows = read_table_rows(sample_dir)
    items = [tuple(row.values()) for row in read_table_rows(sample_dir, "benchmark")]
    expected = [
        (
            row["doc_id"],
            num_words,
            num_hits,
            len(ids),
            sha256(",".join(sorted(map(str, ids))).encode()).hexdigest(),
            num_hits > 0,
        )
        for row, (num_words, num_hits, ids) in zip(
            rows,
            brute_force_contamination([row["text"] for row in rows], items),
            strict=True,
        )
    ]
    assert_same_rows(queries.benchmark_contamination(spark, sample_dir), expected)
