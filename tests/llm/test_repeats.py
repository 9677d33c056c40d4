"""Tests substring and suffix-array deduplication against a brute-force reference."""

import random
from collections import Counter
from hashlib import sha256
from itertools import groupby, pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from benchlake.llm import burrows_wheeler, queries
from benchlake.llm.blocks import SATURATED_COUNT
from benchlake.llm.repeated_bytes import remove_repeated_bytes
from benchlake.llm.repeated_passages import (
    level_lengths,
    find_longest_repeats,
    remove_repeated_passages,
)
from benchlake.llm.texts import Texts
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    random_text,
    make_repetitive_texts,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import executed_plan


def as_bytes(texts):
    return [(text or "").encode() for text in texts]


def as_words(texts):
    return [tuple(text.split()) for text in as_bytes(texts)]


def brute_force_remove_repeats(sequences, length):
    """For each sequence, yield the items not covered by any repeated window and the removed spans."""
    windows = [
        [items[pos : pos + length] for pos in range(len(items) - length + 1)]
        for items in sequences
    ]
    counts = Counter(
        window for sequence_windows in windows for window in sequence_windows
    )
    for items, sequence_windows in zip(sequences, windows, strict=True):
        covered = [False] * len(items)
        for pos, window in enumerate(sequence_windows):
            if counts[window] > 1:
                covered[pos : pos + length] = [True] * length
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(items)), covered.__getitem__)
            if is_removed
        ]
        yield [item for pos, item in enumerate(items) if not covered[pos]], [
            (run[0], run[-1] + 1) for run in runs
        ]


def assert_bytes_removed(spark, texts, length):
    rows_by_id = collect_by_doc_id(
        remove_repeated_bytes(
            with_conflicting_columns(documents(spark, texts)),
            length,
            block_bytes=20_000,
        )
    )
    assert len(rows_by_id) == len(texts)
    for doc_id, (expected_bytes, spans) in enumerate(
        brute_force_remove_repeats(as_bytes(texts), length)
    ):
        row = rows_by_id[doc_id]
        assert (row.kept, [tuple(span) for span in row.removed]) == (
            bytes(expected_bytes),
            spans,
        )
        assert row.n_bytes - row.n_removed == len(expected_bytes)


def test_level_lengths_double_up_to_window_size():
    assert [level_lengths(window) for window in (1, 15, 35, 64)] == [
        [1],
        [15],
        [9, 18, 35],
        [8, 16, 32, 64],
    ]


@pytest.mark.parametrize("window", [1, 18, 35])
def test_removed_words_match_brute_force(spark, window):
    texts = make_repetitive_texts(window)
    rows_by_id = collect_by_doc_id(
        remove_repeated_passages(
            with_conflicting_columns(documents(spark, texts)),
            window,
            block_bytes=20_000,
        )
    )
    assert len(rows_by_id) == len(texts)
    for doc_id, (expected_words, spans) in enumerate(
        brute_force_remove_repeats(as_words(texts), window)
    ):
        row = rows_by_id[doc_id]
        assert (row.text, [tuple(span) for span in row.removed]) == (
            b" ".join(expected_words).decode(),
            spans,
        )
        assert row.n_words - row.n_removed == len(expected_words)


def test_keeps_window_whose_halves_only_repeat_separately(spark):
    words = random_text(random.Random(1), 35).split()
    texts = [" ".join(part) for part in (words, words[:34], words[1:])]
    assert {
        row.n_removed
        for row in remove_repeated_passages(documents(spark, texts)).collect()
    } == {0}


def test_window_doubles_until_no_repeats_remain(spark):
    rng = random.Random(2)
    passages = [random_text(rng, n_words) for n_words in (34, 69, 70, 200)]
    texts = [
        f"{random_text(rng, 5)} {passage} {random_text(rng, 5)}"
        for passage in passages
        for _ in range(2)
    ]
    actual = dict(find_longest_repeats(documents(spark, texts)).collect())
    assert actual == {2: 35, 3: 35, 4: 70, 5: 70, 6: 140, 7: 140}


@pytest.mark.parametrize("length", [3, 41, 200])
def test_removed_bytes_match_brute_force(spark, length):
    assert_bytes_removed(spark, make_repetitive_texts(length), length)


def test_removes_high_frequency_passage_at_exact_byte_offsets(spark):
    rng = random.Random(3)
    passage = random_text(rng, 60)
    line = random_text(rng, 30)
    texts = [
        f"{random_text(rng, 9, 3)} {shared_text} {random_text(rng, 9, 3)}"
        for shared_text in (passage, line)
        for _ in range(SATURATED_COUNT + 40)
    ]
    assert_bytes_removed(spark, texts, 200)


def test_removes_entire_long_run_of_identical_bytes(spark):
    (row,) = remove_repeated_bytes(
        documents(spark, ["<" + "a" * 2_000_000 + ">"])
    ).collect()
    assert (row.n_removed, row.kept) == (2_000_000, b"<>")


def test_matches_never_cross_document_boundaries(spark):
    text = random_text(random.Random(4), 50)
    halves = [text[:150], text[150:]] * 20
    for operator in (remove_repeated_bytes, remove_repeated_passages):
        assert {
            row.n_removed
            for row in operator(documents(spark, [text, *halves])).collect()
        } == {0}


@pytest.mark.parametrize("operator", [remove_repeated_passages, remove_repeated_bytes])
def test_duplicate_rows_count_as_repeats_and_null_ids_are_allowed(spark, operator):
    rng = random.Random(5)
    duplicate_text, unique_text, same_id_text = (random_text(rng, 80) for _ in range(3))
    rows = operator(
        documents(
            spark,
            [duplicate_text, duplicate_text, unique_text, same_id_text],
            ids=[1, 1, None, 1],
        )
    ).collect()
    assert Counter((row.doc_id, row.n_removed > 0) for row in rows) == {
        (1, True): 2,
        (None, False): 1,
        (1, False): 1,
    }
    assert operator(documents(spark, [])).collect() == []


@pytest.mark.parametrize("query", [queries.repeated_passages, queries.repeated_bytes])
def test_sample_digests_match_brute_force_with_single_file_scan(
    spark, sample_dir, query
):
    rows = read_table_rows(sample_dir)
    texts = [row["text"] for row in rows]
    if query is queries.repeated_bytes:
        expected_texts = [
            bytes(items)
            for items, _ in brute_force_remove_repeats(as_bytes(texts), 200)
        ]
    else:
        expected_texts = [
            b" ".join(items)
            for items, _ in brute_force_remove_repeats(as_words(texts), 35)
        ]
    result = query(spark, sample_dir)
    rows_by_id = collect_by_doc_id(result)
    assert [rows_by_id[row["doc_id"]].kept_sha256 for row in rows] == [
        sha256(text).hexdigest() for text in expected_texts
    ]
    assert executed_plan(result).count("FileScan") == 1


BYTE_STRINGS = st.lists(
    st.sampled_from([b"a", b"b", b"\x00", b"\xff", b"abababab"]),
    min_size=1,
    max_size=12,
).map(b"".join)


@settings(deadline=None, database=None)
@given(st.lists(st.lists(BYTE_STRINGS, min_size=1, max_size=4), min_size=1, max_size=5))
def test_merged_shard_bwts_match_global_bwt(shards):
    strings = [string for shard in shards for string in shard]
    offsets = np.cumsum([0, *map(len, shards)])
    symbols, row_offsets = burrows_wheeler.transform(
        Texts.of(pa.array(strings)), offsets
    )
    merged = burrows_wheeler.merge(symbols, row_offsets, depth=128)

    suffixes = sorted(
        (text[pos:], index, pos)
        for index, text in enumerate(strings)
        for pos in range(len(text) + 1)
    )
    assert symbols[merged.interleave].tolist() == [
        pos and strings[index][pos - 1] + 1 for _, index, pos in suffixes
    ]
    lcp_lengths = [
        len(commonprefix([previous[0], current[0]]))
        for previous, current in pairwise(suffixes)
    ]
    rounded_lengths = [
        max(step for step in (0, 4, 8, 16, 32, 64, 128) if step <= length)
        for length in lcp_lengths
    ]
    assert merged.common_prefix.tolist() == [0, *rounded_lengths]
