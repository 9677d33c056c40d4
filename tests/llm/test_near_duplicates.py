"""Tests near-duplicate grouping against a pairwise comparison in pure Python."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from benchlake.llm import near_duplicates
from benchlake.llm.components import connected_components
from benchlake.llm.minhash import MinHash, CandidateVerifier, posterior_above
from benchlake.llm.near_duplicates import group_near_duplicates
from benchlake.llm.texts import Texts
from benchlake.operators.frames import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def brute_force_near_duplicates(texts):
    """Return the expected near-duplicate rows for a mapping of doc_id to text."""
    inverted_index = defaultdict(list)
    shingle_counts = {}
    for doc_id, text in sorted(texts.items()):
        words = tuple((text or "").encode().lower().split())
        shingles = {words[pos : pos + 5] for pos in range(max(len(words) - 4, 1))} - {
            ()
        }
        shingle_counts[doc_id] = len(shingles)
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    group_ids = {doc_id: doc_id for doc_id in texts}
    for (left, right), overlap in Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    ).items():
        low, high = sorted((group_ids[left], group_ids[right]))
        if low != high and 100 * overlap >= 75 * (
            shingle_counts[left] + shingle_counts[right] - overlap
        ):
            group_ids = {
                doc_id: low if label == high else label
                for doc_id, label in group_ids.items()
            }
    return [
        (doc_id, shingle_counts[doc_id], group_ids[doc_id], group_ids[doc_id] == doc_id)
        for doc_id in texts
    ]


def test_groups_match_brute_force_across_small_tiles(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_SIGNATURES", 16)
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", 2000)
    rng = random.Random(1)
    base_text = random_text(rng, 120)
    words = random_text(rng, 400).split()
    boilerplate = random_text(rng, 40)
    long_text = random_text(rng, 30_000)
    borderline = [
        replace_random_words(rng, base_text, rng.randint(1, 4)) for _ in range(120)
    ]
    chain = [" ".join(words[pos : pos + 100]) for pos in range(0, 300, 10)]
    with_boilerplate = [
        f"{boilerplate} {random_text(rng, rng.randint(1, 30))}" for _ in range(60)
    ]
    threshold_cases = [
        " ".join(f"{prefix}{n}" for n in range(size))
        for prefix, size in zip("aabb", (79, 104, 78, 104))
    ]
    short_texts = [
        "A b",
        "a\nB",
        "a b c",
        "Ä",
        "ä",
        "x x x x x",
        "x x x x x x x",
        "x x x x",
    ]
    texts = [
        *borderline,
        *chain,
        *with_boilerplate,
        *threshold_cases,
        *short_texts,
        *EDGE_CASE_TEXTS * 2,
        long_text,
        replace_random_words(rng, long_text, 200),
    ]
    ids = rng.sample(range(-500, 500), len(texts))
    actual = group_near_duplicates(
        with_conflicting_columns(documents(spark, texts, ids))
    )
    assert_same_rows(
        actual, brute_force_near_duplicates(dict(zip(ids, texts, strict=True)))
    )


def test_deduplicates_ids_and_drops_null_ids(spark):
    docs = documents(
        spark, ["a b", "a b", "A B", "a b", "c", "d"], ids=[4, 4, 7, None, 9, 9]
    )
    assert_same_rows(
        group_near_duplicates(docs),
        [(4, 1, 4, True), (7, 1, 4, False), (9, 1, 9, True)],
    )
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_posterior_uses_uniform_prior():
    similarities = np.linspace(0, 1, 200_001)
    for matches in (10, 24, 32):
        likelihood = similarities**matches * (1 - similarities) ** (32 - matches)
        expected = likelihood[similarities >= 0.75].sum() / likelihood.sum()
        assert posterior_above(0.75, 32)[matches] == pytest.approx(expected, rel=1e-3)


@pytest.mark.parametrize(("shorter", "surviving"), [(79, 300), (29, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    shorter, surviving
):
    minhash, rng = MinHash(), random.Random(2)
    texts = [random_text(rng, 104).split() for _ in range(300)]
    sketches = [
        minhash.sketch(Texts.of(pa.array(" ".join(text[:size]) for text in texts)))
        for size in (104, shorter)
    ]
    left_signatures, right_signatures = (
        minhash.signatures(pa.array(sketch["signature"])) for sketch in sketches
    )
    similarity = (shorter - 4) / 100
    estimates = (left_signatures == right_signatures).mean(axis=1)
    assert estimates.mean() == pytest.approx(similarity, abs=0.01)
    assert estimates.var() == pytest.approx(
        similarity * (1 - similarity) / minhash.hashes, rel=0.25
    )
    assert (
        len(
            CandidateVerifier(minhash).survivors(
                left_signatures, right_signatures, np.arange(300)
            )
        )
        == surviving
    )


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(3).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [
        (999, leaf) for leaf in range(100, 400)
    ]
    actual = dict(
        connected_components(
            create_literal_df(spark, edges, "high bigint, low bigint")
        ).collect()
    )
    assert actual == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 400), 999], 100
    )
