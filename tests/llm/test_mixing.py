"""Tests that source mixing tracks the target weights at every slot."""

import random
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from benchlake.llm import queries
from benchlake.llm.mixing import (
    Mixture,
    build_capped_mixture,
    earliest_deadline_first,
    interleave_sources,
    build_period_schedule,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def assert_fair(schedule, weights):
    block_counts = Counter()
    period = sum(weights.values())
    for elapsed, source in enumerate(schedule, 1):
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] - Fraction(elapsed * weight, period)) < 1
            for name, weight in weights.items()
        )


def sources_by_slot(rows):
    slots = sorted({(row.slot, row.source) for row in rows if row.kept})
    assert [slot for slot, _ in slots] == list(range(len(slots)))
    assert all(
        row.release <= row.slot < row.deadline for row in rows if row.slot is not None
    )
    return [source for _, source in slots]


def make_corpus(spark, source_counts):
    sources = list(Counter(source_counts).elements())
    return documents(spark, ["text"] * len(sources), sources=sources)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 60), min_size=1, max_size=12))
def test_each_source_stays_within_one_block_of_target_share(weights):
    assert_fair(
        [source for source, _ in earliest_deadline_first(weights)] * 2,
        dict(enumerate(weights)),
    )


def test_mixture_is_fair_until_a_source_is_exhausted(spark):
    weights = {"web": 7, "code": 2, None: 1, "off": 0}
    docs = with_conflicting_columns(
        make_corpus(spark, {"web": 900, "code": 62, None: 200, "off": 5, "unknown": 5})
    )
    mixed_df = interleave_sources(docs, Mixture(weights), block_size=4)
    rows = mixed_df.collect()
    assert_fair(sources_by_slot(rows), weights)
    assert (
        len({(row.source, row.block, row.offset) for row in rows}) == len(rows) == 1172
    )
    # The code source has 16 blocks. Its 17th would be scheduled after eight periods and two more web blocks.
    assert Counter(row.source for row in rows if row.kept) == {
        "code": 62,
        "web": 4 * 58,
        None: 4 * 8,
    }
    assert_same_rows(
        interleave_sources(docs.repartition(7), Mixture(weights), block_size=4),
        map(tuple, rows),
    )


def test_dominant_source_is_capped(spark):
    docs = make_corpus(spark, {"hot": 800, "a": 40, "b": 40, "c": 40, "tiny": 1})
    mixture = build_capped_mixture(docs)
    assert mixture == Mixture({"hot": 47, "a": 5, "b": 5, "c": 5, "tiny": 1}, slots=63)
    kept_counts = Counter(
        row.source for row in interleave_sources(docs, mixture).collect() if row.kept
    )
    assert kept_counts == {"hot": 47 * 8, "a": 40, "b": 40, "c": 40, "tiny": 1}


@pytest.mark.parametrize("large", [40_000, 530_000])
def test_large_corpus_keeps_all_uncapped_rows_and_fills_every_slot(spark, large):
    small, total = 3000, 2 * large + 3000
    source_expr = f"if(id < {small}, concat('small', id % 1300), concat('large', id % 2)) AS source"
    docs = spark.range(total).selectExpr("id AS doc_id", source_expr)
    mixture = build_capped_mixture(docs, max_ratio=1000, block_size=1)
    mixed_pdf = (
        interleave_sources(docs, mixture, block_size=1)
        .toArrow()
        .to_pandas()
        .sort_values("slot")
    )
    assert mixed_pdf["kept"].sum() == total
    assert (mixed_pdf["slot"] == range(total)).all()
    # A source is furthest below its target share just before one of its slots, and furthest above it just after.
    by_source = mixed_pdf.groupby("source")["slot"]
    prior_blocks = by_source.cumcount()
    source_blocks = by_source.transform("size")
    assert (mixed_pdf["slot"] * source_blocks - prior_blocks * total).max() < total
    assert (
        (prior_blocks + 1) * total - (mixed_pdf["slot"] + 1) * source_blocks
    ).max() < total


@pytest.mark.parametrize("segment_slots", [1, 97, 1000])
def test_schedule_is_independent_of_segment_size(spark, segment_slots):
    rng = random.Random(segment_slots)
    weights = [rng.randint(1, rng.choice([2, 20, 900])) for _ in range(40)]
    expected = [
        (*assignment, slot)
        for slot, assignment in enumerate(earliest_deadline_first(weights))
    ]
    assert_same_rows(build_period_schedule(spark, weights, segment_slots), expected)


def test_size_based_blocks_pack_edge_case_and_duplicate_rows_contiguously(spark):
    docs = documents(spark, EDGE_CASE_TEXTS * 2, ids=[None, 1] * len(EDGE_CASE_TEXTS))
    rows = interleave_sources(
        docs, Mixture({"web": 1}), block_size=10, size=col("n_chars")
    ).collect()
    expected_position = 0
    for row in sorted(rows, key=lambda row: (row.slot, row.offset)):
        assert (10 * row.slot + row.offset, row.kept) == (expected_position, True)
        expected_position += row.n_chars or 1


def test_handles_empty_input_missing_source_and_invalid_weights(spark):
    empty_df = make_corpus(spark, {})
    docs = make_corpus(spark, {"web": 30})
    assert interleave_sources(empty_df, build_capped_mixture(empty_df)).collect() == []
    assert (
        interleave_sources(docs, Mixture({"web": 1, "absent": 1})).where("kept").count()
        == 0
    )
    with pytest.raises(ValueError):
        interleave_sources(docs, Mixture({"web": -1}))


def test_sample_query_returns_every_document_with_fair_schedule(spark, sample_dir):
    rows = queries.source_mixture(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(
        row["doc_id"] for row in read_table_rows(sample_dir)
    )
    schedule = sources_by_slot(rows)
    assert_fair(schedule, Counter(schedule))
