"""Integration tests for the corpus pipeline, using synthetic cases for each stage."""

import random
from pathlib import Path
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from benchlake.llm.corpus import SCHEMAS, read_corpus_table
from benchlake.operators.frames import create_literal_df
from benchlake.session import get_checkpoint_folder, stage
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows


def write_data_dir(spark, data_dir, docs, benchmark_items):
    docs.write.parquet(f"{data_dir}/documents.parquet")
    create_literal_df(
        spark, enumerate(benchmark_items), SCHEMAS["benchmark"]
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = [random_text(rng, 100) for _ in range(199)] + [
        random_text(rng, 20_000)
    ]
    benchmark_item = random_text(rng, 12)
    cases = [
        *((200, None), (201, ""), (202, "12 34"), (203, "漢字")),
        *(
            (0, clean_texts[0]),
            (None, random_text(rng, 9)),
            (204, clean_texts[1]),
            (205, replace_random_words(rng, clean_texts[2], 1)),
        ),
        (206, f"{random_text(rng, 50)} {benchmark_item}"),
        (207, f"{random_text(rng, 50)} password=made-up"),
    ]
    ids, texts = zip(*enumerate(clean_texts), *cases, strict=True)
    langs = ["en"] * 199 + [None] * 11
    sources = ["a", "b", "c", None] + ["hot"] * 206
    docs = stage(with_conflicting_columns(documents(spark, texts, ids, langs, sources)))
    data_dir = write_data_dir(spark, tmp_path, docs, [benchmark_item, None])
    input_dtypes = docs.dtypes
    dropped_ids = []
    for _, run_stage in corpus_pipeline.STAGES[:-1]:
        input_rows, docs = docs.collect(), stage(run_stage(spark, docs, data_dir))
        output_rows = docs.collect()
        assert docs.dtypes == input_dtypes and set(output_rows) <= set(input_rows)
        dropped_ids.append(
            {row.doc_id for row in input_rows} - {row.doc_id for row in output_rows}
        )
    assert dropped_ids == [{200, 201, 202, 203}, {None, 204, 205}, {206}, {207}]
    assert docs.count() == 200
    mixed_df = corpus_pipeline.mix_sources(spark, docs, data_dir)
    assert (
        mixed_df.where("source = 'hot'").count() < 150
        and mixed_df.where("doc_id IN (1, 2, 3)").count() == 3
    )


@pytest.mark.parametrize(
    ("name", "staying"),
    [
        ("language_id", "doc_id IN (3, 5, 7) OR doc_id IS NULL"),
        ("near_dedup", "doc_id != 3 OR doc_id = 3 AND source IS NULL"),
        ("decontamination", "true"),
        ("secret_scan", "true"),
        ("source_mixing", "true"),
    ],
)
def test_each_stage_handles_edge_case_and_duplicate_rows_in_isolation(
    spark, tmp_path, name, staying
):
    texts = [*EDGE_CASE_TEXTS, "one", "one"]
    ids = [*range(len(EDGE_CASE_TEXTS)), 3, None]
    docs = documents(
        spark, texts, ids, langs=[None] + ["en"] * 9, sources=[None, "web"] * 5
    )
    input_df = stage(with_conflicting_columns(docs))
    output_df = dict(corpus_pipeline.STAGES)[name](
        spark, input_df, write_data_dir(spark, tmp_path, docs, ["", "absent"])
    )
    assert_same_rows(
        output_df.select(docs.columns), collect_sorted_rows(docs.where(staying))
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    result = corpus_pipeline.run(
        spark, write_data_dir(spark, tmp_path, documents(spark, []), [])
    )
    assert result.collect() == [] and "slot" in result.columns


def test_language_filter_drops_only_unlabelled_languages(spark, sample_dir):
    finnish_text = (
        "Aamulla kalastaja souti veneensä järvelle, laski verkot saaren taakse ja palasi rantaan keittämään kahvia. "
        "Iltapäivällä tuuli yltyi, pilvet peittivät taivaan, mutta saalis riitti koko kylän väelle useaksi päiväksi."
    )
    docs = read_corpus_table(spark, sample_dir, "documents")
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, docs.union(documents(spark, [finnish_text], [-1])), sample_dir
    )
    assert_same_rows(
        filtered_df.select("doc_id"), collect_sorted_rows(docs.select("doc_id"))
    )


def test_pipeline_cleans_up_intermediate_staged_data(spark, tmp_path):
    checkpoint_dir = Path(urlparse(get_checkpoint_folder(spark)).path)
    existing_paths = set(checkpoint_dir.glob("stage-*"))
    result = corpus_pipeline.run(
        spark,
        write_data_dir(spark, tmp_path, documents(spark, ["a b", "a b", "c"]), ["c"]),
    )
    assert len(set(checkpoint_dir.glob("stage-*")) - existing_paths) == 1
    assert [row.doc_id for row in result.collect()] == [0]
