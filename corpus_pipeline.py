"""Five-stage pipeline that builds a training mixture from raw documents.

Each stage takes the Spark session, the previous stage's output and the data directory, and returns the retained
documents. All but the last preserve the input columns, regardless of their names. Empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, xxhash64

from benchlake.llm.corpus import read_corpus_table
from benchlake.llm.decontamination import find_benchmark_overlap
from benchlake.llm.language import identify_languages, train_language_model
from benchlake.llm.mixing import build_capped_mixture, interleave_sources
from benchlake.llm.near_duplicates import group_near_duplicates
from benchlake.llm.secrets import scan_for_secrets
from benchlake.session import release, stage, stage_with_cleanup, new_work_folder

MIN_LANGUAGE_SCORE = 0.5
MIN_FAMILIARITY = 0.25


def _exclude_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join against the rejected IDs, staging them first so Spark knows how small that side is."""
    rejected_ids = stage(rejected.select("doc_id"))
    return docs.join(
        rejected_ids, docs["doc_id"].eqNullSafe(rejected_ids["doc_id"]), "left_anti"
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents classified as one of the labelled languages with a probability above `MIN_LANGUAGE_SCORE`.

    Texts are dropped if they are null, have no letters, use an unknown script, or have under a quarter of the
    in-vocabulary words expected for their predicted language. A missing or incorrect `lang` does not itself exclude
    a document. If there are no training labels, all documents are kept.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs
    passthrough_columns = [name for name in docs.columns if name != "text"]
    scored = identify_languages(
        docs.select(struct(*passthrough_columns).alias("others"), "text"), model
    )
    is_known_language = (col("score") > MIN_LANGUAGE_SCORE) & (
        col("familiarity") >= MIN_FAMILIARITY
    )
    return (
        scored.where(is_known_language).select("others.*", "text").select(*docs.columns)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest doc_id in each near-duplicate group, breaking ties deterministically by content.

    Texts that are null or have no words are never treated as near-duplicates. Rows with a null doc_id are dropped.
    """
    duplicate_ids = stage(
        group_near_duplicates(docs).where("NOT kept").select("doc_id")
    )
    keyed_docs = docs.where("doc_id IS NOT NULL").select(
        "doc_id", struct("*").alias("document")
    )
    # The join and the window share a partitioning, so the texts are shuffled only once.
    retained_docs = keyed_docs.join(duplicate_ids, "doc_id", "left_anti")
    content_sort_keys = xxhash64("document.text"), col("document").dropFields(
        "text"
    ).cast("string")
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(*content_sort_keys)
    )
    return (
        retained_docs.withColumn("number", row_number)
        .where("number = 1")
        .select("document.*")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word n-gram with an item in the `benchmark` table under `sf_dir`.

    Null and empty texts are kept. Rows with the same doc_id, including null, are kept or dropped together.
    """
    return _exclude_rejected(
        docs,
        find_benchmark_overlap(
            docs, read_corpus_table(spark, sf_dir, "benchmark")
        ).where("contaminated"),
    )


def drop_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match any secret detection rule.

    Null and empty texts are kept. Rows with the same doc_id, including null, are kept or dropped together.
    """
    return _exclude_rejected(
        docs,
        scan_for_secrets(docs, new_work_folder(spark, "ledger")).where(
            "size(findings) > 0"
        ),
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample dominant sources to twice the mean source size and add each document's position in the training order.

    Null is treated as its own source, every row gets a unique position, and text content is ignored. The columns
    block, offset, release, deadline and slot are added or overwritten, and any `kept` column is dropped.
    """
    return (
        interleave_sources(docs, build_capped_mixture(docs)).where("kept").drop("kept")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", drop_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, writing each result to shared storage and reading it back."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        previous_docs = docs
        docs = stage_with_cleanup(partial(stage_fn, spark, docs, sf_dir))
        release(previous_docs)
    return docs
