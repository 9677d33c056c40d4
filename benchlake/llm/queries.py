"""Queries that run each corpus operator with production parameters on a data directory's full `documents` table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from benchlake.llm.corpus import is_held_out, read_corpus_table
from benchlake.llm.decontamination import find_benchmark_overlap
from benchlake.llm.importance import sample_positive_examples, importance_resample
from benchlake.llm.language import identify_languages, train_language_model
from benchlake.llm.licenses import COMMON_NOTICES, find_notices
from benchlake.llm.mixing import build_capped_mixture, interleave_sources
from benchlake.llm.near_duplicates import group_near_duplicates
from benchlake.llm.quality_rules import apply_quality_rules
from benchlake.llm.repeated_bytes import remove_repeated_bytes
from benchlake.llm.repeated_passages import remove_repeated_passages
from benchlake.llm.secrets import GENERIC_RULES, scan_for_secrets
from benchlake.session import new_work_folder


def _count(items: Column | str) -> Column:
    return size(items).cast("bigint")


def _listed(values: Column) -> Column:
    """Cast the values to strings, then deduplicate, sort and join them with commas."""
    return array_join(sort_array(array_distinct(values.cast("array<string>"))), ",")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near duplicates: connected components of pairs with at least 75% Jaccard similarity on 5-word shingles."""
    return group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a 10-gram from a benchmark item, and summarize the matched items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_overlap(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _count("item_ids").alias("n_items"),
        sha2(_listed(col("item_ids")), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing all 35-word passages that occur more than once."""
    cleaned = remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from model training."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out()
    )
    return identify_languages(
        docs, train_language_model(docs.where("NOT held_out")), ["doc_id", "held_out"]
    )


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the spans of suspected credentials in each document, recording the scan in a new ledger."""
    scanned = scan_for_secrets(
        read_corpus_table(spark, data_dir, "documents"),
        new_work_folder(spark, "ledger"),
    )
    generic_kinds = [rule.kind for rule in GENERIC_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column | str) -> Column:
        spans = transform(
            findings,
            lambda finding: concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )
        return array_join(spans, ",")

    return scanned.select(
        "doc_id",
        *(_count(filter_findings(kind)).alias(f"n_{kind}") for kind in generic_kinds),
        sha2(format_spans(filter_findings(*generic_kinds)), 256).alias("base_sha256"),
        format_spans("findings").alias("spans"),
    )


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that are too short, too repetitive, or outliers for their language and source."""
    scored = apply_quality_rules(read_corpus_table(spark, data_dir, "documents"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing all 200-byte substrings that occur more than once."""
    return remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _count("removed").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's licenses and score its best notice by similarity to the canonical text (0 if none).

    The base columns include only exact matches of the common notices.
    """
    common_phrases = [notice.phrase for notice in COMMON_NOTICES]
    base_hits = F.filter(
        "hits", lambda hit: hit["phrase"].isin(common_phrases) & (hit["edits"] == 0)
    )
    similarities = transform(
        "hits", lambda hit: 1 - hit["edits"] / length(hit["phrase"])
    )
    return find_notices(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        _count(base_hits).alias("n_base"),
        array_min(base_hits["word"]).alias("first_word"),
        array_max(base_hits["word"]).alias("last_word"),
        _listed(base_hits["label"]).alias("base_labels"),
        _listed(col("hits.label")).alias("labels"),
        coalesce(array_max(similarities), lit(0.0)).alias("score"),
    )


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents that resemble the positive examples, using the positive label rate as the sample fraction."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    positive_rate = labels.selectExpr("nvl(avg(int(quality = 1)), 1)").first()[0]
    return importance_resample(
        docs, sample_positive_examples(docs, labels), positive_rate
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in the training order, capping source weights at twice the mean source size."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "source")
    return interleave_sources(docs, build_capped_mixture(docs))
