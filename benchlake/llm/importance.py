"""Select documents that resemble a target corpus using importance resampling (DSIR; Xie et al., 2023).

The target and raw corpora are each modelled as a bag of hashed unigrams and bigrams. A document's importance weight
is its likelihood ratio under the two models. Adding Gumbel noise to the log weights and taking the top k samples
k documents without replacement, with probability proportional to their weights.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit, log, pmod, xxhash64

from benchlake.llm.corpus import CHUNK_BYTES, Columns, map_texts
from benchlake.llm.hashing import window_hashes
from benchlake.llm.texts import (
    ALPHANUMERIC_OR_PUNCTUATION,
    Texts,
    Words,
    iter_chunk_ranges,
    valid_window_mask,
)
from benchlake.operators.ordered import with_global_row_number
from benchlake.session import run_concurrently, stage_and_count

BUCKET_BITS = 16
MAX_TARGET_DOCUMENTS = 200_000

# Weights are only comparable at equal lengths, so log weights of longer texts are normalized to this many n-grams.
EXAMPLE_NGRAMS = 256


def _extract_features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and text index of each unigram and bigram. Punctuation runs also count as tokens."""
    tokens = Words.of(texts.lower(), ALPHANUMERIC_OR_PUNCTUATION)
    text_indices = np.repeat(np.arange(len(texts)), np.diff(tokens.offsets))
    bigram_starts = np.flatnonzero(valid_window_mask(tokens.offsets, 2))
    hashes = np.concatenate(
        [tokens.hashes, window_hashes(tokens.hashes, 2)[bigram_starts]]
    )
    return (hashes >> 64 - BUCKET_BITS).view(np.int64), np.concatenate(
        [text_indices, text_indices[bigram_starts]]
    )


def _count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    for texts in (Texts.of(batch["text"]) for batch in batches):
        for start, end in iter_chunk_ranges(texts.offsets, CHUNK_BYTES):
            counts += np.bincount(
                _extract_features(texts.part(start, end))[0], minlength=len(counts)
            )
    nonempty_buckets = np.flatnonzero(counts)
    yield pa.record_batch(
        {"bucket": nonempty_buckets, "count": counts[nonempty_buckets]}
    )


def count_ngram_buckets(docs: DataFrame) -> np.ndarray:
    """Return a fixed-size array of n-gram counts per hash bucket across all documents."""
    partial_counts = docs.select("text").mapInArrow(
        _count_partition, "bucket bigint, count bigint"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    return counts


def log_ratios(target_counts: np.ndarray, raw_counts: np.ndarray) -> np.ndarray:
    """Return the target-to-raw log probability ratio for each bucket.

    The raw model uses add-one smoothing. The target model is smoothed towards it with as many pseudocounts as there
    are buckets, so a small target has little effect and an empty target gives log ratios of 0.
    """
    num_buckets = len(raw_counts)
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + num_buckets)
    return np.log(
        (target_counts / raw_probs + num_buckets) / (target_counts.sum() + num_buckets)
    )


def sample_positive_examples(
    docs: DataFrame, labels: DataFrame, max_documents: int = MAX_TARGET_DOCUMENTS
) -> DataFrame:
    """Sample a target corpus by hash: up to `max_documents` with quality = 1 in `labels` (doc_id, quality)."""
    positive_ids = labels.where("quality = 1").select("doc_id").distinct()
    return docs.join(
        broadcast(positive_ids.orderBy(xxhash64("doc_id")).limit(max_documents)),
        "doc_id",
        "left_semi",
    )


def gumbel_top_k(weighted_df: DataFrame, k: int, seed: int) -> DataFrame:
    """Flag a sample of `k` rows in `weighted_df` (doc_id, log_weight), adding a noisy `key`, 1-based `rank` and `kept`.

    The noise comes from a hash of the row and seed, so the sample is unaffected by partitioning or task retries.
    """
    uniform = (
        pmod(xxhash64(lit(seed), "doc_id", "log_weight"), lit(1 << 52)) + 0.5
    ) / (1 << 52)
    keyed_df = weighted_df.withColumn("key", col("log_weight") - log(-log(uniform)))
    return with_global_row_number(keyed_df, [desc("key"), "doc_id"], "rank").withColumn(
        "kept", col("rank") <= k
    )


def importance_resample(
    docs: DataFrame, target: DataFrame, fraction: float, seed: int = 0
) -> DataFrame:
    """Sample a `fraction` of `docs` (doc_id, text), rounded to whole rows, to match the `target` (text) distribution.

    Both models are fitted on their full input. Returns doc_id, log_weight, key, rank and kept for each input row.
    The log weight is 0 for null or empty texts, and for all texts if the target is empty. Rows are sampled
    individually, regardless of doc_id; duplicate rows get consecutive ranks. Other columns are ignored, and empty
    input returns no rows.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("the share to keep must lie between 0 and 1")
    spark = docs.sparkSession
    counts = run_concurrently(
        spark, lambda: count_ngram_buckets(target), lambda: count_ngram_buckets(docs)
    )
    ratios = spark.sparkContext.broadcast(log_ratios(*counts))

    def compute_log_weights(texts: Texts) -> Columns:
        buckets, text_indices = _extract_features(texts)
        length_norm = np.maximum(
            np.bincount(text_indices, minlength=len(texts)) / EXAMPLE_NGRAMS, 1
        )
        return {
            "log_weight": np.bincount(text_indices, ratios.value[buckets], len(texts))
            / length_norm
        }

    weighted_df, row_count = stage_and_count(
        map_texts(docs, compute_log_weights, "log_weight double"), "true"
    )
    return gumbel_top_k(weighted_df, round(fraction * row_count), seed)
