"""Quality rules: two fixed thresholds and per-cohort multivariate outlier detection, using only DataFrame functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat_ws,
    expr,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from benchlake.llm.corpus import let, text_or_empty
from benchlake.llm.robust_covariance import RobustCovariance, chi_square_quantile
from benchlake.operators.frames import evaluate_once
from benchlake.operators.joins import salted_join, with_group_totals
from benchlake.session import stage, stage_with_cleanup

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_COHORT = 50
FALSE_POSITIVE_RATE = 1e-5

# Maps each feature expression, transformed to be approximately normal, to the deviation considered negligible.
FEATURES = {
    "ln(word_chars / n_words)": 0.05,
    "asin(sqrt(n_symbols / word_chars))": 0.03,
    "asin(sqrt(n_capitals / word_chars))": 0.04,
    "asin(sqrt(n_non_letters / word_chars))": 0.05,
    # Subtract half a line as a continuity correction: in a short text, one duplicate line is a large fraction.
    "asin(sqrt(greatest(n_dup_lines - 0.5d, 0) / n_lines))": 0.11,
    "asin(sqrt(n_repeat_words / n_words))": 0.15,
}

_WORD = r"[^\x20\x09-\x0D]+"


def _adjacent_duplicates(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array whose `key` occurs more than once."""

    def filter_to_duplicates(items: Column) -> Column:
        return F.filter(
            items,
            lambda item, i: (key(item) == key(get(items, i - 1)))
            | (key(item) == key(get(items, i + 1))),
        )

    return let(sorted_array, filter_to_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once in the text.

    Sorting integers is far cheaper than sorting strings, so each trigram's hash and start index are first packed into
    one integer. Only trigrams that share a hash are then compared by their text.
    """
    starts = sequence(lit(0), size(words) - 3)

    def get_trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def decode_trigram(key: Column) -> Column:
        start = key.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(start)).alias("words"), start.alias("start")
        )

    packed_keys = transform(
        starts, lambda start: shiftleft(xxhash64(*get_trigram(start)), 31) + start
    )
    candidates = _adjacent_duplicates(
        sort_array(packed_keys), lambda key: shiftright(key, 31)
    )
    repeats = _adjacent_duplicates(
        sort_array(transform(candidates, decode_trigram)),
        lambda trigram: trigram["words"],
    )
    covered = flatten(
        transform(
            repeats, lambda trigram: sequence(trigram["start"], trigram["start"] + 2)
        )
    )
    return when(size(words) > 3, size(array_distinct(covered))).otherwise(0)


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return doc_id, lang, source, the counts used by the quality rules, and `base_failed` for each row of `docs`."""
    texts = docs.select("doc_id", "lang", "source", text_or_empty().alias("text"))
    tokenized = evaluate_once(
        texts,
        words=regexp_extract_all("text", lit(_WORD), 0),
        lines=F.filter(split("text", "\n"), lambda line: line.rlike(_WORD)),
    )
    with_letters = evaluate_once(tokenized, letters=array_join("words", ""))

    def count_chars(pattern: str) -> Column:
        return regexp_count("letters", lit(pattern))

    counts = {
        "n_words": size("words"),
        "word_chars": length("letters"),
        "n_symbols": count_chars("[#*$%&|<>]"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
        "n_lines": size("lines"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_non_letters": count_chars(r"\P{L}"),
    }
    statistics = with_letters.select(
        "doc_id",
        "lang",
        "source",
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
    )
    fail_condition = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return statistics.withColumn("base_failed", expr(fail_condition))


def _assign_cohorts(statistics: DataFrame, min_cohort: int) -> DataFrame:
    """Return (lang, source, cohort), pooling small sources by language and small pools across languages."""
    source_counts = (
        statistics.where("NOT base_failed")
        .groupBy("lang", "source")
        .agg(F.count("*").alias("own"))
    )
    small_source_total = expr(f"sum(own) FILTER (WHERE own < {min_cohort})")
    pooled = with_group_totals(
        source_counts, ["lang"], ["source"], pool=small_source_total
    )
    assigned = stage(
        pooled.selectExpr(
            "lang",
            "source",
            "own",
            f"""CASE WHEN own >= {min_cohort} THEN xxhash64(to_json(array(lang, source)))
                     WHEN pool >= {min_cohort} THEN xxhash64(to_json(array(lang))) ELSE 0 END AS cohort""",
        )
    )
    fallback_cohort_size = assigned.where("cohort = 0").agg(F.sum("own")).scalar()
    return assigned.where(
        (col("cohort") != 0) | (fallback_cohort_size >= min_cohort)
    ).drop("own")


def _build_features(docs: DataFrame, min_cohort: int) -> DataFrame:
    """Return each document's statistics, cohort and features. Cohort and features are null if `base_failed`."""
    statistics = stage(compute_text_statistics(docs))
    with_cohorts = salted_join(
        statistics,
        _assign_cohorts(statistics, min_cohort),
        ["lang", "source"],
        ["doc_id"],
        "left",
    )
    features = [
        f"if(base_failed, NULL, {feature}) AS x{index}"
        for index, feature in enumerate(FEATURES)
    ]
    return with_cohorts.selectExpr(
        *statistics.columns, "if(base_failed, NULL, cohort) AS cohort", *features
    )


def apply_quality_rules(
    docs: DataFrame,
    false_positive_rate: float = FALSE_POSITIVE_RATE,
    min_cohort: int = MIN_COHORT,
) -> DataFrame:
    """Check each row of `docs` (doc_id, text, lang, source) against fixed thresholds and flag outliers per cohort.

    Text is split on ASCII whitespace. `base_failed` is true if a document has fewer than 50 words, or if repeated
    trigrams cover more than half of them. The remaining documents are compared with the robust mean and covariance of
    `FEATURES` for their language and source, and are `kept` unless their Mahalanobis `distance` is above the threshold
    that normally distributed data exceeds at `false_positive_rate`. Sources with fewer than `min_cohort` such
    documents are pooled; if the final pool is still too small, its documents get a null distance and are kept.

    Returns the columns of `compute_text_statistics`, plus distance and kept. A null text has no words, and null is
    treated as a regular language or source. Every row is counted and evaluated separately, regardless of its doc_id.
    Other columns are ignored, and empty input produces empty output.
    """
    features = stage_with_cleanup(lambda: _build_features(docs, min_cohort))
    stat_columns = features.columns[: features.columns.index("cohort")]

    covariance = RobustCovariance(list(FEATURES.values()))
    estimates = covariance.fit(features.where("cohort IS NOT NULL").drop(*stat_columns))
    threshold = chi_square_quantile(1 - false_positive_rate, len(FEATURES))
    return covariance.with_distances(features, estimates, "left").selectExpr(
        *stat_columns,
        "sqrt(squared_distance) AS distance",
        f"NOT base_failed AND nvl(squared_distance <= {threshold}d, true) AS kept",
    )
