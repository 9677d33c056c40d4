"""Test license notice detection against a pure Python edit distance. The misspelled notices are synthetic."""

import random
import re

from benchlake.llm import queries
from benchlake.llm.licenses import LicenseNotice, find_notices
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def add_typos(rng, phrase):
    for _ in range(rng.randrange(5)):
        pos = rng.randrange(len(phrase) + 1)
        phrase = (
            phrase[:pos]
            + rng.choice(["", "x", "é", " "])
            + phrase[pos + rng.randrange(2) :]
        )
    return phrase


def test_finds_all_notices_within_max_edit_distance(spark):
    rng = random.Random(1)
    notice = LicenseNotice("free to reuse", "free", 2)
    texts = [
        f"{random_text(rng, n % 2)} {add_typos(rng, notice.phrase)} {random_text(rng, n % 3)}"
        for n in range(600)
    ]
    results = collect_by_doc_id(find_notices(documents(spark, texts), [notice]))
    for doc_id, words in enumerate(map(str.split, texts)):
        ngrams = (
            " ".join(words[start:end])
            for end in range(len(words) + 1)
            for start in range(end)
        )
        min_distance = min(edit_distance(ngram, notice.phrase) for ngram in ngrams)
        assert [hit.edits for hit in results[doc_id].hits] == [min_distance] * (
            min_distance <= 2
        ), texts[doc_id]


def test_hit_offsets_refer_to_original_text(spark):
    text = (
        "é😀 Under  the\nMIT-Licence; CC BY-NC cc_by_nc, not cc by ncx. Under the MPL license. "
        + "x " * 50_000
    )
    text += "Apache License, Version 2.0, not Apache License Version 1.1"
    (row,) = find_notices(with_conflicting_columns(documents(spark, [text]))).collect()
    assert [
        (hit.word, text[hit.start : hit.end], hit.label, hit.edits) for hit in row.hits
    ] == [
        (1, "Under  the\nMIT-Licence", "mit", 1),
        (5, "CC BY-NC", "cc-by-nc", 0),
        (8, "cc_by_nc", "cc-by-nc", 0),
        (50_019, "Apache License, Version 2", "apache-2", 0),
    ]


def test_handles_edge_cases_duplicates_and_empty_input(spark):
    docs_df = documents(
        spark,
        [*EDGE_CASE_TEXTS, "cc by sa", "cc by sa"],
        ids=[None] * len(EDGE_CASE_TEXTS) + [1, 1],
    )
    result_df = find_notices(docs_df).selectExpr("doc_id", "size(hits)")
    assert_same_rows(result_df, [(None, 0)] * len(EDGE_CASE_TEXTS) + [(1, 1)] * 2)
    assert find_notices(documents(spark, [])).collect() == []


def test_sample_base_columns_match_exact_phrase_search(spark, sample_dir):
    phrases = {
        "under the mit license": "mit",
        "apache license version 2": "apache-2",
        "cc by nc": "cc-by-nc",
    }
    results = collect_by_doc_id(queries.license_notices(spark, sample_dir))
    for row in read_table_rows(sample_dir):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", row["text"].encode().lower().decode()
        )
        ngrams = (
            (pos, " ".join(words[pos : pos + size]))
            for size in (3, 4)
            for pos in range(len(words) - size + 1)
        )
        matches = {pos: phrases[ngram] for pos, ngram in ngrams if ngram in phrases}
        bounds = (min(matches, default=None), max(matches, default=None))
        labels = sorted(set(matches.values()))
        result = results[row["doc_id"]]
        assert result[1:6] == (len(words), len(matches), *bounds, ",".join(labels))
        assert set(labels) <= set(result.labels.split(",")) and (
            result.score > 0
        ) == bool(result.labels)
