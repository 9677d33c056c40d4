"""Tests for the secret scanner and its scan ledger. All credentials in this file are fake."""

import random
import re
from dataclasses import replace
from hashlib import sha256

from benchlake.llm import queries
from benchlake.llm.secrets import (
    GENERIC_RULES,
    RULES,
    Rule,
    read_ledger,
    scan_for_secrets,
)
from benchlake.operators.frames import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

FRAGMENTS = [
    *(
        "token",
        "API_KEY",
        "apikey",
        "PassWd",
        "=",
        ": ",
        "'",
        '"',
        " ",
        "\n",
        "é😀",
        "short",
        "long+enough",
        "AKIA",
    ),
    *(
        "AKIA" + "X" * 15,
        "AKIA" + "7" * 16,
        "0f" * 12,
        "a" * 23,
        "ghp_" + "x" * 36,
        "xoxb-0000000000",
    ),
    *(
        "eyJmadeup00.eyJmadeup00.madeup00",
        "db://user:madeup@host",
        "-----BEGIN PRIVATE KEY-----\nmadeup\n",
    ),
]


def brute_force(text, rules=RULES):
    matches = sorted(
        (match.start(), rule_index, match.end(), rule.kind)
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.value_group]) >= rule.least_length
    )
    return [(kind, start, end) for start, _, end, kind in matches]


def findings(row):
    return [tuple(finding) for finding in row.findings]


def test_findings_match_brute_force(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=count)) for count in (*range(150), 30_000)
    ] + EDGE_CASE_TEXTS
    rows_by_id = collect_by_doc_id(
        scan_for_secrets(
            with_conflicting_columns(documents(spark, texts)), f"{tmp_path}/ledger"
        )
    )
    assert [findings(rows_by_id[doc_id]) for doc_id in range(len(texts))] == list(
        map(brute_force, texts)
    )
    assert {
        finding.kind for row in rows_by_id.values() for finding in row.findings
    } == {rule.kind for rule in RULES}


def test_findings_match_hand_computed_spans(spark, tmp_path):
    expected = {
        '😀 Secret\' :  "abcdef"': [("assign", 2, 20)],
        "secret=abcde": [],
        "token: token: abcdefgh": [],
        "token=" + "a" * 24: [("assign", 0, 30), ("hex", 6, 30)],
        "AKIA" + "B" * 15 + " xAKIA" + "B" * 16: [("access", 21, 41)],
    }
    rows_by_id = collect_by_doc_id(
        scan_for_secrets(documents(spark, list(expected)), f"{tmp_path}/ledger")
    )
    assert [findings(rows_by_id[doc_id]) for doc_id in range(len(expected))] == list(
        expected.values()
    )


def test_scans_only_new_blob_and_rule_version_pairs(spark, tmp_path):
    ledger_path = f"{tmp_path}/ledger"
    pin_rule = Rule("pin", r"pin \d{4}")
    key_rule = Rule("key", "key-[a-z]+")
    history = [("a", 1, "pin 0000"), ("a", 2, "key-madeup"), ("b", 1, "pin 0000")]

    def run_scan(rows, rules):
        versions_df = create_literal_df(
            spark, rows, "path string, commit int, text string"
        )
        result = scan_for_secrets(
            versions_df, ledger_path, rules, path=["path", "commit"]
        ).collect()
        scan_count = sum(
            len(row.rule_versions) for row in read_ledger(spark, ledger_path).collect()
        )
        return scan_count, {(row.path, row.commit): findings(row) for row in result}

    initial_findings = {
        ("a", 1): [("pin", 0, 8)],
        ("a", 2): [],
        ("b", 1): [("pin", 0, 8)],
    }
    assert run_scan(history, [pin_rule]) == (2, initial_findings)
    assert run_scan([*history, ("c", 3, "pin 0000")], [pin_rule]) == (
        2,
        initial_findings | {("c", 3): [("pin", 0, 8)]},
    )
    assert run_scan(history, [pin_rule, key_rule]) == (
        4,
        initial_findings | {("a", 2): [("key", 0, 10)]},
    )
    assert run_scan(
        history[:1], [replace(pin_rule, pattern=r"pin \d{5}"), key_rule]
    ) == (5, {("a", 1): []})


def test_findings_depend_on_row_text_not_doc_id(spark, tmp_path):
    assert scan_for_secrets(documents(spark, []), f"{tmp_path}/ledger").collect() == []
    docs = documents(
        spark, ["f" * 24, "f" * 24, "clean", "f" * 24], ids=[1, 1, 1, None]
    )
    actual = scan_for_secrets(docs, f"{tmp_path}/ledger").selectExpr(
        "doc_id", "findings.end"
    )
    assert_same_rows(actual, [(1, [24]), (1, [24]), (1, []), (None, [24])])


def test_sample_matches_brute_force(spark, sample_dir):
    def format_findings(matches):
        return ",".join(f"{kind}:{start}:{end}" for kind, start, end in matches)

    def build_expected_row(row):
        generic_findings = brute_force(row["text"], GENERIC_RULES)
        counts = (
            sum(finding[0] == kind for finding in generic_findings)
            for kind in ("assign", "access", "hex")
        )
        return (
            row["doc_id"],
            *counts,
            sha256(format_findings(generic_findings).encode()).hexdigest(),
            format_findings(brute_force(row["text"])),
        )

    assert_same_rows(
        queries.leaked_secrets(spark, sample_dir),
        map(build_expected_row, read_table_rows(sample_dir)),
    )
