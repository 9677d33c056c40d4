"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from benchlake.llm.corpus import SCHEMAS
from benchlake.operators.frames import create_literal_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "\x00",
    "ÄÖ äö     😀 İ K",
    "12 + 34",
    "x" * 70_000,
]

# Column names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "block bucket blob count digest kept score labels spans slot position signature start end words rank size weight "
    "n_words lang_pred component_id item_id quality findings cohort distance key release deadline _salt _block "
    "familiarity"
).split()


def random_text(rng, num_words, vocab_size=5000):
    """Generate a text of `num_words` random words."""
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def replace_random_words(rng, text, num_edits):
    """Return the text with up to `num_edits` randomly chosen words replaced."""
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
    return " ".join(words)


def make_repetitive_texts(seed):
    """Generate exact and near duplicates, shared passages of varying lengths, periodic texts and edge cases."""
    rng = random.Random(seed)
    originals = [random_text(rng, rng.randrange(1, 300)) for _ in range(30)]
    passages = [
        random_text(rng, num_words)
        for num_words in (8, 9, 17, 18, 33, 34, 35, 36, 70, 150)
    ]
    overlapping = [
        f"{random_text(rng, 20)} {passage}\n{random_text(rng, 20)}"
        for passage in passages
        for _ in range(2)
    ]
    periodic = [
        "la " * 35,
        "lo " * 36,
        "é" * 100,
        "è" * 101,
        "a b c " * 500,
        f"{passages[-1]}é {passages[-1]}è",
    ]
    near_duplicates = [replace_random_words(rng, text, 3) for text in originals[:12]]
    return [
        *originals,
        *originals[8:16],
        *near_duplicates,
        *overlapping,
        *periodic,
        *EDGE_CASE_TEXTS,
        random_text(rng, 30_000),
    ]


def documents(spark, texts, ids=None, langs=None, sources=None):
    """Create a documents DataFrame with three partitions. IDs default to a sequence starting at 0."""
    num_docs = len(texts)
    columns = (
        ids or range(num_docs),
        texts,
        langs or ["en"] * num_docs,
        sources or ["web"] * num_docs,
    )
    rows = [
        (*row, None if row[1] is None else len(row[1]))
        for row in zip(*columns, strict=True)
    ]
    return create_literal_df(spark, rows, SCHEMAS["documents"]).repartition(3)


def with_conflicting_columns(docs_df):
    """Add columns whose names collide with those that the operators create."""
    return docs_df.withColumns(
        {
            name: lit("other")
            for name in CONFLICTING_COLUMNS
            if name not in docs_df.columns
        }
    )


def collect_by_doc_id(df):
    """Collect rows into a dictionary keyed by doc_id, which must be unique."""
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def read_table_rows(data_dir, table_name="documents"):
    """Read a Parquet table from a data directory as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
