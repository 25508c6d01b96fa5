"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "document",
    "finding",
    "key",
    "salt",
    "size",
    "hash",
    "root",
    "lines",
    "host",
    "a.b",
]


def generate_text(
    seed,
    num_words,
    syllables=("ka", "lo", "mi", "ne", "ru", "ta", "vo", "shi", "en", "or"),
):
    """Generate deterministic random text that shares no long passage with other seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def documents(spark, texts):
    """Build a documents DataFrame, numbering texts from 0 unless given as (doc_id, text)."""
    pairs = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(
        [(*pair, "xx", "web") for pair in pairs], DOCUMENTS_SCHEMA
    ).coalesce(3)


EDGE_CASE_ROWS = [
    (1, generate_text(1, 60), "xx", "web"),
    (1, generate_text(1, 60), "xx", "web"),
    (1, generate_text(2, 60), "xx", "books"),
    (2, None, "xx", "web"),
    (3, "", None, "web"),
    (4, " \n\t\r\n", "xx", None),
    (5, generate_text(3, 120_000), "xx", "web"),
    (6, "x" * 300_000, None, None),
    (7, "ß 漢字 😀 é\x00", "yy", "books"),
    (None, generate_text(4, 40), "xx", None),
    (None, None, None, None),
]


def make_edge_case_documents(spark):
    """Build documents with nulls, empty and huge texts, duplicate rows and IDs, and conflicting columns."""
    extra_schema = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
    rows = [(*row, *CONFLICTING_COLUMNS) for row in EDGE_CASE_ROWS]
    return spark.createDataFrame(rows, f"{DOCUMENTS_SCHEMA}, {extra_schema}").coalesce(
        3
    )


def preserves_extra_columns(rows):
    """Return whether collected rows preserve the extra columns from `make_edge_case_documents`."""
    return all(
        [row[name] for name in CONFLICTING_COLUMNS] == CONFLICTING_COLUMNS
        for row in rows
    )


def collect_by_id(df, column):
    """Collect a column into a dict keyed by doc_id."""
    return dict(df.select("doc_id", column).collect())


def physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
