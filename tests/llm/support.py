"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Names of the operators' intermediate and output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row key size offset range words tokens digest label score kept copies rank target weight "
    "content set kind result path root a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "  two   spaces \n\n and\r\nline ends ",
    "naïve Ärger 東京 😀 no\u00a0break \x00 nul \x1c \u2028",
    "<s> </s> <unk> <|endoftext|> back\\slash",
]


def generate_text(seed: int, words: int, syllables: int = 2) -> str:
    """Generate lines of random words in which repeated phrases are unlikely."""
    rng = random.Random(seed)
    syllable_pool = [
        consonant + vowel for consonant in "bdgklmnprst" for vowel in "aeiou"
    ]
    return "".join(
        "".join(rng.choices(syllable_pool, k=syllables))
        + ("\n" if i % 12 == 11 else " ")
        for i in range(words)
    ).strip()


def make_documents_df(spark, rows) -> DataFrame:
    """Build a multi-partition DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    defaults = (None, None, "en", "web")
    records = [
        dict(zip(DOCUMENTS_SCHEMA.names, (*row, *defaults[len(row) :]))) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)
    ).repartition(3)


def make_edge_case_rows(long_text_words: int = 60_000) -> list[tuple]:
    """Return rows covering nulls in each column, empty and very long texts, and a duplicate."""
    rows = [(doc_id, text, "en", "web") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    duplicate_row = (101, generate_text(1, 80), "en", "web")
    return [
        *rows,
        (100, generate_text(0, long_text_words), "en", "web"),
        duplicate_row,
        duplicate_row,
        (102, generate_text(2, 80), None, None),
        (None, generate_text(3, 80), "en", "web"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` as map columns, which Spark can neither compare nor sort."""
    return df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, create_map(lit("extra"), lit(1)))
    )


def sort_for_comparison(rows) -> list[tuple]:
    """Sort rows deterministically to compare results that may contain nulls and duplicates."""
    return sorted(map(tuple, rows), key=repr)
