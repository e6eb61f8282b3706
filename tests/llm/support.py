"""Helpers for building small synthetic test corpora."""

import random
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names the operators use for temporary and output columns, plus some that need escaping.
CONFLICTING_COLUMN_NAMES = (
    "doc found row node count label weight size line lines site removed id_hash text_hash stream slot epoch "
    "features Score n_words fingerprint component part place owner value _salt a.b c`d"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "?!",
    "a",
    "\x00",
    "\U0001f600 Été İ",
    "x" * 300_000,
]

_TO_LOWER_CASE = str.maketrans(ascii_uppercase, ascii_lowercase)


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER_CASE)


def generate_words(
    rng: random.Random, count: int, letters: str = "aeioulnrstdm"
) -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(2, 11))) for _ in range(count)]


def generate_text(rng: random.Random, vocabulary: list[str], length: int) -> str:
    """Generate text of `length` random words, skewed towards the start of the vocabulary."""
    return " ".join(
        vocabulary[int(len(vocabulary) * rng.random() ** 2)] for _ in range(length)
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from `(doc_id, text[, source[, lang]])` tuples."""
    padded = [(*row, *("web", "en")[len(row) - 2 :]) for row in rows]
    return table(
        spark,
        [
            (id_, text, lang, source, len(text or ""))
            for id_, text, source, lang in padded
        ],
        DOCUMENTS_SCHEMA,
    )


def create_numbered_docs(spark: SparkSession, texts) -> DataFrame:
    return documents(spark, enumerate(texts))


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_column_by_id(rows: DataFrame, column: str) -> list:
    """Collect the values of one column, ordered by `doc_id`."""
    return [
        value
        for _, value in sorted(
            rows.select("doc_id", column).collect(), key=lambda row: row[0]
        )
    ]
