"""Helpers for generating text in synthetic languages and building small document DataFrames."""

import random
import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.sources.storage import local_table

SYLLABLES = {
    "north": ["th", "or", "sk", "ald", "vin", "gr", "heim"],
    "south": ["ba", "lo", "mi", "ñe", "ca", "zu", "or"],
    "east": ["ко", "ра", "ве", "жи", "ну", "ст"],
}
# Covers null, empty and blank text, non-ASCII whitespace, control characters and non-BMP characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "a b c",
    "nul\0 nul \x1f",
    "😀 𝔘nicode İstanbul ÉA éa",
]
CONFLICTING_COLUMN_NAMES = (
    *(
        "id",
        "row",
        "row_key",
        "rank",
        "salt",
        "salts",
        "copy",
        "size",
        "block",
        "shard",
        "score",
        "label",
        "start",
    ),
    *(
        "record",
        "payload",
        "address",
        "paths",
        "layout",
        "span",
        "target",
        "weight",
        "a.b",
        "count",
        "language",
    ),
)


def generate_text(rng: random.Random, n_words: int, language: str = "north") -> str:
    """Generate ``n_words`` random words of one to three syllables each."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, preserving case."""
    return re.findall(r"[^ \t-\r]+", text or "")


def tokens_of(text: str | None) -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    return split_words(
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names conflict with the operators' internal columns."""
    return df.select(
        "*",
        *[
            F.lit("extra").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ],
    )


def documents(
    spark: SparkSession, rows: Sequence[Sequence], extra_columns_ddl: str = ""
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text``, any extra columns and the conflicting columns."""
    return with_conflicting_columns(
        local_table(spark, rows, f"doc_id long, text string{extra_columns_ddl}")
    )
