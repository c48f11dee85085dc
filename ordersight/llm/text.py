"""Word tokenization using built-in column functions. Null text is always treated as an empty string."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text, replacing null with an empty string."""
    return F.coalesce(text, F.lit(""))


def words(text: Column | str = "text") -> Column:
    """Split the text into an array of words."""
    return F.regexp_extract_all(text_or_empty(text), F.lit(WORD), 0)


def word_count(text: Column | str = "text") -> Column:
    """Count the words in the text."""
    return F.size(words(text)).cast("long")
