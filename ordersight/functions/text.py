"""Column expressions for Portuguese review text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of three or more plain or accented lower-case letters.
WORD_PATTERN = "[a-zà-ú]{3,}"

# Portuguese function words of three or more letters, excluded from word counts.
STOPWORDS = """
    uma uns umas das dos nos nas para por com sem que quem qual quais mas nao não muito mais menos ainda
    foi ser estar tem tinha era sao são ele ela vos eles elas meu minha teu tua seu sua nosso nossa
    este esta esse essa aquele aquela isto isso aquilo aos pelo pela pelos pelas num numa entre até após
    como quando onde porque pois todo toda todos todas outro outra outros outras lhe lhes mesmo mesma
    sobre depois antes
""".split()


def has_text(message: Column) -> Column:
    """Check whether a message contains anything other than Unicode whitespace; null for a null message."""
    return message.rlike(r"\P{IsWhite_Space}")


def words(message: Column) -> Column:
    """Tokenize a message into lower-case words, keeping duplicates and stopwords."""
    return F.regexp_extract_all(F.lower(message), F.lit(WORD_PATTERN), 0)


def contains_phrase(text: Column, phrase: str) -> Column:
    """Check whether ``phrase`` occurs literally, with no letter or number directly before or after it."""
    quoted = r"\Q" + phrase.replace(r"\E", r"\E\\E\Q") + r"\E"
    # The substring prefilter rejects most texts much faster than the regex. The left boundary is consumed
    # because Java's lookbehind sees only half of the surrogate pair for a non-BMP letter.
    return text.contains(phrase) & text.rlike(
        r"(?:\A|[^\p{L}\p{N}])" + quoted + r"(?![\p{L}\p{N}])"
    )
