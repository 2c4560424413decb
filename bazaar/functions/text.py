"""Text normalisation with Spark's built-in string functions."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Characters after which a new word starts in title case: white space and
# this punctuation list. An apostrophe does not start a word ("D'oeste").
WORD_BREAK_PUNCTUATION = "[]{}()/|\\<>!?@\"^#$&~_,.:;*%+-"

# Java regex: split after every white space or word-break character, keeping
# the break at the end of the piece before it.
_WORD_SPLIT = "(?U)(?<=[\\s\\[\\]{}()/|\\\\<>!?@\"^#$&~_,.:;*%+\\-])"

# Leading or trailing Unicode white space, including tabs, line breaks and
# no-break spaces.
_OUTER_SPACE = "(?U)^\\s+|\\s+\\z"


def title_case(c: Column) -> Column:
    """Upper-case the first character of each word and lower-case the rest.

    A word starts at the start of the text or after white space or one of
    ``WORD_BREAK_PUNCTUATION``. Spark's ``initcap`` only breaks on spaces, so
    ``SERRA-MIRIM`` would stay ``Serra-mirim``; this gives ``Serra-Mirim``.
    NULL stays NULL.
    """
    pieces = F.split(c, _WORD_SPLIT)
    cased = F.transform(
        pieces,
        lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
    )
    return F.when(c.isNotNull(), F.array_join(cased, ""))


def trim_unicode(c: Column) -> Column:
    """Strip all leading and trailing Unicode white space; inner text is kept.

    Spark's ``trim`` removes only the space character, leaving tabs and line
    breaks. All-blank text becomes the empty string; NULL stays NULL.
    """
    return F.regexp_replace(c, _OUTER_SPACE, "")


@F.pandas_udf(StringType())
def plain_text(texts: pd.Series) -> pd.Series:
    """Lower case without accents, and single spaces between words only. NULL stays NULL.

    Spark has no function that takes accents off every letter, so this runs in Python, a batch at a
    time; apply it to distinct values.
    """

    def plain(text: str | None) -> str | None:
        if text is None:
            return None
        letters = unicodedata.normalize("NFD", text.lower())
        return " ".join("".join(c for c in letters if unicodedata.category(c)[0] != "M").split())

    return texts.map(plain)
