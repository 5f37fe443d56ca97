"""Tokenize text into terms for word counts and word clouds.

A word is a lowercased sequence of letters, digits, underscores and apostrophes that does not start
with an apostrophe, with any trailing ``'s`` removed. Terms exclude numbers and stopwords.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from hustings.settings import STOPWORDS

_WORD = r"""(?x)
    (
        [\p{L}\p{N}_] [a-z]*+
        (?: (?=\x20)                                # most words end here, after cheap ASCII tests
          | [\p{L}\p{N}_]*+
            (?: ' (?!s(?![\p{L}\p{N}_'])) [\p{L}\p{N}_]*+ )*+     # any apostrophe but a final 's
        )
    )
    (?:'s)?
"""
_NUMBER = r"\A\p{N}+\z"


def words(text: Column | str) -> Column:
    """Split text into an array of lowercased words, preserving order."""
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD), 1)


def is_term(word: Column, stopwords: Sequence[str] = STOPWORDS) -> Column:
    """Return whether a word is neither a stopword nor a number."""
    # Fast path: most words start with an ASCII letter and can skip the regex match.
    starts_with_letter = (word >= "a") & (word < "{")
    return ~word.isin(*stopwords) & (starts_with_letter | ~word.rlike(_NUMBER))


def tokenize(text: Column | str, stopwords: Sequence[str] = STOPWORDS) -> Column:
    """Split text into an array of terms, preserving order and duplicates."""
    return F.filter(words(text), lambda word: is_term(word, stopwords))
