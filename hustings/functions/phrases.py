"""Literal, case-insensitive phrase matching, with no adjacent letter, digit or underscore."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

Phrases = str | Iterable[str]

# Java regex lookbehind uses full code points only if the pattern contains a character above U+FFFF.
_WORD_START = "(?<![\\p{L}\\p{N}_\N{MATHEMATICAL BOLD CAPITAL A}])"
_WORD_END = r"(?![\p{L}\p{N}_])"


def distinct_phrases(phrases: Phrases) -> list[str]:
    """Deduplicate phrases, preserving order; a single string is treated as one phrase."""
    unique_phrases = (
        [phrases] if isinstance(phrases, str) else list(dict.fromkeys(phrases))
    )
    if not unique_phrases or not all(unique_phrases):
        raise ValueError(
            "a search needs at least one phrase, and no phrase may be empty"
        )
    return unique_phrases


def phrase_words(phrases: Phrases) -> list[str]:
    """Return the distinct words in the phrases, lowercased and sorted."""
    return sorted(set(re.findall(r"\w+", " ".join(distinct_phrases(phrases)).lower())))


def contains_phrase(text: Column | str, phrases: Phrases) -> Column:
    """Return whether the text contains any of the phrases, or null if the text is null."""
    return F.rlike(text, F.lit(_build_search_pattern(phrases)))


def case_folded_words(text: Column | str) -> Column:
    """Split text into case-folded words, such that a matching phrase's words are consecutive."""
    # Replace these two characters first, because converting their case would shift word boundaries.
    text = F.lower(
        F.replace(text, F.lit("\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}"), F.lit("I"))
    )
    text = F.upper(
        F.replace(text, F.lit("\N{COMBINING GREEK YPOGEGRAMMENI}"), F.lit(" "))
    )
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}_]+"), 0)


def find_phrase_matches(text: Column | str, phrases: Phrases) -> Column:
    """Return an array with the text of the longest phrase match at each start position."""
    return F.regexp_extract_all(text, F.lit(_build_search_pattern(phrases)), 1)


def phrases_for_match(matched_text: Column, phrases: Phrases) -> Column:
    """Return one element per phrase: the phrase if a whole-word prefix of the match, else null."""
    return F.array(
        *[
            F.when(
                matched_text.rlike(rf"(?iu)\A{re.escape(phrase)}{_WORD_END}"), phrase
            )
            for phrase in distinct_phrases(phrases)
        ]
    )


def _build_search_pattern(phrases: Phrases) -> str:
    """Build a regex that consumes each occurrence's first character and captures the full phrase.

    A cheap prefilter on the first three characters rejects most positions before the full match.
    """
    longest_first = sorted(distinct_phrases(phrases), key=len, reverse=True)
    first_char_class, *next_char_classes = [
        f"[{re.escape(''.join(sorted(set(characters))))}]"
        for characters in zip(*longest_first)
    ][:3]
    phrase_pattern = (
        f"{_WORD_START}(?=({'|'.join(map(re.escape, longest_first))}){_WORD_END})"
    )
    return f"(?isu){first_char_class}(?={''.join(next_char_classes)})(?<={phrase_pattern}.)"
