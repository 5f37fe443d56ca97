"""Parse and evaluate search strings written in social media search syntax.

Terms are implicitly combined with AND. ``OR`` has higher precedence, and parentheses group terms.
A term is a word, a ``"quoted phrase"``, ``from:NAME`` or ``since:YYYY-MM-DD``.
"""

import operator
import re
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import date
from functools import reduce
from typing import TypeVar

_TOKEN_PATTERN = re.compile(r'\s*([()]|(?:"[^"]+"|[^\s()"]+)(?![^\s()]))')
_DATE_PATTERN = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")

Truth = TypeVar("Truth")


@dataclass(frozen=True)
class Phrase:
    """Matches posts whose text contains this word or phrase."""

    text: str


@dataclass(frozen=True)
class AuthorFilter:
    """Matches posts by this author, ignoring case."""

    text: str


@dataclass(frozen=True)
class SinceFilter:
    """Matches posts made on or after this UTC date."""

    day: date


@dataclass(frozen=True)
class BooleanGroup:
    """Combines ``parts`` with the boolean operator ``combine``, either ``&`` or ``|``."""

    combine: Callable
    parts: tuple["Search", ...]


Term = Phrase | AuthorFilter | SinceFilter
Search = Term | BooleanGroup


def parse_search(text: str) -> Search:
    """Parse a search string, raising ``ValueError`` if it is malformed."""
    try:
        tokens = deque(_tokenize(text.rstrip()))
        search = _parse_and(tokens)
        if tokens:
            raise ValueError("a parenthesis closes nothing")
    except ValueError as error:
        raise ValueError(f"malformed search {text!r}: {error}") from None
    return search


def evaluate(search: Search, predicate: Callable[[Term], Truth]) -> Truth:
    """Apply ``predicate`` to each term and combine the resulting booleans or columns."""
    if isinstance(search, BooleanGroup):
        return reduce(
            search.combine, [evaluate(part, predicate) for part in search.parts]
        )
    return predicate(search)


def extract_search_terms(search: Search) -> list[Term]:
    """Return all words, phrases, author filters and date filters in a search."""
    if isinstance(search, BooleanGroup):
        return [term for part in search.parts for term in extract_search_terms(part)]
    return [search]


def _tokenize(text: str) -> Iterator[str]:
    pos = 0
    while pos < len(text):
        if not (token_match := _TOKEN_PATTERN.match(text, pos)):
            raise ValueError(
                "quotes must enclose a phrase and stand apart from other words"
            )
        yield token_match[1]
        pos = token_match.end()


def _parse_and(tokens: deque[str]) -> Search:
    operands = [_parse_or(tokens)]
    while tokens and tokens[0] != ")":
        operands.append(_parse_or(tokens))
    return BooleanGroup(operator.and_, tuple(operands))


def _parse_or(tokens: deque[str]) -> Search:
    operands = [_parse_operand(tokens)]
    while tokens and tokens[0] == "OR":
        tokens.popleft()
        operands.append(_parse_operand(tokens))
    return BooleanGroup(operator.or_, tuple(operands))


def _parse_operand(tokens: deque[str]) -> Search:
    if not tokens or tokens[0] in ("OR", ")"):
        raise ValueError("a word, phrase or filter is missing")
    token = tokens.popleft()
    if token == "(":
        group = _parse_and(tokens)
        if not tokens:
            raise ValueError("a parenthesis is never closed")
        tokens.popleft()
        return group
    name, colon, value = token.partition(":")
    if not colon or name not in ("from", "since"):
        return Phrase(token.strip('"'))
    if name == "from" and value:
        return AuthorFilter(value)
    if name == "since" and _DATE_PATTERN.fullmatch(value):
        return SinceFilter(date.fromisoformat(value))
    raise ValueError(f"{token} names no {'author' if name == 'from' else 'day'}")
