"""Derive the trigrams that a text must contain to match a regular expression.

This follows Cox, "Regular Expression Matching with a Trigram Index" (2012): a subpattern that
matches only a few strings requires all trigrams of one of those strings. Trigrams are lowercase
and ASCII only. Unsupported syntax adds no constraint, so it never causes false negatives.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from re import _constants as syntax
from re import _parser

_MAX_STRINGS = 16
_REPEATS = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
_ZERO_WIDTH = (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT)


@dataclass(frozen=True)
class Query:
    """A boolean query over trigrams and subqueries: AND if ``needs_all``, otherwise OR."""

    needs_all: bool
    terms: tuple[str | Query, ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams in the query and its subqueries."""
        trigram_sets = (
            {term} if isinstance(term, str) else term.trigrams() for term in self.terms
        )
        return set().union(*trigram_sets)


MATCH_ALL = Query(True, ())

# Analysis result for a subpattern: either the set of all strings it can match, or a query.
_MatchInfo = frozenset[str] | Query


def build_trigram_query(pattern: str) -> Query:
    """Build a query that every matching text satisfies; `MATCH_ALL` if no trigram is required."""
    try:
        return _as_query(_analyse_sequence(_parser.parse(pattern)))
    except syntax.error:
        return MATCH_ALL


def _analyse_sequence(items: Iterable[tuple]) -> _MatchInfo:
    segments: list[_MatchInfo] = []
    strings = frozenset([""])
    for item in items:
        match_info = _analyse_item(*item)
        if isinstance(match_info, Query):
            segments += [strings, match_info]
            strings = frozenset([""])
        elif len(strings) * len(match_info) > _MAX_STRINGS:
            segments.append(strings)
            strings = match_info
        else:
            strings = frozenset(
                prefix + suffix for prefix in strings for suffix in match_info
            )
    return _all_of(map(_as_query, [*segments, strings])) if segments else strings


def _analyse_item(opcode: int, value) -> _MatchInfo:
    if opcode is syntax.LITERAL:
        return frozenset([chr(value).lower()]) if value < 128 else MATCH_ALL
    if opcode in _ZERO_WIDTH:
        return frozenset([""])
    if opcode is syntax.SUBPATTERN:
        return _analyse_sequence(value[-1])
    if opcode is syntax.IN:
        return _analyse_alternation([_analyse_item(*member) for member in value])
    if opcode is syntax.BRANCH:
        return _analyse_alternation([_analyse_sequence(branch) for branch in value[1]])
    if opcode in _REPEATS:
        min_count, max_count, body = value
        if max_count <= 3:
            return _analyse_alternation(
                [
                    _analyse_sequence([*body] * n)
                    for n in range(min_count, max_count + 1)
                ]
            )
        return _as_query(_analyse_sequence([*body] * min(min_count, 3)))
    return MATCH_ALL


def _analyse_alternation(branches: list[_MatchInfo]) -> _MatchInfo:
    if all(isinstance(branch, frozenset) for branch in branches):
        strings = frozenset().union(*branches)
        if len(strings) <= _MAX_STRINGS:
            return strings
    return _any_of(map(_as_query, branches))


def _as_query(known: _MatchInfo) -> Query:
    if isinstance(known, Query):
        return known
    return _any_of(
        _all_of(s[i : i + 3] for i in range(len(s) - 2)) for s in sorted(known)
    )


def _all_of(terms: Iterable[str | Query]) -> Query:
    return Query(
        True, tuple(dict.fromkeys(term for term in terms if term != MATCH_ALL))
    )


def _any_of(terms: Iterable[Query]) -> Query:
    distinct_terms = tuple(dict.fromkeys(terms))
    return MATCH_ALL if MATCH_ALL in distinct_terms else Query(False, distinct_terms)
