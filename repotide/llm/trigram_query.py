"""Derive the trigrams that a text must contain to match a regular expression.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Patterns are parsed with
Python's own regex parser. The analysis only relaxes conditions, so there are no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from re import _constants as op
from re import _parser

# Sets of exact matches larger than this fall back to a trigram query.
_MAX_STRINGS = 12


@dataclass(frozen=True)
class AllOf:
    parts: frozenset[Query]


@dataclass(frozen=True)
class AnyOf:
    parts: frozenset[Query]


# A string represents a single lowercase ASCII trigram.
Query = str | AllOf | AnyOf
ANY_TEXT = AllOf(frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build a query that every text matching `pattern` satisfies; `ANY_TEXT` if unconstrained."""
    return _as_query(_analyze_sequence(_parser.parse(pattern)))


def trigrams_in(query: Query) -> set[str]:
    """Return all trigrams referenced by `query`."""
    if isinstance(query, str):
        return {query}
    return {trigram for part in query.parts for trigram in trigrams_in(part)}


def _all_of(parts: Iterable[Query]) -> Query:
    flattened = frozenset().union(
        *(p.parts if isinstance(p, AllOf) else [p] for p in parts)
    )
    return next(iter(flattened)) if len(flattened) == 1 else AllOf(flattened)


def _any_of(parts: Iterable[Query]) -> Query:
    alternatives = frozenset(parts)
    if ANY_TEXT in alternatives:
        return ANY_TEXT
    return next(iter(alternatives)) if len(alternatives) == 1 else AnyOf(alternatives)


def _as_query(known: set[str] | Query) -> Query:
    """Convert a subpattern's set of exact matches to a query. Queries pass through unchanged."""
    if not isinstance(known, set):
        return known
    return _any_of(
        _all_of(text[n : n + 3] for n in range(len(text) - 2)) for text in known
    )


def _analyze_sequence(nodes: Iterable[tuple]) -> set[str] | Query:
    return _concat_parts(part for node in nodes for part in _parts(*node))


def _concat_parts(parts: Iterable[set[str] | Query]) -> set[str] | Query:
    """Take the Cartesian product of adjacent string sets to capture trigrams that span them."""
    strings, conditions = {""}, []
    for part in parts:
        if not isinstance(part, set):
            conditions += [_as_query(strings), part]
            strings = {""}
        elif len(strings) * len(part) > _MAX_STRINGS:
            conditions.append(_as_query(strings))
            strings = part
        else:
            strings = {left + right for left in strings for right in part}
    return _all_of([*conditions, _as_query(strings)]) if conditions else strings


def _parts(opcode: int, value) -> list[set[str] | Query]:
    """Return the exact matches or a query for each consecutive part of a parsed regex node."""
    if opcode is op.LITERAL:
        return [_characters([(opcode, value)])]
    if opcode is op.IN:
        return [_characters(value)]
    if opcode is op.SUBPATTERN:
        return [part for node in value[-1] for part in _parts(*node)]
    if opcode is op.BRANCH:
        return [_union_alternatives([_analyze_sequence(branch) for branch in value[1]])]
    if opcode in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT):
        min_repeats, max_repeats, subpattern = value
        single_match = _analyze_sequence(subpattern)
        if (min_repeats, max_repeats) == (0, 1):
            return [_union_alternatives([{""}, single_match])]
        required = [single_match] * min(min_repeats, 3)
        return (
            required
            if max_repeats == len(required)
            else [*required, ANY_TEXT, *required]
        )
    if opcode in (op.AT, op.ASSERT, op.ASSERT_NOT):
        return []
    return [ANY_TEXT]


def _union_alternatives(alternatives: list[set[str] | Query]) -> set[str] | Query:
    if all(isinstance(alternative, set) for alternative in alternatives):
        strings = set().union(*alternatives)
        if len(strings) <= _MAX_STRINGS:
            return strings
    return _any_of(map(_as_query, alternatives))


def _characters(char_class: list[tuple]) -> set[str] | Query:
    characters = set()
    for opcode, value in char_class:
        if opcode not in (op.LITERAL, op.RANGE):
            return ANY_TEXT
        low, high = (value, value) if opcode is op.LITERAL else value
        if high > 127:
            return ANY_TEXT
        characters.update(chr(code).lower() for code in range(low, high + 1))
    return characters if len(characters) <= _MAX_STRINGS else ANY_TEXT
