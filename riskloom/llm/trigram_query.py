"""Compile regular expressions into trigram queries that prefilter candidate texts.

Based on R. Cox, "Regular Expression Matching with a Trigram Index" (2012). Queries use only lower-cased ASCII
trigrams, so one case-folded index serves patterns of either case. They may produce false positives but never false
negatives.
"""

import re
import warnings
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column

# A subpattern that would expand to more literal strings than this is split in two instead.
MAX_EXPANSIONS = 12
# Escapes and flags that both Java and Python accept but interpret differently.
AMBIGUOUS_SYNTAX = re.compile(r"\\[v0]|\[[^\]]*(?:\[|&&)|\(\?[a-z]*[ux]")


@dataclass(frozen=True)
class Query:
    """A boolean AND or OR over trigrams and subqueries."""

    needs_all: bool
    parts: tuple["Query | str", ...]

    def trigrams(self) -> set[str]:
        return set().union(
            *(
                {part} if isinstance(part, str) else part.trigrams()
                for part in self.parts
            )
        )

    def bitmap(self, get_posting: Callable[[str], Column]) -> Column:
        """Evaluate the query by combining the per-trigram bitmaps from ``get_posting`` with bitwise AND or OR."""
        bitmaps = [
            get_posting(part) if isinstance(part, str) else part.bitmap(get_posting)
            for part in self.parts
        ]
        return reduce(
            lambda acc, x: acc.bitwiseAND(x) if self.needs_all else acc.bitwiseOR(x),
            bitmaps,
        )


def build_trigram_query(pattern: str) -> Query | None:
    """Build a query that every matching text satisfies. Return None if there is none or the syntax is Java-specific."""
    if AMBIGUOUS_SYNTAX.search(pattern):
        return None
    try:
        with warnings.catch_warnings(action="error"):
            return _sequence_query(syntax.parse(pattern))
    except (re.error, FutureWarning):
        return None


def _and_query(parts: Iterable[Query | str | None]) -> Query | None:
    operands = tuple(dict.fromkeys(part for part in parts if part))
    return Query(needs_all=True, parts=operands) if operands else None


def _or_query(parts: Iterable[Query | None]) -> Query | None:
    operands = tuple(dict.fromkeys(parts))
    return Query(needs_all=False, parts=operands) if all(operands) else None


def _literals_query(literals: set[str]) -> Query | None:
    return _or_query(
        _and_query(literal[i : i + 3] for i in range(len(literal) - 2))
        for literal in sorted(literals)
    )


def _sequence_query(sequence: Iterable[tuple]) -> Query | None:
    """Expand adjacent items into literal sets, splitting at ``MAX_EXPANSIONS``, and AND the resulting queries."""
    conditions, literals = [], {""}
    for opcode, value in sequence:
        item_literals = _expand_item(opcode, value)
        combined = _concat_expansions(literals, item_literals)
        if combined is None:
            conditions += [
                _literals_query(literals),
                None if item_literals else _item_query(opcode, value),
            ]
        literals = combined or item_literals or {""}
    return _and_query([*conditions, _literals_query(literals)])


def _item_query(opcode: object, value: tuple) -> Query | None:
    if opcode is syntax.SUBPATTERN:
        return _sequence_query(value[-1])
    if opcode is syntax.BRANCH:
        return _or_query(map(_sequence_query, value[-1]))
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        return _sequence_query(list(value[-1]) * min(value[0], 3))
    return None


def _concat_expansions(
    heads: set[str] | None, tails: set[str] | None
) -> set[str] | None:
    if heads is None or tails is None or len(heads) * len(tails) > MAX_EXPANSIONS:
        return None
    return {head + tail for head in heads for tail in tails}


def _union_expansions(alternatives: list[set[str] | None]) -> set[str] | None:
    literals = set().union(*alternatives) if all(alternatives) else set()
    return literals if 0 < len(literals) <= MAX_EXPANSIONS else None


def _expand_sequence(sequence: Iterable[tuple]) -> set[str] | None:
    return reduce(_concat_expansions, (_expand_item(*item) for item in sequence), {""})


def _expand_item(opcode: object, value: tuple | int) -> set[str] | None:
    """Return all strings the item can match, lower-cased, or None if they are too numerous, unknown or non-ASCII."""
    if opcode is syntax.LITERAL:
        return {chr(value).lower()} if value < 128 else None
    if opcode is syntax.RANGE:
        return (
            {chr(code_point).lower() for code_point in range(value[0], value[1] + 1)}
            if value[1] < 128
            else None
        )
    if opcode is syntax.IN:
        return _union_expansions([_expand_item(*member) for member in value])
    if opcode is syntax.SUBPATTERN:
        return _expand_sequence(value[-1])
    if opcode is syntax.BRANCH:
        return _union_expansions([_expand_sequence(branch) for branch in value[-1]])
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT) and value[1] <= 3:
        return _union_expansions(
            [
                _expand_sequence(list(value[-1]) * count)
                for count in range(value[0], value[1] + 1)
            ]
        )
    return {""} if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT) else None
