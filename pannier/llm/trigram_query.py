"""Build a trigram prefilter query from a regex (Cox, "Regular Expression Matching with a Trigram
Index", 2012).

The query allows false positives but no false negatives: any text the regex matches satisfies it.
The analysis uses lowercase ASCII, and unsupported constructs add no constraints.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from re import _parser as syntax

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, lit

#: Maximum number of alternative strings to enumerate. A part with more is treated as unknown text.
MAX_ALTERNATIVES = 12

#: Syntax that Java and Python both accept but interpret differently: nested or intersected classes,
#: the vertical whitespace class, octal escapes, and the Unicode case and comments flags.
DIALECT_DIFFERENCES = re.compile(
    r"\[\^?\]?(?:\\.|[^\]\\])*(?:\[|&&)|\\[v0]|\(\?[a-z]*[ux]"
)


@dataclass(frozen=True)
class TrigramQuery:
    """A boolean query over trigrams and subqueries: AND if ``needs_all``, otherwise OR."""

    needs_all: bool
    terms: frozenset[str | TrigramQuery]

    @property
    def trigrams(self) -> set[str]:
        """All trigrams referenced by the query and its subqueries."""
        return set().union(
            *({t} if isinstance(t, str) else t.trigrams for t in self.terms)
        )

    def holds(self, trigrams_col: Column) -> Column:
        """Return a predicate testing whether an array of binary trigrams satisfies the query."""
        predicates = [
            (
                array_contains(trigrams_col, t.encode())
                if isinstance(t, str)
                else t.holds(trigrams_col)
            )
            for t in self.terms
        ]
        return reduce(and_ if self.needs_all else or_, predicates, lit(self.needs_all))


#: Matches every text. Used when a regex has no required trigrams.
MATCH_ALL = TrigramQuery(True, frozenset())


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query satisfied by the lowercase form of every text that a Java regex matches."""
    if DIALECT_DIFFERENCES.search(pattern):
        return MATCH_ALL
    try:
        return _as_query(_analyze_sequence(syntax.parse(pattern)))
    except re.error:
        return MATCH_ALL


def _all_of(terms: Iterable[str | TrigramQuery]) -> TrigramQuery:
    flattened = (
        t.terms if isinstance(t, TrigramQuery) and t.needs_all else {t} for t in terms
    )
    return TrigramQuery(True, frozenset().union(*flattened))


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    distinct = frozenset(queries)
    if MATCH_ALL in distinct:
        return MATCH_ALL
    return next(iter(distinct)) if len(distinct) == 1 else TrigramQuery(False, distinct)


def _as_query(known: set[str] | TrigramQuery) -> TrigramQuery:
    """Convert an exact set of matching strings to a query, or return an existing query as is."""
    if isinstance(known, TrigramQuery):
        return known
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in known
    )


def _analyze_sequence(nodes: Iterable[tuple]) -> set[str] | TrigramQuery:
    """Expand consecutive nodes into exact strings where possible, and AND the resulting runs."""
    clauses, exact_strings = [], {""}
    for known in (part for node in nodes for part in _parts(*node)):
        if isinstance(known, TrigramQuery):
            clauses += [_as_query(exact_strings), known]
            exact_strings = {""}
        elif len(exact_strings) * len(known) > MAX_ALTERNATIVES:
            clauses.append(_as_query(exact_strings))
            exact_strings = known
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in known
            }
    return _all_of([*clauses, _as_query(exact_strings)]) if clauses else exact_strings


def _parts(opcode: int, operand) -> list[set[str] | TrigramQuery]:
    """Convert one parsed regex node to a sequence of exact string sets and queries."""
    match opcode:
        case syntax.LITERAL:
            return [_analyze_char_class([(opcode, operand)])]
        case syntax.IN:
            return [_analyze_char_class(operand)]
        case syntax.SUBPATTERN:
            return [part for node in operand[-1] for part in _parts(*node)]
        case syntax.BRANCH:
            return [
                _analyze_alternation(
                    [_analyze_sequence(branch) for branch in operand[1]]
                )
            ]
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = operand
            if (min_repeats, max_repeats) == (0, 1):
                return [_analyze_alternation([{""}, _analyze_sequence(body)])]
            # Three repetitions are enough, since further ones add no new trigrams.
            required = [_analyze_sequence(body)] * min(min_repeats, 3)
            return (
                required
                if max_repeats == len(required)
                else [*required, MATCH_ALL, *required]
            )
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return []
    return [MATCH_ALL]


def _analyze_alternation(
    branches: list[set[str] | TrigramQuery],
) -> set[str] | TrigramQuery:
    if all(isinstance(branch, set) for branch in branches):
        return set().union(*branches)
    return _any_of(map(_as_query, branches))


def _analyze_char_class(members: list[tuple]) -> set[str] | TrigramQuery:
    chars = set()
    for opcode, operand in members:
        if opcode not in (syntax.LITERAL, syntax.RANGE):
            return MATCH_ALL
        low, high = operand if opcode == syntax.RANGE else (operand, operand)
        if not chr(high).isascii():
            return MATCH_ALL
        chars.update(chr(code_point).lower() for code_point in range(low, high + 1))
    return chars if len(chars) <= MAX_ALTERNATIVES else MATCH_ALL
