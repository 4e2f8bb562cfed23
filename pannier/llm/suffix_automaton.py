"""A generalised suffix automaton over token sequences (Blumer et al., 1985 and 1987)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """Recognises every substring of a set of token sequences, with at most two states per token.

    A state represents substrings with the same end positions: the one of ``longest[state]`` tokens
    and its suffixes, down to but excluding the longest substring of its suffix link,
    ``link[state]``.
    """

    def __init__(self, sequences: Iterable[Sequence[int]]) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.longest = [-1], [0]
        for sequence in sequences:
            state = ROOT
            for token in sequence:
                state = self._extend(state, token)

    def matches(
        self, tokens: Iterable[int], min_lengths: Sequence[float]
    ) -> Iterator[tuple[int, int, int]]:
        """Find the longest matching substring ending at each token, in linear time overall.

        Yields ``(stop, state, length)`` for each match of at least ``min_lengths[state]`` tokens.
        """
        transitions = self.moves
        suffix_links = self.link
        max_lengths = self.longest
        state = length = 0
        for stop, token in enumerate(tokens, 1):
            while state and token not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            if state := transitions[state].get(token, ROOT):
                length += 1
                if length >= min_lengths[state]:
                    yield stop, state, length

    def _extend(self, last_state: int, token: int) -> int:
        """Extend the automaton from ``last_state`` by ``token`` and return the resulting state."""
        if token in self.moves[last_state]:
            return self._exact_state(last_state, token)
        new_state = self._add_state(self.longest[last_state] + 1, {}, ROOT)
        state = last_state
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_state(state, token)
        return new_state

    def _exact_state(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of ``state`` followed by ``token``.

        Clones the transition's target if it also represents longer substrings.
        """
        target = self.moves[state][token]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add_state(
            self.longest[state] + 1, {**self.moves[target]}, self.link[target]
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.link[state]
        return clone

    def _add_state(
        self, max_length: int, transitions: dict[int, int], suffix_link: int
    ) -> int:
        self.longest.append(max_length)
        self.moves.append(transitions)
        self.link.append(suffix_link)
        return len(self.link) - 1
