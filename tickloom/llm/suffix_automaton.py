"""A generalised suffix automaton (Blumer et al., 1987) over sequences of word ids."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Accepts every substring of the input sequences, using at most two states per input symbol.

    State 0 is the initial state. Each state represents the substrings that share the same end
    positions, whose lengths range from ``length[link[state]] + 1`` to ``length[state]``.
    """

    def __init__(self, sequences: Iterable[Sequence[int]]) -> None:
        self.length, self.link = [0], [-1]
        self._moves: list[dict[int, int]] = [{}]
        for sequence in sequences:
            state = 0
            for symbol in sequence:
                state = self._extend(state, symbol)

    def state_of(self, substring: Iterable[int]) -> int:
        """Return the state for a substring, which must occur in one of the input sequences."""
        state = 0
        for symbol in substring:
            state = self._moves[state][symbol]
        return state

    def longest_matches(self, symbols: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching substring ending at each symbol."""
        transitions = self._moves
        link = self.link
        length = self.length
        state = match_length = 0
        for symbol in symbols:
            while state and symbol not in transitions[state]:
                state = link[state]
                match_length = length[state]
            if symbol in transitions[state]:
                state = transitions[state][symbol]
                match_length = match_length + 1
            yield state, match_length

    def _add_state(self, length: int, link: int, transitions: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self._moves.append(transitions)
        return len(self._moves) - 1

    def _extend(self, state: int, symbol: int) -> int:
        if symbol in self._moves[state]:
            return self._exact_successor(state, symbol)
        new_state = self._add_state(self.length[state] + 1, 0, {})
        while state >= 0 and symbol not in self._moves[state]:
            self._moves[state][symbol] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_successor(state, symbol)
        return new_state

    def _exact_successor(self, state: int, symbol: int) -> int:
        """Return the successor of length ``length[state] + 1``, cloning the target if needed."""
        target = self._moves[state][symbol]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._add_state(
            self.length[state] + 1, self.link[target], dict(self._moves[target])
        )
        self.link[target] = clone
        while state >= 0 and self._moves[state].get(symbol) == target:
            self._moves[state][symbol] = clone
            state = self.link[state]
        return clone
