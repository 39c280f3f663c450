"""A generalised suffix automaton, which accepts every substring of several token sequences."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

_ROOT = 0


class SuffixAutomaton:
    """An automaton in which each state represents the substrings with the same end positions.

    `longest[state]` is the length of its longest substring. `link[state]` is its suffix link: the
    state of the longest suffix with more end positions. `ends[state]` lists the end positions as
    `(sequence_index, end)`.
    """

    def __init__(self, sequences: Iterable[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.longest = [-1], [0]
        prefixes = []
        for sequence_index, tokens in enumerate(sequences):
            state = _ROOT
            for end, token in enumerate(tokens, 1):
                state = self._extend(state, token)
                prefixes.append((state, (sequence_index, end)))
        self.ends: list[list[tuple[int, int]]] = [[] for _ in self.moves]
        for state, end_position in prefixes:
            while state != _ROOT:
                self.ends[state].append(end_position)
                state = self.link[state]

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each token."""
        state = length = 0
        for token in tokens:
            while state != _ROOT and token not in self.moves[state]:
                state = self.link[state]
                length = self.longest[state]
            if token in self.moves[state]:
                state = self.moves[state][token]
                length = length + 1
            yield state, length

    def matches(
        self, state: int, length: int, at_least: int
    ) -> dict[tuple[int, int], int]:
        """Map each end position of a match or its suffixes to the longest match length there."""
        match_lengths = {}
        while length >= at_least:
            for end_position in self.ends[state]:
                match_lengths.setdefault(end_position, length)
            state = self.link[state]
            length = self.longest[state]
        return match_lengths

    def _add(
        self, max_length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self.longest.append(max_length)
        self.link.append(suffix_link)
        self.moves.append(transitions)
        return len(self.moves) - 1

    def _extend(self, state: int, token: int) -> int:
        if token in self.moves[state]:
            return self._split(state, token)
        new_state = self._add(self.longest[state] + 1, _ROOT, {})
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._split(state, token)
        return new_state

    def _split(self, state: int, token: int) -> int:
        """Get or create the state whose longest substring is that of `state` plus `token`."""
        target = self.moves[state][token]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add(
            self.longest[state] + 1, self.link[target], dict(self.moves[target])
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.link[state]
        return clone
