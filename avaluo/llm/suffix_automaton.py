"""A generalised suffix automaton over token sequences (Blumer et al., 1985 and 1987)."""

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Recognises every substring (contiguous run of tokens) of the input sequences.

    Each state represents the substrings that share a set of end positions. ``longest[state]`` is
    their maximum length in tokens, and ``link[state]`` is the suffix link to the state of the next
    shorter suffixes. State 0 represents the empty sequence.
    """

    def __init__(self, sequences: Iterable[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.longest = [0]
        for tokens in sequences:
            state = 0
            for token in tokens:
                state = self._extend(state, token)

    def _add(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1

    def _extend(self, state: int, token: int) -> int:
        if token in self.moves[state]:
            return self._exact_successor(state, token)
        new_state = self._add({}, 0, self.longest[state] + 1)
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_successor(state, token)
        return new_state

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the successor on ``token`` of length ``longest[state] + 1``, cloning if needed."""
        target = self.moves[state][token]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add(
            dict(self.moves[target]), self.link[target], self.longest[state] + 1
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.link[state]
        return clone

    def stream(
        self, tokens: Iterable[int], max_length: int | None = None
    ) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each token.

        If ``max_length`` is set, matches are truncated from the left to at most that many tokens.
        """
        transitions = self.moves
        suffix_links = self.link
        state_lengths = self.longest
        state = length = 0
        for token in tokens:
            while state and token not in transitions[state]:
                state = suffix_links[state]
                length = state_lengths[state]
            if token in transitions[state]:
                state = transitions[state][token]
                length = length + 1
            if max_length and length > max_length:
                length = max_length
                if state_lengths[suffix_links[state]] >= max_length:
                    state = suffix_links[state]
            yield state, length
