"""An Aho-Corasick automaton whose state identifies the tokens ending at the current input position."""

from collections.abc import Mapping

import numpy as np


class TokenAutomaton:
    """Matches tokens byte by byte from initial state 0. ``tokens`` must include all 256 single bytes.

    ``longest`` maps each state to the longest token ending there. ``shorter`` maps each token to
    its longest proper suffix that is also a token.
    """

    def __init__(self, tokens: Mapping[bytes, int]) -> None:
        prefixes = sorted(
            {token[:n] for token in tokens for n in range(len(token) + 1)}, key=len
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        self.edges, self.fallbacks = {}, [0]
        longest = [-1]
        self.shorter = np.full(max(tokens.values()) + 1, -1)
        for prefix in prefixes[1:]:
            parent, byte = states[prefix[:-1]], prefix[-1]
            failure_link = self.step(self.fallbacks[parent], byte) if parent else 0
            self.edges[parent << 8 | byte] = states[prefix]
            self.fallbacks.append(failure_link)
            longest.append(tokens.get(prefix, longest[failure_link]))
            if prefix in tokens:
                self.shorter[tokens[prefix]] = longest[failure_link]
        self.longest = np.array(longest)

    def step(self, state: int, byte: int) -> int:
        """Return the state after consuming ``byte``, following failure links as needed."""
        while (next_state := self.edges.get(state << 8 | byte)) is None:
            state = self.fallbacks[state]
        return next_state
