"""Deterministic weighted finite-state transducers whose weights multiply along a path."""

from collections.abc import Callable, Hashable, Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple


class Arc(NamedTuple):
    """A transition on one input symbol: the next state, output symbol and weight."""

    state: Hashable
    output: int
    weight: float = 1.0


@dataclass(frozen=True)
class Transducer:
    """A transition table, ``arcs[state][symbol]``, with start state 0. Every state is final."""

    arcs: list[Mapping[int, Arc]]

    @classmethod
    def from_rule(
        cls,
        start: Hashable,
        symbols: Iterable[int],
        rule: Callable[[Hashable, int], Arc],
    ) -> "Transducer":
        """Build a transducer by evaluating ``rule`` for every state reachable from ``start``."""
        states, state_ids, arcs = [start], {start: 0}, []
        for state in states:
            outgoing = {symbol: rule(state, symbol) for symbol in symbols}
            for arc in outgoing.values():
                if arc.state not in state_ids:
                    state_ids[arc.state] = len(states)
                    states.append(arc.state)
            arcs.append(
                {
                    s: arc._replace(state=state_ids[arc.state])
                    for s, arc in outgoing.items()
                }
            )
        return cls(arcs)

    def compose(self, other: "Transducer") -> "Transducer":
        """Return the composition that applies ``other`` to this transducer's output in one step."""

        def compose_arcs(states: tuple[int, int], symbol: int) -> Arc:
            first = self.arcs[states[0]][symbol]
            second = other.arcs[states[1]][first.output]
            return Arc(
                (first.state, second.state), second.output, first.weight * second.weight
            )

        return Transducer.from_rule((0, 0), self.arcs[0].keys(), compose_arcs)
