"""Deterministic weighted finite-state transducers that emit one output symbol per input symbol.

A weight is a set of named factors, stored as bit flags. Factors are only assigned numeric values at scoring
time, so the same transducer can be used to fit those values.
"""

from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

Rule = Callable[[Hashable, int], tuple[Hashable, int, int]]


class Arc(NamedTuple):
    target: int
    output: int
    factors: int


@dataclass(frozen=True)
class Transducer:
    """A transducer with the transition table `arcs[state][symbol]` and initial state 0."""

    arcs: Sequence[Sequence[Arc]]

    @classmethod
    def from_rule(
        cls, symbol_count: int, initial_state: Hashable, rule: Rule
    ) -> "Transducer":
        """Build a transducer from the reachable states of a rule mapping (state, symbol) to (state, output, factors)."""
        states = [initial_state]
        state_ids = {initial_state: 0}
        arcs = []
        for state in states:
            arcs.append([])
            for symbol in range(symbol_count):
                target, output, factors = rule(state, symbol)
                if target not in state_ids:
                    state_ids[target] = len(states)
                    states.append(target)
                arcs[-1].append(Arc(state_ids[target], int(output), int(factors)))
        return cls(arcs)

    def compose(self, other: "Transducer") -> "Transducer":
        """Return a transducer equivalent to feeding this transducer's output into `other`."""

        def transition(
            states: tuple[int, int], symbol: int
        ) -> tuple[Hashable, int, int]:
            first = self.arcs[states[0]][symbol]
            second = other.arcs[states[1]][first.output]
            return (
                (first.target, second.target),
                second.output,
                first.factors | second.factors,
            )

        return Transducer.from_rule(len(self.arcs[0]), (0, 0), transition)

    def path(self, symbols: Sequence[int]) -> list[Arc]:
        """Return the arc traversed for each input symbol."""
        arcs, state, traversed = self.arcs, 0, []
        for symbol in symbols:
            arc = arcs[state][symbol]
            state = arc.target
            traversed.append(arc)
        return traversed
