"""Weighted finite-state transducers that emit one output symbol per input symbol.

Weights are multiplied along a path and summed across paths.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

START = "start"
OTHERWISE = ()

State = tuple[str, ...]


class Rule(NamedTuple):
    """A transition from `state` to `target` on any symbol in `reads`.

    `OTHERWISE` matches every symbol that has no explicit rule in that state.
    """

    state: str
    reads: Collection[int]
    target: str
    weight: float = 1.0
    writes: int | None = None


class Arc(NamedTuple):
    writes: int
    target: State
    weight: float


@dataclass(frozen=True)
class Transducer:
    start: State
    arcs: Mapping[tuple[State, int], Sequence[Arc]]
    finals: Mapping[State, float]

    @classmethod
    def from_rules(
        cls,
        alphabet: Collection[int],
        rules: Sequence[Rule],
        finals: Mapping[str, float],
    ) -> Transducer:
        """Build a transducer from transition rules.

        A rule emits its input symbol unless `writes` is set. States missing from `finals` have a final weight of 1.
        """
        explicit_inputs = {
            (rule.state, symbol) for rule in rules for symbol in rule.reads
        }
        arcs = defaultdict(list)
        for state, inputs, target, weight, output in rules:
            for symbol in inputs or [
                symbol for symbol in alphabet if (state, symbol) not in explicit_inputs
            ]:
                arcs[(state,), symbol].append(
                    Arc(symbol if output is None else output, (target,), weight)
                )
        return cls(
            (START,),
            dict(arcs),
            {(rule.state,): finals.get(rule.state, 1.0) for rule in rules},
        )

    def compose(self, other: Transducer) -> Transducer:
        """Return the composition that feeds this transducer's output to `other`, keeping only reachable state pairs."""
        alphabet = sorted({symbol for _, symbol in self.arcs})
        arcs, finals = defaultdict(list), {}
        pending = [(self.start, other.start)]
        while pending:
            left, right = pending.pop()
            if left + right in finals:
                continue
            finals[left + right] = self.finals[left] * other.finals[right]
            for symbol in alphabet:
                for left_arc in self.arcs.get((left, symbol), ()):
                    for right_arc in other.arcs.get((right, left_arc.writes), ()):
                        arc = Arc(
                            right_arc.writes,
                            left_arc.target + right_arc.target,
                            left_arc.weight * right_arc.weight,
                        )
                        arcs[left + right, symbol].append(arc)
                        pending.append((left_arc.target, right_arc.target))
        return Transducer(self.start + other.start, dict(arcs), finals)

    def weigh(
        self, symbols: Iterable[int], strengths: Iterable[float]
    ) -> dict[State, float]:
        """Return the total path weight for each accepting state, using the forward algorithm.

        When a path rewrites a symbol, its weight is also multiplied by that symbol's strength.
        """
        state_weights = {self.start: 1.0}
        for symbol, strength in zip(symbols, strengths):
            next_weights = defaultdict(float)
            for state, state_weight in state_weights.items():
                for output, target, arc_weight in self.arcs.get((state, symbol), ()):
                    next_weights[target] += (
                        state_weight
                        * arc_weight
                        * (1.0 if output == symbol else strength)
                    )
            state_weights = next_weights
        return {
            state: total
            for state, weight in state_weights.items()
            if (total := weight * self.finals[state])
        }
