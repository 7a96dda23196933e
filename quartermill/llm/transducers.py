"""Composable deterministic weighted finite-state transducers with one output per input symbol.

An arc's weight is a tuple of named *cues*. A path accumulates the cues of its arcs, and their
values are summed only at scoring time, so the same transducer can be used for fitting and scoring.
"""

from collections.abc import Callable, Hashable, Sequence
from typing import Any, NamedTuple

Cues = tuple[str, ...]


class Arc(NamedTuple):
    """A transition's next state, output symbol, and cues."""

    state: Hashable
    output: Any
    cues: Cues = ()


class Transducer(NamedTuple):
    """A start state and a `(state, symbol)` transition function. The state set must be finite."""

    start: Hashable
    step: Callable[[Any, Any], Arc]


def compose(*transducers: Transducer) -> Transducer:
    """Compose transducers so that each one consumes the output of the previous one."""

    def step(states: tuple, symbol: Any) -> Arc:
        next_states, cues = [], ()
        for transducer, state in zip(transducers, states):
            state, symbol, arc_cues = transducer.step(state, symbol)
            next_states.append(state)
            cues += arc_cues
        return Arc(tuple(next_states), symbol, cues)

    return Transducer(tuple(transducer.start for transducer in transducers), step)


def build_transition_table(
    transducer: Transducer, alphabet: Sequence
) -> list[list[tuple[int, Cues]]]:
    """Build `table[state][symbol] = (next_state, cues)`, numbering reachable states from 0."""
    states = [transducer.start]
    state_ids = {transducer.start: 0}
    table = []
    for state in states:
        arcs = [transducer.step(state, symbol) for symbol in alphabet]
        for arc in arcs:
            if arc.state not in state_ids:
                state_ids[arc.state] = len(states)
                states.append(arc.state)
        table.append([(state_ids[arc.state], arc.cues) for arc in arcs])
    return table


def collect_arc_cues(
    table: list[list[tuple[int, Cues]]], symbols: Sequence[int]
) -> list[Cues]:
    """Run a transition table over symbol ids and return the non-empty cue tuples along the path."""
    state, path_cues = 0, []
    for symbol in symbols:
        state, cues = table[state][symbol]
        if cues:
            path_cues.append(cues)
    return path_cues
