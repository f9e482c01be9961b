"""Compile regexes into one minimal deterministic finite automaton (DFA) and run it over bytes."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from re import _compiler, _parser

import numpy as np

MAX_STATES = 20_000
# This byte never occurs in valid UTF-8 and no pattern matches it, so it can delimit texts.
SEPARATOR = b"\xff"
LANE_BYTES = 256


@dataclass(frozen=True)
class Automaton:
    """A table-driven DFA. State 0 is the start state.

    Attributes:
        classes: Each byte's equivalence class. Bytes in a class have identical transitions.
        moves: The transition table, indexed by state and byte class.
        accepts: For each state, a bitmask of the patterns it accepts.
    """

    classes: np.ndarray
    moves: np.ndarray
    accepts: np.ndarray

    def scan(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the inclusive end offsets of all matches and the pattern bitmask at each offset.

        The input is split into lanes that are scanned in lockstep, each speculatively from the
        start state. If the previous lane ends in a different state, a lane is rescanned from that
        state until both scans converge, usually within a few bytes. The result is identical to a
        sequential scan.
        """
        lanes = -(-len(data) // LANE_BYTES)
        padded = data.ljust(lanes * LANE_BYTES, SEPARATOR).translate(
            self.classes.tobytes()
        )
        symbols = np.frombuffer(padded, np.uint8).reshape(lanes, LANE_BYTES).T.copy()
        stride = self.moves.shape[1]
        transitions = (self.moves * stride).ravel()

        states = np.empty(symbols.shape, np.int32)
        current = entry_states = np.zeros(lanes, np.int32)
        for step in range(LANE_BYTES):
            current = states[step] = transitions.take(current + symbols[step])
        while (
            stale_lanes := np.flatnonzero(states[-1, :-1] != entry_states[1:]) + 1
        ).size:
            current = entry_states[stale_lanes] = states[-1, stale_lanes - 1]
            for step in range(LANE_BYTES):
                current = transitions.take(current + symbols[step, stale_lanes])
                changed = current != states[step, stale_lanes]
                stale_lanes = stale_lanes[changed]
                current = current[changed]
                if not stale_lanes.size:
                    break
                states[step, stale_lanes] = current

        accepting = np.repeat(self.accepts != 0, stride).take(states)
        steps, lanes = np.divmod(np.flatnonzero(accepting), max(lanes, 1))
        offsets = np.sort(lanes * LANE_BYTES + steps)
        return (
            offsets,
            self.accepts[states[offsets % LANE_BYTES, offsets // LANE_BYTES] // stride],
        )


class _NFA:
    """An NFA built from ``re`` parse trees by Thompson's construction. The start state is 0."""

    def __init__(self, backwards: bool):
        self.backwards = backwards
        self.free: list[list[int]] = [[]]
        self.reads: dict[int, tuple[frozenset[int], int]] = {}

    def after(self, *states: int) -> int:
        """Add and return a state with an epsilon transition from each of ``states``."""
        self.free.append([])
        for state in states:
            self.free[state].append(len(self.free) - 1)
        return len(self.free) - 1

    def sequence(self, tree, state: int, flags: int) -> int:
        for opcode, operand in list(tree)[:: -1 if self.backwards else 1]:
            state = self._item(opcode, operand, state, flags)
        return state

    def _item(self, opcode, operand, state: int, flags: int) -> int:
        match opcode.name:
            case "LITERAL" | "NOT_LITERAL" | "IN" | "ANY":
                atom = _parser.SubPattern(_parser.State(), [(opcode, operand)])
                matching_bytes = _compiler.compile(atom, flags).findall(
                    bytes(range(SEPARATOR[0]))
                )
                source, target = self.after(state), self.after()
                self.reads[source] = frozenset(b"".join(matching_bytes)), target
                return target
            case "SUBPATTERN":
                _, added_flags, removed_flags, tree = operand
                return self.sequence(
                    tree, state, (flags | added_flags) & ~removed_flags
                )
            case "BRANCH":
                return self.after(
                    *(self.sequence(tree, state, flags) for tree in operand[1])
                )
            case "MAX_REPEAT" | "MIN_REPEAT":
                min_repeats, max_repeats, tree = operand
                for _ in range(min_repeats):
                    state = self.sequence(tree, state, flags)
                if max_repeats == _parser.MAXREPEAT:
                    loop_state = self.after(state)
                    self.free[self.sequence(tree, loop_state, flags)].append(loop_state)
                    return self.after(loop_state)
                end_states = [state]
                for _ in range(max_repeats - min_repeats):
                    end_states.append(self.sequence(tree, end_states[-1], flags))
                return self.after(*end_states)
        raise ValueError(f"an automaton can't express {opcode.name}")

    def closure(self, states: set[int]) -> frozenset[int]:
        visited, stack = set(states), list(states)
        while stack:
            unvisited = set(self.free[stack.pop()]) - visited
            visited |= unvisited
            stack += unvisited
        return frozenset(visited)


def compile_automaton(patterns: Sequence[str], backwards: bool = False) -> Automaton:
    """Compile up to 64 patterns into a minimal DFA that accepts at the end of every match.

    With ``backwards``, the DFA scans reversed input and accepts at the start of every match.
    Patterns match UTF-8 bytes. Raises ``ValueError`` for anchors, lookarounds, backreferences,
    patterns that match the empty string, and pattern sets needing more than ``MAX_STATES`` states.
    """
    if len(patterns) > 64:
        raise ValueError("one automaton holds at most 64 patterns")
    nfa = _NFA(backwards)
    trees = [_parser.parse(pattern.encode(), re.ASCII) for pattern in patterns]
    final_states = [
        nfa.after(nfa.sequence(tree, 0, tree.state.flags)) for tree in trees
    ]
    subsets = [nfa.closure({0})]
    if subsets[0].intersection(final_states):
        raise ValueError("a pattern matches the empty text")

    signatures = [
        [byte in byte_set for byte_set, _ in nfa.reads.values()] for byte in range(256)
    ]
    _, class_bytes, classes = np.unique(
        signatures, axis=0, return_index=True, return_inverse=True
    )
    state_ids = {subsets[0]: 0}
    state_by_targets = {}
    transitions = []
    for subset in subsets:
        edges = [nfa.reads[state] for state in subset if state in nfa.reads]
        for byte in class_bytes.tolist():
            targets = frozenset(
                target for byte_set, target in edges if byte in byte_set
            )
            if targets not in state_by_targets:
                next_subset = nfa.closure({0, *targets})
                if next_subset not in state_ids:
                    state_ids[next_subset] = len(subsets)
                    subsets.append(next_subset)
                state_by_targets[targets] = state_ids[next_subset]
            transitions.append(state_by_targets[targets])
        if len(subsets) > MAX_STATES:
            raise ValueError(f"these patterns need more than {MAX_STATES} states")

    accepts = [
        sum(1 << i for i, final in enumerate(final_states) if final in s)
        for s in subsets
    ]
    transitions = np.array(transitions, np.int32).reshape(len(subsets), -1)
    return _minimize_dfa(
        Automaton(classes.astype(np.uint8), transitions, np.array(accepts, np.uint64))
    )


def _minimize_dfa(dfa: Automaton) -> Automaton:
    """Merge equivalent DFA states using Moore's partition refinement algorithm."""
    signatures, num_groups = dfa.accepts[:, None], 0
    while True:
        _, first_states, groups = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        if len(first_states) == num_groups:
            break
        signatures = np.column_stack([groups, groups[dfa.moves]])
        num_groups = len(first_states)
    representatives = np.sort(first_states)
    new_ids = np.searchsorted(representatives, first_states)[groups].astype(np.int32)
    return Automaton(
        dfa.classes, new_ids[dfa.moves[representatives]], dfa.accepts[representatives]
    )
