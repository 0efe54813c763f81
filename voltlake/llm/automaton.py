"""Byte-level deterministic finite automata (DFAs) for multi-pattern regex matching.

Patterns are parsed with Python's regex parser and combined into one NFA (Thompson 1968), which is
converted to a DFA by subset construction and minimized by partition refinement (Moore 1956).
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count
from re import _compiler, _parser

import numpy as np

# This byte never occurs in valid UTF-8 and matches no pattern, so it can safely delimit texts.
SEPARATOR = 0xFF
MAX_PATTERNS = 63
MAX_STATES = 50_000
CHUNK_BYTES = 1024**2


@dataclass(frozen=True)
class Automaton:
    """A table-driven DFA. Bytes that are equivalent under every pattern share a symbol."""

    symbols: np.ndarray  # Indexed by byte
    transitions: np.ndarray  # Indexed by state and symbol
    accepted: (
        np.ndarray
    )  # Bitmask per state; bit n is set if the state accepts pattern n
    start: int

    def scan(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of each byte that ends a match, and its matched-pattern bitmask."""
        num_symbols = self.transitions.shape[1]
        # Represent states as row offsets into the flat table to save a multiplication per step.
        table = self.transitions.ravel() * num_symbols
        accept_masks = np.repeat(self.accepted, num_symbols)
        positions = []
        match_masks = []
        state = self.start * num_symbols
        for offset in range(0, len(data), CHUNK_BYTES):
            symbols = self.symbols[data[offset : offset + CHUNK_BYTES]]
            states = _run_speculative_dfa(
                table, symbols, state, self.start * num_symbols
            )
            match_indices = np.flatnonzero((accept_masks > 0)[states])
            positions.append(offset + match_indices)
            match_masks.append(accept_masks[states[match_indices]])
            state = states[-1]
        return np.concatenate(positions), np.concatenate(match_masks)


def _run_speculative_dfa(
    table: np.ndarray, symbols: np.ndarray, initial_state: int, guessed_state: int
) -> np.ndarray:
    """Return the DFA state after each symbol, using speculative execution.

    The input is split into lanes that advance in lockstep from a guessed state. Each lane is then
    replayed from its actual initial state until the two runs converge, usually immediately.
    """
    num_steps = math.isqrt(len(symbols)) + 1
    num_lanes = -(-len(symbols) // num_steps)
    lane_symbols = (
        np.pad(symbols, (0, num_lanes * num_steps - len(symbols)))
        .reshape(num_lanes, num_steps)
        .T.copy()
    )
    state_trace = np.empty((num_steps, num_lanes), np.int32)
    states = np.full(num_lanes, guessed_state)
    states[0] = initial_state
    for step in range(num_steps):
        state_trace[step] = states = table[states + lane_symbols[step]]
    for lane in range(1, num_lanes):
        state = state_trace[-1, lane - 1]
        for step in range(num_steps if state != guessed_state else 0):
            state = table[state + lane_symbols[step, lane]]
            if state == state_trace[step, lane]:
                break
            state_trace[step, lane] = state
    return state_trace.T.ravel()[: len(symbols)]


def compile_patterns(
    patterns: Sequence[str], backwards: bool = False, anywhere: bool = False
) -> Automaton:
    """Compile the patterns into one minimal DFA, following `re` semantics for byte strings.

    ``backwards`` matches reversed input, and ``anywhere`` lets a match start at any byte.
    Raises ValueError for anchors, lookarounds, backreferences and lazy quantifiers.
    """
    if len(patterns) > MAX_PATTERNS:
        raise ValueError(f"An automaton takes at most {MAX_PATTERNS} patterns")
    nfa = _NFA(backwards)
    start = nfa.new_state()
    trees = [_parser.parse(pattern.encode()) for pattern in patterns]
    accept_states = [nfa.add(tree, tree.state.flags, start) for tree in trees]
    if anywhere:
        nfa.reads[start].append((np.ones(256, bool), start))

    byte_sets = [allowed for edges in nfa.reads.values() for allowed, _ in edges]
    signatures = np.column_stack([np.arange(256) == SEPARATOR, *byte_sets])
    _, representative_bytes, symbols = np.unique(
        signatures, axis=0, return_index=True, return_inverse=True
    )

    # Encode each subset of NFA states as a bitmask, so that set union is a bitwise OR.
    moves = {state: nfa.moves(state, representative_bytes) for state in list(nfa.reads)}
    subsets = [nfa.closure([start])]
    subset_ids, transitions = {subsets[0]: 0}, []
    for subset in subsets:
        active_moves = (
            targets for state, targets in moves.items() if subset >> state & 1
        )
        targets = reduce(
            np.bitwise_or, active_moves, np.zeros(len(representative_bytes), object)
        )
        for target in targets:
            if subset_ids.setdefault(target, len(subsets)) == len(subsets):
                subsets.append(target)
        transitions.append([subset_ids[target] for target in targets])
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"Over {MAX_STATES} states are needed; use fewer counted repeats"
            )
    accept_masks = [
        sum((subset >> state & 1) << n for n, state in enumerate(accept_states))
        for subset in subsets
    ]
    return _minimize_dfa(
        symbols.astype(np.uint8), np.array(transitions), np.array(accept_masks)
    )


def _minimize_dfa(
    symbols: np.ndarray, transitions: np.ndarray, accept_masks: np.ndarray
) -> Automaton:
    """Merge equivalent states by partition refinement. Input state 0 is the start state."""
    blocks, num_blocks = accept_masks, 0
    while True:
        signatures = np.column_stack([blocks, blocks[transitions]])
        _, representatives, blocks = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        if len(representatives) == num_blocks:
            return Automaton(
                symbols,
                blocks[transitions[representatives]],
                accept_masks[representatives],
                blocks[0],
            )
        num_blocks = len(representatives)


class _NFA:
    """An NFA with byte-set transitions (``reads``) and epsilon transitions (``skips``)."""

    def __init__(self, backwards: bool):
        self.backwards = backwards
        self.new_state = count().__next__
        self.reads: dict[int, list[tuple[np.ndarray, int]]] = defaultdict(list)
        self.skips: dict[int, list[int]] = defaultdict(list)

    def add(self, tree: _parser.SubPattern, flags: int, state: int) -> int:
        """Add a parsed pattern starting at ``state`` and return its end state."""
        for opcode, args in reversed(tree.data) if self.backwards else tree.data:
            if opcode in (
                _parser.LITERAL,
                _parser.NOT_LITERAL,
                _parser.IN,
                _parser.ANY,
            ):
                atom = _compiler.compile(
                    _parser.SubPattern(tree.state, [(opcode, args)]), flags
                )
                allowed = [bool(atom.match(bytes([byte]))) for byte in range(256)]
                allowed[SEPARATOR] = False
                source, state = state, self.new_state()
                self.reads[source].append((np.array(allowed), state))
            elif opcode == _parser.SUBPATTERN and not args[2]:
                state = self.add(args[3], flags | args[1], state)
            elif opcode == _parser.BRANCH:
                state = self._after(
                    [self.add(branch, flags, state) for branch in args[1]]
                )
            elif opcode == _parser.MAX_REPEAT:
                state = self._add_repeat(*args, flags, state)
            else:
                raise ValueError(f"An automaton cannot express {opcode}")
        return state

    def closure(self, states: Iterable[int]) -> int:
        """Return the epsilon closure of ``states`` as a bitmask."""
        visited, stack = set(), list(states)
        while stack:
            if (state := stack.pop()) not in visited:
                visited.add(state)
                stack += self.skips[state]
        return sum(1 << state for state in visited)

    def moves(self, state: int, input_bytes: Iterable[int]) -> np.ndarray:
        """Return a bitmask of the states reachable from ``state`` on each input byte."""
        edges = self.reads[state]
        targets = (
            [target for allowed, target in edges if allowed[byte]]
            for byte in input_bytes
        )
        return np.array([self.closure(states) for states in targets], object)

    def _add_repeat(
        self,
        min_count: int,
        max_count: int,
        tree: _parser.SubPattern,
        flags: int,
        state: int,
    ) -> int:
        for _ in range(min_count):
            state = self.add(tree, flags, state)
        if max_count == _parser.MAXREPEAT:
            loop_state = self._after([state])
            self.skips[self.add(tree, flags, loop_state)].append(loop_state)
            return self._after([loop_state])
        exit_states = [state]
        for _ in range(max_count - min_count):
            exit_states.append(self.add(tree, flags, exit_states[-1]))
        return self._after(exit_states)

    def _after(self, states: Iterable[int]) -> int:
        join_state = self.new_state()
        for state in states:
            self.skips[state].append(join_state)
        return join_state
