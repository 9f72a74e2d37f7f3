"""Aho-Corasick automaton over word IDs, stored in flat arrays so it can be broadcast."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from reqsift.llm.words import counts_to_bounds

# Symbols per lane. The input is split into lanes that are scanned together in vectorised steps.
_LANE_LENGTH = 64


class Automaton:
    """Multi-pattern matcher for ``symbols[start : start + length]``, using 16 bytes per state.

    Pattern symbols and lengths must be positive; 0 marks an out-of-vocabulary input symbol.
    State IDs are assigned breadth-first from the root (0), so each ID indexes that state's
    incoming edge in the sorted edge array. ``accepting`` holds each pattern's accepting state.
    """

    def __init__(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        self.accepting = np.zeros(len(starts), dtype=np.int32)
        levels = [np.array([-1])]
        for depth in range(lengths.max(initial=0)):
            is_active = lengths > depth
            edges = _edges(
                self.accepting[is_active], symbols[starts[is_active] + depth]
            )
            level, edge_indices = np.unique(edges, return_inverse=True)
            self.accepting[is_active] = sum(map(len, levels)) + edge_indices
            levels.append(level)
        self._edges = np.concatenate(levels)
        self._levels = counts_to_bounds([len(level) for level in levels])

        # A state's failure link points to its longest proper suffix in the trie, and its output
        # link to its longest accepting suffix, which may be the state itself.
        self._failures, self._outputs = np.zeros((2, len(self._edges)), dtype=np.int32)
        self._outputs[self.accepting] = self.accepting
        for start, stop in pairwise(self._levels[2:]):
            parents, edge_symbols = np.divmod(self._edges[start:stop], 1 << 32)
            failures = self._failures[start:stop] = self._step(
                self._failures[parents], edge_symbols
            )
            level_outputs = self._outputs[start:stop]
            np.maximum(level_outputs, self._outputs[failures], out=level_outputs)

    def search(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, exclusive end offset and accepting state of every match."""
        ends = np.arange(len(symbols)) + 1
        states = self._outputs[self._read(symbols)]
        matches = [np.empty((2, 0), dtype=np.int64)]
        while (is_match := states > 0).any():
            matches.append(np.stack([ends[is_match], states[is_match]]))
            ends = ends[is_match]
            states = self._outputs[self._failures[states[is_match]]]
        ends, states = np.concatenate(matches, axis=1)
        return ends - np.searchsorted(self._levels[1:], states, "right"), ends, states

    def _read(self, symbols: np.ndarray) -> np.ndarray:
        """Return the state after each symbol.

        Lanes overlap by the maximum pattern length so each one starts in the correct state.
        """
        overlap = len(self._levels) - 2
        lanes = sliding_window_view(
            np.pad(symbols, (overlap, _LANE_LENGTH)), overlap + _LANE_LENGTH
        )[::_LANE_LENGTH]
        state_history = [np.zeros(len(lanes), dtype=np.int32)]
        for step_symbols in lanes.T:
            state_history.append(self._step(state_history[-1], step_symbols))
        return np.column_stack(state_history[-_LANE_LENGTH:]).ravel()[: len(symbols)]

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        next_states = np.zeros(len(states), dtype=np.int32)
        pending = np.flatnonzero(symbols)
        states = states[pending]
        while len(pending):
            edge_keys = _edges(states, symbols[pending])
            children = np.searchsorted(self._edges, edge_keys)
            has_edge = self._edges.take(children, mode="clip") == edge_keys
            next_states[pending[has_edge]] = children[has_edge]
            needs_fallback = ~has_edge & (states > 0)
            pending = pending[needs_fallback]
            states = self._failures[states[needs_fallback]]
        return next_states


def _edges(states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    return states.astype(np.int64) << 32 | symbols
