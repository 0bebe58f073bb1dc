"""Fuzzy matching of words against a lexicon.

A word's Levenshtein automaton accepts all strings within a given edit distance of it. When intersected with the
lexicon's trie, its states are (trie node, edit count) pairs. The set of active states depends only on the input
read so far, so these sets form the states of one deterministic finite automaton (DFA) shared by all words.
The DFA is built lazily, and most words reach the dead state after three characters.
"""

from collections.abc import Sequence

import numpy as np

# (trie node, edit count, symbol needed to complete a pending transposition or 0 if there is none).
_Position = tuple[int, int, int]

SUFFIX_WILDCARD = "*"

_DEAD, _START, _UNKNOWN = 0, 1, -1


class FuzzyLexicon:
    """Matches each word to the term with the smallest edit distance, breaking ties by term order.

    An edit is an insertion, deletion, substitution or adjacent transposition. Terms shorter than ``min_fuzzy_length``
    must match exactly, to avoid false positives. A term that ends in ``*`` is a stem: the exact stem followed by
    any suffix matches at a cost of one edit.
    """

    def __init__(
        self, terms: Sequence[str], max_edits: int = 1, min_fuzzy_length: int = 5
    ) -> None:
        self._max_edits = max_edits
        self._allowed = [
            max_edits
            * (len(term) >= min_fuzzy_length or term.endswith(SUFFIX_WILDCARD))
            for term in terms
        ]
        # Symbols are numbered from 1. Characters that appear in no term map to symbol 0.
        alphabet = sorted({ord(character) for term in terms for character in term})
        self._letter_of = np.zeros(0x110000, np.int32)
        self._letter_of[alphabet] = np.arange(1, len(alphabet) + 1)

        self._children: list[dict[int, int]] = [{}]
        self._term_at: dict[int, int] = {}
        # The last node of a stem transitions on any symbol to a dedicated wildcard node, which has a self-loop.
        self._ending_of: dict[int, int] = {}
        for term_id, term in enumerate(terms):
            node = 0
            for symbol in self._letter_of[
                list(map(ord, term.removesuffix(SUFFIX_WILDCARD)))
            ].tolist():
                node = self._children[node].setdefault(symbol, len(self._children))
                if node == len(self._children):
                    self._children.append({})
            if term.endswith(SUFFIX_WILDCARD):
                node = self._ending_of.setdefault(node, len(self._children))
                self._ending_of[node] = node
                self._children.append({})
            self._term_at.setdefault(node, term_id)

        self._states: list[frozenset[_Position]] = []
        self._numbers: dict[frozenset[_Position], int] = {}
        self._next = np.full((2, len(alphabet) + 1), _UNKNOWN, np.int32)
        self._accepted = np.full((2, 2), _UNKNOWN, np.int32)
        self._number(frozenset())
        self._number(self._with_deletions({(0, 0, 0)}))

    def match(
        self, code_points: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Match non-empty words, given as code point ranges. Return matched word indices, term ids and edit counts."""
        final_states = np.full(len(starts), _DEAD, np.int32)
        word_ids = np.arange(len(starts))
        states = np.full(len(starts), _START, np.int32)
        offsets = starts
        while len(word_ids):
            states = self._advance(states, self._letter_of[code_points[offsets]])
            offsets = offsets + 1
            is_finished = offsets == stops
            final_states[word_ids[is_finished]] = states[is_finished]
            active = np.flatnonzero(~is_finished & (states != _DEAD))
            word_ids = word_ids[active]
            states = states[active]
            offsets = offsets[active]
            stops = stops[active]
        matched = np.flatnonzero(self._accepted[final_states, 0] != _UNKNOWN)
        edits, term_ids = self._accepted[final_states[matched]].T
        return matched, term_ids, edits

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        transitions = states.astype(np.int64) * self._next.shape[1] + symbols
        next_states = self._next.ravel()[transitions]
        cache_misses = np.flatnonzero(next_states == _UNKNOWN)
        for transition in np.unique(transitions[cache_misses]).tolist():
            state, symbol = divmod(transition, self._next.shape[1])
            next_state = self._number(self._step(self._states[state], symbol))
            self._next[state, symbol] = next_state
        next_states[cache_misses] = self._next.ravel()[transitions[cache_misses]]
        return next_states

    def _step(self, state: frozenset[_Position], symbol: int) -> frozenset[_Position]:
        next_positions: set[_Position] = set()
        for node, edits, pending in state:
            children = self._children[node]
            if pending:
                if symbol == pending:
                    next_positions.add((node, edits, 0))
                continue
            if (wildcard_node := self._ending_of.get(node)) and (
                wildcard_node == node or not edits
            ):
                next_positions.add((wildcard_node, 1, 0))
            if symbol in children:
                next_positions.add((children[symbol], edits, 0))
            if edits < self._max_edits:
                next_positions.add((node, edits + 1, 0))
                for child_symbol, child in children.items():
                    if child_symbol != symbol:
                        next_positions.add((child, edits + 1, 0))
                        if symbol in self._children[child]:
                            next_positions.add(
                                (self._children[child][symbol], edits + 1, child_symbol)
                            )
        return self._with_deletions(next_positions)

    def _with_deletions(self, positions: set[_Position]) -> frozenset[_Position]:
        """Add the positions reachable by deleting characters from a term (the epsilon closure)."""
        for n_edits in range(self._max_edits):
            nodes = [
                node
                for node, edits, pending in positions
                if edits == n_edits and not pending
            ]
            positions |= {
                (child, n_edits + 1, 0)
                for node in nodes
                for child in self._children[node].values()
            }
        return frozenset(positions)

    def _number(self, state: frozenset[_Position]) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
            if state_id == len(self._next):
                self._next = np.concatenate(
                    [self._next, np.full_like(self._next, _UNKNOWN)]
                )
                self._accepted = np.concatenate(
                    [self._accepted, np.full_like(self._accepted, _UNKNOWN)]
                )
            matches = [
                (edits, self._term_at[node])
                for node, edits, pending in state
                if node in self._term_at and not pending
            ]
            self._accepted[state_id] = min(
                (match for match in matches if match[0] <= self._allowed[match[1]]),
                default=_UNKNOWN,
            )
        return state_id
