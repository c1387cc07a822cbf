"""Fuzzy matching of words against a lexicon.

A word's Levenshtein automaton is intersected with the lexicon's trie. Each state of the product
automaton is the set of trie nodes reachable from the input so far, each with its minimum edit
distance (Schulz and Mihov, 2002). A state depends only on the characters read, so all words share
one transition table. The table is built lazily, and words are matched in a vectorized batch.

An edit is an insertion, deletion, substitution, or transposition of two adjacent characters that
are not otherwise edited (optimal string alignment distance).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from papertwine.llm.texts import WordSpans

NO_TERM = -1
_UNKNOWN = -1


class Term(NamedTuple):
    """A lowercase word, or a word prefix if ``is_stem`` is set.

    ``weights[k]`` is the score, from 0 to 1, of a match at edit distance ``k``. The maximum edit
    distance is ``len(weights) - 1``.
    """

    text: str
    weights: tuple[float, ...] = (1.0,)
    is_stem: bool = False


class LexiconAutomaton:
    """Matches each word to the closest term, subject to each term's maximum edit distance."""

    def __init__(self, terms: Sequence[Term]):
        self._terms = list(terms)
        alphabet = sorted({ord(char) for term in terms for char in term.text})
        # Symbol 0 represents any character outside the lexicon's alphabet.
        self._symbols = np.zeros(max(alphabet, default=0) + 2, np.int64)
        self._symbols[alphabet] = np.arange(1, len(alphabet) + 1)
        self._children: list[dict[int, int]] = [{}]
        self._allowed = [0]
        self._endings: dict[int, list[int]] = {}
        self._tails: dict[int, int] = {}
        for term_id, term in enumerate(terms):
            self._insert(term_id, term)
        self._trie_nodes = len(self._children)
        self._swaps: dict[tuple[int, int], list[int]] = {}
        self._add_swaps()
        self._states: list[frozenset] = []
        self._numbers: dict[frozenset, int] = {}
        self._verdicts: list[tuple[int, int]] = []
        self._table = np.full((64, len(alphabet) + 1), _UNKNOWN)
        self._is_open = np.zeros(len(self._table), bool)
        self._start = self._state_of([(0, 0)])

    def match(self, words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
        """Return the matching term index (or ``NO_TERM``) and edit distance for each word."""
        final_states = np.zeros(len(words.starts), np.int64)
        active = np.arange(len(final_states))
        cursors = words.starts
        states = np.full(len(final_states), self._start)
        while len(active):
            states = self._step(
                states, self._symbols.take(words.codes[cursors], mode="clip")
            )
            final_states[active] = states
            pending = np.flatnonzero(self._is_open[states] & words.inside[cursors + 1])
            active = active[pending]
            cursors = cursors[pending] + 1
            states = states[pending]
        term_ids, edits = np.array(self._verdicts).T
        return term_ids[final_states], edits[final_states]

    def _insert(self, term_id: int, term: Term) -> None:
        path = [0]
        for char in term.text:
            path.append(
                self._follow(self._children[path[-1]], int(self._symbols[ord(char)]))
            )
        if term.is_stem:
            # A stem ends in a self-looping tail node that accepts any suffix at no edit cost.
            path.append(self._follow(self._tails, path[-1]))
            self._tails[path[-1]] = path[-1]
        self._endings.setdefault(path[-1], []).append(term_id)
        for node in path:
            self._allowed[node] = max(self._allowed[node], len(term.weights) - 1)

    def _add_swaps(self) -> None:
        """Add an intermediate node for each two-character path to accept its transposition."""
        for node in range(self._trie_nodes):
            for first, child in self._children[node].items():
                for second, grandchild in self._children[child].items():
                    self._swaps.setdefault((node, second), []).append(
                        len(self._children)
                    )
                    self._children.append({first: grandchild})
                    self._allowed.append(self._allowed[grandchild])

    def _follow(self, edges: dict[int, int], key: int) -> int:
        if key not in edges:
            edges[key] = len(self._children)
            self._children.append({})
            self._allowed.append(0)
        return edges[key]

    def _is_tail(self, node: int) -> bool:
        return self._tails.get(node) == node

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        width = self._table.shape[1]
        cells = states * width + symbols
        next_states = self._table.take(cells)
        missing = np.unique(cells[next_states == _UNKNOWN]).tolist()
        for state, symbol in (divmod(cell, width) for cell in missing):
            reached = []
            for node, edits in self._states[state]:
                if node < self._trie_nodes:
                    reached.append((node, edits + (not self._is_tail(node))))
                reached += [
                    (swap_node, edits + 1)
                    for swap_node in self._swaps.get((node, symbol), ())
                ]
                for expected, child in self._children[node].items():
                    reached.append((child, edits + (expected != symbol)))
            target = self._state_of(reached)
            self._table[state, symbol] = target
        return self._table.take(cells) if missing else next_states

    def _state_of(self, reached: list[tuple[int, int]]) -> int:
        """Get or create the state ID for the closure of ``reached`` over deletions and tails."""
        min_edits = {}
        while reached:
            node, edits = reached.pop()
            if edits < min_edits.get(node, self._allowed[node] + 1):
                min_edits[node] = edits
                reached += [
                    (child, edits + 1) for child in self._children[node].values()
                ]
                reached.append((self._tails.get(node, node), edits))
        state = frozenset(min_edits.items())
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
            self._verdicts.append(self._verdict(min_edits))
            if len(self._states) > len(self._table):
                self._table = np.vstack(
                    [self._table, np.full_like(self._table, _UNKNOWN)]
                )
                self._is_open = np.resize(self._is_open, len(self._table))
            # Further input cannot change the result if the state is empty or has only tail nodes.
            self._is_open[self._numbers[state]] = not all(map(self._is_tail, min_edits))
        return self._numbers[state]

    def _verdict(self, min_edits: dict[int, int]) -> tuple[int, int]:
        matches = (
            (edits, -self._terms[term_id].weights[edits], term_id)
            for node, edits in min_edits.items()
            for term_id in self._endings.get(node, ())
            if edits < len(self._terms[term_id].weights)
        )
        edits, _, term_id = min(matches, default=(0, 0, NO_TERM))
        return term_id, edits
