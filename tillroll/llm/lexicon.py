"""Fuzzy-match large arrays of words against the terms of a lexicon.

The terms are stored in a trie. Each state of the Levenshtein automaton intersected with that trie is the set of
nodes reachable from the input so far, each with its minimum edit count. States are built lazily and assigned
integer IDs, so matching takes one transition table lookup per character, vectorized across all words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.batches import flatten_bytes, lengths_to_offsets

# Minimum term lengths that allow one and two edits, respectively.
EDIT_LENGTHS = (4, 9)
# Leetspeak substitutions used to evade filters. They do not count as edits.
LOOKALIKES = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}
NO_TERM = -1
DEAD, START, UNKNOWN = 0, 1, -1


class Term(NamedTuple):
    """A lowercase word, or a stem that matches any word with that exact prefix."""

    text: str
    is_stem: bool = False

    @property
    def max_edits(self) -> int:
        return (
            0
            if self.is_stem
            else sum(len(self.text) >= length for length in EDIT_LENGTHS)
        )


@dataclass
class TrieNode:
    """A trie node. `budget` is the maximum number of edits allowed by any term in its subtree."""

    children: dict[str, int] = field(default_factory=dict)
    budget: int = 0
    word: int = NO_TERM
    stem: int = NO_TERM


class MatchState(NamedTuple):
    """A trie node and the number of `edits` used to reach it.

    `owes` is the character needed to complete a transposition. `past_stem` means the input extends a matched stem.
    """

    node: int
    edits: int
    owes: str = ""
    past_stem: bool = False


class LexiconAutomaton:
    """Matches words to terms. An edit is an insertion, deletion, substitution or adjacent transposition."""

    def __init__(self, terms: Sequence[Term]) -> None:
        self._terms = terms
        self._nodes = [TrieNode(budget=len(EDIT_LENGTHS))]
        for term_id, term in enumerate(terms):
            self._insert(term_id, term)
        # Characters outside the lexicon are equivalent and share the last column of the transition table.
        self._letters = [
            *sorted(
                {*LOOKALIKES, *(char for node in self._nodes for char in node.children)}
            ),
            " ",
        ]
        self._column_of = np.full(
            max(map(ord, self._letters)) + 2, len(self._letters) - 1
        )
        self._column_of[[ord(char) for char in self._letters[:-1]]] = np.arange(
            len(self._letters) - 1
        )
        self._numbers: dict[frozenset[MatchState], int] = {}
        self._states: list[frozenset[MatchState]] = []
        self._verdicts: list[tuple[int, int]] = []
        self._moves = np.full((2, len(self._letters)), UNKNOWN, np.int32)
        self._number([])
        self._number([MatchState(0, 0)])

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the closest term (or `NO_TERM`) and the edit distance for each lowercase word.

        Ties prefer whole words over stems, then longer terms, then earlier terms.
        """
        code_points = np.frombuffer(
            flatten_bytes(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
        cursor = offsets[:-1].copy()
        ends = offsets[1:]
        state_ids = np.full(len(words), START)
        active = np.flatnonzero(cursor < ends)
        while len(active):
            columns = self._column_of.take(code_points[cursor[active]], mode="clip")
            transitions = state_ids[active] * len(self._letters) + columns
            for transition in np.unique(
                transitions[self._moves.take(transitions) == UNKNOWN]
            ).tolist():
                state_id, column = divmod(transition, len(self._letters))
                next_state_id = self._number(
                    self._step(self._states[state_id], self._letters[column])
                )
                self._moves[state_id, column] = next_state_id
            state_ids[active] = self._moves.take(transitions)
            cursor[active] += 1
            active = active[
                (state_ids[active] != DEAD) & (cursor[active] < ends[active])
            ]
        return tuple(np.array(self._verdicts)[state_ids].T)

    def _insert(self, term_id: int, term: Term) -> None:
        node = self._nodes[0]
        for char in term.text:
            char = LOOKALIKES.get(char, char)
            if char not in node.children:
                node.children[char] = len(self._nodes)
                self._nodes.append(TrieNode())
            node = self._nodes[node.children[char]]
            node.budget = max(node.budget, term.max_edits)
        if term.is_stem and node.stem == NO_TERM:
            node.stem = term_id
        elif not term.is_stem and node.word == NO_TERM:
            node.word = term_id

    def _step(self, state: frozenset[MatchState], char: str) -> Iterator[MatchState]:
        char = LOOKALIKES.get(char, char)
        for node_id, edits, pending_char, past_stem in state:
            node = self._nodes[node_id]
            if node.stem != NO_TERM and not edits:
                yield MatchState(node_id, 0, past_stem=True)
            if pending_char == char:
                yield MatchState(node_id, edits)
            if pending_char or past_stem:
                continue
            if char in node.children:
                yield MatchState(node.children[char], edits)
            if edits < node.budget:
                yield MatchState(node_id, edits + 1)
                for expected, child in node.children.items():
                    yield MatchState(child, edits + 1)
                    if char in self._nodes[child].children:
                        yield MatchState(
                            self._nodes[child].children[char], edits + 1, owes=expected
                        )

    def _number(self, positions: Iterable[MatchState]) -> int:
        """Get or create the state ID for the epsilon closure of `positions`, formed by skipping term characters."""
        best_positions: dict[tuple, MatchState] = {}
        stack = list(positions)
        while stack:
            node_id, edits, pending_char, past_stem = position = stack.pop()
            node, existing = self._nodes[node_id], best_positions.get(
                (node_id, pending_char, past_stem)
            )
            if edits <= node.budget and (existing is None or edits < existing.edits):
                best_positions[node_id, pending_char, past_stem] = position
                if edits < node.budget and not pending_char and not past_stem:
                    stack += [
                        MatchState(child, edits + 1) for child in node.children.values()
                    ]
        state = frozenset(best_positions.values())
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
            self._verdicts.append(self._verdict(state))
            if len(self._states) > len(self._moves):
                self._moves = np.concatenate(
                    [self._moves, np.full_like(self._moves, UNKNOWN)]
                )
        return self._numbers[state]

    def _verdict(self, state: frozenset[MatchState]) -> tuple[int, int]:
        matches = [
            (edits, term.is_stem, -len(term.text), term_id)
            for node_id, edits, pending_char, past_stem in state
            for term_id in (
                self._nodes[node_id].stem,
                NO_TERM if past_stem else self._nodes[node_id].word,
            )
            if term_id != NO_TERM
            and not pending_char
            and edits <= (term := self._terms[term_id]).max_edits
        ]
        return (min(matches)[-1], min(matches)[0]) if matches else (NO_TERM, 0)
