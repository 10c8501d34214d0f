"""Fuzzy matching of lexicon terms, using Levenshtein automata intersected with a trie.

A word's automaton accepts every string within a given edit distance of it. Its state is one bitmask
per edit count, where bit ``i`` is set if the input so far matches the word's first ``i`` characters
(Wu and Manber, 1992). The trie traversal advances the automata of many words at once, and prunes a
branch as soon as none of them has an active state.

A term that ends in a hyphen is a stem. It matches longer words by exact prefix, with no edits
allowed.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

import numpy as np

STEM = "-"
MAX_EDITS = 2
MAX_TERM_LENGTH = 28
_STATE_BITS = 32

Matches = tuple[tuple[str, int], ...]


def allowed_edits(term: str) -> int:
    """Return the edit limit: 0 for stems and terms of up to 3 characters, 1 for 4 or 5, else 2."""
    return 0 if term.endswith(STEM) else min(max(len(term) - 2, 0) // 2, MAX_EDITS)


@dataclass
class _TrieNode:
    children: dict = field(default_factory=dict)
    terms: list[str] = field(default_factory=list)
    most_edits: int = 0


class TermTrie:
    def __init__(self, terms: Iterable[str]):
        self._root = _TrieNode()
        self._letters: set[str] = set()
        for term in terms:
            if not 0 < len(term.removesuffix(STEM)) <= MAX_TERM_LENGTH:
                raise ValueError(
                    f"a term must have 1 to {MAX_TERM_LENGTH} letters: {term!r}"
                )
            node = self._root
            for char in term.removesuffix(STEM):
                node = node.children.setdefault(char, _TrieNode())
                node.most_edits = max(node.most_edits, allowed_edits(term))
            node.terms.append(term)
            self._letters.update(term)

    def near(self, words: Sequence[str]) -> list[Matches]:
        """Return each word's ``(term, edit distance)`` matches, within each term's edit limit."""
        matches: list[Matches] = [()] * len(words)
        indices = [
            i
            for i, word in enumerate(words)
            if len(word) <= MAX_TERM_LENGTH + MAX_EDITS
        ]
        padded = np.array([words[i] for i in indices], f"<U{_STATE_BITS}")
        code_points = padded.view(np.uint32).reshape(-1, _STATE_BITS)
        accept_mask = np.uint32(1) << np.char.str_len(padded).astype(np.uint32)
        length_mask = 2 * accept_mask - 1
        char_masks = {
            char: np.packbits(code_points == ord(char), bitorder="little").view("<u4")
            << 1
            for char in self._letters
        }

        initial_states = np.array(
            [[(2 << edits) - 1] for edits in range(MAX_EDITS + 1)], np.uint32
        )
        stack = [(self._root, np.arange(len(indices)), initial_states & length_mask)]
        while stack:
            node, active, states = stack.pop()
            for term in node.terms:
                final_mask = accept_mask - 1 if term.endswith(STEM) else accept_mask
                accepted = (states[: allowed_edits(term) + 1] & final_mask[active]) != 0
                for i in np.flatnonzero(accepted[-1]):
                    matches[indices[active[i]]] += (
                        (term, int(accepted[:, i].argmax())),
                    )
            for char, child in node.children.items():
                next_states = _advance_states(
                    states[: child.most_edits + 1], char_masks[char][active]
                )
                next_states &= length_mask[active]
                still_active = np.flatnonzero(next_states[-1])
                if len(still_active):
                    stack.append(
                        (child, active[still_active], next_states[:, still_active])
                    )
        return matches


def _advance_states(states: np.ndarray, char_mask: np.ndarray) -> np.ndarray:
    """Consume one character, as a match or as an edit (insertion, substitution or deletion)."""
    next_states = (states << 1) & char_mask
    for edits in range(1, len(states)):
        previous_row = states[edits - 1]
        next_states[edits] |= previous_row | (
            (previous_row | next_states[edits - 1]) << 1
        )
    return next_states
