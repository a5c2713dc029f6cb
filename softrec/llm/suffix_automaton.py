"""A suffix automaton compiled to a transition table for vectorized parsing of texts into longest-match phrases."""

from __future__ import annotations

import numpy as np


def build_phrase_table(reference: bytes, n_symbols: int) -> np.ndarray:
    """Build the flat transition table for ``count_phrases`` from a reference whose symbols are below ``n_symbols``.

    The entry at ``state offset + symbol`` is twice the next state's offset. Its low bit is set when the symbol starts
    a new phrase, because the current phrase extended by that symbol does not occur in the reference.
    """
    transitions = _build_transitions(reference)
    restart_row = [
        2 * n_symbols * transitions[0].get(symbol, 0) + 1 for symbol in range(n_symbols)
    ]
    table = np.tile(np.array(restart_row, np.int32), len(transitions))
    edges = [
        (state * n_symbols + symbol, target)
        for state in range(1, len(transitions))
        for symbol, target in transitions[state].items()
    ]
    indices, targets = np.array(edges, np.int64).reshape(-1, 2).T
    table[indices] = 2 * n_symbols * targets
    return table


def count_phrases(
    table: np.ndarray, symbols_by_position: list[np.ndarray]
) -> np.ndarray:
    """Count the phrases in each text when it is greedily parsed into longest substrings of the reference.

    Texts must be sorted longest first. ``symbols_by_position[i]`` holds symbol ``i`` of each text that is long enough.
    """
    entries, phrase_counts = np.zeros((2, len(symbols_by_position[0])), np.int32)
    for symbols in symbols_by_position:
        entries = table.take((entries[: len(symbols)] >> 1) + symbols)
        phrase_counts[: len(symbols)] += entries & 1
    return phrase_counts


def _build_transitions(text: bytes) -> list[dict[int, int]]:
    """Build the transitions with the online algorithm of Blumer et al. (1985). State 0 represents the empty string."""
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0

    def add_state(outgoing: dict[int, int], suffix_link: int, length: int) -> int:
        transitions.append(outgoing)
        suffix_links.append(suffix_link)
        lengths.append(length)
        return len(transitions) - 1

    for symbol in text:
        state = last
        last = add_state({}, 0, lengths[last] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = transitions[state][symbol]
        if lengths[target] > lengths[state] + 1:
            suffix_links[last] = suffix_links[target] = clone = add_state(
                dict(transitions[target]), suffix_links[target], lengths[state] + 1
            )
            while state >= 0 and transitions[state].get(symbol) == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    return transitions
