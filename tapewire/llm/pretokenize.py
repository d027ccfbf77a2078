r"""Vectorized pre-tokenization for byte-level BPE, without a regular expression.

The pieces (pre-tokens) are the matches of the standard split pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each character is mapped to an input symbol using its class and two characters of lookahead, and
each symbol defines a transition function of a small DFA. Function composition is associative, so
the state after every character is computed by a vectorized prefix scan instead of a loop.
"""

import numpy as np

from tapewire.llm.arrays import RaggedArray
from tapewire.llm.characters import (
    LETTER,
    NUMBER,
    OTHER,
    SPACE,
    classify_chars,
    build_char_class_table,
)

# Input symbols in addition to the four character classes: the last whitespace character before
# non-whitespace (a space, or any other), and an apostrophe that may start a one- or two-letter
# contraction.
_LEADING_SPACE, _LONE_BLANK, _SHORT_APOSTROPHE, _LONG_APOSTROPHE = range(4, 8)
_NUM_SYMBOLS = 8

# DFA states in addition to the four that mean "inside a run of this character class".
_AFTER_SPACE, _BETWEEN, _ONE_TO_GO, _TWO_TO_GO = range(4, 8)
_NUM_STATES = 8

_SHORT_CONTRACTIONS = b"stmd"
_LONG_CONTRACTIONS = (b"re", b"ve", b"ll")


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """Return the next state and whether this character starts a new piece."""
    if state == _TWO_TO_GO:
        return _ONE_TO_GO, False
    if state == _ONE_TO_GO:
        return _BETWEEN, False
    if symbol in (_SHORT_APOSTROPHE, _LONG_APOSTROPHE):
        if state in (OTHER, _AFTER_SPACE):
            return OTHER, False
        return (_ONE_TO_GO if symbol == _SHORT_APOSTROPHE else _TWO_TO_GO), True
    if symbol in (LETTER, NUMBER, OTHER):
        return symbol, state not in (symbol, _AFTER_SPACE)
    if symbol == SPACE:
        return SPACE, state != SPACE
    return (_AFTER_SPACE if symbol == _LEADING_SPACE else _BETWEEN), True


class Pretokenizer:
    """Splits texts using precomputed character class and transition composition tables."""

    def __init__(self):
        self._classes = build_char_class_table()
        steps = np.array(
            [
                [_step(s, symbol) for s in range(_NUM_STATES)]
                for symbol in range(_NUM_SYMBOLS)
            ]
        )
        self._opens = steps[:, :, 1].astype(bool).ravel()
        inner_fns = [tuple(row) for row in steps[:, :, 0].tolist()]
        # The first character of a text resets the state left by the previous text.
        reset_fns = [(fn[_BETWEEN],) * _NUM_STATES for fn in inner_fns]
        transitions = _composition_closure(inner_fns + reset_fns)
        fn_to_id = {fn: i for i, fn in enumerate(transitions)}
        self._size = len(transitions)
        self._composed = np.array(
            [fn_to_id[_then(a, b)] for a in transitions for b in transitions], np.uint16
        )
        self._function_of = np.array(
            [fn_to_id[fn] for fn in inner_fns + reset_fns], np.uint16
        )
        self._state_of = np.array([fn[_BETWEEN] for fn in transitions], np.uint8)

    def piece_starts(self, texts: RaggedArray) -> np.ndarray:
        """Return the start byte offset of each piece. Every non-empty text starts a new piece."""
        if not len(texts.values):
            return np.empty(0, np.int64)
        positions, lead_bytes, classes = classify_chars(
            texts.values, texts.offsets, self._classes
        )
        is_text_start = np.zeros(len(positions) + 2, bool)
        is_text_start[np.searchsorted(positions, texts.offsets)] = True
        symbols = _classes_to_symbols(lead_bytes, classes, is_text_start)

        is_start = is_text_start[:-2]
        transitions = self._function_of.take(
            symbols + is_start * np.uint8(_NUM_SYMBOLS)
        )
        states = self._state_of.take(self._scan(transitions))
        is_start[1:] |= self._opens.take(
            symbols[1:] * np.uint8(_NUM_STATES) + states[:-1]
        )
        return positions[is_start]

    def _scan(self, transitions: np.ndarray) -> np.ndarray:
        """Compute an inclusive prefix scan: recurse on composed pairs, then fill even indices."""
        if len(transitions) < 2:
            return transitions
        pairs = self._scan(self._compose(transitions[:-1:2], transitions[1::2]))
        prefixes = transitions.copy()
        prefixes[1::2] = pairs
        prefixes[2::2] = self._compose(
            pairs[: (len(transitions) - 1) // 2], transitions[2::2]
        )
        return prefixes

    def _compose(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self._composed.take(first.astype(np.intp) * self._size + second)


def _classes_to_symbols(
    lead_bytes: np.ndarray, classes: np.ndarray, is_text_start: np.ndarray
) -> np.ndarray:
    """Map character classes to DFA symbols, using lookahead that stops at text boundaries."""
    symbols = classes.copy()
    is_space = classes == SPACE
    last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_text_start[1:-2])
    symbols[last_spaces] = np.where(
        lead_bytes[last_spaces] == 0x20, _LEADING_SPACE, _LONE_BLANK
    )

    apostrophes = np.flatnonzero((lead_bytes == ord("'")) & ~is_text_start[1:-1])
    second, third = (
        lead_bytes.take(apostrophes + offset, mode="clip") for offset in (1, 2)
    )
    symbols[apostrophes[np.isin(second, list(_SHORT_CONTRACTIONS))]] = _SHORT_APOSTROPHE
    for suffix in _LONG_CONTRACTIONS:
        is_match = (
            (second == suffix[0])
            & (third == suffix[1])
            & ~is_text_start[apostrophes + 2]
        )
        symbols[apostrophes[is_match]] = _LONG_APOSTROPHE
    return symbols


def _then(first: tuple, second: tuple) -> tuple:
    return tuple(second[state] for state in first)


def _composition_closure(generators: list[tuple]) -> list[tuple]:
    """Return the closure of ``generators`` under function composition."""
    closure, frontier = set(), set(generators)
    while frontier:
        closure |= frontier
        frontier = {
            _then(fn, generator) for fn in frontier for generator in generators
        } - closure
    return sorted(closure)
