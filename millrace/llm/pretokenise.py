"""Regex-free pre-tokenisation: split text into the pieces within which byte pair encoding applies merges.

The pieces are the successive matches of this pattern:

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Each character is assigned a class that also encodes the pattern's lookahead. A small finite-state machine over the
classes then finds the piece boundaries. Each class defines a state transition function, and function composition is
associative, so a vectorised prefix scan computes the state at every character without looping over the text.
"""

from enum import IntEnum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millrace.llm.arrays import RaggedArray

# Unicode's White_Space property.
WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class CharClass(IntEnum):
    """Character classes. The last four depend on lookahead."""

    OTHER, LETTER, NUMBER, BLANK = range(4)
    SHORT_CONTRACTION, LONG_CONTRACTION, LAST_SPACE, LAST_BLANK = range(4, 8)


class State(IntEnum):
    """Pre-tokeniser states. The first four are inside a run of the `CharClass` with the same value."""

    IN_OTHERS, IN_LETTERS, IN_NUMBERS, IN_BLANKS = range(4)
    BETWEEN, AFTER_SPACE, ONE_TO_GO, TWO_TO_GO = range(4, 8)


def _transition(state: State, char_class: CharClass) -> tuple[int, bool]:
    """Return the next state and whether the character starts a new piece."""
    if state in (State.ONE_TO_GO, State.TWO_TO_GO):
        return State.BETWEEN if state == State.ONE_TO_GO else State.ONE_TO_GO, False
    if char_class in (CharClass.LAST_SPACE, CharClass.LAST_BLANK):
        return (
            State.AFTER_SPACE if char_class == CharClass.LAST_SPACE else State.BETWEEN
        ), True
    if char_class in (CharClass.SHORT_CONTRACTION, CharClass.LONG_CONTRACTION):
        if state in (State.IN_OTHERS, State.AFTER_SPACE):
            return State.IN_OTHERS, False
        return (
            State.ONE_TO_GO
            if char_class == CharClass.SHORT_CONTRACTION
            else State.TWO_TO_GO
        ), True
    return char_class, state not in (char_class, State.AFTER_SPACE)


def classify_code_points() -> np.ndarray:
    """Return the character class of every code point, ignoring lookahead."""
    code_points = np.concatenate(
        [np.arange(0xD800), np.arange(0xE000, 0x110000)]
    ).astype("<u4")
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    characters = (
        RaggedArray(data, np.append(_character_starts(data), len(data)))
        .to_binary()
        .cast(pa.string())
    )
    classes = np.full(0x110000, CharClass.OTHER, np.uint8)
    classes[code_points[pc.utf8_is_alpha(characters).to_numpy(False)]] = (
        CharClass.LETTER
    )
    classes[code_points[pc.utf8_is_numeric(characters).to_numpy(False)]] = (
        CharClass.NUMBER
    )
    classes[list(WHITESPACE_CODE_POINTS)] = CharClass.BLANK
    return classes


def _character_starts(data: np.ndarray) -> np.ndarray:
    return np.flatnonzero((data & 0xC0) != 0x80)


class Pretokeniser:
    """A table-driven state machine that precomputes all reachable transition functions and their compositions."""

    def __init__(self):
        self._kinds = classify_code_points()
        transitions = np.array(
            [
                [_transition(state, char_class) for state in State]
                for char_class in CharClass
            ],
            np.uint8,
        )
        self._begins = transitions[:, :, 1].astype(bool)

        # Constant functions are numbered first, so the id of each equals its target state.
        class_functions = [tuple(targets) for targets in transitions[:, :, 0].tolist()]
        functions = list(
            dict.fromkeys(
                [(int(state),) * len(State) for state in State] + class_functions
            )
        )
        for first in functions:
            extended = {
                tuple(second[state] for state in first) for second in class_functions
            }
            functions.extend(sorted(extended.difference(functions)))
        function_ids = {function: index for index, function in enumerate(functions)}
        composed = [
            [
                function_ids[tuple(second[state] for state in first)]
                for second in functions
            ]
            for first in functions
        ]
        self._composed = np.array(composed, np.uint16)
        self._of_kind = np.array(
            [function_ids[function] for function in class_functions], np.uint16
        )
        self._at_start = transitions[:, State.BETWEEN, 0]

    def piece_starts(self, texts: RaggedArray) -> np.ndarray:
        """Return the starting byte offset of each piece in valid UTF-8 texts. Pieces never span texts."""
        offsets = _character_starts(texts.values)
        text_starts = np.searchsorted(offsets, texts.bounds[:-1][texts.sizes > 0])
        code_points = np.frombuffer(
            texts.values.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        classes = self._classified(code_points, text_starts)
        prev_states = np.roll(self._states_after(classes, text_starts), 1)
        prev_states[text_starts] = State.BETWEEN
        return offsets[
            np.flatnonzero(_table_lookup(self._begins, classes, prev_states))
        ]

    def _classified(
        self, code_points: np.ndarray, text_starts: np.ndarray
    ) -> np.ndarray:
        classes = self._kinds.take(code_points)
        has_next = np.ones(len(code_points), bool)
        has_next[text_starts - 1] = False

        is_blank = classes == CharClass.BLANK.value
        last_blanks = np.flatnonzero(is_blank[:-1] & ~is_blank[1:] & has_next[:-1])
        classes[last_blanks] = np.where(
            code_points[last_blanks] == ord(" "),
            CharClass.LAST_SPACE,
            CharClass.LAST_BLANK,
        )

        apostrophes = np.flatnonzero(code_points == ord("'"))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix):
                matches = matches[has_next[matches + offset]]
                matches = matches[code_points[matches + offset + 1] == ord(letter)]
            classes[matches] = (
                CharClass.SHORT_CONTRACTION
                if len(suffix) == 1
                else CharClass.LONG_CONTRACTION
            )
        return classes

    def _states_after(self, classes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Compute states with a stride-doubling prefix scan. A position is resolved once its function is constant."""
        functions = self._of_kind.take(classes)
        functions[text_starts] = self._at_start[classes[text_starts]]
        for stride in (1, 2):
            functions[stride:] = _table_lookup(
                self._composed, functions[:-stride], functions[stride:]
            )
        stride = 4
        unresolved = np.flatnonzero(functions >= len(State))
        while len(unresolved):
            functions[unresolved] = _table_lookup(
                self._composed, functions[unresolved - stride], functions[unresolved]
            )
            stride = 2 * stride
            unresolved = unresolved[functions[unresolved] >= len(State)]
        return functions


def _table_lookup(
    table: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    return table.take(rows * np.int32(table.shape[1]) + columns)
