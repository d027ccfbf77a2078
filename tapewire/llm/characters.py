"""Unicode character classification of UTF-8 text using a lookup table."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LETTER, NUMBER, OTHER, SPACE = range(4)

_NUM_CODE_POINTS = 0x110000

# The code points with Unicode's White_Space property.
_WHITESPACE_CODE_POINTS = [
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
]


class ClassifiedChars(NamedTuple):
    positions: np.ndarray
    lead_bytes: np.ndarray
    classes: np.ndarray


def build_char_class_table() -> np.ndarray:
    """Map each code point to its class, using the installed Arrow library's Unicode version."""
    code_points = np.arange(_NUM_CODE_POINTS)
    code_points[0xD800:0xE000] = 0
    all_chars = pa.array(list(code_points.astype("<u4").tobytes().decode("utf-32-le")))
    table = np.full(_NUM_CODE_POINTS, OTHER, np.uint8)
    for char_class, predicate in (
        (NUMBER, pc.utf8_is_numeric),
        (LETTER, pc.utf8_is_alpha),
    ):
        table[predicate(all_chars).to_numpy(zero_copy_only=False)] = char_class
    table[_WHITESPACE_CODE_POINTS] = SPACE
    return table


def classify_chars(
    data: np.ndarray, row_offsets: np.ndarray, table: np.ndarray
) -> ClassifiedChars:
    """Return the byte offset, lead byte and class of each character.

    Invalid UTF-8 is assigned an arbitrary class, and characters never cross row boundaries.
    """
    is_lead_byte = (data & 0xC0) != 0x80
    is_lead_byte[row_offsets[row_offsets < len(data)]] = True
    positions = np.flatnonzero(is_lead_byte)
    lead_bytes = data[is_lead_byte]
    classes = table.take(lead_bytes)
    multibyte_idx = np.flatnonzero(lead_bytes >= 0x80)
    classes[multibyte_idx] = table.take(
        _decode_code_points(data, positions[multibyte_idx]), mode="clip"
    )
    return ClassifiedChars(positions, lead_bytes, classes)


def _decode_code_points(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    lead_bytes = data[starts].astype(np.int32)
    num_continuation_bytes = (
        1 + (lead_bytes >= 0xE0).astype(np.int32) + (lead_bytes >= 0xF0)
    )
    code_points = lead_bytes & (0x3F >> num_continuation_bytes)
    for offset in (1, 2, 3):
        extended = (code_points << 6) | (data.take(starts + offset, mode="clip") & 0x3F)
        code_points = np.where(num_continuation_bytes >= offset, extended, code_points)
    return code_points
