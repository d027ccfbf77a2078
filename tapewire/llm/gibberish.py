"""Generate synthetic gibberish from real text by changing only its letters."""

import numpy as np

from tapewire.llm.gru import PADDING

_LATIN_LETTERS = np.array(list("abcdefghijklmnopqrstuvwxyz"))
_VOWELS = set("aeiouy")
# Code point ranges for non-Latin scripts: two-byte UTF-8 alphabets, three-byte UTF-8 alphabets and
# East Asian scripts.
_SCRIPT_RANGES = ((0x370, 0x780), (0x900, 0x1E00), (0x3040, 0xD700))
_ALPHABET_SIZE = 48


def generate_gibberish(sequence: np.ndarray, chance: np.random.Generator) -> np.ndarray:
    """Replace the letters in a padded byte sequence, preserving spaces, digits and punctuation."""
    unpadded = sequence[sequence != PADDING].astype(np.uint8).tobytes()
    chars = list(unpadded.decode(errors="ignore"))
    letter_indices = [i for i, char in enumerate(chars) if char.isalpha()]
    generate_letters = _GENERATORS[chance.integers(len(_GENERATORS))]
    for i, letter in zip(
        letter_indices,
        generate_letters([chars[i].lower() for i in letter_indices], chance),
    ):
        chars[i] = letter.upper() if chars[i].isupper() else letter
    encoded = np.frombuffer("".join(chars).encode()[: len(unpadded)], np.uint8)
    return np.concatenate([encoded, np.full(len(sequence) - len(encoded), PADDING)])


def _random_letters(letters: list[str], chance: np.random.Generator) -> list[str]:
    return chance.choice(_LATIN_LETTERS, len(letters)).tolist()


def _substitute_letters(letters: list[str], chance: np.random.Generator) -> list[str]:
    """Apply a substitution cipher within vowels and within consonants to mimic another language."""
    substitutions = {}
    for letter_class in (
        sorted(_VOWELS),
        sorted(set(_LATIN_LETTERS.tolist()) - _VOWELS),
    ):
        substitutions.update(
            zip(letter_class, chance.permutation(letter_class).tolist())
        )
    return [substitutions.get(letter, letter) for letter in letters]


def _shuffle_letters(letters: list[str], chance: np.random.Generator) -> list[str]:
    return chance.permutation(letters).tolist()


def _random_non_latin_letters(
    letters: list[str], chance: np.random.Generator
) -> list[str]:
    first_code_point = chance.integers(
        *_SCRIPT_RANGES[chance.integers(len(_SCRIPT_RANGES))]
    )
    return list(
        map(chr, first_code_point + chance.integers(_ALPHABET_SIZE, size=len(letters)))
    )


_GENERATORS = (
    _random_letters,
    _substitute_letters,
    _shuffle_letters,
    _random_non_latin_letters,
)
