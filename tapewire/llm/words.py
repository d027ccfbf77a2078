"""Vectorised word tokenization, with words stored as byte spans and dictionary codes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from tapewire.llm.arrays import (
    RaggedArray,
    find_true_runs,
    lengths_to_offsets,
    python_values,
)


def non_whitespace_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


class WordSpans(NamedTuple):
    """Word ``i`` is ``texts.values[starts[i]:ends[i]]``; ``offsets`` groups the words by text."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    codes: np.ndarray
    dictionary: pa.Array

    @classmethod
    def where(cls, texts: RaggedArray, word_mask: np.ndarray) -> WordSpans:
        """Tokenize texts into the runs of bytes where ``word_mask`` is true."""
        starts, ends = find_true_runs(word_mask, texts.offsets)
        encoded = RaggedArray(
            texts.values[word_mask], lengths_to_offsets(ends - starts)
        ).to_binary()
        encoded = encoded.dictionary_encode()
        offsets = np.searchsorted(starts, texts.offsets)
        return cls(
            starts, ends, offsets, encoded.indices.to_numpy(), encoded.dictionary
        )

    @classmethod
    def between_blanks(cls, texts: RaggedArray) -> WordSpans:
        """Tokenize texts on ASCII whitespace."""
        return cls.where(texts, non_whitespace_mask(texts.values))

    def lowered(self) -> list[str]:
        """Return the dictionary entries as lowercase strings."""
        return [
            word.decode(errors="replace").lower()
            for word in python_values(self.dictionary)
        ]

    def hashes(self, fold_case: bool = False) -> RaggedArray:
        """Return the 64-bit hashes of each text's words. Hashes are deterministic across tasks."""
        entries = (
            map(str.encode, self.lowered())
            if fold_case
            else python_values(self.dictionary)
        )
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, entries), np.uint64)
        return RaggedArray(hashes[self.codes], self.offsets)
