"""Load byte-level BPE vocabularies from tiktoken and ``tokenizers`` files."""

from __future__ import annotations

import base64
import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa

from tapewire.llm.arrays import RaggedArray

NO_MERGE = 2**31 - 1


@dataclass(frozen=True)
class Vocabulary:
    """The bytes of each token id, and a merge table sorted by token pair.

    Merges with lower ranks are applied first. With ``whole_pieces``, a piece that is itself a
    token gets that id even if no sequence of merges produces it.
    """

    tokens: RaggedArray
    byte_ids: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    whole_pieces: bool

    @classmethod
    def from_ranks(cls, path: str | Path) -> Vocabulary:
        """Load a tiktoken file, where any two tokens merge if their concatenation is a token."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ids = {
            base64.b64decode(token): int(rank) for token, rank in filter(None, lines)
        }
        merges = [
            (ids[token[:split]], ids[token[split:]], rank)
            for token, rank in ids.items()
            for split in range(1, len(token))
            if token[:split] in ids and token[split:] in ids
        ]
        return cls._build(ids, merges, range(max(ids.values()) + 1), whole_pieces=True)

    @classmethod
    def from_tokenizer_file(cls, path: str | Path) -> Vocabulary:
        """Load a ``tokenizers`` JSON file. Special token strings are treated as ordinary text."""
        config = json.loads(Path(path).read_bytes())
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        is_plain = pre_tokenizer.get("use_regex", True) and not pre_tokenizer.get(
            "add_prefix_space"
        )
        if (
            config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or not is_plain
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        vocab = model["vocab"]
        to_bytes = _build_byte_alphabet()
        ids = {
            token.translate(to_bytes).encode("latin-1"): id_
            for token, id_ in vocab.items()
        }
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        merges = [
            (vocab[left], vocab[right], rank)
            for rank, (left, right) in enumerate(pairs)
        ]
        merged_ids = [vocab[left + right] for left, right in pairs]
        return cls._build(ids, merges, merged_ids, model.get("ignore_merges", False))

    @classmethod
    def _build(
        cls, ids: dict, merges: list, merged_ids, whole_pieces: bool
    ) -> Vocabulary:
        tokens = [b""] * (max(ids.values()) + 1)
        for token, id_ in ids.items():
            tokens[id_] = token
        left, right, ranks = np.array(merges, np.int64).reshape(-1, 3).T
        pairs = left << 32 | right
        order = np.argsort(pairs)
        return cls(
            tokens=RaggedArray.of_bytes(pa.array(tokens, pa.binary())),
            byte_ids=np.array([ids[bytes([byte])] for byte in range(256)], np.int64),
            pairs=np.append(pairs[order], np.iinfo(np.int64).max),
            pair_ranks=np.append(ranks[order], NO_MERGE),
            merged_ids=np.array(merged_ids, np.int64),
            whole_pieces=whole_pieces,
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of ids, or ``NO_MERGE`` if there is none."""
        pairs = left << 32 | right
        indices = np.searchsorted(self.pairs, pairs)
        return np.where(
            self.pairs[indices] == pairs, self.pair_ranks[indices], NO_MERGE
        )


def get_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("Give the folder of tokenizer files, or set TOKENIZER_DIR.")
    return Path(directory, name)


def _build_byte_alphabet() -> dict[int, int]:
    """Map code points to bytes. JSON vocabularies encode non-printable bytes from U+0100 up."""
    escaped = [
        byte
        for byte in range(256)
        if byte <= 0x20 or 0x7F <= byte <= 0xA0 or byte == 0xAD
    ]
    return {0x100 + i: byte for i, byte in enumerate(escaped)}
