"""Byte-level BPE encoding and decoding of full documents.

Each task pre-tokenizes a batch of texts into pieces with vectorized scans, applies BPE merges to
each distinct uncached piece, and concatenates the resulting token IDs. There is no shuffle; only
the vocabulary, whose size is fixed by its file, is sent to every task.
"""

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tapewire.llm.arrays import (
    RaggedArray,
    run_start_mask,
    lengths_to_offsets,
    python_values,
)
from tapewire.llm.frames import cast_to_string, with_computed_columns
from tapewire.llm.pretokenize import Pretokenizer
from tapewire.llm.vocabulary import NO_MERGE, Vocabulary

# Vectorized merging takes one pass per merge of the longest piece, so pieces longer than this
# many bytes are merged individually with a heap. Both paths produce the same token IDs.
_LONG_PIECE_THRESHOLD = 96
_CACHED_PIECES = 400_000


def encode(
    documents: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Tokenize each text, adding ``ids`` (token IDs) and ``offsets`` (their start byte offsets).

    Null or empty text produces no tokens, and no string is treated as a special token. Texts are
    never truncated, and encoding takes near-linear time even without whitespace. Rows are encoded
    independently, including duplicates. Existing ``ids`` and ``offsets`` columns are overwritten.
    """
    return _encode_documents(documents, vocabulary, text, and_back=False)


def round_trip(
    documents: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Run ``encode`` then ``decode`` in one Python worker, avoiding the memory cost of two."""
    return _encode_documents(documents, vocabulary, text, and_back=True)


def decode(
    encoded_df: DataFrame,
    vocabulary: Vocabulary,
    ids: str = "ids",
    offsets: str | None = "offsets",
) -> DataFrame:
    """Decode token IDs into a binary ``decoded`` column. Null or empty arrays give empty bytes.

    A row decodes to null if any ID is null or out of vocabulary, or if its token offsets differ
    from the ``offsets`` recorded during encoding, which indicates a vocabulary mismatch.
    Pass ``offsets=None`` for externally generated IDs.
    """

    def decode_batch(*list_arrays: pa.Array) -> list[pa.Array]:
        return [_decode_ids(vocabulary, *map(RaggedArray.of_lists, list_arrays))]

    input_cols = [ids, offsets] if offsets else [ids]
    return with_computed_columns(
        encoded_df, input_cols, "decoded binary", lambda: decode_batch
    )


def _encode_documents(
    documents: DataFrame, vocabulary: Vocabulary, text: str, and_back: bool
) -> DataFrame:
    pretokenizer = Pretokenizer()

    def make_batch_encoder():
        encoder = Encoder(vocabulary, pretokenizer)

        def encode_batch(texts: pa.Array) -> list[pa.Array]:
            ids = encoder.encode(RaggedArray.of_bytes(texts))
            offsets = _compute_token_offsets(ids, vocabulary)
            decoded = [_decode_ids(vocabulary, ids, offsets)] if and_back else []
            return [ids.to_lists(), offsets.to_lists(), *decoded]

        return encode_batch

    added_schema = "ids array<int>, offsets array<int>" + (
        ", decoded binary" if and_back else ""
    )
    return with_computed_columns(
        cast_to_string(documents, text), [text], added_schema, make_batch_encoder
    )


def _decode_ids(
    vocabulary: Vocabulary, ids: RaggedArray, offsets: RaggedArray | None = None
) -> pa.Array:
    in_vocab = (ids.values >= 0) & (ids.values < vocabulary.tokens.rows)
    safe_ids = RaggedArray(
        np.where(in_vocab, ids.values, 0).astype(np.int32), ids.offsets
    )
    is_valid_row = ids.where(~in_vocab).lengths == 0
    if offsets is not None:
        is_valid_row &= _rowwise_equal(
            offsets, _compute_token_offsets(safe_ids, vocabulary)
        )
    token_bytes = vocabulary.tokens.take(safe_ids.values)
    decoded = RaggedArray(
        token_bytes.values, token_bytes.offsets[safe_ids.offsets]
    ).to_binary()
    return decoded.take(pa.array(np.arange(ids.rows), mask=~is_valid_row))


def _compute_token_offsets(ids: RaggedArray, vocabulary: Vocabulary) -> RaggedArray:
    starts = lengths_to_offsets(vocabulary.tokens.lengths.take(ids.values))
    relative_starts = starts[:-1] - np.repeat(starts[ids.offsets[:-1]], ids.lengths)
    return RaggedArray(relative_starts.astype(np.int32), ids.offsets)


def _rowwise_equal(first: RaggedArray, second: RaggedArray) -> np.ndarray:
    binaries = (
        RaggedArray(r.values.astype(np.int32), r.offsets).to_binary()
        for r in (first, second)
    )
    return np.array([a == b for a, b in zip(*map(python_values, binaries))], bool)


class Encoder:
    """Per-task BPE encoder with a bounded cache mapping pieces to token IDs."""

    def __init__(self, vocabulary: Vocabulary, pretokenizer: Pretokenizer):
        self.vocabulary = vocabulary
        self._pretokenizer = pretokenizer
        self._whole_tokens: dict[bytes, bytes] = {}
        if vocabulary.whole_pieces:
            tokens = python_values(vocabulary.tokens.to_binary())
            self._whole_tokens = {
                t: id_.to_bytes(4, "little") for id_, t in enumerate(tokens)
            }
        self._cache = dict(self._whole_tokens)
        self._rank_of_pair: dict[int, int] = {}

    def encode(self, texts: RaggedArray) -> RaggedArray:
        starts = np.append(self._pretokenizer.piece_starts(texts), len(texts.values))
        pieces = RaggedArray(texts.values, starts).to_binary().dictionary_encode()
        ids = RaggedArray.of_bytes(
            self._ids_of(pieces.dictionary).take(pieces.indices), np.int32
        )
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(starts, texts.offsets)]
        )

    def _ids_of(self, distinct_pieces: pa.Array) -> pa.Array:
        """Return the token IDs of each piece, packed as little-endian 32-bit integers."""
        if len(self._cache) > _CACHED_PIECES:
            self._cache = dict(self._whole_tokens)
        pieces = python_values(distinct_pieces)
        packed_ids = list(map(self._cache.get, pieces))
        short_indices = []
        for i in [i for i, ids in enumerate(packed_ids) if ids is None]:
            if len(pieces[i]) > _LONG_PIECE_THRESHOLD:
                packed_ids[i] = self._merge_alone(pieces[i])
            else:
                short_indices.append(i)
        if short_indices:
            merged = self._merge_together(
                RaggedArray.of_bytes(distinct_pieces.take(short_indices))
            )
            for i, ids in zip(short_indices, python_values(merged.to_binary())):
                packed_ids[i] = self._cache[pieces[i]] = ids
        return pa.array(packed_ids, pa.large_binary())

    def _merge_together(self, pieces: RaggedArray) -> RaggedArray:
        """Merge each unfinished piece's lowest-rank pair per vectorized pass, leftmost on ties."""
        vocabulary = self.vocabulary
        ids = vocabulary.byte_ids[pieces.values]
        piece_idx = pieces.owners()
        ranks = np.empty(len(ids), np.int64)
        stale_pos = np.arange(len(ids))
        finished_ids, finished_piece_idx = [], []
        while len(ids):
            next_pos = np.minimum(stale_pos + 1, len(ids) - 1)
            has_pair = (next_pos > stale_pos) & (
                piece_idx[stale_pos] == piece_idx[next_pos]
            )
            ranks[stale_pos] = np.where(
                has_pair, vocabulary.ranks(ids[stale_pos], ids[next_pos]), NO_MERGE
            )

            starts = np.flatnonzero(run_start_mask(piece_idx))
            best_rank_pos = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ids)), starts
            )
            can_merge = best_rank_pos >> 32 != NO_MERGE
            active_mask = np.repeat(can_merge, np.diff(starts, append=len(ids)))
            finished_ids.append(ids[~active_mask])
            finished_piece_idx.append(piece_idx[~active_mask])

            merge_pos = best_rank_pos[can_merge] & 0xFFFFFFFF
            ids[merge_pos] = vocabulary.merged_ids[best_rank_pos[can_merge] >> 32]
            active_mask[merge_pos + 1] = False
            active_pos = np.flatnonzero(active_mask)
            merge_pos = np.searchsorted(active_pos, merge_pos)
            ids = ids[active_pos]
            piece_idx = piece_idx[active_pos]
            ranks = ranks[active_pos]
            stale_pos = np.concatenate([merge_pos, np.maximum(merge_pos - 1, 0)])

        piece_idx = np.concatenate(finished_piece_idx)
        ids = np.concatenate(finished_ids)[np.argsort(piece_idx, kind="stable")]
        return RaggedArray(
            ids.astype(np.int32), lengths_to_offsets(np.bincount(piece_idx))
        )

    def _merge_alone(self, piece: bytes) -> bytes:
        """Merge one piece using a linked list and a min-heap of ranks, skipping stale entries."""
        if not self._rank_of_pair:
            pairs = self.vocabulary.pairs.tolist()
            ranks = self.vocabulary.pair_ranks.tolist()
            self._rank_of_pair = dict(zip(pairs, ranks))
        ids = [*self.vocabulary.byte_ids[np.frombuffer(piece, np.uint8)].tolist(), -1]
        prev_pos = list(range(-1, len(piece)))
        next_pos = list(range(1, len(piece) + 2))

        def get_rank(pos: int) -> int | None:
            return (
                self._rank_of_pair.get(ids[pos] << 32 | ids[next_pos[pos]])
                if ids[pos] >= 0
                else None
            )

        heap = [
            (rank, pos)
            for pos in range(len(piece))
            if (rank := get_rank(pos)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) != rank:
                continue
            ids[pos], ids[next_pos[pos]] = int(self.vocabulary.merged_ids[rank]), -1
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for pair_pos in (prev_pos[pos], pos):
                if (rank := get_rank(pair_pos)) is not None:
                    heapq.heappush(heap, (rank, pair_pos))
        return np.array([id_ for id_ in ids if id_ >= 0], "<i4").tobytes()
