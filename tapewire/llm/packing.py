"""Multi-dimensional bin packing of examples into training sequences.

A sequence is a bin with three capacities: tokens, segments and loss tokens. Bins are filled one at
a time using the dot-product heuristic (Panigrahy et al., 2011): the next piece is the one whose
demand vector best aligns with the remaining capacity, so that no capacity is exhausted long before
the others. Each task packs its own partition one batch at a time, so there is no shuffle and no
skew from any one source.
"""

from collections.abc import Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tapewire.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges
from tapewire.llm.bpe import Encoder
from tapewire.llm.frames import OutputSchema, slice_batches
from tapewire.llm.pretokenize import Pretokenizer
from tapewire.llm.vocabulary import Vocabulary

# The low bits of a sequence id are a per-partition counter; the high bits hold the partition id.
_SEQUENCE_BITS = 36


class SequenceLimits(NamedTuple):
    """Per-sequence capacity limits. With the defaults, only the token limit is binding."""

    tokens: int = 1024
    segments: int = 1024
    loss_tokens: int = 1024


class Piece(NamedTuple):
    example: int
    start: int
    length: int
    loss_tokens: int
    sequence: int
    offset: int


def pack_sequences(
    examples: DataFrame,
    vocabulary: Vocabulary,
    limits: SequenceLimits = SequenceLimits(),
    *,
    end_id: int = 0,
    min_cut: int | None = None,
    key: str = "doc_id",
    text: str = "text",
    prompt: str | None = None,
) -> DataFrame:
    """Tokenize examples and pack them into sequences, returning one row per piece.

    An example consists of its ``prompt`` (if that column is given), its ``text`` and ``end_id``.
    All tokens except the prompt contribute to the loss. By default, an example is split only if it
    does not fit in an empty sequence. If ``min_cut`` is set, a gap of at least that many tokens
    where no piece fits is filled with a prefix of another piece, which suits plain documents.

    The output columns are the key, ``start`` (token offset within the example), ``length``,
    ``loss_tokens`` (number of trailing tokens that contribute to the loss), ``ids`` (little-endian
    unsigned 32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset`` (position within the
    sequence, contiguous from 0).

    Null or empty text is encoded as just the end id. Null keys are passed through, and duplicate
    rows are packed once per occurrence. Ties between pieces go to the earlier example. Other
    columns are ignored, and empty input produces no pieces. A sequence never spans tasks, so a
    task retry replaces whole sequences.
    """
    if min(limits) < 1 or (min_cut is not None and min_cut < 1):
        raise ValueError("The limits and min_cut must be at least 1.")
    spark = examples.sparkSession
    pretokenizer = Pretokenizer()
    output = OutputSchema(
        spark,
        f"key {examples.select(key).schema[0].dataType.simpleString()}, start long, length long, "
        "loss_tokens long, ids binary, doc_tokens long, sequence_id long, offset long",
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary, pretokenizer)
        next_sequence_id = TaskContext.get().partitionId() << _SEQUENCE_BITS
        for batch in slice_batches(batches, ["prompt", "text"]):
            prompts, texts = (
                encoder.encode(RaggedArray.of_bytes(batch[c]))
                for c in ("prompt", "text")
            )
            tokens = _concat_example_tokens(prompts, texts, end_id)
            pieces = place(tokens.lengths, prompts.lengths, limits, min_cut)
            example, start, length, loss_tokens, sequence, offset = np.array(pieces).T
            token_ids = tokens.values[
                concat_ranges(tokens.offsets[example] + start, length)
            ]
            yield output(
                batch["key"].take(example),
                start,
                length,
                loss_tokens,
                RaggedArray(token_ids, lengths_to_offsets(length)).to_binary(),
                tokens.lengths[example],
                next_sequence_id + sequence,
                offset,
            )
            next_sequence_id += pieces[-1].sequence + 1

    input_df = examples.select(
        col(key).alias("key"),
        (col(prompt) if prompt else lit(None)).cast("string").alias("prompt"),
        col(text).cast("string").alias("text"),
    )
    return input_df.mapInArrow(pack_partition, output.schema).withColumnRenamed(
        "key", key
    )


def _concat_example_tokens(
    prompts: RaggedArray, texts: RaggedArray, end_id: int
) -> RaggedArray:
    offsets = lengths_to_offsets(prompts.lengths + texts.lengths + 1)
    token_ids = np.full(offsets[-1], end_id, "<u4")
    token_ids[concat_ranges(offsets[:-1], prompts.lengths)] = prompts.values
    token_ids[concat_ranges(offsets[:-1] + prompts.lengths, texts.lengths)] = (
        texts.values
    )
    return RaggedArray(token_ids, offsets)


def place(
    lengths: np.ndarray,
    prompt_lengths: np.ndarray,
    limits: SequenceLimits,
    min_cut: int | None = None,
) -> list[Piece]:
    """Pack one batch of examples. Return pieces in sequence order, numbering sequences from 0."""
    pending = _PendingPieces()
    total_demand = np.zeros(3)
    for example, start, length, loss_tokens in _split_to_fit(
        lengths, prompt_lengths, limits
    ):
        pending.put(example, start, length, loss_tokens)
        total_demand += (length, 1, loss_tokens)
    capacity = np.array(limits)
    # Weight each capacity by the batch's demand for it, so the scarcest one dominates the score.
    weights = total_demand / capacity**3.0
    pieces: list[Piece] = []
    sequence, remaining = 0, capacity.copy()
    while pending.queues:
        length, loss_tokens = pending.best(weights * remaining, remaining)
        prefix_length, prefix_loss_tokens = _longest_fitting_prefix(
            length, loss_tokens, remaining[0], remaining[2]
        )
        fully_fits = prefix_length == length and remaining[1]
        if fully_fits or (min_cut and remaining[1] and prefix_length >= min_cut):
            example, start = pending.take(length, loss_tokens)
            pieces.append(
                Piece(
                    example,
                    start,
                    prefix_length,
                    prefix_loss_tokens,
                    sequence,
                    limits.tokens - remaining[0],
                )
            )
            remaining -= (prefix_length, 1, prefix_loss_tokens)
            if not fully_fits:
                pending.put(
                    example,
                    start + prefix_length,
                    length - prefix_length,
                    loss_tokens - prefix_loss_tokens,
                )
        if not (fully_fits and remaining[0]):
            sequence = sequence + 1
            remaining = capacity.copy()
    return pieces


class _PendingPieces:
    """Pending pieces in one heap per distinct demand, so selection cost ignores queue depth."""

    def __init__(self):
        self.queues: dict[tuple[int, int], tuple[int, list]] = {}
        # One column per queue: its three demands and the index of the example at its head.
        self._table = np.empty((4, 64), np.int64)

    def put(self, example: int, start: int, length: int, loss_tokens: int) -> None:
        column, queue = self.queues.setdefault(
            (length, loss_tokens), (len(self.queues), [])
        )
        heappush(queue, (example, start))
        if column == self._table.shape[1]:
            self._table = np.tile(self._table, 2)
        self._table[:, column] = length, 1, loss_tokens, queue[0][0]

    def take(self, length: int, loss_tokens: int) -> tuple[int, int]:
        column, queue = self.queues[length, loss_tokens]
        entry = heappop(queue)
        if queue:
            self._table[3, column] = queue[0][0]
            return entry
        self._table[:, column] = last_column = self._table[
            :, len(self.queues) - 1
        ].tolist()
        self.queues[last_column[0], last_column[2]] = (
            column,
            self.queues[last_column[0], last_column[2]][1],
        )
        del self.queues[length, loss_tokens]
        return entry

    def best(self, weights: np.ndarray, remaining: np.ndarray) -> tuple[int, int]:
        """Return the (length, loss tokens) with the top dot product, preferring pieces that fit."""
        table = self._table[:, : len(self.queues)]
        scores = weights @ table[:3]
        fits = (table[:3] <= remaining[:, None]).all(axis=0)
        if fits.any():
            scores[~fits] = -1
        tied_columns = np.flatnonzero(scores == scores.max())
        length, _, loss_tokens, _ = table[
            :, tied_columns[table[3, tied_columns].argmin()]
        ].tolist()
        return length, loss_tokens


def _split_to_fit(
    lengths: np.ndarray, prompt_lengths: np.ndarray, limits: SequenceLimits
) -> Iterator[tuple[int, int, int, int]]:
    """Split examples to fit an empty sequence, yielding (example, start, length, loss tokens)."""
    for example, (length, prompt_length) in enumerate(
        zip(lengths.tolist(), prompt_lengths.tolist())
    ):
        start, loss_tokens = 0, length - prompt_length
        while start < length:
            prefix_length, prefix_loss_tokens = _longest_fitting_prefix(
                length - start, loss_tokens, limits.tokens, limits.loss_tokens
            )
            yield example, start, prefix_length, prefix_loss_tokens
            start = start + prefix_length
            loss_tokens = loss_tokens - prefix_loss_tokens


def _longest_fitting_prefix(
    length: int, loss_tokens: int, max_tokens: int, max_loss_tokens: int
) -> tuple[int, int]:
    """Return the length and loss token count of the longest prefix of a piece that fits.

    Only the piece's last ``loss_tokens`` tokens contribute to the loss.
    """
    prefix_length = min(length, max_tokens, length - loss_tokens + max_loss_tokens)
    return prefix_length, max(0, prefix_length - (length - loss_tokens))
