"""Byte-level exact substring deduplication across documents, using a depth-limited suffix sort.

Suffixes are sorted by their first ``length`` bytes only, using most-significant-digit (MSD) radix
sort. The groups still tied after the last pass are exactly the duplicate substrings.
The sort is sharded by minimizer. A suffix whose minimizer occurs only once in the corpus is
already known to be unique, so it is never shuffled.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tapewire.llm.arrays import RaggedArray, run_start_mask
from tapewire.llm.counters import CounterTable
from tapewire.llm.repeats import (
    BLOCK_BYTES,
    RepeatSearch,
    WindowRuns,
    Spans,
    Tokens,
    remove_repeats,
)


def remove_repeated_bytes(
    documents: DataFrame,
    length: int = 50,
    *,
    key: str = "doc_id",
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every ``length``-byte substring that also occurs in a document with a smaller key.

    Texts are treated as UTF-8 bytes, matches never cross document boundaries, and duplicates are
    detected on the original input. Adds ``kept_bytes`` (binary, since a removal may split a
    multi-byte character), ``n_bytes``, ``n_removed`` and ``removed_spans`` (merged byte ranges,
    end-exclusive), replacing any existing columns with these names.

    A null text is treated as empty. Texts shorter than ``length`` are unchanged, and long texts
    are searched in full, in overlapping chunks of about ``block_bytes``. Duplicates within a
    document, or between rows with the same integer key, are kept. Null keys are all treated as the
    largest possible key. Empty input produces an empty DataFrame.
    """
    return remove_repeats(documents, _SuffixArraySearch(length), key, text, block_bytes)


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes. None may be shorter.

    Returns the sort order, as indices into ``starts``, and a mask marking the first suffix in each
    group of equal suffixes. A radix digit is as many bytes as fit in 64 bits alongside the group
    ID. Each pass drops singleton groups and sorts only the groups whose digits differ.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, ">u8", padded, strides=(1,))
    digit_bytes = (64 - len(starts).bit_length()) // 8
    order = np.arange(len(starts))
    is_group_start = order == 0
    active = order.copy()
    for offset in range(0, depth, digit_bytes):
        digit_bits = np.uint64(8 * min(digit_bytes, depth - offset))
        suffixes = order[active]
        is_start = is_group_start[active]
        group_ids = np.cumsum(is_start)
        keys = uint64_view[starts[suffixes] + offset].astype(np.uint64) >> (
            np.uint64(64) - digit_bits
        )
        keys |= group_ids.view(np.uint64) << digit_bits

        needs_sort = np.zeros(len(active) + 1, bool)
        needs_sort[group_ids[run_start_mask(keys) & ~is_start]] = True
        unsorted_idx = np.flatnonzero(needs_sort[group_ids])
        sorted_idx = unsorted_idx[np.argsort(keys[unsorted_idx])]
        order[active[unsorted_idx]], keys[unsorted_idx] = (
            suffixes[sorted_idx],
            keys[sorted_idx],
        )

        is_group_start[active] = is_start = run_start_mask(keys)
        active = active[~(is_start & np.append(is_start[1:], True))]
    return order, is_group_start


@dataclass(frozen=True)
class _SuffixArraySearch(RepeatSearch):
    added_columns = (
        "kept_bytes binary, n_bytes long, n_removed long, "
        "removed_spans array<struct<start: long, end: long>>"
    )
    within_documents = False

    def tokens(self, texts: RaggedArray) -> Tokens:
        return Tokens(texts)

    def token_starts(self, texts: RaggedArray) -> range:
        return range(len(texts.values))

    def counted_cells(
        self, tokens: Tokens, runs: WindowRuns, table: CounterTable
    ) -> np.ndarray:
        return table.cells(runs.routes)

    def suspects(
        self, tokens: Tokens, runs: WindowRuns, table: CounterTable, get_counts
    ) -> WindowRuns:
        return runs.take(get_counts(table.cells(runs.routes)) > 1)

    def groups(self, passages: RaggedArray) -> np.ndarray:
        starts = self.window_starts(passages.offsets)
        order, is_group_start = sort_suffixes(passages.values, starts, self.window)
        group_ids = np.empty(len(starts), np.int64)
        group_ids[order] = np.cumsum(is_group_start)
        return group_ids

    def results(
        self, texts: RaggedArray, text_column: pa.ChunkedArray, duplicate_ranges: tuple
    ) -> list:
        removed_spans = Spans.covering(*duplicate_ranges, texts.offsets)
        kept_bytes = removed_spans.cut_from(texts.values).to_binary()
        return [
            kept_bytes,
            texts.lengths,
            removed_spans.totals(),
            removed_spans.to_lists(),
        ]
