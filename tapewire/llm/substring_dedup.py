"""Word-level exact substring deduplication with a count-min sketch prefilter.

Each block of documents counts its windows in a count-min sketch (Cormode and Muthukrishnan,
2005), and the per-block sketches are merged. A sketch never underestimates, so a window with an
estimated count of one is unique and can be skipped. A second pass groups the remaining windows by
their exact words, so sketch collisions cost time but never change the result.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tapewire.llm.arrays import (
    RaggedArray,
    ngram_hashes,
    find_true_runs,
    mix64,
    to_single_chunk,
)
from tapewire.llm.counters import CounterTable
from tapewire.llm.repeats import (
    BLOCK_BYTES,
    RepeatSearch,
    WindowRuns,
    Spans,
    Tokens,
    remove_repeats,
)
from tapewire.llm.words import WordSpans, non_whitespace_mask


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 20,
    *,
    depth: int = 2,
    key: str = "doc_id",
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs earlier in the corpus.

    "Earlier" means in a document with a smaller integer key, or starting at an earlier position in
    the same document. Duplicates are detected on the original input. Words are compared without
    normalization, ignoring the whitespace between them. The sketch has ``depth`` rows, and its
    width scales with the corpus size.

    Adds ``kept_text`` (removed words are dropped with their trailing whitespace), ``n_words``,
    ``n_removed`` and ``removed_spans`` (word offsets, end-exclusive), replacing any existing
    columns with these names. A null text has no words and stays null. Texts shorter than a window
    are unchanged, and long texts are searched in full, in overlapping chunks of about
    ``block_bytes``. Rows with the same key are ordered by text, so duplicate rows are also
    deduplicated against each other; null keys sort last. Empty input produces an empty DataFrame.
    """
    return remove_repeats(
        documents, _WordSketchSearch(window, depth), key, text, block_bytes
    )


@dataclass(frozen=True)
class _WordSketchSearch(RepeatSearch):
    depth: int

    added_columns = (
        "kept_text string, n_words long, n_removed long, "
        "removed_spans array<struct<start: long, end: long>>"
    )
    within_documents = True

    def tokens(self, texts: RaggedArray) -> Tokens:
        words = WordSpans.between_blanks(texts)
        return Tokens(words.hashes(), words.starts, words.ends)

    def token_starts(self, texts: RaggedArray) -> np.ndarray:
        return find_true_runs(non_whitespace_mask(texts.values), texts.offsets)[0]

    def counted_cells(
        self, tokens: Tokens, runs: WindowRuns, table: CounterTable
    ) -> np.ndarray:
        _, cells = self._sketch_cells(tokens.values, table)
        return np.concatenate([cells.ravel(), table.cells(runs.routes)])

    def suspects(
        self, tokens: Tokens, runs: WindowRuns, table: CounterTable, get_counts
    ) -> WindowRuns:
        starts, cells = self._sketch_cells(tokens.values, table)
        estimates = get_counts(cells.ravel()).reshape(cells.shape).min(axis=0)
        is_candidate = np.zeros(len(tokens.values.values), bool)
        is_candidate[starts[estimates > 1]] = True
        start, stop = find_true_runs(is_candidate, runs.starts)
        run_idx = np.searchsorted(runs.starts, start, "right") - 1
        return WindowRuns(start, stop - start, runs.routes[run_idx])

    def _sketch_cells(
        self, words: RaggedArray, table: CounterTable
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the window start positions and their cells in each row of the sketch."""
        starts = self.window_starts(words.offsets)
        hashes = ngram_hashes(words.values, self.window)[starts]
        cells = [
            table.cells(mix64(hashes, row), row, self.depth)
            for row in range(self.depth)
        ]
        return starts, np.stack(cells)

    def groups(self, passages: RaggedArray) -> np.ndarray:
        words = WordSpans.between_blanks(passages)
        starts = self.window_starts(words.offsets)
        if not len(starts):
            return starts
        windows = sliding_window_view(words.codes, self.window)[starts]
        window_keys = RaggedArray(
            windows.ravel(), np.arange(len(starts) + 1) * self.window
        )
        return window_keys.to_binary().dictionary_encode().indices.to_numpy()

    def results(
        self, texts: RaggedArray, text_column: pa.ChunkedArray, duplicate_ranges: tuple
    ) -> list:
        starts = np.append(self.token_starts(texts), len(texts.values))
        removed_spans = Spans.covering(
            *duplicate_ranges, np.searchsorted(starts, texts.offsets)
        )
        text_ends = texts.offsets[
            np.searchsorted(removed_spans.row_offsets, removed_spans.starts, "right")
        ]
        byte_ends = np.minimum(starts[removed_spans.ends], text_ends)
        kept_text = Spans(
            starts[removed_spans.starts], byte_ends, texts.offsets
        ).cut_from(texts.values)
        kept_text = kept_text.to_binary().view(pa.large_string())
        return [
            pc.if_else(to_single_chunk(text_column).is_valid(), kept_text, None),
            np.diff(removed_spans.row_offsets),
            removed_spans.totals(),
            removed_spans.to_lists(),
        ]
