"""Spark job that finds duplicate token windows, independent of the tokenization.

Documents are hash-partitioned into blocks of bounded size. This is the only shuffle of the full
text, and all three passes reuse it:

1. Each block counts hashes in a sharded counter table to identify candidate duplicate windows.
2. Each block sends only the candidates' text to shards, which group them by exact match.
3. Each block receives the positions of its duplicate windows and removes them.

Identical windows must reach the same shard, but shuffling each window's text is expensive, so
adjacent windows are sent together as a passage. Passages are partitioned by their minimizer
(anchor), the smallest hash among a window's shorter n-grams (Roberts et al., 2004). Identical
windows always share a minimizer, and adjacent windows usually do.

Two measures limit shard skew from hot passages. Each block deduplicates its passages before the
shuffle, and windows with a frequent minimizer are partitioned individually by their own hash.

A very long text produces an oversized block. The first two passes process such a block in
overlapping chunks (stretches) of the normal block size, and the third works on spans rather than
on tokens.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from math import ceil
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, octet_length, pmod, xxhash64
from pyspark.sql.types import IntegralType, NullType

from tapewire.llm.arrays import (
    RaggedArray,
    to_list_array,
    run_start_mask,
    ranges_to_mask,
    ngram_hashes,
    find_true_runs,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    sliding_minimum,
)
from tapewire.llm.counters import (
    COUNTS_SCHEMA,
    CounterTable,
    decode_varints,
    encode_varints,
)
from tapewire.llm.exchange import Exchange, ShuffleTopology
from tapewire.llm.frames import PassthroughColumns, cast_to_string

# A task needs roughly 50x the block size in memory.
BLOCK_BYTES = 2**22

_MIN_BLOCK_BYTES = 2**18
_CELLS_PER_BYTE = 4
_BYTES_PER_PASSAGE = 128
# Below this much text per shuffled row, the per-row overhead costs more than a relay hop.
_BYTES_PER_ROW = 256
# Above this task count, multiple blocks share a task.
_TASK_COUNT_THRESHOLD = 1024
_BLOCKS_PER_TASK = 32
_HASH_BATCH_SIZE = 2**15
_MAX_ID = np.iinfo(np.int64).max

_RANGE_COUNTS_SCHEMA = f"{COUNTS_SCHEMA}, stretch long"
# A row with an empty ``text`` holds windows already identified as duplicates within their block.
_PASSAGES_SCHEMA = "shard long, block long, starts binary, windows binary, ids binary, sizes binary, text binary"
_DUPLICATES_SCHEMA = "shard long, block long, starts binary, windows binary"


class Tokens(NamedTuple):
    """Tokens for a batch of texts. Without ``starts`` and ``ends``, each token is one byte."""

    values: RaggedArray
    starts: np.ndarray | None = None
    ends: np.ndarray | None = None

    def byte_ranges(
        self, start: np.ndarray, stop: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return (
            (start, stop)
            if self.starts is None
            else (self.starts[start], self.ends[stop - 1])
        )


class WindowRuns(NamedTuple):
    """Runs of consecutive windows, each within one text and with its own partitioning hash."""

    starts: np.ndarray
    windows: np.ndarray
    routes: np.ndarray

    def take(self, selection: np.ndarray) -> WindowRuns:
        return WindowRuns(*(column[selection] for column in self))


class Spans(NamedTuple):
    """Sorted, non-overlapping position ranges that never cross a row boundary."""

    starts: np.ndarray
    ends: np.ndarray
    row_offsets: np.ndarray

    @classmethod
    def covering(
        cls, starts: np.ndarray, ends: np.ndarray, row_offsets: np.ndarray
    ) -> Spans:
        """Merge overlapping or adjacent ranges per row. Each range must lie within one row."""
        order = np.argsort(starts)
        starts = starts[order]
        ends = np.maximum.accumulate(ends[order])
        is_span_start = run_start_mask(np.searchsorted(row_offsets, starts, "right"))
        is_span_start[1:] |= starts[1:] > ends[:-1]
        return cls(starts[is_span_start], ends[np.roll(is_span_start, -1)], row_offsets)

    def totals(self) -> np.ndarray:
        """Return the number of covered positions in each row."""
        return np.diff(lengths_to_offsets(self.ends - self.starts)[self._by_row()])

    def cut_from(self, values: np.ndarray) -> RaggedArray:
        """Return each row's values with the spans removed."""
        remaining = values[~ranges_to_mask(self.starts, self.ends, len(values))]
        return RaggedArray(
            remaining, self.row_offsets - lengths_to_offsets(self.totals())
        )

    def to_lists(self) -> pa.Array:
        """Return a list of ``start``/``end`` structs per row, relative to the start of the row."""
        span_offsets = self._by_row()
        row_starts = np.repeat(self.row_offsets[:-1], np.diff(span_offsets))
        bounds = [self.starts - row_starts, self.ends - row_starts]
        return to_list_array(
            pa.StructArray.from_arrays(bounds, ["start", "end"]), span_offsets
        )

    def _by_row(self) -> np.ndarray:
        return np.searchsorted(self.starts, self.row_offsets)


@dataclass(frozen=True)
class RepeatSearch(ABC):
    """Strategy for finding windows of ``window`` tokens that duplicate an earlier window."""

    window: int

    added_columns: ClassVar[str]
    within_documents: ClassVar[bool]

    @abstractmethod
    def tokens(self, texts: RaggedArray) -> Tokens:
        """Tokenize the texts. Identical tokens must get the same value in every task."""

    @abstractmethod
    def token_starts(self, texts: RaggedArray) -> Sequence[int]:
        """Return each token's start byte offset, using far less memory than ``tokens``."""

    @abstractmethod
    def counted_cells(
        self, tokens: Tokens, runs: WindowRuns, table: CounterTable
    ) -> np.ndarray:
        """Return the counter cells a block increments, including each run's minimizer cell."""

    @abstractmethod
    def suspects(
        self, tokens: Tokens, runs: WindowRuns, table: CounterTable, get_counts
    ) -> WindowRuns:
        """Return the sub-runs that may be duplicates. ``get_counts`` looks up cell counts."""

    @abstractmethod
    def groups(self, passages: RaggedArray) -> np.ndarray:
        """Return a group ID per window. Windows share an ID if and only if they are identical."""

    @abstractmethod
    def results(
        self, texts: RaggedArray, text_column: pa.ChunkedArray, duplicate_ranges: tuple
    ) -> list:
        """Build the added columns from the starts and ends of the token ranges to remove."""

    def window_starts(self, offsets: np.ndarray) -> np.ndarray:
        """Return the start position of every window that fits within a single text."""
        return concat_ranges(
            offsets[:-1], np.maximum(np.diff(offsets) - self.window + 1, 0)
        )

    def stretches(
        self, texts: RaggedArray, chunk_bytes: int
    ) -> Iterator[tuple[int, RaggedArray]]:
        """Yield ``(token_offset, chunk)`` pairs, with chunks of about ``chunk_bytes`` bytes.

        Chunks overlap by ``window - 1`` tokens, so every window falls in exactly one chunk. A
        chunk has one row per text, which is empty if the text lies outside the chunk.
        """
        total_bytes = len(texts.values)
        num_chunks = round(total_bytes / chunk_bytes)
        if num_chunks < 2:
            yield 0, texts
            return
        starts = self.token_starts(texts)
        boundaries = {
            bisect_left(starts, total_bytes * i // num_chunks)
            for i in range(num_chunks + 1)
        }
        for token_offset, next_offset in pairwise(sorted(boundaries)):
            stop = next_offset + self.window - 1
            start = starts[token_offset]
            end = starts[stop] if stop < len(starts) else total_bytes
            yield token_offset, RaggedArray(
                texts.values[start:end], texts.offsets.clip(start, end) - start
            )


def remove_repeats(
    documents: DataFrame, search: RepeatSearch, key: str, text: str, block_bytes: int
) -> DataFrame:
    """Run the deduplication passes and return ``documents`` with the search's columns added."""
    if search.window < 1:
        raise ValueError("A window holds at least one token.")
    if not isinstance(
        documents.select(key).schema[0].dataType, IntegralType | NullType
    ):
        raise ValueError(
            f"The key {key} must be an integer, since it says which text came first."
        )
    documents = cast_to_string(documents, text)
    total_bytes = documents.agg(F.sum(octet_length(text))).first()[0] or 1
    passes = DedupPasses(documents, search, key, text, total_bytes, block_bytes)

    def run_stage(grouped, stage_fn, exchange: Exchange) -> GroupedData:
        return exchange.delivered(grouped.applyInArrow(stage_fn, exchange.schema))

    # Wrap the methods in lambdas because Spark would count ``self`` as an argument.
    counts = run_stage(
        passes.blocks(documents), lambda block: passes.count(block), passes.counts
    )
    totals = run_stage(
        counts, lambda partial_counts: passes.merge(partial_counts), passes.totals
    )
    with_totals = passes.blocks(documents).cogroup(totals)
    passages = run_stage(
        with_totals, lambda block, rows: passes.send(block, rows), passes.passages
    )
    duplicates = run_stage(passages, lambda rows: passes.settle(rows), passes.late)
    with_duplicates = passes.blocks(documents).cogroup(duplicates)
    schema = passes.carried.output.schema
    result_df = with_duplicates.applyInArrow(
        lambda block, rows: passes.cut(block, rows), schema
    )
    return passes.carried.restored(result_df)


class DedupPasses:
    """Executor-side steps for a corpus of ``total_bytes``. Each call handles one block or shard."""

    def __init__(
        self,
        documents: DataFrame,
        search: RepeatSearch,
        key: str,
        text: str,
        total_bytes: int,
        block_bytes: int,
    ):
        spark = documents.sparkSession
        num_cores = spark.sparkContext.defaultParallelism
        num_blocks = max(
            ceil(total_bytes / block_bytes),
            min(num_cores, total_bytes // _MIN_BLOCK_BYTES),
        )
        num_tasks = min(
            num_blocks,
            max(_TASK_COUNT_THRESHOLD, 2 * num_cores, num_blocks // _BLOCKS_PER_TASK),
        )
        self.network = topology = ShuffleTopology(
            num_blocks, block_bytes // _BYTES_PER_ROW, num_tasks
        )
        self.counts = Exchange(spark, topology, _RANGE_COUNTS_SCHEMA, "block", "shard")
        self.totals = Exchange(spark, topology, _RANGE_COUNTS_SCHEMA, "shard", "block")
        self.passages = Exchange(spark, topology, _PASSAGES_SCHEMA, "block", "shard")
        self.late = Exchange(spark, topology, _DUPLICATES_SCHEMA, "shard", "block")

        self.search = search
        self.block_bytes = block_bytes
        self.table = CounterTable(
            num_blocks, _CELLS_PER_BYTE * ceil(total_bytes / num_blocks)
        )
        self.crowd = max(2, block_bytes // _BYTES_PER_PASSAGE)
        self.carried = PassthroughColumns(documents, search.added_columns)
        self.key, self.text = self.carried.name_of(key), self.carried.name_of(text)

    def blocks(self, documents: DataFrame) -> GroupedData:
        partition_key = coalesce(col(self.key).cast("long"), xxhash64(self.text))
        block_id = pmod(xxhash64(partition_key), self.network.peers)
        blocks_df = self.carried.renamed(documents).withColumn("block", block_id)
        return self.network.grouped(blocks_df, "block")

    def count(self, block: pa.Table) -> pa.Table:
        block_id, batches = block["block"][0].as_py(), []
        for chunk_id, (_, texts) in enumerate(self._stretches(self._ordered(block))):
            tokens = self.search.tokens(texts)
            cells = self.search.counted_cells(
                tokens, self._anchored(tokens.values), self.table
            )
            columns = self.table.parts(block_id, cells)
            batches.append(
                self.counts.rows(*columns, np.full(len(columns[0]), chunk_id))
            )
        return self.counts.posted(*batches)

    def merge(self, counts: pa.Table) -> pa.Table:
        partial_counts = self.counts.opened(counts)
        return self.totals.posted(
            self.totals.rows(
                *self.table.merged(partial_counts), partial_counts["stretch"]
            )
        )

    def send(self, block: pa.Table, totals: pa.Table) -> pa.Table:
        block = self._ordered(block)
        counts = self.totals.opened(totals)
        block_id = block["block"][0].as_py()
        chunk_ids = counts["stretch"].to_numpy()
        doc_ids = block[self.key].cast(pa.int64()).fill_null(_MAX_ID).to_numpy()
        batches = []
        for chunk_id, (token_offset, texts) in enumerate(self._stretches(block)):
            batches += self._passages(
                block_id,
                token_offset,
                texts,
                doc_ids,
                counts.filter(chunk_ids == chunk_id),
            )
        return self.passages.posted(*batches)

    def settle(self, passages: pa.Table) -> pa.Table:
        rows = self.passages.opened(passages)
        shard_id = rows["shard"][0].as_py()
        has_text = pc.binary_length(rows["text"]).to_numpy() > 0
        local_duplicates = rows.filter(~has_text)
        rows = rows.filter(has_text)
        starts, windows = (
            decode_varints(rows["starts"]),
            decode_varints(rows["windows"]).values,
        )
        block_ids = np.repeat(rows["block"].to_numpy(), starts.lengths)
        doc_ids = RaggedArray.of_bytes(rows["ids"], np.int64).values
        sizes = decode_varints(rows["sizes"]).values
        texts = RaggedArray(
            RaggedArray.of_bytes(rows["text"]).values, lengths_to_offsets(sizes)
        )

        order = np.lexsort((starts.values, block_ids, doc_ids))
        starts, windows, block_ids, doc_ids = (
            c[order] for c in (starts.values, windows, block_ids, doc_ids)
        )
        is_duplicate = self._late(
            self._groups(texts.take(order), windows), np.repeat(doc_ids, windows)
        )

        offsets = lengths_to_offsets(windows)
        start, stop = find_true_runs(is_duplicate, offsets)
        passage_idx = np.searchsorted(offsets, start, "right") - 1
        order = np.argsort(block_ids[passage_idx], kind="stable")
        start = start[order]
        stop = stop[order]
        passage_idx = passage_idx[order]
        block_offsets = run_offsets(block_ids[passage_idx])
        duplicates = _encode_runs(
            starts[passage_idx] + start - offsets[passage_idx],
            stop - start,
            block_offsets,
        )
        target_blocks = block_ids[passage_idx][block_offsets[:-1]]
        return self.late.posted(
            self.late.rows(
                np.full(len(target_blocks), shard_id), target_blocks, *duplicates
            ),
            self.late.rows(
                *(local_duplicates[name] for name in self.late.rows.schema.names)
            ),
        )

    def cut(self, block: pa.Table, duplicates: pa.Table) -> pa.Table:
        block, duplicates = self._ordered(block), self.late.opened(duplicates)
        starts, windows = (
            decode_varints(duplicates[name]).values for name in ("starts", "windows")
        )
        duplicate_ranges = starts, starts + windows + self.search.window - 1
        columns = self.search.results(
            RaggedArray.of_bytes(block[self.text]), block[self.text], duplicate_ranges
        )
        return pa.Table.from_batches([self.carried.batch(block, columns)])

    def _ordered(self, block: pa.Table) -> pa.Table:
        """Sort the block deterministically so that token positions are the same in every pass."""
        return block.sort_by([(self.key, "ascending"), (self.text, "ascending")])

    def _stretches(self, block: pa.Table) -> Iterator[tuple[int, RaggedArray]]:
        return self.search.stretches(
            RaggedArray.of_bytes(block[self.text]), self.block_bytes
        )

    def _passages(
        self,
        block_id: int,
        token_offset: int,
        texts: RaggedArray,
        doc_ids: np.ndarray,
        counts: pa.Table,
    ) -> list[pa.RecordBatch]:
        """Build the shuffle batches for the chunk that starts at ``token_offset`` in its block."""
        tokens = self.search.tokens(texts)

        def get_counts(cells: np.ndarray) -> np.ndarray:
            return self.table.totals(counts, cells)

        def get_doc_ids(runs: WindowRuns) -> np.ndarray:
            return doc_ids[
                np.searchsorted(tokens.values.offsets, runs.starts, "right") - 1
            ]

        def get_text(runs: WindowRuns) -> RaggedArray:
            stops = runs.starts + runs.windows + self.search.window - 1
            return _gather_byte_ranges(
                texts.values, *tokens.byte_ranges(runs.starts, stops)
            )

        def split_duplicates(runs: WindowRuns) -> tuple[WindowRuns, WindowRuns]:
            group_ids = (
                get_text(runs).to_binary().dictionary_encode().indices.to_numpy()
            )
            is_duplicate = self._late(group_ids, get_doc_ids(runs))
            return runs.take(~is_duplicate), runs.take(is_duplicate)

        runs = self.search.suspects(
            tokens, self._anchored(tokens.values), self.table, get_counts
        )
        runs, duplicates = split_duplicates(runs)
        is_hot = get_counts(self.table.cells(runs.routes)) >= self.crowd
        hot_windows, hot_duplicates = split_duplicates(
            self._singly(tokens.values, runs.take(is_hot))
        )
        runs, duplicates = _concat_runs(runs.take(~is_hot), hot_windows), _concat_runs(
            duplicates, hot_duplicates
        )

        shard_ids = (mix64(runs.routes) % np.uint64(self.table.shards)).astype(np.int64)
        order = np.argsort(shard_ids, kind="stable")
        runs, row_offsets = runs.take(order), run_offsets(shard_ids[order])
        text = get_text(runs)
        candidate_batch = self.passages.rows(
            shard_ids[order][row_offsets[:-1]],
            np.full(len(row_offsets) - 1, block_id),
            *_encode_runs(token_offset + runs.starts, runs.windows, row_offsets),
            RaggedArray(get_doc_ids(runs), row_offsets).to_binary(),
            encode_varints(RaggedArray(text.lengths, row_offsets)),
            RaggedArray(text.values, text.offsets[row_offsets]).to_binary(),
        )
        single_row_offsets = np.array([0, len(duplicates.starts)])
        local_duplicates = _encode_runs(
            token_offset + duplicates.starts, duplicates.windows, single_row_offsets
        )
        return [
            candidate_batch,
            self.passages.rows(
                [block_id], [block_id], *local_duplicates, [b""], [b""], [b""]
            ),
        ]

    def _groups(self, passages: RaggedArray, windows: np.ndarray) -> np.ndarray:
        """Return each window's group ID, processing a passage sent by several blocks only once."""
        encoded = passages.to_binary().dictionary_encode()
        distinct = RaggedArray.of_bytes(encoded.dictionary)
        codes = encoded.indices.to_numpy()
        distinct_windows = np.zeros(distinct.rows, np.int64)
        distinct_windows[codes] = windows
        return self.search.groups(distinct)[
            concat_ranges(lengths_to_offsets(distinct_windows)[codes], windows)
        ]

    def _late(self, group_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """Flag items that duplicate an earlier item in their group. Expects corpus order."""
        positions = np.arange(len(group_ids))
        first_by_group = np.full(group_ids.max(initial=0) + 1, len(group_ids))
        np.minimum.at(first_by_group, group_ids, positions)
        first_seen = first_by_group[group_ids]
        return (
            positions > first_seen
            if self.search.within_documents
            else doc_ids > doc_ids[first_seen]
        )

    def _anchored(self, tokens: RaggedArray) -> WindowRuns:
        """Group all windows into runs that share a minimizer, at most ``window`` per run."""
        window, values = self.search.window, tokens.values
        ngram_size = max(1, window * 2 // 5)
        num_windows = max(len(values) - window + 1, 0)
        minimizers = np.empty(num_windows, np.uint64)
        for i in range(0, num_windows, _HASH_BATCH_SIZE):
            hashes = ngram_hashes(
                values[i : i + _HASH_BATCH_SIZE + window - 1], ngram_size
            )
            minimizers[i : i + _HASH_BATCH_SIZE] = sliding_minimum(
                hashes, window - ngram_size + 1
            )

        valid_starts = tokens.offsets[:-1][tokens.lengths >= window]
        valid_stops = tokens.offsets[1:][tokens.lengths >= window] - window + 1
        is_valid = ranges_to_mask(valid_starts, valid_stops, num_windows)
        starts, ends = find_true_runs(
            is_valid,
            np.append(np.flatnonzero(run_start_mask(minimizers)), valid_starts),
        )
        num_splits = (ends - starts + window - 1) // window
        ends = np.repeat(ends, num_splits)
        starts = (
            np.repeat(starts, num_splits)
            + concat_ranges(np.zeros_like(num_splits), num_splits) * window
        )
        return WindowRuns(
            starts, np.minimum(ends - starts, window), mix64(minimizers[starts])
        )

    def _singly(self, tokens: RaggedArray, runs: WindowRuns) -> WindowRuns:
        """Explode runs into single-window runs, each partitioned by the hash of its full window."""
        token_counts = runs.windows + self.search.window - 1
        hashes = ngram_hashes(
            tokens.values[concat_ranges(runs.starts, token_counts)], self.search.window
        )
        starts = concat_ranges(runs.starts, runs.windows)
        partition_hashes = hashes[
            concat_ranges(lengths_to_offsets(token_counts)[:-1], runs.windows)
        ]
        return WindowRuns(starts, np.ones_like(starts), partition_hashes)


def _concat_runs(first: WindowRuns, second: WindowRuns) -> WindowRuns:
    return WindowRuns(*(np.concatenate(columns) for columns in zip(first, second)))


def _encode_runs(
    starts: np.ndarray, windows: np.ndarray, row_offsets: np.ndarray
) -> list[pa.Array]:
    return [
        encode_varints(RaggedArray(starts, row_offsets)),
        encode_varints(RaggedArray(windows, row_offsets)),
    ]


def _gather_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> RaggedArray:
    """Copy possibly overlapping byte ranges, in batches to keep the index arrays small."""
    lengths, batch_size = ends - starts, 2**12
    batches = [
        data[concat_ranges(starts[i : i + batch_size], lengths[i : i + batch_size])]
        for i in range(0, len(starts), batch_size)
    ]
    return RaggedArray(
        np.concatenate([data[:0], *batches]), lengths_to_offsets(lengths)
    )
