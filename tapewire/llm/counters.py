"""A sharded counter table that scales with the corpus and is never materialized on one node.

Each block of documents stores sparse counts for the cells it touched and sends each shard its
partial counts. A shard sums them and returns to each block the totals for those of its cells that
were touched more than once across the corpus. Nothing is broadcast, and even a hot cell costs a
shard only one entry per block.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tapewire.llm.arrays import RaggedArray, lengths_to_offsets, run_offsets

COUNTS_SCHEMA = "shard long, block long, gaps binary, counts binary"


class CounterTable(NamedTuple):
    shards: int
    shard_cells: int

    def cells(self, hashes: np.ndarray, row: int = 0, num_rows: int = 1) -> np.ndarray:
        """Map hashes to cell indices in one of the table's ``num_rows`` interleaved rows."""
        width = np.uint64(self.shards * self.shard_cells // num_rows)
        return (hashes % width).astype(np.int64) * num_rows + row

    def parts(self, block_id: int, cells: np.ndarray) -> list:
        """Return a block's partial counts as columns, with one row per shard it touched."""
        cells = np.sort(cells)
        cell_offsets = run_offsets(cells)
        shard_ids, cells = np.divmod(cells[cell_offsets[:-1]], self.shard_cells)
        shard_offsets = run_offsets(shard_ids)
        shard_ids = shard_ids[shard_offsets[:-1]]
        return [
            shard_ids,
            np.full(len(shard_ids), block_id),
            *_packed(RaggedArray(cells, shard_offsets), np.diff(cell_offsets)),
        ]

    def merged(self, partials: pa.Table) -> list:
        """Replace one shard's partial counts with totals, dropping cells whose total is one."""
        cells, counts = _decode_counts(partials)
        totals = np.zeros(self.shard_cells, np.uint32)
        # Cap each partial count at its share of the uint32 range so that totals cannot overflow.
        max_count = max(2, np.iinfo(np.uint32).max // cells.rows)
        np.add.at(totals, cells.values, np.minimum(counts, max_count).astype(np.uint32))
        counts = totals[cells.values].astype(np.int64)
        is_repeated = counts > 1
        return [
            partials["shard"],
            partials["block"],
            *_packed(cells.where(is_repeated), counts[is_repeated]),
        ]

    def totals(self, shard_totals: pa.Table, cells: np.ndarray) -> np.ndarray:
        """Look up the corpus-wide count of each of a block's cells in the shards' merged totals."""
        repeated_cells, counts = _decode_counts(shard_totals)
        shard_ids = np.repeat(shard_totals["shard"].to_numpy(), repeated_cells.lengths)
        global_cells = pa.array(shard_ids * self.shard_cells + repeated_cells.values)
        indices = pc.index_in(pa.array(cells), value_set=global_cells).fill_null(
            len(counts)
        )
        return np.append(counts, 1)[indices.to_numpy()]


def _packed(cells: RaggedArray, counts: np.ndarray) -> list[pa.Array]:
    """Encode counts and sorted cells as varints. Delta-encoded cells take about two bytes each."""
    deltas = np.diff(cells.values, prepend=0)
    row_starts = cells.offsets[:-1][cells.lengths > 0]
    deltas[row_starts] = cells.values[row_starts]
    return [
        encode_varints(RaggedArray(values, cells.offsets))
        for values in (deltas, counts)
    ]


def _decode_counts(encoded: pa.Table) -> tuple[RaggedArray, np.ndarray]:
    deltas = decode_varints(encoded["gaps"])
    prefix_sums = lengths_to_offsets(deltas.values)
    cells = prefix_sums[1:] - np.repeat(
        prefix_sums[deltas.offsets[:-1]], deltas.lengths
    )
    return RaggedArray(cells, deltas.offsets), decode_varints(encoded["counts"]).values


def encode_varints(numbers: RaggedArray) -> pa.Array:
    """Encode rows of non-negative integers as varints (7 bits per byte plus a continuation bit)."""
    values = numbers.values
    max_bytes = max(1, -(-int(values.max(initial=0)).bit_length() // 7))
    encoded = np.empty((len(values), max_bytes), np.uint8)
    is_used = np.ones((len(values), max_bytes), bool)
    sizes = np.ones(len(values), np.uint8)
    for byte_idx in range(max_bytes - 1):
        is_used[:, byte_idx + 1] = has_more = values > 0x7F
        encoded[:, byte_idx] = values.astype(np.uint8) & 0x7F | has_more * np.uint8(
            0x80
        )
        values = values >> 7
        sizes += has_more
    encoded[:, -1] = values
    return RaggedArray(
        encoded[is_used], lengths_to_offsets(sizes)[numbers.offsets]
    ).to_binary()


def decode_varints(column: pa.Array | pa.ChunkedArray) -> RaggedArray:
    data = RaggedArray.of_bytes(column)
    ends = np.flatnonzero(data.values < 0x80)
    values = data.values[ends].astype(np.int64)
    sizes = np.diff(ends, prepend=-1)
    pending, bytes_read = np.flatnonzero(sizes > 1), 1
    while len(pending):
        values[pending] = (
            values[pending] << 7 | data.values[ends[pending] - bytes_read] & 0x7F
        )
        bytes_read += 1
        pending = pending[sizes[pending] > bytes_read]
    return RaggedArray(values, np.searchsorted(ends, data.offsets))
