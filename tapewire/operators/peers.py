"""Find the peers whose daily returns are most correlated with each symbol's.

All symbol pairs are compared without materializing a row per pair. Each symbol's returns are
collected into one row, whose size is bounded by the calendar. Symbols are hash-partitioned into
blocks, and each block is written once. A cross join reads the blocks from storage, so no copies
are shuffled. A task correlates one tile (a pair of blocks) at a time with a few matrix products,
and emits only each symbol's top peers across all its tiles. Computation is quadratic in the number
of symbols, but the volume of data shuffled or written is not.

Few pairs can displace a task's current top peers. Every pair is therefore prefiltered in float32,
and pruned only if it misses the threshold by more than the rounding error bound.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    lit,
    pmod,
    size,
    struct,
    unix_date,
    xxhash64,
)

from tapewire.folders import materialize
from tapewire.operators.bars import add_daily_returns
from tapewire.operators.grouping import get_top_n_per_group
from tapewire.operators.performance import NORMAL_PRICE_RATIO_RANGE

# Minimum overlap between a symbol and a peer. It must also cover at least half the symbol's days.
MIN_SHARED_DAYS = 10

_PEERS_SCHEMA = "symbol STRING, peer STRING, shared_days BIGINT, correlation DOUBLE"
_DECIMALS = 9
# A variance below this fraction of its sum of squares may be nothing but rounding error.
_UNSTABLE_VARIANCE_THRESHOLD = 1e-4
# Maximum number of tasks that search for one symbol's peers. Each emits its own top peers.
_LANES = 8
# Tiles are processed in strips of this many symbols so that each strip fits in the CPU cache.
_STRIP_SIZE = 128
# float32 is reliable when the variance exceeds this fraction of its sum of squares and is far from
# underflow. The correlation error is then less than _FLOAT32_ERROR_BOUND per day summed.
_ROUGH_VARIANCE, _ROUGH_UNDERFLOW = 1 / 8, 1e-15
_FLOAT32_ERROR_BOUND = 64 * float(np.finfo(np.float32).eps)
# Lower than any correlation, so every peer qualifies until a symbol's top-N list is full.
_NO_THRESHOLD = -2.0


class _Moves(NamedTuple):
    """Symbol-by-day return matrices. Missing returns are NaN in ``ratios`` and 0 in the others."""

    ratios: np.ndarray
    has: np.ndarray
    centred: np.ndarray
    squares: np.ndarray

    def take(self, rows: np.ndarray) -> "_Moves":
        return _Moves(*(matrix[rows] for matrix in self))

    def rough(self, days: np.ndarray) -> list[np.ndarray]:
        """Return ``has``, ``centred`` and ``squares`` as float32 for the given day indices."""
        return [matrix.astype(np.float32).take(days, axis=1) for matrix in self[1:]]


def find_top_correlated_peers(
    bars: DataFrame, count: int = 5, block_size: int = 1024
) -> DataFrame:
    """Return each symbol's top ``count`` peers by Pearson correlation of returns on shared days.

    Outlier returns that indicate splits or bad prices are excluded, as are pairs in which either
    series is constant. Correlations are compared to nine decimals, with ties broken by peer symbol
    in ascending order.
    """
    ratio = col("price_ratio")
    series = materialize(
        add_daily_returns(bars)
        .where(ratio.between(*NORMAL_PRICE_RATIO_RANGE))
        .groupBy("symbol")
        .agg(
            collect_list(struct(unix_date("trade_date").alias("day"), ratio)).alias(
                "moves"
            )
        )
        .select("symbol", "moves.day", "moves.price_ratio")
        .where((size("day") >= MIN_SHARED_DAYS) & (array_min(ratio) < array_max(ratio)))
    )
    num_blocks = max(math.ceil(series.count() / block_size), 1)
    bucketed = series.withColumn(
        "block", pmod(xxhash64("symbol"), lit(num_blocks)).cast("int")
    )
    grouped = bucketed.repartitionById(num_blocks, "block").groupBy("block")
    blocks = materialize(
        grouped.applyInArrow(_serialize_block, "block INT, series BINARY")
    )

    # Spark streams the left side of the join while each task buffers a few right-side blocks.
    peer_blocks = blocks.toDF("peer_block", "peer_series").coalesce(_LANES)
    tiles = peer_blocks.crossJoin(blocks.hint("shuffle_replicate_nl"))
    candidates = tiles.mapInArrow(
        lambda batches: _find_top_peers_in_tiles(batches, count), _PEERS_SCHEMA
    )
    rank_order = [F.round("correlation", _DECIMALS).desc(), "peer"]
    top_peers = get_top_n_per_group(candidates, ["symbol"], rank_order, count)
    return top_peers.select("symbol", "place", "peer", "shared_days", "correlation")


def _serialize_block(block: pa.Table) -> pa.Table:
    """Sort a block by symbol and serialize it into a single row in Arrow IPC format."""
    series = block.drop_columns("block").sort_by("symbol")
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, series.schema) as writer:
        writer.write_table(series)
    return pa.table(
        {"block": block["block"][:1], "series": [sink.getvalue().to_pybytes()]}
    )


def _deserialize_block(serialized: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(serialized.as_py()).read_all()


def _find_top_peers_in_tiles(
    batches: Iterator[pa.RecordBatch], count: int
) -> Iterator[pa.RecordBatch]:
    top_by_block: dict[int, pa.Table] = {}
    for batch in batches:
        for peer_block, peer_series, block, series in zip(*batch.columns):
            symbols = _deserialize_block(series)
            current_top = top_by_block.get(block.as_py())
            thresholds = _get_correlation_thresholds(current_top, len(symbols), count)
            candidates = _select_top_peers(
                symbols,
                _deserialize_block(peer_series),
                block == peer_block,
                count,
                thresholds,
            )
            if candidates:
                merged = (
                    candidates
                    if current_top is None
                    else pa.concat_tables([current_top, candidates])
                )
                top_by_block[block.as_py()] = _leading(merged, count)
    for candidates in top_by_block.values():
        yield from candidates.drop_columns(["row", "rounded"]).to_batches()


def _leading(candidates: pa.Table, count: int) -> pa.Table:
    sort_keys = [("row", "ascending"), ("rounded", "descending"), ("peer", "ascending")]
    ranked = candidates.sort_by(sort_keys)
    rows = ranked["row"].to_numpy()
    return ranked.filter(np.arange(len(rows)) - np.searchsorted(rows, rows) < count)


def _get_correlation_thresholds(
    current_top: pa.Table | None, num_symbols: int, count: int
) -> np.ndarray:
    """Return the correlation a new peer must reach for each symbol: that of its ``count``-th peer."""
    thresholds = np.full(num_symbols, _NO_THRESHOLD)
    if current_top is not None:
        rows = current_top["row"].to_numpy()
        is_last = np.arange(len(rows)) - np.searchsorted(rows, rows) == count - 1
        thresholds[rows[is_last]] = current_top["rounded"].to_numpy()[is_last]
    return thresholds


def _select_top_peers(
    symbols: pa.Table,
    peers: pa.Table,
    same_block: bool,
    count: int,
    thresholds: np.ndarray,
) -> pa.Table | None:
    days = np.union1d(
        *(pa.array(_flatten_column(side, "day")).unique() for side in (symbols, peers))
    )
    symbol_returns = _pivot_by_day(symbols, days)
    peer_returns = _pivot_by_day(peers, days)
    min_shared_days = np.maximum(
        symbol_returns.has.sum(axis=1, keepdims=True) / 2, MIN_SHARED_DAYS
    )
    selected = []
    for rows, columns in _iter_candidate_pairs(
        symbol_returns, peer_returns, min_shared_days, thresholds
    ):
        ours = symbol_returns.take(rows)
        theirs = peer_returns.take(columns)
        shared_days = ours.has @ theirs.has.T
        is_eligible = shared_days >= min_shared_days[rows]
        if same_block:
            is_eligible &= rows[:, None] != columns
        correlations = _correlations(ours, theirs, shared_days, is_eligible)
        scores = np.fmax(correlations.round(_DECIMALS), -np.inf)
        for _ in range(count):
            # argmax returns the first maximum, so ties go to the peer symbol that sorts first.
            top_idx = np.arange(len(rows)), scores.argmax(axis=1)
            selected.append(
                (
                    rows,
                    columns[top_idx[1]],
                    scores[top_idx],
                    shared_days[top_idx],
                    correlations[top_idx],
                )
            )
            scores[top_idx] = -np.inf
    if not selected:
        return None

    rows, columns, rounded, shared_days, correlations = map(
        np.concatenate, zip(*selected)
    )
    candidates = {
        "row": rows,
        "rounded": rounded,
        "symbol": symbols["symbol"].take(rows),
        "peer": peers["symbol"].take(columns),
        "shared_days": shared_days.astype(np.int64),
        "correlation": correlations,
    }
    return pa.table(candidates).filter(rounded >= thresholds[rows])


def _iter_candidate_pairs(
    ours: _Moves, theirs: _Moves, min_shared_days: np.ndarray, thresholds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per strip, the row and column indices of pairs that may reach their symbol's threshold."""
    days = np.flatnonzero(ours.has.any(axis=0) & theirs.has.any(axis=0))
    (mask_x, x, squares_x), (mask_y, y, squares_y) = ours.rough(days), theirs.rough(
        days
    )
    shared_days, sum_xy = mask_x @ mask_y.T, x @ y.T
    sum_x = x @ mask_y.T
    sum_sq_x = squares_x @ mask_y.T
    sum_y = mask_x @ y.T
    sum_sq_y = mask_x @ squares_y.T
    relaxed_thresholds = (
        thresholds[:, None] - _FLOAT32_ERROR_BOUND * (len(days) + 4)
    ).astype(np.float32)
    for start in range(0, len(thresholds), _STRIP_SIZE):
        strip = slice(start, start + _STRIP_SIZE)
        sums = (
            matrix[strip]
            for matrix in (shared_days, sum_xy, sum_x, sum_sq_x, sum_y, sum_sq_y)
        )
        is_candidate = shared_days[strip] >= min_shared_days[strip].astype(np.float32)
        is_candidate &= ~_is_certainly_below_threshold(relaxed_thresholds[strip], *sums)
        if is_candidate.any():
            yield start + np.flatnonzero(is_candidate.any(axis=1)), np.flatnonzero(
                is_candidate.any(axis=0)
            )


def _is_certainly_below_threshold(
    thresholds: np.ndarray, *sums: np.ndarray
) -> np.ndarray:
    """Flag pairs whose float32 correlation is reliable and below the threshold. Mutates ``sums``."""
    shared_days, sum_xy, sum_x, sum_sq_x, sum_y, sum_sq_y = sums
    is_stable = np.ones(shared_days.shape, bool)
    scratch = np.empty_like(shared_days)
    with np.errstate(invalid="ignore", divide="ignore"):
        sum_xy -= np.divide(
            np.multiply(sum_x, sum_y, out=scratch), shared_days, out=scratch
        )
        for total, sum_sq in ((sum_x, sum_sq_x), (sum_y, sum_sq_y)):
            np.multiply(sum_sq, _ROUGH_VARIANCE, out=scratch)
            scratch += _ROUGH_UNDERFLOW
            sum_sq -= np.divide(np.square(total, out=total), shared_days, out=total)
            is_stable &= sum_sq > scratch
        np.sqrt(np.multiply(sum_sq_x, sum_sq_y, out=scratch), out=scratch)
        return is_stable & (sum_xy < np.multiply(scratch, thresholds, out=scratch))


def _correlations(
    ours: _Moves, theirs: _Moves, shared: np.ndarray, wanted: np.ndarray
) -> np.ndarray:
    """Compute correlations over shared days for pairs in the ``wanted`` mask; others are NaN."""
    num_days = np.maximum(shared, 1)
    sum_x = ours.centred @ theirs.has.T
    sum_sq_x = ours.squares @ theirs.has.T
    sum_y = ours.has @ theirs.centred.T
    sum_sq_y = ours.has @ theirs.squares.T
    sq_dev_x = sum_sq_x - sum_x**2 / num_days
    sq_dev_y = sum_sq_y - sum_y**2 / num_days
    is_stable = sq_dev_x > _UNSTABLE_VARIANCE_THRESHOLD * sum_sq_x
    is_stable &= sq_dev_y > _UNSTABLE_VARIANCE_THRESHOLD * sum_sq_y
    denominator = np.sqrt(np.where(wanted & is_stable, sq_dev_x * sq_dev_y, np.nan))
    correlations = (
        ours.centred @ theirs.centred.T - sum_x * sum_y / num_days
    ) / denominator

    for row, column in zip(*np.nonzero(wanted & ~is_stable)):
        shared_mask = ours.has[row] * theirs.has[column] > 0
        left = ours.ratios[row, shared_mask]
        right = theirs.ratios[column, shared_mask]
        if np.ptp(left) and np.ptp(right):
            correlations[row, column] = np.corrcoef(left - left[0], right - right[0])[
                0, 1
            ]
    return correlations.clip(-1, 1)


def _flatten_column(series: pa.Table, column: str) -> np.ndarray:
    return series[column].combine_chunks().flatten().to_numpy()


def _pivot_by_day(series: pa.Table, days: np.ndarray) -> _Moves:
    ratios = np.full((len(series), len(days)), np.nan)
    rows = series["day"].combine_chunks().value_parent_indices().to_numpy()
    ratios[rows, np.searchsorted(days, _flatten_column(series, "day"))] = (
        _flatten_column(series, "price_ratio")
    )
    mask = np.isfinite(ratios)
    centred = np.where(mask, ratios - ratios.mean(axis=1, keepdims=True, where=mask), 0)
    return _Moves(ratios, mask.astype(float), centred, centred**2)
