"""Exact top-k inner product search over sparse non-negative vectors.

Based on LEMP (Teflioudi et al., 2015). Vectors are sorted by descending norm and split into
buckets. A query's threshold is its current k-th best score.

1. By Cauchy-Schwarz, a bucket can be pruned if its largest norm times the query's norm is below
   the threshold, and so can every later bucket.
2. Within a bucket, only the query's high-weight coordinates are multiplied. The low-weight ones,
   which are frequent terms with long posting lists, are bounded by the bucket's per-coordinate
   maximum and by Cauchy-Schwarz on the residuals of both vectors.
3. Pairs whose upper bound reaches the threshold are scored exactly in integer arithmetic.

Bounds are doubles with a rounding margin, so they allow false positives but no false negatives.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tapewire.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets

_BOUND_SAFETY_FACTOR = 1 + 1e-6
# Maximum fraction of a query's threshold that its low-weight coordinates may contribute.
_LOW_WEIGHT_FRACTION = 0.4
# Approximate number of entries per batch in intermediate arrays of pairs or products.
_ENTRY_BATCH_SIZE = 2**20


class CsrMatrix(NamedTuple):
    """CSR matrix. Row ``i`` spans ``offsets[i]:offsets[i + 1]`` of ``columns`` and ``values``."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(self.rows), self.sizes)

    def norms(self) -> np.ndarray:
        return np.sqrt(
            np.bincount(self.owners(), self.values.astype(float) ** 2, self.rows)
        )

    def take(self, row_indices: np.ndarray) -> CsrMatrix:
        sizes = self.offsets[row_indices + 1] - self.offsets[row_indices]
        entry_indices = concat_ranges(self.offsets[row_indices], sizes)
        return CsrMatrix(
            self.columns[entry_indices],
            self.values[entry_indices],
            lengths_to_offsets(sizes),
        )


class _NormBucket:
    """Inverted index over vectors of similar norm, with one posting list per coordinate."""

    def __init__(self, vectors: CsrMatrix, norms: np.ndarray, dimensions: int):
        self.norms, self.size = norms, vectors.rows
        flat_indices = vectors.columns.astype(np.int64) * self.size + vectors.owners()
        order = np.argsort(flat_indices)
        self._cells = flat_indices[order]
        posting_sizes = np.bincount(vectors.columns, minlength=dimensions)
        self.lists = CsrMatrix(
            self._cells % self.size,
            vectors.values[order],
            lengths_to_offsets(posting_sizes),
        )
        self.greatest = np.zeros(dimensions)
        starts = self.lists.offsets[:-1][posting_sizes > 0]
        self.greatest[posting_sizes > 0] = np.maximum.reduceat(
            self.lists.values, starts
        )

    def products(self, queries: CsrMatrix, row_indices: np.ndarray) -> np.ndarray:
        """Return the integer inner product of each query-row pair. Queries must be non-empty."""
        flat_indices = queries.columns.astype(np.int64) * self.size + np.repeat(
            row_indices, queries.sizes
        )
        positions = np.searchsorted(self._cells, flat_indices).clip(
            max=len(self._cells) - 1
        )
        terms = (
            np.where(
                self._cells[positions] == flat_indices, self.lists.values[positions], 0
            )
            * queries.values
        )
        return np.add.reduceat(terms, queries.offsets[:-1])


class TopKInnerProducts:
    """Track each query's top ``k`` positive inner products over all vectors added so far.

    Ties are broken by smaller id. ``bounded`` counts the pairs that passed bucket-level pruning,
    and ``rescored`` counts those that also passed the coordinate bounds.
    """

    def __init__(
        self, queries: CsrMatrix, dimensions: int, k: int, bucket_size: int = 256
    ):
        by_weight_asc = np.lexsort((queries.values, queries.owners()))
        self._queries = CsrMatrix(
            queries.columns[by_weight_asc],
            queries.values[by_weight_asc],
            queries.offsets,
        )
        self._norms = queries.norms()
        self._dimensions = dimensions
        self._k = k
        self._bucket_size = bucket_size
        self._scores = np.zeros((queries.rows, k), np.int64)
        self._ids = np.zeros((queries.rows, k), np.int64)
        self.bounded = self.rescored = 0

    def add(self, ids: np.ndarray, vectors: CsrMatrix) -> None:
        norms = vectors.norms()
        by_norm_desc = np.argsort(-norms, kind="stable")
        for start in range(0, vectors.rows, self._bucket_size):
            row_indices = by_norm_desc[start : start + self._bucket_size]
            active_queries = np.flatnonzero(
                self._norms * norms[row_indices[0]] * _BOUND_SAFETY_FACTOR
                >= self._thresholds()
            )
            if not len(active_queries):
                return
            bucket = _NormBucket(
                vectors.take(row_indices), norms[row_indices], self._dimensions
            )
            for batch in _parts(self._queries.sizes[active_queries] * bucket.size):
                self._search(active_queries[batch], bucket, ids[row_indices])

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, vector id and score of each current result."""
        has_result = self._scores > 0
        return (
            np.nonzero(has_result)[0],
            self._ids[has_result],
            self._scores[has_result],
        )

    def _thresholds(self) -> np.ndarray:
        return np.maximum(self._scores[:, -1], 1)

    def _search(
        self, query_indices: np.ndarray, bucket: _NormBucket, ids: np.ndarray
    ) -> None:
        queries = self._queries.take(query_indices)
        thresholds = self._thresholds()[query_indices]
        lower_bounds, upper_bounds = _inner_product_bounds(queries, thresholds, bucket)
        if bucket.size >= self._k:
            kth_lower_bounds = (
                np.partition(lower_bounds, -self._k, axis=1)[:, -self._k]
                / _BOUND_SAFETY_FACTOR
            )
            thresholds = np.maximum(thresholds, kth_lower_bounds)
        query_rows, bucket_rows = np.nonzero(
            upper_bounds * _BOUND_SAFETY_FACTOR >= thresholds[:, None]
        )
        self.bounded += upper_bounds.size
        self.rescored += len(bucket_rows)
        for batch in _parts(queries.sizes[query_rows]):
            scores = bucket.products(
                queries.take(query_rows[batch]), bucket_rows[batch]
            )
            self._keep(
                query_indices[query_rows[batch]], ids[bucket_rows[batch]], scores
            )

    def _keep(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        updated_queries = np.unique(query_indices)
        query_indices = np.concatenate(
            [query_indices, np.repeat(updated_queries, self._k)]
        )
        ids = np.concatenate([ids, self._ids[updated_queries].ravel()])
        scores = np.concatenate([scores, self._scores[updated_queries].ravel()])
        order = np.lexsort((ids, -scores, query_indices))
        top_k = order[run_offsets(query_indices[order])[:-1, None] + np.arange(self._k)]
        self._ids[updated_queries], self._scores[updated_queries] = (
            ids[top_k],
            scores[top_k],
        )


def _inner_product_bounds(
    queries: CsrMatrix, thresholds: np.ndarray, bucket: _NormBucket
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on each query's inner product with each row of the bucket."""
    query_rows = queries.owners()
    weights = queries.values.astype(float)
    term_bounds = weights * bucket.greatest[queries.columns]
    cumulative_bounds = np.cumsum(term_bounds)
    cumulative_bounds -= (cumulative_bounds - term_bounds)[queries.offsets[query_rows]]
    is_low_weight = cumulative_bounds < _LOW_WEIGHT_FRACTION * thresholds[query_rows]

    postings = bucket.lists.take(queries.columns[~is_low_weight])
    pair_indices = (
        np.repeat(query_rows[~is_low_weight] * bucket.size, postings.sizes)
        + postings.columns
    )
    values = postings.values.astype(float)

    def sum_by_pair(terms: np.ndarray) -> np.ndarray:
        return np.bincount(pair_indices, terms, queries.rows * bucket.size).reshape(
            -1, bucket.size
        )

    def sum_low_weight_by_query(terms: np.ndarray) -> np.ndarray:
        return np.bincount(
            query_rows[is_low_weight], terms[is_low_weight], queries.rows
        )[:, None]

    partial_scores = sum_by_pair(
        values * np.repeat(weights[~is_low_weight], postings.sizes)
    )
    residual_sq_norms = bucket.norms**2 * _BOUND_SAFETY_FACTOR - sum_by_pair(values**2)
    residual_bounds = np.minimum(
        sum_low_weight_by_query(term_bounds),
        np.sqrt(sum_low_weight_by_query(weights**2) * residual_sq_norms),
    )
    return partial_scores, partial_scores + residual_bounds


def _parts(costs: np.ndarray) -> list[slice]:
    offsets = run_offsets(np.cumsum(costs) // _ENTRY_BATCH_SIZE)
    return [slice(start, end) for start, end in zip(offsets, offsets[1:])]
