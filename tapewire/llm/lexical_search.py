"""Exact BM25 ranking in integer arithmetic, as a top-k inner product search over impact vectors.

The index is a table of shards, each with its own term dictionary, so building it needs no shuffle
and frequent terms cause no skew. Queries are processed in blocks of bounded size. For each block,
one pass over the dictionaries computes document frequencies, and one pass over the shards searches
their norm buckets. Only the counts and each task's top results are shuffled.

A term is a run of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64

from tapewire.llm.arrays import RaggedArray, lengths_to_offsets
from tapewire.llm.frames import OutputSchema, create_persistent_scratch, slice_batches
from tapewire.llm.norm_buckets import CsrMatrix, TopKInnerProducts
from tapewire.llm.words import WordSpans
from tapewire.operators.grouping import get_top_n_per_group, union_all
from tapewire.sinks.tables import create_empty_df

# Maps each byte to its case-folded value, or to 0 if it is a term separator.
_CASE_FOLD_TABLE = np.array(
    [ord(chr(byte).lower()) * chr(byte).isalnum() for byte in range(128)]
    + [*range(128, 256)],
    np.uint8,
)
# ``holders`` is the document frequency of each of the ``terms``; ``ids``, ``lengths`` and ``sizes``
# (distinct terms) are per document; ``codes`` and ``counts`` are the term ids and term frequencies,
# ordered by document.
_SHARD_SCHEMA = (
    "n_documents long, n_terms long, terms array<binary>, holders binary, "
    "ids binary, lengths binary, sizes binary, codes binary, counts binary"
)
# Each query counts as at least this many bytes, which caps the number of queries per block.
_MIN_QUERY_BYTES = 128
# Results are first merged in this many salted groups, so no task receives all of a query's results.
_MERGE_GROUPS = 64


class InvertedIndex(NamedTuple):
    """Index shards, the number of documents with at least one term, and total term occurrences."""

    shards: DataFrame
    n_documents: int
    n_terms: int

    @classmethod
    def of(cls, shards: DataFrame) -> InvertedIndex:
        """Create an index from stored shards. Shards from several corpora can simply be unioned."""
        n_documents, n_terms = shards.agg(
            F.sum("n_documents"), F.sum("n_terms")
        ).first()
        return cls(shards, n_documents or 0, n_terms or 0)


def build_index(
    documents: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shard_bytes: int = 2**22,
) -> InvertedIndex:
    """Index every term of every full text, in shards of about ``shard_bytes`` of text.

    Keys must be integers. Rows with a null key, or whose text is null, empty or has no terms, are
    excluded from both results and statistics. Duplicate rows count as separate documents. A text
    larger than a shard is indexed in full. Other columns are ignored, and empty input gives an
    index that returns no results.
    """
    output = OutputSchema(documents.sparkSession, _SHARD_SCHEMA)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, ["text"], shard_bytes):
            terms, term_freqs, doc_lengths = _count_terms(batch["text"])
            doc_freqs = np.bincount(term_freqs.columns, minlength=len(terms))
            int_columns = (
                doc_lengths,
                term_freqs.sizes,
                term_freqs.columns,
                term_freqs.values,
            )
            yield output(
                [np.count_nonzero(doc_lengths)],
                [doc_lengths.sum()],
                pa.ListArray.from_arrays([0, len(terms)], terms),
                [doc_freqs.astype("<i4").tobytes()],
                [batch["id"].to_numpy().astype("<i8").tobytes()],
                *([column.astype("<i4").tobytes()] for column in int_columns),
            )

    texts_df = documents.select(
        col(key).cast("long").alias("id"), col(text).cast("string").alias("text")
    )
    shards = texts_df.dropna().mapInArrow(build_shards, output.schema)
    return InvertedIndex.of(
        create_persistent_scratch(documents.sparkSession).write(shards)
    )


def search(
    index: InvertedIndex,
    queries: DataFrame,
    k: int = 20,
    *,
    key: str = "item_id",
    text: str = "text",
    k1_tenths: int = 12,
    b_percent: int = 25,
    block_bytes: int = 2**21,
    bucket_size: int = 256,
) -> DataFrame:
    """Return each query's top ``k`` documents: its key, 1-based ``rank``, ``doc_id`` and ``score``.

    Given ``N`` documents with ``L`` terms in total, a term with document frequency ``df`` has weight
    ``floor(1000 ln((2N + 2) / (2 df + 1)))``. Its impact on a document of ``n`` terms, with term
    frequency ``tf``, is ``10^9 tf div (1000 tf + k1_tenths m)``, where ``m`` is
    ``100 - b_percent + (b_percent n N div L)``. The score sums weight times impact over the
    query's terms, including repeats. Only positive scores are returned; ties go to the smaller id.

    A block holds at most ``block_bytes`` of queries, or a single longer query. ``block_bytes`` and
    ``bucket_size`` affect performance but never the result. A query that is null, empty or has no
    indexed terms returns no results. Null keys are preserved, duplicate rows are deduplicated, and
    different texts with the same key are ranked separately. Other columns are ignored.
    """
    if (
        min(k, block_bytes, bucket_size) < 1
        or k1_tenths < 0
        or not 0 <= b_percent <= 100
    ):
        raise ValueError(
            "Sizes must be positive, k1_tenths at least 0 and b_percent 0 to 100."
        )
    spark = queries.sparkSession
    query_df = queries.select(
        col(key).alias("key"), col(text).cast("string").alias("text")
    )
    key_type = query_df.schema["key"].dataType.simpleString()
    scorer = _ImpactScorer(index.n_documents, index.n_terms, k1_tenths, b_percent)
    output = OutputSchema(spark, f"query long, key {key_type}, doc_id long, score long")
    rank_order = [desc("score"), "doc_id"]

    scratch = create_persistent_scratch(spark)
    results = [
        create_empty_df(spark, f"key {key_type}, place int, doc_id long, score long")
    ]
    for keys, texts in _iter_query_blocks(
        query_df.dropna(subset="text").distinct(), block_bytes
    ):
        candidates = _top_k_per_task(index, keys, texts, scorer, k, bucket_size, output)
        candidates = candidates.withColumn(
            "group", pmod(xxhash64("doc_id"), lit(_MERGE_GROUPS))
        )
        candidates = get_top_n_per_group(candidates, ["query", "group"], rank_order, k)
        ranked = get_top_n_per_group(candidates, ["query"], rank_order, k)
        results.append(scratch.write(ranked.select(*results[0].columns)))
    return union_all(results).toDF(key, "rank", "doc_id", "score")


@dataclass(frozen=True)
class _ImpactScorer:
    n_documents: int
    n_terms: int
    k1_tenths: int
    b_percent: int

    def vectors(self, shard: pa.RecordBatch, terms: pa.Array) -> CsrMatrix:
        """Compute the impact vectors of a shard's documents, with one dimension per given term."""
        columns = _lookup_term_indices(shard, terms)[_read_shard_array(shard, "codes")]
        is_query_term = columns >= 0
        offsets = lengths_to_offsets(is_query_term)[
            lengths_to_offsets(_read_shard_array(shard, "sizes"))
        ]
        # Use Python integers, since length times the number of documents can overflow 64 bits.
        doc_lengths = _read_shard_array(shard, "lengths").astype(object)
        relative_lengths = (
            self.b_percent * doc_lengths * self.n_documents // max(self.n_terms, 1)
        )
        length_norms = self.k1_tenths * (
            100 - self.b_percent + relative_lengths.astype(np.int64)
        )
        term_freqs = _read_shard_array(shard, "counts")[is_query_term].astype(np.int64)
        impacts = (
            10**9
            * term_freqs
            // (1000 * term_freqs + np.repeat(length_norms, np.diff(offsets)))
        )
        return CsrMatrix(columns[is_query_term], impacts, offsets)


def _top_k_per_task(
    index: InvertedIndex,
    keys: list,
    texts: list[str],
    scorer: _ImpactScorer,
    k: int,
    bucket_size: int,
    output: OutputSchema,
) -> DataFrame:
    """Return each task's top ``k`` documents per query.

    Score thresholds carry over between a task's shards, so pruning improves as it progresses.
    """
    terms, term_freqs, _ = _count_terms(pa.array(texts, pa.large_string()))
    query_vectors = term_freqs._replace(
        values=term_freqs.values * _idf_weights(index, terms)[term_freqs.columns]
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = TopKInnerProducts(query_vectors, len(terms), k, bucket_size)
        for shard in _iter_single_rows(batches):
            top_k.add(
                _read_shard_array(shard, "ids", "<i8"), scorer.vectors(shard, terms)
            )
        query_indices, doc_ids, scores = top_k.best()
        yield output(query_indices, [keys[i] for i in query_indices], doc_ids, scores)

    return index.shards.drop("holders").mapInArrow(search_partition, output.schema)


def _idf_weights(index: InvertedIndex, terms: pa.Array) -> np.ndarray:
    """Compute each term's IDF weight from its document frequency across all shards."""
    output = OutputSchema(index.shards.sparkSession, "term long, holders long")

    def sum_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(len(terms), np.int64)
        for shard in _iter_single_rows(batches):
            indices = _lookup_term_indices(shard, terms)
            doc_freqs[indices[indices >= 0]] += _read_shard_array(shard, "holders")[
                indices >= 0
            ]
        yield output(np.flatnonzero(doc_freqs), doc_freqs[doc_freqs > 0])

    partial_counts = index.shards.select("terms", "holders").mapInArrow(
        sum_doc_freqs, output.schema
    )
    weights = np.zeros(len(terms), np.int64)
    for term_index, doc_freq in partial_counts.groupBy("term").sum("holders").collect():
        weights[term_index] = math.floor(
            1000 * math.log((2 * index.n_documents + 2) / (2 * doc_freq + 1))
        )
    return weights


def _iter_query_blocks(
    queries: DataFrame, block_bytes: int
) -> Iterator[tuple[list, list[str]]]:
    keys, texts, total_bytes = [], [], 0
    for key, text in queries.toLocalIterator():
        query_bytes = max(len(text.encode()), _MIN_QUERY_BYTES)
        if keys and total_bytes + query_bytes > block_bytes:
            yield keys, texts
            keys, texts, total_bytes = [], [], 0
        keys.append(key)
        texts.append(text)
        total_bytes += query_bytes
    if keys:
        yield keys, texts


def _count_terms(column: pa.Array) -> tuple[pa.Array, CsrMatrix, np.ndarray]:
    """Return the term dictionary, the term frequency matrix and each text's length in terms."""
    texts = RaggedArray.of_bytes(column)
    case_folded = _CASE_FOLD_TABLE[texts.values]
    words = WordSpans.where(RaggedArray(case_folded, texts.offsets), case_folded != 0)
    text_indices = RaggedArray(words.codes, words.offsets).owners()
    packed_keys, counts = np.unique(
        text_indices << 32 | words.codes, return_counts=True
    )
    offsets = np.searchsorted(packed_keys, np.arange(texts.rows + 1) << 32)
    return (
        words.dictionary,
        CsrMatrix(packed_keys & 0xFFFFFFFF, counts, offsets),
        np.diff(words.offsets),
    )


def _iter_single_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def _read_shard_array(
    shard: pa.RecordBatch, column: str, dtype: str = "<i4"
) -> np.ndarray:
    return np.frombuffer(shard[column][0].as_py(), dtype)


def _lookup_term_indices(shard: pa.RecordBatch, terms: pa.Array) -> np.ndarray:
    """Map each term in a shard's dictionary to its index in ``terms``, or -1 if it is absent."""
    dictionary = shard["terms"].flatten().cast(terms.type)
    return pc.index_in(dictionary, terms).fill_null(-1).to_numpy()
