"""Jaccard self-join on word shingles using Chosen Path (Christiani, Pagh and Sivertsen, 2018).

Each run starts with all sets in one bucket and splits buckets on one MinHash token per set, using
a new hash function for each split. Two sets stay in the same bucket with probability equal to
their similarity. Buckets are split until they are small enough to compare by brute force, and runs
are repeated until a pair at the threshold collides with the target probability.

An oversized bucket that does not shrink, such as a large group of near-duplicates, is compared in
tiles of bounded size. Pairs are never shuffled: each task returns link counts and a spanning
forest. A pair is counted only in the first run in which it collides, and is verified against the
full shingle sets.

Counting links in an oversized bucket requires comparing all pairs, but clustering does not. For
clustering, the bucket is first compared in small random groups, which merges most of it into one
cluster. Only pairs with a member outside that cluster then need to be checked.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    isnull,
    least,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    signum,
    struct,
    substring,
    transform,
    try_element_at,
    unhex,
    when,
    xxhash64,
)

from tapewire.llm.arrays import (
    RaggedArray,
    run_start_mask,
    ngram_hashes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from tapewire.llm.frames import (
    OutputSchema,
    ScratchSpace,
    create_persistent_scratch,
    passing_scratch,
    slice_batches,
    rebatch_by_key,
)
from tapewire.llm.words import WordSpans
from tapewire.operators.grouping import join_lookup_table, union_all, add_group_totals
from tapewire.operators.stories import find_connected_components

_WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"
_SKETCH_SIZE = 128
_TILE_SHINGLES = 2**19
_HASH_BATCH_SIZE = 2**14
_COLUMN_BATCH_SIZE = 2**12


@dataclass(frozen=True)
class SimilarityJoinConfig:
    """Similarity threshold and search parameters for the self-join.

    Every pair at or above ``threshold`` is found with probability at least ``recall``. Buckets with
    more than ``bucket_size`` sets are split, up to ``depth`` times, and each tile compares about
    ``tile_size`` sets against as many others.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    depth: int = 4
    bucket_size: int = 16
    tile_size: int = 512

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the recall in (0, 1)."
            )

    @property
    def runs(self) -> int:
        """Number of runs needed to find a pair that must survive every split.

        Uses 90% of the false-negative budget.
        """
        split_prob = max(1 - self.threshold**self.depth, 1e-9)
        return math.ceil(math.log(0.9 * (1 - self.recall)) / math.log(split_prob))

    @property
    def least_agreement(self) -> int:
        """Minimum number of matching sketch positions for a pair to be verified exactly.

        Uses the remaining 10% of the false-negative budget.
        """
        match_prob = self.threshold
        size = _SKETCH_SIZE
        miss_prob = 0.0
        for matches in range(size):
            miss_prob += (
                math.comb(size, matches)
                * match_prob**matches
                * (1 - match_prob) ** (size - matches)
            )
            if miss_prob > 0.1 * (1 - self.recall):
                return matches
        return size


def cluster_near_duplicates(
    documents: DataFrame,
    plan: SimilarityJoinConfig = SimilarityJoinConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each document's key, cluster ID (``class_id``) and link count (``n_links``).

    Two documents are linked if the Jaccard similarity of their word shingle sets is at least the
    threshold. Text is lowercased and split on whitespace. A cluster is a connected component of the
    link graph, identified by its smallest key. Exact duplicates are searched once but all counted.

    A text shorter than a shingle forms a single shingle, and long texts are not truncated. A null
    or blank text has no links and forms its own cluster. Duplicate rows are treated like any other
    exact duplicate. Null keys are preserved but never identify a cluster that has a non-null key.
    Other columns are ignored, and empty input produces empty output.
    """
    spark = documents.sparkSession
    texts = _with_text_digest(documents, key, text)
    with passing_scratch(spark) as scratch:
        nodes = _cluster_with_link_counts(texts, plan, scratch)
        clusters = add_group_totals(
            nodes, ["component"], F.min("key").alias("class_id")
        )
        link_count = col("copies") - 1 + coalesce("links", lit(0))
        clusters = clusters.select("digest", "class_id", link_count.alias("n_links"))
        result = join_lookup_table(
            texts.select("key", "digest"), clusters, ["digest"]
        ).select(
            col("key").alias(key),
            coalesce("class_id", "key").alias("class_id"),
            coalesce("n_links", lit(0)).alias("n_links"),
        )
        return create_persistent_scratch(spark).write(result)


def deduplicate_by_similarity(
    documents: DataFrame,
    plan: SimilarityJoinConfig = SimilarityJoinConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest key in each cluster found by ``cluster_near_duplicates``.

    Rows are identified by key and text together, so texts with a shared or null key are all kept
    unless they are near-duplicates. Null keys sort last, and ties are broken by the smaller text
    digest. Rows with the same key and text are reduced to one. Null or blank texts are never
    treated as near-duplicates. All columns are preserved regardless of their names, and empty
    input produces empty output.
    """
    spark = documents.sparkSession
    texts = _with_text_digest(documents, key, text)
    with passing_scratch(spark) as scratch:
        nodes = _cluster_without_link_counts(texts, plan, scratch)
        first_member = F.min(struct(isnull("key"), "key", "digest")).alias("first")
        representatives = (
            nodes.groupBy("component")
            .agg(first_member)
            .select("first.key", "first.digest")
        )
        blank_texts = texts.where(
            ~coalesce("text", lit("")).rlike(_WORD_CHAR_PATTERN)
        ).drop("text")
        retained_keys = union_all([representatives, blank_texts.distinct()])
        retained_keys = create_persistent_scratch(spark).write(
            retained_keys.select(struct("key", "digest").alias("name"))
        )
    # Struct equality is null-safe on fields, so the join can reuse the dropDuplicates shuffle.
    join_key = struct(col(key).alias("key"), _text_digest(text)).alias("name")
    distinct_rows = documents.select(join_key, struct("*").alias("row")).dropDuplicates(
        ["name"]
    )
    return distinct_rows.join(retained_keys, "name", "left_semi").select("row.*")


def _text_digest(text: str) -> Column:
    return unhex(substring(sha2(col(text).cast("string"), 256), 1, 32)).alias("digest")


def _with_text_digest(documents: DataFrame, key: str, text: str) -> DataFrame:
    text_col = col(text).cast("string").alias("text")
    return documents.select(col(key).alias("key"), _text_digest(text), text_col)


def _cluster_with_link_counts(
    texts: DataFrame, plan: SimilarityJoinConfig, scratch: ScratchSpace
) -> DataFrame:
    """Return each distinct non-blank text's smallest key, copy and link counts, and component."""
    sets = scratch.write(_sketch_distinct_texts(texts, plan))
    num_parts = _num_partitions(col("sets"), col("load"), plan)
    leaves = _assign_leaf_buckets(sets, plan, scratch).withColumns(
        {"part": _partition_id(num_parts), "reach": num_parts}
    )
    links = _find_links_in_buckets(leaves, sets, texts, plan, scratch)
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    return _with_components(sets, links).join(link_counts, "node", "left")


def _cluster_without_link_counts(
    texts: DataFrame, plan: SimilarityJoinConfig, scratch: ScratchSpace
) -> DataFrame:
    """Return the same components as ``_cluster_with_link_counts``, without counting links.

    Takes linear time on an oversized bucket whose members all belong to one cluster.
    """
    sets = scratch.write(_sketch_distinct_texts(texts, plan))
    leaves = _assign_leaf_buckets(sets, plan, scratch)
    is_oversized = _num_partitions(col("sets"), col("load"), plan) > 1
    num_groups = _num_partitions(
        col("sets"), col("load"), replace(plan, tile_size=plan.bucket_size)
    )
    salted_bucket = when(
        is_oversized, xxhash64("bucket", _partition_id(num_groups))
    ).otherwise(col("bucket"))
    salted_leaves = leaves.withColumns(
        {"bucket": salted_bucket, "part": lit(0), "reach": lit(1)}
    )
    nodes = _with_components(
        sets, _find_links_in_buckets(salted_leaves, sets, texts, plan, scratch)
    )

    oversized_buckets = leaves.where(is_oversized).join(
        nodes.select("node", "component"), "node"
    )
    unresolved = scratch.write(
        _partition_oversized_buckets(scratch.write(oversized_buckets), plan)
    )
    if unresolved.isEmpty():
        return nodes
    known_links = nodes.select("node", col("component").alias("other"))
    new_links = _find_links_in_buckets(unresolved, sets, texts, plan, scratch)
    return _with_components(sets, union_all([known_links, new_links]))


def _partition_oversized_buckets(
    oversized_buckets: DataFrame, plan: SimilarityJoinConfig
) -> DataFrame:
    """Partition the members of oversized buckets that contain more than one component.

    Members outside the largest component get the lowest partition IDs. The largest component's
    partitions are compared only against those, not against each other.
    """
    component_sizes = oversized_buckets.groupBy("bucket", "component").agg(
        F.count("*").alias("sets"), F.sum("size").alias("load")
    )
    largest = F.max(struct("sets", "load", "component")).alias("main")
    largest = component_sizes.groupBy("bucket").agg(largest)
    main = col("main")
    num_other_parts = _num_partitions(
        col("sets") - main.sets, col("load") - main.load, plan
    )
    num_main_parts = _num_partitions(main.sets, main.load, plan)
    is_main = col("component") == main.component
    mixed_buckets = join_lookup_table(
        oversized_buckets, largest, ["bucket"], "inner"
    ).where(main.sets < col("sets"))
    return mixed_buckets.select(
        *("node", "run", "bucket"),
        when(is_main, num_other_parts + _partition_id(num_main_parts))
        .otherwise(_partition_id(num_other_parts))
        .alias("part"),
        when(is_main, num_other_parts)
        .otherwise(num_other_parts + num_main_parts)
        .alias("reach"),
    )


def _num_partitions(
    sets: Column, num_shingles: Column, plan: SimilarityJoinConfig
) -> Column:
    num_parts = ceil(greatest(sets / plan.tile_size, num_shingles / _TILE_SHINGLES))
    return least(num_parts, sets).cast("int")


def _partition_id(parts: Column) -> Column:
    return pmod(xxhash64("node", "bucket"), parts).cast("int")


def _find_links_in_buckets(
    leaves: DataFrame,
    sets: DataFrame,
    texts: DataFrame,
    plan: SimilarityJoinConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    candidates = scratch.write(_promising_members(leaves, sets, plan))
    return scratch.write(_verify_links(candidates, texts, plan))


def _with_components(sets: DataFrame, links: DataFrame) -> DataFrame:
    nodes = sets.select("node", "digest", "key", "copies")
    nodes = nodes.join(
        find_connected_components(links.select("node", "other")), "node", "left"
    )
    return nodes.withColumn("component", coalesce("component", "node"))


def shingle_sets(texts: RaggedArray, size: int) -> RaggedArray:
    """Return the 64-bit hashes of each text's shingles, in order and including duplicates."""
    word_hashes = WordSpans.between_blanks(texts).hashes(fold_case=True)
    padded_lengths = np.where(
        word_hashes.lengths > 0, np.maximum(word_hashes.lengths, size), 0
    )
    offsets = lengths_to_offsets(padded_lengths)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], word_hashes.lengths)] = word_hashes.values
    counts = np.maximum(padded_lengths - size + 1, 0)
    return RaggedArray(
        ngram_hashes(padded, size)[concat_ranges(offsets[:-1], counts)],
        lengths_to_offsets(counts),
    )


def _minhash_tokens(shingles: RaggedArray, count: int) -> np.ndarray:
    """Return each set's MinHash under ``count`` hash functions. Sets must be non-empty."""
    multipliers = mix64(np.arange(count, dtype=np.uint64)) | np.uint64(1)
    min_hashes = np.full((count, shingles.rows), np.iinfo(np.uint64).max, np.uint64)
    set_ids = shingles.owners()
    for offset in range(0, len(set_ids), _HASH_BATCH_SIZE):
        values, batch_ids = (
            a[offset : offset + _HASH_BATCH_SIZE] for a in (shingles.values, set_ids)
        )
        starts, set_slice = np.flatnonzero(run_start_mask(batch_ids)), slice(
            batch_ids[0], batch_ids[-1] + 1
        )
        batch_mins = [
            np.minimum.reduceat(values * multiplier, starts)
            for multiplier in multipliers
        ]
        np.minimum(min_hashes[:, set_slice], batch_mins, out=min_hashes[:, set_slice])
    return mix64(min_hashes.T.copy())


def _sketch_distinct_texts(texts: DataFrame, plan: SimilarityJoinConfig) -> DataFrame:
    """Return the copy count, path tokens and MinHash sketch of each distinct non-blank text."""
    num_tokens = plan.runs * plan.depth
    key_type = texts.schema["key"].dataType.simpleString()
    schema = (
        f"key {key_type}, digest binary, size long, tokens array<int>, sketch binary"
    )
    output = OutputSchema(texts.sparkSession, schema)

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, ["text"]):
            shingles = shingle_sets(
                RaggedArray.of_bytes(batch["text"]), plan.shingle_words
            )
            batch = batch.filter(shingles.lengths > 0)
            shingles = RaggedArray(shingles.values, np.unique(shingles.offsets))
            min_hashes = _minhash_tokens(shingles, max(num_tokens, _SKETCH_SIZE))
            row_offsets = np.arange(len(batch) + 1)
            tokens = (
                (min_hashes[:, :num_tokens] >> np.uint64(32)).astype(np.int32).ravel()
            )
            sketch = min_hashes[:, -_SKETCH_SIZE:].astype(np.uint8).ravel()
            yield output(
                batch["key"],
                batch["digest"],
                shingles.lengths,
                RaggedArray(tokens, row_offsets * num_tokens).to_lists(),
                RaggedArray(sketch, row_offsets * _SKETCH_SIZE).to_binary(),
            )

    # These columns are identical across exact duplicates, so any row's value will do.
    signature_aggs = (
        F.first(name).alias(name) for name in ("size", "tokens", "sketch")
    )
    distinct_texts = (
        texts.mapInArrow(compute_signatures, output.schema)
        .groupBy("digest")
        .agg(F.min("key").alias("key"), F.count("*").alias("copies"), *signature_aggs)
    )
    return distinct_texts.withColumn("node", monotonically_increasing_id())


def _assign_leaf_buckets(
    sets: DataFrame, plan: SimilarityJoinConfig, scratch: ScratchSpace
) -> DataFrame:
    """Assign each set to a leaf bucket in every run, dropping singleton buckets.

    Each row includes its bucket's set count (``sets``) and total shingle count (``load``).
    """
    run = explode(sequence(lit(0), lit(plan.runs - 1))).alias("run")
    pending = sets.select("node", "size", "tokens", run).select(
        "node",
        "size",
        "run",
        col("run").cast("long").alias("bucket"),
        F.slice("tokens", col("run") * plan.depth + 1, plan.depth).alias("path"),
    )
    leaves = []
    for level in range(plan.depth):
        bucketed = pending.withColumn("bucket", xxhash64("bucket", col("path")[level]))
        bucket_sizes = bucketed.groupBy("bucket").agg(
            F.count("*").alias("sets"), F.sum("size").alias("load")
        )
        non_singletons = scratch.write(
            join_lookup_table(
                bucketed, bucket_sizes.where("sets > 1"), ["bucket"], "inner"
            )
        )
        is_leaf = (col("sets") <= plan.bucket_size) | lit(level == plan.depth - 1)
        leaves.append(non_singletons.where(is_leaf))
        pending = non_singletons.where(~is_leaf).drop("sets", "load")
        if pending.isEmpty():
            break
    return union_all(leaves).drop("path")


def _promising_members(
    leaves: DataFrame, sets: DataFrame, plan: SimilarityJoinConfig
) -> DataFrame:
    """Return the members of each tile that belong to a new candidate pair with similar sketches.

    Within a leaf bucket, a member's partition (``part``) shares a tile with every partition whose
    ID is below its ``reach``. ``history`` holds the member's bucket in each earlier run, or zero
    if it had none.
    """
    leaf = struct("bucket", "part", "reach")
    leaf_by_run = map_from_entries(collect_list(struct("run", leaf)))
    node_leaves = leaves.groupBy("node").agg(leaf_by_run.alias("stops"))
    members = node_leaves.join(
        sets.select("node", "key", "digest", "copies", "sketch"), "node"
    ).select("*", explode("stops").alias("run", "leaf"))
    history = transform(
        array_repeat(lit(0), col("run")),
        lambda _, run: coalesce(try_element_at("stops", run)["bucket"], lit(0)),
    )
    members = members.select(
        *("node", "key", "digest", "copies", "sketch", "leaf"),
        history.alias("history"),
        "leaf.part",
    ).withColumn("other", explode(sequence(lit(0), col("leaf.reach") - 1)))
    tile_id = xxhash64("leaf.bucket", least("part", "other"), greatest("part", "other"))
    members = members.select(
        tile_id.alias("tile"),
        signum(col("part") - col("other")).cast("int").alias("side"),
        *("node", "key", "digest", "copies", "sketch", "history"),
    )
    output = OutputSchema(members.sparkSession, members.schema)
    min_matches = plan.least_agreement

    def filter_candidates(rows: pa.Table) -> pa.RecordBatch:
        is_candidate = np.zeros(len(rows), bool)
        for left, right, pair_mask in _candidate_pairs(rows, min_matches):
            is_candidate[left[pair_mask.any(axis=1)]] = is_candidate[
                right[pair_mask.any(axis=0)]
            ] = True
        return output(*rows.filter(is_candidate).columns)

    return _map_tiles(members, filter_candidates, output)


def _verify_links(
    candidates: DataFrame, texts: DataFrame, plan: SimilarityJoinConfig
) -> DataFrame:
    """Verify candidate pairs with exact Jaccard similarity.

    Returns one row per linked member of a tile, with the number of documents it links to in that
    tile (``links``) and the root of its component within the tile (``other``).
    """
    output = OutputSchema(texts.sparkSession, "node long, other long, links long")
    min_matches = plan.least_agreement

    def verify_tiles(rows: pa.Table) -> pa.RecordBatch:
        # Duplicate input rows fan out in the join, so deduplicate on (tile, node).
        tiles = rows["tile"].to_numpy()
        nodes = rows["node"].to_numpy()
        rows = rows.filter(run_start_mask(tiles) | run_start_mask(nodes))
        nodes = rows["node"].to_numpy()
        copies = rows["copies"].to_numpy()
        link_counts = np.zeros(len(rows), np.int64)
        roots = np.arange(len(rows))
        text_bytes = RaggedArray.of_bytes(rows["text"])
        for left, right, pair_mask in _candidate_pairs(rows, min_matches):
            tile_rows = np.union1d(left, right)
            shingles = shingle_sets(text_bytes.take(tile_rows), plan.shingle_words)
            side_indices = np.searchsorted(tile_rows, left), np.searchsorted(
                tile_rows, right
            )
            is_linked = pair_mask & (
                jaccard_matrix(shingles, *side_indices) >= plan.threshold
            )
            link_counts[left] += is_linked @ copies[right]
            link_counts[right] += copies[left] @ is_linked
            left_idx, right_idx = np.nonzero(is_linked)
            roots[tile_rows] = tile_rows[
                _leaders(
                    side_indices[0][left_idx],
                    side_indices[1][right_idx],
                    len(tile_rows),
                )
            ]
        return output(
            nodes[link_counts > 0],
            nodes[roots][link_counts > 0],
            link_counts[link_counts > 0],
        )

    return _map_tiles(
        join_lookup_table(candidates, texts, ["key", "digest"], "inner"),
        verify_tiles,
        output,
    )


def _map_tiles(members: DataFrame, work: Callable, output: OutputSchema) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(work, rebatch_by_key(batches, "tile"))

    # Tiles are compute-heavy for their size, so fix the partition count to prevent AQE coalescing.
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = members.repartition(num_partitions, "tile").sortWithinPartitions(
        "tile", "node"
    )
    return partitioned.mapInArrow(process_partition, output.schema)


def _candidate_pairs(rows: pa.Table, min_matches: int) -> Iterator[tuple]:
    """Yield each tile's left and right row indices and a boolean matrix of the pairs to verify."""
    sides = rows["side"].to_numpy()
    histories = RaggedArray.of_lists(rows["history"])
    sketches = RaggedArray.of_bytes(rows["sketch"]).values.reshape(-1, _SKETCH_SIZE)
    offsets = run_offsets(rows["tile"].to_numpy())
    for start, end in zip(offsets, offsets[1:]):
        left, right = (
            start + np.flatnonzero(sides[start:end] != opposite) for opposite in (1, -1)
        )
        # When a partition is compared with itself, both sides match, so count each pair only once.
        pair_mask = (left[:, None] < right) | (sides[start] != 0)
        history = histories.values[histories.offsets[start] : histories.offsets[end]]
        for buckets in history.reshape(end - start, -1).T:
            left_buckets = buckets[left - start, None]
            pair_mask &= (left_buckets != buckets[right - start]) | (left_buckets == 0)
            if not pair_mask.any():
                break
        left_idx, right_idx = np.nonzero(pair_mask)
        for offset in range(0, len(left_idx), _HASH_BATCH_SIZE):
            a = left_idx[offset : offset + _HASH_BATCH_SIZE]
            b = right_idx[offset : offset + _HASH_BATCH_SIZE]
            match_counts = np.bitwise_count(
                (sketches[left[a]] == sketches[right[b]]).view(np.uint64)
            )
            pair_mask[a, b] = match_counts.sum(axis=1) >= min_matches
        if pair_mask.any():
            yield left, right, pair_mask


def jaccard_matrix(
    shingles: RaggedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact Jaccard similarity between left and right sets by matrix multiplication.

    Entries that compare a set with itself are not meaningful.
    """
    order = np.argsort(shingles.values, kind="stable")
    values = shingles.values[order]
    set_ids = shingles.owners()[order]
    is_distinct = run_start_mask(values) | run_start_mask(set_ids)
    values = values[is_distinct]
    set_ids = set_ids[is_distinct]
    sizes = np.bincount(set_ids, minlength=shingles.rows)

    is_run_start = run_start_mask(values)
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    columns = np.cumsum(is_run_start[is_shared]) - 1
    set_ids = set_ids[is_shared]
    intersection = np.zeros((len(left), len(right)))
    offsets = run_offsets(columns // _COLUMN_BATCH_SIZE)
    for start, end in zip(offsets, offsets[1:]):
        incidence = np.zeros(
            (shingles.rows, columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[set_ids[start:end], columns[start:end] - columns[start]] = 1
        intersection += incidence[left] @ incidence[right].T
    return intersection / (sizes[left, None] + sizes[right] - intersection)


def _leaders(first: np.ndarray, second: np.ndarray, count: int) -> np.ndarray:
    """Return the smallest node in each node's connected component, given the edge endpoints."""
    roots = np.arange(count)
    while (roots[first] != roots[second]).any():
        edge_roots = roots[first], roots[second]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
