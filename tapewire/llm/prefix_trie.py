"""A trie of conversation prefixes, for measuring the savings from prefix sharing or caching.

A conversation is a path of fixed-width turn ids (see ``turn_paths``). Identical paths are first
deduplicated and counted. The distinct paths are range-partitioned evenly, which spreads a hot
prefix over as many tasks as needed, and each task loads its range into an adaptive radix tree.

Each task also receives the paths immediately before and after its range. These identify the nodes
shared with other ranges and the range that counts each one first, so the few partial nodes can be
merged by summing.

Very long conversations are split into segments. Trees for the later segments are built first, only
to compute their totals. A single member conversation then propagates those totals to its earlier
segments, since it belongs to every ancestor node. This takes two passes for any number of segments.
"""

from __future__ import annotations

import hashlib
from math import ceil
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lag,
    lead,
    lit,
    size,
    spark_partition_id,
)

from tapewire.llm import turn_paths
from tapewire.llm.frames import (
    OutputSchema,
    ScratchSpace,
    create_persistent_scratch,
    passing_scratch,
)
from tapewire.llm.radix_tree import RadixTree, common_prefix_length
from tapewire.llm.turn_paths import NODE_ID_BYTES, TURN_ID_BYTES
from tapewire.operators.grouping import join_lookup_table, union_all

_PROPAGATED_COLUMNS = ("n_children", "n_leaves", "saved_tokens")
_SUM_COLUMNS = ("n_convs", *_PROPAGATED_COLUMNS)
_PARTIAL_NODES_SCHEMA = (
    "node_id binary, parent_id binary, depth long, conv_id long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, is_part boolean"
)


class Trie(NamedTuple):
    """``nodes`` has one row per node; ``ends`` maps each ``conv_id`` to its terminal ``node_id``.

    A node is a distinct prefix of ``depth`` turns, and its members are the conversations with that
    prefix. The other columns are ``node_id``, ``parent_id``, ``conv_id`` (the smallest member id),
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (leaf nodes in its subtree,
    including itself) and ``saved_tokens``: the sum over that subtree of the word count of each
    node's last turn times ``n_convs - 1``.
    """

    nodes: DataFrame
    ends: DataFrame


def build(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    *,
    key: str = "conv_id",
    order: str = "turn",
    role: str = "role",
    text: str = "text",
    range_turns: int = 2**18,
    segment_turns: int = 2**14,
) -> Trie:
    """Build a prefix trie from ``turns``. Keys present only in ``conversations`` end at the root.

    Keys must be integers, and rows with a null key are dropped. Turns are sorted by ``order``,
    nulls first, with ties broken by turn id. A null role or text is treated as empty, long text is
    hashed and counted in full, and duplicate rows count as separate turns. Words are delimited by
    spaces, tabs, and line or page breaks. Other columns are ignored. With no conversations, the
    trie has no nodes, not even a root.

    Each task's tree holds about ``range_turns`` turns. No group holds more than ``segment_turns``
    turns of one conversation, even if that conversation has most of the input rows. Neither setting
    affects the counts, but the ids of nodes deeper than ``segment_turns`` depend on its value.
    """
    if min(range_turns, segment_turns) < 1:
        raise ValueError("Ranges and segments must hold at least one turn.")
    spark = turns.sparkSession
    conv_id = col(key).cast("long").alias("conv_id")
    summaries_df = turns.select(
        conv_id, turn_paths.turn_summary(order, role, text).alias("turn")
    )
    if conversations is not None:
        summaries_df = union_all([summaries_df, conversations.select(conv_id)])
    persistent_scratch = create_persistent_scratch(spark)
    with passing_scratch(spark) as scratch:
        segments_df = turn_paths.segments(
            summaries_df.dropna(subset="conv_id"), segment_turns, scratch
        )
        segments_df = scratch.write(segments_df).withColumns(
            dict.fromkeys(_PROPAGATED_COLUMNS, lit(0))
        )
        ends_df = segments_df.where("NOT goes_on").select(
            col("end_id").alias("node_id"), "conv_id"
        )
        ends_df = persistent_scratch.write(ends_df)
        later_segments_df = segments_df.where("top > 0")
        if later_segments_df.isEmpty():
            range_nodes_df = _parts(segments_df, range_turns, scratch)
        else:
            with_totals_df = _with_subtree_totals(
                segments_df, _parts(later_segments_df, range_turns, scratch), scratch
            )
            # Later segments are much longer than most first segments, so partition them separately.
            segment_dfs = (
                with_totals_df.where(predicate) for predicate in ("top = 0", "top > 0")
            )
            range_nodes_df = union_all(
                [_parts(df, range_turns, scratch) for df in segment_dfs]
            )
        range_nodes_df = persistent_scratch.write(
            range_nodes_df.where("parent_id IS NOT NULL OR depth = 0")
        )

    min_id_aggs = (F.min(name).alias(name) for name in ("conv_id", "parent_conv_id"))
    merged_df = (
        range_nodes_df.where("is_part")
        .groupBy("node_id", "parent_id", "depth")
        .agg(*min_id_aggs, *(F.sum(name).alias(name) for name in _SUM_COLUMNS))
    )
    merged_df = persistent_scratch.write(merged_df)
    nodes_df = union_all(
        [range_nodes_df.where("NOT is_part").drop("is_part"), merged_df]
    )
    parents_df = merged_df.select("node_id", "conv_id").toDF(
        "parent_id", "parent_conv_id"
    )
    has_parent_conv_id = col("parent_conv_id").isNotNull()
    backfilled_df = join_lookup_table(
        nodes_df.where(~has_parent_conv_id).drop("parent_conv_id"),
        parents_df,
        ["parent_id"],
    )
    return Trie(nodes_df.where(has_parent_conv_id).unionByName(backfilled_df), ends_df)


def _with_subtree_totals(
    segments_df: DataFrame, later_nodes_df: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Add to each segment the totals of the later trees whose smallest member is its conversation."""
    join_keys = ["conv_id", "top"]
    roots_df = later_nodes_df.where("parent_id IS NULL").withColumnRenamed(
        "depth", "top"
    )
    totals_df = (
        union_all(
            [
                df.select(*join_keys, *_PROPAGATED_COLUMNS)
                for df in (roots_df, segments_df.where("goes_on"))
            ]
        )
        .groupBy(*join_keys)
        .agg(*(F.sum(name).alias(name) for name in _PROPAGATED_COLUMNS))
    )
    depth_desc_window = Window.partitionBy("conv_id").orderBy(desc("top"))
    descendant_totals = {
        name: F.sum(name).over(depth_desc_window) - col(name)
        for name in _PROPAGATED_COLUMNS
    }
    descendant_totals["n_children"] = lag("n_children").over(depth_desc_window)
    totals_df = scratch.write(totals_df.withColumns(descendant_totals))
    return (
        segments_df.drop(*_PROPAGATED_COLUMNS)
        .join(totals_df, join_keys, "left")
        .fillna(0, list(_PROPAGATED_COLUMNS))
    )


def _parts(
    segments_df: DataFrame, range_turns: int, scratch: ScratchSpace
) -> DataFrame:
    """Build the nodes of the segment trees, some partial. Each tree's root has a null parent."""
    spark = segments_df.sparkSession
    output = OutputSchema(spark, _PARTIAL_NODES_SCHEMA)
    total_size = segments_df.agg(F.sum(size("words") + 1)).first()[0] or 0
    num_ranges = max(
        ceil(total_size / range_turns), spark.sparkContext.defaultParallelism
    )
    distinct_paths_df = segments_df.groupBy("key", "top", "words").agg(
        F.min("conv_id").alias("conv_id"),
        F.max("goes_on").alias("goes_on"),
        count("*").alias("n_convs"),
        *(F.sum(name).alias(name) for name in _PROPAGATED_COLUMNS),
    )
    partitioned_df = distinct_paths_df.repartitionByRange(num_ranges, "key")
    partitioned_df = scratch.write(
        partitioned_df.withColumn("range", spark_partition_id())
    )
    # There is only one row per range, so this single-partition window stays small.
    range_window = Window.partitionBy(lit(0)).orderBy("range")
    boundaries_df = (
        partitioned_df.groupBy("range")
        .agg(F.min("key").alias("first"), F.max("key").alias("last"))
        .select(
            col("range").alias("of_range"),
            lag("last").over(range_window).alias("before"),
            lead("first").over(range_window).alias("after"),
        )
    )

    def build_nodes(paths: pa.Table, boundaries: pa.Table) -> pa.Table:
        prev_key = boundaries["before"][0].as_py()
        next_key = boundaries["after"][0].as_py()
        return output.table(
            *_build_range_nodes(paths.sort_by("key"), prev_key, next_key)
        )

    grouped_paths = partitioned_df.repartition(num_ranges, "range").groupBy("range")
    grouped_boundaries = boundaries_df.repartition(num_ranges, "of_range").groupBy(
        "of_range"
    )
    return grouped_paths.cogroup(grouped_boundaries).applyInArrow(
        build_nodes, output.schema
    )


def _build_range_nodes(
    segments: pa.Table, prev_key: bytes | None, next_key: bytes | None
) -> list[list]:
    """Build the nodes of one sorted range, with partial counts for those shared across ranges."""
    paths = segments.to_pydict()
    tree = RadixTree(paths["key"])

    def count_shared_nodes(key: bytes, other_key: bytes | None) -> int:
        return max(
            (common_prefix_length(key, other_key or b"") - NODE_ID_BYTES)
            // TURN_ID_BYTES
            + 1,
            0,
        )

    nodes: list[_NodeCounts] = []
    stack: list[_NodeCounts] = []
    for num_units, path_index, is_end in tree.prefixes(TURN_ID_BYTES):
        key, end_offset, conv_id = (
            tree.keys[path_index],
            num_units * TURN_ID_BYTES,
            paths["conv_id"][path_index],
        )
        num_turns = (end_offset - NODE_ID_BYTES) // TURN_ID_BYTES
        if num_turns < 0:
            continue
        if num_turns == 0:
            stack, hashes = [], [hashlib.sha256()]
            node = _NodeCounts(
                key[:end_offset], None, paths["top"][path_index], 0, conv_id
            )
        else:
            del stack[num_turns:], hashes[num_turns:]
            hashes.append(hashes[-1].copy())
            hashes[-1].update(key[end_offset - TURN_ID_BYTES : end_offset])
            node_id = hashlib.sha256(stack[0].id + hashes[-1].digest()).digest()
            word_count = paths["words"][path_index][num_turns - 1]
            node = _NodeCounts(
                node_id, stack[-1], stack[0].depth + num_turns, word_count, conv_id
            )
        if is_end:
            for name in _SUM_COLUMNS:
                setattr(node, name, paths[name][path_index])
        # A node on the boundary between two segments belongs to both trees.
        node.is_part = (is_end and paths["goes_on"][path_index]) or (
            num_turns == 0 and node.depth > 0
        )
        nodes.append(node)
        stack.append(node)

    # The traversal starts along the first path and ends along the last.
    for node in nodes[: count_shared_nodes(tree.keys[0], prev_key)]:
        node.is_part, node.is_new = True, False
    for node in stack[: count_shared_nodes(tree.keys[-1], next_key)]:
        node.is_part = True
    for node in reversed(nodes):
        node.finish()
    return [list(column) for column in zip(*(node.row() for node in nodes))]


class _NodeCounts:
    """A node's counts within one range. ``is_new`` is false if an earlier range also has the node."""

    __slots__ = (
        "id",
        "parent",
        "depth",
        "words",
        "conv_id",
        "is_new",
        "is_part",
        *_SUM_COLUMNS,
    )

    def __init__(
        self,
        node_id: bytes,
        parent: _NodeCounts | None,
        depth: int,
        words: int,
        conv_id: int,
    ):
        self.id = node_id
        self.parent = parent
        self.depth = depth
        self.words = words
        self.conv_id = conv_id
        self.is_new = True
        self.is_part = False
        self.n_convs = self.n_children = self.n_leaves = self.saved_tokens = 0

    def finish(self) -> None:
        """Finalize this node's counts and add them to its parent. Children must finish first."""
        self.n_leaves += not (self.n_children or self.is_part)
        self.saved_tokens += (self.n_convs - self.is_new) * self.words
        if parent := self.parent:
            parent.conv_id = min(parent.conv_id, self.conv_id)
            parent.n_convs += self.n_convs
            parent.n_children += self.is_new
            parent.n_leaves += self.n_leaves
            parent.saved_tokens += self.saved_tokens

    def row(self) -> tuple:
        parent = self.parent
        parent_conv_id = parent.conv_id if parent and not parent.is_part else None
        id_fields = (
            self.id,
            parent and parent.id,
            self.depth,
            self.conv_id,
            parent_conv_id,
        )
        return (
            *id_fields,
            self.n_convs,
            self.n_children,
            self.n_leaves,
            self.saved_tokens,
            self.is_part,
        )
