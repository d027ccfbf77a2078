"""Encode conversations as paths of turn ids, segmented so no task holds all of a long one.

A turn's id is a 128-bit digest of its role and text, so the text is never shuffled. A path is a
concatenation of big-endian turn ids. A segment's ``key`` is the id of its parent trie node followed
by its own part of the path, so two keys share a prefix only if all earlier turns match.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    row_number,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from tapewire.llm.frames import ScratchSpace
from tapewire.operators.grouping import join_lookup_table

TURN_ID_BYTES = 16
NODE_ID_BYTES = 32
ROOT_ID = bytes(NODE_ID_BYTES)


def turn_summary(order_col: str, role_col: str, text_col: str) -> Column:
    """Build the struct the trie needs for a turn: ``order``, ``id`` and word count ``words``."""
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in (role_col, text_col)
    )
    # Length-prefix the role so that different (role, text) pairs never encode to the same string.
    encoded = concat(length(role).cast("string"), lit(":"), role, text)
    return struct(
        col(order_col).alias("order"),
        substring(_sha256(encoded), 1, TURN_ID_BYTES).alias("id"),
        regexp_count(text, lit(r"[^\x20\x09-\x0D]+")).alias("words"),
    )


def segments(turns: DataFrame, size: int, scratch: ScratchSpace) -> DataFrame:
    """Split conversations into segments of ``size`` turns; the last segment may be shorter.

    ``turns`` has a ``conv_id`` and a ``turn`` struct from ``turn_summary``. Each segment has its
    ``conv_id``, ``key``, starting depth (``top``), per-turn word counts (``words``), end node id
    (``end_id``) and whether the conversation continues (``goes_on``). A null turn is only a
    placeholder for its conversation, which gets one empty segment if it has no other turns.
    """
    turns = scratch.write(turns)
    counts = turns.groupBy("conv_id").agg(count("turn").alias("n_turns"))
    long_convs = scratch.write(counts.where(col("n_turns") > size))
    n_long_turns = long_convs.agg(F.sum("n_turns")).first()[0]

    short_turns = join_lookup_table(
        turns, long_convs, ["conv_id"], "left_anti"
    ).withColumn("top", lit(0).cast("long"))
    result = _collect_paths(short_turns).withColumns(
        {"top_id": lit(ROOT_ID), "goes_on": lit(False)}
    )
    if n_long_turns:
        long_turns = join_lookup_table(
            turns, long_convs, ["conv_id"], "left_semi"
        ).dropna(subset="turn")
        indexed = _with_turn_position(long_turns, ceil(n_long_turns / size), scratch)
        paths = _collect_paths(
            indexed.withColumn("top", col("place") - col("place") % size)
        )
        result = result.unionByName(_link_segments(scratch.write(paths), size))
    return result.select(
        "conv_id",
        concat("top_id", "path").alias("key"),
        "top",
        "words",
        _node_id(col("top_id"), _sha256("path")).alias("end_id"),
        "goes_on",
    )


def _collect_paths(turns: DataFrame) -> DataFrame:
    sorted_turns = sort_array(collect_list("turn")).alias("turns")
    path = unhex(array_join(transform("turns", lambda turn: F.hex(turn["id"])), ""))
    grouped = turns.groupBy("conv_id", "top").agg(sorted_turns)
    return grouped.select("conv_id", "top", path.alias("path"), "turns.words")


def _with_turn_position(
    turns: DataFrame, num_partitions: int, scratch: ScratchSpace
) -> DataFrame:
    """Add ``place``, the 0-based position in the conversation, using balanced range partitions."""
    # Duplicate rows are interchangeable, so any salt can spread them across partitions.
    salted = turns.withColumn("salt", monotonically_increasing_id())
    partitioned = salted.repartitionByRange(
        num_partitions, "conv_id", "turn", "salt"
    ).drop("salt")
    partitioned = scratch.write(partitioned.withColumn("range", spark_partition_id()))
    running_count = F.sum("count").over(Window.partitionBy("conv_id").orderBy("range"))
    sizes = partitioned.groupBy("conv_id", "range").count()
    offsets = sizes.select(
        "conv_id", "range", (running_count - col("count")).alias("start")
    )
    local_rank = row_number().over(
        Window.partitionBy("conv_id", "range").orderBy("turn")
    )
    with_offsets = partitioned.join(offsets, ["conv_id", "range"])
    return with_offsets.select(
        "conv_id", "turn", (col("start") + local_rank - 1).alias("place")
    )


def _link_segments(paths: DataFrame, size: int) -> DataFrame:
    """Add each segment's parent node id, ``top_id``, aggregating only one digest per segment."""

    def append_node_id(ids: Column, digest: Column) -> Column:
        return array_append(ids, _node_id(element_at(ids, -1), digest))

    digests = sort_array(collect_list(struct("top", _sha256("path").alias("digest"))))
    parent_ids = aggregate("digests.digest", array(lit(ROOT_ID)), append_node_id)
    parents = (
        paths.groupBy("conv_id")
        .agg(digests.alias("digests"))
        .withColumn("n", F.size("digests"))
        .select("conv_id", "n", posexplode(parent_ids).alias("at", "top_id"))
        .withColumns(
            {"top": col("at").cast("long") * size, "goes_on": expr("at + 1 < n")}
        )
    )
    return paths.join(parents.drop("at", "n"), ["conv_id", "top"])


def _node_id(parent_id: Column, path_digest: Column) -> Column:
    child_id = _sha256(concat(parent_id, path_digest))
    return when(path_digest == _sha256(lit("")), parent_id).otherwise(child_id)


def _sha256(value: Column | str) -> Column:
    return unhex(sha2(value, 256))
