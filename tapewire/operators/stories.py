"""Group titles into stories: the connected components of titles that share URLs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tapewire.folders import materialize, temporary_folder
from tapewire.operators.grouping import join_lookup_table, union_all, add_group_totals


def group_titles_into_stories(news_records: DataFrame) -> DataFrame:
    """Return each distinct title with its story's ID (the smallest record ID) and size."""
    title_url_pairs = materialize(
        news_records.where(col("title").isNotNull())
        .groupBy("title", "url")
        .agg(F.min("record_id").alias("record_id"))
    )
    # Use the smallest record ID of each title or URL as its node ID. Collisions are harmless: a
    # title and a URL with the same ID occur in the same record, so they belong to the same story.
    titles = materialize(
        title_url_pairs.groupBy("title").agg(F.min("record_id").alias("node"))
    )
    with_url = title_url_pairs.where(col("url").isNotNull())
    urls = materialize(with_url.groupBy("url").agg(F.min("record_id").alias("other")))
    edges = join_lookup_table(
        join_lookup_table(with_url, titles, ["title"]), urls, ["url"]
    ).select("node", "other")

    nodes = union_all([titles, urls.select(col("other").alias("node"))])
    labeled_nodes = join_lookup_table(
        nodes, find_connected_components(edges), ["node"]
    ).withColumn("component", coalesce("component", "node"))
    stories = add_group_totals(
        labeled_nodes,
        ["component"],
        F.min("node").alias("story_id"),
        count("title").alias("title_count"),
        count_if(col("title").isNull()).alias("url_count"),
    )
    return stories.where(col("title").isNotNull()).select(
        "title", "story_id", "title_count", "url_count"
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each edge endpoint (``node``, ``other``) with a representative of its ``component``.

    Nodes that have only self-loops are omitted. Uses randomized contraction
    (Bögeholz, Brand and Todor, 2020): every node merges into the neighbor with the smallest
    hash, which shrinks any graph by a constant fraction. The number of iterations is therefore
    logarithmic in component size, even for a long chain, and all iterations combined read the
    edges only a few times. Only the final result is kept on disk.
    """
    with temporary_folder(edges.sparkSession) as temp_dir:
        mappings = []
        edges = materialize(_simplify_edges(edges), temp_dir)
        while not edges.isEmpty():
            mapping = materialize(
                _select_representatives(edges, seed=len(mappings)), temp_dir
            )
            mappings.append(mapping)
            relabeled = _relabel_endpoint(
                _relabel_endpoint(edges, mapping, "node"), mapping, "other"
            )
            edges = materialize(_simplify_edges(relabeled), temp_dir)

        labels = edges.select("node", col("node").alias("component"))
        for mapping in reversed(mappings):
            leader_labels = labels.withColumnRenamed("node", "leader")
            labels = join_lookup_table(mapping, leader_labels, ["leader"]).select(
                "node", coalesce("component", "leader").alias("component")
            )
        return materialize(labels)


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and duplicate undirected edges."""
    endpoints = least("node", "other").alias("node"), greatest("node", "other").alias(
        "other"
    )
    return edges.where(col("node") != col("other")).select(*endpoints).distinct()


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    candidates = edges.select(
        explode(array("node", "other")).alias("member"),
        when(_hash_priority("node", seed) <= _hash_priority("other", seed), col("node"))
        .otherwise(col("other"))
        .alias("candidate"),
    )
    representative = min_by("candidate", _hash_priority("candidate", seed)).alias(
        "leader"
    )
    return candidates.groupBy(col("member").alias("node")).agg(representative)


def _hash_priority(node_col: str, seed: int) -> Column:
    return xxhash64(lit(seed), node_col)


def _relabel_endpoint(edges: DataFrame, mapping: DataFrame, endpoint: str) -> DataFrame:
    joined = join_lookup_table(
        edges, mapping.withColumnRenamed("node", endpoint), [endpoint], "inner"
    )
    return joined.withColumn(endpoint, col("leader")).drop("leader")
