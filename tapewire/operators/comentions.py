"""Weighted PageRank over the graph of symbols co-mentioned in headlines.

A title that mentions k symbols implies k * (k - 1) / 2 edges. These are never materialized: the
graph is stored as groups of symbols, and a symbol's sum over its neighbours is computed from each
of its groups' totals minus its own contribution.
"""

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    monotonically_increasing_id,
    shiftright,
    size,
    sort_array,
    struct,
)

from tapewire.folders import materialize, temporary_folder
from tapewire.functions.text import digest, mentioned_symbols
from tapewire.operators.coverage import mentions_symbol
from tapewire.operators.grouping import join_lookup_table, union_all

_MAX_ITERATIONS = 400
# Residuals below this fraction of a centrality are rounding error that iterating cannot reduce.
_ROUNDING_TOLERANCE = 1e-12


def compute_comention_rank(
    news_records: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute each symbol's neighbour count, edge weight and centrality.

    ``tolerance`` bounds the relative error of the centrality.
    """
    memberships_df = materialize(_build_group_memberships(news_records))
    symbols_df = materialize(_assign_symbol_ids(memberships_df))
    ids_df = symbols_df.select("symbol", "id", "home")
    members = materialize(
        join_lookup_table(memberships_df, ids_df, ["symbol"]).select(
            "group", "titles", "id", "home"
        )
    )
    ranks_df = _compute_page_rank(
        symbols_df.select("id", "edge_weight"), members, damping, tolerance
    )
    neighbour_count = col("home_size") - 1 + coalesce("beyond_home", lit(0))
    return (
        symbols_df.join(_count_neighbours_outside_primary_group(members), "id", "left")
        .join(ranks_df, "id")
        .select(
            "symbol",
            neighbour_count.alias("neighbour_count"),
            "edge_weight",
            "centrality",
        )
    )


def _build_group_memberships(news_records: DataFrame) -> DataFrame:
    """Return one row per distinct symbol set and member, with the set's title count."""
    symbols = sort_array(mentioned_symbols("title")).alias("symbols")
    return (
        news_records.where(mentions_symbol("title"))
        .select("title", symbols)
        .where(size("symbols") > 1)
        .distinct()
        .groupBy("symbols")
        .agg(count("*").alias("titles"))
        .withColumns(
            {"group": digest(array_join("symbols", " ")), "size": size("symbols")}
        )
        .select("group", "size", "titles", explode("symbols").alias("symbol"))
    )


def _assign_symbol_ids(memberships_df: DataFrame) -> DataFrame:
    """Assign each symbol an ID, an edge weight and a primary group (``home``, its largest).

    Symbols with the same primary group get adjacent IDs.
    """
    return (
        memberships_df.groupBy("symbol")
        .agg(
            F.sum(col("titles") * (col("size") - 1)).alias("edge_weight"),
            F.max("size").cast("bigint").alias("home_size"),
            max_by("group", struct("size", "group")).alias("home"),
        )
        .orderBy("home", "symbol")
        .withColumn("id", monotonically_increasing_id())
    )


def _count_neighbours_outside_primary_group(members: DataFrame) -> DataFrame:
    """Count each symbol's distinct neighbours that are not in its primary group.

    The primary group is counted by its size alone, so a title that lists the whole market is not
    expanded once per symbol. The other groups are unioned as bitmaps, with 64 symbols per row.
    """
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), (col("id") % 64).cast("int")
    )
    group_bitmaps_df = members.groupBy("group", shiftright("id", 6).alias("word")).agg(
        bit_or(bit_mask).alias("bits")
    )
    neighbour_bitmaps_df = (
        members.where(col("group") != col("home"))
        .join(group_bitmaps_df, "group")
        .groupBy("id", "home", "word")
        .agg(bit_or("bits").alias("met"))
    )
    non_primary_bits = col("met").bitwiseAND(bitwise_not(coalesce("bits", lit(0))))
    return (
        join_lookup_table(
            neighbour_bitmaps_df,
            group_bitmaps_df.withColumnRenamed("group", "home"),
            ["home", "word"],
        )
        .groupBy("id")
        .agg(F.sum(bit_count(non_primary_bits)).alias("beyond_home"))
    )


def _compute_page_rank(
    symbols_df: DataFrame, members: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Solve for PageRank by conjugate gradients, with one pass over the groups per iteration.

    With x = centrality / edge_weight the system is (D - damping * A) x = teleport, where A holds
    the edge weights and D their row sums. The matrix is symmetric positive definite, and D is the
    preconditioner. The Chronopoulos and Gear (1989) variant needs only two inner products per
    iteration, which are observed while the previous iteration is written to shared storage. If all
    residuals are below ``tolerance * teleport``, every centrality's relative error is bounded by
    ``tolerance``.
    """
    symbol_count, total_weight = symbols_df.agg(
        count("*"), F.sum("edge_weight")
    ).first()
    if not symbol_count:
        return symbols_df.select("id", lit(0.0).alias("centrality"))
    teleport = (1 - damping) / symbol_count
    weight = col("edge_weight")
    x = col("x")
    residual = col("residual")
    # z is the preconditioned residual. The *_matvec values and the direction_effect column
    # hold the product of the system matrix and the corresponding vector.
    z = residual / weight
    z_matvec = residual - damping * col("neighbour_sum")
    metrics = [
        F.sum(z * residual).alias("size"),
        F.sum(z * z_matvec).alias("curvature"),
        F.max(F.abs(residual) - _ROUNDING_TOLERANCE * weight * x).alias("worst"),
    ]
    state = symbols_df.withColumns(
        {
            "x": lit(1 / total_weight),
            "residual": teleport - (1 - damping) * weight / total_weight,
            "direction": lit(0.0),
            "direction_effect": lit(0.0),
        }
    )
    prev_rho, alpha = float("inf"), 1.0
    with temporary_folder(symbols_df.sparkSession) as checkpoint_dir:
        for _ in range(_MAX_ITERATIONS):
            observation = Observation()
            with_sums_df = _with_neighbour_sums(state, members, z)
            state = materialize(
                with_sums_df.observe(observation, *metrics), checkpoint_dir
            )
            rho, curvature, max_residual = (
                observation.get[name] for name in ("size", "curvature", "worst")
            )
            if max_residual <= tolerance * teleport:
                return materialize(state.select("id", (x * weight).alias("centrality")))
            beta = rho / prev_rho
            prev_rho, alpha = rho, rho / (curvature - beta * rho / alpha)
            direction = z + beta * col("direction")
            direction_matvec = z_matvec + beta * col("direction_effect")
            state = state.select(
                "id",
                weight,
                (x + alpha * direction).alias("x"),
                (residual - alpha * direction_matvec).alias("residual"),
                direction.alias("direction"),
                direction_matvec.alias("direction_effect"),
            )
    raise RuntimeError(
        f"PageRank is not within {tolerance} after {_MAX_ITERATIONS} passes."
    )


def _with_neighbour_sums(
    state: DataFrame, members: DataFrame, value: Column
) -> DataFrame:
    """Add ``neighbour_sum``, the edge-weighted sum of ``value`` over each symbol's neighbours.

    Only ``value`` is shuffled with the members. The other state columns are merged back in the
    final aggregation.
    """
    # Group size is bounded by title length, so each window partition stays small.
    sum_excluding_self = F.sum("value").over(Window.partitionBy("group")) - col("value")
    contributions_df = join_lookup_table(
        members, state.select("id", value.alias("value")), ["id"], "inner"
    ).select("id", (col("titles") * sum_excluding_self).alias("neighbour_sum"))
    combined_df = union_all([state, contributions_df])
    return combined_df.groupBy("id").agg(
        *(F.sum(name).alias(name) for name in combined_df.drop("id").columns)
    )
