"""Per-key deduplication, ranking and join helpers that tolerate data skew."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return each key's row with the greatest ``order_cols``, plus any aliased per-key aggregates.

    Unlike a ranking window, an aggregate reduces each key map-side before the shuffle.
    """
    value_cols = [
        name for name in df.columns if name not in keys and name not in order_cols
    ]
    latest_df = df.groupBy(*keys).agg(
        F.max(struct(*order_cols, *value_cols)).alias("_row"), *agg_exprs
    )
    output_cols = [
        name if name in keys else col("_row")[name].alias(name) for name in df.columns
    ]
    return latest_df.select(*output_cols, *latest_df.columns[len(keys) + 1 :])


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in the ``place`` column.

    Spark applies rank limits of up to 1000 within each input partition before the shuffle,
    so a skewed group is never sent in full to a single task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    return df.withColumn("place", row_number).where(col("place") <= n)


def join_lookup_table(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with one row per join key.

    The join is null-safe. This also forces a separate shuffle on each side, even right after
    an aggregate on the same keys, which is the only plan shape in which adaptive query
    execution splits a skewed key across tasks.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = reduce(
        and_, (col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def add_group_totals(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Add per-key aggregates to each row, without sending a group to one task as a window would."""
    return join_lookup_table(df, df.groupBy(*keys).agg(*agg_exprs), keys)


def sum_by_condition(
    df: DataFrame, count_col: str, condition: Column
) -> tuple[int, int]:
    """Return the sums of ``count_col`` over rows matching ``condition`` and over all other rows."""
    matched_sum, total = df.agg(
        F.sum(when(condition, col(count_col))), F.sum(count_col)
    ).first()
    return matched_sum or 0, (total or 0) - (matched_sum or 0)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union batch or streaming DataFrames by column name; missing columns become null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
