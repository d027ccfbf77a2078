"""Detect names that differ only in case or whitespace.

All other jobs compare text exactly, so these variants split one symbol, outlet or headline into
several. These reports list the variants and the canonical form each should be mapped to.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, struct

from tapewire.functions.text import folded
from tapewire.operators.grouping import add_group_totals


def find_nonstandard_spellings(records: DataFrame, col_name: str) -> DataFrame:
    """Return each ``spelling`` in a column that differs from the name's most frequent spelling."""
    spelling_counts = (
        records.where(col(col_name).isNotNull())
        .groupBy(col(col_name).alias("spelling"))
        .agg(count_distinct("record_id").alias("record_count"))
        .withColumn("folded", folded("spelling"))
    )
    most_frequent = F.min(struct((-col("record_count")).alias("rarity"), "spelling"))
    return (
        add_group_totals(spelling_counts, ["folded"], most_frequent.alias("usual"))
        .where(col("spelling") != col("usual.spelling"))
        .select(
            "spelling",
            "record_count",
            col("usual.spelling").alias("usual_spelling"),
            (-col("usual.rarity")).alias("usual_count"),
        )
    )


def find_headline_variants(headlines: DataFrame) -> DataFrame:
    """Return stored headlines that have variants, flagging conflicting sentiment labels."""
    labels_differ = coalesce(F.min("sentiment") != F.max("sentiment"), lit(False))
    return (
        add_group_totals(
            headlines.withColumn("folded_headline", folded("headline")),
            ["folded_headline"],
            count("*").alias("variant_count"),
            labels_differ.alias("labels_differ"),
        )
        .where(col("variant_count") > 1)
        .select(
            "headline", "sentiment", "folded_headline", "variant_count", "labels_differ"
        )
    )
