"""Match headlines to symbols using company names extracted from other headlines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    inline,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    struct,
    substring_index,
    transform,
    when,
)

from tapewire.functions.text import ascii_words
from tapewire.operators.coverage import explode_symbol_mentions
from tapewire.operators.grouping import join_lookup_table

# Matches a word followed by a symbol in parentheses, as in "Acme ($ACM)".
_NAME_AND_SYMBOL_PATTERN = r"(?<![A-Za-z])[A-Za-z]++ \(\$[A-Z]++\)"


def extract_company_names(titles: DataFrame) -> DataFrame:
    """Map each lowercase company ``name`` to the ``symbol`` it is paired with in the most titles.

    Ties are broken by the symbol that sorts first.
    """
    matches = regexp_extract_all("title", lit(_NAME_AND_SYMBOL_PATTERN), 0)
    pairs = transform(
        matches,
        lambda pair: struct(
            lower(substring_index(pair, " ", 1)).alias("name"),
            regexp_extract(pair, r"\$([A-Z]+)", 1).alias("symbol"),
        ),
    )
    pair_counts_df = (
        titles.select(inline(array_distinct(pairs))).groupBy("name", "symbol").count()
    )
    most_frequent_symbol = F.min(struct(-col("count"), "symbol"))["symbol"]
    return pair_counts_df.groupBy("name").agg(most_frequent_symbol.alias("symbol"))


def tag_titles(titles: DataFrame, company_names: DataFrame) -> DataFrame:
    """Return each title and symbol match, with ``found_by`` set to ``tag``, ``name`` or ``both``."""
    words_df = titles.withColumn("name", explode(array_distinct(ascii_words("title"))))
    joined_df = join_lookup_table(words_df, company_names, ["name"], "inner")
    name_matches_df = joined_df.select("title", "symbol", lit("name").alias("by"))
    tag_matches_df = explode_symbol_mentions(titles, "title").withColumn(
        "by", lit("tag")
    )
    found_by = when(F.min("by") == F.max("by"), F.min("by")).otherwise("both")
    return (
        name_matches_df.unionByName(tag_matches_df)
        .groupBy("title", "symbol")
        .agg(found_by.alias("found_by"))
    )
