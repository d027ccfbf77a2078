"""Keyword search over articles using an inverted index and BM25 ranking."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    lit,
    log,
    size,
    transform,
)

from tapewire.folders import Folder, cached
from tapewire.functions.text import ascii_words
from tapewire.operators.grouping import join_lookup_table, get_top_n_per_group
from tapewire.sinks.tables import VersionedTable

# Standard BM25 parameters: k1 (term frequency saturation) and b (document length normalization).
SATURATION, LENGTH_WEIGHT = 1.2, 0.75

_INDEX_SCHEMA = (
    "part STRING, word STRING, url STRING, title STRING, occurrences BIGINT, word_count BIGINT, "
    "article_count BIGINT"
)


class ArticleIndex:
    """Inverted index stored as one table, so one rename atomically replaces its three partitions.

    ``postings`` has one row per word and article, in files sorted by word so that a search skips
    nearly all row groups. ``articles`` holds the titles, and ``totals`` the corpus statistics.
    """

    def __init__(self, folder: Folder):
        self._table = VersionedTable(folder, _INDEX_SCHEMA, split_by=["part"])

    def rebuild(self, articles: DataFrame) -> None:
        """Index the ``title`` and ``description`` of articles, which must be unique on ``url``."""
        words = ascii_words(concat_ws(" ", "title", "description")).alias("words")
        tokenized = articles.select("url", "title", words).withColumn(
            "word_count", size("words")
        )
        with cached(tokenized):
            postings = (
                tokenized.select("url", "word_count", explode("words").alias("word"))
                .groupBy("word", "url", "word_count")
                .agg(count("*").alias("occurrences"))
            )
            totals = tokenized.agg(
                count("*").alias("article_count"),
                F.sum("word_count").alias("word_count"),
            )
            index_df = postings.withColumn("part", lit("postings"))
            for part, part_df in {
                "articles": tokenized.drop("words"),
                "totals": totals,
            }.items():
                index_df = index_df.unionByName(
                    part_df.withColumn("part", lit(part)), True
                )
            # Include url in the range partitioning to spread very common words over many files.
            sort_cols = "part", "word", "url"
            self._table.replace(
                index_df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
            )

    def search(self, queries: Sequence[str], top_n: int) -> DataFrame:
        """Return each query's top matches on any of its terms, ranked by ``relevance`` then url."""
        query_terms = sorted(
            {(q, word.lower()) for q in queries for word in re.findall("[A-Za-z]+", q)}
        )
        doc_count, total_words = (
            self._part("totals").select("article_count", "word_count").first()
        )
        postings = self._part("postings").where(
            col("word").isin([word for _, word in query_terms])
        )
        doc_freq = count("*")
        idf = log(1 + (doc_count - doc_freq + 0.5) / (doc_freq + 0.5)).alias("rarity")
        weighted = join_lookup_table(
            postings, postings.groupBy("word").agg(idf), ["word"], "inner"
        )

        term_freq = col("occurrences")
        relative_length = col("word_count") * doc_count / (total_words or 1)
        length_norm = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * relative_length)
        term_score = (
            col("rarity") * (SATURATION + 1) * term_freq / (term_freq + length_norm)
        )
        pairs = lit([list(pair) for pair in query_terms]).cast("array<array<string>>")
        matching_queries = transform(
            F.filter(pairs, lambda pair: pair[1] == col("word")), lambda p: p[0]
        )
        matches = (
            weighted.withColumn("search_text", explode(matching_queries))
            .groupBy("search_text", "url")
            .agg(F.sum(term_score).alias("relevance"))
        )
        rank_order = [F.round("relevance", 9).desc(), "url"]
        top_matches = get_top_n_per_group(matches, ["search_text"], rank_order, top_n)
        with_titles = top_matches.join(
            self._part("articles").select("url", "title"), "url"
        )
        return with_titles.select("search_text", "place", "url", "title", "relevance")

    def _part(self, name: str) -> DataFrame:
        return self._table.read().where(col("part") == name)
