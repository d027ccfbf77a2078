"""Flatten news API responses into article rows. Only the archive operators require a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    lit,
    nullif,
    posexplode,
    posexplode_outer,
    struct,
    transform,
    when,
)

from tapewire.functions import strict_json
from tapewire.operators import responses as envelope
from tapewire.operators.grouping import get_latest_per_key

# The provider's JSON key for the article list, the article fields to parse,
# and the maximum number of articles published per response.
ARTICLES_KEY = "articles"
_ARTICLE_SCHEMA = "struct<title: variant, source: struct<name: variant>, publishedAt: variant, url: variant>"
MAX_ARTICLES = 5


def judge_responses(
    responses: DataFrame, article_count: int = MAX_ARTICLES
) -> DataFrame:
    """Validate each response, returning its first ``articles`` and any rejection ``reason``.

    Validation runs before the articles are exploded, so a response passes or fails as a whole.
    """
    parsed_df = envelope.parse_envelope(responses, ARTICLES_KEY)
    sliced_df = strict_json.with_pushdown_barrier(
        parsed_df, "leading", F.slice(_parse_article_array(), 1, article_count)
    )
    first_invalid_pos = array_position(
        transform("leading", _has_required_keys), False
    ).cast("int")
    validated_df = sliced_df.withColumn(
        "bad_article", nullif(first_invalid_pos, lit(0))
    )
    reason = coalesce(
        "envelope_fault",
        when(
            col("leading").isNull() | col("bad_article").isNotNull(), envelope.BAD_FIELD
        ),
    )
    return validated_df.select(
        lit("news").alias("feed"),
        "response_id",
        transform("leading", _flatten_article).alias("articles"),
        reason.alias("reason"),
        "bad_article",
        envelope.extract_provider_details(reason).alias("details"),
    )


def explode_accepted_articles(validated_df: DataFrame) -> DataFrame:
    """Explode accepted responses into one row per article, numbered in the provider's order."""
    exploded_df = envelope.filter_accepted(validated_df).select(
        "response_id", posexplode_outer("articles")
    )
    article_number = (col("pos") + 1).alias("article_number")
    return exploded_df.where(col("pos").isNotNull()).select(
        "response_id", article_number, "col.*"
    )


def explode_articles(
    responses: DataFrame, article_count: int | None = None
) -> DataFrame:
    """Explode all articles, or the first ``article_count`` per response, without validation."""
    articles = (
        _parse_article_array()
        if article_count is None
        else F.slice(_parse_article_array(), 1, article_count)
    )
    return (
        envelope.parse_envelope(responses, ARTICLES_KEY)
        .select("response_id", "fetched_at", posexplode(articles))
        .withColumns(
            {"article_number": col("pos") + 1, "flat": _flatten_article(col("col"))}
        )
        .select("response_id", "fetched_at", "article_number", "flat.*")
    )


def archive(responses: DataFrame) -> DataFrame:
    """Deduplicate articles by URL, keeping the latest values and adding occurrence statistics."""
    articles_df = (
        explode_articles(responses)
        .where(col("url").isNotNull())
        .withColumn("prominence", -col("article_number"))
        .drop("published_at")
    )
    return get_latest_per_key(
        articles_df,
        ["url"],
        ["fetched_at", "response_id", "prominence"],
        F.min("fetched_at").alias("first_seen"),
        count("*").alias("sightings"),
        F.min("article_number").alias("best_position"),
    ).select(
        "url",
        "title",
        "source_name",
        "first_seen",
        col("fetched_at").alias("last_seen"),
        "sightings",
        "best_position",
    )


def get_latest_article_texts(responses: DataFrame) -> DataFrame:
    """Return the most recently fetched ``title`` and ``description`` for each article ``url``."""
    field_names = "url", "title", "description"
    articles = strict_json.reshape(
        col("content"), f"array<{strict_json.object_schema(*field_names)}>"
    )
    text_cols = (
        strict_json.string(col("col")[name]).alias(name) for name in field_names
    )
    articles_df = (
        envelope.parse_envelope(responses, ARTICLES_KEY)
        .select("response_id", "fetched_at", posexplode(articles))
        .select(
            "fetched_at", "response_id", (-col("pos")).alias("prominence"), *text_cols
        )
        .where(col("url").isNotNull())
    )
    latest_df = get_latest_per_key(
        articles_df, ["url"], ["fetched_at", "response_id", "prominence"]
    )
    return latest_df.select(*field_names)


def _parse_article_array() -> Column:
    return strict_json.reshape(col("content"), f"array<{_ARTICLE_SCHEMA}>")


def _has_required_keys(article: Column) -> Column:
    """Check that all four keys exist. A JSON null is not SQL null, so it counts as present."""
    return (
        article["title"].isNotNull()
        & article["source"]["name"].isNotNull()
        & article["publishedAt"].isNotNull()
        & article["url"].isNotNull()
    )


def _flatten_article(article: Column) -> Column:
    return struct(
        strict_json.string(article["title"]).alias("title"),
        strict_json.string(article["source"]["name"]).alias("source_name"),
        strict_json.string(article["publishedAt"]).alias("published_at"),
        strict_json.string(article["url"]).alias("url"),
    )
