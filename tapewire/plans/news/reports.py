"""Reports on news coverage and its relationship to market prices."""

from pyspark.sql import DataFrame, SparkSession

from tapewire.deployment import Deployment, read_table
from tapewire.folders import materialize
from tapewire.operators import (
    articles,
    bars,
    comentions,
    companies,
    coverage,
    monitoring,
    performance,
    spellings,
    stories,
)
from tapewire.operators.search import ArticleIndex

ARTICLE_INDEX = "article_index"


def headline_syndication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles published by multiple outlets, with the first outlet and the extent of reuse.

    The sentiment store has one row per headline, so it cannot show syndication. Titles and outlets
    are matched exactly, and ties for first are broken by outlet name in ascending order.
    """
    return coverage.find_syndicated_titles(read_table(spark, data_dir, "news_records"))


def outlet_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map archived outlet names with extra whitespace or wrong case to their canonical spelling."""
    return spellings.find_nonstandard_spellings(
        read_table(spark, data_dir, "news_records"), "source_name"
    )


def story_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group titles into stories, following reprints and title changes transitively.

    A story is a connected component of titles linked by a shared URL. Counting stories instead of
    titles keeps a widely reprinted story from dominating. The story ID is its smallest record ID.
    """
    return stories.group_titles_into_stories(
        read_table(spark, data_dir, "news_records")
    )


def symbol_comention_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's centrality in the headline co-mention graph.

    Centrality is PageRank, with each edge weighted by the number of distinct titles that mention
    both symbols. Scores sum to 1, and symbols that are never co-mentioned are excluded.
    """
    return comentions.compute_comention_rank(
        read_table(spark, data_dir, "news_records")
    )


def news_delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the delay between publication and fetch for each outlet.

    The median, 90th and 99th percentiles, in seconds, show which outlets are polled too rarely.
    Each is an observed delay with a rank error of at most 0.1% of the records.
    """
    return monitoring.estimate_fetch_delay_quantiles(
        read_table(spark, data_dir, "news_records")
    )


def source_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive and negative articles by outlet and day, with all subtotals and the total.

    Each title counts once per outlet, on the day it was first fetched. ``grain`` identifies the
    aggregation level of a row, since the outlet name can itself be null.
    """
    deployment = Deployment(spark, data_dir)
    return coverage.aggregate_outlet_sentiment(
        deployment.landed("news_records"), deployment.classifier()
    )


def price_at_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each headline to the last known and next price of every symbol it mentions.

    The last known price is fetched at or before publication, which avoids look-ahead bias. The
    join has no time limit in either direction, and either price may be null.
    """
    deployment = Deployment(spark, data_dir)
    return coverage.join_quotes_around_headlines(
        deployment.landed("news_records"), deployment.landed("quote_records")
    )


def sentiment_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each symbol's daily net headline sentiment with its next return.

    Net sentiment is a day's positive title count minus its negative count. A symbol needs at least
    three such days, and its correlation is null if sentiment or return has zero variance.
    """
    deployment = Deployment(spark, data_dir)
    closes_df = bars.daily_bars(deployment.landed("quote_records"))
    return coverage.compute_sentiment_return_correlation(
        deployment.landed("news_records"), closes_df, deployment.classifier()
    )


def symbol_buzz_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate news and forum mentions by symbol and day, along with the day's close.

    Each title counts once per feed, on the day it was first fetched from that feed.
    """
    deployment = Deployment(spark, data_dir)
    closes_df = bars.daily_bars(deployment.landed("quote_records"))
    return coverage.aggregate_symbol_mentions(
        deployment.landed("news_records"),
        deployment.landed("post_listings"),
        closes_df,
        deployment.classifier(),
    )


def sentiment_strategy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a strategy that buys on a day's positive headlines and sells on negative ones.

    Positions are equally weighted and held from one close to the next. To avoid look-ahead bias,
    each title counts once, at its first fetch, and only if that was before the close.
    """
    deployment = Deployment(spark, data_dir)
    positions_df = performance.positions(
        deployment.landed("news_records"), deployment.classifier()
    )
    return performance.run_backtest(
        positions_df, bars.daily_bars(deployment.landed("quote_records"))
    )


def headline_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure excess returns over the five bars before and after positive and negative news.

    An event is a bar whose new titles have a majority sentiment. Excess return that accumulates
    before offset 0 means headlines lag prices; after offset 0, it means they lead prices. Returns
    that can only be explained by splits or bad prices are excluded.
    """
    deployment = Deployment(spark, data_dir)
    closes_df = bars.daily_bars(deployment.landed("quote_records"))
    return performance.run_event_study(
        deployment.landed("news_records"), closes_df, deployment.classifier()
    )


def article_search(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Index the titles and descriptions of all landed articles and run keyword searches.

    The ``searches`` setting lists the queries, and ``search_hits`` limits the results per query.
    Articles match on any query term and are ranked by BM25. The index is persisted in the
    ``article_index`` table, so the ``search`` command can query it without calling the provider.
    """
    deployment = Deployment(spark, data_dir, work_dir)
    index = ArticleIndex(deployment.table_folder(ARTICLE_INDEX))
    index.rebuild(
        articles.get_latest_article_texts(deployment.replies("news_responses"))
    )
    return index.search(deployment.settings.searches, deployment.settings.search_hits)


def headline_company_tagging(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Tag each title with the symbols it refers to, even if it only gives the company name.

    Company names are extracted from titles such as "Acme ($ACM) soars", saved to the
    ``company_names`` table, and applied to all titles, including earlier ones.
    """
    deployment = Deployment(spark, data_dir, work_dir)
    titles_df = materialize(
        deployment.landed("news_records").select("title").dropna().distinct()
    )
    return companies.tag_titles(
        titles_df,
        deployment.save("company_names", companies.extract_company_names(titles_df)),
    )
