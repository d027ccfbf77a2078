"""The sentiment store, keyed by exact headline, and its maintenance operations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, max_by, struct, when

from tapewire.folders import Folder, cached, materialize
from tapewire.operators.grouping import sum_by_condition, add_group_totals
from tapewire.sentiment.classifiers import Classifier, label_distinct
from tapewire.sinks.tables import KeyedTable, SummaryTable


class SentimentStore:
    """Stores one label per headline. A record with an older ``last_time`` never overwrites it."""

    def __init__(self, folder: Folder):
        schema = "headline STRING, sentiment STRING, last_time TIMESTAMP"
        self.table = KeyedTable(
            folder, schema, keys=["headline"], newest_by=["last_time"]
        )

    def read(self) -> DataFrame:
        return self.table.read().select("headline", "sentiment")

    def seed(self, labels_df: DataFrame) -> None:
        """Initialize the store from a snapshot of an earlier one. Seeding again is a no-op."""
        self.table.seed(labels_df.withColumn("last_time", lit(None)), load_id="seed")

    def label_and_upsert(
        self,
        df: DataFrame,
        time_col: str,
        classifier: Classifier,
        load_id: str | None = None,
    ) -> tuple[int, int]:
        """Label each distinct non-null ``headline`` once and upsert the result.

        Returns the counts of input rows with and without a headline.
        """
        headlines_df = df.groupBy("headline").agg(
            F.max(time_col).alias("last_time"), count("*").alias("count")
        )
        with cached(headlines_df):
            labeled_df = label_distinct(
                classifier, headlines_df.dropna(subset="headline"), "headline"
            )
            self.table.upsert(labeled_df, load_id)
            return sum_by_condition(headlines_df, "count", col("headline").isNotNull())

    def rescore(self, classifier: Classifier) -> DataFrame:
        """Relabel all headlines, then upsert and return only the rows whose label changed."""
        stored_df = self.table.read().withColumnRenamed("sentiment", "old_sentiment")
        relabeled_df = label_distinct(classifier, stored_df, "headline")
        changes_df = materialize(relabeled_df.where("NOT sentiment <=> old_sentiment"))
        self.table.upsert(changes_df)
        new_sentiment = col("sentiment").alias("new_sentiment")
        return changes_df.select("headline", "old_sentiment", new_sentiment)

    def backfill(self, titles_df: DataFrame, classifier: Classifier) -> DataFrame:
        """Label only the titles that have no label yet, and return the ``outcome`` for each."""
        headlines_df = titles_df.where(col("title").isNotNull()).select(
            col("title").alias("headline")
        )
        stored_df = self.table.read().withColumn("is_stored", lit(True))
        unlabeled_df = (
            headlines_df.distinct()
            .join(stored_df, "headline", "left")
            .where(col("sentiment").isNull())
            .select(
                "headline",
                "last_time",
                when(col("is_stored"), "filled").otherwise("inserted").alias("outcome"),
            )
        )
        changes_df = materialize(label_distinct(classifier, unlabeled_df, "headline"))
        self.table.upsert(changes_df)
        return changes_df.select("headline", "outcome")

    def remove_retitled(self, news_df: DataFrame) -> DataFrame:
        """Delete and return the headlines whose articles have all been retitled."""
        removed_df = materialize(
            self.table.read().join(find_outdated_titles(news_df), "headline")
        )
        self.table.delete(removed_df)
        return removed_df.select("headline", "sentiment", "replaced_by")


class PostStore:
    """Stores the latest label, message count and peak score per subreddit and exact title."""

    def __init__(self, folder: Folder):
        schema = (
            "subreddit STRING, title STRING, message_count BIGINT, peak_score BIGINT, "
            "latest STRUCT<last_time: TIMESTAMP, sentiment: STRING>"
        )
        aggregations = {"message_count": F.sum, "peak_score": F.max, "latest": F.max}
        self._table = SummaryTable(folder, schema, ["subreddit", "title"], aggregations)

    def read(self) -> DataFrame:
        columns = (
            "subreddit",
            "title",
            "latest.sentiment",
            "message_count",
            "peak_score",
        )
        return self._table.read().select(*columns)

    def label_and_add(
        self, posts_df: DataFrame, classifier: Classifier, load_id: str | None = None
    ) -> tuple[int, int]:
        """Aggregate and label posts, once per load. Return the counts with and without a title."""
        titles_df = posts_df.groupBy("subreddit", "title").agg(
            count("*").alias("message_count"),
            F.max("score").alias("peak_score"),
            F.max("msg_time").alias("last_time"),
        )
        with cached(titles_df):
            labeled_df = label_distinct(
                classifier, titles_df.dropna(subset="title"), "title"
            )
            latest = struct("last_time", "sentiment")
            self._table.append(labeled_df.withColumn("latest", latest), load_id)
            return sum_by_condition(
                titles_df, "message_count", col("title").isNotNull()
            )


def find_outdated_titles(news_df: DataFrame) -> DataFrame:
    """Return each ``headline`` superseded at all of its URLs, with one replacement title."""
    url_titles_df = (
        news_df.where("title IS NOT NULL AND url IS NOT NULL")
        .groupBy("url", "title")
        .agg(
            F.max(struct("published_at", "fetched_at", "record_id")).alias(
                "last_sighting"
            )
        )
    )
    current_title = max_by("title", "last_sighting").alias("current_title")
    return (
        add_group_totals(url_titles_df, ["url"], current_title)
        .groupBy(col("title").alias("headline"))
        .agg(
            bool_or(col("title") == col("current_title")).alias("is_current"),
            F.min("current_title").alias("replaced_by"),
        )
        .where(~col("is_current"))
        .drop("is_current")
    )
