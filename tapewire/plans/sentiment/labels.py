"""Batch labelling and store maintenance. Jobs that classify text accept a classifier override."""

from pyspark.sql import DataFrame, SparkSession

from tapewire.deployment import Deployment
from tapewire.operators.grouping import get_latest_per_key
from tapewire.operators.spellings import find_headline_variants
from tapewire.sentiment import training
from tapewire.sentiment.classifiers import ClassifierLike, label_distinct


def headline_sentiment(
    spark: SparkSession, data_dir: str, classifier: ClassifierLike | None = None
) -> DataFrame:
    """Classify the sentiment of each archived record's title.

    Titles are not truncated. A null title gets a null label and is never passed to the
    classifier.
    """
    deployment = Deployment(spark, data_dir)
    titles_df = (
        deployment.landed("news_records").select("record_id", "title").distinct()
    )
    return deployment.classifier(classifier).label(titles_df, "title")


def last_write_wins(
    spark: SparkSession, data_dir: str, classifier: ClassifierLike | None = None
) -> DataFrame:
    """Label the latest record for each archived title, which an upsert by title would keep."""
    deployment = Deployment(spark, data_dir)
    news_df = (
        deployment.landed("news_records")
        .where("title IS NOT NULL")
        .drop("url", "published_at")
    )
    latest_df = get_latest_per_key(news_df, ["title"], ["fetched_at", "record_id"])
    return label_distinct(deployment.classifier(classifier), latest_df, "title")


def keyed_upsert(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    classifier: ClassifierLike | None = None,
) -> DataFrame:
    """Label every archived title and upsert it into a copy of the store."""
    deployment = Deployment(spark, data_dir, work_dir)
    store = deployment.seeded_sentiment_store()
    news_df = deployment.landed("news_records").withColumnRenamed("title", "headline")
    store.label_and_upsert(news_df, "fetched_at", deployment.classifier(classifier))
    return store.read()


def sentiment_store_backfill(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    classifier: ClassifierLike | None = None,
) -> DataFrame:
    """Backfill a copy of the store with labels for archived titles that do not have one.

    Returns the full store, with each row's outcome from this run.
    """
    deployment = Deployment(spark, data_dir, work_dir)
    store = deployment.seeded_sentiment_store()
    outcomes_df = store.backfill(
        deployment.landed("news_records"), deployment.classifier(classifier)
    )
    return store.read().join(outcomes_df, "headline", "left").fillna("kept", "outcome")


def sentiment_store_rescore(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    classifier: ClassifierLike | None = None,
) -> DataFrame:
    """Rescore a copy of the store after a classifier change and return the changed rows.

    Only rows whose label changed are written. A stored null label always counts as changed.
    """
    deployment = Deployment(spark, data_dir, work_dir)
    return deployment.seeded_sentiment_store().rescore(
        deployment.classifier(classifier)
    )


def retitled_headline_cleanup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Delete superseded headlines from a copy of the store and return them.

    An upsert by headline inserts an article's new title but never deletes its old one. A headline
    is kept if it is still the current title of any URL, or if it does not appear in the archive.
    """
    deployment = Deployment(spark, data_dir, work_dir)
    return deployment.seeded_sentiment_store().remove_retitled(
        deployment.landed("news_records")
    )


def headline_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored headlines that differ only in case or whitespace, and flag conflicting labels.

    The store is keyed by exact text, so each variant has its own row and label.
    """
    return find_headline_variants(
        Deployment(spark, data_dir).landed("stored_sentiments")
    )


def sentiment_classifier_evaluation(
    spark: SparkSession, data_dir: str, classifier: ClassifierLike | None = None
) -> DataFrame:
    """Compute the classifier's precision, recall and F1 against human annotations.

    Run this before using a classifier to populate the store. Every annotation counts, even when
    annotators disagree about a headline.
    """
    deployment = Deployment(spark, data_dir)
    annotations_df = training.filter_usable_labels(deployment.landed("headline_labels"))
    return training.evaluate(annotations_df, deployment.classifier(classifier))
