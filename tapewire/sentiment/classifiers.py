"""Interchangeable sentiment classifiers that label text as POSITIVE or NEGATIVE."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from typing import Protocol

import pandas as pd
from pyspark.ml.model_cache import ModelCache
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    pandas_udf,
    posexplode_outer,
    when,
)

from tapewire.functions.text import ascii_words
from tapewire.operators.grouping import join_lookup_table

POSITIVE = "POSITIVE"
NEGATIVE = "NEGATIVE"

# Takes a list of non-null texts and returns one label per text.
LabelTextsFn = Callable[[list[str]], Iterable[str]]


class Classifier(Protocol):
    def label(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add a ``sentiment`` column with the label for ``text_col``, or null for null text."""


# Types that a job accepts to override its default classifier.
ClassifierLike = Classifier | LabelTextsFn


def as_classifier(classifier: ClassifierLike) -> Classifier:
    return (
        classifier if hasattr(classifier, "label") else PythonClassifier.of(classifier)
    )


def label_distinct(classifier: Classifier, df: DataFrame, text_col: str) -> DataFrame:
    """Label already deduplicated rows, using the classifier's fast path if it has one."""
    return getattr(classifier, "label_distinct", classifier.label)(df, text_col)


def is_positive() -> Column:
    return col("sentiment") == POSITIVE


class LexiconClassifier:
    """Labels text POSITIVE if its word weights sum to at least 0. Runs entirely in the JVM.

    The words of each distinct text are joined to the lexicon, so the lexicon can be any size. The
    input is scanned twice and must be a batch DataFrame; streams label inside their batch writer.
    """

    def __init__(self, terms_df: DataFrame):
        self._terms = terms_df.select("term", "weight").where(col("weight") != 0)

    def scored(
        self, df: DataFrame, text_col: str, output_col: str = "score"
    ) -> DataFrame:
        """Add a column with the sum of the text's word weights."""
        words_df = (
            df.select(text_col)
            .distinct()
            .withColumn("term", explode(ascii_words(text_col)))
        )
        weighted_df = join_lookup_table(words_df, self._terms, ["term"], "inner")
        scores_df = weighted_df.groupBy(text_col).agg(F.sum("weight").alias(output_col))
        score = when(col(text_col).isNotNull(), coalesce(output_col, lit(0)))
        return join_lookup_table(df, scores_df, [text_col]).withColumn(
            output_col, score
        )

    def label(self, df: DataFrame, text_col: str) -> DataFrame:
        sentiment = when(col("_score") >= 0, POSITIVE).when(col("_score") < 0, NEGATIVE)
        return (
            self.scored(df, text_col, "_score")
            .withColumn("sentiment", sentiment)
            .drop("_score")
        )

    def label_distinct(self, df: DataFrame, text_col: str) -> DataFrame:
        """Label distinct rows in one scan, carrying all columns through to avoid a join back.

        If the lexicon is small, input that comes from an aggregation needs no further shuffle.
        """
        words_df = df.select(
            "*", posexplode_outer(ascii_words(text_col)).alias("_place", "_term")
        )
        weighted_df = join_lookup_table(
            words_df, self._terms.toDF("_term", "_weight"), ["_term"]
        )
        filtered_df = weighted_df.where(
            "_weight IS NOT NULL OR _place IS NULL OR _place = 0"
        )
        sentiment = when(F.sum("_weight") < 0, NEGATIVE).when(
            col(text_col).isNotNull(), POSITIVE
        )
        return filtered_df.groupBy(*df.columns).agg(sentiment.alias("sentiment"))


class PythonClassifier:
    """Runs any Python model on the executors, one Arrow batch at a time.

    ``load_model`` is called lazily, once per Python worker. The model is never pickled and stays
    in Spark's model cache across tasks and batches. Classifiers with the same ``identity`` share
    a cached model, so ``identity`` must change whenever the model does. Texts are deduplicated
    within each batch, and nulls are never passed to the model.
    """

    def __init__(
        self, load_model: Callable[[], LabelTextsFn], identity: str | None = None
    ):
        self._load = load_model
        self._key = (
            uuid.uuid5(uuid.NAMESPACE_URL, identity) if identity else uuid.uuid4()
        )

    @classmethod
    def of(cls, label_texts: LabelTextsFn) -> PythonClassifier:
        """Create a classifier from a plain function that needs no model loading."""
        return cls(lambda: label_texts)

    def label(self, df: DataFrame, text_col: str) -> DataFrame:
        load_model, cache_key = self._load, self._key

        def label_texts(texts: list[str]) -> Iterable[str]:
            if ModelCache.get(cache_key) is None:
                ModelCache.add(cache_key, load_model())
            return ModelCache.get(cache_key)(texts)

        @pandas_udf("string")
        def sentiment_udf(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                texts = list(dict.fromkeys(batch.dropna()))
                labels = (
                    dict(zip(texts, label_texts(texts), strict=True)) if texts else {}
                )
                yield pd.Series([labels.get(text) for text in batch], dtype=object)

        return df.withColumn("sentiment", sentiment_udf(text_col))
