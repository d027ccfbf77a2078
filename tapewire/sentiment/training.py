"""Train a headline classifier on human labels, and evaluate any classifier against them."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    get,
    inline,
    lit,
    size,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from tapewire.folders import Folder, cached
from tapewire.functions.text import ascii_words
from tapewire.sentiment.classifiers import NEGATIVE, POSITIVE, Classifier

# Feature hashing keeps the model size fixed regardless of vocabulary size.
_NUM_FEATURES = 2**16


def filter_usable_labels(labels_df: DataFrame) -> DataFrame:
    """Keep rows with a non-null headline and a POSITIVE or NEGATIVE human label."""
    has_valid_label = col("human_label").isin(POSITIVE, NEGATIVE)
    return labels_df.where(col("headline").isNotNull() & has_valid_label)


def evaluate(labels_df: DataFrame, classifier: Classifier) -> DataFrame:
    """Compute per-class precision, recall and F1, classifying each distinct headline only once."""
    label_counts_df = labels_df.groupBy("headline").agg(
        *(
            count_if(col("human_label") == label).alias(label)
            for label in (POSITIVE, NEGATIVE)
        )
    )

    def count_for_class(label: str) -> Column:
        def sum_or_zero(count: Column) -> Column:
            return coalesce(F.sum(count), lit(0))

        is_predicted = col("sentiment") == label
        return struct(
            lit(label).alias("sentiment"),
            sum_or_zero(col(label)).alias("judged_count"),
            sum_or_zero(when(is_predicted, col(POSITIVE) + col(NEGATIVE))).alias(
                "predicted_count"
            ),
            sum_or_zero(when(is_predicted, col(label))).alias("correct_count"),
        )

    actual, predicted, correct = (
        col(f"{n}_count") for n in ("judged", "predicted", "correct")
    )
    return (
        classifier.label(label_counts_df, "headline")
        .agg(
            array(count_for_class(POSITIVE), count_for_class(NEGATIVE)).alias("tallies")
        )
        .select(inline("tallies"))
        .withColumns(
            {
                "precision_score": try_divide(correct, predicted),
                "recall_score": try_divide(correct, actual),
                "f1_score": try_divide(2 * correct, actual + predicted),
            }
        )
    )


class TrainedClassifier:
    """Logistic regression on headline unigrams and bigrams. Also supports streaming input."""

    def __init__(self, model: PipelineModel):
        self.model = model

    @classmethod
    def train(cls, labels_df: DataFrame) -> TrainedClassifier:
        """Fit on usable labels. Rows with the same terms and label become one weighted example."""
        examples_df = labels_df.groupBy(
            _terms("headline").alias("_terms"),
            (col("human_label") == POSITIVE).cast("double").alias("label"),
        ).count()
        hashing_tf = HashingTF(
            inputCol="_terms", outputCol="_features", numFeatures=_NUM_FEATURES
        )
        with cached(examples_df):
            label_count = examples_df.agg(F.sum("count")).first()[0]
            if not label_count:
                raise ValueError("There are no usable judgements to train on.")
            regression = LogisticRegression(
                featuresCol="_features",
                weightCol="count",
                probabilityCol="_probability",
                rawPredictionCol="_margin",
                predictionCol="",
                family="binomial",
                standardization=False,
                # A fixed prior on each weight, so regularization weakens as the data grows.
                regParam=2 / label_count,
                maxIter=25,
                tol=1e-4,
            )
            return cls(
                Pipeline(stages=[hashing_tf.setBinary(True), regression]).fit(
                    examples_df
                )
            )

    @classmethod
    def load(cls, folder: Folder) -> TrainedClassifier:
        return cls(PipelineModel.load(folder.path))

    def save(self, folder: Folder) -> None:
        folder.publish(lambda staging_folder: self.model.save(staging_folder.path))

    def with_probability(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add a ``positive_probability`` column, which is null for null text."""
        terms = _terms(coalesce(text_col, lit("")))
        scored_df = self.model.transform(df.withColumn("_terms", terms))
        probability = when(
            col(text_col).isNotNull(), get(vector_to_array("_probability"), 1)
        )
        return scored_df.select(*df.columns, probability.alias("positive_probability"))

    def label(self, df: DataFrame, text_col: str) -> DataFrame:
        scored_df = self.with_probability(df, text_col)
        sentiment = probability_to_label(col("positive_probability"))
        return scored_df.withColumn("sentiment", sentiment).drop("positive_probability")


def probability_to_label(positive_probability: Column) -> Column:
    return when(positive_probability >= 0.5, POSITIVE).when(
        positive_probability < 0.5, NEGATIVE
    )


def load_or_train_classifier(folder: Folder, labels_df: DataFrame) -> TrainedClassifier:
    """Load the model from ``folder``, training and saving it first if it does not exist."""
    if not folder.exists():
        TrainedClassifier.train(labels_df).save(folder)
    return TrainedClassifier.load(folder)


def _terms(text_col: Column | str) -> Column:
    """Extract unigrams and bigrams. Bigrams distinguish "narrower loss" from "wider loss"."""

    def add_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, size(words))
        return concat(
            words, zip_with(words, next_words, lambda a, b: concat_ws("_", a, b))
        )

    # Bind the words to a lambda variable so the text is tokenized once, not at every reference.
    return get(transform(array(ascii_words(text_col)), add_bigrams), 0)
