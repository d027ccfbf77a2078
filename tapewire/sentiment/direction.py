"""Predict whether the next close will be higher from a day's headlines and past closes."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, get, lag, lit, log, signum, tanh

from tapewire.operators.bars import BAR_KEY, symbol_date_window, add_next_bar
from tapewire.operators.coverage import get_daily_titles, explode_symbol_mentions
from tapewire.sentiment.classifiers import LexiconClassifier

FEATURE_COLUMNS = ("mean_sign", "mean_score", "net_titles", "last_move", "week_move")


def build_examples(
    news_df: DataFrame, bars_df: DataFrame, lexicon: LexiconClassifier
) -> DataFrame:
    """Build one example per bar that has headlines and a next bar. Features have no look-ahead."""
    score = col("score")
    sentiment_df = (
        explode_symbol_mentions(
            lexicon.scored(get_daily_titles(news_df), "title"), "title"
        )
        .groupBy(*BAR_KEY)
        .agg(
            avg(signum(score)).alias("mean_sign"),
            avg(tanh(score / 3)).alias("mean_score"),
            tanh(F.sum(signum(score)) / 3).alias("net_titles"),
        )
    )
    returns_df = add_next_bar(bars_df).select(
        *BAR_KEY,
        "next_date",
        (col("next_close") > col("close_price")).alias("went_up"),
        _squashed_log_return(1).alias("last_move"),
        _squashed_log_return(5).alias("week_move"),
    )
    return returns_df.where(col("next_date").isNotNull()).join(
        sentiment_df, list(BAR_KEY)
    )


def filter_known_before(examples_df: DataFrame, cutoff_date: date) -> DataFrame:
    """Return the examples whose outcome was known before ``cutoff_date``."""
    return examples_df.where(col("next_date") < cutoff_date)


def train(examples_df: DataFrame) -> PipelineModel:
    if examples_df.isEmpty():
        raise ValueError("There are no bars with headlines to train on.")
    assembler = VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="features")
    regression = LogisticRegression(
        family="binomial", regParam=0.05, maxIter=20, tol=1e-5
    )
    return Pipeline(stages=[assembler, regression]).fit(_add_label(examples_df))


def predict(model: PipelineModel, examples_df: DataFrame) -> DataFrame:
    probability = get(vector_to_array("probability"), 1).alias("up_probability")
    return model.transform(examples_df).select(*BAR_KEY, "went_up", probability)


def evaluate_predictions(
    predictions_df: DataFrame, base_rate: float
) -> dict[str, float | None]:
    """Compute ROC AUC and Brier score for the model and for a constant ``base_rate`` baseline."""
    labeled_df = _add_label(predictions_df)
    count, brier, baseline_brier = labeled_df.agg(
        F.count("*"),
        avg(F.pow(col("up_probability") - col("label"), 2)),
        avg(F.pow(base_rate - col("label"), 2)),
    ).first()
    # Round to limit the number of distinct scores sorted for the ROC curve.
    rounded_df = labeled_df.withColumn("rawPrediction", F.round("up_probability", 4))
    return {
        "test_rows": count,
        "roc_area": (
            BinaryClassificationEvaluator(numBins=0).evaluate(rounded_df)
            if count
            else None
        ),
        "constant_roc_area": 0.5,
        "brier_score": brier,
        "constant_brier_score": baseline_brier,
    }


def compute_up_rate(examples_df: DataFrame) -> float:
    return _add_label(examples_df).agg(avg("label")).first()[0]


def _add_label(df: DataFrame) -> DataFrame:
    return df.withColumn("label", col("went_up").cast("double"))


def _squashed_log_return(lookback_bars: int) -> Column:
    """Compute the trailing log return, bounded by tanh so splits or bad prices cannot dominate."""
    log_return = log("close_price") - log(
        lag("close_price", lookback_bars).over(symbol_date_window())
    )
    return coalesce(tanh(10 * log_return), lit(0.0))
