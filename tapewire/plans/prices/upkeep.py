"""Data quality and maintenance jobs for the quote archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tapewire.deployment import Deployment
from tapewire.folders import materialize
from tapewire.operators import adjustments, bars, quote_upkeep, quotes, spellings
from tapewire.schemas import PRICE_TOPIC
from tapewire.sinks.tables import KeyedTable


def quote_quality_check(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Split the archive into clean and quarantined records, and return the quarantined ones.

    A record is invalid if a field is missing, a price is not positive and finite, another price is
    outside the low-high range, the volume is negative, or the date is a weekend or in the future.
    Both sets are ``verdict`` partitions of one table, so they are written in a single pass.
    """
    deployment = Deployment(spark, data_dir, work_dir)
    checked_df = quote_upkeep.add_reject_reason(
        deployment.landed("quote_records").distinct()
    )
    verdict = when(col("reason").isNull(), "clean").otherwise("quarantine")
    saved_df = deployment.save(
        "checked_quotes", checked_df.withColumn("verdict", verdict), ["verdict"]
    )
    return saved_df.where(col("verdict") == "quarantine").select(
        "record_id", "symbol", "reason"
    )


def quote_revision_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rebuild the SCD Type 2 history of each daily bar, with a validity interval per version.

    Other tables overwrite snapshots and corrections; this one supports point-in-time queries.
    A new version starts when the close or volume changes, and the current version has a null
    ``valid_to``.
    """
    deployment = Deployment(spark, data_dir, work_dir)
    return deployment.save(
        "quote_revisions",
        quote_upkeep.build_revision_history(deployment.landed("quote_records")),
    )


def missing_market_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of trading days missing from each symbol's history, for backfilling.

    A trading day is a weekday on which any symbol has a record, so no holiday calendar is needed.
    Days before a symbol's first record or after its last are not gaps.
    """
    return quote_upkeep.missing_days(
        Deployment(spark, data_dir).landed("quote_records")
    )


def misprinted_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier closes that are ten times higher or lower than those of the surrounding days.

    Such an outlier would lead the top movers on two consecutive days. Comparing against
    neighbouring closes also catches errors that pass row-level validation.
    """
    closes_df = bars.daily_bars(Deployment(spark, data_dir).landed("quote_records"))
    outliers_df = adjustments.flag_price_outliers(closes_df).where("is_misprint")
    return outliers_df.select(*bars.BAR_KEY, "record_id", "close_price", "usual_close")


def close_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily closes that differ by over 1% across the archive, API responses and price topic.

    Each source contributes its latest close for the day. A mismatch means that one source still
    holds an intraday snapshot, missed a correction or has a bad price.
    """
    deployment = Deployment(spark, data_dir)
    return quote_upkeep.find_close_mismatches(
        {
            "archive_close": bars.daily_bars(deployment.landed("quote_records")),
            "reply_close": quotes.build_daily_history(
                deployment.replies("quote_responses")
            ),
            "topic_close": quote_upkeep.get_latest_published_closes(
                deployment.replay(PRICE_TOPIC)
            ),
        }
    )


def symbol_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map archived symbols with extra whitespace or wrong case to their canonical spelling."""
    return spellings.find_nonstandard_spellings(
        Deployment(spark, data_dir).landed("quote_records"), "symbol"
    )


def daily_bars_merge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert newer quotes from the price topic into the archive's daily closes.

    Each run first upserts archived bars that differ from the stored ones, keeping the newer
    version. Returns the full table, with each row's outcome from this run's topic merge.
    """
    deployment = Deployment(spark, data_dir, work_dir)
    schema = "symbol STRING, trade_date DATE, close_price DOUBLE, as_of TIMESTAMP"
    closes_table = KeyedTable(
        deployment.table_folder("daily_closes"), schema, bars.BAR_KEY, ["as_of"]
    )
    archived_df = bars.daily_bars(deployment.landed("quote_records"))
    archived_df = archived_df.withColumnRenamed("fetched_at", "as_of")
    closes_table.upsert(
        archived_df.join(closes_table.read(), closes_table.schema.names, "left_anti")
    )

    changes_df = materialize(
        quote_upkeep.find_closes_to_upsert(
            closes_table.read(), deployment.replay(PRICE_TOPIC)
        )
    )
    closes_table.upsert(changes_df)
    outcomes_df = changes_df.select(*bars.BAR_KEY, "outcome")
    return (
        closes_table.read()
        .join(outcomes_df, list(bars.BAR_KEY), "left")
        .fillna("kept", "outcome")
    )
