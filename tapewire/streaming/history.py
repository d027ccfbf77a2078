"""Fact history retained so that live tables can be corrected when late data arrives."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tapewire.folders import Folder
from tapewire.functions.numbers import floor_div
from tapewire.sinks.tables import VersionedTable

_DAYS_PER_FOLDER = 7


class DailyFactStore:
    """Stores facts by ``day`` (UTC epoch day) for efficient reads of any set of days.

    A watermark would bound streaming state by dropping late messages. Storing facts in a table
    allows unlimited lateness, and a batch still reads only the days it affects: partition pruning
    limits the scan to their weeks, and Parquet statistics to the days. Filtering on the
    ``sort_by`` columns allows further data skipping.
    """

    def __init__(self, folder: Folder, schema: str, sort_by: Sequence[str] = ()):
        table_schema = f"{schema}, day INT, week INT"
        self._facts = VersionedTable(
            folder, table_schema, split_by=["week"], sort_by=["day", *sort_by]
        )

    def record(self, facts: DataFrame, load_id: str) -> DataFrame:
        """Append a batch's facts and return the stored rows to avoid recomputing them."""
        week = floor_div(col("day"), _DAYS_PER_FOLDER)
        self._facts.append(facts.withColumn("week", week), load_id)
        return self._facts.current().read_load(load_id).drop("week")

    def holds_only(self, load_id: str) -> bool:
        return self._facts.current().load_ids() == [load_id]

    def read(self, days: Iterable[int]) -> DataFrame:
        """Return the facts for the given days, each with its ``load_id``."""
        days = sorted(set(days))
        weeks = sorted({day // _DAYS_PER_FOLDER for day in days})
        facts = self._facts.current().read_with_load_ids()
        return facts.where(col("week").isin(weeks) & col("day").isin(days)).drop("week")


def get_distinct_days(facts: DataFrame) -> list[int]:
    """Collect the distinct days. The result is bounded by the date range, not the row count."""
    return [row.day for row in facts.select("day").distinct().collect()]
