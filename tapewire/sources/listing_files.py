"""Ingest forum listings from JSON Lines files that collectors write to a landing folder."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when
from pyspark.sql.streaming import StreamingQuery

from tapewire.folders import Folder, cached
from tapewire.functions import strict_json
from tapewire.operators.grouping import get_latest_per_key
from tapewire.operators.posts import POST_KEY
from tapewire.schemas import LANDED_TABLE_SCHEMAS
from tapewire.sinks.tables import AppendTable, KeyedTable
from tapewire.sources.consumed import ConsumedFiles
from tapewire.sources.landed import build_file_stream_reader
from tapewire.streaming.runner import StreamRunner

_LISTING_SCHEMA = LANDED_TABLE_SCHEMAS["post_listings"]
_REQUIRED_FIELDS = (*POST_KEY, "fetched_at")


def stream_lines(folder: Folder, **options: str) -> DataFrame:
    """Stream each ``line`` with its ``file_name`` and parsed ``listing`` (null if invalid).

    A valid line is a single complete JSON object with a poll, community, rank and fetch time.
    """
    lines = (
        build_file_stream_reader(folder.spark)
        .options(**options)
        .text(folder.path)
        .select(
            col("value").alias("line"), col("_metadata.file_path").alias("file_name")
        )
    )
    decoded = strict_json.decode(lines, "line", "listing", _LISTING_SCHEMA)
    has_required_fields = expr(
        " AND ".join(f"listing.{name} IS NOT NULL" for name in _REQUIRED_FIELDS)
    )
    return decoded.withColumn("listing", when(has_required_fields, col("listing")))


class ListingImporter:
    """Upserts one row per listed post and quarantines invalid lines."""

    def __init__(self, folder: Folder):
        self.listings = KeyedTable(folder / "listings", _LISTING_SCHEMA, POST_KEY)
        self.quarantine = AppendTable(
            folder / "quarantine", "line STRING, file_name STRING"
        )

    def start(
        self,
        landing: Folder,
        runner: StreamRunner,
        consumed: ConsumedFiles | None = None,
    ) -> StreamingQuery:
        options = consumed.claim(landing, runner.progress) if consumed else {}
        return runner.start(stream_lines(landing, **options), self._write)

    def _write(self, lines: DataFrame, load_id: str) -> None:
        is_valid = col("listing").isNotNull()
        with cached(
            lines.withColumn("line", when(~is_valid, col("line")))
        ) as cached_lines:
            self.quarantine.append(cached_lines.where(~is_valid), load_id)
            listings = cached_lines.where(is_valid).select("listing.*")
            self.listings.upsert(
                get_latest_per_key(listings, POST_KEY, ["fetched_at"]), load_id
            )
