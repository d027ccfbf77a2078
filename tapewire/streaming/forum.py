"""A live table of daily top posts from the forum's hot listings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, date_from_unix_date, inline, struct
from pyspark.sql.streaming import StreamingQuery

from tapewire.folders import Folder, cached
from tapewire.functions.times import epoch_day
from tapewire.operators.grouping import (
    join_lookup_table,
    get_top_n_per_group,
    union_all,
)
from tapewire.operators.posts import COMMUNITIES, POST_COUNT, filter_communities
from tapewire.sinks.tables import KeyedTable
from tapewire.streaming.history import DailyFactStore, get_distinct_days
from tapewire.streaming.runner import StreamRunner

_POST_SCHEMA = "listing_id BIGINT, title STRING, score BIGINT, url STRING"
_POST_FIELDS = ("listing_id", "title", "score", "url")
_DAY_KEYS = ["subreddit", "day"]
_LISTING_KEYS = [*_DAY_KEYS, "listing_id"]


class DailyClosingTopPosts:
    """Maintains the top posts from each community's closing (last) poll of each day.

    A poll's rows may span batches, and late data can change which poll is last, so the top posts
    of every poll are retained. A batch reads back only the closing polls it affects. Each day's
    posts are stored in a single row so that an upsert can replace a longer list with a shorter
    one.
    """

    def __init__(
        self,
        folder: Folder,
        communities: Sequence[str] = COMMUNITIES,
        post_count: int = POST_COUNT,
    ):
        self._communities = communities
        self._post_count = post_count
        poll_field = "poll STRUCT<fetched_at TIMESTAMP, listing_id BIGINT>"
        self._leaders = DailyFactStore(
            folder / "leaders",
            f"subreddit STRING, hot_rank BIGINT, {poll_field}, {_POST_SCHEMA}",
        )
        posts_field = f"posts ARRAY<STRUCT<place INT, {_POST_SCHEMA}>>"
        schema = f"subreddit STRING, day INT, {poll_field}, {posts_field}"
        self._tops = KeyedTable(folder / "tops", schema, keys=_DAY_KEYS)

    def start(self, listings: DataFrame, runner: StreamRunner) -> StreamingQuery:
        filtered = filter_communities(listings, self._communities).drop("created_utc")
        return runner.start(
            filtered.withColumn("day", epoch_day("fetched_at")), self._update
        )

    def read(self) -> DataFrame:
        list_date = date_from_unix_date("day").alias("list_date")
        return self._tops.read().select("subreddit", list_date, inline("posts"))

    def _update(self, batch: DataFrame, load_id: str) -> None:
        with cached(batch):
            poll = F.max(struct("fetched_at", "listing_id")).alias("poll")
            top_posts = join_lookup_table(
                self._leading(batch),
                batch.groupBy(*_LISTING_KEYS).agg(poll),
                _LISTING_KEYS,
            )
            new_posts = self._leaders.record(top_posts, load_id)
        days = get_distinct_days(new_posts)
        candidate_polls = union_all(
            [new_posts, self._tops.read().where(col("day").isin(days))]
        )
        closing_polls = candidate_polls.groupBy(*_DAY_KEYS).agg(
            F.max("poll").alias("poll")
        )
        closing_polls = closing_polls.withColumn("listing_id", col("poll.listing_id"))
        with cached(
            closing_polls.join(new_posts, _LISTING_KEYS, "left_semi")
        ) as changed_polls:
            # At most one ID per tracked community and day. Collect them for predicate pushdown.
            listing_ids = [
                row.listing_id
                for row in changed_polls.select("listing_id").distinct().collect()
            ]
            stored_posts = self._leaders.read(days).where(
                col("listing_id").isin(listing_ids)
            )
            daily_top_posts = (
                self._leading(stored_posts)
                .join(changed_polls, _LISTING_KEYS)
                .groupBy(*_DAY_KEYS, "poll")
                .agg(collect_list(struct("place", *_POST_FIELDS)).alias("posts"))
            )
            self._tops.upsert(daily_top_posts, load_id)

    def _leading(self, listings: DataFrame) -> DataFrame:
        posts = listings.select(*_DAY_KEYS, "hot_rank", *_POST_FIELDS).distinct()
        return get_top_n_per_group(posts, _LISTING_KEYS, ["hot_rank"], self._post_count)
