"""Publish each hot listing's top posts exactly once, even if its rows span multiple batches."""

from collections.abc import Iterator, Sequence
from io import BytesIO

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    from_json,
    least,
    lit,
    pmod,
    struct,
    timestamp_millis,
    to_json,
    unix_millis,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from tapewire.folders import PersistentCounter, Folder
from tapewire.operators import messages, posts
from tapewire.schemas import POST_MESSAGE_SCHEMA
from tapewire.sinks.compaction import CompactingTable
from tapewire.sinks.tables import VersionedTable
from tapewire.sources.topics import Topic
from tapewire.streaming.checkpoints import CAUGHT_UP_PROPERTY
from tapewire.streaming.ledger import WriteResult
from tapewire.streaming.runner import StreamRunner

_RANKED_POST_SCHEMA = f"listing_id BIGINT, hot_rank BIGINT, {POST_MESSAGE_SCHEMA}"
_LIST = list(posts.LIST_KEY)
_PLACE = list(posts.POST_KEY)
# Determines each listing's state key, so changing it breaks existing checkpoints.
STATE_SHARDS = 512


class PostPublisher:
    """Buffers each listing until it closes, because published posts cannot be retracted.

    In a bounded run, all listings close when the run ends. In a long-running stream, a listing
    closes a fixed delay after its first row is read. Top-ranked rows that arrive after that are
    written to ``late`` and never published.

    Listings that close together form a commit, numbered by the ``closing`` column. A commit is
    staged, sealed, and only then published to the topic as a single load. A crash at any point
    therefore causes no duplicates or data loss, and any listing in an earlier commit is known to
    have been published.
    """

    def __init__(
        self,
        topic: Topic,
        folder: Folder,
        communities: Sequence[str] = posts.COMMUNITIES,
        post_count: int = posts.POST_COUNT,
    ):
        self._topic = topic
        self._communities = communities
        self._post_count = post_count
        self._leaders = CompactingTable(
            folder / "closed", f"{_RANKED_POST_SCHEMA}, closing BIGINT"
        )
        self._sealed = PersistentCounter(folder / "_sealed")
        self._sent = PersistentCounter(folder / "_sent")
        self.late = VersionedTable(folder / "late", _RANKED_POST_SCHEMA)
        if (folder / "sent").exists():
            # One-time migration of listings published before commits were numbered.
            legacy_posts = VersionedTable(folder / "sent", _RANKED_POST_SCHEMA).read()
            self._leaders.append(
                legacy_posts.withColumn("closing", lit(-1)), "unnumbered"
            )

    def start(
        self, listings: DataFrame, stream: StreamRunner, wait_seconds: float
    ) -> StreamingQuery:
        """Consume a stream of listing files. After a bounded run ends, call ``close_all``."""
        if not stream.every:
            return stream.start(listings, self.stage)
        closed_listings = emit_closed_listings(
            listings, wait_seconds, self._communities, self._post_count
        )
        return stream.start(closed_listings, self._send_closed, output_mode="update")

    def stage(self, listings: DataFrame, load_id: str) -> None:
        """Stage a batch's top-ranked posts in the current unsealed commit."""
        self._enter(
            posts.select_posts_to_publish(
                listings, self._communities, self._post_count
            ),
            load_id,
        )

    def close_all(self) -> None:
        """Publish any commits left unpublished by a crash, followed by all staged listings."""
        sealed_count = self._sealed.value()
        for commit_id in range(self._sent.value(), sealed_count + 1):
            commit_posts = (
                self._leaders.read().where(col("closing") == commit_id).drop("closing")
            )
            prior_posts = self._closed_before(commit_id, commit_posts)
            if prior_posts is None:
                return
            if commit_id == sealed_count:
                self._sealed.advance()
            self._send(commit_posts, prior_posts, commit_id)
            self._sent.advance()

    def _closed_before(
        self, commit_id: int, commit_posts: DataFrame
    ) -> DataFrame | None:
        """Return earlier commits' rows in this commit's listing ID range, or None for an empty commit."""
        min_id, max_id = commit_posts.agg(
            F.min("listing_id"), F.max("listing_id")
        ).first()
        if min_id is None:
            return None
        # Listing IDs increase with each poll, so this range filter skips most older files.
        candidates = self._leaders.read().where(
            col("listing_id").between(min_id, max_id)
        )
        return candidates.where(col("closing") < commit_id)

    def _enter(self, top_posts: DataFrame, load_id: str) -> None:
        self._leaders.append(
            top_posts.withColumn("closing", lit(self._sealed.value())), load_id
        )

    def _send_closed(self, top_posts: DataFrame, load_id: str) -> WriteResult:
        """Publish posts, counting them as stored, or as skipped if their listing closed earlier."""
        self._enter(top_posts.hint("rebalance"), load_id)
        self.close_all()
        prior_posts = self._closed_before(self._sealed.value() - 1, top_posts)
        late_count = top_posts.join(prior_posts, _LIST, "left_semi").count()
        return WriteResult(top_posts.count() - late_count, late_count)

    def _send(
        self, commit_posts: DataFrame, prior_posts: DataFrame, commit_id: int
    ) -> None:
        top_posts = posts.get_top_ranked_posts(commit_posts, self._post_count)
        load_id = f"closing-{commit_id:012d}"
        if not prior_posts.isEmpty():
            late_posts = top_posts.join(prior_posts, _LIST, "left_semi")
            self.late.append(late_posts.join(prior_posts, _PLACE, "left_anti"), load_id)
            top_posts = top_posts.join(prior_posts, _LIST, "left_anti")
        self._topic.publish(
            messages.encode(top_posts, POST_MESSAGE_SCHEMA, ["listing_id", "hot_rank"]),
            load_id,
        )


def emit_closed_listings(
    listings: DataFrame,
    wait_seconds: float,
    communities: Sequence[str] = posts.COMMUNITIES,
    post_count: int = posts.POST_COUNT,
) -> DataFrame:
    """Emit the top posts of each listing in a file stream once its wait period expires.

    Each open listing has a deadline in Spark's state store, which fires without further input and
    survives restarts. State holds only the current top posts of open listings. The Python call
    overhead per state key far exceeds the cost of processing a listing's few rows, so listings are
    hashed into shards. Each shard is one state entry, with a timeout at its earliest deadline.

    A lagging stream may not have read every file that arrived on time. Files are processed in
    arrival order, and the watermark tracks that progress. An expired listing therefore stays open
    until the watermark passes its deadline or a batch after the deadline finds no pending files.
    The watermark cannot signal the latter, because it also stalls on empty files and on files with
    the same modification time. Run the result with a ``StreamRunner``, which passes that signal to
    the tasks. The output is then independent of the number of files per batch.
    """
    wait_ms = round(1000 * wait_seconds)

    def get_top_posts(pdf: pd.DataFrame) -> pd.DataFrame:
        return (
            pdf.drop_duplicates(_PLACE)
            .sort_values("hot_rank")
            .groupby(_LIST)
            .head(post_count)
        )

    def prefilter_top_posts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield get_top_posts(batch).assign(landed_at=batch["landed_at"].max())

    def update_state(
        _, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        now_ms = state.getCurrentProcessingTimeMs()
        watermark_ms = state.getCurrentWatermarkMs()
        read_until_ms = max(
            watermark_ms, int(TaskContext.get().getLocalProperty(CAUGHT_UP_PROPERTY))
        )
        buffered = (
            pd.read_feather(BytesIO(state.get[0]), use_threads=False)
            if state.exists
            else None
        )
        if not state.hasTimedOut:
            # Concatenate first to avoid re-sorting the open listings for every Arrow batch.
            new_rows = pd.concat(batches, ignore_index=True)
            new_posts = new_rows.loc[new_rows["post"].notna(), [*_PLACE, "post"]]
            combined = pd.concat(
                [buffered, new_posts.assign(closes_at=now_ms + wait_ms)],
                ignore_index=True,
            )
            # Buffered rows come first, so an already open listing keeps its deadline.
            combined["closes_at"] = combined.groupby(_LIST)["closes_at"].transform(
                "first"
            )
            buffered = get_top_posts(combined)
        is_closed = buffered["closes_at"] < read_until_ms
        yield buffered.loc[is_closed, ["post"]]
        if is_closed.all():
            state.remove()
        else:
            open_listings = buffered[~is_closed].reset_index(drop=True)
            serialized = BytesIO()
            open_listings.to_feather(serialized, compression="zstd")
            state.update((serialized.getvalue(),))
            state.setTimeoutDuration(
                max(int(open_listings["closes_at"].min()) - now_ms, 1)
            )

    # Cap at the current time so clock skew cannot advance the watermark past later deadlines.
    landed_at = least("_metadata.file_modification_time", current_timestamp())
    rows = posts.normalize_posts(listings, unix_millis(landed_at).alias("landed_at"))
    # Serialize posts to bytes, since pandas rounds large integers in columns with nulls. Rows from
    # other communities collapse to one placeholder row, so their file still advances the watermark.
    payload = to_json(struct(*StructType.fromDDL(_RANKED_POST_SCHEMA).names)).cast(
        "binary"
    )
    is_tracked = col("subreddit").isin(*communities)
    key_defaults = zip(_PLACE, (0, "", 0))
    key_cols = (
        when(is_tracked, col(name)).otherwise(default).alias(name)
        for name, default in key_defaults
    )
    rows = rows.select(*key_cols, when(is_tracked, payload).alias("post"), "landed_at")
    timeout_conf = GroupStateTimeout.ProcessingTimeTimeout
    return (
        rows.mapInPandas(prefilter_top_posts, rows.schema)
        .withColumn("landed_at", timestamp_millis("landed_at"))
        .withWatermark("landed_at", "0 seconds")
        .withColumn("shard", pmod(xxhash64(*_LIST), lit(STATE_SHARDS)))
        .groupBy("shard")
        .applyInPandasWithState(
            update_state, "post BINARY", "open_lists BINARY", "update", timeout_conf
        )
        .select(
            from_json(col("post").cast("string"), _RANKED_POST_SCHEMA).alias("post")
        )
        .select("post.*")
    )
