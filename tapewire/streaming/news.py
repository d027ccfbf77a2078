"""Streaming tables on the news topic. Results include late data and are independent of batching.

Each table exposes ``start(messages, stream)`` to start its streaming query and ``read()`` to
return the current result.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    date_from_unix_date,
    desc,
    explode,
    lag,
    lit,
    sequence,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tapewire.folders import Folder, cached
from tapewire.functions.numbers import floor_div
from tapewire.functions.text import digest
from tapewire.functions.times import HOUR, epoch_day, to_micros, micros_between, slot
from tapewire.operators.coverage import explode_symbol_mentions
from tapewire.operators.grouping import (
    join_lookup_table,
    get_top_n_per_group,
    union_all,
)
from tapewire.operators.messages import (
    decode_published_fields,
    filter_valid_headlines,
    filter_valid_prices,
)
from tapewire.operators.reactions import price_reactions
from tapewire.schemas import (
    MESSAGE_ORDER,
    MESSAGE_POSITION,
    NEWS_TOPIC,
    POST_TOPIC,
    PRICE_TOPIC,
)
from tapewire.sentiment.classifiers import Classifier, is_positive
from tapewire.sinks.tables import KeyedTable, SummaryTable
from tapewire.streaming.history import DailyFactStore, get_distinct_days
from tapewire.streaming.prices import TICK_SCHEMA
from tapewire.streaming.runner import StreamRunner


def filter_by_topic(messages: DataFrame, topic: str) -> DataFrame:
    return messages.where(col("topic") == topic)


class SlidingSentiment:
    """Share of positive headlines per news source over sliding windows.

    Each micro-batch is classified independently and its counts are added to a summary table, so
    any classifier can be used and no watermark is needed.
    """

    def __init__(
        self,
        folder: Folder,
        classifier: Classifier,
        length: str = "24 hours",
        slide_duration: str = "6 hours",
    ):
        schema = (
            "window_start TIMESTAMP, source_name STRING, "
            "message_count BIGINT, positive_count BIGINT"
        )
        self._windows = SummaryTable(
            folder,
            schema,
            keys=["window_start", "source_name"],
            merge={"message_count": F.sum, "positive_count": F.sum},
        )
        self._classifier = classifier
        self._length, self._step = length, slide_duration

    def start(self, messages: DataFrame, stream: StreamRunner) -> StreamingQuery:
        headlines = filter_valid_headlines(messages).select(
            "headline", "source_name", "msg_time"
        )
        return stream.start(headlines, self._update)

    def read(self) -> DataFrame:
        positive_share = col("positive_count") / col("message_count")
        return self._windows.read().withColumn("positive_share", positive_share)

    def _update(self, headlines: DataFrame, load_id: str) -> None:
        window = F.window("msg_time", self._length, self._step).alias("window")
        with cached(headlines):
            counts = self._classifier.label(headlines, "headline").select(
                window,
                "source_name",
                lit(1).alias("message_count"),
                coalesce(is_positive().cast("int"), lit(0)).alias("positive_count"),
            )
            self._windows.append(
                counts.withColumn("window_start", col("window.start")), load_id
            )


class PriceReactions:
    """Prices in the hour after each headline, for every symbol the headline mentions.

    The news and price topics are read as one stream. Each batch recomputes the reactions for its
    own headlines and for stored headlines whose one-hour window may contain its prices.
    """

    def __init__(self, folder: Folder):
        # Rows with a null price are symbol mentions.
        self._events = DailyFactStore(
            folder / "events", f"symbol STRING, {TICK_SCHEMA}"
        )
        schema = (
            "msg_partition BIGINT, msg_offset BIGINT, symbol STRING, match_count BIGINT, "
            "first_price DOUBLE, last_price DOUBLE"
        )
        self._reactions = KeyedTable(
            folder / "reactions", schema, [*MESSAGE_POSITION, "symbol"]
        )

    def start(self, messages: DataFrame, stream: StreamRunner) -> StreamingQuery:
        mentions = explode_symbol_mentions(
            filter_valid_headlines(filter_by_topic(messages, NEWS_TOPIC)), "headline"
        )
        events = union_all(
            [mentions, filter_valid_prices(filter_by_topic(messages, PRICE_TOPIC))]
        )
        day = epoch_day("msg_time").alias("day")
        return stream.start(
            events.select("symbol", *MESSAGE_ORDER, "price", day), self._update
        )

    def read(self) -> DataFrame:
        return self._reactions.read()

    def _update(self, batch: DataFrame, load_id: str) -> None:
        new_events = self._events.record(batch, load_id)
        hour = slot("msg_time", HOUR)
        is_price = col("price").isNotNull()
        affected_hours = explode(sequence(hour - is_price.cast("bigint"), hour)).alias(
            "hour"
        )
        affected_keys = new_events.select("symbol", affected_hours).distinct()

        events = self._events.read(
            day + offset
            for day in get_distinct_days(new_events)
            for offset in (-1, 0, 1)
        )
        mentions = events.where(~is_price).select(
            "symbol", *MESSAGE_ORDER, hour.alias("hour")
        )
        stale_mentions = join_lookup_table(
            mentions, affected_keys, ["symbol", "hour"], "left_semi"
        ).drop("hour")
        with cached(stale_mentions):
            price_keys = stale_mentions.select(
                "symbol", explode(array(hour, hour + 1)).alias("hour")
            )
            prices = events.where(is_price).withColumn("hour", hour)
            prices = join_lookup_table(
                prices, price_keys.distinct(), ["symbol", "hour"], "left_semi"
            )
            self._reactions.upsert(
                price_reactions(stale_mentions, prices, HOUR), load_id
            )


class NewsBursts:
    """Headlines per symbol, sessionized into bursts by an inactivity gap.

    Time is bucketed into slots of length ``session_gap``, so a slot belongs to at most one burst
    and a burst is a sequence of slots. Each batch reads the slots around its own, widening the
    range only until it covers the affected bursts, and then re-aggregates those bursts.
    """

    _SLOTS_PER_FOLDER = 128
    _FIRST_REACH = 16

    def __init__(self, folder: Folder, session_gap: timedelta = timedelta(hours=6)):
        self._quiet = session_gap
        stats_schema = "first_time TIMESTAMP, last_time TIMESTAMP, message_count BIGINT"
        self._headlines = DailyFactStore(
            folder / "headlines",
            f"symbol STRING, slot BIGINT, headline_digest BINARY, {stats_schema}",
        )
        self._slots = SummaryTable(
            folder / "slots",
            f"span BIGINT, symbol STRING, slot BIGINT, {stats_schema}",
            keys=["span", "symbol", "slot"],
            merge={"first_time": F.min, "last_time": F.max, "message_count": F.sum},
            split_by=["span"],
        )
        schema = (
            "symbol STRING, first_slot BIGINT, burst_start TIMESTAMP, burst_end TIMESTAMP, "
            "message_count BIGINT, headline_count BIGINT"
        )
        self._bursts = KeyedTable(
            folder / "bursts", schema, keys=["symbol", "first_slot"]
        )

    def start(self, messages: DataFrame, stream: StreamRunner) -> StreamingQuery:
        headlines = filter_valid_headlines(messages).withColumn(
            "headline_digest", digest("headline")
        )
        mentions = explode_symbol_mentions(headlines, "headline").select(
            "symbol", "headline_digest", "msg_time"
        )
        return stream.start(mentions, self._update)

    def read(self) -> DataFrame:
        return self._bursts.read().drop("first_slot")

    def _update(self, mentions: DataFrame, load_id: str) -> None:
        headlines = mentions.groupBy(
            "symbol",
            "headline_digest",
            slot("msg_time", self._quiet).alias("slot"),
            epoch_day("msg_time").alias("day"),
        ).agg(
            F.min("msg_time").alias("first_time"),
            F.max("msg_time").alias("last_time"),
            count("*").alias("message_count"),
        )
        new_headlines = self._headlines.record(headlines, load_id)
        span = floor_div(col("slot"), self._SLOTS_PER_FOLDER)
        self._slots.append(new_headlines.withColumn("span", span), load_id)
        affected_slots = new_headlines.select("symbol", "slot").distinct()
        min_slot, max_slot = affected_slots.agg(F.min("slot"), F.max("slot")).first()
        if min_slot is None:
            return
        search_radius = self._FIRST_REACH
        while True:
            low = min_slot - search_radius
            high = max_slot + search_radius
            with cached(self._touched_chains(affected_slots, low, high)) as burst_slots:
                # A burst that reaches either bound may extend beyond the scanned range.
                if burst_slots.where(col("slot").isin(low, high)).isEmpty():
                    return self._rewrite(burst_slots, load_id)
            search_radius *= 8

    def _rewrite(self, burst_slots: DataFrame, load_id: str) -> None:
        # A slot that is now inside a burst may have started one before, so delete its old row.
        obsolete_keys = burst_slots.where("slot != first_slot").select(
            "symbol", col("slot").alias("first_slot")
        )
        changes = union_all([self._summarize(burst_slots), obsolete_keys])
        self._bursts.upsert(changes, load_id, delete_if=col("burst_start").isNull())

    def _touched_chains(
        self, affected_slots: DataFrame, low: int, high: int
    ) -> DataFrame:
        """Return each affected burst's slots within ``[low, high]``, with its ``first_slot``."""
        symbol_window = Window.partitionBy("symbol").orderBy("slot")
        gap_micros = micros_between(lag("last_time").over(symbol_window), "first_time")
        is_burst_start = coalesce(gap_micros > to_micros(self._quiet), lit(True))
        burst_window = Window.partitionBy("symbol", "first_slot")
        span_bounds = (bound // self._SLOTS_PER_FOLDER for bound in (low, high))
        return (
            self._slots.read()
            .where(col("span").between(*span_bounds) & col("slot").between(low, high))
            .join(affected_slots.select("symbol").distinct(), "symbol", "left_semi")
            .join(
                affected_slots.withColumn("touched", lit(True)),
                ["symbol", "slot"],
                "left",
            )
            .withColumn(
                "first_slot",
                F.max(when(is_burst_start, col("slot"))).over(symbol_window),
            )
            .withColumn("touched", bool_or("touched").over(burst_window))
            .where("touched")
            .drop("touched")
        )

    def _summarize(self, burst_slots: DataFrame) -> DataFrame:
        covered_days = explode(
            sequence(epoch_day("first_time"), epoch_day("last_time"))
        )
        headlines = self._headlines.read(
            get_distinct_days(burst_slots.select(covered_days.alias("day")))
        )
        burst_lookup = burst_slots.select("symbol", "slot", "first_slot")
        return (
            join_lookup_table(headlines, burst_lookup, ["symbol", "slot"], "inner")
            .groupBy("symbol", "first_slot")
            .agg(
                F.min("first_time").alias("burst_start"),
                F.max("last_time").alias("burst_end"),
                F.sum("message_count").alias("message_count"),
                count_distinct("headline_digest").alias("headline_count"),
            )
        )


class TrendingSymbols:
    """Daily top symbols by distinct text count across the news and forum topics.

    Each batch is deduplicated against the texts stored for the same day and added to running
    counts, which are then ranked. Counts only increase, so a day's ranking never shrinks and an
    upsert by rank is sufficient.
    """

    _DAYS_PER_FOLDER = 7

    def __init__(self, folder: Folder, length: int = 10):
        self._length = length
        mention_schema = "symbol STRING, is_news BOOLEAN, text_digest BINARY"
        self._texts = DailyFactStore(folder / "texts", mention_schema)
        counts_schema = "symbol STRING, news_texts BIGINT, post_texts BIGINT"
        self._counts = SummaryTable(
            folder / "counts",
            f"week INT, day INT, {counts_schema}",
            keys=["week", "day", "symbol"],
            merge={"news_texts": F.sum, "post_texts": F.sum},
            split_by=["week"],
        )
        schema = f"msg_date DATE, place INT, {counts_schema}"
        self._places = KeyedTable(folder / "places", schema, keys=["msg_date", "place"])

    def start(self, messages: DataFrame, stream: StreamRunner) -> StreamingQuery:
        news = filter_valid_headlines(
            filter_by_topic(messages, NEWS_TOPIC)
        ).withColumnRenamed("headline", "title")
        posts = decode_published_fields(
            filter_by_topic(messages, POST_TOPIC), "title STRING"
        )
        texts = union_all([news, posts]).withColumn("text_digest", digest("title"))
        mentions = explode_symbol_mentions(texts, "title").select(
            "symbol",
            (col("topic") == NEWS_TOPIC).alias("is_news"),
            "text_digest",
            epoch_day("msg_time").alias("day"),
        )
        return stream.start(mentions, self._update)

    def read(self) -> DataFrame:
        return self._places.read()

    def _update(self, mentions: DataFrame, load_id: str) -> None:
        with cached(mentions.distinct()) as texts:
            # Semi-join against the batch first, so a small batch avoids shuffling the stored texts.
            existing_texts = self._texts.read(get_distinct_days(texts)).join(
                texts, texts.columns, "left_semi"
            )
            new_texts = self._texts.record(
                texts.join(existing_texts, texts.columns, "left_anti"), load_id
            )
        is_news = col("is_news").cast("bigint")
        week = floor_div(col("day"), self._DAYS_PER_FOLDER)
        increments = new_texts.withColumns(
            {"week": week, "news_texts": is_news, "post_texts": 1 - is_news}
        )
        self._counts.append(increments, load_id)

        days = get_distinct_days(new_texts)
        weeks = sorted({day // self._DAYS_PER_FOLDER for day in days})
        counts = self._counts.read().where(
            col("week").isin(weeks) & col("day").isin(days)
        )
        counts = counts.withColumn("msg_date", date_from_unix_date("day"))
        rank_order = [desc(col("news_texts") + col("post_texts")), "symbol"]
        self._places.upsert(
            get_top_n_per_group(counts, ["msg_date"], rank_order, self._length), load_id
        )
