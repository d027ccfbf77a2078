"""Schemas for the landed tables and the messages on the three topics.

Producers and consumers both take their field names from here, which prevents schema drift.
"""

# Topic and store names that existing producers and consumers depend on.
PRICE_TOPIC = "stock_prices"
NEWS_TOPIC = "stock_news"
POST_TOPIC = "stock_reddit"
TOPICS = (PRICE_TOPIC, NEWS_TOPIC, POST_TOPIC)
PRICE_TABLE = "stock_prices"
SENTIMENT_STORE = "stock_news_sentiment"

POST_STORE = "post_sentiment"

# JSON payload schema for each topic.
QUOTE_MESSAGE_SCHEMA = "symbol STRING, date STRING, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT"
NEWS_MESSAGE_SCHEMA = "title STRING, source STRING, published_at STRING, url STRING"
POST_MESSAGE_SCHEMA = (
    "subreddit STRING, title STRING, score BIGINT, url STRING, created_utc DOUBLE"
)

# Schema of a raw topic message. Headers identify the landed row it was produced from.
TOPIC_MESSAGE_SCHEMA = (
    "topic STRING, msg_partition BIGINT, msg_offset BIGINT, msg_time TIMESTAMP, "
    "msg_time_type INT, msg_key BINARY, msg_value BINARY, msg_headers MAP<STRING, STRING>"
)
MESSAGE_POSITION = ("msg_partition", "msg_offset")
MESSAGE_ORDER = ("msg_time", *MESSAGE_POSITION)

LANDED_TABLE_SCHEMAS = {
    "quote_responses": "response_id BIGINT, symbol STRING, fetched_at TIMESTAMP, body STRING",
    "news_responses": "response_id BIGINT, fetched_at TIMESTAMP, body STRING",
    "post_listings": (
        "listing_id BIGINT, subreddit STRING, hot_rank BIGINT, title STRING, score BIGINT, "
        "url STRING, created_utc DOUBLE, fetched_at TIMESTAMP"
    ),
    "quote_records": (
        "record_id BIGINT, symbol STRING, trade_date DATE, open_price DOUBLE, high_price DOUBLE, "
        "low_price DOUBLE, close_price DOUBLE, volume BIGINT, fetched_at TIMESTAMP"
    ),
    "news_records": (
        "record_id BIGINT, title STRING, source_name STRING, published_at TIMESTAMP, "
        "url STRING, fetched_at TIMESTAMP"
    ),
    "stored_sentiments": "headline STRING, sentiment STRING",
    "headline_labels": "label_id BIGINT, headline STRING, human_label STRING, labeled_at TIMESTAMP",
    "sentiment_terms": "term STRING, weight INT",
    "provider_replies": "reply_id BIGINT, symbol STRING, body STRING, error_text STRING",
    "split_announcements": (
        "announcement_id BIGINT, symbol STRING, split_date DATE, split_ratio DOUBLE, "
        "announced_at TIMESTAMP"
    ),
}

# Landed tables that collectors append to indefinitely. Jobs can restrict them to a date range.
RAW_FEEDS = ("quote_responses", "news_responses", "post_listings")

# Maps each topic to the landed table that holds its captured messages.
TOPIC_CAPTURE_TABLES = {
    PRICE_TOPIC: "price_messages",
    NEWS_TOPIC: "news_messages",
    POST_TOPIC: "post_messages",
}

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
BAR_COLUMNS = (*PRICE_COLUMNS, "volume")
