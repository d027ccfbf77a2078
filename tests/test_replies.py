"""Tests for provider response validation, rejection reasons and forum post selection."""

import json

from tapewire.operators import articles, posts, quotes
from tests.builders import START, make_article, bar, make_df, news_body, make_quote_body
from tests.compare import assert_rows_equal, to_sorted_rows

TODAY, YESTERDAY = "2024-03-08", "2024-03-07"


def validate_quote_responses(spark, responses: list[tuple]):
    rows = [(i, symbol, START, body) for i, (symbol, body) in enumerate(responses)]
    return quotes.judge_responses(make_df(spark, "quote_responses", rows))


def validate_news_responses(spark, bodies: list, **options):
    rows = [(i, START, body) for i, body in enumerate(bodies)]
    return articles.judge_responses(make_df(spark, "news_responses", rows), **options)


def test_quote_uses_bar_with_max_date_key(spark):
    responses = [
        ("ibm ", make_quote_body({TODAY: bar("187.42"), YESTERDAY: bar("1")})),
        (None, make_quote_body({YESTERDAY: "halted", TODAY: bar(2, 5)})),
        (
            "A",
            make_quote_body(
                {"2024-02-30": bar("-1e2", "+7"), "2024-01-01": bar("n/a")}
            ),
        ),
    ]
    accepted_df = quotes.select_accepted_quotes(
        validate_quote_responses(spark, responses)
    )
    assert_rows_equal(
        accepted_df.select("symbol", "trade_date", "close_price", "volume"),
        [
            ("ibm ", TODAY, 187.42, 100),
            ("IBM", TODAY, 2.0, 5),
            ("A", "2024-02-30", -100.0, 7),
        ],
    )


def test_quote_response_is_rejected_with_first_matching_reason(spark):
    nested_body = json.dumps({"cached": json.loads(make_quote_body({TODAY: bar()}))})
    cases = [
        ("", "<html>", "bad_field"),
        ("A", None, "malformed"),
        ("A", "[]", "malformed"),
        ("A", make_quote_body({TODAY: bar()})[:-1], "malformed"),
        ("A", '{"Note": "Time Series (Daily)"}', "missing_key"),
        ("A", nested_body, "missing_key"),
        ("A", make_quote_body(None), "empty_series"),
        ("A", make_quote_body({}), "empty_series"),
        ("A", make_quote_body([]), "bad_field"),
        ("A", make_quote_body({TODAY: None, YESTERDAY: bar()}), "bad_field"),
        *(
            ("A", make_quote_body({TODAY: bar(c)}), "bad_field")
            for c in ("1d", "NaN", " 1", None, True)
        ),
        *(
            ("A", make_quote_body({TODAY: bar(volume=v)}), "bad_field")
            for v in ("1.5", 1.0, 2**63)
        ),
    ]
    validated_df = validate_quote_responses(spark, [case[:2] for case in cases])
    expected = [
        (i, reason, body if reason == "missing_key" else None)
        for i, (_, body, reason) in enumerate(cases)
    ]
    assert_rows_equal(validated_df.select("response_id", "reason", "details"), expected)


def test_only_first_five_articles_are_validated_and_published(spark):
    entries = [make_article(str(i)) for i in range(5)] + ["broken", None]
    validated_df = validate_news_responses(
        spark, [news_body([]), news_body(entries[:3]), news_body(entries)]
    )
    assert to_sorted_rows(validated_df.select("reason")) == [(None,)] * 3
    published_df = articles.explode_accepted_articles(validated_df).select(
        "response_id", "article_number", "title"
    )
    expected = [(1, n + 1, str(n)) for n in range(3)] + [
        (2, n + 1, str(n)) for n in range(5)
    ]
    assert_rows_equal(published_df, expected)


def test_null_value_is_accepted_but_missing_key_rejects_whole_response(spark):
    with_nulls = make_article(None, source={"name": None}, url=7, publishedAt=None)
    without_url = {key: value for key, value in make_article().items() if key != "url"}
    article_lists = [
        [with_nulls],
        [make_article(), without_url],
        [make_article(source=None)],
        [make_article(source="Wire")],
    ]
    bodies = [*map(news_body, article_lists), news_body(None), '{"status": "error"}']
    validated_df = validate_news_responses(spark, bodies)
    assert_rows_equal(
        articles.explode_accepted_articles(validated_df),
        [(0, 1, None, None, None, None)],
    )
    assert_rows_equal(
        validated_df.select("response_id", "reason", "bad_article"),
        [
            (0, None, None),
            (1, "bad_field", 2),
            (2, "bad_field", 1),
            (3, "bad_field", 1),
            (4, "bad_field", None),
            (5, "missing_key", None),
        ],
    )


def test_article_count_is_configurable(spark):
    validated_df = validate_news_responses(
        spark, [news_body([make_article(), make_article(), None])], article_count=2
    )
    assert articles.explode_accepted_articles(validated_df).count() == 2


def test_posts_are_selected_by_rank_not_score(spark):
    ranks = [2, 2, 3, 5, 8, 13, 21]
    rows = [
        (1, "stocks", rank, "t", 1000 * rank, "u", float("nan"), START)
        for rank in ranks
    ]
    rows += [
        (1, name, 1, "t", 0, "u", 1.5, START) for name in ("wallstreetbets", "Stocks")
    ]
    listings = make_df(spark, "post_listings", rows)
    assert_rows_equal(
        posts.assign_publish_order(listings).select(
            "post_number", "hot_rank", "created_utc"
        ),
        [
            (1, 2, None),
            (2, 3, None),
            (3, 5, None),
            (4, 8, None),
            (5, 13, None),
            (6, 1, 1.5),
        ],
    )
    selected_df = posts.select_posts_to_publish(
        listings, ["Stocks", "stocks"], post_count=1
    )
    assert_rows_equal(
        selected_df.select("subreddit", "hot_rank"), [("Stocks", 1), ("stocks", 2)]
    )
