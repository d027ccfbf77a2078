"""Synthetic tables with a high density of edge cases that are rare in real data.

Low-cardinality keys and coarse timestamps produce many ties and exact boundary values. The data is
skewed, with one symbol holding a third of the rows, and many values are null, mistyped or corrupt.
"""

import json
import random
from datetime import date, timedelta

from tapewire.schemas import NEWS_TOPIC, POST_TOPIC, PRICE_TOPIC
from tests.builders import make_article, at, bar, message, news_body, make_quote_body

SYMBOLS = ["HOT", "HOT", "HOT", "A", "B", "C", "hot", " A", ""]
WORDS = [
    "surge",
    "STRONG",
    "loss",
    "plunge's",
    "fraud2",
    "records",
    "K",
    "é",
    "/",
    "\n",
    "😀",
]
MENTIONS = ["$HOT", "$HOT", "$A", "$B,", "$$Cx", "$hot", "$12", "$ZZ"]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"ping",
    b'{"symbol": "A"',
    b'{"a": "\xff"}',
    b"[1]",
    b"7",
    b"null",
    b"{} x",
]
BAD_BODIES = [
    None,
    "",
    "[]",
    "<html>",
    '{"Note": "wait"}',
    '{"x": {"articles": []}}',
    '{"a": 1',
]
COMMUNITIES = ["stocks", "stocks", "wallstreetbets", "Stocks"]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    return _EdgeCaseGenerator(random.Random(seed)).tables()


class _EdgeCaseGenerator:
    def __init__(self, rng: random.Random):
        self.chance = rng
        self.pick = rng.choice
        tokens = WORDS + MENTIONS
        self.titles = ["", " ", "loss " * 400 + "record " * 134 + "$B"] + [
            " ".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(45)
        ]
        self.urls = [f"https://wire.example/{i}" for i in range(60)] + [""]

    def tables(self) -> dict[str, list[tuple]]:
        sentiments = [
            (title, self.maybe(self.pick(["POSITIVE", "NEUTRAL"])))
            for title in self.titles
        ]
        labels = ["POSITIVE", "NEGATIVE", "UNSURE", None]
        return {
            "quote_responses": [self.quote_response(i) for i in range(120)],
            "news_responses": [self.news_response(i) for i in range(80)],
            "post_listings": self.with_copies(self.listings()),
            "price_messages": self.topic(PRICE_TOPIC, 700, self.price),
            "news_messages": self.topic(NEWS_TOPIC, 160, self.news),
            "post_messages": self.topic(POST_TOPIC, 60, self.post),
            "quote_records": self.with_copies(
                [self.quote_record(i) for i in range(900)]
            ),
            "news_records": self.with_copies([self.news_record(i) for i in range(150)]),
            "stored_sentiments": list(dict(sentiments[::2] + [("gone", None)]).items()),
            "headline_labels": [
                (i, self.title(), self.pick(labels), self.time(days=100))
                for i in range(100)
            ],
        }

    def maybe(self, value, *alternatives):
        """Return `value` most of the time, otherwise None or one of `alternatives`."""
        return (
            value if self.chance.random() < 0.88 else self.pick([None, *alternatives])
        )

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.chance.choices(rows, k=len(rows) // 5)
        return self.chance.sample(rows, len(rows))

    def time(self, days: int = 6):
        """Return a random timestamp within 1 ms of a whole hour, around a DST transition."""
        return at(
            hours=self.chance.randrange(24 * days),
            milliseconds=self.pick([0, 0, 0, 1, -1]),
        )

    def title(self):
        return self.maybe(self.pick(self.titles))

    def day(self) -> date:
        return date(2024, 1, 20) + timedelta(self.chance.randrange(55))

    def day_text(self) -> str:
        return self.maybe(str(self.day()), "2024-02-30", "2024-3-1") or "today"

    def quote_response(self, response_id: int) -> tuple:
        def generate_bar():
            close = self.maybe(
                self.pick(["10.5", 11, 1e2, "+1e-2", "-3"]), "n/a", "1d", True, " 1"
            )
            return self.maybe(
                bar(close, self.maybe(self.pick(["7", 8]), "1.0", 2.5, "9" * 20)), 3
            )

        series = {
            self.day_text(): generate_bar() for _ in range(self.chance.randrange(5))
        }
        body = self.maybe(make_quote_body(self.maybe(series, [], "x")), *BAD_BODIES)
        return response_id, self.maybe(self.pick(SYMBOLS)), self.time(days=1), body

    def news_response(self, response_id: int) -> tuple:
        def generate_article():
            article = make_article(
                self.maybe(self.title(), 5), url=self.maybe(self.pick(self.urls), 1)
            )
            malformed = [
                make_article(source=None),
                make_article(source={}),
                {"title": "no url"},
                "text",
                None,
            ]
            return article if self.chance.random() < 0.93 else self.pick(malformed)

        articles = self.maybe(
            [generate_article() for _ in range(self.chance.randrange(9))], {}
        )
        return (
            response_id,
            self.time(days=1),
            self.maybe(news_body(articles), *BAD_BODIES),
        )

    def listings(self) -> list[tuple]:
        rows = {}
        for listing_id in range(25):
            polled_at = self.time(days=3)
            for _ in range(self.chance.randrange(1, 30)):
                key = listing_id, self.pick(COMMUNITIES), self.chance.randrange(1, 12)
                rows[key] = (
                    *key,
                    self.title(),
                    self.maybe(self.chance.randrange(-3, 9)),
                    self.maybe(self.pick(self.urls[:20])),
                    self.maybe(1.7e9 + 0.5, float("nan"), float("-inf")),
                    self.maybe(polled_at) or self.time(days=3),
                )
        return list(rows.values())

    def topic(self, name: str, count: int, make_payload) -> list[tuple]:
        rows, offset = [], 2**31 - 400
        for _ in range(count):
            offset += self.pick([1, 1, 1, 2, 300_000])
            value = (
                make_payload()
                if self.chance.random() < 0.92
                else self.pick(MALFORMED_PAYLOADS)
            )
            rows.append(
                message(offset, value, self.time(), self.chance.randrange(3), name)
            )
        return rows

    def price(self) -> bytes:
        price = self.maybe(self.pick([100, 105.0, 95, 100.5, 1e2]), "100", 0, -4.5, [1])
        fields = {
            "symbol": self.maybe(self.pick(SYMBOLS), 5),
            self.pick(["price", "close"]): price,
        }
        if self.chance.random() < 0.5:
            volume = self.maybe(3, 3.0, "3", 2**63)
            fields = {
                "date": self.day_text(),
                "close": 99,
                "open": 1,
                "volume": volume,
                **fields,
            }
        return json.dumps(fields).encode()

    def news(self) -> bytes:
        published_at = self.maybe(
            "2024-03-10T02:30:00.25+01:00", "2024-03-10", "2024-02-30T00:00:00Z"
        )
        fields = {
            "title": self.title(),
            self.pick(["headline", "Headline", "extra"]): self.maybe(self.title(), 7),
            "source": self.maybe(self.pick(["Wire", "wire", ""]), {"name": "Wire"}),
            "published_at": published_at,
        }
        return json.dumps(fields, ensure_ascii=self.pick([True, False])).encode()

    def post(self) -> dict:
        created_utc = self.maybe(1.7e9 + 0.9, -0.5, 3e11, "1")
        return {
            "title": self.title(),
            "score": self.maybe(3, "3", 3.5),
            "created_utc": created_utc,
        }

    def quote_record(self, record_id: int) -> tuple:
        invalid_prices = (float("nan"), float("inf"), 0.0, -1.0)
        prices = (
            10.0,
            12.0,
            self.pick([9.0, 9.0, 11.0]),
            self.pick([10.0, 10.0, 11.0, 12.5]),
        )
        return (
            record_id,
            self.pick(SYMBOLS),
            self.maybe(self.day()),
            *(self.maybe(price, *invalid_prices) for price in prices),
            self.maybe(self.pick([10] * 8 + [30, 45]), 0, -5),
            self.time(days=2),
        )

    def news_record(self, record_id: int) -> tuple:
        return (
            record_id,
            self.title(),
            self.maybe(self.pick(["Wire", "wire", "Post", ""])),
            self.maybe(self.time(), at(days=-20_000)),
            self.pick([None, self.pick(self.urls)]),
            self.time(),
        )
