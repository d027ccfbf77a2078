"""Small synthetic corpora for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession

# Each text covers an edge case, such as null, blank, multibyte or unusually long input.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "x",
    "naïve café 東京 🙂 é    ١٢٣",
    "nul \x00 byte and <|endoftext|> marker",
    "ab" * 3000,
    "again " * 2000,
]


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def documents(spark: SparkSession, texts: list) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_docs_df(spark, list(enumerate(texts)))


def make_docs_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    rows = df.collect()
    rows_by_id = {row[id_col]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
