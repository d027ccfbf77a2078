"""Test story grouping and co-mention centrality against directly computed results."""

import random
import re
from collections import Counter
from itertools import permutations, product
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pytest

from tapewire.operators import comentions
from tapewire.operators.comentions import compute_comention_rank
from tapewire.operators.stories import group_titles_into_stories
from tests.builders import START, make_df
from tests.compare import assert_rows_equal, to_sorted_rows


def records(spark, titles_and_urls):
    rows = [
        (n, title, None, None, url, START)
        for n, (title, url) in enumerate(titles_and_urls)
    ]
    return make_df(spark, "news_records", rows)


def test_story_grouping_handles_long_chains_and_high_degree_urls(spark):
    chain = [(f"chain {n + step}", f"link {n}") for n in range(600) for step in (0, 1)]
    star = [(f"star {n}", "one url") for n in range(300)]
    reprints = [("reprinted", f"copy {n}") for n in range(50)]
    singletons = [
        ("no url", None),
        ("also none", None),
        ("", ""),
        (None, "link 0"),
        (None, "one url"),
    ]
    titles_and_urls = chain + star + reprints + singletons + star[:5]
    random.Random(1).shuffle(titles_and_urls)

    def build_expected_rows(members: list[tuple]) -> list[tuple]:
        titles = {title for title, _ in members}
        urls = {url for _, url in members} - {None}
        first_id = next(
            n for n, (title, _) in enumerate(titles_and_urls) if title in titles
        )
        return [(title, first_id, len(titles), len(urls)) for title in titles]

    stories = [chain, star, reprints, *([singleton] for singleton in singletons[:3])]
    expected = [row for members in stories for row in build_expected_rows(members)]
    assert_rows_equal(
        group_titles_into_stories(records(spark, titles_and_urls)), expected
    )


def assert_matches_linear_solution(ranks_df, titles) -> None:
    symbol_sets = (
        set(re.findall(r"\$([A-Z]+)", title)) for title in set(titles) - {None}
    )
    edges = Counter(
        pair for symbols in symbol_sets for pair in permutations(symbols, 2)
    )
    symbols = sorted({symbol for symbol, _ in edges})
    weights = np.array([[edges[row, column] for column in symbols] for row in symbols])
    coefficients = np.eye(len(symbols)) - 0.85 * weights / weights.sum(axis=0)
    solution = np.linalg.solve(coefficients, np.full(len(symbols), 0.15 / len(symbols)))

    rows = sorted(to_sorted_rows(ranks_df))
    degrees = zip(symbols, (weights > 0).sum(axis=1), weights.sum(axis=1))
    assert [row[:3] for row in rows] == list(degrees)
    assert [row[3] for row in rows] == pytest.approx(solution, rel=1e-8)


def test_centrality_with_large_clique_path_and_disconnected_components(spark):
    clique_symbols = ["".join(letters) for letters in product("ABCDEFGHIJKL", repeat=2)]
    titles = [
        " ".join(f"${symbol}" for symbol in clique_symbols),
        "$AA $AB $AA",
        "$AB and $AA",
        "$AA $P",
    ]
    titles += [
        "$P $Q",
        "$Q $R",
        "$X $Y",
        "$X $Y",
        "$Y $Z",
        "$ALONE $ALONE",
        "$x $y",
        "",
        None,
    ]
    ranks_df = compute_comention_rank(
        records(spark, [(title, None) for title in titles])
    )
    assert_matches_linear_solution(ranks_df, titles)


def test_centrality_with_overlapping_cliques_of_varying_size(spark):
    rng = random.Random(4)
    cashtags = ["$" + "".join(letters) for letters in product("ABCDEFG", repeat=3)]
    sizes = [200, 200, 130, 70, *(rng.randint(2, 6) for _ in range(60))]
    titles = [" ".join(rng.sample(cashtags, size)) for size in sizes]
    ranks_df = compute_comention_rank(
        records(spark, [(title, None) for title in titles])
    )
    assert_matches_linear_solution(ranks_df, titles)


def test_centrality_of_single_pair(spark):
    ranks_df = compute_comention_rank(records(spark, [("$A $B", None)]))
    assert_rows_equal(ranks_df, [("A", 1, 1, 0.5), ("B", 1, 1, 0.5)])


def test_centrality_terminates_with_tolerance_below_float_precision(spark):
    titles = ["$A $B $C", "$A $D", "$A and $D", "$D $E"]
    ranks_df = compute_comention_rank(
        records(spark, [(title, None) for title in titles]), tolerance=1e-30
    )
    assert_matches_linear_solution(ranks_df, titles)


def test_well_connected_graph_converges_quickly_and_removes_iteration_checkpoints(
    spark, monkeypatch
):
    rng = random.Random(5)
    cashtags = ["$" + "".join(s) for s in product("ABCDEFG", repeat=2)]
    titles = [
        " ".join(rng.sample(cashtags, 2) + ["$HOT"] * (n % 3 == 0)) for n in range(900)
    ]
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.glob("tapewire-*"))
    iteration_spy = Mock(wraps=comentions._with_neighbour_sums)
    monkeypatch.setattr(comentions, "_with_neighbour_sums", iteration_spy)
    ranks_df = compute_comention_rank(
        records(spark, [(title, None) for title in titles])
    )
    assert_matches_linear_solution(ranks_df, titles)
    assert (
        len(set(checkpoint_dir.glob("tapewire-*")) - existing_paths)
        == 4
        < iteration_spy.call_count
        <= 15
    )


def test_centrality_on_sample_dataset(spark, data_root):
    news_df = spark.read.parquet(str(data_root / "sf0.01" / "news_records.parquet"))
    assert_matches_linear_solution(
        compute_comention_rank(news_df), [row.title for row in news_df.collect()]
    )
