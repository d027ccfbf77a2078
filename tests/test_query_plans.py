"""Tests for physical plan properties that determine whether a job scales on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, xxhash64

from tapewire.operators.grouping import join_lookup_table, add_group_totals
from tapewire.plans import discover_jobs
from tests.builders import create_data_dir, message

JOBS = discover_jobs()


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def planned(spark, data_root, configured):
    configured(
        {
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.debug.maxToStringFields": "99",
        }
    )
    return lambda name: get_executed_plan(JOBS[name](spark, str(data_root / "sf0.001")))


@pytest.mark.parametrize(
    "name",
    [
        "quote_normalize",
        "news_flatten",
        "response_rejects",
        "price_decode",
        "news_decode",
    ],
)
def test_validation_and_decoding_avoid_shuffles_and_python_udfs(planned, name):
    assert not re.search("Exchange|Python", planned(name))


@pytest.mark.parametrize(
    "name",
    ["quote_normalize", "news_flatten", "headline_last_write", "schema_mismatch_audit"],
)
def test_json_is_parsed_once_per_scan_despite_filters(planned, name):
    plan = planned(name)
    assert plan.count("parseJson") == plan.count("FileScan")


@pytest.mark.parametrize("tasks", [None, "4"])
def test_json_is_shuffled_only_when_parse_tasks_is_set(
    spark, tmp_path, configured, tasks
):
    configured({"spark.tapewire.parse_tasks": tasks} if tasks else {})
    data_dir = create_data_dir(
        tmp_path, price_messages=[message(n, b"{}") for n in range(1024)]
    )
    decoded_df = JOBS["price_decode"](spark, data_dir)
    assert ("Exchange" in get_executed_plan(decoded_df)) == bool(tasks)
    assert "Exchange" not in get_executed_plan(JOBS["topic_merge"](spark, data_dir))
    assert decoded_df.count() == 1024


def test_default_classifier_runs_once_without_python_udfs(spark, data_root):
    summary_df = JOBS["source_sentiment_summary"](spark, str(data_root / "sf0.001"))
    # Use the optimized plan: the physical plan does not print expressions that follow an aggregate.
    plan = summary_df._jdf.queryExecution().optimizedPlan().toString()
    assert "Python" not in plan
    assert plan.count("regexp_replace") == 1


def test_daily_bars_use_column_pruning_and_predicate_pushdown(planned):
    (scan,) = [
        line for line in planned("daily_returns").splitlines() if "FileScan" in line
    ]
    assert "GreaterThan(close_price,0.0)" in scan
    assert "open_price" not in scan and "volume" not in scan


@pytest.mark.parametrize("name", ["top_movers_daily", "top_n_posts"])
def test_top_n_applies_partial_limit_before_shuffle(planned, name):
    assert re.search("WindowGroupLimit .*Partial", planned(name))


@pytest.mark.parametrize(
    "name",
    [
        "price_at_headline",
        "hot_list_changes",
        "topic_partition_health",
        "news_forum_pickup",
    ],
)
def test_order_dependent_jobs_avoid_cross_joins_and_single_partition(planned, name):
    assert not re.search("Cartesian|NestedLoop|SinglePartition", planned(name))


def test_price_at_headline_scans_each_table_once_and_reuses_hourly_shuffle(
    spark, data_root
):
    prices_df = JOBS["price_at_headline"](spark, str(data_root / "sf0.001"))
    prices_df.collect()
    final_plan = get_executed_plan(prices_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 2
    assert "hashpartitioning(_group" in final_plan
    assert not re.search(r"hashpartitioning\(_group#\d+, _block", final_plan)


@pytest.mark.parametrize("how", ["totals", "left", "inner"])
def test_lookup_join_splits_skewed_partition(spark, configured, how):
    configured(
        {
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    skewed_key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 5000).alias("key")
    df = spark.range(0, 90_000, 1, 8).select(skewed_key, xxhash64("id").alias("value"))
    count_expr = count("*").alias("total")
    if how == "totals":
        joined_df = add_group_totals(df, ["key"], count_expr)
    else:
        joined_df = join_lookup_table(
            df, df.groupBy("key").agg(count_expr), ["key"], how
        )
    regrouped_df = joined_df.groupBy("key").agg(
        *(F.max(name) for name in joined_df.columns)
    )
    regrouped_df.collect()
    assert "skew=true" in get_executed_plan(regrouped_df)
