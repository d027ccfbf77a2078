"""Test that reading a keyed table does not shuffle its bucketed rows."""

import random
import re

import pytest
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tapewire.plans.sentiment.labels import keyed_upsert
from tapewire.sinks import buckets, tables
from tapewire.sinks.tables import KeyedTable
from tests.builders import make_df
from tests.compare import assert_rows_equal

ROW_SCHEMA = "name STRING, part INT, value BIGINT, as_of INT"
KEYS = ["name", "part"]


@pytest.fixture(autouse=True)
def small_buckets(monkeypatch, configured):
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 200)
    # Disable broadcast joins, which would hide whether bucketing is used.
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def describe_bucketed_scans(df) -> list[str]:
    """Return "shuffled" or "in place" for each bucketed scan in the physical plan."""

    def walk_plan(node, is_shuffled: bool):
        node_type = node.getClass().getSimpleName()
        if (
            node_type == "FileSourceScanExec"
            and node.relation().bucketSpec().isDefined()
        ):
            yield "shuffled" if is_shuffled else "in place"
        children = node.children()
        for i in range(children.size()):
            yield from walk_plan(
                children.apply(i), is_shuffled or "Exchange" in node_type
            )

    return list(
        walk_plan(df._jdf.queryExecution().executedPlan().executedPlan(), False)
    )


def make_range_df(spark, count: int, value: int):
    name_col = col("id").cast("string").alias("name")
    return (
        spark.range(count)
        .select(name_col)
        .withColumns({"part": lit(0), "value": lit(value), "as_of": lit(0)})
    )


@pytest.mark.parametrize("newest_by", [[], ["as_of"]])
@pytest.mark.parametrize("is_seeded", [True, False])
def test_only_incremental_loads_are_shuffled(spark, folder, newest_by, is_seeded):
    table = KeyedTable(folder, ROW_SCHEMA, KEYS, newest_by)
    if is_seeded:
        table.seed(make_range_df(spark, 1000, 0), "seed")
    else:
        table.upsert(make_range_df(spark, 1000, 0), "seed")
        table.compact()
    for count in (7, 3):
        table.upsert(make_range_df(spark, count, count), f"of-{count}")
        assert describe_bucketed_scans(table.read()) == ["in place"] * (
            1 + len(newest_by)
        )
    counts_df = table.read_with_load_ids().groupBy("load_id", "value").count()
    assert_rows_equal(counts_df, [("seed", 0, 993), ("of-7", 7, 4), ("of-3", 3, 3)])
    assert spark.sql("SHOW TABLES LIKE 'tapewire*'").isEmpty()


def test_upsert_job_does_not_shuffle_bucketed_rows(spark, data_root):
    result_df = keyed_upsert(spark, str(data_root / "sf0.01"))
    assert describe_bucketed_scans(result_df) == ["in place"] * 2


def test_only_large_loads_trigger_immediate_compaction(spark, folder, monkeypatch):
    monkeypatch.setattr(tables._ChangeLog, "compact_after_bytes", 5000)
    table = KeyedTable(folder, ROW_SCHEMA, KEYS)
    table.upsert(make_range_df(spark, 1500, 0), "large")
    table.upsert(make_range_df(spark, 1, 1).coalesce(1), "small")
    table.upsert(make_range_df(spark, 1500, 2), "large")
    assert table.load_ids() == ["compacted", "small"]
    assert_rows_equal(table.read().groupBy("value").count(), [(0, 1499), (1, 1)])


def test_key_lookup_prunes_to_one_bucket(spark, tmp_path, folder):
    table = KeyedTable(folder / "it's 100% odd", ROW_SCHEMA, KEYS)
    table.seed(make_range_df(spark, 1000, 0), "seed")
    table.upsert(make_df(spark, ROW_SCHEMA, [("5", 0, 1, 0), (None, 0, 2, 0)]))
    for name, expected in (("4", [0]), ("5", [1]), (None, [2]), ("absent", [])):
        result_df = table.find(name, 0)
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        assert [row.value for row in result_df.collect()] == expected
        assert re.search("SelectedBucketsCount: 1 out of 5", plan)


@pytest.mark.parametrize("slots", [None, 2])
def test_null_keys_ties_deletes_and_hash_collisions(spark, folder, monkeypatch, slots):
    if slots:
        colliding_hash = pmod(xxhash64(*KEYS), lit(slots))
        monkeypatch.setattr(
            buckets,
            "slotted",
            lambda df, _: df.withColumn(buckets.SLOT_COLUMN, colliding_hash),
        )
    rng = random.Random(0)
    keys = [(n, p) for n in ("a", "", None) for p in (0, 1, None)]
    table, expected = KeyedTable(folder, ROW_SCHEMA, KEYS, newest_by=["as_of"]), {}
    for load_index in range(5):
        rows = [
            (*key, load_index, rng.choice([None, 1, 2])) for key in rng.sample(keys, 6)
        ]
        table.seed(make_df(spark, ROW_SCHEMA, rows), f"load-{load_index}")
        for row in rows:
            if (row[3] or 0) >= (expected.get(row[:2], row)[3] or 0):
                expected[row[:2]] = row
        if load_index == 2:
            table.delete(table.read().where("part IS NULL"))
            expected = {key: row for key, row in expected.items() if key[1] is not None}
            assert_rows_equal(table.read(), list(expected.values()))
            table.compact()
        assert_rows_equal(table.read(), list(expected.values()))
