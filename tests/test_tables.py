import random
import shutil
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col

from tapewire.folders import Folder, materialize, create_scratch_folder
from tapewire.sinks.tables import AppendTable, KeyedTable, SummaryTable, VersionedTable
from tests.builders import make_df
from tests.compare import assert_rows_equal

KEY_VALUE_SCHEMA = "key STRING, value BIGINT"


@pytest.fixture
def early_compaction(monkeypatch):
    monkeypatch.setattr(VersionedTable, "compact_after_loads", 3)


def test_append_is_idempotent_per_load_id_and_keeps_duplicate_rows(spark, folder):
    table = AppendTable(folder, KEY_VALUE_SCHEMA)
    assert table.read().isEmpty()
    for load_id in ("first", "first", "second"):
        table.append(
            make_df(spark, KEY_VALUE_SCHEMA, [("a", 1), (None, None)]), load_id
        )
    assert table.load_ids() == ["first", "second"]
    assert_rows_equal(table.read(), [("a", 1), (None, None)] * 2)


def test_failed_load_commits_no_rows_and_can_be_retried(spark, folder):
    table = AppendTable(folder, "id BIGINT")
    df = spark.range(0, 40, 1, 4)
    with pytest.raises(PySparkException):
        table.append(df.where(assert_true(col("id") != 39).isNull()), "load")
    assert table.read().isEmpty()
    table.append(df, "load")
    assert table.read().count() == 40


def test_append_rejects_path_traversal_in_load_id(spark, folder):
    with pytest.raises(ValueError, match="load id"):
        AppendTable(folder, KEY_VALUE_SCHEMA).append(
            make_df(spark, KEY_VALUE_SCHEMA, []), "../elsewhere"
        )


def test_replace_preserves_reader_snapshots_and_existing_files(spark, folder):
    table = VersionedTable(folder, KEY_VALUE_SCHEMA)
    table.replace(make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    snapshot_df = table.read()
    original_files = set(Path(folder.path).rglob("*.parquet"))
    for _ in range(2):
        table.replace(table.read().withColumn("value", col("value") + 1), "increment")
    assert_rows_equal(table.read(), [("a", 2)])
    assert_rows_equal(snapshot_df, [("a", 1)])
    assert original_files < set(Path(folder.path).rglob("*.parquet"))


def test_keyed_table_matches_dict_semantics_across_compactions(
    spark, folder, early_compaction
):
    rng, expected = random.Random(1), {}
    table = KeyedTable(folder, KEY_VALUE_SCHEMA, keys=["key"])
    for load_index in range(8):
        keys = rng.sample(["a", "A", "", "a/b", None], 3)
        changes = [(key, rng.choice([None, -1, -1, 5, load_index])) for key in keys]
        table.upsert(
            make_df(spark, KEY_VALUE_SCHEMA, changes),
            f"load-{load_index}",
            delete_if=col("value") < 0,
        )
        table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [("replayed", 0)]), "load-0")
        merged = {**expected, **dict(changes)}
        expected = {key: value for key, value in merged.items() if value != -1}
        assert_rows_equal(table.read(), list(expected.items()))
    assert len(table.load_ids()) <= 3


def test_upsert_does_not_overwrite_newer_row_with_older_one(spark, folder):
    schema = f"{KEY_VALUE_SCHEMA}, as_of INT"
    table = KeyedTable(folder, schema, keys=["key"], newest_by=["as_of"])
    table.upsert(
        make_df(spark, schema, [("old", 1, 5), ("tie", 9, 5), ("undated", 9, None)])
    )
    table.upsert(
        make_df(spark, schema, [("old", 2, 4), ("tie", 2, 5), ("undated", 2, 0)])
    )
    assert_rows_equal(table.read(), [("old", 1, 5), ("tie", 2, 5), ("undated", 2, 0)])
    table.delete(table.read().where("key = 'old'"))
    assert_rows_equal(table.read().select("key"), [("tie",), ("undated",)])


def test_summary_table_counts_each_load_once_across_compactions(
    spark, folder, early_compaction
):
    table = SummaryTable(folder, KEY_VALUE_SCHEMA, keys=["key"], merge={"value": F.sum})
    for load_index in (0, 1, 1, 2, 3, 4, 0, 5, 6):
        table.append(
            make_df(spark, KEY_VALUE_SCHEMA, [("a", load_index), ("a", 1), (None, 1)]),
            f"load-{load_index}",
        )
    assert_rows_equal(table.read(), [("a", 28), (None, 7)])
    assert len(folder.matching("version=*")) > 1


def test_append_stays_idempotent_after_superseded_versions_are_removed(
    spark, folder, tmp_path
):
    table = VersionedTable(folder, KEY_VALUE_SCHEMA)
    table.append(make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]), "seed")
    table.replace(make_df(spark, KEY_VALUE_SCHEMA, [("a", 2)]))
    vacuumed_path = tmp_path / "kept"
    shutil.copytree(
        folder.path, vacuumed_path, ignore=shutil.ignore_patterns("version=0")
    )
    vacuumed_table = VersionedTable(Folder(spark, str(vacuumed_path)), KEY_VALUE_SCHEMA)
    vacuumed_table.append(make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]), "seed")
    assert_rows_equal(vacuumed_table.read(), [("a", 2)])


def test_sorted_table_writes_one_sorted_file_per_small_partition(spark, folder):
    df = spark.range(0, 200, 1, 4).select((col("id") % 2).alias("key"), -col("id"))
    AppendTable(folder, KEY_VALUE_SCHEMA, ["key"], sort_by=["value"]).append(
        df.toDF("key", "value")
    )
    files = [
        pq.ParquetFile(file).read() for file in Path(folder.path).rglob("*.parquet")
    ]
    values = sorted(file["value"].to_pylist() for file in files)
    assert values == [list(range(-199, 1, 2)), list(range(-198, 1, 2))]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    file, *_ = materialize(spark.range(3)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
