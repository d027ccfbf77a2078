from datetime import datetime, timezone

import pytest

from tapewire import cli
from tapewire.deployment import Deployment
from tapewire.plans import discover_jobs
from tapewire.schemas import PRICE_TABLE, PRICE_TOPIC
from tapewire.settings import Settings, parse_start
from tapewire.sources.topics import KafkaTopic
from tapewire.streaming.runner import await_termination
from tests.builders import START, create_data_dir, message
from tests.compare import assert_rows_equal
from tests.faults import failing


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    listings = [(1, "bonds", rank, "t", 0, "u", 0.0, START) for rank in (1, 2, 3)]
    prices = [message(1, {"symbol": "A", "close": 2})]
    return create_data_dir(
        tmp_path / "data", post_listings=listings, price_messages=prices
    )


@pytest.fixture
def command(configured):
    """Return a CLI runner that uses the test Spark session. Settings are restored on teardown."""
    configured(
        {"spark.tapewire.post_count": "5", "spark.tapewire.communities": "stocks"}
    )
    return lambda *args: cli.main([str(arg) for arg in args])


def test_list_describes_every_job(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        discover_jobs()
    )


def test_describe_prints_full_job_description(capsys):
    cli.main(["describe", "quote_rejects"])
    assert "empty_series" in capsys.readouterr().out


def test_run_applies_settings_and_writes_result(spark, command, data_dir, tmp_path):
    settings = ["--set", "communities=bonds,stocks", "--set", "post_count=2"]
    command(
        "run",
        "post_ingest",
        "--data",
        data_dir,
        "--output",
        tmp_path / "out",
        *settings
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out")).select("hot_rank"), [(1,), (2,)]
    )


def test_tail_prints_each_message_with_its_topic(command, data_dir, capsys):
    command("tail", "--data", data_dir)
    (line,) = [
        line for line in capsys.readouterr().out.splitlines() if PRICE_TOPIC in line
    ]
    assert '{"symbol": "A", "close": 2}' in line


def test_replay_writes_failed_batches(spark, command, data_dir, tmp_path):
    deployment = Deployment(
        spark, data_dir, str(tmp_path / "work"), Settings(keep_failed_batches=True)
    )
    stream = deployment.message_stream(PRICE_TABLE)
    await_termination(stream.start(deployment.subscribe(stream, PRICE_TOPIC), failing))
    command("replay", PRICE_TABLE, "--data", data_dir, "--work", deployment.work_dir)
    assert_rows_equal(deployment.price_table().read(), [("A", 2.0)])


def test_parses_start_positions():
    assert parse_start("latest") == "latest"
    assert parse_start('{"0": 17}') == {0: 17}
    assert parse_start("2024-05-01T21:30Z") == datetime(
        2024, 5, 1, 21, 30, tzinfo=timezone.utc
    )
    with pytest.raises(ValueError, match="time zone"):
        parse_start("2024-05-01T21:30")


def test_unknown_setting_raises(spark, configured):
    configured({"spark.tapewire.kafka_server": "broker:9092"})
    with pytest.raises(ValueError, match="kafka_server"):
        Settings.of(spark)


def test_topics_use_kafka_when_configured(spark, data_dir, configured):
    configured({"spark.tapewire.kafka_servers": "broker:9092"})
    deployment = Deployment(spark, data_dir)
    expected = KafkaTopic(PRICE_TOPIC, spark, "broker:9092")
    assert (
        deployment.input_topic(PRICE_TOPIC)
        == deployment.output_topic(PRICE_TOPIC)
        == expected
    )
