"""Run the market feed jobs from the command line."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tapewire.deployment import Deployment
from tapewire.folders import Folder
from tapewire.operators.messages import build_audit_entries
from tapewire.operators.schemaless import infer_merged_schemas, parse_merged_payload
from tapewire.operators.search import ArticleIndex
from tapewire.plans import discover_jobs
from tapewire.plans.news.reports import ARTICLE_INDEX
from tapewire.plans.stores.streams import (
    EMBEDDED_PRICES,
    SENTIMENT_DOCUMENTS,
    get_database_price_table,
)
from tapewire.schemas import (
    MESSAGE_ORDER,
    POST_STORE,
    PRICE_TABLE,
    RAW_FEEDS,
    SENTIMENT_STORE,
)
from tapewire.session import build_session
from tapewire.settings import CONFIG_PREFIX, Settings
from tapewire.sinks.compaction import find_superseded_folders
from tapewire.sinks.tables import AppendTable
from tapewire.sources.landed import get_table_path, write_partitioned_by_day
from tapewire.sources.listing_files import ListingImporter
from tapewire.sources.provider import (
    LANDED_CALLS_SCHEMA,
    HttpProvider,
    RateLimit,
    get_known_symbols,
    land_daily_series,
)
from tapewire.streaming import ingest
from tapewire.streaming.runner import await_termination

API_KEY_ENV_VAR = "TAPEWIRE_API_KEY"


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        return _list_jobs()
    if options.command == "describe":
        return print(inspect.getdoc(discover_jobs()[options.job]))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tapewire").setLevel(logging.INFO)
    spark = build_session(
        {f"{CONFIG_PREFIX}{name}": value for name, value in options.settings}
    )
    options.action(spark, options)


def _list_jobs() -> None:
    for name, job in sorted(discover_jobs().items()):
        print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    job = discover_jobs()[options.job]
    is_stateful = "work_dir" in inspect.signature(job).parameters
    result_df = job(
        spark, options.data, **({"work_dir": options.work} if is_stateful else {})
    )
    _write_or_show(result_df, options)


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=80)


def _tail(spark: SparkSession, options: argparse.Namespace) -> None:
    deployment = Deployment(spark, options.data, options.work)
    stream = deployment.stream("tail")
    audit_df = build_audit_entries(
        deployment.subscribe(stream, *deployment.settings.topics)
    )

    def print_batch(batch_df: DataFrame, load_id: str) -> None:
        for row in batch_df.toLocalIterator():
            print(*row, sep="\t")

    await_termination(stream.start(audit_df, print_batch))


def _replay_dead_letters(spark: SparkSession, options: argparse.Namespace) -> None:
    settings = replace(Settings.of(spark), keep_failed_batches=True)
    deployment = Deployment(spark, options.data, options.work, settings)
    writer_factories = {
        PRICE_TABLE: lambda: ingest.price_writer(deployment.price_table()),
        EMBEDDED_PRICES: lambda: ingest.price_writer(
            get_database_price_table(deployment)[0]
        ),
        SENTIMENT_STORE: lambda: ingest.sentiment_writer(
            deployment.sentiment_store(), deployment.classifier()
        ),
        POST_STORE: lambda: ingest.post_writer(
            deployment.post_store(), deployment.classifier()
        ),
        SENTIMENT_DOCUMENTS: lambda: ingest.document_writer(
            deployment.document_store(), deployment.classifier()
        ),
    }
    deployment.message_stream(options.store).replay_dead_letters(
        writer_factories[options.store]()
    )


def _list_batches(spark: SparkSession, options: argparse.Namespace) -> None:
    deployment = Deployment(
        spark, options.data, options.work, Settings(keep_failed_batches=True)
    )
    batches_df = deployment.message_stream(options.stream).batches()
    _write_or_show(batches_df.orderBy(batches_df["batch_id"].desc()), options)


def _list_superseded(spark: SparkSession, options: argparse.Namespace) -> None:
    for folder in find_superseded_folders(Folder(spark, options.work)):
        print(folder.contents().bytes, folder.uri(), sep="\t")


def _partition_by_day(spark: SparkSession, options: argparse.Namespace) -> None:
    df = Deployment(spark, options.data).landed(options.table)
    write_partitioned_by_day(
        df, Folder(spark, get_table_path(options.into, options.table))
    )


def _decode(spark: SparkSession, options: argparse.Namespace) -> None:
    messages_df = Deployment(spark, options.data).replay(options.topic)
    for schema_row in infer_merged_schemas(messages_df).collect():
        parsed_df = parse_merged_payload(messages_df, schema_row.merged_schema)
        _write_or_show(parsed_df.select(*MESSAGE_ORDER, "payload"), options)


def _search(spark: SparkSession, options: argparse.Namespace) -> None:
    deployment = Deployment(spark, options.data, options.work)
    index = ArticleIndex(deployment.table_folder(ARTICLE_INDEX))
    _write_or_show(
        index.search([options.words], deployment.settings.search_hits).orderBy("place"),
        options,
    )


def _fetch(spark: SparkSession, options: argparse.Namespace) -> None:
    land_daily_series(
        get_known_symbols(Deployment(spark, options.data).landed("quote_records")),
        HttpProvider(options.url, os.environ[API_KEY_ENV_VAR]),
        RateLimit(options.calls_per_minute, options.connections, options.attempts),
        AppendTable(Folder(spark, options.into), LANDED_CALLS_SCHEMA),
    )


def _import_listings(spark: SparkSession, options: argparse.Namespace) -> None:
    deployment = Deployment(spark, options.data, options.work)
    importer = ListingImporter(deployment.table_folder("post_listings"))
    landing_folder = Folder(spark, options.data)
    await_termination(
        importer.start(
            landing_folder,
            deployment.stream("post_listings"),
            deployment.consumed_files(),
        )
    )


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tapewire", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job, with one line on what it does")
    describe_parser = subparsers.add_parser(
        "describe", help="say what one job does and why"
    )
    describe_parser.add_argument("job", choices=sorted(discover_jobs()), metavar="JOB")

    def add_command(
        name, action, help_text, data="folder of the landed tables", needs_work=False
    ):
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(action=action)
        subparser.add_argument(
            "--data", required=bool(data), help=data or argparse.SUPPRESS
        )
        subparser.add_argument(
            "--work",
            required=needs_work,
            help="folder for tables and progress; reuse it to resume",
        )
        subparser.add_argument(
            "--set",
            dest="settings",
            action="append",
            default=[],
            type=_parse_setting,
            metavar="NAME=VALUE",
            help=f"short for the Spark setting {CONFIG_PREFIX}NAME",
        )
        return subparser

    def add_report_command(*args, **options):
        subparser = add_command(*args, **options)
        subparser.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        subparser.add_argument("--rows", type=int, default=20, help="rows to show")
        return subparser

    run_parser = add_report_command("run", _run, "run one job")
    run_parser.add_argument("job", choices=sorted(discover_jobs()), metavar="JOB")

    decode_parser = add_report_command(
        "decode", _decode, "read a topic as typed columns, under its merged schema"
    )
    decode_parser.add_argument("topic")

    work_dir_only = {"data": None, "needs_work": True}
    search_parser = add_report_command(
        "search", _search, "ask the index that article_search built", **work_dir_only
    )
    search_parser.add_argument("words")

    batches_parser = add_report_command(
        "batches", _list_batches, "account for a stream's batches", **work_dir_only
    )
    batches_parser.add_argument(
        "stream", help="the name of a folder in the work folder's progress"
    )

    add_command(
        "superseded",
        _list_superseded,
        "list the folders that no table reads any more",
        **work_dir_only,
    )

    split_parser = add_command(
        "split-by-day", _partition_by_day, "copy a landed feed into folders by day"
    )
    split_parser.add_argument("table", choices=RAW_FEEDS)
    split_parser.add_argument(
        "--into", required=True, help="data folder that takes the copy"
    )

    add_command("tail", _tail, "print every message of the topics as it arrives")

    replay_parser = add_command(
        "replay",
        _replay_dead_letters,
        "write a store's failed batches again",
        needs_work=True,
    )
    stores = [
        PRICE_TABLE,
        EMBEDDED_PRICES,
        SENTIMENT_STORE,
        SENTIMENT_DOCUMENTS,
        POST_STORE,
    ]
    replay_parser.add_argument("store", choices=stores)

    help_text = (
        f"land the provider's reply for every known symbol; needs ${API_KEY_ENV_VAR}"
    )
    fetch_parser = add_command("fetch", _fetch, help_text)
    fetch_parser.add_argument(
        "--url", required=True, help="the provider's query address"
    )
    fetch_parser.add_argument(
        "--into", required=True, help="table folder that takes the replies"
    )
    fetch_parser.add_argument("--calls-per-minute", type=float, required=True)
    fetch_parser.add_argument("--connections", type=int, default=RateLimit.connections)
    fetch_parser.add_argument(
        "--attempts", type=int, help="most calls for one symbol; else no limit"
    )

    help_text = "read hot lists from files of JSON lines, setting torn lines aside"
    add_command(
        "import-listings",
        _import_listings,
        help_text,
        "folder of the files",
        needs_work=True,
    )
    return parser
