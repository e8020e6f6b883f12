"""Commands for a scheduler to call. Each is safe to repeat, and exits with 1 if its run failed."""

import argparse
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from feedlake.operators.profiling import PROFILES_PER_RUN
from feedlake.plans import compaction
from feedlake.plans.bot_job import run_bot_job
from feedlake.plans.casts_job import CastsJob
from feedlake.plans.database_sync import push_store
from feedlake.plans.erasure import erase_users
from feedlake.plans.landing import MIN_ROWS
from feedlake.plans.publishing import (
    publish_feature_files,
    get_unpublished_tags,
    worker_files,
)
from feedlake.plans.trending import audit_schemas, get_response_files
from feedlake.queries.registry import QUERIES
from feedlake.session import build_session
from feedlake.sources.database import Database
from feedlake.sources.raw_responses import RawResponses
from feedlake.sources.store import Store
from feedlake.sources.warehouse import Warehouse
from feedlake.streaming.inbox import Inbox
from feedlake.streaming.jobs import STREAM_JOBS, StreamJobs

Command = Callable[[SparkSession, argparse.Namespace], bool]

_FOLDER_OPTIONS = {
    "warehouse": "folder with the input tables",
    "inbox": "folder in which files arrive, with a subfolder per table",
    "raw": "folder of responses as they were sent, in batch_tag=<tag>/provider=<name>/<id>.json",
    "store": "folder in which the job keeps its tables and files",
}


def main(arguments: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("feedlake").setLevel(logging.INFO)
    return (
        0 if options.run(build_session(f"feedlake {options.command}"), options) else 1
    )


def window_run(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run the two-hourly casts job for one logical date."""
    return _build_casts_job(spark, options).run(options.logical_date)


def backfill(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run the two-hourly casts job for a range of windows, skipping those that are too small."""
    job = _build_casts_job(spark, options)
    job.backfill(options.start, options.end)
    job.report().orderBy("batch_tag", ascending=False).show()
    return True


def bot_hourly(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Ingest the trending feeds, then open profiles for the most active new authors."""
    warehouse = Warehouse(spark, options.warehouse)
    store = Store(spark, options.store)
    landed = (
        get_response_files(spark, store.root).read(options.tags)
        if options.landed
        else None
    )
    responses = (
        RawResponses(spark, options.raw).read(options.tags) if options.raw else landed
    )
    run_bot_job(warehouse, store, options.tags, options.profiles, responses)
    return True


def audit_feeds(spark: SparkSession, options: argparse.Namespace) -> bool:
    """List the fields and types that the providers deliver, the most recently appeared first."""
    responses = RawResponses(spark, options.raw).read(options.tags)
    schemas = audit_schemas(Store(spark, options.store), responses)
    schemas.orderBy("first_tag", ascending=False).show(truncate=False)
    return True


def publish_features(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Validate the worker's CSV files under <store>/worker_features and publish the good ones."""
    store = Store(spark, options.store)
    paths = worker_files(spark, store.root).paths(options.tags)
    publish_feature_files(store, paths, options.feature_table)
    return not get_unpublished_tags(store, options.tags, options.feature_table)


def load_casts(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Append the casts received in some past hours to the store's own table of casts by day."""
    casts = Warehouse(spark, options.warehouse).raw("casts")
    compaction.append_hourly_loads(Store(spark, options.store), casts, options.tags)
    return True


def compact(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Merge the small files of the store's casts, and print the folders that can then go."""
    store = Store(spark, options.store)
    target_bytes = options.target_mib * 2**20
    _print_lines(compaction.compact_days(store, options.before, target_bytes))
    return True


def erase(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Erase users from the store. Fails, and prints the folders, while old copies remain."""
    erasure = erase_users(
        Store(spark, options.store), spark.read.parquet(options.users)
    )
    _print_lines(erasure.leftovers)
    return not erasure.leftovers


def sync_database(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Carry new counts, engagement figures and trending casts into a relational database."""
    push_store(Database(spark, options.jdbc_url), Store(spark, options.store))
    return True


def stream(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run a streaming job on what has arrived since it last stopped, or keep it running."""
    warehouse = Warehouse(spark, options.warehouse)
    inbox = Inbox(spark, options.inbox)
    jobs = StreamJobs(warehouse, inbox.stream, Store(spark, options.store))
    job = STREAM_JOBS[options.name](jobs)
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    job.trigger(**trigger).start().awaitTermination()
    return True


def query(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run a report, model or trial of a job by name."""
    result = QUERIES[options.name](spark, options.warehouse)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()
    return True


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("feedlake", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def add(run: Command, *folders: str) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        for folder in folders:
            command.add_argument(
                f"--{folder}", required=True, help=_FOLDER_OPTIONS[folder]
            )
        command.set_defaults(run=run)
        return command

    one = add(window_run, "warehouse", "store")
    many = add(backfill, "warehouse", "store")
    one.add_argument("--logical-date", required=True, type=_utc_time)
    many.add_argument("--start", type=_utc_time, help="earliest window start")
    many.add_argument("--end", type=_utc_time, help="windows must start before this")
    for command in (one, many):
        command.add_argument(
            "--min-rows", type=int, default=MIN_ROWS, help="smallest valid window"
        )
        command.add_argument(
            "--event-index", action="store_true", help="keep engagement sorted"
        )
        command.add_argument(
            "--embedding-index", action="store_true", help="list embedding files"
        )
    publish = add(publish_features, "store")
    publish.add_argument("--tags", nargs="+", required=True)
    for command in (one, many, publish):
        command.add_argument(
            "--feature-table", help="catalog table to append the features to"
        )

    hourly = add(bot_hourly, "warehouse", "store")
    audit = add(audit_feeds, "raw", "store")
    load = add(load_casts, "warehouse", "store")
    for command in (hourly, audit, load):
        command.add_argument(
            "--tags", nargs="+", help="hours as yyyy-MM-dd-HH; by default all"
        )
    hourly.add_argument(
        "--profiles", type=int, default=PROFILES_PER_RUN, help="authors per run"
    )
    hourly.add_argument(
        "--landed", action="store_true", help="read feeds from <store>/responses"
    )
    hourly.add_argument("--raw", help=_FOLDER_OPTIONS["raw"])

    merge = add(compact, "store")
    merge.add_argument(
        "--before", required=True, type=date.fromisoformat, help="first day left"
    )
    merge.add_argument(
        "--target-mib", type=int, default=compaction.TARGET_BYTES // 2**20
    )
    add(erase, "store").add_argument(
        "--users", required=True, help="Parquet table with their fid"
    )
    add(sync_database, "store").add_argument("--jdbc-url", required=True)

    live = add(stream, "warehouse", "inbox", "store")
    _add_name_argument(live, STREAM_JOBS)
    live.add_argument(
        "--every", help="keep running, with a batch this often, such as '5 minutes'"
    )

    named = add(query, "warehouse")
    _add_name_argument(named, QUERIES)
    named.add_argument(
        "--output", help="new folder for the result, which is otherwise shown"
    )
    return parser


def _add_name_argument(
    command: argparse.ArgumentParser, choices: Mapping[str, Callable]
) -> None:
    """Make the command take a name, and end its help with what each name does."""
    command.add_argument(
        "name", choices=choices, metavar="NAME", help="one of those listed below"
    )
    purposes = (
        f"{name}\n    {run.__doc__.splitlines()[0]}" for name, run in choices.items()
    )
    command.epilog = "\n".join(purposes)
    command.formatter_class = argparse.RawDescriptionHelpFormatter


def _build_casts_job(spark: SparkSession, options: argparse.Namespace) -> CastsJob:
    warehouse = Warehouse(spark, options.warehouse)
    store = Store(spark, options.store)
    return CastsJob(
        warehouse,
        store,
        options.min_rows,
        feature_table=options.feature_table,
        event_index=options.event_index,
        embedding_index=options.embedding_index,
    )


def _print_lines(lines: Sequence[str]) -> None:
    for line in lines:
        print(line)


def _utc_time(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time.astimezone(UTC).replace(tzinfo=None) if time.tzinfo else time
