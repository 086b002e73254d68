"""CLI with one subcommand per job. Exits with status 1 if a quality rule fails or a merge is rejected."""

import inspect
import logging
import os
from argparse import ArgumentParser, Namespace, RawTextHelpFormatter
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timedelta, timezone
from typing import Any

from pyspark.sql import DataFrame

from dinelink.endpoints import (
    ENDPOINT_NAMES,
    ENDPOINTS,
    GOOGLE_SEARCH,
    TRIPADVISOR_SEARCH,
)
from dinelink.jobs import (
    backfill,
    build,
    catalog,
    enrichment,
    history,
    loads,
    logs,
    recovery,
    refresh,
    training,
)
from dinelink.queries import all_queries
from dinelink.session import build_session
from dinelink.sources.files import Folder
from dinelink.sources.scratch import scratch_scope
from dinelink.sources.services import ServiceClient
from dinelink.sources.warehouse import Warehouse
from dinelink.streaming import exports, ratings, replies
from dinelink.streaming.runner import TriggerConfig
from dinelink.views import register_warehouse_views

STREAMS = {
    "reply_ingest": replies.start_reply_ingest,
    "call_failures": replies.start_call_failures,
    "quota_usage": replies.start_quota_usage,
    "search_details_pairs": replies.start_search_details_pairs,
    "latest_ratings": ratings.start_latest_ratings,
    "venue_state": exports.start_venue_state,
    "hygiene_alerts": exports.start_hygiene_alerts,
}


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("dinelink").setLevel(logging.INFO)
    with scratch_scope(spark := build_session()):
        result = options.run(
            Warehouse(spark, options.root, options.landing, options.prefix), options
        )
    if isinstance(result, build.JobIssues):
        return 1 if result.problems else 0
    return 1 if result is loads.MergeOutcome.REFUSED else 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="dinelink", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    today = datetime.now(timezone.utc).date()
    export_date_arg = {
        "--date": {
            "type": date.fromisoformat,
            "help": "date of the export (default: the latest)",
        }
    }
    run_date_arg = {
        "--run-date": {
            "type": date.fromisoformat,
            "default": today,
            "help": "default: today in UTC",
        }
    }
    output_arg = {
        "--output": {
            "help": "new Parquet folder for the result (default: show its first rows)"
        }
    }

    def add_command(
        name: str,
        description: str,
        handler: Callable[[Warehouse, Namespace], Any],
        *arg_specs: dict,
    ) -> None:
        summary = description.partition("\n")[0]
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=description,
            formatter_class=RawTextHelpFormatter,
        )
        subparser.add_argument("root", help="root folder of the warehouse")
        subparser.add_argument(
            "--landing", help="folder of landed service calls (default: under the root)"
        )
        subparser.add_argument(
            "--prefix",
            default="",
            help="put before each layer to name its schema in the catalog",
        )
        for flag, kwargs in (item for spec in arg_specs for item in spec.items()):
            subparser.add_argument(flag, **kwargs)
        subparser.set_defaults(run=handler)

    def build_service_args(monthly_quota: int) -> dict:
        return {
            "--quota": {
                "type": int,
                "default": monthly_quota,
                "help": "venues per month (default: %(default)s)",
            },
            "--key-variable": {
                "help": "call the service, with the key in this environment variable"
            },
            "--calls-per-second": {
                "type": float,
                "default": ServiceClient.calls_per_second,
            },
        }

    add_command(
        "import",
        "start a raw table from existing Parquet files",
        lambda warehouse, options: loads.import_table(
            warehouse, options.table, options.paths
        ),
        {"table": {"choices": list(loads.RAW_TABLES)}, "paths": {"nargs": "+"}},
    )
    add_command(
        "land",
        "keep a downloaded Parquet export in the bronze folder",
        _land_export,
        {"dataset": {"choices": ["inspection_exports", "venue_exports"]}, "path": {}},
        {
            "--date": {
                "type": date.fromisoformat,
                "default": today,
                "help": "default: today in UTC",
            }
        },
    )
    for name, description, job in [
        (
            "load-inspections",
            "replace the raw inspections with an export",
            loads.load_inspections,
        ),
        ("merge-venues", "upsert an export into the raw venues", loads.merge_venues),
        (
            "daily",
            "load an inspection export, build, check quality",
            refresh.daily_refresh,
        ),
        (
            "weekly",
            "merge a venue export, build, check quality",
            refresh.weekly_refresh,
        ),
    ]:
        add_command(
            name,
            description,
            lambda warehouse, options, job=job: job(warehouse, options.date),
            export_date_arg,
        )
    for name, description, job in [
        (
            "first-build",
            "set up a warehouse from its newest exports",
            refresh.first_build,
        ),
        (
            "catch-up-venues",
            "merge all venue exports after the last merged one",
            loads.catch_up_venues,
        ),
        ("quality", "run the quality rules and store the report", build.check_quality),
        (
            "update-matches",
            "match again around changed rows and publish the changes",
            build.update_matches,
        ),
        (
            "latest-ratings",
            "build the mart with only the newest ratings",
            build.build_latest_ratings,
        ),
        (
            "ingest-replies",
            "append all usable landed calls to the logs",
            _ingest_landed,
        ),
        (
            "store-documents",
            "write each venue's newest answers as JSON files",
            logs.store_documents,
        ),
        (
            "archive-inspections",
            "take new inspection exports into the archive",
            history.archive_inspections,
        ),
        (
            "venue-history",
            "rebuild the version history of the venues",
            history.store_venue_history,
        ),
        ("compact", "merge the small folders that appends have left", _compact_tables),
        (
            "publish",
            "point the catalog at the current tables, as every build does",
            catalog.update_catalog,
        ),
        (
            "superseded",
            "list the data folders that no current table uses",
            _list_superseded,
        ),
    ]:
        add_command(name, description, lambda warehouse, _, job=job: job(warehouse))
    add_command(
        "build",
        "build staging and mart, then check quality",
        lambda warehouse, options: build.build_models(
            warehouse, options.force, options.gate
        ),
        {
            "--force": {
                "action": "store_true",
                "help": "also build tables whose inputs are unchanged",
            }
        },
        {
            "--gate": {
                "action": "store_true",
                "help": "keep the old mart if a quality rule fails",
            }
        },
    )
    for name, job, endpoint in [
        ("google", enrichment.enrich_with_google, GOOGLE_SEARCH),
        ("tripadvisor", enrichment.enrich_with_tripadvisor, TRIPADVISOR_SEARCH),
    ]:
        add_command(
            f"enrich-{name}",
            f"take in {name.title()} answers for the next candidates and rebuild",
            lambda warehouse, options, job=job: job(
                warehouse, options.run_date, options.quota, _create_client(options)
            ),
            run_date_arg,
            build_service_args(endpoint.monthly_quota),
        )
    add_command(
        "cycle",
        "both loads, the build and both enrichment jobs",
        lambda warehouse, options: refresh.run_full_cycle(warehouse, options.run_date),
        run_date_arg,
    )
    add_command(
        "stream",
        _format_choices_help("run a stream", STREAMS),
        _run_stream,
        {"name": {"choices": list(STREAMS)}, "--files-per-batch": {"type": int}},
        {
            "--interval": {
                "help": "keep running with this pause, such as '1 minute' (default: catch up and stop)"
            }
        },
    )
    add_command(
        "train",
        _format_choices_help("learn and store a model", training.MODELS),
        lambda warehouse, options: training.train_model(
            warehouse, options.model, options.test_from
        ),
        {"model": {"choices": list(training.MODELS)}},
        {
            "--test-from": {
                "type": date.fromisoformat,
                "default": today - timedelta(days=180),
            }
        },
    )
    add_command(
        "score",
        "apply a stored model",
        lambda warehouse, options: training.score_with_model(
            warehouse, options.model, options.run_date
        ),
        {"model": {"choices": list(training.MODELS)}},
        run_date_arg,
    )
    add_command(
        "query",
        _format_choices_help(
            "run a ready-made query on a warehouse or on a plain folder of tables",
            all_queries(),
        ),
        _run_query,
        {"name": {"choices": sorted(all_queries()), "metavar": "name"}},
        run_date_arg,
        output_arg,
    )
    add_command(
        "backfill",
        "store the mart as it stood on each export date",
        lambda warehouse, options: backfill.backfill_mart(
            warehouse, options.first, options.last, options.again
        ),
        {"first": {"type": date.fromisoformat}, "last": {"type": date.fromisoformat}},
        {
            "--again": {
                "action": "store_true",
                "help": "also replace the dates that are stored already",
            }
        },
    )
    add_command(
        "recover",
        "restore to a log the answers in a folder of <venue id>.json files that it lacks",
        _recover,
        {"endpoint": {"choices": ENDPOINT_NAMES}, "folder": {}},
        output_arg,
    )
    add_command(
        "sql",
        "run SQL on the views <layer>_<table>",
        _run_sql,
        {"statement": {}},
        output_arg,
    )
    return parser


def _format_choices_help(description: str, choices: Mapping[str, object]) -> str:
    help_lines = [
        f"  {name}: {inspect.getdoc(choice).splitlines()[0]}"
        for name, choice in choices.items()
    ]
    return "\n".join([description, "", *help_lines])


def _land_export(warehouse: Warehouse, options: Namespace) -> None:
    warehouse.exports[options.dataset].land(
        options.date, warehouse.spark.read.parquet(options.path)
    )


def _ingest_landed(warehouse: Warehouse) -> None:
    logs.ingest_replies(warehouse, warehouse.landed_replies())


def _recover(warehouse: Warehouse, options: Namespace) -> None:
    endpoint = ENDPOINTS[ENDPOINT_NAMES.index(options.endpoint)]
    _write_or_show(
        recovery.recover_documents(
            warehouse, {endpoint: Folder(warehouse.spark, options.folder)}
        ),
        options,
    )


def _compact_tables(warehouse: Warehouse) -> None:
    for table in warehouse.tables().values():
        table.compact(min_folders=2)


def _list_superseded(warehouse: Warehouse) -> None:
    for table in warehouse.tables().values():
        for path in table.superseded_paths():
            print(path)


def _create_client(options: Namespace) -> ServiceClient | None:
    if not options.key_variable:
        return None
    return ServiceClient(os.environ[options.key_variable], options.calls_per_second)


def _run_stream(warehouse: Warehouse, options: Namespace) -> None:
    STREAMS[options.name](
        warehouse, TriggerConfig(options.interval, options.files_per_batch)
    ).awaitTermination()


def _run_query(warehouse: Warehouse, options: Namespace) -> None:
    query = all_queries()[options.name]
    available_kwargs = {
        "run_date": options.run_date,
        "catalog_prefix": f"{options.prefix}trial_",
    }
    query_kwargs = {
        name: value
        for name, value in available_kwargs.items()
        if name in inspect.signature(query).parameters
    }
    _write_or_show(query(warehouse.spark, options.root, **query_kwargs), options)


def _run_sql(warehouse: Warehouse, options: Namespace) -> None:
    register_warehouse_views(warehouse)
    _write_or_show(warehouse.spark.sql(options.statement), options)


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=40)
