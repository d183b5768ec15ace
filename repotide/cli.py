"""The command line: ``python -m repotide <command> --help``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import SparkSession

from repotide import defaults
from repotide.catalog import QUERIES, STREAMS
from repotide.functions.time import as_utc
from repotide.jobs import download_log, incremental, ingest, publish, refresh
from repotide.operators.calendar import GRAINS, weeks
from repotide.session import build_session
from repotide.sources.store import MissingTableError, Store
from repotide.sources.table import list_superseded_folders
from repotide.streaming.feeds import read_feed

_DATE_OPTION = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_OPTIONS = {
    "store": {"required": True, "help": "folder of the activity tables"},
    "dumps": {
        "help": "folder of the Parquet dumps to start from, if not the store itself"
    },
    "landing": {"required": True, "help": "folder of the landed crawls"},
    "output": {"required": True, "help": "folder to publish to"},
    "start": {
        **_DATE_OPTION,
        "help": f"first day of the calendar (default {defaults.START})",
    },
    "as-of": {
        **_DATE_OPTION,
        "help": f"last day of the calendar (default {defaults.AS_OF})",
    },
    "since": {**_DATE_OPTION, "help": "first day of the commit history"},
    "cutoff": {**_DATE_OPTION, "help": "first day that a model does not learn from"},
    "before": {
        **_DATE_OPTION,
        "required": True,
        "help": "thin out readings older than this day",
    },
    "run-time": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "RFC 3339 time",
    },
    "grain": {"choices": list(GRAINS), "help": "length of a period"},
    "patterns": {"nargs": "+", "help": "LIKE patterns of the company's addresses"},
    "repository": {"metavar": "OWNER/NAME", "help": "work on this repository alone"},
}
_QUERY_PARAMS = (
    "start",
    "as_of",
    "since",
    "cutoff",
    "before",
    "run_time",
    "grain",
    "patterns",
)


class UsageError(ValueError):
    """An option was given to something that does not take it."""


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("repotide").setLevel(logging.INFO)
    try:
        args.run(args)
    except (MissingTableError, UsageError) as error:
        parser.exit(2, f"{parser.prog}: {error}\n")


def _list(args: argparse.Namespace) -> None:
    """List the queries."""
    for name, query in QUERIES.items():
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")


def _query(args: argparse.Namespace) -> None:
    """Run a query, and show its first rows or write all of them to a new folder."""
    query = QUERIES[args.name]
    settings = _build_query_kwargs(query, args)
    folder = args.store
    if args.repository and "repository" in inspect.signature(query).parameters:
        settings["repository"] = args.repository
    elif args.repository and query.__module__.startswith("repotide.plans"):
        folder = _open_store(args).only(args.repository)
    elif args.repository:
        raise UsageError(f"{args.name} does not take --repository")
    result = query(_get_session(), folder, **settings)
    if args.output:
        result.write.format(args.format).option("header", True).save(args.output)
    else:
        result.show(truncate=False)


def _import(args: argparse.Namespace) -> None:
    """Start a store from crawl databases in SQLite, usually one per repository."""
    ingest.import_sqlite(_open_store(args), args.databases)


def _ingest(args: argparse.Namespace) -> None:
    """Turn a folder of JSON Lines exports into typed tables and account for every line."""
    store = _open_store(args)
    ingest.ingest_activity_json(store, args.landing)
    ingest.summarize_ingestion(store).groupBy("outcome").sum("line_count").toDF(
        "outcome", "lines"
    ).show()


def _load(args: argparse.Namespace) -> None:
    """Merge landed crawls into the store and append the download readings."""
    landing = Store(_get_session(), args.landing)
    refresh.load_crawls(
        _open_store(args), landing["activity_exports"], landing["api_responses"]
    )


def _report(args: argparse.Namespace) -> None:
    """Publish the JSON reports and the chart feed from the store as it is."""
    store, output = _open_store(args), args.output
    if args.repository:
        store = store.only(args.repository)
        output = publish.repository_output_path(output, args.repository)
        if not store.repo_ids:
            raise UsageError(f"no repository is named {args.repository}")
    reports = publish.write_report_json(
        store, output, _get_start_date(args), args.run_time
    )
    publish.write_chart_feed(store.spark, output)
    print(*reports.current_folders())


def _refresh(args: argparse.Namespace) -> None:
    """Load and then publish; run it again with the same options to resume after a stop."""
    landing = Store(_get_session(), args.landing)
    run = partial(refresh.refresh_repository, args.repository)
    run = run if args.repository else refresh.full_refresh
    print(
        *run(
            landing,
            _open_store(args),
            args.output,
            _get_start_date(args),
            args.run_time,
        ).current_folders()
    )


def _revise(args: argparse.Namespace) -> None:
    """Load landed crawls and merge only their effects into the stored weekly metrics."""
    landing = Store(_get_session(), args.landing)
    store = _open_store(args)
    incremental.refresh_weekly_metrics(
        store,
        landing["activity_exports"],
        landing["api_responses"],
        weeks(_get_start_date(args), as_utc(args.run_time).date()),
        refresh.compute_run_tag(landing, _get_start_date(args), args.run_time),
    )
    print(f"{incremental.metric_revisions_table(store).read().count()} figures revised")


def _compact(args: argparse.Namespace) -> None:
    """Thin out the old end of the download log."""
    download_log.compact_log(_open_store(args), args.before)


def _stream(args: argparse.Namespace) -> None:
    """Keep a table current from Parquet files that land in one subfolder per feed."""
    job, feed_names = STREAMS[args.name]
    settings = _build_query_kwargs(job, args)
    store = _open_store(args)
    feeds = [
        read_feed(store.spark, name, f"{args.landing}/{name}") for name in feed_names
    ]
    live = job(*feeds, store, **settings)
    if args.every:
        live.writer.trigger(processingTime=args.every)
        live.start().awaitTermination()
    else:
        live.catch_up().show(truncate=False)


def _superseded(args: argparse.Namespace) -> None:
    """List the subfolders of tables that readers no longer need; nothing is deleted."""
    for table in args.tables:
        for folder in list_superseded_folders(_get_session(), table):
            print(folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="repotide", description="Repository activity metrics."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, options: str = "", optional: str = ""
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for name in options.split():
            added.add_argument(f"--{name}", **_OPTIONS[name])
        for name in optional.split():
            added.add_argument(f"--{name}", **{**_OPTIONS[name], "required": False})
        return added

    command(_list)
    query = command(
        _query,
        "store start as-of since cutoff grain patterns repository",
        optional="before run-time output",
    )
    query.add_argument(
        "name", choices=list(QUERIES), metavar="name", help="see the list command"
    )
    query.add_argument(
        "--format", choices=["parquet", "json", "csv"], default="parquet"
    )
    command(_import, "store").add_argument("databases", nargs="+", help="SQLite files")
    command(_ingest, "landing store")
    command(_load, "landing store dumps")
    command(_report, "store dumps output start run-time repository")
    command(_refresh, "landing store dumps output start run-time repository")
    command(_revise, "landing store dumps start run-time")
    command(_compact, "store dumps before")
    stream = command(_stream, "landing store dumps start as-of")
    stream.add_argument("name", choices=list(STREAMS))
    stream.add_argument(
        "--every", help='keep running at this interval, such as "5 minutes"'
    )
    command(_superseded).add_argument("tables", nargs="+", help="folders of tables")
    return parser


def _build_query_kwargs(function: Callable, args: argparse.Namespace) -> dict:
    """The given options as keyword arguments; dates and grain may make up a calendar."""
    given = {
        name: value for name in _QUERY_PARAMS if (value := getattr(args, name, None))
    }
    parameters = inspect.signature(function).parameters
    if "calendar" in parameters:
        usual = parameters["calendar"].default
        given["calendar"] = replace(
            usual,
            grain=GRAINS[given.pop("grain", usual.grain.name)],
            start=given.pop("start", usual.start),
            end=given.pop("as_of", usual.end),
        )
    unused = [f"--{name.replace('_', '-')}" for name in given if name not in parameters]
    if unused:
        raise UsageError(f"{args.name} does not take {', '.join(unused)}")
    return given


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _open_store(args: argparse.Namespace) -> Store:
    return Store(_get_session(), args.store, getattr(args, "dumps", None))


def _get_start_date(args: argparse.Namespace) -> date:
    return args.start or defaults.START
