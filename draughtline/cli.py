"""Command-line interface to store port calls, publish, refresh or backfill results, and run named queries or SQL."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from importlib import import_module

from pyspark.sql import DataFrame

from draughtline.plans.changes import (
    refresh_ship_voyages,
    read_ship_voyages,
    store_ship_voyages,
)
from draughtline.plans.publish import COVERAGE_LOG, publish_voyages, published
from draughtline.session import configured, start_session
from draughtline.settings import COMMODITY_SETTING, GRAIN, RUN_TIME_SETTING, Settings
from draughtline.sources.names import Namespace, NamespaceTaken
from draughtline.sources.schemas import InvalidInput
from draughtline.sources.tables import Tables
from draughtline.trade.backfill import backfill_exports, export_revisions
from draughtline.trade.publish import publish_statistics, published_statistics
from draughtline.voyages.history import store_calls, stored_calls, update_calls

_QUERY_PACKAGES = (
    "plans",
    "voyages",
    "diagnostics",
    "quality",
    "trade",
    "traffic",
    "streaming",
    "learning",
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [
        import_module(f"draughtline.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("draughtline").setLevel(logging.INFO)
    try:
        options.command(options)
    except InvalidInput as exc:
        raise SystemExit(f"input refused: {exc}") from exc
    except NamespaceTaken as exc:
        raise SystemExit(f"namespace refused: {exc}") from exc


def _build(options: argparse.Namespace) -> None:
    tables = Tables(start_session(), options.tables)
    settings = _build_settings(options)
    history = stored_calls(tables.spark, options.calls) if options.calls else None
    publish_kwargs = {
        "namespace": options.namespace,
        "history": history,
        "keep_workings": options.keep_workings,
    }
    version = publish_voyages(tables, options.location, settings, **publish_kwargs)
    print(f"published version {version.number} at {version.location}")
    version.read(COVERAGE_LOG).orderBy("date_run", ascending=False).show(truncate=False)


def _name(options: argparse.Namespace) -> None:
    version = published(
        start_session(), options.location, options.commodity, options.version
    )
    Namespace(version.spark, options.namespace).show(version)
    print(f"{options.namespace} shows version {version.number} of {version.location}")


def _statistics(options: argparse.Namespace) -> None:
    tables = Tables(start_session(), options.tables)
    publication = published(tables.spark, options.location, options.commodity)
    version = publish_statistics(publication, tables.places, options.namespace)
    print(f"published version {version.number} at {version.location}")


def _store_calls(options: argparse.Namespace) -> None:
    history = store_calls(
        Tables(start_session(), options.tables), options.location, options.buckets
    )
    if options.namespace:
        history.show_in(options.namespace)
    print(f"stored {history.rows.count()} calls at {options.location}")


def _update_calls(options: argparse.Namespace) -> None:
    history = update_calls(Tables(start_session(), options.tables), options.location)
    if options.namespace:
        history.show_in(options.namespace)
    print(f"the calls at {options.location} are up to date, as {history.name}")


def _calls(options: argparse.Namespace) -> None:
    calls = stored_calls(start_session(), options.location).of_ship(
        options.imo, options.since, options.until
    )
    _write_or_show(calls.orderBy("date_arrive", "poi"), options.output)


def _refresh(options: argparse.Namespace) -> None:
    tables = Tables(start_session(), options.tables)
    settings = _build_settings(options)
    history = stored_calls(tables.spark, options.calls) if options.calls else None
    if options.since:
        version = refresh_ship_voyages(
            tables, options.location, options.since, settings, history
        )
    else:
        version = store_ship_voyages(tables, options.location, settings, history)
    print(f"published version {version.number} at {version.location}")
    read_ship_voyages(version).groupBy("refreshed").count().show()


def _query(options: argparse.Namespace) -> None:
    query = all_queries()[options.name]
    if options.location and "location" not in inspect.signature(query).parameters:
        raise SystemExit(
            f"{options.name} keeps no tables of its own; use --output to save its result"
        )
    spark = start_session()
    conf_overrides = {
        COMMODITY_SETTING: options.commodity,
        RUN_TIME_SETTING: options.run_time,
    }
    with configured(
        spark, {key: str(value) for key, value in conf_overrides.items() if value}
    ):
        _write_or_show(
            query(
                spark, options.tables, *([options.location] if options.location else [])
            ),
            options.output,
        )


def _backfill(options: argparse.Namespace) -> None:
    run_settings = [
        Settings(commodity, run_time)
        for commodity in options.commodities
        for run_time in options.run_times
    ]
    version = backfill_exports(
        Tables(start_session(), options.tables), options.location, run_settings
    )
    _write_or_show(export_revisions(version), options.output)


def _sql(options: argparse.Namespace) -> None:
    spark = start_session()
    for open_publication in (published, published_statistics):
        open_publication(spark, options.location, options.commodity).create_views()
    _write_or_show(spark.sql(options.statement), options.output)


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)


def _list(_: argparse.Namespace) -> None:
    for name, query in all_queries().items():
        print(f"{name:28}{inspect.getdoc(query)}")


def _build_settings(options: argparse.Namespace) -> Settings:
    return Settings(
        commodity=options.commodity,
        run_time=options.run_time,
        quantity_per_report=options.quantity_per_report,
        blank_placeholders=options.blank_placeholders,
    )


def utc_time(text: str) -> datetime:
    """Parse an ISO date or timestamp, or "now", into a naive UTC datetime. Input without an offset is assumed UTC."""
    parsed = (
        datetime.now(timezone.utc).replace(microsecond=0)
        if text == "now"
        else datetime.fromisoformat(text)
    )
    return (
        parsed.astimezone(timezone.utc).replace(tzinfo=None)
        if parsed.tzinfo
        else parsed
    )


def _build_parser() -> argparse.ArgumentParser:
    job_args = argparse.ArgumentParser(add_help=False)
    job_args.add_argument("tables", help="folder of the input tables")
    job_args.add_argument("location", help="folder where the results are published")
    job_args.add_argument(
        "--commodity", default=GRAIN, help="commodity letter (default: R, grain)"
    )
    job_args.add_argument(
        "--run-time",
        type=utc_time,
        default="now",
        help="time of the run (default: now)",
    )
    job_args.add_argument(
        "--quantity-per-report",
        action="store_true",
        help="repair each quantity from its own value",
    )
    job_args.add_argument(
        "--blank-placeholders",
        action="store_true",
        help="treat ports such as TBN as not declared",
    )
    job_args.add_argument(
        "--calls",
        help="take the calls from this folder of store-calls, not from port_calls",
    )

    storage_args = argparse.ArgumentParser(add_help=False)
    storage_args.add_argument("tables", help="folder of the input tables")
    storage_args.add_argument("location", help="folder where the calls are stored")
    storage_args.add_argument(
        "--namespace",
        help="catalogue namespace in which all sessions find them as calls",
    )

    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output",
        help="new folder for the result as Parquet (default: show its first rows)",
    )

    parser = argparse.ArgumentParser(prog="draughtline", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    build = subparsers.add_parser(
        "build",
        parents=[job_args],
        help="build the voyages and publish the five tables",
    )
    build.add_argument(
        "--namespace",
        help="catalogue namespace in which all sessions find the tables by name",
    )
    build.add_argument(
        "--keep-workings",
        action="store_true",
        help="keep the stages, for later runs and analyses",
    )
    build.set_defaults(command=_build)

    register = subparsers.add_parser(
        "name",
        help="show a published version under lasting names, or go back to an older one",
    )
    register.add_argument("location", help="folder where the results are published")
    register.add_argument("namespace", help="catalogue namespace for the five tables")
    register.add_argument(
        "--commodity", default=GRAIN, help="commodity letter (default: R, grain)"
    )
    register.add_argument(
        "--version", type=int, help="number of the version (default: the latest)"
    )
    register.set_defaults(command=_name)

    statistics = subparsers.add_parser(
        "statistics", help="publish the trade statistics of the published voyages"
    )
    statistics.add_argument("tables", help="folder of the table places")
    statistics.add_argument("location", help="folder where the voyages are published")
    statistics.add_argument(
        "--commodity", default=GRAIN, help="commodity letter (default: R, grain)"
    )
    statistics.add_argument(
        "--namespace",
        help="catalogue namespace for the statistics, other than the voyages' own",
    )
    statistics.set_defaults(command=_statistics)

    store = subparsers.add_parser(
        "store-calls",
        parents=[storage_args],
        help="store the enriched calls by ship and period",
    )
    store.add_argument(
        "--buckets",
        type=int,
        help="number of buckets (default: one for every 20 million calls)",
    )
    store.set_defaults(command=_store_calls)

    update = subparsers.add_parser(
        "update-calls",
        parents=[storage_args],
        help="write only the months that a change reaches",
    )
    update.set_defaults(command=_update_calls)

    calls = subparsers.add_parser(
        "calls", parents=[output_args], help="read the stored calls of one ship"
    )
    calls.add_argument("location", help="folder where the calls are stored")
    calls.add_argument("imo", type=int, help="the ship's number")
    calls.add_argument("--since", type=utc_time, help="first time of arrival")
    calls.add_argument("--until", type=utc_time, help="only arrivals before this time")
    calls.set_defaults(command=_calls)

    refresh = subparsers.add_parser(
        "refresh",
        parents=[job_args],
        help="keep a voyage table up to date ship by ship",
    )
    refresh.add_argument(
        "--since",
        type=utc_time,
        help="rebuild only ships with input from then on (default: all)",
    )
    refresh.set_defaults(command=_refresh)

    backfill = subparsers.add_parser(
        "backfill",
        parents=[output_args],
        help="replay past runs and keep their export figures",
    )
    backfill.add_argument("tables", help="folder of the input tables")
    backfill.add_argument(
        "location", help="folder where the figures of all runs are kept"
    )
    backfill.add_argument(
        "--commodities",
        nargs="+",
        default=[GRAIN],
        help="commodity letters (default: R, grain)",
    )
    backfill.add_argument(
        "--run-times",
        nargs="+",
        type=utc_time,
        required=True,
        help="the times to replay",
    )
    backfill.set_defaults(command=_backfill)

    sql = subparsers.add_parser(
        "sql", parents=[output_args], help="run Spark SQL over the published tables"
    )
    sql.add_argument("location", help="folder where the results are published")
    sql.add_argument(
        "statement", help="such as: SELECT note, count(*) FROM voyages GROUP BY note"
    )
    sql.add_argument(
        "--commodity", default=GRAIN, help="commodity letter (default: R, grain)"
    )
    sql.set_defaults(command=_sql)

    query = subparsers.add_parser("query", parents=[output_args], help="run one query")
    query.add_argument(
        "name",
        choices=all_queries(),
        metavar="name",
        help="one of the names that list shows",
    )
    query.add_argument("tables", help="folder of the input tables")
    query.add_argument(
        "--location",
        help="folder where the query keeps its tables, or finds the published voyages",
    )
    query.add_argument("--commodity", help="commodity letter (default: R, grain)")
    query.add_argument(
        "--run-time",
        type=utc_time,
        help="time of the run, or now (default: 2025-01-01)",
    )
    query.set_defaults(command=_query)

    subparsers.add_parser("list", help="show all queries").set_defaults(command=_list)
    return parser
