"""Command-line interface. See ``python -m sitemerge --help``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from sitemerge.audits.backlog import summarize_chart_backlog
from sitemerge.functions.collation import Collation
from sitemerge.operators.keys import DuplicateKeyError
from sitemerge.operators.layout import LayoutMismatch
from sitemerge.plans.census import growth
from sitemerge.plans.changes import publish_changes_between
from sitemerge.plans.contents import validate_contents
from sitemerge.plans.live import CentralMovedOn, run_live_merge
from sitemerge.plans.locations import DEFAULT_FALLBACK_NAME
from sitemerge.plans.merge import INDEXABLE_ENTITIES
from sitemerge.plans.monthly import MAX_CONCURRENT_SECTIONS, ConflictingMerge, run_merge
from sitemerge.plans.unification import unify_merged
from sitemerge.plans.validation import run_validation
from sitemerge.queries import (
    audits,
    entities,
    models,
    repairs,
    reports,
    runs,
    sections,
    streams,
)
from sitemerge.runtime.session import build_session
from sitemerge.schema import CENTRAL, FACILITY, TABLES, Layout
from sitemerge.sources.dumps import load_dumps
from sitemerge.sources.extracts import Extract
from sitemerge.sources.jdbc import JdbcDatabase
from sitemerge.sources.live import LiveDatabases
from sitemerge.sources.published import PublishedCentral
from sitemerge.sources.store import NotPublished, Store

MAX_ROWS_SHOWN = 100

DUMPED_TABLES = {**TABLES, FACILITY.name: FACILITY}

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (runs, sections, entities, repairs, reports, audits, streams, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command is None:
        for name, job in JOBS.items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options.command(build_session(options.master), options).show(
            MAX_ROWS_SHOWN, truncate=60
        )
    except (
        CentralMovedOn,
        ConflictingMerge,
        DuplicateKeyError,
        LayoutMismatch,
        NotPublished,
    ) as error:
        parser.exit(1, f"sitemerge: {error}\n")


def _merge(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Merge the sites of an extract into central, or resume an interrupted merge."""
    result = run_merge(
        spark,
        options.input,
        options.output,
        sites=options.sites,
        skip_sites=options.skip_sites,
        created_before=options.created_before,
        fallback_location=options.fallback_location,
        extra_columns=options.extra_columns,
        collation=Collation[options.collation.upper()],
        unique_keys=options.unique_keys,
        map_skipped=options.map_skipped,
        strict=options.strict,
        reimport_persons=options.reimport_persons,
        also_indexed=options.also_indexed,
        run_id=options.run_id,
        sections_at_once=options.sections_at_once,
    )
    if options.unify:
        unify_merged(result)
    return growth(result.sites, result.before, result.after).orderBy("entity")


def _json_file(path: str) -> dict:
    return json.loads(Path(path).read_text())


def _load_connections(
    spark: SparkSession, path: str
) -> tuple[dict[str, JdbcDatabase], JdbcDatabase]:
    """Load the site databases, keyed by name, and the central database from a JSON config file."""

    def connect(
        url: str, properties: dict[str, str] | None = None, **kwargs
    ) -> JdbcDatabase:
        expanded_properties = {
            name: os.path.expandvars(value)
            for name, value in (properties or {}).items()
        }
        return JdbcDatabase(spark, url, expanded_properties, **kwargs)

    connections = _json_file(path)
    return {
        name: connect(**config) for name, config in connections["sites"].items()
    }, connect(**connections["central"])


def _merge_live(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Merge live site databases into the live central database."""
    sites, central = _load_connections(spark, options.connections)
    result = run_live_merge(
        sites,
        central,
        options.work,
        options.run_id,
        options.fallback_location,
        options.extra_columns,
        collation=Collation[options.collation.upper()],
        reserve_ids=options.reserve_ids,
    )
    return growth(result.sites, result.before, result.after).orderBy("entity")


def _validate_live(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compare live site databases with the live central database."""
    sites, central = _load_connections(spark, options.connections)
    layout = Layout(options.extra_columns or {})
    databases = LiveDatabases(sites, layout), LiveDatabases({CENTRAL: central}, layout)
    return run_validation(*databases, Store(spark, options.output)).summary.orderBy(
        "table_name", "site"
    )


def _validate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compare the sites of an extract with central and write the validation report and its summary."""
    extract = Extract(spark, options.input, options.extra_columns)
    central = (
        PublishedCentral(Store(spark, options.central).latest())
        if options.central
        else extract.central()
    )
    summary_df = run_validation(
        extract.sites(options.sites), central, Store(spark, options.output)
    ).summary
    return summary_df.orderBy("table_name", "site")


def _validate_contents(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Publish and count the clinical records that differ between the sites and a version of central."""
    sites = Extract(spark, options.input, options.extra_columns).sites()
    store = Store(spark, options.central)
    central = PublishedCentral(
        store.version(options.version) if options.version else store.latest()
    )
    diff_df = validate_contents(sites, central, Store(spark, options.output))
    return diff_df.groupBy("entity", "status").count().orderBy("entity", "status")


def _backlog(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Validate the schema of every file in an extract and count the chart rows not yet in central."""
    extract = Extract(spark, options.input, options.extra_columns)
    extract.check()
    return summarize_chart_backlog(
        extract.sites(), Store(spark, options.central).latest()
    ).orderBy("entity", "site")


def _load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load the text dumps of one table, quarantining bad records."""
    table = Layout(options.extra_columns or {}).widen(DUMPED_TABLES[options.table])
    return (
        load_dumps(options.dumps, table, Store(spark, options.output))
        .counts()
        .orderBy("site")
    )


def _changes(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Publish and count the rows that changed between two versions of central."""
    store = Store(spark, options.central)
    end_version = store.version(options.until) if options.until else store.latest()
    changes_df = publish_changes_between(
        store.version(options.since), end_version, Store(spark, options.output)
    )
    return (
        changes_df.groupBy("entity", "change_type")
        .count()
        .orderBy("entity", "change_type")
    )


def _show(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show a published table, id map or report."""
    store = Store(spark, options.output)
    return (store.version(options.version) if options.version else store.latest()).read(
        options.dataset
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a built-in job on an extract."""
    result_df = JOBS[options.job](
        spark, options.input, **dict(setting.split("=", 1) for setting in options.set)
    )
    if options.save:
        result_df.write.parquet(options.save)
        return spark.read.schema(result_df.schema).parquet(options.save)
    return result_df


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="sitemerge", description="Consolidate clinic databases on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, **positional_args: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(command=handler)
        for arg_name, help_text in positional_args.items():
            command_parser.add_argument(arg_name, help=help_text)
        return command_parser

    extract_help = "the extract folder"
    output_help = "the folder of published versions"
    connections_help = "a JSON file of databases"
    merge_parser = add_command("merge", _merge, input=extract_help, output=output_help)
    merge_parser.add_argument(
        "--skip-sites", nargs="+", default=(), help="sites to leave out"
    )
    merge_parser.add_argument(
        "--created-before",
        type=datetime.fromisoformat,
        help="leave later site rows to the next merge",
    )
    merge_parser.add_argument(
        "--unique-keys",
        type=_json_file,
        metavar="FILE",
        help='JSON such as {"users": {"login": ["username"]}}',
    )
    entity_kwargs = {
        "nargs": "+",
        "default": (),
        "choices": INDEXABLE_ENTITIES,
        "metavar": "ENTITY",
    }
    merge_parser.add_argument(
        "--map-skipped",
        **entity_kwargs,
        help="hang a skipped row's children under its key's holder",
    )
    merge_parser.add_argument(
        "--also-indexed", **entity_kwargs, help="keep a uuid index"
    )
    merge_parser.add_argument(
        "--unify",
        action="store_true",
        help="then fold the persons of each individual into one",
    )
    merge_parser.add_argument(
        "--strict",
        action="store_true",
        help="refuse duplicate keys and blank columns that rows need",
    )
    merge_parser.add_argument(
        "--reimport-persons",
        action="store_true",
        help="add persons again that were merged before",
    )
    merge_parser.add_argument(
        "--run-id",
        help="a name such as the month; makes retries of a finished merge do nothing",
    )
    merge_parser.add_argument(
        "--sections-at-once",
        type=int,
        default=MAX_CONCURRENT_SECTIONS,
        help="fewer lose less work in a stop",
    )

    merge_live_parser = add_command(
        "merge-live", _merge_live, connections=connections_help, work="a shared folder"
    )
    merge_live_parser.add_argument(
        "--run-id",
        required=True,
        help="a name such as the month; the same name resumes",
    )
    merge_live_parser.add_argument(
        "--reserve-ids",
        action="store_true",
        help="share central's id counters with its users",
    )
    for subparser in (merge_parser, merge_live_parser):
        subparser.add_argument(
            "--collation",
            choices=[collation.name.lower() for collation in Collation],
            default="exact",
            help="loose ignores case and trailing spaces",
        )
        subparser.add_argument(
            "--fallback-location",
            default=DEFAULT_FALLBACK_NAME,
            help="for rows without a location",
        )

    validate_parser = add_command(
        "validate", _validate, input=extract_help, output=output_help
    )
    validate_parser.add_argument(
        "--central",
        help="the output folder of a merge; by default the extract's own central",
    )
    for site_filter_parser in (merge_parser, validate_parser):
        site_filter_parser.add_argument(
            "--sites", nargs="+", help="by default all sites"
        )

    central_help = "the output folder of a merge"
    contents_parser = add_command(
        "validate-contents",
        _validate_contents,
        input=extract_help,
        central=central_help,
        output=output_help,
    )
    backlog_parser = add_command(
        "backlog", _backlog, input=extract_help, central=central_help
    )
    validate_live_parser = add_command(
        "validate-live",
        _validate_live,
        connections=connections_help,
        output=output_help,
    )

    load_parser = add_command(
        "load",
        _load,
        dumps="the folder with one site=<name> folder per site",
        output=output_help,
    )
    load_parser.add_argument("--table", required=True, choices=DUMPED_TABLES)
    for reader_parser in (
        merge_parser,
        merge_live_parser,
        validate_parser,
        contents_parser,
        backlog_parser,
        validate_live_parser,
        load_parser,
    ):
        reader_parser.add_argument(
            "--extra-columns",
            type=_json_file,
            metavar="FILE",
            help='JSON such as {"users": {"password": "string"}}',
        )

    changes_parser = add_command(
        "changes", _changes, central=central_help, output=output_help
    )
    changes_parser.add_argument(
        "--since", type=int, required=True, help="the older version"
    )
    changes_parser.add_argument("--until", type=int, help="by default the newest")

    show_parser = add_command(
        "show",
        _show,
        output=output_help,
        dataset="such as tables/visit or reports/visits",
    )
    for versioned_parser in (show_parser, contents_parser):
        versioned_parser.add_argument(
            "--version", type=int, help="by default the newest"
        )

    run_parser = add_command("run", _run)
    run_parser.add_argument(
        "job", choices=JOBS, metavar="job", help="see the jobs command"
    )
    run_parser.add_argument("input", help=extract_help)
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=TEXT",
        help="a parameter of the job",
    )
    run_parser.add_argument(
        "--save", metavar="FOLDER", help="write the whole result there as Parquet"
    )

    subparsers.add_parser("jobs", help="List the ready-made jobs.").set_defaults(
        command=None
    )
    return parser
