"""Command-line interface with one subcommand per job, plus ``query`` for read-only queries."""

import argparse
import datetime
import logging
import signal
from argparse import Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flatlake.catalogue import get_all_queries, describe_queries
from flatlake.plans.cleaning.basic import run_basic_cleaning
from flatlake.plans.cleaning.full import (
    ANALYSIS_CSV,
    CLEAN_TABLE,
    DATABASE_CSV,
    get_latest_extract_path,
    run_full_cleaning,
)
from flatlake.plans.cleaning.rules import DEFAULT_RULES, CleaningRules
from flatlake.plans.cleaning.tags import write_wide_tag_table
from flatlake.plans.collection.jobs import (
    collect_site_a,
    collect_site_b,
    read_fetched_pages,
)
from flatlake.plans.collection.links import DEFAULT_LIMITS, CrawlLimits
from flatlake.plans.intake.checklist import check_folder
from flatlake.plans.intake.deliveries import (
    PARSERS,
    import_listing_folder,
    parse_extract_files,
)
from flatlake.plans.market.report import write_market_report
from flatlake.plans.profiling.dictionary import check_against_dictionary
from flatlake.plans.refresh import run_refresh
from flatlake.plans.warehouse import loading
from flatlake.plans.warehouse.checks import ConstraintViolation, enforce_constraints
from flatlake.plans.warehouse.dimensions import extend_dimension
from flatlake.plans.warehouse.tables import LOCATION_DIM, Warehouse
from flatlake.schema import DATABASE_EXTRACT, MissingColumnsError
from flatlake.session import tune_shuffle_partitions, start_session
from flatlake.sources import filesystem
from flatlake.sources.csv_files import read_csv_folder
from flatlake.sources.extracts import export_listings, read_extract_in_order
from flatlake.sources.parts import Parts
from flatlake.sources.scratch import materialize
from flatlake.sources.store import ListingStore
from flatlake.sources.tables import Target, read_table, read_vocabulary
from flatlake.streaming import jobs as streams
from flatlake.streaming.runner import DEFAULT_INTERVAL, DEFAULT_RETRY_SECONDS, Feed

Command = Callable[[SparkSession, Namespace], None]

# The argparse keyword arguments for every CLI argument, shared across subcommands.
_ARGUMENTS = {
    "data_dir": {"help": "folder with the input tables, each as <name>.parquet"},
    "store": {"help": "folder of the raw store"},
    "output": {
        "help": "folder to write in; only the tables that this command owns there are replaced"
    },
    "table": {"help": "Parquet table of raw listings with a unique seq"},
    "folder": {"help": "folder of CSV files"},
    "extract": {
        "help": "an extract, or the output folder of clean for its newest; Parquet unless --csv is given"
    },
    "warehouse": {"help": "folder of the star schema"},
    "inbox": {"help": "folder in which Parquet files arrive"},
    "checkpoint": {"help": "folder in which the stream records its progress"},
    "name": {
        "choices": list(get_all_queries()),
        "metavar": "name",
        "help": "one of the queries below",
    },
    "--store": {
        "help": "read this raw store in place of the data folder's raw_listings"
    },
    "--output": {
        "help": "write the whole result to this new Parquet table in place of showing its first rows"
    },
    "--rows": {"type": int, "default": 20, "help": "how many rows to show"},
    "--batch": {
        "required": True,
        "help": "name of this delivery; a name is stored only once",
    },
    "--mode": {
        "choices": ["replace", "append", "merge"],
        "default": "append",
        "help": "how to store the rows",
    },
    "--rejects": {
        "required": True,
        "help": "folder for the records that have too many fields",
    },
    "--kind": {
        "choices": list(PARSERS),
        "default": "raw",
        "help": "what the files hold",
    },
    "--csv": {"action": "store_true", "help": "the extract is a folder of CSV files"},
    "--pages": {
        "type": int,
        "default": DEFAULT_LIMITS.site_a_pages,
        "help": "search pages per crawl",
    },
    "--max-listings": {"type": int, "help": "store no more new listings than this"},
    "--max-candidates": {
        "type": int,
        "default": DEFAULT_LIMITS.site_b_links,
        "help": "links per crawl",
    },
    "--url": {"help": "take this one fetched page in place of the crawls' candidates"},
    "--all-property-types": {
        "action": "store_true",
        "help": "keep houses and land as well as flats",
    },
    "--fresh": {
        "action": "store_true",
        "help": "skip no listing and replace the store's content",
    },
    "--uzs-per-usd": {
        "type": float,
        "default": DEFAULT_RULES.uzs_per_usd,
        "help": "exchange rate",
    },
    "--current-year": {
        "type": int,
        "default": DEFAULT_RULES.current_year,
        "help": "year that ages count to",
    },
    "--run-name": {
        "help": "name under which a stopped refresh resumes; today's UTC date by default"
    },
    "--path": {"help": "path of the target table, for file formats"},
    "--format": {"default": "parquet", "help": "Spark data source of the target table"},
    "--option": {
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
        "help": "data source option",
    },
    "--max-files": {"type": int, "help": "files per batch"},
    "--state-partitions": {
        "type": int,
        "default": streams.DEFAULT_STATE_PARTITIONS,
        "help": "fixed at the first start",
    },
    "--retry-seconds": {
        "type": float,
        "default": DEFAULT_RETRY_SECONDS,
        "help": "wait after a failed scheduled batch",
    },
    "--every": {
        "nargs": "?",
        "const": DEFAULT_INTERVAL,
        "metavar": "INTERVAL",
        "help": f"keep running and look for files at this interval ({DEFAULT_INTERVAL} if none is given)",
    },
}
_INPUT_ARGUMENTS = ("store", "table", "folder", "extract", "warehouse", "inbox")
_RULE_ARGUMENTS = ("--uzs-per-usd", "--current-year")
_FEED_ARGUMENTS = ("inbox", "checkpoint", "--every", "--max-files", "--retry-seconds")

_COMMANDS: dict[Command, Sequence[str]] = {}


def _register_command(*arguments: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS[command] = arguments
        return command

    return register


@_register_command("name", "data_dir", "--rows", "--output")
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query against a data directory."""
    _show_or_write(get_all_queries()[args.name](spark, args.data_dir), args)


@_register_command("data_dir", "store", "--pages", "--max-listings")
def collect_a(spark: SparkSession, args: Namespace) -> None:
    """Append site A's new listings from fetched pages to the raw store."""
    collect_site_a(
        read_fetched_pages(spark, args.data_dir),
        read_vocabulary(spark, args.data_dir),
        ListingStore(spark, args.store),
        CrawlLimits(site_a_pages=args.pages),
        args.max_listings,
    )


@_register_command(
    "data_dir", "store", "--max-candidates", "--url", "--all-property-types", "--fresh"
)
def collect_b(spark: SparkSession, args: Namespace) -> None:
    """Merge site B's new apartments from fetched pages into that site's store."""
    collect_site_b(
        read_fetched_pages(spark, args.data_dir),
        read_vocabulary(spark, args.data_dir),
        ListingStore(spark, args.store),
        CrawlLimits(site_b_links=args.max_candidates),
        url=args.url,
        apartments_only=not args.all_property_types,
        fresh=args.fresh,
    )


@_register_command("table", "store", "--batch", "--mode")
def import_table(spark: SparkSession, args: Namespace) -> None:
    """Import a Parquet table of listings into the raw store."""
    store = ListingStore(spark, args.store)
    writers = {"replace": store.replace, "append": store.append, "merge": store.merge}
    if not store.has_batch(args.batch):
        writers[args.mode](spark.read.parquet(args.table), args.batch)


@_register_command("folder", "--kind", "--rows", "--output")
def check_csv(spark: SparkSession, args: Namespace) -> None:
    """Run the intake validation checks on every file in a delivery directory."""
    _show_or_write(
        check_folder(spark, _require_existing_path(spark, args.folder), args.kind), args
    )


@_register_command("folder", "store", "--batch", "--rejects")
def import_csv(spark: SparkSession, args: Namespace) -> None:
    """Append a directory of listing CSV files to the raw store."""
    import_listing_folder(
        args.folder, ListingStore(spark, args.store), args.rejects, args.batch
    )


@_register_command("store", "output")
def export_csv(spark: SparkSession, args: Namespace) -> None:
    """Export the raw store as spreadsheet-compatible CSV files, in stored order, and print the output path."""
    print(export_listings(_read_raw_listings(spark, args), args.output))


@_register_command("data_dir", "output", "--store", *_RULE_ARGUMENTS)
def check_dictionary(spark: SparkSession, args: Namespace) -> None:
    """Write the raw values that violate the data dictionary and show violation counts per column."""
    raw_df = _read_raw_listings(spark, args)
    check_against_dictionary(raw_df, args.output, _build_cleaning_rules(args)).show(
        len(raw_df.columns)
    )


@_register_command("data_dir", "output", "--store", *_RULE_ARGUMENTS)
def clean_basic(spark: SparkSession, args: Namespace) -> None:
    """Run the basic cleaning job, publish its listings and report, and print the listings path."""
    result = run_basic_cleaning(
        _read_raw_listings(spark, args),
        read_vocabulary(spark, args.data_dir),
        args.output,
        _build_cleaning_rules(args),
    )
    versions = Parts(spark, f"{args.output}/listings")
    versions.write(result.listings)
    print(versions.newest())


@_register_command("data_dir", "output", "--store", *_RULE_ARGUMENTS)
def clean(spark: SparkSession, args: Namespace) -> None:
    """Run the full cleaning job, publish the extracts and print the output path."""
    result = run_full_cleaning(
        _read_raw_listings(spark, args),
        read_vocabulary(spark, args.data_dir),
        args.output,
        _build_cleaning_rules(args),
    )
    print(result.folder)


@_register_command("data_dir", "output", "--store", "--rows")
def tag_table(spark: SparkSession, args: Namespace) -> None:
    """Write a wide table with a 0/1 indicator column per tag and show its columns."""
    write_wide_tag_table(_read_raw_listings(spark, args), args.output).orderBy(
        "prefix", "position"
    ).show(args.rows)


@_register_command("extract", "output", "--csv")
def report(spark: SparkSession, args: Namespace) -> None:
    """Write the market report from an analysis extract."""
    if args.csv:
        files = read_csv_folder(spark, _resolve_extract_path(spark, args, ANALYSIS_CSV))
        extract_df = materialize(parse_extract_files(files).records, "extract")
    else:
        extract_df = spark.read.parquet(_resolve_extract_path(spark, args, CLEAN_TABLE))
    write_market_report(extract_df, args.output)


@_register_command("extract", "warehouse", "--csv")
def build_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the star schema from a database extract, overwriting existing data."""
    loading.build_warehouse(_read_database_extract(spark, args), args.warehouse)


@_register_command("extract", "warehouse", "--csv")
def merge_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Merge new listings from a database extract into the star schema."""
    loading.merge_into_warehouse(
        _read_database_extract(spark, args), Warehouse.in_folder(spark, args.warehouse)
    )


@_register_command("extract", "--csv", "--path", "--format", "--option")
def load_locations(spark: SparkSession, args: Namespace) -> None:
    """Append an extract's new regions and districts to a location dimension in any Spark data source."""
    target = Target(
        args.path, args.format, dict(option.split("=", 1) for option in args.option)
    )
    extend_dimension(_read_database_extract(spark, args), LOCATION_DIM, target)


@_register_command("warehouse")
def check_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Fail if the star schema violates a constraint."""
    enforce_constraints(
        Warehouse.in_folder(spark, _require_existing_path(spark, args.warehouse))
    )


@_register_command(
    "data_dir", "store", "output", "--run-name", "--rows", *_RULE_ARGUMENTS
)
def refresh(spark: SparkSession, args: Namespace) -> None:
    """Ingest listings from both sites, clean the raw data and rebuild the star schema. Intended to run daily."""
    totals_df = run_refresh(
        read_fetched_pages(spark, args.data_dir),
        read_vocabulary(spark, args.data_dir),
        ListingStore(spark, args.store),
        args.output,
        args.run_name or datetime.datetime.now(datetime.UTC).date().isoformat(),
        _build_cleaning_rules(args),
    )
    totals_df.orderBy("listings", ascending=False).show(args.rows)


@_register_command(*_FEED_ARGUMENTS, "store")
def stream_listings(spark: SparkSession, args: Namespace) -> None:
    """Stream incoming listings into the raw store, skipping duplicates."""
    streams.ingest_listing_stream(_build_feed(args), ListingStore(spark, args.store))


@_register_command(*_FEED_ARGUMENTS, "data_dir", "store")
def stream_pages(spark: SparkSession, args: Namespace) -> None:
    """Parse incoming site A pages and store their listings, skipping duplicates."""
    vocabulary = read_vocabulary(spark, args.data_dir)
    streams.ingest_page_stream(
        _build_feed(args), vocabulary, ListingStore(spark, args.store)
    )


@_register_command(*_FEED_ARGUMENTS, "data_dir", "store", "output")
def stream_crawls(spark: SparkSession, args: Namespace) -> None:
    """Ingest site A listings from incoming search page crawls and record what each crawl added."""
    streams.ingest_crawl_stream(
        _build_feed(args),
        partial(read_table, spark, args.data_dir, "detail_pages"),
        read_vocabulary(spark, args.data_dir),
        ListingStore(spark, args.store),
        streams.open_crawls_table(spark, f"{args.output}/crawls"),
    )


@_register_command(*_FEED_ARGUMENTS, "data_dir", "output", *_RULE_ARGUMENTS)
def stream_clean(spark: SparkSession, args: Namespace) -> None:
    """Incrementally build a cleaned table from incoming listings."""
    tables = (
        streams.open_listings_table(spark, f"{args.output}/{name}")
        for name in ("listings", "refused_ids")
    )
    vocabulary = read_vocabulary(spark, args.data_dir)
    streams.clean_listing_stream(
        spark, _build_feed(args), vocabulary, *tables, _build_cleaning_rules(args)
    )


@_register_command(*_FEED_ARGUMENTS, "data_dir", "output", *_RULE_ARGUMENTS)
def stream_market(spark: SparkSession, args: Namespace) -> None:
    """Update daily market metrics per region from incoming listings."""
    vocabulary = read_vocabulary(spark, args.data_dir)
    metrics_sink = Parts(spark, f"{args.output}/region_market")
    streams.publish_region_market_metrics(
        spark,
        _build_feed(args),
        vocabulary,
        metrics_sink,
        _build_cleaning_rules(args),
        args.state_partitions,
    )


def _show_or_write(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows)


def _build_cleaning_rules(args: Namespace) -> CleaningRules:
    return CleaningRules(uzs_per_usd=args.uzs_per_usd, current_year=args.current_year)


def _require_existing_path(spark: SparkSession, path: str) -> str:
    """Return an input path, raising if it is missing so it isn't mistaken for an empty store or a valid warehouse."""
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(f"{path} does not exist")
    return path


def _read_raw_listings(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.store:
        return ListingStore(spark, _require_existing_path(spark, args.store)).read()
    return read_table(spark, args.data_dir, "raw_listings")


def _resolve_extract_path(spark: SparkSession, args: Namespace, name: str) -> str:
    return get_latest_extract_path(spark, args.extract, name) or args.extract


def _read_database_extract(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.csv:
        return read_extract_in_order(
            spark, DATABASE_EXTRACT, _resolve_extract_path(spark, args, DATABASE_CSV)
        )
    return spark.read.parquet(_resolve_extract_path(spark, args, CLEAN_TABLE))


def _build_feed(args: Namespace) -> Feed:
    """Build the file stream and register SIGINT and SIGTERM handlers that stop it after the current batch."""
    stream = Feed(
        args.inbox, args.checkpoint, args.every, args.max_files, args.retry_seconds
    )
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stream.stop.set())
    return stream


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per registered command."""
    parser = argparse.ArgumentParser(
        prog="flatlake", description="Collect, clean and analyse flat listings."
    )
    subcommands = parser.add_subparsers(required=True, metavar="command")
    for command, arguments in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = subcommands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        if command is query:
            subparser.formatter_class = argparse.RawDescriptionHelpFormatter
            subparser.epilog = describe_queries()
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. On data errors, exit with a message instead of a traceback."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("flatlake").setLevel(logging.INFO)
    input_paths = (
        path for name, path in vars(args).items() if name in _INPUT_ARGUMENTS and path
    )
    spark = tune_shuffle_partitions(start_session(), *input_paths)
    try:
        args.command(spark, args)
    except (FileNotFoundError, MissingColumnsError, ConstraintViolation) as exc:
        raise SystemExit(f"flatlake: {exc}") from exc
