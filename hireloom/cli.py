"""Command-line interface with one subcommand per schedulable job. Paths may be on any file system Spark supports."""

import argparse
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hireloom.analyses import ANALYSES, get_analysis_summary, run_analysis
from hireloom.dictionaries import STARTER_SKILLS, Dictionaries
from hireloom.operators.integrity import check_integrity
from hireloom.operators.validation import validate_feed
from hireloom.plans import csv_load, export, mart, publishing, saved_queries, upkeep
from hireloom.plans.load import load_feed
from hireloom.session import build_session
from hireloom.sources.csv_feed import read_feed_csv
from hireloom.sources.database import Database
from hireloom.sources.fixed_folders import FixedFolders
from hireloom.sources.store import Snapshot, TableStore
from hireloom.streaming.ingest import stream_csv_load
from hireloom.warehouse import Warehouse, register_external_warehouse, init_warehouse

Args = argparse.Namespace

PASSWORD_ENV_VAR = "HIRELOOM_DB_PASSWORD"

ARGUMENTS = {
    "warehouse": {"help": "location of the warehouse"},
    "csv_folder": {"help": "folder of scraped CSV files"},
    "feed": {"help": "Parquet table of raw postings, with ingest_seq and batch_id"},
    "output": {"help": "location to write to"},
    "requests": {"help": "Parquet table with the columns posting_id and skill_id"},
    "script": {
        "help": "Spark SQL queries over the five tables and posting_model, separated by semicolons"
    },
    "url": {"help": "JDBC address of the database"},
    "analysis": {
        "choices": ANALYSES,
        "metavar": "analysis",
        "help": "one of those listed below",
    },
    "--warehouse": {"help": "location of the warehouse"},
    "--feed": {"help": "Parquet table of raw postings"},
    "--profiles": {"help": "Parquet table of job seekers' profiles"},
    "--output": {"help": "location to write the result to; by default it is printed"},
    "--user": {
        "help": f"database user, whose password is read from {PASSWORD_ENV_VAR}"
    },
    "--adopt": {
        "metavar": "FOLDER",
        "help": "start from the five Parquet tables in this folder",
    },
    "--mode": {
        "choices": ("append", "rebuild", "strict"),
        "default": "append",
        "help": "add the files as one batch, rebuild from them, or add each file unless it breaks a constraint",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep watching, as in '5 minutes'; by default stop when caught up",
    },
    "--dictionaries": {
        "metavar": "FOLDER",
        "help": "folder of dictionary tables; by default the built-in ones",
    },
    "--by": {
        "nargs": "*",
        "default": (),
        "metavar": "COLUMN",
        "help": "filter columns for measures, rank and growth",
    },
    "--held": {
        "nargs": "*",
        "default": STARTER_SKILLS,
        "metavar": "SKILL",
        "help": "the job seeker's skills",
    },
}


def init(spark: SparkSession, args: Args) -> None:
    """Create a warehouse, replacing any existing one."""
    store = TableStore(spark, args.warehouse)
    _print_table_folders(
        register_external_warehouse(store, args.adopt)
        if args.adopt
        else init_warehouse(store)
    )


def load_csv(spark: SparkSession, args: Args) -> None:
    """Load a folder of CSV files."""
    store = TableStore(spark, args.warehouse)
    dictionaries = _load_dictionaries(spark, args)
    if args.mode == "strict":
        result_df = csv_load.strict_load(store, args.csv_folder, dictionaries).orderBy(
            "file_id"
        )
    else:
        result_df = csv_load.load_csv(
            store, args.csv_folder, dictionaries, args.mode == "rebuild"
        ).added("load_log")
    result_df.show(args.rows, truncate=False)


def load(spark: SparkSession, args: Args) -> None:
    """Load the batches of a raw feed."""
    snapshot = load_feed(
        TableStore(spark, args.warehouse),
        spark.read.parquet(args.feed),
        _load_dictionaries(spark, args),
    )
    snapshot.added("load_log").orderBy("load_id").show(args.rows, truncate=False)


def watch(spark: SparkSession, args: Args) -> None:
    """Load each CSV file that arrives in a folder, exactly once."""
    dictionaries = _load_dictionaries(spark, args)
    stream_csv_load(
        spark, args.csv_folder, args.warehouse, dictionaries, interval=args.every
    ).awaitTermination()


def validate(spark: SparkSession, args: Args) -> None:
    """Count and write the feed rows that would violate a constraint or lose a value on load."""
    spellings_df = _load_dictionaries(spark, args).location_spellings
    counts_df = validate_feed(
        spark.read.parquet(args.feed), spellings_df, TableStore(spark, args.output)
    )
    counts_df.orderBy("batch_id", "rule").show(args.rows, truncate=False)


def summary(spark: SparkSession, args: Args) -> None:
    """Print the summary reports for a folder of CSV files, without a warehouse."""
    raw_df = read_feed_csv(spark, args.csv_folder).as_raw()
    results = mart.build_market_summary(
        raw_df, _load_dictionaries(spark, args), args.held
    )
    results["counters"].show()
    results["lines"].orderBy("report", "position", ascending=[False, True]).show(
        args.rows, truncate=False
    )


def reports(spark: SparkSession, args: Args) -> None:
    """Write the eight analysis reports."""
    _print_table_folders(
        publishing.publish_reports(_open_warehouse(spark, args), args.output, args.held)
    )


def dashboard(spark: SparkSession, args: Args) -> None:
    """Refresh the dashboard's datasets."""
    catalog_df = _load_dictionaries(spark, args).skill_catalog
    _print_table_folders(
        publishing.refresh_dashboard(
            _open_warehouse(spark, args), args.output, args.held, catalog_df
        )
    )


def analyze(spark: SparkSession, args: Args) -> None:
    """Run one analysis on the warehouse, a feed or job seekers' profiles."""

    def read_input_table(option: str) -> DataFrame:
        return spark.read.parquet(_get_required_option(args, option))

    result_df = run_analysis(
        args.analysis,
        warehouse=lambda: _open_warehouse(spark, args),
        companies=lambda: _open_warehouse(spark, args).companies,
        links=lambda: _open_warehouse(spark, args).posting_skills,
        raw=lambda: read_input_table("feed"),
        profiles=lambda: read_input_table("profiles"),
        dictionaries=lambda: _load_dictionaries(spark, args),
        spellings=lambda: _load_dictionaries(spark, args).location_spellings,
        catalog=lambda: _load_dictionaries(spark, args).skill_catalog,
        held=lambda: args.held,
        by=lambda: args.by,
    )
    if not args.output:
        result_df.show(args.rows, truncate=False)
        return
    transaction = TableStore(spark, args.output).begin()
    transaction.replace(args.analysis, result_df)
    _print_table_folders(transaction.commit())


def sql(spark: SparkSession, args: Args) -> None:
    """Print or save the results of ad-hoc queries."""
    if args.output:
        _print_table_folders(
            saved_queries.save_sql_results(
                _open_warehouse(spark, args), args.script, args.output
            )
        )
        return
    for result_df in saved_queries.execute_sql_script(
        _open_warehouse(spark, args), args.script
    ).values():
        result_df.show(args.rows, truncate=False)


def export_csv(spark: SparkSession, args: Args) -> None:
    """Export the five tables as CSV."""
    _print_table_folders(
        export.export_warehouse_csv(_open_warehouse(spark, args), args.output)
    )


def publish(spark: SparkSession, args: Args) -> None:
    """Replace the five tables in a relational database."""
    export.publish_to_database(_open_warehouse(spark, args), _build_database(args))


def load_database(spark: SparkSession, args: Args) -> None:
    """Append the batches of a raw feed to a published database."""
    export.load_batches_to_database(
        spark.read.parquet(args.feed),
        _load_dictionaries(spark, args),
        _build_database(args),
    )


def check(spark: SparkSession, args: Args) -> None:
    """Check the warehouse's key constraints and referential integrity, and fail on any violation."""
    violations = (
        check_integrity(_open_warehouse(spark, args)).filter("violations > 0").collect()
    )
    if violations:
        raise SystemExit(
            "\n".join(
                f"{table}.{column}: {n} rows break {rule}"
                for table, column, rule, n in violations
            )
        )


def remove(spark: SparkSession, args: Args) -> None:
    """Delete postings and skills, cascading to their posting-skill links."""
    upkeep.cascade_delete(
        TableStore(spark, args.warehouse), spark.read.parquet(args.requests)
    )


def backfill(spark: SparkSession, args: Args) -> None:
    """Backfill missing dates, salaries and descriptions from matching feed records."""
    snapshot = upkeep.backfill_stored_postings(
        TableStore(spark, args.warehouse), spark.read.parquet(args.feed)
    )
    snapshot.added("backfills").groupBy("filled_fields").count().show(truncate=False)


def retag(spark: SparkSession, args: Args) -> None:
    """Rerun skill tagging on the stored descriptions and add missing posting-skill links."""
    links_df = upkeep.retag_stored_postings(
        TableStore(spark, args.warehouse), _load_dictionaries(spark, args)
    )
    links_df.groupBy("status").count().show()


def compact(spark: SparkSession, args: Args) -> None:
    """Compact the small folders left by frequent loads and list the superseded folders."""
    print(
        *upkeep.compact(TableStore(spark, args.warehouse)).superseded_folders(),
        sep="\n",
    )


COMMANDS = {
    init: "warehouse --adopt",
    load_csv: "csv_folder warehouse --mode --dictionaries",
    load: "feed warehouse --dictionaries",
    watch: "csv_folder warehouse --every --dictionaries",
    validate: "feed output --dictionaries",
    summary: "csv_folder --held --dictionaries",
    reports: "warehouse output --held",
    dashboard: "warehouse output --held --dictionaries",
    analyze: "analysis --warehouse --feed --profiles --dictionaries --held --by --output",
    sql: "warehouse script --output",
    export_csv: "warehouse output",
    publish: "warehouse url --user",
    load_database: "feed url --user --dictionaries",
    check: "warehouse",
    remove: "warehouse requests",
    backfill: "feed warehouse",
    retag: "warehouse --dictionaries",
    compact: "warehouse",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(
        prog="hireloom", description="Job-posting analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, argument_names in COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--rows", type=int, default=100, help="how many rows to print"
        )
        for name in argument_names.split():
            subparser.add_argument(name, **ARGUMENTS[name])
        if command is analyze:
            subparser.formatter_class = argparse.RawDescriptionHelpFormatter
            subparser.epilog = "\n".join(
                f"{name}\n    {get_analysis_summary(name)}" for name in ANALYSES
            )
    args = parser.parse_args(argv)
    args.command(SparkSession.getActiveSession() or build_session(), args)


def _load_dictionaries(spark: SparkSession, args: Args) -> Dictionaries:
    return (
        Dictionaries.read(spark, args.dictionaries)
        if args.dictionaries
        else Dictionaries.built_in(spark)
    )


def _build_database(args: Args) -> Database:
    credentials = (
        {"user": args.user, "password": os.environ.get(PASSWORD_ENV_VAR, "")}
        if args.user
        else {}
    )
    return Database(args.url, credentials)


def _open_warehouse(spark: SparkSession, args: Args) -> Warehouse:
    return Warehouse.of(
        TableStore(spark, _get_required_option(args, "warehouse")).snapshot()
    )


def _get_required_option(args: Args, option: str) -> str:
    if not getattr(args, option):
        raise SystemExit(f"This needs --{option}.")
    return getattr(args, option)


def _print_table_folders(output: Snapshot | FixedFolders) -> None:
    for table in output.tables:
        print(table, *output.folders(table), sep="\t")
