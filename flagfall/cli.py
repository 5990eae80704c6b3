"""The command line: one command per job."""

import logging
import os
import pkgutil
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flagfall.functions.calendar import Month
from flagfall.operators.geocode import Geocoder
from flagfall.operators.ordering import with_row_index
from flagfall.plans import (
    deliveries,
    exploration,
    geocoding,
    green_analyses,
    green_cleaning,
    yellow_analyses,
)
from flagfall.plans.backfill import MonthlyBackfill
from flagfall.plans.encoded_history import EncodedHistory
from flagfall.plans.fare_model import evaluate_fare_model
from flagfall.plans.green_batch import (
    INPUT_FORMATS,
    TableNames,
    read_green_trips,
    run_green_batch,
)
from flagfall.plans.green_staged import STAGES, GreenStagedJob
from flagfall.plans.payment_model import evaluate_payment_model
from flagfall.plans.reports import write_reports
from flagfall.plans.trip_history import TripHistory
from flagfall.plans.warehouse_report import run_warehouse_report
from flagfall.plans.yellow_batch import YellowBatchJob, read_decoded_trips
from flagfall.runtime.session import (
    SHUFFLE_PARTITIONS,
    build_session,
    configure_shuffle_partitions,
)
from flagfall.sources.coordinate_cache import CoordinateCache
from flagfall.sources.csv_files import CsvExport, read_csv, read_lines
from flagfall.sources.csv_lines import infer_file_schemas
from flagfall.sources.dataset import Dataset
from flagfall.sources.geocoders import (
    http_geocoder,
    recorded_geocoder,
    recorded_retries,
)
from flagfall.sources.saved_rules import load_rules, save_rules
from flagfall.sources.schemas import COORDINATES, ROW_ID
from flagfall.sources.tables import read_parquet
from flagfall.sources.warehouse import CatalogWarehouse, JdbcWarehouse, Warehouse
from flagfall.streaming import green, yellow


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("flagfall").setLevel(logging.INFO)
    spark = build_session()
    if not args.is_stream:
        configure_shuffle_partitions(spark, args.input)
    elif args.state_partitions:
        spark.conf.set(SHUFFLE_PARTITIONS, args.state_partitions)
    args.run(spark, args)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="flagfall", description="Prepare and analyse taxi trip records with Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable[[SparkSession, Namespace], None], *option_groups: Callable
    ) -> ArgumentParser:
        options = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run, is_stream=False)
        options.add_argument("--input", required=True, help="a file, folder or pattern")
        options.add_argument(
            "--output", required=True, help="the folder for the job's outputs"
        )
        for add_options in option_groups:
            add_options(options)
        return options

    monthly = (_month_option, _cache_options, _warehouse_options, _table_name_options)
    command(explore, _trip_options)
    command(green_batch, _trip_options, *monthly, _analyses_option)
    staged = command(green_staged, _line_options, *monthly)
    staged.add_argument("--stage", choices=STAGES, help="run only this stage")
    command(green_report, _month_option, _warehouse_options, _table_name_options)
    command(yellow_batch, _analyses_option)
    command(yellow_decode)
    command(retry_lookups, _geocoder_options)
    command(ingest, _line_options)
    again = {
        "type": Month.parse,
        "nargs": "+",
        "default": [],
        "metavar": "YYYY-MM",
        "help": "redo these months",
    }
    command(backfill, _line_options).add_argument("--again", **again)
    command(encode_history)
    command(merge_history, _line_options)
    command(export, _trip_options)
    command(load, _trip_options, _warehouse_options).add_argument(
        "--table", required=True, help="the table's name"
    )
    command(learn_rules, _trip_options, _month_option)
    command(apply_rules, _trip_options).add_argument(
        "--rules", required=True, help="the output of learn-rules"
    )
    models = command(evaluate_models, _trip_options, _month_option)
    models.add_argument(
        "--held-back-from", required=True, type=date.fromisoformat, metavar="YYYY-MM-DD"
    )
    command(query).add_argument(
        "name", type=_ready_made_query, help="for example green_analyses.busiest_routes"
    )

    command(stream_ingest, _stream_options)
    command(stream_correct, _stream_options, _month_option)
    command(stream_routes, _stream_options, _month_option)
    command(stream_quality, _stream_options)
    command(stream_geocode, _stream_options, _cache_options)
    command(stream_yellow_hours, _stream_options)
    alerts = command(stream_alerts, _stream_options)
    alerts.add_argument(
        "--earlier", required=True, help="Parquet trips to fit the fare line on"
    )
    alerts.add_argument(
        "--judge-from", required=True, type=date.fromisoformat, metavar="YYYY-MM-DD"
    )
    return parser


def explore(spark: SparkSession, args: Namespace) -> None:
    """Profile raw green trips."""
    exploration.explore(_trips(spark, args), args.output)["columns"].read().show(
        truncate=24
    )


def green_batch(spark: SparkSession, args: Namespace) -> None:
    """Clean, encode, geocode and load a month of green trips."""
    cache = _build_cache(spark, args)
    warehouse = _build_warehouse(spark, args)
    tables = _resolve_table_names(args)
    loaded = run_green_batch(
        spark,
        args.month,
        args.input,
        args.output,
        cache,
        warehouse,
        args.format,
        tables,
    )
    if args.analyses:
        write_reports(loaded, green_analyses.REPORTS, f"{args.output}/analyses")


def green_staged(spark: SparkSession, args: Namespace) -> None:
    """Take green CSV deliveries through stored stages to the dashboard's data."""
    cache = _build_cache(spark, args)
    warehouse = _build_warehouse(spark, args)
    tables = _resolve_table_names(args)
    job = GreenStagedJob(
        spark,
        args.month,
        lambda: _read_input_lines(spark, args),
        args.output,
        cache,
        warehouse,
        tables,
    )
    job.run(args.stage)


def green_report(spark: SparkSession, args: Namespace) -> None:
    """Answer the standing questions from the loaded tables. The input is the output of green-batch."""
    run_warehouse_report(
        _build_warehouse(spark, args, args.input),
        _resolve_table_names(args),
        args.output,
    ).show(50)


def yellow_batch(spark: SparkSession, args: Namespace) -> None:
    """Clean and label-encode yellow trips."""
    job = YellowBatchJob(spark, args.input, args.output)
    job.run()
    if args.analyses:
        write_reports(
            job.cleaned_trips(), yellow_analyses.REPORTS, f"{args.output}/analyses"
        )


def yellow_decode(spark: SparkSession, args: Namespace) -> None:
    """Turn encoded yellow trips back into text. The input is the output of yellow-batch."""
    Dataset(spark, args.output).write(read_decoded_trips(spark, args.input))


def retry_lookups(spark: SparkSession, args: Namespace) -> None:
    """Ask again about the failed locations of the coordinate cache given as input, and store the outcomes."""
    cache = CoordinateCache(
        spark, args.input, _build_geocoder(spark, args, recorded_retries)
    )
    Dataset(spark, args.output).write(geocoding.retry_failed_lookups(cache))


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Split green CSV deliveries into typed trips and a quarantine, and report each file's schema."""
    lines = _read_input_lines(spark, args)
    deliveries.ingest(lines, args.output)
    write_reports(lines, {"file_schemas": infer_file_schemas}, args.output)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Clean every delivered month that isn't stored yet."""
    job = MonthlyBackfill(spark, args.output)
    job.run(_read_input_lines(spark, args), args.again)
    job.summary().show()


def encode_history(spark: SparkSession, args: Namespace) -> None:
    """Add the months that an encoded green table lacks. The input is the output of backfill."""
    EncodedHistory(spark, args.output).add_months(
        MonthlyBackfill(spark, args.input).table
    )


def merge_history(spark: SparkSession, args: Namespace) -> None:
    """Merge green CSV deliveries into the trip history."""
    history = TripHistory(spark, args.output)
    history.merge(_read_input_lines(spark, args))
    history.summary().show()


def export(spark: SparkSession, args: Namespace) -> None:
    """Hand green trips on as CSV files that replace the last export, and print their folder."""
    print(CsvExport(spark, args.output).write(_trips(spark, args)))


def load(spark: SparkSession, args: Namespace) -> None:
    """Load green trips as they are into a table with a row index, unless it exists."""
    _build_warehouse(spark, args).load_if_absent(
        args.table, lambda: with_row_index(_trips(spark, args), ROW_ID)
    )


def learn_rules(spark: SparkSession, args: Namespace) -> None:
    """Learn the cleaning statistics from a month of green trips and save them."""
    corrected = green_cleaning.correct_trips(_trips(spark, args), args.month)
    save_rules(spark, args.output, green_cleaning.fit_cleaning_rules(corrected))


def apply_rules(spark: SparkSession, args: Namespace) -> None:
    """Clean green trips with saved statistics, dropping no rows."""
    fitted = load_rules(spark, args.rules, green_cleaning.RULES)
    corrected = green_cleaning.correct_values(_trips(spark, args))
    Dataset(spark, args.output).write(green_cleaning.apply_cleaning(corrected, fitted))


def evaluate_models(spark: SparkSession, args: Namespace) -> None:
    """Learn expected fares and payment types from earlier green trips, and score them on the later ones."""
    trips = _trips(spark, args)
    evaluate_fare_model(trips, args.month, args.held_back_from, f"{args.output}/fares")
    evaluate_payment_model(trips, args.held_back_from, f"{args.output}/payment_types")


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over a folder of input tables, and store its result."""
    result = Dataset(spark, args.output)
    result.write(args.name(spark, args.input))
    result.read().show()


def stream_ingest(spark: SparkSession, args: Namespace) -> None:
    """Sort arriving CSV lines into trips and a quarantine."""
    green.CsvIngestStream(spark, args.output).run(args.input, args.every)


def stream_correct(spark: SparkSession, args: Namespace) -> None:
    """Keep a month's corrected green trips up to date."""
    green.CorrectedTripsStream(spark, args.output, args.month).run(
        args.input, args.every
    )


def stream_routes(spark: SparkSession, args: Namespace) -> None:
    """Keep a month's running figures per green route."""
    green.RouteCountsStream(spark, args.output, args.month).run(args.input, args.every)


def stream_quality(spark: SparkSession, args: Namespace) -> None:
    """Count the defects of arriving green trips per day."""
    green.DailyQualityStream(spark, args.output).run(args.input, args.every)


def stream_geocode(spark: SparkSession, args: Namespace) -> None:
    """Add coordinates to arriving green trips."""
    green.GeocodingStream(spark, args.output, _build_cache(spark, args)).run(
        args.input, args.every
    )


def stream_alerts(spark: SparkSession, args: Namespace) -> None:
    """Flag arriving green trips whose fare is far from the fare line."""
    earlier = read_green_trips(spark, args.earlier)
    green.FareAlertStream(spark, args.output, earlier, args.judge_from).run(
        args.input, args.every
    )


def stream_yellow_hours(spark: SparkSession, args: Namespace) -> None:
    """Count arriving yellow rides per hour and zone."""
    yellow.HourlyTripsStream(spark, args.output).run(args.input, args.every)


def _ready_made_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    try:
        return pkgutil.resolve_name(f"flagfall.queries.{name}")
    except (ImportError, AttributeError) as error:
        raise ArgumentTypeError(f"flagfall.queries has no {name}") from error


def _month_option(options: ArgumentParser) -> None:
    options.add_argument("--month", required=True, type=Month.parse, metavar="YYYY-MM")


def _analyses_option(options: ArgumentParser) -> None:
    options.add_argument(
        "--analyses", action="store_true", help="also store the standard analyses"
    )


def _stream_options(options: ArgumentParser) -> None:
    options.set_defaults(is_stream=True)
    options.add_argument(
        "--every", metavar="INTERVAL", help="keep running, for example every '1 minute'"
    )
    options.add_argument(
        "--state-partitions",
        type=int,
        metavar="N",
        help="how a new stream's state is divided",
    )


def _trip_options(options: ArgumentParser) -> None:
    options.add_argument("--format", choices=INPUT_FORMATS, default="parquet")


def _trips(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_green_trips(
        spark, args.input, args.format, Dataset(spark, f"{args.output}/_quarantine")
    )


def _line_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--lines-table",
        action="store_true",
        help="the input is a Parquet table of CSV lines",
    )


def _read_input_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    return (
        read_parquet(spark, args.input)
        if args.lines_table
        else read_lines(spark, args.input)
    )


def _cache_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--cache",
        required=True,
        help="the folder of the coordinate cache, shared by all months",
    )
    options.add_argument(
        "--inherit",
        metavar="CSV",
        help="location, latitude and longitude to start a new cache from",
    )
    _geocoder_options(options)


def _geocoder_options(options: ArgumentParser) -> None:
    geocoder = options.add_mutually_exclusive_group(required=True)
    geocoder.add_argument(
        "--replies", help="a Parquet table of recorded geocoder replies"
    )
    geocoder.add_argument("--geocoder-url", help="a geocoding web service")
    options.add_argument(
        "--geocoder-key-env",
        metavar="NAME",
        help="the environment variable with the service's key",
    )


def _build_geocoder(
    spark: SparkSession, args: Namespace, from_replies: Callable[[DataFrame], Geocoder]
) -> Geocoder:
    if args.replies:
        return from_replies(read_parquet(spark, args.replies))
    return http_geocoder(
        args.geocoder_url, _read_env_secret("key", args.geocoder_key_env)
    )


def _build_cache(spark: SparkSession, args: Namespace) -> CoordinateCache:
    inherited = (
        read_csv(spark, args.inherit, COORDINATES, "entry_id", multi_line=True)
        if args.inherit
        else None
    )
    return CoordinateCache(
        spark, args.cache, _build_geocoder(spark, args, recorded_geocoder), inherited
    )


def _table_name_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--tables",
        nargs=2,
        metavar=("TRIPS", "AUDIT"),
        help="by default named after the month",
    )


def _resolve_table_names(args: Namespace) -> TableNames:
    return TableNames(*args.tables) if args.tables else TableNames.of(args.month)


def _warehouse_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--jdbc-url", help="load into this database instead of Spark's catalog"
    )
    options.add_argument(
        "--jdbc-options",
        nargs="+",
        default=[],
        metavar="KEY=VALUE",
        help="Spark's JDBC options",
    )
    options.add_argument(
        "--jdbc-password-env",
        metavar="NAME",
        help="the environment variable with the password",
    )


def _build_warehouse(
    spark: SparkSession, args: Namespace, folder: str | None = None
) -> Warehouse:
    if not args.jdbc_url:
        return CatalogWarehouse(spark, f"{folder or args.output}/tables")
    options = dict(option.split("=", 1) for option in args.jdbc_options)
    return JdbcWarehouse(
        spark,
        args.jdbc_url,
        options | _read_env_secret("password", args.jdbc_password_env),
    )


def _read_env_secret(option: str, variable: str | None) -> dict[str, str]:
    """Secrets come from the environment, which keeps them out of process lists and shell histories."""
    return {option: os.environ[variable]} if variable else {}
