"""Command-line interface with one subcommand per job.

Jobs that process runs output each run's status, listing unsuccessful runs first. The exit code is 1
if any run failed, so schedulers can detect the failure. A quality alert is not an error.
"""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hazelake import config, schemas
from hazelake.analytics.routes import recommend_routes
from hazelake.config import DEFAULT_THRESHOLDS, Box, Scope, Thresholds
from hazelake.functions.times import utc_now
from hazelake.models.catalog import MODELS
from hazelake.plans import backfill, compaction, ingest, publish, recovery, repair
from hazelake.reports import REPORTS, TableSource
from hazelake.session import build_session
from hazelake.sources.lake import WAREHOUSE_TABLES, Lake
from hazelake.sources.scratch import Scratch
from hazelake.sources.snapshot import Snapshot
from hazelake.streaming.catalog import LIVE_TABLES, start_live_table
from hazelake.streaming.ingest import start_ingestion

Arguments = argparse.Namespace
Parser = argparse.ArgumentParser

# A command returns the outcome of each run it processed, or None if it has no run outcomes to report.
Command = Callable[[SparkSession, Arguments], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hazelake").setLevel(logging.INFO)
    outcomes = args.command(
        SparkSession.getActiveSession() or build_session(args.master), args
    )
    if outcomes is None:
        return 0
    _write_or_show(
        outcomes.orderBy(col("status") == config.LOADED, "status", "run_id"), args
    )
    return int(config.FAILED in ingest.log_outcomes(outcomes))


def build_parser() -> Parser:
    """Build the argument parser with all subcommands."""
    parser = Parser(
        prog="hazelake", description="A lakehouse for citizen particulate sensors."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, *option_adders: Callable[[Parser], None]
    ) -> Parser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for add_options in option_adders:
            add_options(subparser)
        return subparser

    sub = add_command("setup", _set_up, _add_lake_options)
    sub.add_argument("--history", help="a snapshot whose star and logs to import")

    sub = add_command(
        "ingest",
        _ingest,
        _add_lake_options,
        _add_threshold_options,
        _add_output_options,
    )
    sub.add_argument("landing", help="the folder in which responses land")

    sub = add_command(
        "stream",
        _stream,
        _add_lake_options,
        _add_threshold_options,
        _add_trigger_options,
    )
    sub.add_argument("landing", help="the folder in which responses land")

    add_command("alerts", _alerts, _add_lake_options, _add_output_options)

    sub = add_command(
        "replay",
        _replay,
        _add_lake_options,
        _add_threshold_options,
        _add_output_options,
    )
    sub.add_argument("run_ids", nargs="*", help="the runs to replay; all by default")

    sub = add_command("reload", _reload, _add_lake_options, _add_output_options)
    sub.add_argument("run_ids", nargs="*", help="the runs to load; all by default")

    add_command("recover", _recover, _add_lake_options, _add_output_options)

    sub = add_command("compact", _compact, _add_lake_options)
    sub.add_argument(
        "first_open_day", type=date.fromisoformat, help="earlier days are compacted"
    )

    sub = add_command(
        "backfill",
        _backfill,
        _add_lake_options,
        _add_threshold_options,
        _add_output_options,
    )
    sub.add_argument("archive", help="the folder with one folder of CSV files per day")
    sub.add_argument("--runs-per-day", type=int, default=backfill.RUNS_PER_DAY)

    sub = add_command("repair", _repair, _add_source_options)
    sub.add_argument("output", help="a new folder for the result")

    sub = add_command("release", _release, _add_source_options, _add_threshold_options)
    sub.add_argument("output", help="a new folder for the result")

    sub = add_command("export", _export, _add_source_options, _add_scope_options)
    sub.add_argument("kind", choices=("map", "extract"))
    sub.add_argument("exports", help="the folder of all exports")

    sub = add_command("snapshot", _snapshot, _add_lake_options)
    sub.add_argument("output", help="a new folder for the tables")

    sub = add_command(
        "report", _report, _add_source_options, _add_scope_options, _add_output_options
    )
    sub.add_argument("name", choices=REPORTS, metavar="name", help=", ".join(REPORTS))

    sub = add_command(
        "routes", _routes, _add_source_options, _add_scope_options, _add_output_options
    )
    sub.add_argument("segments", help="a Parquet table of path segments")
    sub.add_argument("requests", help="a Parquet table of route requests")
    sub.add_argument(
        "--hours", nargs="+", type=int, default=range(24), help="all 24 by default"
    )

    sub = add_command("sql", _sql, _add_lake_options, _add_output_options)
    sub.add_argument("statement", help=f"Spark SQL over {', '.join(WAREHOUSE_TABLES)}")

    sub = add_command("live", _live, _add_lake_options, _add_trigger_options)
    sub.add_argument("name", choices=LIVE_TABLES)
    sub.add_argument("folder", help="the folder of the table and of its saved progress")

    sub = add_command("train", _train, _add_lake_options)
    sub.add_argument("name", choices=MODELS)
    sub.add_argument("model", help="a new folder for the model")

    sub = add_command(
        "predict", _predict, _add_lake_options, _add_clock_option, _add_output_options
    )
    sub.add_argument("name", choices=MODELS)
    sub.add_argument("model", help="the folder of a trained model")
    return parser


def _set_up(spark: SparkSession, args: Arguments) -> None:
    """Create the star and the logs where absent, and seed the pollutants."""
    lake = _open_lake(spark, args)
    if args.history:
        lake.import_tables(Snapshot(spark, args.history), WAREHOUSE_TABLES)
    lake.set_up()


def _ingest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Archive, validate, gate, load and log every landed response."""
    return ingest.ingest_landed(
        _open_lake(spark, args), args.landing, _thresholds(args)
    )


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Ingest new responses as they land, resuming from where the last stream stopped."""
    lake = _open_lake(spark, args)
    thresholds = _thresholds(args)
    start_ingestion(
        lake, args.landing, thresholds, args.every, args.max_files
    ).awaitTermination()


def _alerts(spark: SparkSession, args: Arguments) -> None:
    """List the runs that the gate still holds back, with the cause and the rejects of each."""
    _write_or_show(_open_lake(spark, args).open_alerts(), args)


def _replay(spark: SparkSession, args: Arguments) -> DataFrame:
    """Process runs again from the raw archive, with the same or corrected thresholds."""
    return ingest.replay_archive(
        _open_lake(spark, args), args.run_ids or None, _thresholds(args)
    )


def _reload(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load runs that passed the gate into the star again, from silver."""
    return recovery.reload_silver(_open_lake(spark, args), args.run_ids or None)


def _recover(spark: SparkSession, args: Arguments) -> DataFrame:
    """Finish, from silver, the runs that stopped before they were logged."""
    return recovery.recover_runs(_open_lake(spark, args))


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Merge the small fact files of the days that are closed."""
    first_open_day = int(f"{args.first_open_day:%Y%m%d}")
    compaction.compact_facts(_open_lake(spark, args).fact_measurement, first_open_day)


def _backfill(spark: SparkSession, args: Arguments) -> DataFrame:
    """Fill the history from the daily CSV archive."""
    lake = _open_lake(spark, args)
    thresholds = _thresholds(args)
    return backfill.backfill(
        lake, args.archive, thresholds, runs_per_day=args.runs_per_day
    )


def _repair(spark: SparkSession, args: Arguments) -> None:
    """Write a fact table without orphans and duplicates, and the rows taken out."""
    tables = _open_source(spark, args)
    repair.repair_facts(tables.star(), tables.read("quality_log"), args.output)


def _release(spark: SparkSession, args: Arguments) -> None:
    """Split the quarantine into what is sound under the given ceiling and the rest."""
    tables = _open_source(spark, args)
    quarantine = tables.read("quarantined_measurements")
    facts = tables.read("fact_measurement")
    repair.release_quarantine(quarantine, facts, args.output, _thresholds(args))


def _export(spark: SparkSession, args: Arguments) -> None:
    """Publish the map layer as JSON, or the last seven days as one flat table."""
    star = _open_source(spark, args).star()
    scope = _build_scope(args)
    if args.kind == "map":
        publish.export_map_layer(star, scope, args.exports)
    else:
        publish.export_extract(star, scope.today, args.exports)


def _snapshot(spark: SparkSession, args: Arguments) -> None:
    """Copy every table to a folder, as a backup or to rehearse jobs on."""
    publish.export_snapshot(_open_lake(spark, args), args.output)


def _report(spark: SparkSession, args: Arguments) -> None:
    """Run one analysis."""
    _write_or_show(
        REPORTS[args.name](_open_source(spark, args), _build_scope(args)), args
    )


def _routes(spark: SparkSession, args: Arguments) -> None:
    """Recommend the start hour and the route of the least exposure for each request."""
    segments = spark.read.schema(schemas.PATH_SEGMENT).parquet(args.segments)
    requests = spark.read.schema(schemas.ROUTE_REQUEST).parquet(args.requests)
    star = _open_source(spark, args).star()
    _write_or_show(
        recommend_routes(star, _build_scope(args), segments, requests, args.hours), args
    )


def _sql(spark: SparkSession, args: Arguments) -> None:
    """Ask the star and the logs a question of your own."""
    _open_lake(spark, args).register_views()
    _write_or_show(spark.sql(args.statement), args)


def _live(spark: SparkSession, args: Arguments) -> None:
    """Keep a live table current with what ingestion writes."""
    lake = _open_lake(spark, args)
    start_live_table(
        lake, args.name, args.folder, args.every, args.max_files
    ).awaitTermination()


def _train(spark: SparkSession, args: Arguments) -> None:
    """Fit a model on the whole history and save it."""
    model = MODELS[args.name]
    with Scratch(spark) as scratch:
        model.train(scratch.stage(model.features(_open_lake(spark, args))), args.model)


def _predict(spark: SparkSession, args: Arguments) -> None:
    """Predict what comes next with a saved model."""
    model = MODELS[args.name]
    lake = _open_lake(spark, args)
    upcoming_features = model.features(lake).filter(model.upcoming(lake, args.clock))
    _write_or_show(model.predict(upcoming_features, args.model), args)


def _add_lake_options(parser: Parser) -> None:
    parser.add_argument("--lake", required=True, help="the root folder of the lake")
    parser.add_argument(
        "--timezone", default=config.LOCAL_TIMEZONE, help="of local dates"
    )


def _open_lake(spark: SparkSession, args: Arguments) -> Lake:
    return Lake(spark, args.lake, args.timezone)


def _add_source_options(parser: Parser) -> None:
    group = parser.add_mutually_exclusive_group(required=True)
    group.add_argument("--lake", help="the root folder of the lake")
    group.add_argument("--snapshot", help="a folder of exported tables")


def _open_source(spark: SparkSession, args: Arguments) -> TableSource:
    return Lake(spark, args.lake) if args.lake else Snapshot(spark, args.snapshot)


def _add_threshold_options(parser: Parser) -> None:
    group = parser.add_argument_group("thresholds")
    group.add_argument("--max-value", type=float, metavar="UG_M3")
    group.add_argument("--max-age", type=_parse_minutes, metavar="MINUTES")
    group.add_argument("--future-tolerance", type=_parse_minutes, metavar="MINUTES")
    group.add_argument("--min-pass-rate", type=float, metavar="PERCENT")
    parser.set_defaults(**vars(DEFAULT_THRESHOLDS))


def _thresholds(args: Arguments) -> Thresholds:
    return Thresholds(
        args.max_value, args.max_age, args.future_tolerance, args.min_pass_rate
    )


def _add_trigger_options(parser: Parser) -> None:
    group = parser.add_argument_group("batches")
    group.add_argument(
        "--every", type=_parse_minutes, default=config.RUN_INTERVAL, metavar="MINUTES"
    )
    group.add_argument(
        "--until-caught-up", dest="every", action="store_const", const=None
    )
    group.add_argument(
        "--max-files", type=int, help="the most files to take into one batch"
    )


def _add_clock_option(parser: Parser) -> None:
    parser.add_argument(
        "--clock",
        type=datetime.fromisoformat,
        default=utc_now(),
        help="in UTC; now by default",
    )


def _add_scope_options(parser: Parser) -> None:
    _add_clock_option(parser)
    group = parser.add_argument_group("scope")
    group.add_argument(
        "--pollutant", choices=config.POLLUTANT_CODES, default=config.PM25
    )
    group.add_argument(
        "--box", nargs=4, type=Decimal, metavar=("SOUTH", "NORTH", "WEST", "EAST")
    )


def _build_scope(args: Arguments) -> Scope:
    box = Box(*args.box) if args.box else config.PARIS
    return Scope(args.clock, args.pollutant, box)


def _add_output_options(parser: Parser) -> None:
    group = parser.add_argument_group("output")
    group.add_argument("--output", help="a new folder for the whole result")
    group.add_argument(
        "--format", choices=("parquet", "json", "csv"), default="parquet"
    )
    group.add_argument(
        "--show", type=int, default=50, metavar="ROWS", help="without --output"
    )


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.save(args.output, args.format, header=True, ignoreNullFields=False)
    else:
        df.show(args.show, truncate=False)


def _parse_minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))
