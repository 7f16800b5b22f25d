"""The command line. Every job takes its paths as parameters and exits with status 1 on any error."""

import argparse
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import SparkSession

from airstats import filesystem
from airstats.catalog import QUERIES
from airstats.models import arrival_delay, departure_delay
from airstats.plans import archive, batch, cleaning, ingest, load, transform
from airstats.plans.corrections import CurrentFlights
from airstats.plans.refresh import IncrementalStatsTable
from airstats.previews import log_rows
from airstats.quality import flight_files
from airstats.session import get_session
from airstats.sinks.tables import SAVE_MODES, Table
from airstats.sources import streams
from airstats.sources.flight_files import read_flight_files
from airstats.sources.line_tables import read_line_table
from airstats.streaming import disruptions, feed, live_stats, stats
from airstats.warehouse import export, keyed_loads, targets

log = logging.getLogger("airstats")

MERGE_STRATEGIES = {
    "new-keys": keyed_loads.load_new_keys,
    "upsert": keyed_loads.upsert,
    "replace-days": keyed_loads.replace_days,
}

STREAMS = {
    "files-to-stats": stats.FilesToDailyStats,
    "corrected-stats": stats.CorrectedDailyStats,
    "stats-to-warehouse": stats.StatsToWarehouse,
    "feed-to-warehouse": live_stats.FeedToWarehouse,
    "message-ingest": feed.MessageIngest,
    "flight-status": feed.FlightStatus,
    "landing-match": feed.DepartureLandingMatch,
    "delay-alerts": disruptions.DelayAlerts,
    "cancellation-waves": disruptions.CancellationWaves,
}

MODELS = {"departure-delay": departure_delay, "arrival-delay": arrival_delay}

ROWS_SHOWN = 20


def _open_target(spark: SparkSession, args: Namespace) -> Table:
    options = (
        targets.read_options(spark, args.options_file) if args.options_file else {}
    ) | dict(args.option)
    return targets.open_warehouse(
        spark,
        args.target,
        args.format,
        options=options,
        divide_by=args.divide_by,
        journal=args.journal,
    )


def _transform(spark: SparkSession, args: Namespace) -> None:
    """Turn flight CSV files into daily airport statistics, written as sorted CSV."""
    job = (
        transform.transform_to_single_file
        if args.single_file
        else transform.transform_files
    )
    job(spark, args.input or args.files, args.output)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the statistics of flight records as one named CSV file beside other files."""
    transform.write_daily_stats(
        spark.read.parquet(args.input), args.output, single_file=True
    )


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Store all columns of the flight files as one table, with types inferred from all files."""
    ingest.ingest_files(spark, args.input, args.output)


def _clean(spark: SparkSession, args: Namespace) -> None:
    """Reduce the flight files to one clean record per flight, and rebuild the warehouse table from them."""
    for output in (args.work, args.target):
        filesystem.validate_output_path(spark, output, args.input)
    filesystem.validate_output_path(spark, args.target, args.work)
    target = _open_target(spark, args)
    cleaning.clean_and_publish(
        read_line_table(spark, args.input, everything=False), args.work, target
    )


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load hand-over CSV files into the warehouse table and reconcile the counts."""
    load.load_files(
        args.input,
        _open_target(spark, args),
        args.rejects,
        args.mode,
        strict=args.strict,
    )


def _batch(spark: SparkSession, args: Namespace) -> None:
    """Run the transform and, if it succeeds, the load."""
    target = _open_target(spark, args)
    filesystem.validate_output_path(spark, args.work, args.input)
    if args.restartable:
        batch.RestartableBatch(
            lambda: read_flight_files(spark, args.input), args.work, target
        ).run()
    else:
        batch.transform_then_load(args.input, args.work, target, args.mode)


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Load staged runs into the warehouse table by key, so that a rerun changes nothing."""
    MERGE_STRATEGIES[args.strategy](
        spark.read.parquet(args.input), _open_target(spark, args), args.rejects
    )


def _open_existing_target(spark: SparkSession, args: Namespace) -> Table:
    target = _open_target(spark, args)
    if not target.exists():
        raise FileNotFoundError(f"there is no table {target.name}")
    return target


def _deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Reduce the warehouse table to one row per airport and day."""
    keyed_loads.deduplicate(_open_existing_target(spark, args))


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export the warehouse table as a CSV folder in date and airport order."""
    filesystem.validate_output_path(spark, args.output, args.target)
    export.export_sorted(_open_existing_target(spark, args).read(), args.output)


def _check(spark: SparkSession, args: Namespace) -> None:
    """Check a folder of flight files: headers, column types, files sent twice, and every line."""
    filesystem.validate_output_path(spark, args.output, args.input)
    lines = read_line_table(spark, args.input)
    checks = {
        "headers": flight_files.audit_headers,
        "types": flight_files.infer_column_types,
        "redeliveries": flight_files.find_redeliveries,
    }
    for name, check in checks.items():
        check(lines).write.mode("overwrite").parquet(f"{args.output}/{name}")
    flight_files.quarantine_lines(lines, f"{args.output}/lines")


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Add the files of flight records that came since the last refresh to stored statistics."""
    IncrementalStatsTable(spark, args.output).refresh(args.input)


def _correct(spark: SparkSession, args: Namespace) -> None:
    """Merge flight records into a table with one current record per flight."""
    flights = spark.read.parquet(args.input)
    CurrentFlights(spark, args.output, flights.schema).merge(flights)


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Replace the archive of flight records, which is typed and divided by month."""
    filesystem.validate_output_path(spark, args.output, args.input)
    months = archive.manifest(
        archive.write_archive(spark.read.parquet(args.input), args.output)
    )
    log_rows(
        log,
        "latest archived months",
        months.orderBy("month", ascending=False),
        ROWS_SHOWN,
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the files that land in a folder, resuming where it stopped."""
    job = STREAMS[args.job](spark, args.output)
    job.start(
        job.watch(args.input, args.files_per_batch), args.interval
    ).awaitTermination()
    log_rows(log, "some rows of the result", job.read(), ROWS_SHOWN)


def _train(spark: SparkSession, args: Namespace) -> None:
    """Fit a delay model on flight records and save it."""
    MODELS[args.kind].train(spark.read.parquet(args.input), args.model)


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score flight records with a saved model, and log its quality on those whose outcome is known."""
    model = MODELS[args.kind]
    model.score(spark.read.parquet(args.input), args.model).write.parquet(args.output)
    model.assess(spark.read.parquet(args.output))


def _query(spark: SparkSession, args: Namespace) -> None:
    """Apply a report, check, model or job rehearsal to a snapshot folder."""
    result = QUERIES[args.name](spark, args.snapshot)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(ROWS_SHOWN, truncate=False)


def _key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    return key, value


def _add_target_arguments(parser: ArgumentParser) -> None:
    add = parser.add_argument_group("warehouse table").add_argument
    add(
        "--target",
        required=True,
        help="the table's folder, or its name for a connector",
    )
    add(
        "--format",
        default="parquet",
        help="parquet (default), orc, jdbc, or another Spark data source",
    )
    add(
        "--divide-by",
        choices=targets.LAYOUTS,
        help="how a folder table is divided into subfolders",
    )
    add(
        "--option",
        type=_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="connection option",
    )
    add(
        "--options-file",
        help="JSON object of connection options, on any storage; the place for credentials",
    )
    add("--journal", help="folder that makes merges into another data source safe")


def _add_choice_argument(
    parser: ArgumentParser, name: str, choices: Mapping[str, object]
) -> None:
    """Add a positional argument, and explain each of its choices by the first line of its docstring."""
    parser.add_argument(
        name, choices=choices, metavar=name.upper(), help="one of those listed below"
    )
    summaries = {
        key: (choice.__doc__ or "").partition("\n")[0].replace("``", "")
        for key, choice in choices.items()
    }
    parser.epilog = "\n".join(
        f"{key}\n    {summary}" for key, summary in summaries.items()
    )
    parser.formatter_class = argparse.RawDescriptionHelpFormatter


def build_parser() -> ArgumentParser:
    """The parser of all subcommands. A parsed command carries its function as ``run``."""
    parser = ArgumentParser(
        prog="airstats", description="Daily airport statistics on Apache Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def command(
        run: Callable[[SparkSession, Namespace], None], **paths: str
    ) -> ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for name, meaning in paths.items():
            added.add_argument(f"--{name}", required=True, help=meaning)
        return added

    csv_folder = "folder of flight CSV files"
    records = "Parquet table of flight records"
    rejects = "folder for the rows that the table can't hold"
    mode = {
        "choices": SAVE_MODES,
        "default": load.DEFAULT_MODE,
        "help": "save mode (default: %(default)s)",
    }

    sub = command(_transform, output="folder to replace by the statistics")
    source = sub.add_mutually_exclusive_group(required=True)
    source.add_argument("--input", help=csv_folder)
    source.add_argument("--files", nargs="+", help="explicit list of flight CSV files")
    sub.add_argument(
        "--single-file",
        action="store_true",
        help="write one CSV file, and replace nothing else",
    )

    sub = command(_load, input="hand-over CSV folder or file", rejects=rejects)
    sub.add_argument("--mode", **mode)
    sub.add_argument(
        "--strict", action="store_true", help="fail on a wrong header, width or cell"
    )
    _add_target_arguments(sub)

    sub = command(
        _batch,
        input=csv_folder,
        work="folder for the batch's hand-over files and rejects",
    )
    kind = sub.add_mutually_exclusive_group()
    kind.add_argument("--mode", **mode)
    kind.add_argument(
        "--restartable",
        action="store_true",
        help="record stages; add only new airport-days",
    )
    _add_target_arguments(sub)

    sub = command(
        _merge,
        input="Parquet table of staged statistics with a run_id",
        rejects=rejects,
    )
    sub.add_argument("--strategy", choices=MERGE_STRATEGIES, required=True)
    _add_target_arguments(sub)

    _add_target_arguments(command(_deduplicate))
    _add_target_arguments(command(_export, output="folder to replace by the export"))
    command(_check, input=csv_folder, output="folder for the findings")
    command(_correct, input=records, output="table of current records")
    command(_archive, input=records, output="folder to replace by the archive")
    command(_refresh, input=records, output="table of stored statistics")
    command(
        _publish,
        input=records,
        output="folder in which to replace only the statistics' file",
    )
    command(_ingest, input=csv_folder, output="folder to replace by the typed table")
    _add_target_arguments(
        command(
            _clean,
            input=csv_folder,
            work="folder for the clean flights and the lines set aside",
        )
    )

    sub = command(
        _stream,
        input="folder in which files land",
        output="folder for checkpoint and tables",
    )
    _add_choice_argument(sub, "job", STREAMS)
    sub.add_argument(
        "--interval",
        help='time between batches, such as "1 minute"; default: stop when done',
    )
    sub.add_argument(
        "--files-per-batch", type=int, default=streams.DEFAULT_FILES_PER_BATCH
    )

    sub = command(_train, input=records, model="new folder for the model")
    _add_choice_argument(sub, "kind", MODELS)

    sub = command(
        _score,
        input=records,
        model="folder of the saved model",
        output="new folder for the predictions",
    )
    _add_choice_argument(sub, "kind", MODELS)

    sub = command(_query, snapshot="folder of the six Parquet tables")
    _add_choice_argument(sub, "name", QUERIES)
    sub.add_argument(
        "--output",
        help="new folder for the result as Parquet; default: show the first rows",
    )
    return parser


def run(spark: SparkSession, args: Namespace) -> int:
    """Run a parsed command in ``spark``, and return its exit status."""
    try:
        args.run(spark, args)
    except Exception:
        log.exception("%s failed", args.command)
        return 1
    return 0


def main(
    argv: Sequence[str] | None = None, parser: ArgumentParser | None = None
) -> int:
    """Parse ``argv``, run the command in a session of its own, and return the exit status."""
    args = (parser or build_parser()).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    with get_session(f"airstats {args.command}") as spark:
        return run(spark, args)
