"""Run data lake jobs from a scheduler or a shell. Failed jobs exit with a non-zero status."""

import argparse
import json
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from barolake.ml import rain_jobs
from barolake.ml.rain_model import TrainingConfig
from barolake.operators.costs import ReportingPeriods
from barolake.plans.billing import report_costs
from barolake.plans.daily_run import run_daily
from barolake.plans.deliveries import apply_delivery, compact_files, export_store
from barolake.plans.geocoding import refresh_locations
from barolake.plans.ingest import Ingestion
from barolake.plans.models import Model, run_over_layers
from barolake.plans.restage import stage_changes
from barolake.plans.stage import Staging
from barolake.plans.transform import transform
from barolake.runs import DEFAULT_SOURCE_NAME, Run
from barolake.schemas import FEEDS
from barolake.session import get_spark
from barolake.sources.batch_files import list_files, read_files
from barolake.sources.http import Connection, HttpGeocoder, HttpHistoryService
from barolake.sources.layers import read_table
from barolake.sources.location_list import LocationList
from barolake.sources.raw_layer import DEFAULT_BUCKETS, RawLayer
from barolake.sources.services import Endpoint, select_endpoints
from barolake.streaming import pollution, staging, weather
from barolake.streaming.job import read_stream

KEY_VARIABLE = "BAROLAKE_SERVICE_KEY"

STREAM_JOBS = {
    "stage-weather": staging.WeatherStaging,
    "daily-weather": weather.DailyWeather,
    "current-weather": weather.CurrentWeather,
    "rain-episodes": weather.RainEpisodes,
    "rain-labels": weather.RainLabels,
    "pollution-deliveries": pollution.PollutionDeliveries,
    "pollution-alerts": pollution.PollutionAlerts,
    "feed-pairs": pollution.FeedPairs,
}

Arguments = argparse.Namespace


def _build_ingestion(
    spark: SparkSession, args: Arguments, stores: Sequence[str]
) -> Ingestion:
    config = json.loads(args.service.read_text(encoding="utf-8"))
    connection = Connection(
        os.environ.get(KEY_VARIABLE, ""), **config.get("connection", {})
    )
    endpoints = [
        Endpoint(name, endpoint["url"], tuple(endpoint.get("params", {}).items()))
        for name, endpoint in config["endpoints"].items()
    ]
    selected_endpoints = select_endpoints(endpoints, args.endpoints)
    locations = LocationList(spark, args.locations)
    refresh_locations(
        locations, HttpGeocoder(connection, config["geocoder_url"]), args.strict
    )
    return Ingestion(
        locations.read(),
        selected_endpoints,
        HttpHistoryService(connection),
        [RawLayer(spark, store, args.compression, args.buckets) for store in stores],
        source=config.get("source", DEFAULT_SOURCE_NAME),
        zone=args.zone,
        reports=args.reports or f"{stores[0]}/_reports",
        strict=args.strict,
        must_complete=not args.allow_gaps,
    )


def _quarantine_path(args: Arguments, output_path: str) -> str:
    return args.quarantine or f"{output_path}/_quarantine"


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Ingest history into raw stores, incrementally or as a backfill from --start."""
    if (args.per_location or args.end) and not args.start:
        raise SystemExit("--per-location and --end need --start")
    ingestion = _build_ingestion(spark, args, args.stores)
    if args.retry:
        ingestion.retry(args.run_id)
    elif args.per_location:
        feeds = [endpoint.name for endpoint in ingestion.endpoints]
        array_files = list_files(spark, args.stores[0], feeds, args.stores[0])
        ingestion.catch_up(args.start.date(), args.today, args.run_id, array_files)
    elif args.start:
        yesterday_end = datetime.combine(args.today, time()) - timedelta(seconds=1)
        ingestion.backfill(args.start, args.end or yesterday_end, run_id=args.run_id)
    else:
        ingestion.incremental(args.today, args.run_id)


def _daily(spark: SparkSession, args: Arguments) -> None:
    """Ingest, stage and transform a lake. Reuse a failed run's ID to resume at the failed stage."""
    ingestion = _build_ingestion(spark, args, [f"{args.lake}/raw"])
    run_daily(spark, ingestion, args.lake, args.today, args.run_id)


def _stage(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the bronze tables from a raw store, or restage only what has changed."""
    run = Run.start(args.run_id)
    quarantine_path = _quarantine_path(args, args.bronze)
    job = Staging(
        args.bronze, args.feeds, run, quarantine=quarantine_path, strict=args.strict
    )
    if args.changed_only:
        stage_changes(spark, args.raw, job)
    else:
        job.from_folder(spark, args.raw)


def _transform(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the silver, gold and ML tables from the bronze tables."""
    layers = (args.bronze, args.silver, args.gold, args.ml)
    transform(spark, *layers, strict=args.strict, preview=args.preview)


def _models(spark: SparkSession, args: Arguments) -> None:
    """Run custom SQL models in order against the tables in the given layers."""
    models = [Model.from_sql_file(*model_args) for model_args in args.model]
    run_over_layers(spark, args.layers, models, args.preview, args.strict)


def _deliver(spark: SparkSession, args: Arguments) -> None:
    """Load a folder of JSON array files into a raw store, overwriting matching batches."""
    files = read_files(spark, args.delivery, args.feeds)
    store = RawLayer(spark, args.raw, args.compression, args.buckets)
    apply_delivery(files, store, _quarantine_path(args, args.raw), args.strict)


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact a folder of JSON array files into a raw store with fewer, larger files."""
    files = read_files(spark, args.delivery, args.feeds)
    target_store = RawLayer(spark, args.copy, args.compression, args.buckets)
    compact_files(files, target_store, _quarantine_path(args, args.copy), args.strict)


def _export(spark: SparkSession, args: Arguments) -> None:
    """Export a raw store as one JSON array file per feed, day and location."""
    export_store(
        RawLayer(spark, args.raw),
        args.feeds,
        args.folder,
        _quarantine_path(args, args.folder),
    )


def _costs(spark: SparkSession, args: Arguments) -> None:
    """Write cost reports from a CSV billing export and a Parquet table of categories."""
    periods = ReportingPeriods(*args.development, args.running_from, args.today)
    categories_df = spark.read.parquet(args.categories)
    report_costs(spark, args.export, categories_df, periods, args.target, args.strict)


def _train(spark: SparkSession, args: Arguments) -> None:
    """Train the rain classifier on all labelled data and save it."""
    report_df = read_table(spark, args.gold, "daily_general_report")
    rain_jobs.train_forecaster(
        report_df, args.ml, TrainingConfig(balanced=args.balanced)
    )


def _forecast(spark: SparkSession, args: Arguments) -> None:
    """Publish tomorrow's rain forecasts with the saved classifier."""
    rain_jobs.publish_forecasts(
        read_table(spark, args.gold, "daily_general_report"), args.ml
    )


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on the Parquet files that land in LANDING/<input table>."""
    job = STREAM_JOBS[args.job](spark, args.folder)
    streams = [
        read_stream(spark, f"{args.landing}/{name}", name) for name in job.inputs
    ]
    job.start(*streams, every=args.every).awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    date_option = {"type": date.fromisoformat, "metavar": "DAY"}
    datetime_option = {"type": datetime.fromisoformat, "metavar": "TIME"}
    flag = {"action": "store_true"}
    options = {
        "stores": {"nargs": "+", "help": "raw stores, which all get the same records"},
        "layers": {"nargs": "+", "help": "folders whose tables the models may read"},
        "job": {"choices": STREAM_JOBS},
        "--service": {
            "type": Path,
            "required": True,
            "help": "JSON file of the service's URLs",
        },
        "--locations": {"required": True, "help": "folder that holds locations.json"},
        "--endpoints": {"nargs": "+", "help": "default: all"},
        "--zone": {"default": "UTC", "help": "time zone in which raw days are cut"},
        "--reports": {
            "help": "folder for what was skipped or failed; default: _reports in raw"
        },
        "--today": {**date_option, "default": datetime.now(UTC).date()},
        "--start": {**datetime_option, "help": "default: after the last saved day"},
        "--end": {
            **datetime_option,
            "help": "with --start; default: the end of yesterday",
        },
        "--per-location": {
            **flag,
            "help": "resume each location after its own last day",
        },
        "--retry": {**flag, "help": "fetch only what failed calls left out"},
        "--allow-gaps": {
            **flag,
            "help": "succeed despite failed calls and unknown places",
        },
        "--changed-only": {**flag, "help": "restage only day folders that changed"},
        "--buckets": {
            "type": int,
            "default": DEFAULT_BUCKETS,
            "help": "per day of a new store",
        },
        "--run-id": {"help": "stamped on what is written"},
        "--feeds": {"nargs": "+", "default": FEEDS},
        "--compression": {"help": "codec for new raw files: gzip by default, or none"},
        "--quarantine": {
            "help": "folder for rejected files; default: _quarantine in the output"
        },
        "--strict": {**flag, "help": "fail on bad data instead of setting it aside"},
        "--preview": {**flag, "help": "show rows and write nothing"},
        "--model": {
            "nargs": 2,
            "action": "append",
            "required": True,
            "metavar": ("SQL", "LAYER"),
        },
        "--development": {
            **date_option,
            "nargs": 2,
            "required": True,
            "help": "first and last day",
        },
        "--running-from": {**date_option, "required": True},
        "--balanced": {**flag, "help": "weigh all rain classes the same"},
        "--every": {"help": "such as '10 minutes'; default: catch up once and stop"},
    }
    ingest_args = (
        "--service --locations --endpoints --zone --reports --today --run-id --strict"
    )
    storage_args = "--compression --buckets"
    ingest_args += f" --allow-gaps {storage_args}"
    validation_args = "--feeds --quarantine --strict"
    commands: dict[str, tuple[Callable[[SparkSession, Arguments], None], str]] = {
        "ingest": (
            _ingest,
            f"stores {ingest_args} --start --end --per-location --retry",
        ),
        "stage": (_stage, f"raw bronze {validation_args} --run-id --changed-only"),
        "transform": (_transform, "bronze silver gold ml --preview --strict"),
        "daily": (_daily, f"lake {ingest_args}"),
        "models": (_models, "layers --model --preview --strict"),
        "deliver": (_deliver, f"delivery raw {validation_args} {storage_args}"),
        "compact": (_compact, f"delivery copy {validation_args} {storage_args}"),
        "export": (_export, "raw folder --feeds --quarantine"),
        "costs": (
            _costs,
            "export categories target --development --running-from --today --strict",
        ),
        "train": (_train, "gold ml --balanced"),
        "forecast": (_forecast, "gold ml"),
        "stream": (_stream, "job landing folder --every"),
    }

    parser = argparse.ArgumentParser("barolake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, arguments) in commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments.split():
            subparser.add_argument(
                argument, **options.get(argument, {"help": "path or URI"})
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected job."""
    args = build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("barolake").setLevel(logging.INFO)
    args.run(get_spark(), args)
