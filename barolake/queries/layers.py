"""Jobs that build and maintain the data lake layers."""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, to_date

from barolake.functions.columns import alias_columns
from barolake.functions.times import build_period_filters, utc_day
from barolake.ml.rain_jobs import publish_forecasts, train_forecaster
from barolake.operators.daily_report import DAY_KEY, daily_report_from_records
from barolake.operators.flatten import flat_columns
from barolake.operators.rain_labels import LABEL, training_table
from barolake.operators.tables import union_by_name
from barolake.plans.daily_run import run_daily
from barolake.plans.merges import CurrentObservations, StoredReport
from barolake.plans.models import Model, run_models, run_over_layers
from barolake.plans.restatements import find_restatements
from barolake.plans.stage import Staging
from barolake.plans.transform import transform
from barolake.queries import settings
from barolake.queries.ingestion import load_primary_listing, build_recorded_ingestion
from barolake.queries.staging import saved_store
from barolake.schemas import FEEDS, WEATHER
from barolake.session import make_scratch_path, run_concurrently, spread
from barolake.sources.dataset import load, load_feeds
from barolake.sources.layers import read_table, list_tables, write_table
from barolake.streaming.pollution import PollutionDeliveries
from barolake.streaming.replay import replay

MODEL_FILES = files(__package__) / "models"

_AIR_AND_RAIN_COLUMNS = ("rain", "max_rain", "pm2_5", "air_quality_index")


def transform_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the saved records, run the six models and return summary statistics per table."""
    lake = make_scratch_path(spark, "lake")
    layer_paths = {name: f"{lake}/{name}" for name in ("silver", "gold", "ml")}
    staging = Staging(f"{lake}/bronze", run=settings.STAGING_RUN)
    feeds = [spread(records, "path") for records in load_feeds(spark, data_dir)]
    staging.from_tables(dict(zip(FEEDS, feeds, strict=True)))
    tables = transform(spark, staging.target, **layer_paths, strict=False)
    return union_by_name(
        _summarize_table(tables[name], layer, name)
        for layer, path in layer_paths.items()
        for name in list_tables(spark, path)
    )


def _summarize_table(df: DataFrame, layer: str, table_name: str) -> DataFrame:
    (time_col,) = {"recorded_day", "recorded_at", "dt"}.intersection(df.columns)
    day = (
        utc_day(col(time_col).cast("bigint")) if time_col == "dt" else to_date(time_col)
    )
    return (
        df.groupBy("location")
        .agg(*alias_columns(rows=count("*"), first_day=F.min(day), last_day=F.max(day)))
        .agg(
            *alias_columns(layer=lit(layer), table_name=lit(table_name)),
            expr("coalesce(sum(rows), 0) AS row_count"),
            count("*").alias("locations"),
            *alias_columns(first_day=F.min("first_day"), last_day=F.max("last_day")),
        )
    )


def daily_run_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline on a lake seeded with saved records; return the labelled report."""
    lake = make_scratch_path(spark, "lake")
    ingestion = build_recorded_ingestion(
        spark, data_dir, saved_store(spark, data_dir, f"{lake}/raw")
    )
    run_daily(
        spark,
        ingestion,
        lake,
        settings.TODAY,
        listing=load_primary_listing(spark, data_dir),
    )

    report = read_table(spark, f"{lake}/gold", "daily_general_report")
    labels = read_table(spark, f"{lake}/ml", "rain_prediction").select(*DAY_KEY, LABEL)
    return report.select(*DAY_KEY, "avg_temperature", *_AIR_AND_RAIN_COLUMNS).join(
        labels, DAY_KEY
    )


def sql_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SQL model that counts flattened weather records and return its output table."""
    flat_columns(load(spark, data_dir, "weather_records")).createOrReplaceTempView(
        WEATHER
    )
    sql_file = MODEL_FILES / "weather_recordings_agg.sql"
    model = Model.from_sql_file(sql_file, make_scratch_path(spark, "silver"))
    return run_models(spark, [model])[model.name]


def sql_model_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three dependent SQL models and return a summary of poor air quality per location."""
    load(spark, data_dir, "pollution_records").createOrReplaceTempView(
        "pollution_records"
    )
    lake = make_scratch_path(spark, "lake")
    layer_by_model = {"air_hours": "silver", "air_days": "gold", "air_summary": "gold"}
    models = [
        Model.from_sql_file(MODEL_FILES / f"{name}.sql", f"{lake}/{layer}")
        for name, layer in layer_by_model.items()
    ]
    return run_models(spark, models)["air_summary"]


def sql_over_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write tables via full refresh, upsert, streaming and scoring, then query all four by name."""
    lake = make_scratch_path(spark, "lake")
    layer_paths = [f"{lake}/{name}" for name in ("silver", "gold", "ml", "stream")]
    silver, gold, ml, stream = layer_paths

    def publish_report_and_forecasts() -> None:
        report = _publish_report(spark, data_dir, gold)
        train_forecaster(report, ml)
        for _ in range(2):
            publish_forecasts(report, ml)

    pollution = [load(spark, data_dir, "pollution_records")]
    batch_filters = build_period_filters("ingested_at", settings.RECORD_LOAD_CUTOFFS)
    run_concurrently(
        spark,
        publish_report_and_forecasts,
        lambda: _upsert_weather(spark, data_dir, f"{silver}/observations"),
        lambda: replay(
            PollutionDeliveries(spark, stream),
            pollution,
            batch_filters,
            f"{lake}/landing",
        ),
    )
    model = Model.from_sql_file(MODEL_FILES / "location_overview.sql", gold)
    run_over_layers(spark, layer_paths, [model])
    return read_table(spark, gold, model.name)


def report_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the report and labels from saved records; return rows incoming files would change."""
    lake = make_scratch_path(spark, "lake")
    gold, ml = f"{lake}/gold", f"{lake}/ml"
    write_table(
        training_table(_publish_report(spark, data_dir, gold)), ml, "rain_prediction"
    )
    saved_feeds = dict(zip(FEEDS, load_feeds(spark, data_dir), strict=True))
    return find_restatements(
        saved_feeds, load(spark, data_dir, "raw_files"), gold, ml, target=gold
    )


def _publish_report(spark: SparkSession, data_dir: str, gold: str) -> DataFrame:
    report = daily_report_from_records(*load_feeds(spark, data_dir))
    return write_table(report, gold, "daily_general_report")


def observation_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the weather records in batches and return the latest version of each observation."""
    return _upsert_weather(spark, data_dir, make_scratch_path(spark, "observations"))


def _upsert_weather(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    measure_cols = alias_columns(
        temp="main.temp", humidity="main.humidity", rain="rain.1h"
    )
    records = load(spark, data_dir, "weather_records").select(
        "path", "dt", "ingestion_id", "ingested_at", *measure_cols
    )
    observations = CurrentObservations(spark, path)
    for batch_filter in build_period_filters(
        "ingested_at", settings.RECORD_LOAD_CUTOFFS
    ):
        observations.upsert(records.filter(batch_filter))
    return observations.table.read().select(
        "location", "dt", *records.drop("dt").columns
    )


def daily_report_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report from older records, merge newer ones and return rows with merge actions."""
    weather, pollution = load_feeds(spark, data_dir)
    is_new = col("ingested_at") >= str(settings.REPORT_BUILT_ON)
    report = StoredReport(spark, make_scratch_path(spark, "report"))
    report.rebuild(weather.filter(~is_new), pollution.filter(~is_new), load=1)
    report.merge(
        (weather, pollution), (weather.filter(is_new), pollution.filter(is_new)), load=2
    )
    return report.changes_of(load=2).select(
        *DAY_KEY, "action", "avg_temperature", "humidity", *_AIR_AND_RAIN_COLUMNS
    )
