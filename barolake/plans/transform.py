"""Transform the bronze layer into the silver, gold and ml layers."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, lit

from barolake.operators.daily_report import daily_report
from barolake.operators.rain_labels import training_table
from barolake.operators.silver import (
    enrich_weather,
    parse_conditions,
    parse_pollution,
    parse_weather,
)
from barolake.operators.tables import union_by_name
from barolake.plans.models import Model, run_models
from barolake.schemas import FEEDS
from barolake.sources.layers import import_tables, list_tables, write_table

log = logging.getLogger(__name__)

UNDATED_RECORDS = "undated_records"

_IS_UNDATED = "recorded_at IS NULL"


def build_standard_models(
    silver: str, gold: str, ml: str, strict: bool = True
) -> list[Model]:
    """Return the six standard models in dependency order."""
    parsers = {
        "weather": parse_weather,
        "weather__weather": parse_conditions,
        "air_pollution": parse_pollution,
    }
    weather, conditions, pollution = (f"{table}_parsed" for table in parsers)
    return [
        *(
            Model(f"{table}_parsed", partial(parse, strict=strict), silver, [table])
            for table, parse in parsers.items()
        ),
        Model("weather_rich", enrich_weather, silver, [weather, conditions]),
        Model("daily_general_report", daily_report, gold, [weather, pollution]),
        Model("rain_prediction", training_table, ml, ["daily_general_report"]),
    ]


def transform(
    spark: SparkSession,
    bronze: str,
    silver: str,
    gold: str,
    ml: str,
    *,
    extra_models: Sequence[Model] = (),
    strict: bool = True,
    preview: bool = False,
) -> dict[str, DataFrame]:
    """Load the readable tables of ``bronze``, then run the standard models and ``extra_models``.

    Every table is fully rebuilt, so rerunning recovers from an interrupted run. Staged strings that
    cannot be cast fail a ``strict`` run. Otherwise they become null, and records whose ``dt`` is
    not a valid timestamp are listed in the ``undated_records`` table under ``silver/_reports``.
    """
    models = build_standard_models(silver, gold, ml, strict)
    observations = (
        {} if strict or preview else {f"{feed}_parsed": Observation() for feed in FEEDS}
    )
    models = [
        _with_undated_count(m, observations[m.name]) if m.name in observations else m
        for m in models
    ]
    tables = run_models(
        spark, [*models, *extra_models], preview, import_tables(spark, bronze)
    )
    if observations:
        has_undated = any(
            observation.get["undated"] for observation in observations.values()
        )
        _report_undated(tables, f"{silver}/_reports", has_undated)
    return tables


def _with_undated_count(model: Model, observation: Observation) -> Model:
    """Wrap ``model`` to count undated records during the write, avoiding an extra scan."""
    undated_count = expr(f"count_if({_IS_UNDATED}) AS undated")
    return replace(
        model,
        build=lambda *inputs: model.build(*inputs).observe(observation, undated_count),
    )


def _report_undated(
    tables: dict[str, DataFrame], reports_dir: str, has_undated: bool
) -> None:
    undated = union_by_name(
        tables[f"{feed}_parsed"]
        .filter(expr(_IS_UNDATED) & lit(has_undated))
        .selectExpr("file_path", f"{feed}_id AS observation")
        for feed in FEEDS
    )
    if has_undated:
        log.warning("Some records have a dt outside the calendar; see %s", reports_dir)
    if has_undated or UNDATED_RECORDS in list_tables(undated.sparkSession, reports_dir):
        write_table(undated, reports_dir, UNDATED_RECORDS)
