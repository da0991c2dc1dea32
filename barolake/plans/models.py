"""Models: named queries that run in order and can read the results of earlier models."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from importlib.resources.abc import Traversable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from barolake.errors import DataError
from barolake.functions.columns import quoted
from barolake.session import map_concurrently, create_isolated_session
from barolake.sources.layers import import_tables, write_table

PREVIEW_ROWS = 20


@dataclass(frozen=True)
class Model:
    """A query that is materialized as the table ``name`` in the ``destination`` layer.

    If ``inputs`` is set, ``build`` receives the tables with those names. Otherwise it receives the
    session and may read any of its views.
    """

    name: str
    build: Callable[..., DataFrame]
    destination: str
    inputs: Sequence[str] | None = None

    @classmethod
    def from_sql_file(cls, path: str | Traversable, destination: str) -> "Model":
        """Create a model from the Spark SQL ``SELECT`` in a file, named after the file's stem."""
        file = Path(path) if isinstance(path, str) else path
        query = file.read_text(encoding="utf-8")
        return cls(Path(file.name).stem, lambda spark: spark.sql(query), destination)


def run_models(
    spark: SparkSession,
    models: Sequence[Model],
    preview: bool = False,
    tables: Mapping[str, DataFrame | None] | None = None,
) -> dict[str, DataFrame]:
    """Overwrite each model's table in order and register it as a view for downstream models.

    Named inputs come from ``tables`` or from earlier models. Consecutive independent models run
    concurrently. Each view reads the written table, so no model is computed twice. With
    ``preview``, the first rows are shown and nothing is written. The first error stops the run.
    """
    # A stale view from an earlier run would hide that a model is listed before its input.
    for model in models:
        spark.catalog.dropTempView(model.name)
    available = {
        name: table for name, table in (tables or {}).items() if table is not None
    }

    def run_model(model: Model) -> DataFrame:
        inputs = (
            [spark]
            if model.inputs is None
            else [available[name] for name in model.inputs]
        )
        result = model.build(*inputs)
        return result if preview else write_table(result, model.destination, model.name)

    for group in _group_independent_models(models):
        missing = {
            name for model in group for name in model.inputs or ()
        } - available.keys()
        if missing:
            raise DataError(
                f"Models need tables that are absent or unreadable: {sorted(missing)}"
            )
        for model, result in zip(
            group, map_concurrently(spark, run_model, group), strict=True
        ):
            if preview:
                result.show(PREVIEW_ROWS)
            result.createOrReplaceTempView(quoted(model.name))
            available[model.name] = result
    return {model.name: available[model.name] for model in models}


def run_over_layers(
    spark: SparkSession,
    layers: Sequence[str],
    models: Sequence[Model],
    preview: bool = False,
    strict: bool = False,
) -> dict[str, DataFrame]:
    """Run models in an isolated session with only the current rows of the tables in ``layers``."""
    session = create_isolated_session(spark)
    tables = {}
    for layer in layers:
        tables |= import_tables(session, layer, strict)
    return run_models(session, models, preview, tables)


def _group_independent_models(models: Sequence[Model]) -> list[list[Model]]:
    """Group consecutive models that do not depend on each other."""
    groups: list[list[Model]] = []
    for model in models:
        if (
            not groups
            or model.inputs is None
            or any(m.name in model.inputs for m in groups[-1])
        ):
            groups.append([])
        groups[-1].append(model)
    return groups
