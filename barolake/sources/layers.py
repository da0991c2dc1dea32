"""Table I/O for the bronze, silver, gold and ml layers, each a directory of tables.

Full-refresh tables are stored as plain Parquet at ``<name>.parquet``. Tables maintained by merges,
streaming or scoring use :class:`~barolake.sources.versioned.VersionedTable`.
"""

import logging
import re
import uuid
from urllib.parse import quote, unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from barolake.errors import DataError
from barolake.functions.columns import quoted
from barolake.operators.tables import union_by_name
from barolake.session import map_concurrently, empty
from barolake.sources.storage import Storage
from barolake.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

TABLE_SUFFIX = ".parquet"


def _path(layer: str, name: str) -> str:
    """Build a table path, escaping special characters because names can come from data keys."""
    escaped = re.sub(
        r"[/\\:%*?\[\]{}\x00-\x1f]", lambda match: quote(match[0], safe=""), name
    )
    return f"{layer}/{escaped}{TABLE_SUFFIX}"


def write_table(df: DataFrame, layer: str, name: str) -> DataFrame:
    """Overwrite a table and read it back so that downstream steps do not recompute it.

    Data is written to a staging directory first, so the existing table stays readable if the write
    fails. The old table is then moved to ``<layer>/_replaced`` for a retention policy to clean up.
    """
    path = _path(layer, name)
    storage = Storage(df.sparkSession)
    write_id = uuid.uuid4().hex
    staging_path = f"{layer}/_draft-{write_id}"
    df.write.parquet(staging_path)
    if storage.exists(path):
        storage.publish(path, _path(f"{layer}/_replaced/{write_id}", name))
    storage.publish(staging_path, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(tables: dict[str, DataFrame], layer: str) -> dict[str, DataFrame]:
    """Write independent tables concurrently with :func:`write_table`."""
    if not tables:
        return {}
    spark = next(iter(tables.values())).sparkSession
    written = map_concurrently(
        spark, lambda name: write_table(tables[name], layer, name), tables
    )
    return dict(zip(tables, written, strict=True))


def get_versioned_table(
    spark: SparkSession, layer: str, name: str, *partition_by: str
) -> VersionedTable:
    """Return a versioned table in ``layer`` for partition-level updates."""
    return VersionedTable(spark, _path(layer, name), partition_by)


def read_table(spark: SparkSession, layer: str, name: str) -> DataFrame:
    """Read a table's current snapshot, dropping partition columns prefixed with ``_``."""
    path = _path(layer, name)
    if not Storage(spark).exists(path):
        path = path.removesuffix(TABLE_SUFFIX)
    table = VersionedTable.at(spark, path)
    if table is None:
        return spark.read.parquet(_path(layer, name))
    return table.read().drop(
        *(column for column in table.partition_by if column[0] == "_")
    )


def list_tables(spark: SparkSession, layer: str) -> list[str]:
    """List the names of the tables in a layer's directory."""
    entries = Storage(spark).names(layer)
    tables = (
        e
        for e in entries
        if e.endswith(TABLE_SUFFIX) or VersionedTable.at(spark, f"{layer}/{e}")
    )
    return list(
        dict.fromkeys(unquote(entry.removesuffix(TABLE_SUFFIX)) for entry in tables)
    )


def import_tables(
    spark: SparkSession, layer: str, strict: bool = False
) -> dict[str, DataFrame | None]:
    """Register each table in a layer as a temporary view with the same name.

    Unreadable tables are skipped with a warning and map to ``None``, or raise if ``strict`` is set.
    """

    def register_view(name: str) -> DataFrame | None:
        try:
            df = read_table(spark, layer, name)
        except (PySparkException, Py4JJavaError) as error:
            if strict:
                raise DataError(f"Table {name!r} in {layer} is unreadable") from error
            log.warning("Skipping unreadable table %r in %s", name, layer)
            spark.catalog.dropTempView(name)
            return None
        df.createOrReplaceTempView(quoted(name))
        return df

    names = list_tables(spark, layer)
    return dict(zip(names, map_concurrently(spark, register_view, names), strict=True))


def describe_tables(
    spark: SparkSession, tables: dict[str, DataFrame | None]
) -> DataFrame:
    """Report the status, row count and column count of each table from :func:`import_tables`."""

    def describe_table(name: str) -> DataFrame:
        name_col = lit(name).alias("table_name")
        if tables[name] is None:
            return spark.range(1).select(name_col, lit("skipped").alias("status"))
        view = spark.table(quoted(name))
        return view.select(
            name_col,
            lit("loaded").alias("status"),
            count("*").alias("row_count"),
            lit(len(view.columns)).alias("column_count"),
        )

    schema = "table_name string, status string, row_count bigint, column_count int"
    return union_by_name([empty(spark, schema), *map(describe_table, tables)])
