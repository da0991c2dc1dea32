"""Flatten nested records into parent and child tables.

Each scalar outside an array becomes a column named after its key path, e.g. ``a__b__c``. Each array
becomes a child table ``<parent>__<keys>`` with one row per element and a ``parent_id``. Every table
is a projection of the input with one explode per array level, so no shuffle is needed.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit
from pyspark.sql.types import StructType

from barolake.errors import ColumnClashError
from barolake.functions.columns import sql_string_literal, quoted
from barolake.functions.keys import composite_id
from barolake.operators.shapes import SEPARATOR, Shape, discover_shapes
from barolake.operators.tables import TRUE_NAME, union_by_name
from barolake.runs import Run
from barolake.schemas import FEED_RECORD_SCHEMAS

KeyPath = tuple[str, ...]

RECORD_ID_COLUMNS = ("path", "dt")
PARENT_ID = "parent_id"
SCALAR_ELEMENT = "value"
AUDIT_COLUMNS = ("staged_id", "staged_at")


@dataclass(frozen=True)
class _LeafField:
    """A scalar or array field: its key path, SQL expression and, for arrays, element shape."""

    keys: KeyPath
    value: str
    element: Shape | None = None

    @property
    def name(self) -> str:
        return SEPARATOR.join(self.keys) if self.keys else SCALAR_ELEMENT


def flatten(
    records: DataFrame, table_name: str, id_columns: Sequence[str] = RECORD_ID_COLUMNS
) -> dict[str, DataFrame]:
    """Flatten struct and array columns into parent and child tables, preserving leaf types."""
    packed = records.selectExpr("struct(*) AS record")
    return flatten_parsed(packed, table_name, Shape.of(records.schema), id_columns)


def flatten_json(
    records: DataFrame,
    feeds: Sequence[str],
    id_columns: Sequence[str] = RECORD_ID_COLUMNS,
    position_column: str | None = None,
) -> dict[str, DataFrame]:
    """Flatten the JSON records of ``feeds`` into tables of string columns.

    ``records`` must have ``feed``, ``path`` and ``record`` (JSON) columns. It should be cached,
    because inferring the feeds' shapes triggers a Spark job.
    """
    shapes = discover_shapes(records, FEED_RECORD_SCHEMAS)
    tables: dict[str, DataFrame] = {}
    for feed in feeds:
        parsed = parse_feed(records, feed, shapes[feed])
        tables |= flatten_parsed(
            parsed, feed, shapes[feed], id_columns, position_column
        )
    return tables


def flat_columns(records: DataFrame) -> DataFrame:
    """Return only the parent table of :func:`flatten`: one column per scalar outside arrays."""
    packed = records.selectExpr("struct(*) AS record")
    return _select_sorted_columns(
        packed,
        _get_scalar_columns(
            _iter_leaf_fields("record", Shape.of(records.schema)), taken=[]
        ),
    )


def parse_feed(records: DataFrame, feed: str, shape: Shape) -> DataFrame:
    """Parse a feed's ``record`` JSON into a struct matching ``shape``, keeping ``path``.

    Scalars are read as strings. Numbers keep their original formatting if quoted beforehand.
    """
    parsed = from_json("record", shape.text_type(), {"mode": "FAILFAST"})
    return records.filter(col("feed") == feed).select("path", parsed.alias("record"))


def select_declared_fields(
    records: DataFrame, schema: str, keep: str = "path"
) -> DataFrame:
    """Select the ``keep`` column and the ``schema`` fields, parsed from ``record`` as strings.

    Undeclared JSON keys are ignored, and missing objects and arrays are null.
    """
    parsed = from_json("record", Shape.of(StructType.fromDDL(schema)).text_type())
    return records.select(keep, parsed.alias("record")).select(keep, "record.*")


def flatten_parsed(
    parsed: DataFrame,
    table_name: str,
    shape: Shape,
    id_columns: Sequence[str] = RECORD_ID_COLUMNS,
    position_column: str | None = None,
) -> dict[str, DataFrame]:
    """Flatten the ``record`` struct into the parent table ``table_name`` and its child tables.

    Other columns of ``parsed``, such as ``path``, pass through to the parent. A record's id is its
    flattened ``id_columns`` joined with ``-``; an element's id is ``<parent_id>-<position>``. Child
    tables include the position only if ``position_column`` is set. Arrays nested directly in arrays
    are skipped because they have no key to derive a table name from.

    Raises :class:`ColumnClashError` if two key paths produce the same column or table name.
    """

    def iter_table_fragments(
        df: DataFrame,
        key_path: KeyPath,
        shape: Shape,
        extra_columns: dict[str, str],
        id_parts: list[str] | None,
    ) -> Iterator[tuple[KeyPath, DataFrame]]:
        fields = list(_iter_leaf_fields("record", shape))
        columns = extra_columns | _get_scalar_columns(fields, taken=list(extra_columns))
        yield key_path, _select_sorted_columns(df, columns)

        for array in (field for field in fields if field.element and field.keys):
            row_id = composite_id(
                *map(F.expr, id_parts or [columns[name] for name in id_columns])
            )
            elements = df.select(
                row_id.alias(PARENT_ID),
                F.expr(f"posexplode({array.value}) AS (position, record)"),
            )
            yield from iter_table_fragments(
                elements,
                key_path + array.keys,
                array.element,
                child_columns,
                element_id_parts,
            )

    passthrough_columns = {
        name: quoted(name) for name in parsed.columns if name != "record"
    }
    element_id_parts = [PARENT_ID, "position"]
    child_columns = {PARENT_ID: PARENT_ID}
    if position_column:
        child_columns[position_column] = "string(position)"

    # A key that is an object in some records and an array in others can produce multiple fragments
    # of the same child table.
    tables = defaultdict(list)
    for key_path, fragment in iter_table_fragments(
        parsed, (table_name,), shape, passthrough_columns, None
    ):
        tables[key_path].append(fragment)
    _require_unique_names(map(SEPARATOR.join, tables), "table")
    return {
        SEPARATOR.join(key_path): union_by_name(fragments)
        for key_path, fragments in tables.items()
    }


def _iter_leaf_fields(
    expr: str, shape: Shape, key_path: KeyPath = ()
) -> Iterator[_LeafField]:
    if shape.mixed:
        yield from _iter_variant_leaf_fields(expr, shape, key_path)
    elif shape.has_case_twins:
        for key, field in shape.fields.items():
            yield from _iter_variant_leaf_fields(
                f"{expr}[{sql_string_literal(key)}]", field, (*key_path, key)
            )
    elif shape.fields is not None:
        for key, field in shape.fields.items():
            yield from _iter_leaf_fields(
                f"{expr}.{quoted(key)}", field, (*key_path, key)
            )
    elif key_path or shape.scalar:
        yield _LeafField(key_path, expr, shape.element)


def _iter_variant_leaf_fields(
    variant: str, shape: Shape, key_path: KeyPath
) -> Iterator[_LeafField]:
    """Yield leaf fields for each type a variant may hold; they are null in rows of another type."""
    json_expr = f"to_json({variant})"
    if shape.scalar:
        yield _LeafField(
            key_path,
            f"if(left({json_expr}, 1) IN ('{{', '['), NULL, string({variant}))",
        )
    for bracket, nested_shape in (
        ("{", Shape(fields=shape.fields)),
        ("[", Shape(element=shape.element)),
    ):
        if nested_shape.fields or nested_shape.element:
            matching_json = f"if(left({json_expr}, 1) = '{bracket}', {json_expr}, NULL)"
            schema = sql_string_literal(nested_shape.text_type().json())
            yield from _iter_leaf_fields(
                f"from_json({matching_json}, {schema})", nested_shape, key_path
            )


def _get_scalar_columns(
    fields: Iterable[_LeafField], taken: list[str]
) -> dict[str, str]:
    """Map scalar column names to SQL, coalescing scalar array elements with any ``value`` key."""
    scalars = [field for field in fields if field.element is None]
    _require_unique_names(
        taken + [field.name for field in scalars if field.keys], "column"
    )
    columns: dict[str, str] = {}
    for field in scalars:
        existing = columns.get(field.name)
        columns[field.name] = (
            f"coalesce({existing}, {field.value})" if existing else field.value
        )
    return columns


def _select_sorted_columns(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Select ``columns`` sorted by name, so column order does not depend on record order.

    Spark cannot store names that differ only in case. The name closest to lowercase is kept; the
    others get a numeric suffix and store their original name in column metadata.
    """
    name_counts: Counter[str] = Counter()
    selected = []
    for name in sorted(columns, reverse=True):
        name_counts[name.lower()] += 1
        if name_counts[name.lower()] == 1:
            selected.append(F.expr(f"{columns[name]} AS {quoted(name)}"))
        else:
            suffixed_name = f"{name}~{name_counts[name.lower()]}"
            selected.append(
                F.expr(columns[name]).alias(suffixed_name, metadata={TRUE_NAME: name})
            )
    return df.select(*reversed(selected))


def _require_unique_names(names: Iterable[str], kind: str) -> None:
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise ColumnClashError(
            f"More than one key gives the {kind} name {duplicates[0]!r}"
        )


def with_audit_columns(
    df: DataFrame, run: Run, column_names: tuple[str, str] = AUDIT_COLUMNS
) -> DataFrame:
    """Add the run's id and ISO start time as the two columns in ``column_names``."""
    _require_unique_names(map(str.lower, [*df.columns, *column_names]), "column")
    id_column, time_column = column_names
    return df.withColumns(
        {id_column: lit(run.id), time_column: lit(run.started_at.isoformat())}
    )
