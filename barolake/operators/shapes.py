"""Schema inference for JSON records.

Records are not sampled, because a key that appears only once still becomes a column. Each record
is first reduced to its structural outline. A feed has few distinct outlines, and only those are
parsed.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    count,
    countDistinct,
    expr,
    lit,
    substr,
    transform,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from barolake.errors import DataError
from barolake.functions.json_text import outline, outline_json_type
from barolake.functions.keys import extract_day_folder
from barolake.session import checkpoint

SEPARATOR = "__"

# More key paths than this indicates dynamic keys, such as IDs, which are unsuitable as columns.
MAX_KEY_PATHS = 20_000

_LEVELS_PER_PASS = 6
_HAS_CHILDREN = "left(node, 1) IN ('{', '[') AND node NOT IN ('{}', '[]')"
_CHILDREN_OR_SELF = f"""
    inline(CASE
        WHEN ({_HAS_CHILDREN}) IS NOT TRUE THEN array(struct(keys, node))
        WHEN left(node, 1) = '[' THEN transform(
            from_json(node, 'array<string>'),
            child -> struct(array_append(keys, string(NULL)) AS keys, child AS node))
        ELSE transform(
            map_entries(from_json(node, 'map<string, string>')),
            child -> struct(array_append(keys, child.key) AS keys, child.value AS node))
    END)
"""


@dataclass
class Shape:
    """The inferred structure at one path in a feed's records: scalar, object, array or a mix."""

    scalar: bool = False
    fields: dict[str, "Shape"] | None = None
    element: "Shape | None" = None

    @classmethod
    def of(cls, data_type: DataType) -> "Shape":
        """Build a shape from a Spark data type."""
        if isinstance(data_type, StructType):
            return cls(
                fields={field.name: cls.of(field.dataType) for field in data_type}
            )
        if isinstance(data_type, ArrayType):
            return cls(element=cls.of(data_type.elementType))
        return cls(scalar=True)

    @property
    def mixed(self) -> bool:
        """Whether records have conflicting types (scalar, object or array) at this path."""
        return self.scalar + (self.fields is not None) + (self.element is not None) > 1

    @property
    def has_case_twins(self) -> bool:
        """Whether two keys differ only in case, which makes them ambiguous as struct fields."""
        return len({key.lower() for key in self.fields or ()}) < len(self.fields or ())

    @property
    def regular(self) -> bool:
        """Whether structs, arrays and strings can represent this shape at every depth."""
        children = filter(None, [self.element, *(self.fields or {}).values()])
        return not (self.mixed or self.has_case_twins) and all(
            child.regular for child in children
        )

    def add(self, keys: Sequence[str | None], json_type: str) -> None:
        """Record a JSON type at the path ``keys``, where ``None`` denotes an array element."""
        if not keys:
            self._allow(json_type)
        elif keys[0] is None:
            self._allow("array")
            self.element.add(keys[1:], json_type)
        else:
            self._allow("object")
            self.fields.setdefault(keys[0], Shape()).add(keys[1:], json_type)

    def _allow(self, json_type: str) -> None:
        if json_type == "object":
            self.fields = self.fields or {}
        elif json_type == "array":
            self.element = self.element or Shape()
        elif json_type != "null":
            self.scalar = True

    def text_type(self) -> DataType:
        """Return the Spark type for parsing this shape from JSON with all scalars as strings."""
        if self.mixed:
            return VariantType()
        if self.has_case_twins:
            return MapType(StringType(), VariantType())
        if self.fields:
            fields = [
                StructField(key, shape.text_type())
                for key, shape in self.fields.items()
            ]
            return StructType(fields)
        if self.element:
            return ArrayType(self.element.text_type())
        return StringType()


def count_leaves(outlines: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Count the leaf nodes, at any depth, in the ``outline`` column.

    Returns the ``occurrences`` per group, path (``keys``, where null denotes an array element) and
    JSON type (``kind``). Empty objects and arrays count as leaves of their own type.
    """
    nodes = (
        outlines.groupBy(*group_by, col("outline").alias("node"))
        .agg(count("*").alias("occurrences"))
        .withColumn("keys", array().cast("array<string>"))
    )
    while True:
        for _ in range(_LEVELS_PER_PASS):
            nodes = nodes.selectExpr(*group_by, "occurrences", _CHILDREN_OR_SELF)
        nodes = checkpoint(
            nodes.groupBy(*group_by, "keys", "node").agg(
                F.sum("occurrences").alias("occurrences")
            )
        )
        if nodes.filter(_HAS_CHILDREN).isEmpty():
            return nodes.select(
                *group_by,
                "keys",
                outline_json_type("node").alias("kind"),
                "occurrences",
            )


def discover_shapes(
    records: DataFrame, declared_schemas: dict[str, str] | None = None
) -> dict[str, Shape]:
    """Infer the shape of each ``feed``'s records; a feed without records defaults to just ``dt``.

    Fields from ``declared_schemas`` are included even if no record has them.
    """
    outlines = records.withColumn("outline", outline("record"))
    leaves = count_leaves(outlines, ["feed"]).limit(MAX_KEY_PATHS + 1).collect()
    if len(leaves) > MAX_KEY_PATHS:
        raise DataError(
            f"The records have more than {MAX_KEY_PATHS} distinct key paths"
        )
    shapes = defaultdict(lambda: Shape(fields={"dt": Shape(scalar=True)}))
    for feed, schema in (declared_schemas or {}).items():
        shapes[feed] = Shape.of(StructType.fromDDL(schema))
    for feed, keys, json_type, _ in leaves:
        shapes[feed].add(keys, json_type)
    return shapes


def discover_leaf_paths(outlines: DataFrame) -> DataFrame:
    """List each feed's leaf paths with their JSON types and where they occur, to show schema drift.

    A path joins its keys with ``__`` and marks each array with ``[]``, as in ``events[]__name``.
    """
    segments = transform(
        "keys", lambda key: coalesce(concat(lit(SEPARATOR), key), lit("[]"))
    )
    leaf_path = substr(array_join(segments, ""), lit(len(SEPARATOR) + 1))
    type_counts = [
        expr(f"sum(if(kind = '{json_type}', occurrences, 0)) AS {json_type}s")
        for json_type in ("number", "string", "boolean", "null")
    ]
    return (
        count_leaves(outlines, ["feed", "path"])
        .filter("kind NOT IN ('object', 'array')")
        .groupBy("feed", leaf_path.alias("leaf_path"))
        .agg(
            *type_counts,
            countDistinct("path").alias("files"),
            F.min(extract_day_folder("path")).alias("first_folder"),
            F.max(extract_day_folder("path")).alias("last_folder"),
        )
    )
