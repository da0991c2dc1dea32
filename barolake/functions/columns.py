"""Small helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote ``name`` with backticks so dots are not parsed as struct field access."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each column to its keyword argument name."""
    return [column(value).alias(name) for name, value in columns.items()]


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a single-row generator to avoid recomputing it. Use in a ``select``.

    The optimizer inlines a regular expression column into every filter that references it and
    pushes those filters below a repartition. It does neither with a generator's output.
    """
    return explode(array(expr))
