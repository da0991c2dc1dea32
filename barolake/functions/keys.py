"""Expressions for building and parsing paths, slugs and keys.

A batch is identified by ``raw/<feed>/<folder>/<location>.json`` regardless of its physical layout,
and this path is the only source of a record's location. These expressions run on every record, so
they favour string splitting over regex matching.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    contains,
    endswith,
    lit,
    lower,
    regexp_extract,
    replace,
    split_part,
    substring_index,
    when,
)

from barolake.functions.columns import ColumnOrName, column

ROOT = "raw"
SUFFIX = ".json"

# Matches the trailing integer of an ID, including the minus sign of pre-1970 timestamps.
_SIGNED_INT_SUFFIX = r"-(-?\d+)\z"


def slug(search_name: ColumnOrName) -> Column:
    """Build a location slug by lowercasing the name and replacing spaces with underscores."""
    return replace(lower(search_name), lit(" "), lit("_"))


def batch_path(feed: ColumnOrName, day: ColumnOrName, location: ColumnOrName) -> Column:
    """Build the batch path for a feed, day and location."""
    base_path = _concat_with_separator("/", lit(ROOT), feed, day, location)
    return concat(base_path, lit(SUFFIX))


def is_batch_path(path: ColumnOrName) -> Column:
    """Check that ``path`` matches ``raw/<feed>/<folder>/<name>.json`` with no empty segments."""
    return column(path).rlike(rf"^{ROOT}/[^/]+/[^/]+/[^/]+\.json\z")


def extract_feed(path: ColumnOrName) -> Column:
    """Extract the feed name from a path under the raw root."""
    return split_part(path, lit("/"), lit(2))


def extract_day_folder(path: ColumnOrName) -> Column:
    """Extract the day folder as a string. A record's event date comes from ``dt`` instead."""
    return split_part(path, lit("/"), lit(3))


def extract_location(path: ColumnOrName, pattern: str | None = None) -> Column:
    """Extract the file name without ``.json``, preserving hyphens, dots and accents.

    For other naming schemes, pass ``pattern`` to return its first capture group, or ``''`` if the
    pattern does not match.
    """
    if pattern is not None:
        return regexp_extract(path, pattern, 1)
    # File names cannot contain a slash, so append one as an end marker.
    file_name = substring_index(path, "/", -1)
    stem = substring_index(concat(file_name, lit("/")), f"{SUFFIX}/", 1)
    # A non-nullable join key avoids an inferred null filter that would evaluate this twice.
    return coalesce(when(endswith(path, lit(SUFFIX)), stem), file_name, lit(""))


def composite_id(*parts: ColumnOrName) -> Column:
    """Concatenate the parts as strings separated by ``-``; null if any part is null."""
    return _concat_with_separator("-", *parts)


def observation_key(location: ColumnOrName, dt: ColumnOrName) -> Column:
    """Build the ``<location>-<dt>`` key that identifies an observation across both feeds."""
    return composite_id(location, dt)


def split_record_id(record_id: ColumnOrName) -> tuple[Column, Column]:
    """Split a ``<path>-<dt>`` ID into its file name and ``dt`` string."""
    name_and_dt = substring_index(record_id, "/", -1)
    dt = when(
        contains(name_and_dt, lit(f"{SUFFIX}--")),
        regexp_extract(name_and_dt, _SIGNED_INT_SUFFIX, 1),
    ).otherwise(substring_index(name_and_dt, "-", -1))
    file_name = replace(concat(name_and_dt, lit("/")), concat(lit("-"), dt, lit("/")))
    return file_name, dt


def _concat_with_separator(separator: str, *parts: ColumnOrName) -> Column:
    separator_col = lit(separator)
    exprs = [
        expr for part in parts for expr in (separator_col, column(part).cast("string"))
    ]
    return concat(*exprs[1:])
