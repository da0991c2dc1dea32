"""Validate raw files, given as rows of ``path`` and ``content``, and extract their records.

A file is valid if its path is ``raw/<feed>/<folder>/<name>.json`` and its content is a JSON array
of objects that each have an integer ``dt``. Files are never partially loaded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    arrays_zip,
    col,
    explode,
    from_json,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    size,
    when,
)

from barolake.functions.columns import evaluate_once, alias_columns
from barolake.functions.json_text import (
    is_valid_parse,
    outline,
    parse_strictly,
    parsed_value,
    split_array,
)
from barolake.functions.keys import ROOT, extract_feed, is_batch_path

VALID = "sound"
IGNORED = "ignored"

RECORD_TIMES_SCHEMA = "array<struct<dt: bigint>>"


def times_if_complete(records: Column) -> Column:
    """Return the ``dt`` values parsed with :data:`RECORD_TIMES_SCHEMA`, or null if any is missing."""
    times = records["dt"]
    return when(size(array_compact(times)) == size(times), times)


def filter_by_feeds(files: DataFrame, feeds: Sequence[str]) -> DataFrame:
    """Keep the files under the folders of ``feeds``, using a predicate that is pushed down to the scan."""
    predicate = lit(False)
    for feed in feeds:
        predicate |= col("path").startswith(f"{ROOT}/{feed}/")
    return files.filter(predicate)


def validate_files(files: DataFrame) -> DataFrame:
    """Add each file's ``status`` and, if it is valid, the ``times`` of its records.

    The status is the first match among ``ignored`` (not a batch path), ``malformed``,
    ``not_array``, ``bad_record`` and ``sound`` (valid). Only invalid files are parsed a second
    time, to classify the error.
    """
    content = when(is_batch_path("path"), col("content"))
    status = (
        when(isnotnull("times"), VALID)
        .when(~is_batch_path("path"), IGNORED)
        .when(~is_valid_parse(parse_strictly("content", "string")), "malformed")
        .when(~col("content").rlike(r"^\s*+\["), "not_array")
        .otherwise("bad_record")
    )
    return (
        files.withColumn(
            "attempt", evaluate_once(parse_strictly(content, RECORD_TIMES_SCHEMA))
        )
        .withColumn("times", times_if_complete(parsed_value(col("attempt"))))
        .select("path", "content", "times", status.alias("status"))
    )


def get_rejected_files(validated: DataFrame) -> DataFrame:
    """Return the batch files that failed validation, with their status and content."""
    return validated.filter(~col("status").isin(VALID, IGNORED)).select(
        "path", "status", "content"
    )


def get_file_statuses(validated: DataFrame) -> DataFrame:
    """Return each file's status, with record and distinct timestamp counts for valid files."""
    return validated.selectExpr(
        "path",
        "status",
        "bigint(array_size(times)) AS records",
        "bigint(array_size(array_distinct(times))) AS distinct_times",
    )


def file_records(validated: DataFrame, numbers_as_text: bool = False) -> DataFrame:
    """Explode valid files into one row per record: ``feed``, ``path``, ``dt`` and ``record`` JSON.

    With ``numbers_as_text``, numbers are quoted so that later parsing preserves their original text.
    """
    zipped = _zip_times_with_records(numbers_as_text)
    return validated.select(extract_feed("path").alias("feed"), "path", inline(zipped))


def explode_file_entries(
    validated: DataFrame, numbers_as_text: bool = False
) -> DataFrame:
    """Explode like :func:`file_records`, adding ``status`` and one row per file without records.

    Invalid files keep their ``content``, so one pass serves both loading and quarantine.
    """
    content = when(isnull("times"), col("content")).alias("content")
    entries = inline_outer(_zip_times_with_records(numbers_as_text))
    return validated.select(
        extract_feed("path").alias("feed"), "path", "status", content, entries
    )


def _zip_times_with_records(numbers_as_text: bool) -> Column:
    records = when(isnotnull("times"), split_array("content", numbers_as_text))
    return arrays_zip(col("times").alias("dt"), records.alias("record"))


def extract_record_outlines(validated: DataFrame) -> DataFrame:
    """Return the ``feed``, ``path`` and ``outline`` of each record in the valid files."""
    outlines = when(isnotnull("times"), from_json(outline("content"), "array<string>"))
    return validated.select(
        *alias_columns(
            feed=extract_feed("path"), path="path", outline=explode(outlines)
        )
    )
