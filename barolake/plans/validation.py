"""Jobs that quarantine invalid values before they reach the models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barolake.errors import raise_if_not_empty
from barolake.operators.flatten import select_declared_fields, flat_columns
from barolake.operators.quality import (
    try_cast_measures,
    is_out_of_range,
    find_range_violations,
    summarize_casts,
)
from barolake.operators.raw_files import validate_files, file_records, filter_by_feeds
from barolake.operators.tables import union_by_name
from barolake.schemas import FEED_READINGS_SCHEMAS
from barolake.session import checkpoint
from barolake.sources.layers import write_table, write_tables

FAILED_VALUES = "failed_values"


def quarantine_out_of_range(feeds: dict[str, DataFrame], output_dir: str) -> DataFrame:
    """Write each feed's records to ``<feed>_clean`` or ``<feed>_quarantined`` in ``output_dir``.

    A record with any physically impossible reading is quarantined exactly once. Returns the range
    violations, and raises if the total output row count differs from the input row count.
    """
    outputs = {}
    for feed, records in feeds.items():
        outputs[f"{feed}_clean"] = records.filter(~is_out_of_range(feed))
        outputs[f"{feed}_quarantined"] = records.filter(is_out_of_range(feed))
    written = write_tables(outputs, output_dir)

    signed_counts = [
        table.selectExpr("count(*) AS records") for table in feeds.values()
    ]
    signed_counts += [
        table.selectExpr("-count(*) AS records") for table in written.values()
    ]
    count_diff = union_by_name(signed_counts).agg(F.sum("records").alias("lost"))
    raise_if_not_empty(
        count_diff.filter("lost != 0"), "Clean and quarantined records do not add up"
    )

    return union_by_name(
        find_range_violations(written[f"{feed}_quarantined"], feed) for feed in feeds
    )


def validate_casts(
    files: DataFrame, quarantine_dir: str, strict: bool = False
) -> DataFrame:
    """Check that the measures in ``files`` can be cast to their silver types.

    Values that fail the cast are written, with their path, ``dt`` and column, to the
    ``failed_values`` table in ``quarantine_dir``; with ``strict`` the job then fails. Returns the
    cast outcome counts for each measure.
    """

    def try_cast_feed(feed: str) -> DataFrame:
        records = file_records(
            validate_files(filter_by_feeds(files, [feed])), numbers_as_text=True
        )
        return try_cast_measures(
            flat_columns(select_declared_fields(records, FEED_READINGS_SCHEMAS[feed])),
            feed,
        )

    cast_summary = checkpoint(
        summarize_casts(union_by_name(map(try_cast_feed, FEED_READINGS_SCHEMAS)))
    )
    failures = cast_summary.filter("failure IS NOT NULL").selectExpr(
        "feed", "column_name", "failure.*", "failed AS occurrences"
    )
    write_table(failures, quarantine_dir, FAILED_VALUES)
    if strict:
        raise_if_not_empty(failures, "A value does not convert to its type")
    sums = [
        F.sum(name).alias(name) for name in ("missing", "converted", "failed", "total")
    ]
    return cast_summary.groupBy("feed", "column_name").agg(*sums)
