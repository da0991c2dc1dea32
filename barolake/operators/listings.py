"""Inventory of raw storage based on path listings, without reading any files."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    date_add,
    date_sub,
    explode,
    expr,
    lead,
    lit,
    when,
)

from barolake.functions.columns import alias_columns
from barolake.functions.keys import (
    ROOT,
    SUFFIX,
    extract_feed,
    extract_day_folder,
    is_batch_path,
    extract_location,
    slug,
)
from barolake.functions.times import parse_day


def saved_days(listing: DataFrame) -> DataFrame:
    """Return the first day, last day and day directory count per destination and endpoint."""
    is_day_folder = col("path").rlike(rf"^{ROOT}/[^/]+/[^/]+\z")
    return (
        listing.filter(col("is_directory") & is_day_folder)
        .select(
            "destination",
            *alias_columns(
                endpoint=extract_feed("path"), day=parse_day(extract_day_folder("path"))
            ),
        )
        .filter("day IS NOT NULL")
        .groupBy("destination", "endpoint")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").alias("saved_days"),
        )
    )


def get_resume_days(listing: DataFrame) -> DataFrame:
    """Return each destination's resume day: the day after its endpoints' earliest ``last_day``."""
    resume_day = date_add(F.min("last_day"), 1).alias("resume_day")
    return saved_days(listing).groupBy("destination").agg(resume_day)


def list_saved_batches(listing: DataFrame) -> DataFrame:
    """Return each batch file's endpoint, day and location, ignoring empty and ``.tmp`` files."""
    batch_columns = alias_columns(
        endpoint=extract_feed("path"),
        day=parse_day(extract_day_folder("path")),
        location=extract_location("path"),
    )
    return (
        listing.filter(
            expr("NOT is_directory AND size_bytes > 0") & is_batch_path("path")
        )
        .select(*batch_columns)
        .filter("day IS NOT NULL")
    )


def find_missing_ranges(
    listing: DataFrame,
    locations: DataFrame,
    endpoints: Sequence[str],
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Find date ranges with no batch for each of the given locations and endpoints.

    ``start_date`` and ``end_date`` are inclusive. To avoid generating every expected date, each
    series gets a sentinel date just outside both bounds, and gaps are detected between adjacent
    rows.
    """
    sentinel_dates = lit([start_date - timedelta(days=1), end_date + timedelta(days=1)])
    expected = (
        locations.select(slug("search_name").alias("location"))
        .distinct()
        .withColumn("endpoint", explode(lit(list(endpoints)).cast("array<string>")))
        .select("*", explode(sentinel_dates).alias("day"), lit(True).alias("is_marker"))
    )
    day_window = Window.partitionBy("endpoint", "location").orderBy("day")
    return (
        list_saved_batches(listing)
        .filter(col("day").between(start_date, end_date))
        .unionByName(expected, allowMissingColumns=True)
        .select(
            "endpoint",
            "location",
            date_add("day", 1).alias("first_day"),
            date_sub(lead("day").over(day_window), 1).alias("last_day"),
            F.max("is_marker").over(day_window).alias("is_expected"),
        )
        .filter("is_expected AND first_day <= last_day")
        .selectExpr(
            "* EXCEPT (is_expected)", "datediff(last_day, first_day) + 1 AS days"
        )
    )


def reconcile_destinations(listing: DataFrame, left: str, right: str) -> DataFrame:
    """Find JSON files that are missing from one destination or have unknown or mismatched sizes."""
    in_left = col("destination") == left
    in_right = col("destination") == right
    problem = (
        when(~col("in_other"), f"only_{left}")
        .when(~col("in_one"), f"only_{right}")
        .when(expr("one_bytes IS NULL OR other_bytes IS NULL"), "size_unknown")
        .when(expr("one_bytes != other_bytes"), "size_differs")
    )
    return (
        listing.filter(
            (in_left | in_right) & ~col("is_directory") & col("path").endswith(SUFFIX)
        )
        .groupBy("path")
        .agg(
            bool_or(in_left).alias("in_one"),
            bool_or(in_right).alias("in_other"),
            F.max(when(in_left, col("size_bytes"))).alias("one_bytes"),
            F.max(when(in_right, col("size_bytes"))).alias("other_bytes"),
        )
        .select(
            "path",
            problem.alias("problem"),
            col("one_bytes").alias(f"{left}_bytes"),
            col("other_bytes").alias(f"{right}_bytes"),
        )
        .filter("problem IS NOT NULL")
    )
