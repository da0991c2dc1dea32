"""Detect how newly delivered and reloaded files would change the published report and labels."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct

from barolake.functions.keys import extract_location
from barolake.operators.daily_report import DAY_KEY, daily_report
from barolake.operators.flatten import select_declared_fields, flat_columns
from barolake.operators.joins import join_aggregate, split_by_key_bitmap
from barolake.operators.rain_labels import LABEL, label_days
from barolake.operators.raw_files import (
    VALID,
    validate_files,
    explode_file_entries,
    filter_by_feeds,
)
from barolake.operators.records import with_location
from barolake.operators.silver import MEASURES, observations
from barolake.operators.tables import union_by_name
from barolake.schemas import FEED_READINGS_SCHEMAS, FEEDS
from barolake.session import cached, checkpoint, set_aside
from barolake.sources.layers import read_table, write_table

RESTATEMENTS = "report_restatements"

# Absolute tolerance within which two values of a measure are considered equal.
TOLERANCE = 0.0001


def find_restatements(
    saved: dict[str, DataFrame], files: DataFrame, gold: str, ml: str, target: str
) -> DataFrame:
    """Write to ``target`` the days that are added, removed, restated or relabelled by ``files``.

    ``saved`` holds each feed's records, from which the tables in ``gold`` and ``ml`` were built.
    Only days that gain or lose a record are recomputed. Other days at the same locations keep their
    published measures, but their labels are recomputed because a label depends on the next day.
    """
    spark = files.sparkSession
    valid_files = validate_files(filter_by_feeds(files, FEEDS)).filter(
        col("status") == VALID
    )
    with cached(explode_file_entries(valid_files, numbers_as_text=True)) as entries:
        paths = set_aside(entries.select("feed", "path").distinct())
        raw_records = entries.filter("record IS NOT NULL")
        parsed = (
            select_declared_fields(
                _filter_by_feed(raw_records, feed), FEED_READINGS_SCHEMAS[feed]
            )
            for feed in FEEDS
        )
        incoming_records = checkpoint(_hours(parsed))
    affected_locations = paths.select(
        extract_location("path").alias("location")
    ).distinct()

    def get_replaced_records(feed: str) -> DataFrame:
        candidates, _ = split_by_key_bitmap(
            with_location(saved[feed]), affected_locations, ["location"]
        )
        return candidates.join(_filter_by_feed(paths, feed), "path", "left_semi")

    # A record's date may differ from its directory's, so derive affected days from the records.
    affected_days = set_aside(
        _hours(map(get_replaced_records, FEEDS))
        .union(incoming_records)
        .select(*DAY_KEY)
        .distinct()
    )
    candidate_records, _ = split_by_key_bitmap(
        _hours(saved[feed] for feed in FEEDS), affected_days, DAY_KEY
    )
    merged_records = checkpoint(
        join_aggregate(candidate_records, paths, ["feed", "path"], "left_anti")
    ).union(incoming_records)
    recomputed = daily_report(
        *(_filter_by_feed(merged_records, feed) for feed in FEEDS)
    )

    old_report = read_table(spark, gold, "daily_general_report").join(
        affected_locations, "location", "left_semi"
    )
    labels = read_table(spark, ml, "rain_prediction").select(*DAY_KEY, LABEL)
    unchanged = join_aggregate(old_report, affected_days, DAY_KEY, "left_anti")
    new_report = label_days(
        unchanged.unionByName(
            join_aggregate(recomputed, affected_days, DAY_KEY, "left_semi")
        )
    )
    changes = _diff_reports(
        old_report.join(labels, DAY_KEY, "left"),
        new_report,
        old_report.drop(*DAY_KEY).columns,
    )
    return write_table(changes, target, RESTATEMENTS)


def _filter_by_feed(df: DataFrame, feed: str) -> DataFrame:
    return df.filter(col("feed") == feed)


def _hours(feed_dfs: Iterable[DataFrame]) -> DataFrame:
    """Flatten, cast and union records given in ``FEEDS`` order, with their file paths and dates."""
    typed = union_by_name(
        observations(flat_columns(df), feed).select(
            lit(feed).alias("feed"), "path", "location", "recorded_at", *MEASURES[feed]
        )
        for feed, df in zip(FEEDS, feed_dfs, strict=True)
    )
    return typed.withColumn("recorded_day", expr("date(recorded_at)"))


def _diff_reports(old: DataFrame, new: DataFrame, measures: list[str]) -> DataFrame:
    def has_changed(name: str) -> Column:
        before, after = (col(side)[name].cast("double") for side in ("old", "new"))
        return coalesce(
            F.abs(before - after) > TOLERANCE, before.isNull() != after.isNull()
        )

    old, new = (
        df.select(*DAY_KEY, struct(*measures, LABEL).alias(side))
        for side, df in (("old", old), ("new", new))
    )
    change_kind_sql = f"""
        CASE WHEN old IS NULL THEN 'added'
             WHEN new IS NULL THEN 'removed'
             WHEN changed_measures > 0 THEN 'restated'
             WHEN NOT old.{LABEL} <=> new.{LABEL} THEN 'relabelled' END
    """
    return (
        old.join(new, DAY_KEY, "full")
        .withColumn(
            "changed_measures", sum(has_changed(name).cast("int") for name in measures)
        )
        .selectExpr(
            *DAY_KEY,
            f"{change_kind_sql} AS change_kind",
            "changed_measures",
            *(f"{side}.rain AS {side}_rain" for side in ("old", "new")),
            *(f"{side}.{LABEL} AS {side}_label" for side in ("old", "new")),
        )
        .filter("change_kind IS NOT NULL")
    )
