"""Tests for restatements caused by incoming files. All locations and readings are synthetic."""

from functools import partial

from barolake.operators.daily_report import daily_report_from_records
from barolake.operators.rain_labels import training_table
from barolake.plans.restatements import find_restatements
from barolake.session import set_aside
from barolake.sources.layers import write_table
from tests.samples import at, december, files, frame, make_pollution_record, weather
from tests.support import sort_nulls_first, rows, count_rows_read

CHANGE_COLUMNS = "location", "recorded_day", "change_kind", "old_rain", "new_rain"


def publish_baseline_report(spark, tmp_path, weather_records, pollution_records):
    """Publish a baseline report and return a function that finds restatements for incoming files."""
    lake = str(tmp_path)
    stored = {
        "weather": set_aside(frame(spark, "weather_records", weather_records)),
        "air_pollution": set_aside(
            frame(spark, "pollution_records", pollution_records)
        ),
    }
    report_df = write_table(
        daily_report_from_records(*stored.values()), lake, "daily_general_report"
    )
    write_table(training_table(report_df), lake, "rain_prediction")
    return partial(find_restatements, stored, gold=lake, ml=lake, target=lake)


def test_stored_records_are_read_at_most_twice(spark, tmp_path):
    records = [weather("a", at(1, minute / 60), mm=1) for minute in range(3 * 24 * 60)]
    restate = publish_baseline_report(
        spark, tmp_path, records, [make_pollution_record("a", at(1))]
    )
    files_df = files(spark, {"raw/weather/2025-12-02/a.json": [{"dt": at(2)}]})
    assert 0 < count_rows_read(spark, lambda: restate(files_df)) / len(records) < 2.2


def test_mispartitioned_duplicate_and_undated_records_are_restated(spark, tmp_path):
    records = [
        *(weather("a", at(day), mm=1) for day in (1, 2, 2, 3, 5)),
        weather("a", at(2, 5), mm=4, path="raw/weather/2025-12-05/a.json"),
        weather("a", at(1), mm=7) | {"dt": 2**50},
        weather("b", at(1), mm=1),
        weather("b", at(1), mm=2) | {"dt": None},
        weather("b", at(9), mm=3) | {"dt": 2**50},
        weather("c", at(1), mm=1, path=None),
    ]
    restate = publish_baseline_report(
        spark,
        tmp_path,
        records,
        [make_pollution_record("a", at(2)), make_pollution_record("b", at(1))],
    )
    incoming_files = {
        "raw/weather/2025-12-05/a.json": [],
        "raw/weather/2025-12-09/b.json": [],
        "raw/air_pollution/late/b.json": [{"dt": at(1)}] * 2,
        "raw/weather/late/new.json": [{"dt": at(4), "rain": {"1h": "2"}}],
        # This file is intentionally truncated, so it should cause no restatements.
        "raw/weather/2025-12-01/a.json": "[{",
    }
    assert rows(
        restate(files(spark, incoming_files)), *CHANGE_COLUMNS
    ) == sort_nulls_first(
        [
            ("a", december(1), "relabelled", 1, 1),
            ("a", december(2), "restated", 6, 2),
            ("a", december(3), "relabelled", 1, 1),
            ("a", december(5), "removed", 1, None),
            ("b", december(1), "restated", 1, 3),
            ("new", december(4), "added", None, 2),
            # Rows with a null date never match between the old and new reports.
            ("a", None, "removed", 7, None),
            ("a", None, "added", None, 7),
            ("b", None, "removed", 5, None),
            ("b", None, "added", None, 2),
        ]
    )
    assert restate(files(spark, {})).isEmpty()
