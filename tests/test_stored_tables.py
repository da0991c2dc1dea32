"""Test in-place table updates: atomic commits, upserts and incremental merges."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from barolake.plans.merges import CurrentObservations, StoredReport
from barolake.plans.summaries import SketchStore
from barolake.plans.validation import quarantine_out_of_range
from barolake.sources.layers import read_table
from barolake.sources.versioned import MAX_PIECES, VersionedTable
from tests.samples import at, frame, make_pollution_record, weather
from tests.support import rows


def test_replace_overwrites_only_affected_partitions_with_snapshot_isolation(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path), ["part"])
    schema = "part string, n int"
    table.append(frame(spark, schema, [("a/b", 1), ("c", 2), (None, 3)]))
    snapshot_df = table.read()

    changes_df = frame(spark, schema, [("a/b", 4), (None, 5)])
    table.replace(changes_df.filter("n = 4"), table.partitions_of(changes_df), mark=7)

    assert rows(table.read()) == [("a/b", 4), ("c", 2)]
    assert rows(snapshot_df) == [(None, 3), ("a/b", 1), ("c", 2)]
    assert table.mark == 7
    assert len(table.superseded_folders()) == 2


def test_compaction_merges_appended_files_and_is_visible_to_other_readers(
    spark, tmp_path
):
    writer, reader = (VersionedTable(spark, str(tmp_path)) for _ in range(2))
    for batch_number in (1, 2):
        writer.append(spark.range(batch_number), mark=batch_number)
        assert len(reader.read().inputFiles()) == batch_number
    writer.compact()
    assert len(reader.read().inputFiles()) == 1
    assert (rows(reader.read()), reader.mark) == ([(0,), (0,), (1,)], 2)


def test_manifest_size_stays_bounded_across_repeated_appends(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["day"])
    for batch_number in range(50):
        table.append(
            spark.sql(f"SELECT {batch_number} AS n, 1 AS day"), mark=batch_number
        )
        assert len(table.versions()) < MAX_PIECES
    assert (rows(table.read(), "n"), table.mark) == ([(n,) for n in range(50)], 49)


def test_upsert_keeps_entire_latest_revision_regardless_of_load_order(spark, tmp_path):
    old_record = weather(
        "a", at(1), temp=1.0, mm=1.0, ingested_at="2025-12-02T00:00:00"
    )
    new_record = weather("a", at(1), temp=2.0, ingested_at="2025-12-02T00:00:00.000001")
    observations = CurrentObservations(spark, str(tmp_path))
    for batch in (
        [new_record],
        [old_record, weather("a", at(2), temp=3.0)],
        [],
        [new_record, new_record],
    ):
        observations.upsert(frame(spark, "weather_records", batch))
    assert rows(observations.table.read(), "main.temp", "rain") == [
        (2, None),
        (3, None),
    ]


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    observations = CurrentObservations(spark, str(tmp_path))
    batch_df = frame(spark, "weather_records", [weather("a", at(1))]).repartition(1)
    observations.upsert(batch_df)
    rows_before = rows(observations.table.read())
    with pytest.raises((PySparkException, Py4JJavaError)):
        observations.upsert(
            batch_df.withColumn("source", raise_error("lost").cast("string"))
        )
    assert rows(observations.table.read()) == rows_before


def test_merge_recomputes_only_affected_days_and_is_idempotent(spark, tmp_path):
    def make_feeds(weather_rows, pollution_rows=()):
        tables = {"weather_records": weather_rows, "pollution_records": pollution_rows}
        return tuple(frame(spark, *table) for table in tables.items())

    initial_weather = [weather("a", at(1), mm=1), weather("b", at(1), mm=1)]
    new_weather = [weather("a", at(2))]
    new_pollution = [make_pollution_record(name, at(1)) for name in "aac"]
    report = StoredReport(spark, str(tmp_path))
    report.rebuild(*make_feeds(initial_weather))

    # Include a record that is absent from the increment to detect whether its day is recomputed.
    full_feeds = make_feeds(
        [*initial_weather, *new_weather, weather("b", at(1, 1), mm=5)], new_pollution
    )
    for increment in (
        make_feeds(new_weather, new_pollution),
        make_feeds(new_weather, new_pollution),
        make_feeds([]),
    ):
        report.merge(full_feeds, increment, load=1)
        assert rows(report.changes_of(1), "location", "action", "rain") == [
            ("a", "inserted", None),
            ("a", "updated", 2),
            ("b", "untouched", 1),
        ]


def test_sketch_refresh_preserves_other_days(spark, tmp_path):
    store = SketchStore(spark, str(tmp_path))
    for day, locations in ((1, "ab"), (2, "xyz"), (2, "bcc")):
        weather_df = frame(
            spark, "weather_records", [weather(name, at(day)) for name in locations]
        )
        store.refresh(weather_df, frame(spark, "pollution_records", []))
    totals_df = store.estimates().filter("level = 'all'")
    assert rows(totals_df, "records", "locations", "observations") == [(5, 3, 4)]


def test_record_with_multiple_range_violations_is_quarantined_once(spark, tmp_path):
    records = [
        weather("a", 1, temp=0, mm=-1),
        weather("a", 2, temp=340),
        weather("a", 3, None),
    ]
    violations_df = quarantine_out_of_range(
        {"weather": frame(spark, "weather_records", records)}, str(tmp_path)
    )
    assert rows(violations_df, "field", "value") == [("main.temp", 0), ("rain.1h", -1)]
    assert rows(read_table(spark, str(tmp_path), "weather_quarantined"), "dt") == [(1,)]
    assert rows(read_table(spark, str(tmp_path), "weather_clean"), "dt") == [(2,), (3,)]
