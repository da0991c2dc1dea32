"""Tests for the semantics of the standard models and for model execution."""

import logging
from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException

from barolake.errors import DataError
from barolake.operators.daily_report import daily_report_from_records
from barolake.operators.rain_labels import training_table
from barolake.plans.models import Model, run_models, run_over_layers
from barolake.plans.transform import transform
from barolake.sources.layers import (
    describe_tables,
    import_tables,
    read_table,
    write_table,
)
from barolake.sources.versioned import VersionedTable
from tests.samples import (
    at,
    december,
    frame,
    make_pollution_record,
    weather,
    write_files,
)
from tests.support import rows


def report(spark, weather_rows, pollution_rows=()):
    return daily_report_from_records(
        frame(spark, "weather_records", weather_rows),
        frame(spark, "pollution_records", pollution_rows),
    )


def test_missing_rain_stays_null_and_wind_direction_uses_arithmetic_mean(spark):
    records = [
        weather("a", at(1, hour), wind={"deg": deg})
        for hour, deg in enumerate((350, 10))
    ]
    assert rows(report(spark, records), "rain", "max_rain", "degrees") == [
        (None, None, 180)
    ]


def test_duplicate_join_keys_fan_out_and_unmatched_pollution_is_dropped(spark):
    report_df = report(
        spark,
        [
            weather("a", at(1, 0), mm=1),
            weather("a", at(1, 1), mm=4),
            weather("b", at(1)),
        ],
        [
            make_pollution_record("a", at(1, hour), aqi)
            for hour, aqi in ((0, 1), (0, 2), (5, 5))
        ],
    )
    assert rows(report_df, "location", "rain", "air_quality_index") == [
        ("a", 6, 1.5),
        ("b", None, None),
    ]


def test_labels_use_next_available_day_and_last_day_defaults_to_dry(spark):
    train_df = training_table(
        report(spark, [weather("a", at(1)), weather("a", at(3), mm=9)])
    )
    assert rows(train_df, "recorded_day", "rain_prediction") == [
        (december(1), "intense"),
        (december(3), "dry"),
    ]


def test_models_read_only_current_table_versions_from_input_layers(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/layer/kept")
    sql_dir = write_files(tmp_path, {"size.sql": "SELECT count(*) AS n FROM kept"})
    model = Model.from_sql_file(f"{sql_dir}/size.sql", f"{tmp_path}/out")
    for row_count in (5, 2):
        table.replace(spark.range(row_count), partitions=None)
        assert rows(run_over_layers(spark, [f"{tmp_path}/layer"], [model])["size"]) == [
            (row_count,)
        ]
    spark.range(1).createOrReplaceTempView("kept")
    with pytest.raises(AnalysisException, match="kept"):
        run_over_layers(spark, [f"{tmp_path}/out"], [model])


@pytest.fixture
def chain(tmp_path):
    sql_files = {
        "first_model.sql": "SELECT 1 AS n;",
        "second_model.sql": "SELECT n + 1 AS n FROM first_model",
    }
    sql_dir = write_files(tmp_path / "sql", sql_files)
    return [
        Model.from_sql_file(f"{sql_dir}/{name}", str(tmp_path / "out" / layer))
        for name, layer in zip(sql_files, ("silver", "gold"), strict=True)
    ]


def test_models_read_upstream_results_and_write_to_their_own_layers(spark, chain):
    for _ in range(2):
        run_models(spark, chain)
    assert rows(read_table(spark, chain[0].destination, "first_model")) == [(1,)]
    assert rows(read_table(spark, chain[1].destination, "second_model")) == [(2,)]
    with pytest.raises(AnalysisException, match="first_model"):
        run_models(spark, chain[::-1])


def test_preview_registers_views_without_writing_output(spark, tmp_path, chain, capsys):
    run_models(spark, chain, preview=True)
    assert "|  2|" in capsys.readouterr().out
    assert rows(spark.table("second_model")) == [(2,)]
    assert not (tmp_path / "out").exists()


def test_unreadable_tables_are_skipped_with_warning_or_raise_in_strict_mode(
    spark, tmp_path, caplog
):
    # The table is corrupt on purpose.
    layer = write_files(
        tmp_path, {"broken.parquet": "plain text", "notes.txt": "no table"}
    )
    for row_count in (5, 2):
        write_table(spark.range(row_count), layer, "a-b.c")
    with caplog.at_level(logging.WARNING):
        summary_df = describe_tables(spark, import_tables(spark, layer))
    assert rows(summary_df) == [
        ("a-b.c", "loaded", 2, 1),
        ("broken", "skipped", None, None),
    ]
    assert "broken" in caplog.text
    with pytest.raises(DataError, match="broken"):
        import_tables(spark, layer, strict=True)
