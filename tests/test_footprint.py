"""Tests for job storage usage and shuffle volume. All locations and readings are synthetic."""

import gc
import json
import time
import uuid
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from barolake.operators.daily_report import daily_report_from_records
from barolake.operators.joins import split_by_key_bitmap
from barolake.operators.rain_labels import training_table
from barolake.plans.merges import CurrentObservations
from barolake.plans.restatements import find_restatements
from barolake.session import release_shuffles, set_aside, small_splits
from barolake.sources.layers import read_table, write_table
from barolake.streaming.pollution import PollutionDeliveries
from tests.samples import at, files, frame, make_pollution_record, weather
from tests.support import rows

PLACES = [f"p{number}" for number in range(40)]
DAYS = (1, 2, 3)


@pytest.fixture
def shuffling(spark):
    """Return a session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def history(spark: SparkSession) -> DataFrame:
    records = [
        weather(name, at(day, hour))
        for name in PLACES
        for day in DAYS
        for hour in range(24)
    ]
    return set_aside(frame(spark, "weather_records", records))


def list_shuffle_files(spark: SparkSession) -> set[Path]:
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


def get_remaining_shuffle_files(spark: SparkSession, baseline: set[Path]) -> set[Path]:
    """Return shuffle files not in ``baseline``, waiting up to 10 seconds for Spark's cleanup."""
    deadline = time.monotonic() + 10
    while (
        remaining := list_shuffle_files(spark) - baseline
    ) and time.monotonic() < deadline:
        time.sleep(0.1)
    return remaining


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of shuffle records written by its jobs."""
    sc = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "counted", False)
    try:
        action()
    finally:
        sc.clearJobGroup()
    sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = filter(
        tracker.getStageInfo, {stage for job in jobs for stage in job.stageIds}
    )
    return sum(
        sc.statusStore().lastStageAttempt(n).shuffleWriteRecords() for n in stage_ids
    )


def test_shuffle_files_are_released_for_plan_in_unreachable_reference_cycle(spark):
    baseline = list_shuffle_files(spark)
    cycle = [spark.range(100).repartition(2)]
    cycle.append(cycle)
    assert len(cycle[0].collect()) == 100 and list_shuffle_files(spark) - baseline
    gc.collect()
    del cycle
    release_shuffles(spark)
    assert not get_remaining_shuffle_files(spark, baseline)


@pytest.mark.parametrize("words", [1, 1000])
def test_bitmap_split_has_no_false_negatives_and_preserves_all_rows(spark, words):
    keys_df = spark.range(2000).selectExpr("nullif(id DIV 2, 0) AS key")
    key_filter = "key IS NULL OR key % 10 = 0"
    candidate_df, unmatched_df = split_by_key_bitmap(
        keys_df, keys_df.filter(key_filter), ["key"], words
    )
    assert unmatched_df.filter(key_filter).isEmpty() and not unmatched_df.isEmpty()
    assert rows(candidate_df.union(unmatched_df)) == rows(keys_df)


def test_restatements_shuffle_stored_records_once(shuffling, tmp_path):
    lake = str(tmp_path)
    pollution_df = frame(
        shuffling, "pollution_records", [make_pollution_record("p0", at(1))]
    )
    stored = {"weather": history(shuffling), "air_pollution": pollution_df}
    report_df = write_table(
        daily_report_from_records(*stored.values()), lake, "daily_general_report"
    )
    write_table(training_table(report_df), lake, "rain_prediction")
    batches = ["2025-12-01/p1", *(f"2025-12-04/{name}" for name in PLACES[1:])]
    empty_files_df = files(
        shuffling, {f"raw/weather/{batch}.json": [] for batch in batches}
    )
    shuffled_rows = count_shuffled_rows(
        shuffling, lambda: find_restatements(stored, empty_files_df, lake, lake, lake)
    )
    assert 0.5 < shuffled_rows / stored["weather"].count() < 1.5
    changes = rows(
        read_table(shuffling, lake, "report_restatements"), "location", "change_kind"
    )
    assert changes == [("p1", "removed")]


def test_report_aggregates_skewed_and_unskewed_keys_consistently(spark):
    weather_df = frame(
        spark, "weather_records", [weather(name, at(1), mm=1) for name in "ab"]
    )
    replicate_expr = "explode(sequence(1, if(path LIKE '%/a.json', 300000, 3)))"
    pollution_df = frame(
        spark,
        "pollution_records",
        [make_pollution_record(name, at(1), aqi=2) for name in "aabbc"],
    )
    report_df = daily_report_from_records(
        weather_df.selectExpr("*", replicate_expr), pollution_df
    )
    assert rows(report_df, "location", "rain", "air_quality_index") == [
        ("a", 600_000, 2),
        ("b", 6, 2),
    ]


def test_upsert_shuffles_each_record_once(shuffling, tmp_path):
    current = CurrentObservations(shuffling, str(tmp_path))
    batch_df = history(shuffling)
    assert (
        1
        <= count_shuffled_rows(shuffling, lambda: current.upsert(batch_df))
        / batch_df.count()
        < 1.1
    )
    assert rows(current.table.read(), "path", "dt") == rows(batch_df, "path", "dt")
    assert len(current.table.read().inputFiles()) == len(DAYS)


def test_dedup_job_shuffles_and_emits_each_record_once(shuffling, tmp_path):
    job = PollutionDeliveries(shuffling, str(tmp_path))
    records = [make_pollution_record(name, at(day)) for name in PLACES for day in DAYS]
    batch_df = job.prepare(frame(shuffling, "pollution_records", records))
    assert (
        1
        <= count_shuffled_rows(shuffling, lambda: job.apply(batch_df, 0)) / len(records)
        < 1.1
    )
    job.apply(batch_df, 1)
    assert rows(job.result()) == rows(batch_df.drop("day"))


@pytest.mark.parametrize(("own", "held"), [("1g", str(8 * 2**20)), ("1m", "1m")])
def test_split_size_is_never_increased_and_is_restored_after_failure(
    shuffling, own, held
):
    conf_key = "spark.sql.files.maxPartitionBytes"
    shuffling.conf.set(conf_key, own)
    with pytest.raises(OSError, match="full"), small_splits(shuffling):
        with small_splits(shuffling):
            pass
        assert shuffling.conf.get(conf_key) == held
        raise OSError("The disk is full")
    assert shuffling.conf.get(conf_key) == own
