"""Tests for billing exports and cost views. All billing data is synthetic."""

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from barolake.errors import DataError
from barolake.operators.costs import ReportingPeriods, categorize, headline_totals
from barolake.plans.billing import report_costs
from barolake.sources.billing_export import read_export, write_export
from barolake.sources.layers import read_table
from tests.samples import december, frame, write_files
from tests.support import rows

PERIODS = ReportingPeriods(
    december(1), december(2), running_start=december(3), today=december(5)
)

EXPORT_CSV = (
    "Cost,Note,ResourceType,UsageDate\r\n"
    '1.005,"two\r\nlines, ""quoted""",node,2025-12-02\r\n'
    "2,,disk,2025-12-02\r\n"
    "4,,node,2025-12-01\r\n"
    "8,,disk,2025-12-05\r\n"
    "16,,new,2025-12-04\r\n"
)


@pytest.fixture
def export(tmp_path):
    return write_files(tmp_path / "export", {"bill.csv": EXPORT_CSV})


@pytest.fixture
def categories(spark):
    return frame(
        spark, "resource_categories", [("disk", "storage"), ("node", "cluster")]
    )


def test_totals_include_both_bounds_but_not_today(spark, export, categories):
    totals = headline_totals(
        categorize(read_export(spark, export), categories), PERIODS
    )
    assert rows(totals) == [tuple(map(Decimal, ("15.01", "7.01", "2", "0", "16")))]


def test_export_round_trip_preserves_text(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        '""',
        "#",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\r",
        "\n",
        '\\"',
        "\té ",
    ]
    texts.append("long, " * 50_000)
    cost_lines = [(None, text, cost, text, text) for cost, text in enumerate(texts)]
    write_export(
        frame(spark, "cost_lines", cost_lines).coalesce(1), str(tmp_path / "export")
    )
    reloaded = read_export(spark, str(tmp_path / "export"))
    assert rows(reloaded, "cost", "resource_type") == list(enumerate(texts))


def test_missing_header_error_includes_column_name(spark, tmp_path):
    with pytest.raises(DataError, match="ResourceType"):
        read_export(
            spark, write_files(tmp_path, {"bill.csv": "UsageDate,Cost\n2025-12-01,1\n"})
        )


def test_strict_mode_error_includes_unmapped_type(spark, tmp_path, export, categories):
    with pytest.raises(PySparkException, match="'new'"):
        categorize(read_export(spark, export), categories, strict=True).collect()
    with pytest.raises(DataError, match="'new'"):
        report_costs(
            spark, export, categories, PERIODS, str(tmp_path / "out"), strict=True
        )


def test_views_are_in_chart_order_and_exclude_unmapped_lines(
    spark, tmp_path, export, categories
):
    output_dir = str(tmp_path / "out")
    report_costs(spark, export, categories, PERIODS, output_dir)
    written_rows = read_table(spark, output_dir, "total").collect()
    assert [row.cost for row in written_rows] == [4, 2, Decimal("1.005"), 8]
    assert rows(read_table(spark, output_dir, "unmapped_lines"), "resource_type") == [
        ("new",)
    ]
