"""Cloud billing queries."""

from pyspark.sql import DataFrame, SparkSession

from barolake.operators import costs
from barolake.plans.billing import report_costs
from barolake.queries.settings import BILLING_PERIODS
from barolake.session import make_scratch_path
from barolake.sources.billing_export import read_export, write_export
from barolake.sources.dataset import load, load_feeds


def _export_billing_csv(spark: SparkSession, data_dir: str) -> str:
    path = make_scratch_path(spark, "export")
    write_export(load(spark, data_dir, "cost_lines"), path)
    return path


def _load_categorized_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    categories = load(spark, data_dir, "resource_categories")
    return costs.categorize(load(spark, data_dir, "cost_lines"), categories)


def _load_view_lines(view: str, spark: SparkSession, data_dir: str) -> DataFrame:
    in_view = BILLING_PERIODS.views()[view] & ~costs.is_unmapped()
    return (
        _load_categorized_lines(spark, data_dir)
        .filter(in_view)
        .select("usage_date", "category", "cost")
    )


def cost_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each line item's date, resource type and cost from the billing CSV export."""
    return read_export(spark, _export_billing_csv(spark, data_dir))


def cost_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorize the line items in the CSV export and flag unmapped resource types."""
    categories = load(spark, data_dir, "resource_categories")
    return costs.categorize(cost_csv_scan(spark, data_dir), categories)


def cost_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the billing job on the CSV export; return the daily costs of its four views."""
    categories = load(spark, data_dir, "resource_categories")
    target = make_scratch_path(spark, "costs")
    return report_costs(
        spark, _export_billing_csv(spark, data_dir), categories, BILLING_PERIODS, target
    )


def cost_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cost totals: overall, development, development excluding the cluster, and running."""
    return costs.headline_totals(
        _load_categorized_lines(spark, data_dir), BILLING_PERIODS
    )


def cost_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly spend, month-over-month change and running total per category."""
    return costs.monthly_trend(_load_categorized_lines(spark, data_dir))


def cost_per_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's cost with the number of records ingested that day."""
    return costs.cost_per_record(
        load(spark, data_dir, "cost_lines"), *load_feeds(spark, data_dir)
    )


def cost_period_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line items for the development period."""
    return _load_view_lines("development", spark, data_dir)


def cost_exclude_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line items for the development period, excluding the cluster category."""
    return _load_view_lines("development_no_cluster", spark, data_dir)


def cost_running_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line items from the start of regular operation through yesterday."""
    return _load_view_lines("running", spark, data_dir)


def daily_cost_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum costs by date and category."""
    return costs.daily_by_category(_load_categorized_lines(spark, data_dir))


def cost_category_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort daily costs for charting: by date, then by category position."""
    daily_costs = daily_cost_by_category(spark, data_dir)
    return costs.sort_for_chart(costs.with_category_position(daily_costs))


def strict_category_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each billed resource type, its category and whether it would fail a strict run."""
    return costs.mapping_coverage(_load_categorized_lines(spark, data_dir))
