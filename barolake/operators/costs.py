"""Cloud costs of the data lake by day, category and reporting period.

Costs use decimal types so that totals do not depend on how the line items are partitioned.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_compact,
    array_position,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    lit,
    nullif,
    trunc,
    when,
)

from barolake.functions.casts import fail_on_invalid_cast
from barolake.functions.times import parse_iso_time
from barolake.operators.records import union_feeds

EXACT_COST_TYPE = "decimal(28,6)"
DISPLAY_COST_TYPE = "decimal(28,2)"

CLUSTER = "cluster"
CATEGORY_ORDER = ("storage", "orchestration", CLUSTER, "others")


@dataclass(frozen=True)
class ReportingPeriods:
    """Inclusive reporting date ranges. The running period excludes today's incomplete costs."""

    development_start: date
    development_end: date
    running_start: date
    today: date

    def views(self) -> dict[str, Column]:
        """Return the line item filter for each reporting view."""
        day = col("usage_date")
        in_development = day.between(self.development_start, self.development_end)
        return {
            "total": lit(True),
            "development": in_development,
            "development_no_cluster": in_development & (col("category") != CLUSTER),
            "running": day.between(self.running_start, self.today - timedelta(days=1)),
        }


def categorize(
    line_items: DataFrame, categories: DataFrame, strict: bool = False
) -> DataFrame:
    """Assign each line item a category and a status: ``mapped``, ``no_type`` or ``unmapped``.

    With ``strict``, an unmapped resource type fails the query with an error naming that type.
    """
    category = col("category")
    if strict:
        category = fail_on_invalid_cast(
            category, "resource_type", "No category for resource type"
        )
    status = """
        CASE WHEN category IS NOT NULL THEN 'mapped'
             WHEN resource_type IS NULL THEN 'no_type'
             ELSE 'unmapped' END
    """
    return (
        line_items.join(categories, "resource_type", "left")
        .withColumns({"cost": col("cost").cast(EXACT_COST_TYPE), "category": category})
        .selectExpr(
            "usage_date", "resource_type", "cost", "category", f"{status} AS status"
        )
    )


def is_unmapped() -> Column:
    """Return whether a categorised line item's resource type is missing from the mapping."""
    return col("status") == "unmapped"


def _sum_cost(
    condition: Column | None = None, cost_type: str = EXACT_COST_TYPE
) -> Column:
    cost = col("cost") if condition is None else when(condition, col("cost"))
    return coalesce(F.sum(cost), lit(0)).cast(cost_type)


def mapping_coverage(costs: DataFrame) -> DataFrame:
    """Count line items and sum costs per resource type, flagging types that fail strict mode."""
    return costs.groupBy(
        "resource_type", "category", is_unmapped().alias("fails_strict")
    ).agg(count("*").alias("lines"), _sum_cost().alias("cost"))


def headline_totals(costs: DataFrame, periods: ReportingPeriods) -> DataFrame:
    """Return one row with each view's total and the unmapped total, which all views exclude."""
    conditions = {
        name: condition & ~is_unmapped() for name, condition in periods.views().items()
    }
    conditions["unmapped"] = is_unmapped()
    return costs.agg(
        *(
            _sum_cost(condition, DISPLAY_COST_TYPE).alias(f"{name}_cost")
            for name, condition in conditions.items()
        )
    )


def daily_by_category(costs: DataFrame) -> DataFrame:
    """Sum costs by date and category, excluding unmapped line items."""
    mapped = costs.filter(~is_unmapped())
    return mapped.groupBy("usage_date", "category").agg(_sum_cost().alias("cost"))


def with_category_position(
    daily_costs: DataFrame, order: Sequence[str] = CATEGORY_ORDER
) -> DataFrame:
    """Add each category's 1-based position in the display order, or null if it is not listed."""
    position = array_position(lit(list(order)), col("category"))
    return daily_costs.withColumn(
        "category_position", nullif(position, lit(0)).cast("int")
    )


def sort_for_chart(daily_costs: DataFrame) -> DataFrame:
    """Sort daily costs by date, then by category position."""
    return daily_costs.orderBy(
        asc_nulls_last("usage_date"), asc_nulls_last("category_position")
    )


def report_views(costs: DataFrame, periods: ReportingPeriods) -> DataFrame:
    """Return daily costs by category for each reporting view, along with the view's total.

    Line items are aggregated before being exploded into views, so each window partition holds only
    one row per date and category, regardless of input size.
    """
    view_names = [when(condition, name) for name, condition in periods.views().items()]
    view_total = (
        F.sum("cost").over(Window.partitionBy("view_name")).cast(DISPLAY_COST_TYPE)
    )
    return (
        with_category_position(daily_by_category(costs))
        .withColumn("view_name", explode(array_compact(array(*view_names))))
        .withColumn("view_total", view_total)
        .select(
            "view_name",
            "usage_date",
            "category",
            "category_position",
            "cost",
            "view_total",
        )
    )


def monthly_trend(costs: DataFrame) -> DataFrame:
    """Compute each category's monthly cost, month-over-month change and running total."""
    month_window = Window.partitionBy("category").orderBy("month")
    is_consecutive = lag("month").over(month_window) == add_months("month", -1)
    change = when(is_consecutive, col("cost") - lag("cost").over(month_window))
    return (
        costs.filter("usage_date IS NOT NULL")
        .fillna("unmapped", "category")
        .groupBy("category", trunc("usage_date", "month").alias("month"))
        .agg(count("*").alias("lines"), _sum_cost().alias("cost"))
        .withColumn("cost_change", change.cast(EXACT_COST_TYPE))
        .withColumn(
            "running_cost", F.sum("cost").over(month_window).cast(EXACT_COST_TYPE)
        )
    )


def cost_per_record(
    line_items: DataFrame, weather: DataFrame, pollution: DataFrame
) -> DataFrame:
    """Compute each day's total cost, ingested record count and cost per thousand records."""
    billed = line_items.selectExpr(
        "usage_date AS day", f"CAST(cost AS {EXACT_COST_TYPE})", "0 AS records"
    )
    ingestion_day = parse_iso_time("ingested_at").cast("date").alias("day")
    ingested = union_feeds(weather, pollution).select(
        ingestion_day, lit(1).alias("records")
    )
    return (
        billed.unionByName(ingested, allowMissingColumns=True)
        .groupBy("day")
        .agg(_sum_cost().alias("cost"), F.sum("records").alias("records"))
        .filter("day IS NOT NULL")
        .withColumn(
            "cost_per_thousand", expr("try_divide(1000 * double(cost), records)")
        )
    )
