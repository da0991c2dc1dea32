"""Billing job: build reporting views from a cost export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barolake.errors import raise_if_not_empty
from barolake.operators.costs import (
    ReportingPeriods,
    categorize,
    sort_for_chart,
    is_unmapped,
    report_views,
)
from barolake.operators.tables import union_by_name
from barolake.session import cached, checkpoint
from barolake.sources.billing_export import read_export
from barolake.sources.layers import write_table, write_tables

UNMAPPED_LINES = "unmapped_lines"


def report_costs(
    spark: SparkSession,
    export_path: str,
    categories: DataFrame,
    periods: ReportingPeriods,
    target: str,
    strict: bool = False,
) -> DataFrame:
    """Write one table per reporting view to ``target``, in chart order, and return their union.

    Line items whose resource type has no category are excluded from all views and written to the
    ``unmapped_lines`` table. With ``strict``, the job then fails and reports the unmapped type.
    """
    with cached(categorize(read_export(spark, export_path), categories)) as costs:
        unmapped = write_table(costs.filter(is_unmapped()), target, UNMAPPED_LINES)
        if strict:
            raise_if_not_empty(
                unmapped.select("resource_type"), "A resource type has no category"
            )
        views = checkpoint(report_views(costs, periods))

    tables = {
        name: sort_for_chart(views.filter(col("view_name") == name))
        for name in periods.views()
    }
    return union_by_name(write_tables(tables, target).values())
