"""History job: extract the readings for a time range from recorded API responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from barolake.errors import raise_if_not_empty
from barolake.operators.pages import (
    validate_pages,
    follow_cursors,
    extract_paged_readings,
)
from barolake.session import checkpoint
from barolake.sources.layers import write_table

BROKEN_CHAINS = "broken_chains"


def scan_history(
    pages: DataFrame,
    start_dt: int,
    end_dt: int,
    reports: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return each location's readings by replaying pagination from ``start_dt`` to ``end_dt``.

    Pagination that ends on a failed call leaves its range incomplete. Those calls are written to
    the ``broken_chains`` table under ``reports``, if set. With ``strict``, the job then fails.
    """
    bounds = {"from_dt": lit(start_dt), "end_dt": lit(end_dt)}
    pages_in_range = pages.filter(col("start_dt").between(start_dt, end_dt))
    validated_pages = checkpoint(validate_pages(pages_in_range).withColumns(bounds))
    calls = checkpoint(follow_cursors(validated_pages))
    failed_calls = calls.filter("NOT sound").drop("sound")
    if reports:
        write_table(failed_calls, reports, BROKEN_CHAINS)
    if strict:
        raise_if_not_empty(failed_calls, "Paging ended on a failed call")
    return extract_paged_readings(validated_pages, calls, end_dt)
