"""Plan the API requests of an ingestion run from its arguments."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    concat,
    date_sub,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    to_date,
    when,
)

from barolake.functions.columns import alias_columns
from barolake.functions.times import (
    DATE_PATTERN,
    DAY,
    ISO_PATTERN,
    day_end,
    day_start,
    epoch_seconds,
    format_time,
    parse_bound,
    shift,
)
from barolake.operators.joins import join_aggregate
from barolake.operators.listings import get_resume_days
from barolake.operators.locations import has_coordinates
from barolake.runs import DEFAULT_SOURCE_NAME
from barolake.sources.services import Endpoint

BOUND_COLUMNS = ["start_date", "end_date"]

_STRING_PAIRS_TYPE = "array<array<string>>"


def build_request_grid(
    locations: DataFrame,
    endpoints: Sequence[Endpoint],
    start_dt: Column,
    end_dt: Column,
) -> DataFrame:
    """Build the initial request for every endpoint and every location that has coordinates.

    Endpoints come from configuration, so they are exploded from a literal, with no join or shuffle.
    Fixed parameters are returned as key-value pairs in ``params`` and as a readable query string in
    ``extra_params``. The API key is never stored in a column.
    """
    endpoint_structs = [
        struct(
            *map(lit, (endpoint.name, endpoint.url, endpoint.query_string)),
            lit([[str(part) for part in pair] for pair in endpoint.params]).cast(
                _STRING_PAIRS_TYPE
            ),
        )
        for endpoint in endpoints
    ]
    endpoint_array = array(*endpoint_structs).cast(
        f"array<struct<endpoint: string, url: string, extra_params: string, params: {_STRING_PAIRS_TYPE}>>"
    )
    bounds = alias_columns(
        start_dt=start_dt.cast("bigint"), end_dt=end_dt.cast("bigint")
    )
    return (
        locations.filter(has_coordinates())
        .select("*", inline(endpoint_array))
        .select(
            *locations.columns, "endpoint", "url", *bounds, "extra_params", "params"
        )
    )


def normalize_bounds(requests: DataFrame) -> DataFrame:
    """Convert each non-null request bound to all its time representations, or nulls if it is invalid."""
    return (
        requests.unpivot("request_id", BOUND_COLUMNS, "bound", "text")
        .filter("text IS NOT NULL")
        .withColumn("time", parse_bound("text"))
        .select(
            "request_id",
            "bound",
            *alias_columns(
                valid=isnotnull("time"),
                epoch_seconds=epoch_seconds("time"),
                full_text=format_time("time"),
                date_text=format_time("time", DATE_PATTERN),
                day_start=day_start("time"),
                day_end=day_end("time"),
                next_day=shift("time", DAY),
            ),
        )
    )


def resolve_windows(
    requests: DataFrame,
    listing: DataFrame,
    endpoints: Sequence[str],
    source: str = DEFAULT_SOURCE_NAME,
) -> DataFrame:
    """Validate ingestion requests and resolve the time window and run ID of each.

    The start defaults to the earliest resume day among the request's destinations, and the end to
    the end of the day before the request was made. Starts are floored to midnight, because a batch
    is always overwritten in full.
    """
    destinations = requests.filter("start_date IS NULL").select(
        "request_id", explode("destinations").alias("destination")
    )
    resume_days = (
        join_aggregate(destinations, get_resume_days(listing), ["destination"], "inner")
        .groupBy("request_id")
        .agg(F.min("resume_day").alias("resume_day"))
    )
    previous_day = date_sub(to_date("requested_at"), 1)
    known_endpoints = lit(list(endpoints)).cast("array<string>")
    default_id = concat(lit(f"{source}-"), format_time("requested_at", ISO_PATTERN))
    status = """
        CASE WHEN coalesce(array_size(destinations), 0) = 0 THEN 'no_destination'
             WHEN array_size(unknown_endpoints) > 0 THEN 'bad_endpoint'
             WHEN start_date IS NOT NULL AND starts IS NULL OR ends IS NULL THEN 'bad_bound'
             WHEN starts IS NULL THEN 'no_history'
             WHEN starts >= ends THEN if(start_date IS NULL, 'up_to_date', 'bad_range')
             ELSE 'ok' END
    """
    return (
        requests.join(resume_days, "request_id", "left")
        .withColumns(
            {
                "starts": _parse_bound_or_default(
                    "start_date", day_start("resume_day")
                ),
                "ends": _parse_bound_or_default("end_date", day_end(previous_day)),
                "unknown_endpoints": array_except("endpoints", known_endpoints),
            }
        )
        .withColumns({"status": expr(status), "starts": day_start("starts")})
        .select(
            "request_id",
            "status",
            expr("if(status = 'ok', starts, NULL) AS window_start"),
            expr("if(status = 'ok', ends, NULL) AS window_end"),
            coalesce(expr("nullif(run_id, '')"), default_id).alias("ingestion_id"),
        )
    )


def _parse_bound_or_default(column_name: str, default: Column) -> Column:
    return when(isnull(column_name), default).otherwise(parse_bound(column_name))
