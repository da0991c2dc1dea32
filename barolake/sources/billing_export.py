"""Read and write billing exports, which are CSV files with a header row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barolake.errors import DataError

# Required CSV headers, mapped to their output column name and type.
COLUMNS_BY_HEADER = {
    "UsageDate": ("usage_date", "date"),
    "ResourceType": ("resource_type", "string"),
    "Cost": ("cost", "decimal(28,6)"),
}

# RFC 4180: quotes are escaped by doubling, and whitespace is part of the field.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read each line's date, resource type and cost, matching columns by header in any order.

    Fields may contain line breaks, so files are not splittable and each is read by one task. A large
    export should be a directory of files. A date or cost that cannot be cast fails the query.
    """
    # Use a null sentinel that never occurs to distinguish quoted empty strings from missing values.
    export_df = spark.read.csv(
        path, multiLine=True, enforceSchema=False, nullValue="\0", **_CSV_OPTIONS
    )
    missing_headers = [
        header for header in COLUMNS_BY_HEADER if header not in export_df.columns
    ]
    if missing_headers:
        raise DataError(
            f"The billing export {path} lacks the headers {missing_headers}"
        )
    return export_df.select(
        *(
            col(header).cast(target_type).alias(name)
            for header, (name, target_type) in COLUMNS_BY_HEADER.items()
        )
    )


def write_export(cost_lines_df: DataFrame, path: str) -> None:
    """Write cost lines, with all their columns, as a new export."""
    export_df = cost_lines_df.withColumnsRenamed(
        {name: header for header, (name, _) in COLUMNS_BY_HEADER.items()}
    )
    export_df.write.csv(path, **_CSV_OPTIONS)
