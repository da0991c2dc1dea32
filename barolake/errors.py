"""Exception types and the validation helper used in strict mode."""

from pyspark.sql import DataFrame


class DataError(Exception):
    """Raised when data violates a validation rule enforced by the job."""


class ColumnClashError(DataError):
    """Raised when two keys of a nested record flatten to the same column or table name."""


class NoHistoryError(DataError):
    """Raised when ingestion has no previously saved data to resume from."""


def raise_if_not_empty(invalid_df: DataFrame, message: str) -> None:
    """Raise a :class:`DataError` with a sample row if ``invalid_df`` is not empty."""
    sample_row = invalid_df.first()
    if sample_row is not None:
        details = ", ".join(
            f"{name}={value!r}" for name, value in sample_row.asDict().items()
        )
        raise DataError(f"{message}: {details}")
