"""Casts from staged strings to the numeric types of the silver layer."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, expr, lit, nullif, raise_error, when

from barolake.functions.columns import ColumnOrName, column

# Restrict input to these characters so only decimal numbers are cast. Spark would otherwise also
# accept "NaN", "Infinity", "1f" and hexadecimal notation.
_NUMBER_CHARACTERS = r"^[-+.0-9eE ]*+\z"


def text_to_int(text: ColumnOrName) -> Column:
    """Cast a decimal string to int, rounding half away from zero; null if invalid or on overflow."""
    text = column(text)
    rounded = F.round(text.try_cast("double")).try_cast("int")
    return when(text.rlike(_NUMBER_CHARACTERS), coalesce(text.try_cast("int"), rounded))


def text_to_float(text: ColumnOrName) -> Column:
    """Cast a decimal string to a 32-bit float; null if invalid or on overflow."""
    text = column(text)
    number = when(text.rlike(_NUMBER_CHARACTERS), text).try_cast("float")
    return nullif(nullif(number, expr("float('inf')")), expr("float('-inf')"))


def text_to_double(text: ColumnOrName) -> Column:
    """Cast a decimal string to a 64-bit float; null if invalid."""
    return when(column(text).rlike(_NUMBER_CHARACTERS), column(text)).try_cast("double")


TEXT_CONVERTERS = {"int": text_to_int, "float": text_to_float}


def fail_on_invalid_cast(
    converted: Column, original: ColumnOrName, message: str
) -> Column:
    """Return ``converted``, failing the query if a non-null ``original`` was cast to null."""
    original = column(original)
    cast_error = raise_error(concat(lit(f"{message}: '"), original, lit("'")))
    return coalesce(converted, when(original.isNotNull(), cast_error))
