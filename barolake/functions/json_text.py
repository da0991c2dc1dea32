"""Strict JSON expressions that preserve number formatting.

``from_json`` is too permissive for a raw layer: it ignores trailing text after the first value
and normalizes numbers (``1.50`` becomes ``1.5``). These expressions avoid both problems while
running entirely in the JVM.
"""

import secrets
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    left,
    length,
    lit,
    map_keys,
    regexp_count,
    regexp_replace,
    replace,
    size,
    substr,
    substring,
    to_json,
    transform,
    when,
)

from barolake.functions.columns import ColumnOrName, column, quoted

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# Possessive quantifiers prevent backtracking and stack overflows on long inputs.
_STRING_TAIL = r'[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NUMBER = r"[-0-9][-+.0-9eE]*+"
_PUNCTUATION = r'[^-"0-9]*+'
_NEXT_NUMBER = rf'\G({_PUNCTUATION}(?:"{_STRING_TAIL}{_PUNCTUATION})*+)({_NUMBER})'
_NEXT_SCALAR = rf'\G({_PUNCTUATION}(?:"{_STRING_TAIL}\s*+:{_PUNCTUATION})*+)(?:("){_STRING_TAIL}|{_NUMBER})'

# These Unicode noncharacters are reserved for internal use, so they do not occur in feed data.
_NUMBER_START, _NUMBER_END = "\ufdd0", "\ufdd1"

# A random key prevents injection: input cannot close the envelope and forge another one.
_SENTINEL = secrets.token_hex(16)


def parse_strictly(text: ColumnOrName, schema: str) -> Column:
    """Parse ``text`` as ``schema`` into a result for :func:`is_valid_parse` or :func:`parsed_value`.

    The input is wrapped in an envelope with two sentinel keys, which parses intact only if the
    input is exactly one complete JSON value.
    """
    prefix = f'{{"envelope":{{"{_SENTINEL}":['
    suffix = f'],"{_SENTINEL} end":[]}}}}'
    ddl = f"envelope map<string, array<{schema}>>, corrupt string"
    return from_json(concat(lit(prefix), text, lit(suffix)), ddl, _STRICT_JSON_OPTIONS)


def is_valid_parse(result: Column) -> Column:
    """Check that the input was exactly one valid JSON value matching the schema; never null."""
    has_keys = map_keys(result["envelope"]) == lit([_SENTINEL, f"{_SENTINEL} end"])
    is_valid = (
        result["corrupt"].isNull()
        & has_keys
        & (size(result["envelope"][_SENTINEL]) == 1)
    )
    return coalesce(is_valid, lit(False))


def parsed_value(result: Column) -> Column:
    """Return the value from a parse result, or null if parsing failed."""
    return when(is_valid_parse(result), get(result["envelope"][_SENTINEL], 0))


def quote_numbers(text: ColumnOrName) -> Column:
    """Convert every number in valid JSON to a string, preserving its formatting."""
    return regexp_replace(text, _NEXT_NUMBER, '$1"$2"')


def split_array(text: ColumnOrName, numbers_as_text: bool = False) -> Column:
    """Split a valid JSON array of objects into compact JSON strings, keeping number formatting."""
    if numbers_as_text:
        return from_json(quote_numbers(text), "array<string>")
    escaped_json = regexp_replace(
        text, _NEXT_NUMBER, f'$1"{_NUMBER_START}$2{_NUMBER_END}"'
    )
    start_marker = lit(f'"{_NUMBER_START}')
    end_marker = lit(f'{_NUMBER_END}"')
    return transform(
        from_json(escaped_json, "array<string>"),
        lambda element: replace(replace(element, start_marker), end_marker),
    )


def extract_number(text: ColumnOrName, *keys: str) -> Column:
    """Extract the JSON number at the path ``keys``; null for other types, even numeric strings."""
    schema = "double"
    for key in reversed(keys):
        schema = f"struct<{quoted(key)}: {schema}>"
    value = from_json(text, schema, _STRICT_JSON_OPTIONS)
    for key in keys:
        value = value[key]
    return value


def nullify_strings(text: ColumnOrName, fields: Mapping[str, Sequence[str]]) -> Column:
    """Replace strings with null in compact JSON. ``fields`` maps flat object names to their keys."""
    lookbehinds = (
        rf'(?<="(?:{"|".join(keys)})":")(?<="{name}":\{{[^{{}}]{{0,1000}})'
        for name, keys in fields.items()
    )
    return regexp_replace(
        text, f'":"(?:{"|".join(lookbehinds)}){_STRING_TAIL}', '":null'
    )


def count_scalars(text: ColumnOrName) -> Column:
    """Count the string, number and boolean values at any depth in valid JSON."""
    masked_json = regexp_replace(text, f'"{_STRING_TAIL}', "#")
    return regexp_count(masked_json, lit(rf"#(?!\s*:)|{_NUMBER}|true|false"))


def add_fields(text: ColumnOrName, fields: Column) -> Column:
    """Append the ``fields`` struct to a compact, non-empty JSON object, shadowing existing keys."""
    unclosed_json = left(text, length(text) - 1)
    return concat(unclosed_json, lit(","), substr(to_json(fields), lit(2)))


def outline(text: ColumnOrName) -> Column:
    """Mask the values in valid JSON so records with the same structure compare equal.

    Keys, booleans and nulls are preserved. Numbers become ``0`` and strings become ``" 0"``. The
    leading space distinguishes the two after ``from_json`` strips the quotes.
    """
    return regexp_replace(text, _NEXT_SCALAR, "$1$2 0$2")


def outline_json_type(node: ColumnOrName) -> Column:
    """Return the JSON type of an :func:`outline` node that ``from_json`` has read as a string."""
    first_char = substring(node, 1, 1)
    return (
        when(column(node).isNull(), "null")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char == " ", "string")
        .when(first_char == "0", "number")
        .otherwise("boolean")
    )
