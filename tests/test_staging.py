"""Test nested JSON flattening and the staging job."""

import json
from collections import Counter
from collections.abc import Iterator

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from barolake.errors import ColumnClashError, DataError
from barolake.operators.flatten import flatten, flatten_json
from barolake.operators.raw_files import validate_files, file_records
from barolake.operators.tables import unpivot_non_null, union_by_name
from barolake.plans.validation import validate_casts
from barolake.sources.layers import read_table
from tests.samples import at, files, weather
from tests.support import rows

PATH = "raw/t/d/f.json"


def flatten_content(spark, content, **options):
    records_df = file_records(
        validate_files(files(spark, {PATH: content})), numbers_as_text=True
    )
    return flatten_json(records_df, ["t"], **options)


def test_scalars_preserve_original_json_formatting(spark):
    content = '[{"dt": 1, "a": null, "b": true, "c": 0, "d": 1.50, "e": -1E+3, "f": "x \\"1\\" "}]'
    parent_df = flatten_content(spark, content)["t"]
    assert parent_df.columns == ["a", "b", "c", "d", "dt", "e", "f", "path"]
    assert rows(parent_df) == [
        (None, "true", "0", "1.50", "1", "-1E+3", 'x "1" ', PATH)
    ]


def test_nested_and_top_level_keys_with_same_name_map_to_separate_columns(spark):
    parent_df = flatten_content(
        spark, [{"dt": 1, "a": {"x": 1}}, {"dt": 2, "x": 2, "a.x": 3}]
    )["t"]
    assert rows(parent_df, "dt", "a__x", "x", "`a.x`") == [
        ("1", "1", None, None),
        ("2", None, "2", "3"),
    ]


def test_arrays_are_exploded_into_child_tables(spark):
    record = {
        "dt": 1,
        "id": 7,
        "tags": ["a", None],
        "none": [],
        "station": {
            "sensors": [{"readings": [{"v": 1}]}, {"readings": [{"v": 2}, {"v": 3}]}]
        },
    }
    tables = flatten_content(spark, [record], id_columns=["id"])
    assert {name: rows(df) for name, df in tables.items()} == {
        "t": [("1", "7", PATH)],
        "t__tags": [("7", None), ("7", "a")],
        "t__none": [],
        "t__station__sensors": [("7",), ("7",)],
        "t__station__sensors__readings": [("7-0", "1"), ("7-1", "2"), ("7-1", "3")],
    }


def test_flattens_key_with_mixed_scalar_object_and_array_values(spark):
    records = [
        {"dt": dt, "a": value} for dt, value in enumerate([1, {"b": [2]}, [{"b": [3]}]])
    ]
    tables = flatten_content(spark, records, id_columns=["dt"])
    assert rows(tables["t"], "dt", "a") == [("0", "1"), ("1", None), ("2", None)]
    assert rows(tables["t__a__b"]) == [("1", "2"), ("2-0", "3")]


@pytest.mark.parametrize(
    "fields",
    [
        {"a": {"b": 1}, "a__b": 2},
        {"path": "mine"},
        {"list": [{"parent_id": 1}]},
        {"a": {"b": [1]}, "a__b": [2]},
    ],
)
def test_flattened_name_collision_raises_error(spark, fields):
    with pytest.raises(ColumnClashError):
        flatten_content(spark, [{"dt": 1} | fields])


def test_flatten_preserves_data_types(spark):
    nested_df = spark.sql(
        "SELECT 1 AS id, named_struct('x', 2.5D, 'ys', array(3, 4)) AS a"
    )
    tables = flatten(nested_df, "t", ["id"])
    assert rows(tables["t"]) == [(2.5, 1)]
    assert rows(tables["t__a__ys"]) == [("1", 3), ("1", 4)]


JSON_KEYS = st.sampled_from(["a", "A", "1h", "b.c", "d`'\\\"", "value", "é ?"])
JSON_NUMBERS = st.integers() | st.floats(allow_nan=False, allow_infinity=False)
JSON_VALUES = st.recursive(
    st.none() | st.booleans() | JSON_NUMBERS | st.text('{["\\:, 0é\n'),
    lambda values: st.lists(values, max_size=3)
    | st.dictionaries(JSON_KEYS, values, max_size=3),
    max_leaves=8,
)


def walk_json(
    value, table: str, parent_ref: tuple, row_id: str, key_path: tuple = ()
) -> Iterator[tuple]:
    """Recursively yield (table, parent ID, position, column, value) for each non-null scalar."""
    if isinstance(value, dict):
        for key, child in value.items():
            yield from walk_json(child, table, parent_ref, row_id, (*key_path, key))
    elif isinstance(value, list):
        for position, element in enumerate(value if key_path else []):
            child_table = "__".join((table, *key_path))
            yield from walk_json(
                element, child_table, (row_id, str(position)), f"{row_id}-{position}"
            )
    elif value is not None:
        text = value if isinstance(value, str) else json.dumps(value)
        yield table, *parent_ref, "__".join(key_path) or "value", text


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)
@given(
    st.lists(
        st.dictionaries(JSON_KEYS, JSON_VALUES, min_size=2), min_size=6, max_size=8
    )
)
def test_flatten_json_matches_recursive_reference_implementation(spark, objects):
    records = [{"dt": dt} | fields for dt, fields in enumerate(objects)]
    expected = Counter(
        cell
        for record in records
        for cell in walk_json(record, "t", (None, None), f"{PATH}-{record['dt']}")
    )

    unpivoted_dfs = []
    for name, df in flatten_content(spark, records, position_column="position").items():
        key_columns = [
            column for column in ("parent_id", "position") if column in df.columns
        ]
        value_columns = df.drop("path", *key_columns).columns
        unpivoted_dfs.append(
            unpivot_non_null(df, value_columns, *key_columns).withColumn(
                "table", lit(name)
            )
        )
    columns = ("table", "parent_id", "position", "column_name", "value")
    actual = (
        tuple(map(row.asDict().get, columns))
        for row in union_by_name(unpivoted_dfs).collect()
    )
    assert Counter(actual) == expected


def test_cast_failures_are_quarantined_with_source_metadata(spark, tmp_path):
    record = {"dt": 5, "main": {"humidity": "n/a", "pressure": "1000.5"}}
    with pytest.raises(DataError, match="n/a"):
        validate_casts(
            files(spark, {"raw/weather/d/a.json": [record]}), str(tmp_path), strict=True
        )
    assert rows(read_table(spark, str(tmp_path), "failed_values")) == [
        ("weather", "main__humidity", "raw/weather/d/a.json", "5", "n/a", 1)
    ]
